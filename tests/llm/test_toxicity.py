"""Test the CRF span tagger against brute force, and toxicity scores on held-out documents and edge cases."""

from __future__ import annotations

import random
import zlib
from itertools import product

import numpy as np
import pytest
import regex
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from rankfold.functions.frames import create_local_dataframe
from rankfold.llm import queries
from rankfold.llm.crf import forward_backward
from rankfold.llm.toxicity import fit_toxicity_model
from rankfold.llm.words import WordSplitter
from tests.llm.samples import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_on_texts,
    with_conflicting_columns,
)

# Made-up insults and filler words.
INSULTS = ["blorgwit", "snarfling", "grumpus"]
FILLER_WORDS = [
    "".join(letters) for letters in product("bdkmpt", "aeiou", "lnrs", "aeo")
]
LABELS_SCHEMA = "doc_id long, toxic int"


def make_filler_text(rng: random.Random, num_words: int = 40) -> str:
    return " ".join(rng.choices(FILLER_WORDS, k=num_words))


@pytest.mark.parametrize("length", range(1, 10))
def test_marginals_match_brute_force(length):
    rng = np.random.default_rng(length)
    scores = rng.normal(0, 3, length)
    transition_scores = np.r_[0, rng.choice([0, 2.5, -1.5], length - 1)]
    tag_sequences = np.array(list(product([0, 1], repeat=length)))
    pairs = tag_sequences * np.roll(tag_sequences, 1, axis=1)
    weights = np.exp(tag_sequences @ scores + pairs @ transition_scores)
    marginals = forward_backward(scores, transition_scores)
    assert_allclose(marginals.tagged, weights @ tag_sequences / weights.sum())
    assert_allclose(marginals.both[1:], (weights @ pairs / weights.sum())[1:])


def test_forward_backward_is_stable_on_long_chain_with_extreme_scores():
    scores = np.random.default_rng(0).choice([-900.0, 900.0], 100_001)
    assert_allclose(
        forward_backward(scores, np.full(len(scores), 8.0)).tagged,
        scores > 0,
        atol=1e-9,
    )


def test_word_splitter_returns_offsets_and_case_insensitive_hashes():
    texts = [text or "" for text in EDGE_CASE_TEXTS[:-1]] + ["Café CAFÉ café"]
    words = WordSplitter().split(texts)
    matches = [
        (text_idx, match)
        for text_idx, text in enumerate(texts)
        for match in regex.finditer(r"[\pL\pM\pN]+", text)
    ]
    assert list(zip(words.owners, words.starts, words.ends)) == [
        (text_idx, *match.span()) for text_idx, match in matches
    ]
    lowercased = [match[0].lower() for _, match in matches]
    assert (
        len(set(zip(lowercased, words.whole)))
        == len(set(lowercased))
        == len(set(words.whole))
    )


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on document-level labels. A third of the documents are near-duplicates of one toxic text."""
    rng = random.Random(4)
    texts = [make_filler_text(rng) for _ in range(300)]
    texts += [
        f"{make_filler_text(rng)} {rng.choice(INSULTS)} {make_filler_text(rng, 5)}"
        for _ in range(100)
    ]
    duplicated_text = f"{make_filler_text(rng, 80)} harmless rarity {make_filler_text(rng, 80)} grumpus"
    texts += [f"{duplicated_text} {make_filler_text(rng, 2)}" for _ in range(200)]
    labels = [(i, int(i >= 300)) for i in range(600)] + [
        (300, 0),
        (0, None),
        (None, 1),
        (600, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(make_documents_df(spark, [*texts, None]))
    return fit_toxicity_model(
        docs.union(docs), create_local_dataframe(spark, labels, LABELS_SCHEMA)
    )


def test_detects_toxic_spans_at_any_offset(spark, model):
    texts = [
        "Schön 😀 bala, GRUMPUS! dela",
        f"{LONG_TEXT} blorgwit",
        "bala harmless rarity dela",
    ]
    short_toxic, long_toxic, non_toxic = evaluate_on_texts(
        spark, texts, model.assess("text")
    )
    assert [texts[0][span.start : span.end] for span in short_toxic.spans] == [
        "GRUMPUS"
    ]
    assert [texts[1][span.start : span.end] for span in long_toxic.spans] == [
        "blorgwit"
    ]
    assert (
        min(short_toxic.score, long_toxic.score) > 0.5 > non_toxic.score
        and not non_toxic.spans
    )


def test_edge_case_texts_are_not_toxic(spark, model):
    rows = evaluate_on_texts(spark, EDGE_CASE_TEXTS, model.assess("text"))
    assert all(0 <= row.score < 0.5 and not row.spans for row in rows)
    assert [row.score for row in rows[:4]] == [0] * 4 and rows[6] == rows[7]
    assert evaluate_on_texts(spark, [None], model.assess("text")) == [(0, 0, [])]
    assert model.keep_clean(make_documents_df(spark, [])).count() == 0


def test_learns_phrases_from_span_labels(spark):
    rng, texts, labels = random.Random(5), [], []
    for i in range(400):
        prefix = make_filler_text(rng, 15)
        phrase = ["rotten turnip", "rotten luck", "fresh turnip", "turnip rotten"][
            i % 4
        ]
        texts.append(f"{prefix} {phrase} {make_filler_text(rng, 15)}")
        span = {"start": len(prefix) + 1, "end": len(prefix) + 1 + len(phrase)}
        labels.append((i, 0, None) if i % 4 else (i, 1, [span, None]))
    schema = f"{LABELS_SCHEMA}, toxic_spans array<struct<start: int, end: int>>"
    phrase_model = fit_toxicity_model(
        make_documents_df(spark, texts), create_local_dataframe(spark, labels, schema)
    )
    toxic, non_toxic = evaluate_on_texts(
        spark,
        ["bala rotten turnip dela", "rotten luck, fresh turnip"],
        phrase_model.assess("text"),
    )
    assert [span[:2] for span in toxic.spans] == [(5, 18)] and not non_toxic.spans
    assert toxic.score > 0.5 > non_toxic.score


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean"])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    untrained_model = fit_toxicity_model(
        make_documents_df(spark, ["bala dela"]),
        create_local_dataframe(spark, labels, LABELS_SCHEMA),
    )
    assert evaluate_on_texts(
        spark, ["grumpus", None], untrained_model.assess("text")["score"]
    ) == [0, 0]


def test_predicts_held_out_labels_without_leakage(spark, medium_data, tmp_path):
    labels_df = queries.read_table(spark, medium_data, "labels")
    scores_df = queries.toxicity_scores(spark, medium_data)
    rows = scores_df.join(labels_df, "doc_id", "left").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.toxic == label
                ]
            )
            >= min_recall
        )

    flipped_df = labels_df.withColumn(
        "toxic", F.expr("IF(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    queries.read_table(spark, medium_data, "documents").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    retrained_scores = dict(
        queries.toxicity_scores(spark, str(tmp_path))
        .select("doc_id", "score")
        .collect()
    )
    assert retrained_scores == pytest.approx(
        {row.doc_id: row.score for row in rows}, abs=1e-7
    )
