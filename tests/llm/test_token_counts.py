"""Test token counts against the unigram tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import random
from itertools import product

import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer, models, normalizers

from rankfold.llm import queries
from rankfold.llm.batches import WordCache
from rankfold.llm.token_counts import UnigramVocabulary
from tests.llm.samples import EDGE_CASE_TEXTS, evaluate_on_texts


def tokenizer_counts(
    scores: dict[str, float], byte_fallback: bool, texts: list
) -> list[int]:
    reserved = [
        (piece, 0.0) for piece in ("<unk>", *(f"<0x{byte:02X}>" for byte in range(256)))
    ]
    tokenizer = Tokenizer(
        models.Unigram([*reserved, *scores.items()], 0, byte_fallback)
    )
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend("▁"), normalizers.Replace(" ", "▁")]
    )
    return [len(tokenizer.encode(text or "").ids) for text in texts]


@pytest.fixture(scope="module")
def piece_scores(tokenizer_dir) -> dict[str, float]:
    model = sentencepiece.SentencePieceProcessor(
        model_file=str(tokenizer_dir / queries.PIECE_MODEL)
    )
    return {
        model.id_to_piece(i): model.get_score(i)
        for i in range(3 + 256, model.get_piece_size())
    }


def test_edge_case_counts_match_reference(spark, tokenizer_dir, piece_scores):
    vocabulary = UnigramVocabulary.from_piece_model(
        spark, tokenizer_dir / queries.PIECE_MODEL
    )
    texts = [*EDGE_CASE_TEXTS, "a▁mark ▁ inside"]
    assert evaluate_on_texts(
        spark, texts, vocabulary.count_tokens("text")
    ) == tokenizer_counts(piece_scores, True, texts)
    assert evaluate_on_texts(spark, [], vocabulary.count_tokens("text")) == []


@pytest.mark.parametrize(
    "byte_fallback, across_words", [(True, False), (False, False), (False, True)]
)
def test_ties_and_unknown_characters(spark, byte_fallback, across_words):
    # Small integer scores produce frequent ties between segmentations of different lengths.
    rng = random.Random(2)
    stems = [
        "".join(letters)
        for length in (2, 3, 4)
        for letters in product("abc", repeat=length)
    ]
    pieces = [
        "a",
        "b",
        "▁",
        "▁▁",
        *rng.sample(stems, 40),
        *("▁" + stem for stem in rng.sample(stems, 15)),
    ]
    scores = {
        piece: -float(rng.randint(1, 4))
        for piece in pieces + ["a▁b", "b▁"] * across_words
    }
    texts = [
        "".join(rng.choices("aaabbbcc  é", k=rng.randrange(30))) for _ in range(2000)
    ]
    counts = evaluate_on_texts(
        spark,
        texts,
        UnigramVocabulary(spark, scores, byte_fallback).count_tokens("text"),
    )
    assert counts == tokenizer_counts(scores, byte_fallback, texts)


def test_unknown_spaces_merge_with_adjacent_unknown_tokens(spark):
    texts, scores = ["x y a z", "a a"], {"a": -1.0}
    counts = evaluate_on_texts(
        spark, texts, UnigramVocabulary(spark, scores, False).count_tokens("text")
    )
    assert counts == tokenizer_counts(scores, False, texts)


def test_full_cache_recomputes_uncached_words():
    cache_misses = []

    def compute_lengths(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(map(len, words.to_pylist()), pa.int64())

    cache = WordCache(compute_lengths, max_bytes=30)
    assert cache(pa.array(["a", "bb", "a"])).to_pylist() == [1, 2, 1]
    assert (
        cache(pa.array(["ccc", "bb"])).to_pylist()
        == cache(pa.array(["ccc", "bb"])).to_pylist()
        == [3, 2]
    )
    assert cache_misses == ["a", "bb", "ccc", "ccc"]


def test_query_counts_match_reference(
    spark, medium_data, sample_documents, piece_scores
):
    counts = [
        row.n_tokens
        for row in sorted(queries.unigram_token_counts(spark, medium_data).collect())
    ]
    assert counts == tokenizer_counts(
        piece_scores, True, [doc["text"] for doc in sample_documents]
    )
