"""Test hierarchical token budgets on worked examples, and per-leaf sampling against a reference implementation."""

from __future__ import annotations

import random
import struct
from collections import Counter, defaultdict
from dataclasses import replace

import pytest
import xxhash

from rankfold.functions.frames import create_local_dataframe
from rankfold.llm import queries
from rankfold.llm.mixing import Mixture, MixtureConfig, Weights, measure
from rankfold.settings import BROADCAST_ROWS_SETTING
from tests.llm.samples import LONG_TEXT, with_conflicting_columns
from tests.support import session_settings

SIZES_SCHEMA = "doc_id long, lang string, source string, n_tokens long"
TWO_DOMAIN_RECIPE = MixtureConfig(
    {"novels": "books", "poems": "books"}, domains=Weights({"web": 1, "books": 1})
)


def position(seed: int, epoch: int, doc_id: int) -> int:
    state = 42
    for value in (seed, epoch, doc_id):
        state = xxhash.xxh64_intdigest(struct.pack("<q", value), state)
    return state >> 1


def reference_sample(
    token_counts: dict[int, int], budget: int, seed: int
) -> list[tuple[int, int]]:
    """Sample (doc_id, epoch) pairs from one leaf in seeded hash order, epoch by epoch, until the budget is met."""
    sampled, epoch = [], 0
    while budget > 0:
        for doc_id in sorted(
            token_counts, key=lambda doc_id: position(seed, epoch, doc_id)
        ):
            if budget > 0:
                sampled.append((doc_id, epoch))
                budget -= token_counts[doc_id]
        epoch += 1
    return sampled


@pytest.mark.parametrize(
    "changes, expected",
    [
        ({"total_tokens": 80}, [10, 10, 20, 40]),
        ({"total_tokens": 400}, [10, 90, 100, 200]),
        ({"total_tokens": 800}, [10, 100, 290, 400]),
        ({"total_tokens": 2000}, [10, 100, 300, 1590]),
        ({"total_tokens": 10**15}, [10, 100, 300, 5000]),
        ({"total_tokens": 800, "max_epochs": 3}, [30, 170, 200, 400]),
        ({"total_tokens": 800, "languages": Weights({"de": 0})}, [10, 100, 0, 690]),
    ],
    ids=[
        "no shortage",
        "siblings",
        "other language",
        "other domain",
        "everything",
        "epochs",
        "excluded",
    ],
)
def test_unmet_budget_is_redistributed_at_lowest_possible_level(
    spark, changes, expected
):
    rows = [
        (1, "en", "poems", 10),
        (2, "en", "novels", 100),
        (3, "de", "novels", 300),
        (4, "en", "crawl", 5000),
    ]
    leaves = Mixture(
        create_local_dataframe(spark, rows, SIZES_SCHEMA),
        replace(TWO_DOMAIN_RECIPE, **changes),
    ).leaves
    assert [row.budget for row in leaves.orderBy("n_tokens").collect()] == expected


@pytest.mark.parametrize("seed, broadcast_rows", [(1, 1000), (2, -1)])
def test_per_leaf_sampling_matches_reference(spark, seed, broadcast_rows):
    rng = random.Random(11)
    sources = ["crawl"] * 12 + ["forum", "novels", "novels", "poems", None]
    rows = [
        (
            i,
            rng.choice(["en", "en", "de", None]),
            rng.choice(sources),
            rng.randint(1, 90),
        )
        for i in range(3000)
    ]
    weights = Weights({"novels": 7}, others=3)
    config = replace(
        TWO_DOMAIN_RECIPE, sources=weights, total_tokens=90_001, max_epochs=3, seed=seed
    )
    sizes_df = create_local_dataframe(spark, rows, SIZES_SCHEMA)
    with session_settings(
        spark,
        {
            BROADCAST_ROWS_SETTING: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        mixture = Mixture(sizes_df, config)
        sampled = mixture.draw(sizes_df).select("doc_id", "epoch").collect()
        leaves = mixture.leaves.collect()
    assert sum(leaf.budget for leaf in leaves) == 90_001
    assert all(leaf.budget <= 3 * leaf.n_tokens for leaf in leaves) and {
        epoch for _, epoch in sampled
    } == {0, 1, 2}
    sizes_by_leaf = defaultdict(dict)
    for doc_id, lang, source, n_tokens in rows:
        sizes_by_leaf[lang, source][doc_id] = n_tokens
    expected = [
        pair
        for leaf in leaves
        for pair in reference_sample(sizes_by_leaf[*leaf.path[1:]], leaf.budget, seed)
    ]
    assert sorted(sampled) == sorted(expected)


def test_sampling_handles_edge_case_rows(spark):
    rows = [
        (1, "a b", "en", "s"),
        (1, "a b", "en", "s"),
        (None, "c", "en", "s"),
        (2, None, "en", "s"),
    ]
    rows += [(3, LONG_TEXT, None, None), (4, "", "en", "wordless")]
    docs = with_conflicting_columns(
        create_local_dataframe(
            spark, rows, "doc_id long, text string, lang string, source string"
        )
    )
    mixture = Mixture(measure(docs), MixtureConfig(corpus_share=2, max_epochs=2))
    sampled_df = mixture.draw(docs)
    assert sampled_df.columns == docs.columns and {
        row.epoch for row in sampled_df.collect()
    } == {0, 1}
    expected = 2 * [row for row in docs.collect() if row.source != "wordless"]
    assert Counter(mixture.draw(docs, None).collect()) == Counter(expected)


def test_empty_input_or_zero_budget_returns_no_rows(spark):
    for rows, config in (
        ([], MixtureConfig()),
        ([(1, "en", "s", 5)], MixtureConfig(total_tokens=0)),
    ):
        sizes_df = create_local_dataframe(spark, rows, SIZES_SCHEMA)
        assert Mixture(sizes_df, config).draw(sizes_df).count() == 0
    with pytest.raises(ValueError, match="negative"):
        Weights({"en": -1})


def test_query_token_shares_match_domain_weights(spark, medium_data, sample_documents):
    mixture_pdf = queries.training_mixture(spark, medium_data).toPandas()
    tokens = mixture_pdf.groupby("domain")["n_tokens"].sum()
    assert (100 * tokens / tokens.sum()).to_dict() == pytest.approx(
        queries.TRAINING_MIX.domains.named, abs=3
    )
    assert (
        0.8
        <= tokens.sum() / sum(len(doc["text"].split()) for doc in sample_documents)
        < 0.95
    )
    assert not mixture_pdf.duplicated(["doc_id", "epoch"]).any()
