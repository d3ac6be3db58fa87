"""Test sparse (MaxScore) and dense (nearest-neighbour) vector search against brute force."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from rankfold.functions.frames import create_local_dataframe
from rankfold.llm import queries, queries_sql
from rankfold.llm.maxscore import Segment, quantize_to_terms, top_k_by_score
from rankfold.llm.neighbours import QuantizedVectors, nearest_neighbours
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_same_rows, run_sql

DENSE = "vec_id long, embedding array<float>"
SPARSE = "vec_id long, terms map<int, int>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [math.nan, 1.0]),
    (-4, [1.0, -math.inf]),
    (None, [1.0, 1.0]),
]


def brute_force_top_k(vectors: dict, query_ids, k: int, score_fn) -> list[tuple]:
    rows = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-score_fn(vectors[query_id], vector), i)
            for i, vector in vectors.items()
            if i != query_id
        )
        rows += [
            (query_id, rank, i, -neg_score)
            for rank, (neg_score, i) in enumerate(ranked[:k], 1)
        ]
    return rows


def sparse_dot_product(left: dict, right: dict) -> int:
    return sum((weight or 0) * (right.get(term) or 0) for term, weight in left.items())


def dense_dot_product(left: list, right: list) -> float:
    return float(np.cumsum([x * y for x, y in zip(left, right)])[-1])


@pytest.mark.parametrize(
    "lowest_weight, shard_rows", [(1, 5000), (-9, 5000), (-9, 700)]
)
def test_maxscore_matches_brute_force(spark, lowest_weight, shard_rows):
    rng = random.Random(6)
    vectors = {
        i: {
            int(rng.paretovariate(0.6)) % 60: rng.randint(lowest_weight, 9)
            for _ in range(rng.randrange(14))
        }
        for i in range(1500)
    }
    vectors |= {i: {1: 3, 2: 5, 7: None} for i in range(0, 1500, 3)} | {
        50: {},
        100: {999: 1},
    }
    edge_cases = [(0, vectors[0]), (-1, None), (None, {1: 9})]
    df = with_conflicting_columns(
        create_local_dataframe(spark, [*vectors.items(), *edge_cases], SPARSE)
    )
    result_df = top_k_by_score(
        df.filter("vec_id % 25 = 0"), df, 7, block_rows=40, shard_rows=shard_rows
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, range(0, 1500, 25), 7, sparse_dot_product
    )


def test_terms_that_cannot_reach_threshold_are_non_essential():
    segment = Segment(
        *map(np.array, ([10, 11], [0, 0, 1, 1], [1, 2, 2, 3], [1, 2, -4, 50]))
    )
    terms = np.array([1, 2, 3, 4])
    weights = np.array([1, -1, 1, 9])
    non_essential, essential = segment.split_terms(5, terms, weights)
    assert ([term[0] for term in non_essential], [term[0] for term in essential]) == (
        [1, 4],
        [50],
    )
    assert [part.tolist() for part in segment.scores_above(5, terms, weights)] == [
        [11],
        [54],
    ]


def test_quantization_floors_and_top_k_returns_all_when_fewer_than_k(spark):
    df = create_local_dataframe(
        spark,
        [
            (1, [0.5, -0.001]),
            (2, [-1.0, 1.0]),
            (3, [0.0, 0.0]),
            (4, []),
            *INVALID_VECTORS,
        ],
        DENSE,
    )
    quantized_df = df.select(
        "vec_id", quantize_to_terms(F.col("embedding"), 256).alias("terms")
    )
    result_df = top_k_by_score(quantized_df.filter("vec_id <= 1"), quantized_df, 5)
    assert sorted(result_df.collect()) == [
        (1, 1, 3, 0),
        (1, 2, 4, 0),
        (1, 3, 2, -128 * 256 - 256),
    ]


def test_score_overflow_raises(spark):
    df = spark.range(2).selectExpr("id AS vec_id", "map(1, 4000000000L) AS terms")
    with pytest.raises(PythonException, match="too large"):
        top_k_by_score(df, df, 1).collect()


@pytest.mark.parametrize("width", [1, 64, 1200])
def test_quantized_bounds_contain_exact_dot_products(width):
    rng = np.random.default_rng(width)
    left, right = (
        rng.standard_t(2, (40, width)) * 10.0 ** rng.integers(-30, 30, (40, 1))
        for _ in range(2)
    )
    lower, upper = QuantizedVectors(left).product_bounds(QuantizedVectors(right))
    assert ((lower <= left @ right.T) & (left @ right.T <= upper)).all()
    assert (
        upper - lower
        < 0.5 * np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    ).all()


@pytest.mark.parametrize("shard_rows", [5000, 60, 9])
def test_nearest_neighbours_have_full_recall(spark, shard_rows):
    rng = np.random.default_rng(7)
    matrix = rng.normal(size=(450, 12)) * rng.lognormal(size=(450, 1))
    matrix[::3] = matrix[0]
    matrix[1::9] = matrix[1] + rng.normal(0, 1e-5, (50, 12))
    vectors = dict(enumerate(matrix.astype(np.float32).tolist())) | {20: [3.0, -2.0]}
    edge_cases = [(0, vectors[0]), (-10, [0.0, -0.0]), (-20, []), *INVALID_VECTORS]
    df = with_conflicting_columns(
        create_local_dataframe(spark, [*vectors.items(), *edge_cases], DENSE)
    )
    result_df = nearest_neighbours(
        df.filter("vec_id % 10 = 0"), df, 12, block_rows=20, shard_rows=shard_rows
    )
    assert sorted(result_df.collect()) == brute_force_top_k(
        vectors, range(0, 450, 10), 12, dense_dot_product
    )


def test_search_without_queries_or_candidates_returns_no_rows(spark):
    for search, schema, vector in (
        (top_k_by_score, SPARSE, {1: 1}),
        (nearest_neighbours, DENSE, [1.0]),
    ):
        empty_df, one_row_df = create_local_dataframe(
            spark, [], schema
        ), create_local_dataframe(spark, [(1, vector)], schema)
        assert [
            search(*inputs, 3).count()
            for inputs in (
                (empty_df, one_row_df),
                (one_row_df, empty_df),
                (one_row_df, one_row_df),
            )
        ] == [0, 0, 0]


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.top_integer_scores, queries_sql.TOP_INTEGER_SCORES),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
    ],
    ids=["integer scores", "nearest embeddings"],
)
def test_queries_match_reference_sql(spark, medium_data, query, sql):
    assert_same_rows(
        query(spark, medium_data), run_sql(sql, medium_data), tolerance=1e-13
    )
