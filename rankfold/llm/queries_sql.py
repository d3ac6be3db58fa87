"""Brute-force DuckDB reference queries used to verify vector search results in tests."""

from __future__ import annotations

_IS_FINITE_SQL = (
    "len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
)


def _build_top_k_sql(vectors_sql: str, score_type: str, every: int, k: int) -> str:
    return f"""
    WITH vectors AS ({vectors_sql}),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::{score_type} AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id WHERE q.vec_id % {every} = 0
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= {k}
    """


TOP_INTEGER_SCORES = _build_top_k_sql(
    f"SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS v FROM embeddings WHERE {_IS_FINITE_SQL}",
    "BIGINT",
    every=50,
    k=5,
)

NEAREST_EMBEDDINGS = _build_top_k_sql(
    f"""SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE {_IS_FINITE_SQL} AND len(list_filter(embedding, lambda x: x <> 0)) > 0""",
    "DOUBLE",
    every=20,
    k=20,
)
