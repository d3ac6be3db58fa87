"""Test every corpus pipeline stage on sample documents, edge cases and empty input."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest

import corpus_pipeline
from rankfold.functions.frames import create_local_dataframe
from rankfold.llm.queries import read_table
from rankfold.storage import materialize
from tests.llm.samples import EDGE_CASE_TEXTS, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_pipeline_stages(spark, docs, data_dir) -> list[list]:
    columns, results = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, data_dir))
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(
    spark, medium_data, sample_documents
):
    docs = read_table(spark, medium_data, "documents")
    identified, non_toxic, deduped, mixed, encoded = run_pipeline_stages(
        spark, docs, medium_data
    )
    assert 0.98 * len(sample_documents) < len(identified) and set(identified) > set(
        non_toxic
    ) > set(deduped) > set(mixed)

    labels = dict(
        read_table(spark, medium_data, "labels").select("doc_id", "toxic").collect()
    )
    counts_before, counts_after = (
        Counter(labels.get(row.doc_id) for row in rows)
        for rows in (identified, non_toxic)
    )
    assert (
        counts_after[1] < 0.15 * counts_before[1]
        and counts_after[0] > 0.98 * counts_before[0]
    )

    assert (
        0.9 * len({row.text for row in non_toxic})
        < len({row.text for row in deduped})
        == len(deduped)
    )
    digests = sorted(
        (row.doc_id, hashlib.sha256(row.text.encode()).hexdigest()) for row in mixed
    )
    assert sorted((row.doc_id, row.decoded_sha256) for row in encoded) == digests
    assert sorted(corpus_pipeline.run(spark, medium_data).collect()) == sorted(encoded)


@pytest.mark.parametrize(
    "name, stage",
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stages_handle_edge_case_rows(spark, small_data, name, stage):
    rows = [
        (i, text, None, "src1" if i % 2 else None, None)
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs = with_conflicting_columns(
        create_local_dataframe(spark, [*rows, rows[0], (None,) * 5], SCHEMA)
    )
    result_df = stage(spark, docs, small_data)
    assert name == "byte_bpe" or result_df.columns == docs.columns
    # doc_id 0 is a duplicated row with null text; mixing samples both copies for the same number of epochs.
    allowed_counts = {
        "language_id": [0],
        "simhash_near_dedup": [1],
        "source_mixing": [0, 2, 4],
    }.get(name, [2])
    assert [row.doc_id for row in result_df.collect()].count(0) in allowed_counts


def test_empty_input_returns_no_rows(spark, tmp_path):
    for name, schema in (("documents", SCHEMA), ("labels", "doc_id long, toxic int")):
        create_local_dataframe(spark, [], schema).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
