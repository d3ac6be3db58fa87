"""Test every column function on all-null batches and invalid UTF-8."""

from __future__ import annotations

import pytest

from rankfold.llm import queries
from rankfold.llm.byte_bpe import ByteBpe, build_byte_alphabet
from rankfold.llm.language_id import LanguageModel
from rankfold.llm.simhash import fingerprint
from rankfold.llm.token_counts import UnigramVocabulary


@pytest.fixture(scope="module")
def results(spark, small_data):
    bpe = ByteBpe(spark, build_byte_alphabet())
    functions = [
        bpe.encode,
        bpe.round_trip,
        UnigramVocabulary(spark, {"a": -1.0}, True).count_tokens,
        LanguageModel(spark, {"one": b"a", "other": b"b"}).predict,
        queries.toxicity_model(spark, small_data).assess,
        fingerprint,
    ]
    columns = [function("text") for function in functions]
    return (
        lambda sql: spark.range(2, numPartitions=1)
        .selectExpr(f"string({sql}) AS text")
        .select(columns)
        .collect()
    )


def test_all_null_batch_is_treated_as_empty_strings(results):
    assert results("NULL") == results("''")


def test_invalid_utf8_decodes_to_replacement_character(results):
    # Deliberately invalid UTF-8: the byte 0xFF between two letters.
    assert results("X'61FF62'") == results("X'61EFBFBD62'")
