"""Test language identification on held-out documents and edge cases."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from rankfold.functions.frames import create_local_dataframe
from rankfold.llm import queries
from rankfold.llm.language_id import LanguageModel, fit_language_model
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_on_texts,
    with_conflicting_columns,
)

SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark, medium_data):
    return queries.language_model(spark, medium_data)


def test_held_out_accuracy(spark, medium_data, sample_documents):
    pairs = list(
        zip(
            sorted(queries.language_predictions(spark, medium_data).collect()),
            sample_documents,
            strict=True,
        )
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1)
        and 0 <= row.score <= 1
        for row, _ in pairs
    )
    is_correct = [row.lang_pred == doc["lang"] for row, doc in pairs if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)
    assert sum(row.rejected for row, _ in pairs) < 0.01 * len(pairs)


def test_held_out_labels_do_not_leak_into_training(spark, medium_data, model, tmp_path):
    masked_lang = F.expr("IF(crc32(string(doc_id)) % 3 = 1, 'leak', lang)")
    relabeled_df = (
        queries.read_table(spark, medium_data, "documents")
        .withColumn("lang", masked_lang)
        .repartition(3)
    )
    relabeled_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert (
        queries.language_model(spark, str(tmp_path)).dictionaries == model.dictionaries
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    for text, row in zip(
        EDGE_CASE_TEXTS,
        evaluate_on_texts(spark, EDGE_CASE_TEXTS, model.predict("text")),
        strict=True,
    ):
        if any(map(str.isalpha, text or "")):
            assert row.lang in model.dictionaries
        else:
            assert tuple(row) == ("und", 0.0, True)


def test_unknown_script_is_rejected(spark, model):
    greek = "Το γρήγορο καφέ σκυλί πηδά πάνω από την τεμπέλα αλεπού κάθε πρωί."
    [row] = evaluate_on_texts(spark, [greek], model.predict("text"))
    assert row.rejected


def test_prediction_uses_full_text(spark, model, sample_documents):
    english, german = (
        " ".join(doc["text"] for doc in sample_documents if doc["lang"] == lang)
        for lang in ("en", "de")
    )
    assert evaluate_on_texts(
        spark, [english[:30_000] + german[:150_000]], model.predict("text")["lang"]
    ) == ["de"]


def test_ties_resolve_to_more_frequent_language_and_are_rejected(spark):
    rows = [
        ("same words", "rare"),
        *[("same words", "usual")] * 3,
        (None, "none"),
        ("123", "digits"),
        ("text", None),
    ]
    tied_model = fit_language_model(
        with_conflicting_columns(create_local_dataframe(spark, rows, SCHEMA))
    )
    assert list(tied_model.dictionaries.items()) == [
        ("usual", b"same words"),
        ("rare", b"same words"),
    ]
    assert evaluate_on_texts(spark, ["same words"], tied_model.predict("text")) == [
        ("usual", 0.0, True)
    ]


def test_enforces_dictionary_size_and_language_limits(spark, medium_data):
    docs = queries.read_table(spark, medium_data, "documents")
    assert all(
        0 < len(content) <= 640
        for content in fit_language_model(docs, 640).dictionaries.values()
    )
    with pytest.raises(ValueError, match="at most"):
        fit_language_model(docs, max_languages=3)


def test_single_language_and_untrained_models(spark):
    single_lang_model = LanguageModel(spark, {"only": b"the very words of the text"})
    assert evaluate_on_texts(
        spark,
        ["The very words of the text."],
        single_lang_model.predict("text")["rejected"],
    ) == [False]
    untrained_model = fit_language_model(create_local_dataframe(spark, [], SCHEMA))
    assert evaluate_on_texts(spark, ["words"], untrained_model.predict("text")) == [
        ("und", 0.0, True)
    ]
    assert untrained_model.keep_identified(make_documents_df(spark, [])).count() == 0
