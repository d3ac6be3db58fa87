"""Turn raw documents into tokenized training data.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the full output of the previous stage and
``sf_dir`` is the data directory used to train the two classifiers. All stages except the last preserve
the input columns, regardless of their names. Texts are never truncated, and empty input yields empty output.

The stages lower the session's Arrow batch size unless it has been set explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rankfold.llm.mixing import Mixture, measure
from rankfold.llm.queries import (
    TRAINING_MIX,
    encode_documents,
    language_model,
    read_table,
    toxicity_model,
)
from rankfold.llm.simhash import drop_near_duplicates
from rankfold.storage import materialize

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size. Default batches use tens of MB of off-heap memory, which executors release slowly."""
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "2m")


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, letterless and language-ambiguous texts. Duplicates get the same result."""
    _limit_arrow_batch_size(spark)
    return language_model(spark, sf_dir).keep_identified(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts with a toxicity score >= 0.5. Null and empty texts are kept; duplicates get the same result."""
    _limit_arrow_batch_size(spark)
    return toxicity_model(spark, sf_dir).keep_clean(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Null and empty texts form one cluster."""
    _limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix, emitting a row once per epoch that includes it. Null names get the default weights."""
    return Mixture(measure(docs), TRAINING_MIX).draw(docs, epoch_column=None)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests of the ids and the decoded text. Null text is treated as empty."""
    _limit_arrow_batch_size(spark)
    return encode_documents(docs)


STAGES = [
    ("language_id", filter_by_language),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, writing each result as Parquet for the next one to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
