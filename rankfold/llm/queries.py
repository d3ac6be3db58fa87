"""Queries that run each corpus operator with its production settings on a full table in a data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding), each as ``NAME.parquet``. Vocabulary files
are read from ``tokenizer_dir``, which defaults to the environment variable ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.llm.byte_bpe import ByteBpe
from rankfold.llm.language_id import LanguageModel, fit_language_model
from rankfold.llm.licenses import scan_licenses
from rankfold.llm.maxscore import quantize_to_terms, top_k_by_score
from rankfold.llm.mixing import Mixture, MixtureConfig, Weights, measure
from rankfold.llm.neighbours import nearest_neighbours
from rankfold.llm.simhash import near_duplicate_groups
from rankfold.llm.token_counts import UnigramVocabulary
from rankfold.llm.toxicity import THRESHOLD, ToxicityModel, fit_toxicity_model
from rankfold.llm.warc import read_archives, resolve_revisits, write_archives
from rankfold.storage import scratch_folder

BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"

# Curated sources by domain. All other sources default to the web domain.
_CURATED_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6", "src7", "src8"),
    "news": ("src9", "src10", "src11", "src12", "src13"),
}
TRAINING_MIX = MixtureConfig(
    domain_of_source={
        source: domain
        for domain, sources in _CURATED_SOURCES.items()
        for source in sources
    },
    domains=Weights({"web": 40, "reference": 20, "books": 25, "news": 15}),
    languages=Weights({"en": 50, "de": 18, "fr": 18, "es": 14}, others=2),
    corpus_share=0.8,
    max_epochs=2,
    seed=42,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _vocabulary_file(name: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _is_toxicity_holdout() -> Column:
    return _in_fold(0, of=5)


def _is_language_holdout() -> Column:
    return _in_fold(1, of=3)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the most restrictive one."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back each page's record metadata."""
    pages = read_table(spark, data_dir, "pages")
    warc_dir = f"{scratch_folder(spark)}/archives"
    write_archives(
        pages.selectExpr("page_id", "url", "CAST(html AS binary) AS payload"),
        warc_dir,
        datetime.now(UTC),
    )
    records = resolve_revisits(read_archives(spark, warc_dir, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def top_integer_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 embeddings by inner product for every 50th id, quantizing components in steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_to_terms(F.col("embedding"), scale=256).alias("terms")
    )
    return top_k_by_score(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 embeddings by inner product for every 20th id."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def training_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per document and epoch sampled for ``TRAINING_MIX``, with its sort position in that epoch."""
    token_counts = measure(read_table(spark, data_dir, "documents"))
    sampled = Mixture(token_counts, TRAINING_MIX).draw(token_counts)
    domain = TRAINING_MIX.path()[0]
    position = TRAINING_MIX.position(F.col("doc_id"), F.col("epoch"))
    return sampled.select(
        "doc_id",
        domain.alias("domain"),
        "lang",
        "source",
        "n_tokens",
        "epoch",
        position.alias("position"),
    )


def unigram_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document, using the piece vocabulary's scores as a unigram model."""
    vocabulary = UnigramVocabulary.from_piece_model(
        spark, _vocabulary_file(PIECE_MODEL, tokenizer_dir)
    )
    return read_table(spark, data_dir, "documents").select(
        "doc_id", vocabulary.count_tokens("text").alias("n_tokens")
    )


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each row's byte-level BPE ``ids``, token count, and SHA-256 digests of the ids and the decoded text."""
    bpe = ByteBpe.from_rank_file(
        docs.sparkSession, _vocabulary_file(BYTE_BPE_RANKS, tokenizer_dir)
    )
    return docs.select("doc_id", bpe.round_trip("text").alias("coded")).selectExpr(
        "doc_id",
        "bigint(size(coded.ids)) AS n_tokens",
        "sha2(coded.packed_ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
        "coded.ids",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests for verifying that the round trip is lossless."""
    return encode_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the training split (four fifths of the labels)."""
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~_is_toxicity_holdout())
        .select("doc_id", "toxic")
    )
    return fit_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label, toxic spans and holdout flag."""
    prediction = toxicity_model(spark, data_dir).assess("text")
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", prediction.alias("found")
    )
    return scored.select(
        "doc_id",
        _is_toxicity_holdout().alias("held_out"),
        "found.score",
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        "found.toxic_words",
        "found.spans",
    )


def language_model(spark: SparkSession, data_dir: str) -> LanguageModel:
    """Fit the language identification model on the training split (two thirds of the documents)."""
    return fit_language_model(
        read_table(spark, data_dir, "documents").filter(~_is_language_holdout())
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, its margin as ``score``, and a low-confidence rejection flag."""
    prediction = language_model(spark, data_dir).predict("text")
    predicted = read_table(spark, data_dir, "documents").select(
        "doc_id", prediction.alias("found")
    )
    return predicted.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.margin").alias("score"),
        "found.rejected",
    )
