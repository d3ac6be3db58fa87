"""Find toxic spans with a conditional random field, and score documents from its marginals."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from rankfold.llm.batches import build_list_array, map_texts
from rankfold.llm.crf import Tagger, fit_tagger
from rankfold.llm.weak_labels import distinct_text_mask, tag_cues
from rankfold.llm.words import WordBatch, WordSplitter

THRESHOLD = 0.5

# Noise floor subtracted from each marginal. Otherwise small marginals would add up and make any long text look toxic.
_BACKGROUND = 0.1
_PREDICTION_SCHEMA = "score double, toxic_words double, spans array<struct<start: int, end: int, probability: double>>"


class ToxicityModel:
    """A word tagger plus logistic regression coefficients that convert its output into a document score."""

    def __init__(self, spark: SparkSession, tagger: Tagger, coefficients: np.ndarray):
        self._shared = spark.sparkContext.broadcast((tagger, coefficients))

    def assess(self, text: Column | str) -> Column:
        """Score each text independently and without truncation, returning a struct column.

        - ``score``: the probability that the text is toxic, from 0 to 1.
        - ``toxic_words``: the expected number of toxic words.
        - ``spans``: runs of words predicted toxic, as character offsets (``end`` exclusive) and max probability.

        Null texts and texts with no words score 0 and have no spans.
        """
        return map_texts(
            text,
            lambda: _ToxicityScorer(*self._shared.value).assess,
            _PREDICTION_SCHEMA,
        )

    def keep_clean(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Filter to rows whose ``text`` scores below the threshold, preserving all columns."""
        return docs.filter(self.assess("text")["score"] < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_docs: int = 2500,
    sample_chars: int = 4_000_000,
) -> ToxicityModel:
    """Fit a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    If ``labels`` has a ``toxic_spans`` column (an array of ``start`` and ``end`` offsets), it provides the word
    labels. Otherwise words are weakly labeled using cues that distinguish toxic documents.

    Training uses a hash-based sample of full texts, capped at ``sample_docs`` documents and ``sample_chars``
    total characters per class. Null texts, ids and labels are ignored, duplicates count once, and conflicting
    labels resolve to toxic. If there are no toxic examples, every text scores 0.
    """
    rows, splitter = (
        _sample_labeled_docs(docs, labels, sample_docs, sample_chars),
        WordSplitter(),
    )
    is_toxic = np.array([row.toxic for row in rows], bool)
    is_distinct = distinct_text_mask(
        splitter.split([row.text for row in rows]), is_toxic
    )
    rows, is_toxic = [row for row, keep in zip(rows, is_distinct) if keep], is_toxic[
        is_distinct
    ]
    words = splitter.split([row.text for row in rows])
    tags = (
        _tag_spans(words, rows)
        if "toxic_spans" in labels.columns
        else tag_cues(words, is_toxic)
    )
    tagger = fit_tagger(words, tags)
    return ToxicityModel(
        docs.sparkSession,
        tagger,
        _fit_calibration(_document_features(words, tagger.marginals(words)), is_toxic),
    )


def _sample_labeled_docs(
    docs: DataFrame, labels: DataFrame, sample_docs: int, sample_chars: int
) -> list[Row]:
    spans = F.max("toxic_spans") if "toxic_spans" in labels.columns else F.lit(None)
    labeled = labels.dropna(subset=["toxic"]).groupBy("doc_id")
    labeled = labeled.agg(
        F.max(F.col("toxic").cast("boolean")).alias("toxic"), spans.alias("spans")
    )
    labeled = labeled.join(docs.select("doc_id"), "doc_id", "left_semi").withColumn(
        "draw", F.xxhash64("doc_id")
    )
    clean, toxic = (
        labeled.filter(F.col("toxic") == label).orderBy("draw").limit(sample_docs)
        for label in (False, True)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(clean.union(toxic)), "doc_id"
    )
    texts = texts.filter(F.octet_length("text") <= sample_chars).groupBy(
        "toxic", "text"
    )
    texts = texts.agg(
        F.min("draw").alias("draw"), F.min_by("spans", "draw").alias("spans")
    )
    cumulative_chars = F.sum(F.length("text")).over(
        Window.partitionBy("toxic").orderBy("draw")
    )
    rows = (
        texts.withColumn("used", cumulative_chars)
        .filter(F.col("used") <= sample_chars)
        .collect()
    )
    return sorted(rows, key=lambda row: (row.draw, row.text))


def _tag_spans(words: WordBatch, rows: list[Row]) -> np.ndarray:
    tags = np.zeros(len(words.whole), bool)
    for row, word_slice in zip(rows, map(slice, words.first, words.first[1:])):
        for span in row.spans or ():
            if span and None not in (span.start, span.end):
                tags[word_slice] |= (words.starts[word_slice] < span.end) & (
                    span.start < words.ends[word_slice]
                )
    return tags


def _document_features(words: WordBatch, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, max marginal, and log1p of the expected toxic word count and percentage."""
    max_marginals = np.zeros(len(words.counts))
    np.maximum.at(max_marginals, words.owners, marginals)
    excess = words.sum_by_text((marginals - _BACKGROUND).clip(0))
    percentage = 100 * excess / words.counts.clip(1)
    return np.column_stack(
        [
            np.ones(len(max_marginals)),
            max_marginals,
            np.log1p(excess),
            np.log1p(percentage),
        ]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_calibration(
    features: np.ndarray, is_toxic: np.ndarray, l2_penalty: float = 0.5
) -> np.ndarray:
    """Fit an L2-regularized logistic regression using Newton's method."""
    coefficients = np.zeros(features.shape[1])
    if not is_toxic.any():
        return np.append(-np.inf, coefficients[1:])
    for _ in range(30):
        probs = _sigmoid(features @ coefficients)
        hessian = (features.T * (probs * (1 - probs))) @ features + l2_penalty * np.eye(
            len(coefficients)
        )
        coefficients += np.linalg.solve(
            hessian, features.T @ (is_toxic - probs) - l2_penalty * coefficients
        )
    return coefficients


class _ToxicityScorer:
    def __init__(self, tagger: Tagger, coefficients: np.ndarray):
        self._tagger = tagger
        self._coefficients = coefficients
        self._splitter = WordSplitter()

    def assess(self, texts: pa.Array) -> pa.StructArray:
        words = self._splitter.split(texts.to_pylist())
        marginals = self._tagger.marginals(words)
        scores = _sigmoid(
            (_document_features(words, marginals) * self._coefficients).sum(axis=1)
        ) * (words.counts > 0)
        columns = [
            _round_scores(scores),
            _round_scores(words.sum_by_text(marginals)),
            _spans(words, marginals),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "toxic_words", "spans"])


def _round_scores(values: np.ndarray) -> np.ndarray:
    """Round off floating-point noise, which varies with a text's position in its batch."""
    return values.round(8)


def _spans(words: WordBatch, marginals: np.ndarray) -> pa.ListArray:
    in_span = marginals >= 0.5
    extends_span = in_span & np.roll(in_span, 1) & words.continues
    first_words = np.flatnonzero(in_span & ~extends_span)
    last_words = np.flatnonzero(in_span & ~np.roll(extends_span, -1))
    max_marginals = _round_scores(np.maximum.reduceat(marginals, first_words))
    fields = [
        words.starts[first_words].astype(np.int32),
        words.ends[last_words].astype(np.int32),
        max_marginals,
    ]
    spans = pa.StructArray.from_arrays(fields, ["start", "end", "probability"])
    return build_list_array(np.searchsorted(first_words, words.first), spans)
