"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfold.functions.frames import create_local_dataframe
from rankfold.llm.batches import map_texts
from rankfold.operators.joins import collect_at_most

UNDETERMINED = "und"
MIN_MARGIN = 0.01

_PREDICTION_TYPE = pa.struct(
    {"lang": pa.string(), "margin": pa.float64(), "rejected": pa.bool_()}
)
# The lowest level that compares several candidate matches. Faster levels give much smaller margins.
_COMPRESSION_LEVEL = 5
_SAMPLE_SLOTS = 512
# Keep frames short so that matches come from the dictionary rather than from earlier in the frame.
_FRAME_BYTES = 2048
# Without compressible padding, a short frame is stored raw and has the same size under every dictionary.
_PADDING = bytes(32)
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


class LanguageModel:
    """A language identifier with one Zstandard raw-content dictionary per language, in tie-breaking order."""

    def __init__(self, spark: SparkSession, dictionaries: Mapping[str, bytes]):
        self.dictionaries = dict(dictionaries)
        self._shared = spark.sparkContext.broadcast(self.dictionaries)

    def predict(self, text: Column | str, min_margin: float = MIN_MARGIN) -> Column:
        """Predict the language of each full text, as a struct of ``lang``, ``margin`` and ``rejected``.

        The margin (0 to 1) is the fraction of bytes the best language saves over the second best, or over an
        empty dictionary if there is only one language. Predictions below ``min_margin`` keep their language
        but are marked rejected. Null, empty and letterless texts are rejected as ``und`` with margin 0, as
        are all texts if the model has no languages. Identical texts get identical predictions.
        """
        broadcast = self._shared
        return_type = "lang string, margin double, rejected boolean"
        return map_texts(
            text,
            lambda: _LanguageClassifier(broadcast.value, min_margin).predict,
            return_type,
        )

    def keep_identified(
        self, docs: DataFrame, min_margin: float = MIN_MARGIN
    ) -> DataFrame:
        """Filter out rows whose ``text`` prediction is rejected, preserving all columns."""
        return docs.filter(~self.predict("text", min_margin)["rejected"])


def fit_language_model(
    docs: DataFrame, dictionary_bytes: int = 1 << 16, max_languages: int = 256
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null language or no letters.

    Samples up to ``dictionary_bytes`` of distinct texts per language by hash, so duplicates count once.
    Ties go to the more frequent language. Raises an error if there are more than ``max_languages``.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("key"))
    slots = labelled.groupBy(
        "lang", F.pmod("key", F.lit(_SAMPLE_SLOTS)).alias("slot")
    ).agg(
        F.min("key").alias("key"),
        F.min_by(F.octet_length("text"), "key").alias("size"),
        F.count("*").alias("n_docs"),
    )
    description = f"sample slots, {_SAMPLE_SLOTS} for each language"
    doc_counts = {}
    remaining_bytes = {}
    sample_plan = []
    for lang, _, key, size, n_docs in sorted(
        collect_at_most(slots, max_languages * _SAMPLE_SLOTS, description)
    ):
        doc_counts[lang] = doc_counts.get(lang, 0) + n_docs
        # Cap each text's contribution so that no single text dominates the dictionary.
        n_bytes = min(
            size,
            remaining_bytes.setdefault(lang, dictionary_bytes),
            max(1, dictionary_bytes // 32),
        )
        if n_bytes:
            remaining_bytes[lang] -= n_bytes
            sample_plan.append((lang, key, n_bytes))
    if len(doc_counts) > max_languages:
        raise ValueError(f"Expected at most {max_languages} languages")

    spark = docs.sparkSession
    sampled = labelled.join(
        F.broadcast(
            create_local_dataframe(
                spark, sample_plan, "lang string, key long, taken int"
            )
        ),
        ["lang", "key"],
    )
    sample_rows = (
        sampled.select("lang", "key", F.left("text", "taken").alias("text"))
        .distinct()
        .collect()
    )
    content = {
        lang: b" ".join(_normalize_texts(pa.array([row.text for row in rows])))[
            :dictionary_bytes
        ]
        for lang, rows in groupby(sorted(sample_rows), key=lambda row: row.lang)
    }
    return LanguageModel(
        spark,
        {
            lang: content[lang]
            for lang in sorted(content, key=lambda lang: -doc_counts[lang])
        },
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Normalize to lowercase, single-spaced words, since case, digits and markup carry little language signal."""
    lowered = pc.utf8_lower(texts).cast(pa.binary()).to_pylist()
    return [b" ".join(text.translate(_LETTERS_ONLY).split()) for text in lowered]


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_FRAME_BYTES,
        dict_size=len(content),
        min_match=4,
        search_log=2,
    )
    dictionary = zstandard.ZstdCompressionDict(
        b"    " + content + b"    ", zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class _LanguageClassifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self._languages = list(dictionaries)
        self._compressors = [
            _build_compressor(content) for content in dictionaries.values()
        ]
        if len(dictionaries) == 1:
            self._compressors.append(_build_compressor(b""))
        self._min_margin = min_margin

    def predict(self, texts: pa.Array) -> pa.Array:
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        predictions = [
            (
                self._choose(text)
                if has_letter and self._languages
                else (UNDETERMINED, 0.0, True)
            )
            for text, has_letter in zip(_normalize_texts(texts), letter_mask)
        ]
        return pa.array(predictions, _PREDICTION_TYPE)

    def _choose(self, text: bytes) -> tuple[str, float, bool]:
        text = b" " + text + b" "
        frames = [
            text[start : start + _FRAME_BYTES] + _PADDING
            for start in range(0, len(text), _FRAME_BYTES)
        ]
        sizes = [
            sum(map(len, map(compressor.compress, frames)))
            for compressor in self._compressors
        ]
        best_index = sizes.index(min(sizes[: len(self._languages)]))
        best_size = sizes.pop(best_index)
        margin = max(0.0, 1 - best_size / min(sizes))
        return self._languages[best_index], margin, margin < self._min_margin
