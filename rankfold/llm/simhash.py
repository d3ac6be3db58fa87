"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfold.llm.batches import map_texts
from rankfold.llm.components import find_connected_components
from rankfold.llm.hamming_join import find_spanning_edges
from rankfold.operators.joins import broadcast_if_small
from rankfold.storage import materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

# Largest batch size for which the per-bit counts cannot overflow uint16.
_SHINGLES_PER_BATCH = 2**16 - 1


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of each full text as a signed long.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A bit is 1 if it is set in the XXH64 of more
    than half of the shingles, including duplicates. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null texts and texts with no words have fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, lambda: fingerprint_batch, "long")


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row (``doc_id``, ``text``).

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Each connected component
    is identified by its smallest ``doc_id``. Null and empty texts have fingerprint 0 and are matched normally.
    Duplicate rows get the same result. Rows with a null id add no edges and get a null ``component_id``.
    Empty input produces empty output.

    Texts are read once and never shuffled. Fingerprints are deduplicated before they are compared.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    with_ids = fingerprints.filter("doc_id IS NOT NULL")
    nodes = materialize(
        with_ids.groupBy("fingerprint").agg(F.min("doc_id").cast("long").alias("id"))
    )
    roots = find_connected_components(find_spanning_edges(nodes, max_distance))
    labels = nodes.join(roots, F.col("id") == F.col("node"), "left")
    labels = labels.select(
        "fingerprint", F.coalesce("root", "id").alias("component_id")
    )
    # Both sides get a new shuffle, which lets adaptive query execution (AQE) split skewed fingerprint partitions.
    labeled = fingerprints.join(labels, "fingerprint", "left")
    return labeled.selectExpr(
        "doc_id",
        "fingerprint",
        "IF(doc_id IS NULL, NULL, component_id) AS component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, preserving all columns.

    Repeated rows are deduplicated, and rows with a null id are dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id IS NOT NULL"
    )
    by_id = groups.groupBy("doc_id").agg(
        F.expr("bool_or(doc_id = component_id) AS stays"), F.count("*").alias("n")
    )
    affected = materialize(by_id.filter("n > 1 OR NOT stays"))
    n_affected, n_repeated = affected.agg(F.count("*"), F.count_if("stays")).first()
    drop_ids = broadcast_if_small(affected.select("doc_id"), n_affected)
    unique_docs = docs.filter("doc_id IS NOT NULL").join(
        drop_ids, docs["doc_id"] == drop_ids["doc_id"], "left_anti"
    )
    if not n_repeated:
        return unique_docs
    repeated_ids = broadcast_if_small(
        affected.filter("stays").select("doc_id"), n_repeated
    )
    return unique_docs.union(
        docs.join(
            repeated_ids, docs["doc_id"] == repeated_ids["doc_id"], "left_semi"
        ).dropDuplicates(["doc_id"])
    )
