"""Write web pages as deduplicated WARC archives, read them back, and resolve their revisit records."""

from __future__ import annotations

import gzip
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rankfold.concurrency import map_concurrently
from rankfold.llm.batches import slice_by_bytes
from rankfold.llm.warc_format import (
    PAGE_ID_FIELD,
    RESPONSE,
    REVISIT,
    Capture,
    format_record,
    parse_records,
    sha1_base32,
)
from rankfold.operators.joins import broadcast_if_small
from rankfold.storage import materialize
from rankfold.storage.files import Folder

_RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "refers_to_record": pa.string(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)
_GZIP_LEVEL = 1
_RECORDS_PER_BATCH = 256
_PAYLOAD_BYTES_PER_BATCH = 4 << 20
# On an object store a rename is a slow remote copy.
_CONCURRENT_RENAMES = 32
# Approximate row size in bytes assumed by the row-based broadcast threshold.
_SUMMARY_ROW_BYTES = 80


def mark_revisits(captures: DataFrame) -> DataFrame:
    """Add an ``original`` column that links each duplicate payload to the capture it revisits.

    Expects ``page_id``, ``url`` and a binary ``payload``. Among rows with identical payloads, the one with the
    smallest id (then url; null ids last) is the response and has a null ``original``. Null payloads are treated
    as empty. Exact duplicate rows are considered the same capture and get the same result.

    Only headers are shuffled by digest, after partial aggregation. Payloads are not shuffled unless there are
    too many duplicate digests to broadcast; adaptive query execution (AQE) then splits skewed partitions.
    """
    payload = F.coalesce("payload", F.lit(b""))
    hashed = captures.select(
        F.col("page_id").cast("long"),
        "url",
        payload.alias("payload"),
        F.unhex(F.sha1(payload)).alias("digest"),
    )
    header = F.struct("page_id", "url")
    by_digest = hashed.groupBy("digest").agg(
        F.min_by(header, F.struct(F.isnull("page_id"), header)).alias("original"),
        F.count("*").alias("n"),
    )
    duplicates = materialize(by_digest.where("n > 1").drop("n"))
    size = duplicates.agg(
        F.count("*")
        + F.coalesce(F.sum(F.length("original.url")), F.lit(0)) / _SUMMARY_ROW_BYTES
    )
    joined = hashed.join(
        broadcast_if_small(duplicates, size.first()[0]), "digest", "left"
    )
    return joined.select(
        "page_id",
        "url",
        "payload",
        F.nullif(F.col("original"), header).alias("original"),
    )


def write_archives(
    captures: DataFrame,
    path: str,
    captured_at: datetime,
    media_type: str = "text/html; charset=utf-8",
    records_per_archive: int = 10_000,
) -> None:
    """Write one record per capture, with newly generated headers, to ``*.warc.gz`` files under ``path``.

    The output directory must not already exist.
    ``mark_revisits`` determines which records keep their payload. Each record is a separate gzip member.
    A null url becomes ``about:blank``, and characters that are invalid in a header are percent-encoded.
    Readers load entire files, so each task rolls over to a new file after ``records_per_archive`` records.
    """
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    members = mark_revisits(captures).mapInArrow(
        lambda batches: _encode_gzip_members(batches, date, media_type), "member binary"
    )
    # Use Spark's text writer for its commit protocol and file system support. It writes bytes unchanged and appends
    # a separator to each row, so each member's trailing zero byte is stripped and written as the separator.
    writer = members.select(F.col("member").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(path, compression="none", lineSep="\0")
    output_dir = Folder(captures.sparkSession, path)

    def rename_to_warc(name: str) -> None:
        output_dir.rename(name, name.removesuffix(".txt") + ".warc.gz")

    list(
        map_concurrently(
            captures.sparkSession,
            rename_to_warc,
            output_dir.matching("part-*.txt"),
            _CONCURRENT_RENAMES,
        )
    )


def _encode_gzip_members(
    batches: Iterator[pa.RecordBatch], date: str, media_type: str
) -> Iterator[pa.RecordBatch]:
    def encode_row(
        page_id: int | None, url: str | None, payload: bytes, original: dict | None
    ) -> bytes:
        record = format_record(
            Capture(page_id, url),
            payload,
            original and Capture(**original),
            date,
            media_type,
        )
        compressed = gzip.compress(record, _GZIP_LEVEL, mtime=0)
        # A gzip member ends with the high byte of its uncompressed size. That byte is nonzero for records of
        # 16 MiB or more, so append an empty member to get a trailing zero.
        return (
            compressed + gzip.compress(b"", mtime=0) if compressed[-1] else compressed
        )[:-1]

    for batch in batches:
        for chunk in slice_by_bytes(batch, pc.binary_length(batch["payload"])):
            yield pa.record_batch(
                [
                    pa.array(
                        [encode_row(**row) for row in chunk.to_pylist()], pa.binary()
                    )
                ],
                ["member"],
            )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read a directory's ``*.warc`` and ``*.warc.gz`` files into one row per response or revisit record.

    For responses, ``payload_digest`` (base32 SHA-1) and ``payload_bytes`` are computed from the payload. Revisits
    use the digest in their header and have a null length. Each task holds one file at a time, still compressed.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = (
            content.as_py() for batch in batches for content in batch["content"]
        )
        for rows in _chunk_by_payload_size(
            row for archive in archives for row in _rows(archive, with_payloads)
        ):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=_RECORD_SCHEMA)

    return files.select("content").mapInArrow(parse, from_arrow_schema(_RECORD_SCHEMA))


def _chunk_by_payload_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Chunk rows by count and payload (last field) size. A chunk may exceed the byte limit by at most one payload."""
    chunk, chunk_bytes = [], 0
    for row in rows:
        chunk.append(row)
        chunk_bytes += len(row[-1] or b"")
        if len(chunk) == _RECORDS_PER_BATCH or chunk_bytes >= _PAYLOAD_BYTES_PER_BATCH:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _rows(archive: bytes, with_payloads: bool) -> Iterator[tuple]:
    for headers, payload in parse_records(archive):
        record_type = headers.get("warc-type")
        page_id = headers.get(PAGE_ID_FIELD.lower())
        if record_type == RESPONSE:
            content = (
                sha1_base32(payload),
                len(payload),
                payload if with_payloads else None,
            )
        elif record_type == REVISIT:
            content = (
                headers.get("warc-payload-digest", "").removeprefix("sha1:"),
                None,
                None,
            )
        else:
            continue
        metadata = map(headers.get, ("warc-target-uri", "warc-date", "warc-refers-to"))
        yield headers.get("warc-record-id"), record_type, (
            int(page_id) if page_id else None
        ), *metadata, *content


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit from ``read_archives`` to its original's payload, length and page id (``refers_to``).

    The original is the response matching the record id and digest that the revisit references. Unmatched
    revisits have nulls in all three columns. Responses pass through with a null ``refers_to``.
    """
    records = materialize(records)
    responses = records.where(F.col("record_type") == RESPONSE)
    join_keys = ["payload_digest", "refers_to_record"]
    revisits = records.where(F.col("record_type") == REVISIT).drop(
        "payload", "payload_bytes"
    )
    originals = responses.selectExpr(
        "payload_digest",
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload",
        "payload_bytes",
    )
    # Materialize so that the join reshuffles both sides and AQE can handle skew from heavily revisited originals.
    referenced = materialize(
        originals.join(
            revisits.select(join_keys).distinct(), join_keys, "left_semi"
        ).dropDuplicates(join_keys)
    )
    return responses.unionByName(
        revisits.join(referenced, join_keys, "left"), allowMissingColumns=True
    )
