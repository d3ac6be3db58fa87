"""Tests for the byte format and lossless round trips of deduplicated WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from datetime import UTC, datetime
from pathlib import Path

import pytest

from rankfold.functions.frames import create_local_dataframe
from rankfold.llm import queries
from rankfold.llm.warc import read_archives, resolve_revisits, write_archives
from rankfold.llm.warc_format import Capture, format_record, parse_records
from rankfold.settings import BROADCAST_ROWS_SETTING
from tests.llm.samples import with_conflicting_columns
from tests.support import session_settings

SCHEMA = "page_id long, url string, payload binary"
CAPTURE_TIME = datetime(2024, 5, 6, 12, tzinfo=UTC)
# Synthetic captures, including a payload and a URL that mimic WARC record framing.
CAPTURES = [
    (7, "https://a.example/copy", b"<p>same</p>"),
    (2, "https://a.example/first", b"<p>same</p>"),
    (None, "https://a.example/anonymous", b"<p>same</p>"),
    (3, None, None),
    (4, "", b""),
    (
        5,
        "https://ü.example/a b\r\nWARC-Type: revisit",
        b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (6, "https://a.example/bytes", bytes(range(256))),
    (8, "https://a.example/large", b"x" * 17_000_000),
    (2, "https://a.example/first", b"<p>same</p>"),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archive(spark, captures, tmp_path) -> str:
    archive_dir = f"{tmp_path}/archives"
    write_archives(
        with_conflicting_columns(
            create_local_dataframe(spark, captures, SCHEMA)
        ).repartition(3),
        archive_dir,
        CAPTURE_TIME,
    )
    return archive_dir


@pytest.mark.parametrize("broadcast_rows", [1000, -1], ids=["broadcast", "shuffled"])
def test_round_trip_preserves_payloads(spark, tmp_path, broadcast_rows):
    with session_settings(
        spark,
        {
            BROADCAST_ROWS_SETTING: broadcast_rows,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        rows = resolve_revisits(
            read_archives(spark, write_archive(spark, CAPTURES, tmp_path))
        ).collect()
    payloads = {page_id: payload or b"" for page_id, _, payload in CAPTURES}
    assert len(rows) == len(CAPTURES)
    for row in rows:
        payload, original_id = payloads[row.page_id], {7: 2, None: 2, 4: 3}.get(
            row.page_id
        )
        assert (row.payload, row.payload_bytes, row.payload_digest) == (
            payload,
            len(payload),
            digest(payload),
        )
        assert (row.record_type, row.refers_to) == (
            "revisit" if original_id else "response",
            original_id,
        )
        assert row.date == "2024-05-06T12:00:00Z" and row.url.isascii()


def test_each_record_is_a_gzip_member_and_payloads_are_deduplicated(spark, tmp_path):
    records = []
    for path in Path(write_archive(spark, CAPTURES[:7], tmp_path)).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            records.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    assert len(records) == 7 and b"".join(records).count(b"<p>same</p>") == 1
    for record in records:
        header, _, block = record.removesuffix(b"\r\n\r\n").partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, len(fields), int(fields["Content-Length"])) == (
            "WARC/1.1",
            len(lines),
            len(block),
        )
        assert fields["WARC-Block-Digest"] == f"sha1:{digest(block)}"
        assert (
            ("WARC-Refers-To" in fields)
            == ("WARC-Profile" in fields)
            == (fields["WARC-Type"] == "revisit")
        )


def test_large_partition_is_split_into_multiple_archives(spark, tmp_path):
    archive_dir = tmp_path / "archives"
    write_archives(
        create_local_dataframe(spark, CAPTURES[:7], SCHEMA).coalesce(1),
        str(archive_dir),
        CAPTURE_TIME,
        records_per_archive=3,
    )
    assert sorted(
        len(list(parse_records(path.read_bytes())))
        for path in archive_dir.glob("*.warc.gz")
    ) == [1, 3, 3]
    rows = resolve_revisits(read_archives(spark, str(archive_dir))).collect()
    assert {row.page_id: row.payload for row in rows} == {
        page_id: payload or b"" for page_id, _, payload in CAPTURES[:7]
    }


def test_reads_uncompressed_archive_with_warcinfo_and_orphaned_revisit(spark, tmp_path):
    orphaned_revisit = format_record(
        Capture(2, "b"), b"lost", Capture(1, "a"), "2024-01-01T00:00:00Z", "text/plain"
    )
    warcinfo = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(warcinfo + orphaned_revisit)
    [row] = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    assert (row.page_id, row.payload_digest, row.payload, row.refers_to) == (
        2,
        digest(b"lost"),
        None,
        None,
    )


def test_corrupt_archive_raises():
    # Deliberately truncate the record.
    record = format_record(
        Capture(1, "a"), b"payload", None, "2024-01-01T00:00:00Z", "text/plain"
    )[:-6]
    for corrupt_archive in (record, gzip.compress(record), b"not an archive"):
        with pytest.raises(ValueError):
            list(parse_records(corrupt_archive))


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        resolve_revisits(
            read_archives(spark, write_archive(spark, [], tmp_path))
        ).count()
        == 0
    )


def test_archived_pages_query_with_one_third_duplicates(spark, medium_data, tmp_path):
    html_expr = "CASE WHEN page_id % 3 = 1 THEN 'Größe' WHEN page_id % 50 > 0 THEN html END AS html"
    pages_df = queries.read_table(spark, medium_data, "pages").selectExpr(
        "page_id", "url", html_expr
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    first_id_by_payload, expected = {}, []
    for page_id, _, text in sorted(pages_df.collect()):
        payload = (text or "").encode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        record_fields = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(payload), digest(payload), *record_fields))
    assert sorted(queries.archived_pages(spark, str(tmp_path)).collect()) == expected
