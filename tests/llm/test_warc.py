"""Test WARC round trips, compatibility with other writers, and handling of corrupt records."""

import base64
import gzip
import hashlib
import io
import random
import tracemalloc
from collections import Counter

import pytest
from pyspark.errors import PySparkException

from demandprep.errors import InputError
from demandprep.llm import queries, tables, warc
from tests.llm.support import count_rows
from tests.support import make_df

PAGES_DDL = "page_id long, url string, html string, payload string, content string"
# Synthetic pages, including a payload that mimics a WARC record and a URL that mimics a header field.
PAGES = [
    (9, "https://a.example/", "<p>same é</p>"),
    (2, "https://b.example/", "<p>same é</p>"),
    (None, "https://c.example/", "<p>same é</p>"),
    (4, None, None),
    (5, "", ""),
    (
        6,
        "https://d.example/ü\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    *[(-7, "https://e.example/", random.Random(0).randbytes(300_000).hex())] * 2,
]


def make_pages_df(spark, rows):
    return make_df(spark, PAGES_DDL, [(*row, "mine", "mine") for row in rows]).coalesce(
        3
    )


def make_gzip_member(block, *fields, length=None):
    header_lines = [
        "WARC/1.0",
        "WARC-Type: resource",
        f"content-length: {length or len(block)}",
        *fields,
    ]
    return gzip.compress(
        "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", mtime=0
    )


@pytest.mark.parametrize("broadcast_bytes", [0, tables.MAX_BROADCAST_BYTES])
def test_pages_round_trip_as_response_and_revisit_records(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", broadcast_bytes)

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        canonical_id = min(
            other_id
            for other_id, _, text in PAGES
            if (text or "") == (html or "") and other_id is not None
        )
        type_and_ref = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        return (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        )

    make_pages_df(spark, PAGES).write.parquet(str(tmp_path / "pages.parquet"))
    archive_dir = tmp_path / "web archives"
    archived_df = queries.archived_pages(spark, str(tmp_path), str(archive_dir))
    assert count_rows(archived_df) == Counter(
        build_expected_row(*page) for page in PAGES
    )

    records = warc.read_archives(spark, str(archive_dir)).collect()
    payloads = {record.record_id: record.payload for record in records}
    restored = {
        r.page_id: payloads[r.refers_to_record or r.record_id].decode() for r in records
    }
    assert restored == {page_id: html or "" for page_id, _, html in PAGES}
    assert {r.url for r in records} >= {
        "about:blank",
        "https://d.example/%C3%BC%0D%0AWARC-Type:%20revisit",
    }
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in archive_dir.iterdir()
    )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    archives = warc.write_archives(
        make_pages_df(spark, PAGES), str(tmp_path), min_revisit_bytes=1
    ).collect()
    assert {a.file: a.n_bytes for a in archives} == {
        f.name: f.stat().st_size for f in tmp_path.iterdir()
    }
    revisits_df = warc.read_archives(spark, str(tmp_path)).filter(
        "record_type = 'revisit'"
    )
    assert count_rows(revisits_df, "page_id") == Counter([(9,), (None,)])


def test_empty_input_writes_no_records(spark, tmp_path):
    assert warc.write_archives(make_pages_df(spark, []), str(tmp_path)).isEmpty()
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()


def test_rejects_non_empty_output_directory(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(InputError, match="not empty"):
        warc.write_archives(make_pages_df(spark, PAGES), str(tmp_path))


@pytest.mark.parametrize("inflate_bytes", [1, 5, 4096])
@pytest.mark.parametrize("read_bytes", [1, 7, 4096])
def test_reader_resumes_after_corrupt_records(monkeypatch, read_bytes, inflate_bytes):
    monkeypatch.setattr(warc, "READ_BYTES", read_bytes)
    monkeypatch.setattr(warc, "INFLATE_BYTES", inflate_bytes)
    digest = hashlib.sha256(b"intact").hexdigest()
    valid_member = make_gzip_member(
        b"intact", f"WARC-Block-Digest:\r\n sha256:{digest}"
    )
    # Synthetic gzip members, some deliberately corrupted, paired with their expected status.
    members = [
        (valid_member, "ok"),
        (
            make_gzip_member(b"edited", f"WARC-Block-Digest: sha256:{digest}"),
            "digest_mismatch",
        ),
        (
            make_gzip_member(b"edited", f"WARC-Payload-Digest: sha256:{digest}"),
            "digest_mismatch",
        ),
        (make_gzip_member(b"intact", length=99), "bad_framing"),
        (make_gzip_member(b"intact", length=2), "bad_framing"),
        (valid_member[:-8] + bytes(8), "bad_gzip"),
        (valid_member, "ok"),
        (b"not gzip", "bad_gzip"),
        (valid_member, "ok"),
        (valid_member[:40], "bad_gzip"),
    ]
    records = list(
        warc.read_records(io.BytesIO(b"".join(content for content, _ in members)))
    )
    assert [record.status for record in records] == [status for _, status in members]
    assert [record.offset for record in records] == [
        sum(len(m[0]) for m in members[:n]) for n in range(10)
    ]


@pytest.mark.parametrize(
    "start",
    [b"", gzip.decompress(make_gzip_member(b"first"))],
    ids=["no record", "a record"],
)
def test_member_exceeding_declared_length_uses_bounded_memory(start):
    # A synthetic gzip member that decompresses to 64 MB.
    archive = io.BytesIO(
        gzip.compress(start + bytes(64 << 20), 1) + make_gzip_member(b"next")
    )
    tracemalloc.start()
    try:
        records = list(warc.read_records(archive))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [(record.status, record.payload) for record in records] == [
        ("bad_framing", None),
        ("ok", b"next"),
    ]
    assert peak_bytes < 8 << 20


def test_large_record_matching_declared_length_is_read_in_full():
    block = b"long " * warc.INFLATE_BYTES
    assert [
        record.payload
        for record in warc.read_records(io.BytesIO(make_gzip_member(block) * 2))
    ] == [block] * 2


def test_strict_mode_raises_on_corrupt_archive(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        make_gzip_member(b"made up and cut short")[:-3]
    )
    with pytest.raises(PySparkException, match="bad_gzip at byte 0"):
        warc.read_archives(spark, str(tmp_path), strict=True).collect()
