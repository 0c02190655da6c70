"""Write, read and verify web archives (WARC 1.1, ISO 28500) with one gzip member per record."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandprep.llm import files
from demandprep.llm.tables import join_lookup_table
from demandprep.llm.tasks import (
    MAX_BATCH_BYTES,
    Batches,
    Columns,
    map_batches,
    split_batches,
    encode_utf8,
)
from demandprep.session import saved

BLANK_LINE = b"\r\n\r\n"
GZIP_FORMAT = 16 + zlib.MAX_WBITS
GZIP_SIGNATURE = b"\x1f\x8b\x08"
RECORD_SIGNATURE = b"WARC/"
READ_BYTES = 64 << 10
INFLATE_BYTES = 1 << 20
RECORDS_PER_BATCH = 4096
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class WarcRecord(NamedTuple):
    """The result of parsing one gzip member. See `read_archives` for field details."""

    offset: int
    status: str
    record_type: str | None = None
    record_id: str | None = None
    url: str | None = None
    date: str | None = None
    page_id: int | None = None
    refers_to: int | None = None
    refers_to_record: str | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    payload: bytes | None = None


RECORD_COLUMNS = (
    "file string, offset long, status string, record_type string, record_id string, url string, date string, "
    "page_id long, refers_to long, refers_to_record string, payload_bytes long, payload_digest string, "
    "payload binary"
)


def write_archives(
    pages_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per page (``page_id``, ``url``, ``html``) to a new or empty directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is
    written as a response, and the others as revisit records that reference it and omit the payload. Each
    task writes one archive. Returns ``file``, ``n_records`` and ``n_bytes`` for each archive.

    Null html becomes an empty payload, and a null or empty url becomes ``about:blank``. Characters that are
    invalid in a URI are percent-encoded. Null ids sort last, and duplicate rows produce duplicate records.
    Pages are never truncated, empty input produces no archive, and other columns are ignored.
    """
    folder = files.create_output_dir(pages_df.sparkSession, path)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    records_df = pages_df.select("page_id", "url", encode_utf8("html").alias("payload"))
    records_df = records_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    originals_df = (
        records_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original_id"), F.count("*").alias("captures"))
        .filter(F.col("captures") > 1)
        .drop("captures")
    )
    records_df = join_lookup_table(
        records_df, saved(originals_df), ["content"], "left", spread_by="page_id"
    ).drop("content")
    write_fn = partial(_write_partition, folder, date)
    return saved(
        map_batches(records_df, write_fn, "file string, n_records long, n_bytes long")
    )


def read_archives(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Stream every ``.warc.gz`` file at ``path`` record by record, returning one row per record.

    ``status`` is ``ok``, ``digest_mismatch``, ``bad_framing`` (not exactly one record of the declared length)
    or ``bad_gzip``. After a corrupt record, reading resumes at the next gzip member, or raises if ``strict``
    is set. ``payload`` is the content block without any HTTP header, and ``payload_digest`` is its base32
    SHA-1. A revisit record has no payload but reports the size and digest of the original. ``page_id`` and
    ``refers_to`` are null for archives written by other tools.
    """
    archives_df = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    return map_batches(
        archives_df.select("path"), partial(_read_files, strict), RECORD_COLUMNS
    )


def read_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of an open archive in file order."""
    for offset, content in _iter_gzip_members(stream):
        yield (
            WarcRecord(offset, "bad_gzip")
            if content is None
            else _parse_record(offset, content)
        )


def _write_partition(folder: str, date: str, batches: Batches) -> Iterator[Columns]:
    pages = chain.from_iterable(
        batch.to_pylist() for batch in split_batches(batches, "payload")
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = files.partition_file_name(".warc.gz")
    n_records = 0
    n_bytes = 0
    with files.published(folder, file_name) as stream:
        for page in chain([first_page], pages):
            n_bytes += stream.write(
                zlib.compress(_serialize_record(date, **page), wbits=GZIP_FORMAT)
            )
            n_records += 1
    yield {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}


def _serialize_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original_id: int | None,
) -> bytes:
    digest = _sha1_base32(payload)
    is_revisit = original_id not in (None, page_id)
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _serialize_header("HTTP/1.1 200 OK", http_fields) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{_sha1_base32(block)}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original_id, digest)
        fields["Refers-To-Page-ID"] = original_id
    return _serialize_header("WARC/1.1", fields) + block + BLANK_LINE


def _serialize_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + BLANK_LINE


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{digest}').urn}>"


def _sha1_base32(content: bytes) -> str:
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def _read_files(strict: bool, batches: Batches) -> Iterator[Columns]:
    for file_uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with files.open_input_file(file_uri) as stream:
            buffer, buffered_bytes = [], 0
            for record in read_records(stream):
                if strict and record.status != "ok":
                    raise ValueError(
                        f"{record.status} at byte {record.offset} of {file_uri}"
                    )
                buffer.append(record)
                buffered_bytes += len(record.payload or b"")
                if (
                    buffered_bytes >= MAX_BATCH_BYTES
                    or len(buffer) >= RECORDS_PER_BATCH
                ):
                    yield _records_to_columns(file_uri, buffer)
                    buffer, buffered_bytes = [], 0
            if buffer:
                yield _records_to_columns(file_uri, buffer)


def _records_to_columns(file_uri: str, records: list[WarcRecord]) -> Columns:
    return dict(
        zip(WarcRecord._fields, zip(*records, strict=True), strict=True),
        file=[file_uri] * len(records),
    )


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, bytes | None]]:
    """Yield the offset and content of each gzip member. Content is None for a corrupt or truncated member."""
    buffer = b""
    while buffer or (buffer := stream.read(READ_BYTES)):
        offset = stream.tell() - len(buffer)
        content, buffer = _decompress_member(stream, buffer)
        yield offset, content
        if content is None:
            buffer = _seek_next_member(stream, offset + 1)


def _decompress_member(
    stream: BinaryIO, compressed: bytes
) -> tuple[bytes | None, bytes]:
    """Decompress the member starting with ``compressed``; return its content and any bytes read past its end.

    Once the output exceeds the size declared in the record header, the rest is discarded. This limits memory
    use to one record for an archive gzipped as a whole or a non-WARC file, whatever its uncompressed size.
    """
    decompressor = zlib.decompressobj(GZIP_FORMAT)
    content = bytearray()
    declared_size = None
    while compressed:
        try:
            chunk = decompressor.decompress(compressed, INFLATE_BYTES)
        except zlib.error:
            break
        if declared_size is None or len(content) <= declared_size:
            content += chunk
        if decompressor.eof:
            return bytes(content), decompressor.unused_data
        if declared_size is None:
            declared_size = _parse_record_size(content)
        compressed = decompressor.unconsumed_tail or stream.read(READ_BYTES)
    return None, b""


def _parse_record_size(start: bytearray) -> int | None:
    """Parse a record's total size from its leading bytes; None if the header is incomplete, 0 if invalid."""
    if not RECORD_SIGNATURE.startswith(start[: len(RECORD_SIGNATURE)]):
        return 0
    if (header_size := start.find(BLANK_LINE)) < 0:
        return None
    content_length = _parse_int(
        _split_header(start[:header_size])[0].get("content-length")
    )
    return (
        0
        if content_length is None
        else header_size + content_length + 2 * len(BLANK_LINE)
    )


def _seek_next_member(stream: BinaryIO, offset: int) -> bytes:
    """Scan from ``offset`` for the next gzip signature and return the buffered bytes starting at it."""
    stream.seek(offset)
    window = b""
    while chunk := stream.read(READ_BYTES):
        window = window[1 - len(GZIP_SIGNATURE) :] + chunk
        if (start := window.find(GZIP_SIGNATURE)) >= 0:
            return window[start:]
    return b""


def _parse_record(offset: int, content: bytes) -> WarcRecord:
    fields, body = _split_header(content)
    content_length = _parse_int(fields.get("content-length"))
    has_valid_framing = content_length == len(body) - len(BLANK_LINE) and body.endswith(
        BLANK_LINE
    )
    if not (content.startswith(RECORD_SIGNATURE) and has_valid_framing):
        return WarcRecord(offset, "bad_framing")
    block = body[:content_length]
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_fields, payload = _split_header(block) if is_http else ({}, block)

    declared_digest = fields.get("warc-payload-digest", "")
    is_valid = _digest_matches(fields.get("warc-block-digest", ""), block)
    if fields.get("warc-type") == "revisit":
        payload = None
        payload_size = _parse_int(http_fields.get("content-length"))
        digest = (
            declared_digest[5:].upper()
            if re.fullmatch(r"(?i)sha1:[A-Z2-7]{32}", declared_digest)
            else None
        )
    else:
        payload_size = len(payload)
        digest = _sha1_base32(payload)
        is_valid = is_valid and (
            declared_digest == f"sha1:{digest}"
            or _digest_matches(declared_digest, payload)
        )
    return WarcRecord(
        offset,
        "ok" if is_valid else "digest_mismatch",
        record_type=fields.get("warc-type"),
        record_id=fields.get("warc-record-id"),
        url=fields.get("warc-target-uri"),
        date=fields.get("warc-date"),
        page_id=_parse_int(fields.get("page-id")),
        refers_to=_parse_int(fields.get("refers-to-page-id")),
        refers_to_record=fields.get("warc-refers-to"),
        payload_bytes=payload_size,
        payload_digest=digest,
        payload=payload,
    )


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    """Split a WARC or HTTP message into its header fields, keyed by lowercase name, and its body."""
    header, _, body = message.partition(BLANK_LINE)
    unfolded = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _parse_int(text: str | None) -> int | None:
    is_int64 = (
        text
        and re.fullmatch(r"-?[0-9]{1,19}", text)
        and -(1 << 63) <= int(text) < 1 << 63
    )
    return int(text) if is_int64 else None


def _digest_matches(declared_digest: str, content: bytes) -> bool:
    """Verify a base32 or hex digest such as ``sha1:<value>``. Missing digests and unknown algorithms pass."""
    label, _, value = declared_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, content).digest()
    return value.upper().rstrip("=") in (
        base64.b32encode(digest).decode().rstrip("="),
        digest.hex().upper(),
    )
