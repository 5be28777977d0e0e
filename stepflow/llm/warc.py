"""Write pages to WARC files (ISO 28500) and read WARC records, including corrupt ones."""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import suppress
from hashlib import sha256
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.sources.files import qualify_path

_BLANK_LINE = b"\r\n\r\n"
_VERSION = b"WARC/1."
_GZIP_MAGIC = re.compile(b"\x1f\x8b\x08")
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
_TARGET_URI = re.compile(rb"\r\nwarc-target-uri:[ \t]*([^\r\n]*)", re.IGNORECASE)
_CHUNK_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_RECORD_TYPES = {
    "archive": pa.string(),
    "offset": pa.int64(),
    "record": pa.binary(),
    "is_well_formed": pa.bool_(),
    "member": pa.int64(),
    "member_sha256": pa.string(),
    "url": pa.string(),
}
_RECORDS_SCHEMA = (
    "archive STRING, offset BIGINT, record BINARY, is_well_formed BOOLEAN,"
    " member BIGINT, member_sha256 STRING, url STRING"
)


class Record(NamedTuple):
    """A WARC record or unparseable byte range, with the gzip member that contains it."""

    offset: int
    content: bytes
    is_well_formed: bool
    member: int
    member_sha256: str | None = None


def archive_pages(
    pages: DataFrame, captured_at: str, records_per_file: int = 1000
) -> DataFrame:
    """Build a WARC response ``record`` from each row's ``page_id``, ``url`` and ``html``.

    Each partition is split into files without a shuffle: ``archive`` is the file number and
    ``position`` is the sort key within the file. A null URL or page is treated as empty, and line
    breaks in URLs are percent-encoded. Rows are not deduplicated. ``captured_at`` is a timestamp
    such as ``2024-01-31T12:00:00Z``.
    """

    def join_lines(*lines: Column | str) -> Column:
        return F.concat_ws("\r\n", *map(F.lit, lines))

    def format_header(name: str, value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))

    html, url = (F.coalesce(name, F.lit("")) for name in ("html", "url"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    digest = F.md5(F.concat_ws(" ", "page_id", url))
    uuid = F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.+)", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
    response = join_lines(
        "HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", "", html
    )
    record = join_lines(
        "WARC/1.1",
        "WARC-Type: response",
        format_header("WARC-Record-ID", uuid),
        format_header("WARC-Date", captured_at),
        format_header("WARC-Target-URI", url),
        "Content-Type: application/http; msgtype=response",
        format_header("Content-Length", F.octet_length(response)),
        "",
        response,
    )
    records_df = pages.select(F.monotonically_increasing_id(), record).toDF(
        "position", "record"
    )
    return records_df.withColumn("archive", F.expr(f"position div {records_per_file}"))


def write_warc(
    records: DataFrame, output_dir: str, partition_by: Sequence[str] = ("archive",)
) -> None:
    """Write one gzipped WARC file per ``partition_by`` key.

    Rows with the same key must be in the same Spark partition. Spark's text writer commits the
    files, so executor loss leaves no partial output. Files are named ``archive=<n>/part-*.txt.gz``.
    ``output_dir`` must not already exist.
    """
    sorted_df = records.sortWithinPartitions(*partition_by, "position").select(
        *partition_by, "record"
    )
    writer = sorted_df.write.partitionBy(*partition_by).option(
        "zlib.compress.level", "BEST_SPEED"
    )
    writer.text(output_dir, compression="gzip", lineSep=_BLANK_LINE.decode())


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the WARC files under ``input_dir``, uncompressed or gzipped per file or per record.

    Returns ``archive`` (the path relative to ``input_dir``), ``offset``, the raw ``record`` bytes,
    ``url`` and ``is_well_formed``. The offset is the gzip ``member`` offset plus the record's
    position within the member. Unparseable bytes up to the next record also produce a row. The
    last row of each member carries ``member_sha256``, the digest of its compressed bytes, and is
    marked malformed if the member is truncated or fails its checksum. Every input byte is
    therefore accounted for in some row.

    Spark skips names that start with a dot or an underscore; see ``list_hidden_entries``. Each
    task loads a whole raw file, which must be under 2 GB, and decompresses it in chunks.
    """
    prefix_len = len(qualify_path(spark, input_dir).rstrip("/")) + 1

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in split_records(content.as_buffer()):
                    rows.append(
                        (
                            path[prefix_len:],
                            *record,
                            _extract_target_uri(record.content),
                        )
                    )
                    n_bytes += len(record.content)
                    if n_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(
                            list(zip(*rows)), pa.schema(_RECORD_TYPES)
                        )
                        rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), pa.schema(_RECORD_TYPES))

    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(input_dir)
    )
    return files_df.select("path", "content").mapInArrow(parse_files, _RECORDS_SCHEMA)


def split_records(file_bytes: bytes | pa.Buffer) -> Iterator[Record]:
    """Split one file into records, as described in ``read_warc``."""
    view, start = memoryview(file_bytes).cast("B"), 0
    while start < len(view):
        member, offset = _GzipMember(view, start), start
        last = None
        for content, is_well_formed in parse_record_chunks(member.stretches()):
            if last:
                yield last
            last = Record(offset, content, is_well_formed, start)
            offset = offset + len(content)
        last = last or Record(start, b"", False, start)
        yield last._replace(
            is_well_formed=last.is_well_formed and not member.is_broken,
            member_sha256=member.digest,
        )
        start = member.end


def parse_record_chunks(chunks: Iterable[bytes]) -> Iterator[tuple[bytes, bool]]:
    """Yield ``(record, is_well_formed)`` from a byte stream, regardless of chunk boundaries."""
    buffer, min_buffer_size = bytearray(), 0
    for chunk in chain(chunks, [None]):
        is_eof = chunk is None
        buffer += chunk or b""
        if is_eof or len(buffer) >= min_buffer_size:
            while buffer and (boundary := _find_record_end(buffer, is_eof)):
                end, is_well_formed = boundary
                yield bytes(buffer[:end]), is_well_formed
                del buffer[:end]
            # Rescan only after the buffer doubles, so long records are parsed in linear time.
            min_buffer_size = 2 * len(buffer)


def _find_record_end(content: bytearray, is_eof: bool) -> tuple[int, bool] | None:
    """Return ``(end, is_well_formed)`` for the first record, or None if more input is needed."""
    if content.startswith(_VERSION):
        header_end = content.find(_BLANK_LINE)
        length_match = _CONTENT_LENGTH.search(content, 0, header_end + len(_BLANK_LINE))
        end = (
            header_end + int(length_match[1]) + 2 * len(_BLANK_LINE)
            if length_match
            else 0
        )
        if length_match and content.startswith(_BLANK_LINE, end - len(_BLANK_LINE)):
            return end, True
        if not is_eof and (header_end < 0 or end > len(content)):
            return None
    next_record_start = content.find(_VERSION, 1)
    if next_record_start >= 0:
        return next_record_start, False
    return (len(content), False) if is_eof else None


def _extract_target_uri(record: bytes) -> str | None:
    match = _TARGET_URI.search(record, 0, max(record.find(_BLANK_LINE), 0))
    return match[1].decode(errors="replace") if match else None


class _GzipMember:
    """A gzip member, or the raw bytes up to the next member.

    ``end``, ``is_broken`` and ``digest`` are valid only after ``stretches()`` is exhausted.
    """

    def __init__(self, file_bytes: memoryview, start: int):
        self._stored, self._start = file_bytes, start
        self.end = len(file_bytes)
        self.is_broken = False
        self.digest = None

    def stretches(self) -> Iterator[bytes]:
        """Yield decompressed chunks, falling back to raw bytes if nothing can be decompressed."""
        file_bytes = self._stored
        start = self._start
        has_content = False
        if file_bytes[: len(_VERSION)] != _VERSION:
            for chunk in self._inflate():
                has_content |= bool(chunk)
                yield chunk
            if has_content or not self.is_broken:
                self.digest = sha256(file_bytes[start : self.end]).hexdigest()
                return
        self.is_broken = False
        for offset in range(start, self.end, _CHUNK_BYTES):
            yield bytes(file_bytes[offset : min(offset + _CHUNK_BYTES, self.end)])

    def _inflate(self) -> Iterator[bytes]:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
        for offset in range(self._start, self.end, _CHUNK_BYTES):
            chunk, snapshot = (
                self._stored[offset : offset + _CHUNK_BYTES],
                decompressor.copy(),
            )
            try:
                yield decompressor.decompress(chunk)
            except zlib.error:
                # An error discards the whole chunk's output, so retry one byte at a time.
                with suppress(zlib.error):
                    yield from (
                        snapshot.decompress(chunk[i : i + 1]) for i in range(len(chunk))
                    )
                break
            if decompressor.eof:
                self.end = offset + len(chunk) - len(decompressor.unused_data)
                return
        next_member = _GZIP_MAGIC.search(self._stored, max(offset, self._start + 1))
        self.end, self.is_broken = (
            next_member.start() if next_member else self.end
        ), True
