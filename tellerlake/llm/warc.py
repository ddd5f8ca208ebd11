"""Write WARC archives and split them into valid records and corrupt segments.

Archives may be uncompressed or have one gzip member per record. They are streamed in small blocks,
so neither a file nor a record has to fit in memory.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

FILE_BYTES = 4 << 20
BLOCK_BYTES = 1 << 14
MAX_HEADER_BYTES = 1 << 20
RECORDS_PER_BATCH = 10_000

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "intact": pa.bool_(),
        "url": pa.string(),
    }
)

_DOUBLE_CRLF = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_RECORD_START_PATTERN = re.compile(
    re.escape(_GZIP_MAGIC) + b"|" + re.escape(_WARC_MAGIC)
)
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="

HeaderFields = dict[str, str]


def build_resource_record(
    name: str, url: str, html: bytes, captured_at: datetime
) -> bytes:
    """Build an uncompressed WARC record with an ID derived from its name, URL and content."""
    digest = hashlib.sha256(html).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{name} {url} {digest}').urn}>",
        "WARC-Date": f"{captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url, _URL_SAFE_CHARS),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(html),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{field}: {value}" for field, value in fields.items())]
    )
    return header.encode() + _DOUBLE_CRLF + html + _DOUBLE_CRLF


def pack_archives(
    pages: DataFrame, captured_at: datetime, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Pack ``page_id``, ``url`` and ``html`` rows into gzipped archives (``file``, ``content``).

    Every row becomes a record, without truncation or deduplication. Null URLs default to
    ``about:blank`` and null HTML to empty. Other columns are ignored; empty input yields no archives.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_archives() -> Iterator[bytes]:
            content = bytearray()
            for batch in batches:
                for page in zip(*(column.to_pylist() for column in batch.columns)):
                    content += gzip.compress(
                        build_resource_record(*page, captured_at), 1, mtime=0
                    )
                    if len(content) >= file_bytes:
                        yield bytes(content)
                        content.clear()
            if content:
                yield bytes(content)

        for file_index, content in enumerate(iter_archives()):
            name = f"pages-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
            yield pa.record_batch({"file": [name], "content": [content]})

    normalized_pages = pages.selectExpr(
        "string(page_id)",
        "make_valid_utf8(coalesce(url, 'about:blank'))",
        "binary(coalesce(html, ''))",
    )
    return normalized_pages.toDF("name", "url", "html").mapInArrow(
        pack_partition, "file string, content binary"
    )


def _read_blocks(source: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    return (
        source.read_at(min(BLOCK_BYTES, end - offset), offset)
        for offset in range(start, end, BLOCK_BYTES)
    )


def _hash_range(algorithm: str, source: pa.NativeFile, start: int, end: int) -> bytes:
    hasher = hashlib.new(algorithm)
    for block in _read_blocks(source, start, end):
        hasher.update(block)
    return hasher.digest()


def _parse_header(blocks: Iterator[bytes]) -> tuple[int, HeaderFields]:
    """Parse the WARC header at the start of ``blocks`` and return its length and fields."""
    buffer = b""
    for block in blocks:
        buffer += block
        if _DOUBLE_CRLF in buffer or len(buffer) > MAX_HEADER_BYTES:
            break
    if not buffer.startswith(_WARC_MAGIC):
        raise ValueError("Not a record")
    length = buffer.index(_DOUBLE_CRLF)
    lines = (
        line.partition(":")
        for line in buffer[:length].decode(errors="replace").split("\r\n")
    )
    return length + len(_DOUBLE_CRLF), {
        name.lower(): value.strip() for name, _, value in lines
    }


def _read_plain_record(source: pa.NativeFile, start: int) -> tuple[int, HeaderFields]:
    header_length, fields = _parse_header(_read_blocks(source, start, source.size()))
    end = start + header_length + int(fields.get("content-length", ""))
    if (
        not start + header_length <= end < source.size()
        or source.read_at(len(_DOUBLE_CRLF), end) != _DOUBLE_CRLF
    ):
        raise ValueError("The record does not end where it says")
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = _hash_range(algorithm, source, start + header_length, end)
        encoded_digests = (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        )
        if expected_digest.rstrip("=") not in encoded_digests:
            raise ValueError("The block does not have its digest")
    return end + len(_DOUBLE_CRLF), fields


def _read_compressed_record(
    source: pa.NativeFile, start: int
) -> tuple[int, HeaderFields]:
    decompressor, end = zlib.decompressobj(wbits=31), start

    def decompress_blocks() -> Iterator[bytes]:
        nonlocal end
        for block in _read_blocks(source, start, source.size()):
            end += len(block)
            yield decompressor.decompress(block)
            if decompressor.eof:
                return
        raise ValueError("The member is cut short")

    content = decompress_blocks()
    _, fields = _parse_header(content)
    # Consume the rest of the gzip member to verify its checksum.
    for _ in content:
        pass
    return end - len(decompressor.unused_data), fields


def _try_read_record(
    source: pa.NativeFile, start: int
) -> tuple[int, HeaderFields] | None:
    """Return the end offset and header fields of the record at ``start``, or None if it is invalid."""
    is_compressed = source.read_at(len(_GZIP_MAGIC), start) == _GZIP_MAGIC
    try:
        return (_read_compressed_record if is_compressed else _read_plain_record)(
            source, start
        )
    except (ValueError, zlib.error):
        return None


def _find_next_valid_record(source: pa.NativeFile, start: int) -> int:
    for offset in range(start, source.size(), BLOCK_BYTES):
        for marker in _RECORD_START_PATTERN.finditer(
            source.read_at(BLOCK_BYTES + len(_WARC_MAGIC), offset)
        ):
            if _try_read_record(source, offset + marker.start()):
                return offset + marker.start()
    return source.size()


def _scan_segments(file: str, source: pa.NativeFile) -> Iterator[dict]:
    start = 0
    while True:
        end, fields = _try_read_record(source, start) or (
            _find_next_valid_record(source, start + 1),
            {},
        )
        digest = _hash_range("sha256", source, start, end)
        values = (
            file,
            start,
            end - start,
            digest,
            bool(fields),
            fields.get("warc-target-uri"),
        )
        yield dict(zip(RECORD_SCHEMA.names, values))
        if (start := end) == source.size():
            return


def _scan_files(
    files: DataFrame, open_file: Callable[[pa.Scalar], pa.NativeFile]
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, path_or_content in zip(*batch.columns):
                with open_file(path_or_content) as source:
                    for rows in batched(
                        _scan_segments(file.as_py(), source), RECORDS_PER_BATCH
                    ):
                        yield pa.RecordBatch.from_pylist(list(rows), RECORD_SCHEMA)

    return files.mapInArrow(scan_partition, from_arrow_schema(RECORD_SCHEMA))


def scan_archives(archives: DataFrame) -> DataFrame:
    """Split each archive (``file``, ``content``) into segments that cover every byte exactly once.

    Each segment has an ``offset``, a ``length`` and the SHA-256 ``digest`` of its stored bytes. It is
    either an ``intact`` record, with its ``url`` if present, or a corrupt range between valid records.
    A null or empty file yields one zero-length corrupt segment. Null names become empty strings.
    """
    normalized_archives = archives.selectExpr(
        "coalesce(file, '') AS file", "coalesce(content, X'') AS content"
    )
    return _scan_files(
        normalized_archives, lambda content: pa.BufferReader(content.as_buffer())
    )


def scan_folder(
    spark: SparkSession, folder: str, pattern: str = "*.{warc,warc.gz}"
) -> DataFrame:
    """Scan a folder's files like ``scan_archives``, with each task streaming them through Arrow."""

    def open_file(name: pa.Scalar) -> pa.NativeFile:
        filesystem, path = FileSystem.from_uri(folder)
        return filesystem.open_input_file(f"{path}/{name.as_py()}")

    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    name = F.substring_index("path", "/", -1)
    return _scan_files(files.select(name.alias("file"), name.alias("place")), open_file)
