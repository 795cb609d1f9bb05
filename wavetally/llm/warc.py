"""Write pages to WARC files (ISO 28500) and hash their records in place.

Files are streamed in splits, so per-task work and memory are independent of file size.
"""

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import batched, chain
from typing import BinaryIO
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema

from wavetally.session import task_count
from wavetally.sources.files import SharedPath
from wavetally.sources.trees import list_tree, new_file, open_file, relative_path
from wavetally.workspace import materialize

FILE_BYTES = 1 << 30
SPLIT_BYTES = 1 << 27

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.string(),
        "readable": pa.bool_(),
        "target_uri": pa.string(),
    }
)
_RECORDS_PER_BATCH = 10_000
_CHUNK_BYTES = 1 << 14
_GZIP_WBITS = 31
_GZIP_START = b"\x1f\x8b\x08"
_WARC_START = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CONTENT_LENGTH_PATTERN = re.compile(rb"(?im)^Content-Length:[ \t]*(\d{1,18})\s*$")
_TARGET_URI_PATTERN = re.compile(rb"(?im)^WARC-Target-URI:[ \t]*([^\r\n]*)")


def write_warc(
    pages: DataFrame, path: str, crawled_at: datetime, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write pages (`page_id`, `url`, `html`) to a new directory and return `records` per `file`.

    Each row, including duplicates, becomes a separately compressed record. Nulls are written as
    empty values. A task rolls over to a new file after `file_bytes`, and task retries are
    idempotent. `crawled_at` is in UTC.
    """
    output_dir = SharedPath(pages.sparkSession, path)
    output_dir.create_folder()
    root = str(output_dir)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (page for batch in batches for page in batch.to_pylist())
        records = (_build_gzip_record(crawled_at, **page) for page in rows)
        for file_index, first_record in enumerate(records):
            file_name = (
                f"pages-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            )
            count = 0
            with new_file(f"{root}/{file_name}") as stream:
                for record in chain([first_record], records):
                    stream.write(record)
                    count += 1
                    if stream.tell() >= file_bytes:
                        break
            yield pa.record_batch({"file": [file_name], "records": [count]})

    binary_pages = pages.select("page_id", "url", col("html").cast("binary"))
    return materialize(
        binary_pages.mapInArrow(write_partition, "file string, records bigint"),
        "warc-files",
    )


def hash_records(
    spark: SparkSession, root: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Compute the SHA-256 of every record in the `.warc` and `.warc.gz` files under `root`.

    Returns `file`, `offset`, `length`, `digest`, `readable` and `target_uri`. Every byte is covered
    by one row: a byte range with corrupt framing or a bad checksum becomes an unreadable row that
    ends at the next valid record. An empty file yields one unreadable row of length 0.

    Each record is processed by the split it starts in. Use the same `split_bytes` for all replicas:
    a record embedded in another also gets a row if a split happens to begin there.
    """

    def hash_splits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_splits = (split for batch in batches for split in batch.to_pylist())
        records = (
            record for split in task_splits for record in _hash_file_split(**split)
        )
        for chunk in batched(records, _RECORDS_PER_BATCH):
            yield pa.record_batch(list(zip(*chunk)), _RECORD_SCHEMA)

    archives = list_tree(spark, root).where(
        col("file_name").rlike(r"(?i)\.warc(\.gz)?\z")
    )
    split_starts = explode(sequence(lit(0), "file_size", lit(split_bytes))).alias(
        "begin"
    )
    splits = archives.select(
        relative_path().alias("file"), "file_path", "file_size", split_starts
    )
    repartitioned = splits.withColumn("stop", col("begin") + split_bytes).repartition(
        task_count(spark)
    )
    return repartitioned.mapInArrow(hash_splits, from_arrow_schema(_RECORD_SCHEMA))


def _build_gzip_record(
    crawled_at: datetime, page_id: int | None, url: str | None, html: bytes | None
) -> bytes:
    block, uri = html or b"", quote(url or "", safe="%/:?#[]@!$&'()*+,;=")
    digest = hashlib.sha256(block).hexdigest()
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid5(NAMESPACE_URL, f'{uri} {page_id} {digest}').urn}>",
        "WARC-Date": f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": uri,
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return zlib.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, wbits=_GZIP_WBITS
    )


def _hash_file_split(
    file: str, file_path: str, file_size: int, begin: int, stop: int
) -> Iterator[tuple]:
    is_gzip = file.lower().endswith(".gz")
    with open_file(file_path) as stream:
        for start, end, header in _iter_byte_ranges(
            stream, file_size, is_gzip, begin, stop
        ):
            stream.seek(start)
            digest = hashlib.sha256()
            for offset in range(start, end, _CHUNK_BYTES):
                digest.update(stream.read(min(_CHUNK_BYTES, end - offset)))
            uri_match = _TARGET_URI_PATTERN.search(header or b"")
            target_uri = uri_match[1].decode(errors="replace") if uri_match else None
            yield file, start, end - start, digest.hexdigest(), header is not None, target_uri


def _iter_byte_ranges(
    stream: BinaryIO, size: int, is_gzip: bool, begin: int, stop: int
) -> Iterator[tuple]:
    """Yield (start, end, header) for a split's records and any corrupt ranges that follow them."""
    skip_record, marker = (
        (_skip_gzip_record, _GZIP_START)
        if is_gzip
        else (_skip_uncompressed_record, _WARC_START)
    )
    # Except in the first split, bytes before the first record belong to an earlier split.
    start, covered_until = begin, size if begin else 0
    while start < size and (start < stop or covered_until < size):
        stream.seek(start)
        if not (header := skip_record(stream, size)):
            start = _find_next_marker(stream, marker, start + 1, size)
            continue
        if start >= stop:
            break
        end = stream.tell()
        if covered_until < start:
            yield covered_until, start, None
        yield start, end, header
        covered_until = start = end
    if covered_until < start or not size:
        yield covered_until, start, None


def _find_next_marker(stream: BinaryIO, marker: bytes, start: int, size: int) -> int:
    for offset in range(start, size, _CHUNK_BYTES):
        stream.seek(offset)
        if (index := stream.read(_CHUNK_BYTES + len(marker)).find(marker)) >= 0:
            return offset + index
    return size


def _extract_header(prefix: bytes) -> bytes | None:
    return prefix.partition(_BLANK_LINE)[0] if prefix.startswith(_WARC_START) else None


def _skip_gzip_record(stream: BinaryIO, size: int) -> bytes | None:
    """Advance past one gzip member and return its WARC header, or None if the record is invalid."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    prefix = b""
    while not decompressor.eof:
        if stream.tell() >= size:
            return None
        try:
            chunk = decompressor.decompress(stream.read(_CHUNK_BYTES))
        except zlib.error:
            return None
        prefix += chunk if len(prefix) < _CHUNK_BYTES else b""
    stream.seek(stream.tell() - len(decompressor.unused_data))
    return _extract_header(prefix)


def _skip_uncompressed_record(stream: BinaryIO, size: int) -> bytes | None:
    """Advance past one uncompressed record and return its header, or None on invalid framing."""
    lines = [stream.readline(_CHUNK_BYTES)]
    while (
        lines[0].startswith(_WARC_START)
        and lines[-1].strip()
        and len(lines) < _CHUNK_BYTES
    ):
        lines.append(stream.readline(_CHUNK_BYTES))
    header = _extract_header(b"".join(lines))
    length_match = _CONTENT_LENGTH_PATTERN.search(header or b"")
    if not length_match or stream.tell() + int(length_match[1]) > size:
        return None
    stream.seek(stream.tell() + int(length_match[1]))
    return header if stream.read(len(_BLANK_LINE)) == _BLANK_LINE else None
