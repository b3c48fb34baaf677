"""Make gzipped web archives (WARC, ISO 28500) splittable and read them in parallel.

An archive gzipped as a single stream can only be read sequentially, by one task. The normaliser
decompresses the stream once, rewrites every record as a separate gzip member, and stores each
member's offset in a sidecar index. This allows random access to any record, so one archive can
be read by many tasks.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import math
import posixpath
import zlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from examsieve.llm import stores
from examsieve.llm.execution import BATCH_BYTES, with_row_results
from examsieve.operators.tasks import map_in_arrow
from examsieve.sources import files
from examsieve.sources.scratch import stage

INDEX_SUFFIX = ".idx"
INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
RECORD_SCHEMA = "archive string, offset long, headers map<string, string>, http_headers string, payload binary"
# Target number of compressed bytes per read task.
TASK_BYTES = 64 * 2**20

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_RECORD_END = b"\r\n\r\n"
_INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
}


def normalise_archives(
    spark: SparkSession, source: str, target: str, level: int = 6
) -> DataFrame:
    """Rewrite each ``*.gz`` archive under ``source`` into ``target``, with a sidecar index.

    The index has one JSON line per record, with the fields of ``INDEX_SCHEMA``. Returns ``source``,
    ``archive``, ``records`` and ``bytes`` per file. Records are streamed, so neither records nor
    files need to fit in memory. Task retries are idempotent.

    Any gzip member layout is accepted. An archive with no records is not written, and its
    ``archive`` is null. A truncated or malformed archive fails the job with an error naming it.
    """
    listing = spark.read.load(
        source, "binaryFile", pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    sources = listing.selectExpr("path AS source")
    folder = files.make_folder(spark, target)
    rewritten = with_row_results(
        sources,
        col("source"),
        "archive string, records long, bytes long",
        lambda: lambda path: _normalise_archive(path, folder, level),
    )
    return stage(rewritten, "archives")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the indexes of all normalised archives in ``folder``, with ``archive`` as a full path."""
    index = spark.read.schema(INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{INDEX_SUFFIX}"
    )
    base_path = lit(files.qualify_path(spark, folder))
    return index.withColumn("archive", concat_ws("/", base_path, "archive"))


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``index``. Filter the index first to read a subset.

    Keys in ``headers`` are lowercase. The content block of an HTTP record is split into
    ``http_headers`` and ``payload``; for other records, the whole block is the payload.
    """
    locations = index.select("archive", "offset", "length")
    size = locations.agg(F.sum("length")).first()[0] or 0
    n_tasks = max(
        index.sparkSession.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES)
    )
    sort_keys = ("archive", "offset")
    partitioned = locations.repartitionByRange(
        n_tasks, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    schema = to_arrow_schema(DataType.fromDDL(RECORD_SCHEMA))
    return map_in_arrow(partitioned, _read_record_batches, RECORD_SCHEMA, schema)


def _normalise_archive(
    source: str, folder: str, level: int
) -> tuple[str | None, int, int]:
    stem = posixpath.basename(source).partition(".")[0]
    # Hash the source path because archives in different folders may have the same name.
    name = f"{stem}-{hashlib.sha256(source.encode()).hexdigest()[:16]}.warc.gz"
    archive_path = f"{folder}/{name}"
    index_path = f"{folder}/{name}{INDEX_SUFFIX}"
    n_records = size = 0
    try:
        with stores.open_file(source) as source_file, gzip.open(source_file) as stream:
            if not (raw_headers := _read_headers(stream)):
                return None, 0, 0
            # Publish the index last so that it never references a missing archive.
            with stores.publishing(index_path) as index, stores.publishing(
                archive_path
            ) as out:
                while raw_headers:
                    headers = _parse_headers(raw_headers)
                    member = _compress_record(
                        raw_headers, stream, int(headers["content-length"]), level
                    )
                    length = sum(map(out.write, member))
                    entry = {"archive": name, "offset": size, "length": length}
                    entry |= {
                        field: headers.get(header)
                        for field, header in _INDEXED_HEADERS.items()
                    }
                    index.write(json.dumps(entry).encode() + b"\n")
                    n_records, size, raw_headers = (
                        n_records + 1,
                        size + length,
                        _read_headers(stream),
                    )
    except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(
            f"{source} is damaged after {n_records} records: {error!r}"
        ) from error
    return archive_path, n_records, size


def _read_headers(stream: BinaryIO) -> bytes:
    """Read the next record's raw headers, or return empty bytes at EOF."""
    blank_lines = (b"\r\n", b"\n")
    while (line := stream.readline(stores.BUFFER_BYTES)) in blank_lines:
        pass
    if line and not line.startswith(b"WARC/"):
        raise ValueError(f"a record starts with {line[:20]!r}")
    lines = [line]
    while line and line not in blank_lines:
        lines.append(line := stream.readline())
        if not line:
            raise EOFError("a header is cut short")
    return b"".join(lines)


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    text = raw_headers.decode(errors="replace").replace("\r\n", "\n")
    unfolded = text.replace("\n ", " ").replace("\n\t", " ")
    fields = (line.partition(":") for line in unfolded.split("\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _compress_record(
    raw_headers: bytes, stream: BinaryIO, block_bytes: int, level: int
) -> Iterator[bytes]:
    """Compress ``raw_headers`` and the next block in ``stream`` into one gzip member, in chunks."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    yield compressor.compress(raw_headers)
    while block_bytes > 0:
        if not (chunk := stream.read(min(block_bytes, stores.BUFFER_BYTES))):
            raise EOFError("a block is cut short")
        block_bytes -= len(chunk)
        yield compressor.compress(chunk)
    yield compressor.compress(_RECORD_END) + compressor.flush()


def _read_record_batches(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    locations = (location for batch in batches for location in batch.to_pylist())
    records, buffered_bytes = [], 0
    for archive, members in groupby(locations, itemgetter("archive")):
        with io.BufferedReader(
            stores.open_file(archive), stores.BUFFER_BYTES
        ) as reader:
            for location in members:
                reader.seek(location["offset"])
                record = zlib.decompress(reader.read(location["length"]), _GZIP_WBITS)
                records.append(location | _split_record(record))
                if (buffered_bytes := buffered_bytes + len(record)) >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    if records:
        yield pa.RecordBatch.from_pylist(records, schema)


def _split_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    headers = _parse_headers(_read_headers(stream))
    block = stream.read(int(headers["content-length"]))
    if not headers.get("content-type", "").startswith("application/http"):
        return {"headers": headers, "payload": block}
    http_headers, _, payload = block.partition(b"\r\n\r\n")
    return {
        "headers": headers,
        "http_headers": http_headers.decode("latin-1"),
        "payload": payload,
    }
