"""Write pages to WARC archives, make whole-file gzip archives seekable, and read records through an index.

A single-stream gzip archive is not splittable: one task must read it from the start. ``normalise_archives`` does this
once and rewrites each record as its own gzip member, giving every task random access to any record.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sha2, unhex
from pyspark.sql.pandas.types import from_arrow_schema

from sensorlake.llm.frames import materialize_parquet, clean_text
from sensorlake.llm.task_files import (
    AtomicFileWriter,
    qualify_path,
    create_output_dir,
    open_file,
)
from sensorlake.llm.warc_records import (
    PAGE_ID,
    REFERS_TO_PAGE_ID,
    CorruptRecordError,
    base32,
    build_record,
    parse_fields,
    read_block,
    read_header,
    split_http,
)

INDEX_SUFFIX = ".idx.jsonl"
INDEX_SCHEMA = "file string, offset long, length long, record_type string, record_id string, url string"
_REPORT_SCHEMA = pa.schema(
    {
        "source": pa.string(),
        "path": pa.string(),
        "n_records": pa.int64(),
        "error": pa.string(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
    }
)
_GZIP_WBITS = zlib.MAX_WBITS | 16
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    archive_bytes: int = 1 << 30,
    level: int = 3,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to single-stream gzip archives in a new directory.

    Returns the ``path`` of each archive. Archives roll over on reaching ``archive_bytes``. Payloads are deduplicated:
    the page with the highest id gets the response record and the others get revisit records. Null HTML becomes an
    empty payload and a null URL becomes ``about:blank``. Duplicate rows are all written. A page with a null id is a
    response only if no page with a non-null id shares its payload. Other columns are ignored, and empty input
    produces no archives.

    Use the returned paths rather than listing the directory: retried tasks may leave orphaned archives behind.
    """
    folder = create_output_dir(pages.sparkSession, path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*batch.columns, strict=True))
        records = (
            build_record(*(value.as_py() for value in row), date) for row in rows
        )
        for archive_number, first_record in enumerate(records):
            stem = f"part-{TaskContext.get().partitionId():06d}-{archive_number:04d}"
            file_name = _write_archive(
                folder, stem, chain([first_record], records), archive_bytes, level
            )
            yield pa.record_batch({"path": [f"{folder}/{file_name}"]})

    return materialize_parquet(
        _with_revisits(pages).mapInArrow(write_partition, "path string")
    )


def _with_revisits(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload`` and ``refers_to``, detecting duplicate payloads by digest only.

    When there are few revisits, Spark broadcasts them and no payloads are shuffled. Otherwise pages are shuffled by
    id, so duplicates of one payload do not skew a single task.
    """
    payload = clean_text("html").cast("binary").alias("payload")
    rows = pages.select(
        col("page_id").cast("long"), clean_text("url").alias("url"), payload
    )
    # WARC identifies payloads by SHA-1, but SHA-1 collisions can be crafted, so deduplicate on SHA-256.
    rows = rows.withColumn("digest", unhex(sha2("payload", 256)))
    keys = materialize_parquet(
        rows.select(
            col("page_id").alias("copy_id"), col("digest").alias("copy_digest")
        ).distinct()
    )
    digest_groups = keys.groupBy("copy_digest").agg(
        F.max("copy_id").alias("refers_to"), count("*").alias("copies")
    )
    duplicates = keys.join(
        materialize_parquet(digest_groups.where("copies > 1").drop("copies")),
        "copy_digest",
    )
    revisits = materialize_parquet(
        duplicates.where(~col("copy_id").eqNullSafe(col("refers_to")))
    )
    join_condition = col("page_id").eqNullSafe(col("copy_id")) & (
        col("digest") == col("copy_digest")
    )
    return rows.join(revisits, join_condition, "left").select(
        "page_id", "url", "payload", "refers_to"
    )


def _write_archive(
    folder: str, stem: str, records: Iterator[bytes], archive_bytes: int, level: int
) -> str:
    """Write records until the archive reaches ``archive_bytes`` or the input ends, and return its file name."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    with AtomicFileWriter(folder) as archive:
        for record in records:
            archive.write(compressor.compress(record))
            if archive.size >= archive_bytes:
                break
        archive.write(compressor.flush())
        return archive.publish(f"{stem}-{archive.fingerprint()}.warc.gz")


def list_archives(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the ``path`` of each ``.warc.gz`` file in a directory, without reading file contents."""
    files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path")


def normalise_archives(archives: DataFrame, path: str, level: int = 3) -> DataFrame:
    """Decompress each archive (column ``path``) once and rewrite it to a new directory with one gzip member per record.

    Each new archive has a sidecar JSON Lines index of record offsets and lengths. Record bytes and order are
    preserved. Any gzip layout is accepted, and a task holds one compressed record in memory at a time. Files are
    published atomically under names derived from the source path, so task retries are idempotent.

    Returns the new ``path`` and ``n_records`` for each ``source``. For a corrupt archive, the records before the
    corruption are kept and ``error`` is set.
    """
    folder = create_output_dir(archives.sparkSession, path)

    def normalise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reports = [
                _normalise_archive(source, folder, level)
                for source in batch["path"].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(reports, _REPORT_SCHEMA)

    sources = materialize_parquet(archives.select("path").distinct())
    partitioned_sources = sources.repartition(max(1, sources.count()))
    return materialize_parquet(
        partitioned_sources.mapInArrow(
            normalise_partition, from_arrow_schema(_REPORT_SCHEMA)
        )
    )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
    file_name = f"{stem}-{xxhash.xxh3_64_hexdigest(source.encode())}.warc.gz"
    report = {
        "source": source,
        "path": f"{folder}/{file_name}",
        "n_records": 0,
        "error": None,
    }
    with open_file(source) as file, gzip.open(file) as stream, AtomicFileWriter(
        folder
    ) as archive, AtomicFileWriter(folder) as index:
        try:
            while header := read_header(stream):
                fields = parse_fields(header)
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                member = b"".join(
                    map(
                        compressor.compress, chain([header], read_block(stream, fields))
                    )
                )
                member += compressor.flush()
                entry = {
                    "file": file_name,
                    "offset": archive.size,
                    "length": len(member),
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                report["n_records"] += 1
        except (CorruptRecordError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            report["error"] = str(exc)
        archive.publish(file_name)
        index.publish(file_name + INDEX_SUFFIX)
    return report


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index entries of all normalised archives in a directory."""
    return spark.read.json(
        path, INDEX_SCHEMA, mode="FAILFAST", pathGlobFilter=f"*{INDEX_SUFFIX}"
    )


def read_records(index: DataFrame, path: str) -> DataFrame:
    """Read and decompress only the records listed in ``index`` from the archives in a directory.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url`` and ``payload``
    for each record. The size and SHA-1 digest are computed from the payload, or read from the headers for revisit
    records, which have no payload. ``page_id`` and ``refers_to`` are null for archives written by other tools.
    """
    folder = qualify_path(index.sparkSession, path)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for record in _fetch_records(
            folder, (entry for batch in batches for entry in batch.to_pylist())
        ):
            rows.append(_describe_record(record))
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    return index.select("file", "offset", "length").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _fetch_records(folder: str, entries: Iterable[dict]) -> Iterator[bytes]:
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with open_file(f"{folder}/{file_name}") as file:
            for entry in file_entries:
                yield zlib.decompress(
                    file.read_at(entry["length"], entry["offset"]), _GZIP_WBITS
                )


def _describe_record(record: bytes) -> dict:
    header = read_header(io.BytesIO(record))
    fields = parse_fields(header)
    http_fields, payload = split_http(
        record[len(header) : len(header) + int(fields["content-length"])]
    )
    if fields.get("warc-type") == "revisit":
        header_digest = (
            fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
        payload = None
        size = _parse_int(http_fields.get("content-length"))
        digest = header_digest
    else:
        size = len(payload)
        digest = base32(hashlib.sha1(payload).digest())
    return {
        "page_id": _parse_int(fields.get(PAGE_ID.lower())),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": fields.get("warc-type"),
        "refers_to": _parse_int(fields.get(REFERS_TO_PAGE_ID.lower())),
        "url": fields.get("warc-target-uri"),
        "payload": payload,
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and text.removeprefix("-").isdecimal() else None
