"""Store a corpus as token ids in document order, in grammar-compressed shards that support random access.

Each task writes one ``.repair`` file of consecutive shards, and ``_manifest`` is a Parquet table with a row per shard.
Spark commits the manifest last, so readers only see files from successful tasks.

A shard consists of ``MAGIC``, a four-byte little-endian CRC-32 of the body, and a body of eight NumPy ``.npy`` arrays:
the five ``Grammar`` arrays, then the per-document token counts, ``doc_id`` validity mask and ``doc_id`` values.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit, xxhash64

from sensorlake.cluster import get_shuffle_partitions
from sensorlake.llm.arrays import (
    binary_from_buffers,
    iter_document_chunks,
    sizes_to_offsets,
    iter_chunk_slices,
)
from sensorlake.llm.frames import (
    select_id_and_text,
    compute_partition_offsets,
    materialize_parquet,
)
from sensorlake.llm.grammar import Grammar, build_grammar
from sensorlake.llm.task_files import (
    AtomicFileWriter,
    qualify_path,
    create_output_dir,
    open_file,
)
from sensorlake.llm.tokenizing import ID_TYPE, TokenizerFile, flat_ids, append_eos

MAGIC = b"REPAIR01"
MANIFEST_SCHEMA = "file string, offset long, n_bytes long, start long, n_tokens long, n_docs long, n_rules long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


@dataclass(frozen=True)
class Shard:
    """A grammar-compressed block of consecutive, complete documents."""

    grammar: Grammar
    doc_tokens: np.ndarray
    doc_ids: pa.Int64Array

    def to_bytes(self) -> bytes:
        """Serialize the shard, downcasting each count or symbol array to the smallest dtype that fits."""
        body = io.BytesIO()
        for values in (
            *(getattr(self.grammar, field.name) for field in fields(Grammar)),
            self.doc_tokens,
        ):
            np.save(body, values.astype(np.min_scalar_type(values.max(initial=0))))
        np.save(body, self.doc_ids.is_valid().to_numpy(zero_copy_only=False))
        np.save(body, self.doc_ids.fill_null(0).to_numpy())
        return _build_header(body.getvalue()) + body.getvalue()

    @staticmethod
    def from_bytes(content: bytes) -> Shard:
        """Deserialize the output of ``to_bytes``. Raises ``ValueError`` if the content is corrupt."""
        body = content[len(_build_header(b"")) :]
        if not content.startswith(_build_header(body)):
            raise ValueError("a token shard is damaged")
        buffer = io.BytesIO(body)
        grammar = Grammar(*(np.load(buffer) for _ in fields(Grammar)))
        doc_tokens, has_id, doc_ids = (np.load(buffer) for _ in range(3))
        return Shard(
            grammar, doc_tokens.astype(np.int64), pa.array(doc_ids, mask=~has_id)
        )


def _build_header(body: bytes) -> bytes:
    return MAGIC + zlib.crc32(body).to_bytes(4, "little")


def write_shards(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    path: str,
    end_id: int,
    shard_tokens: int = 1 << 20,
) -> None:
    """Encode each text in full, append ``end_id``, and write the tokens to a new directory by ascending ``doc_id``.

    To bound task memory, a shard holds at most ``shard_tokens`` tokens or a single oversized document. A null or
    empty text encodes to just ``end_id``. Rows with a null ``doc_id`` sort first, and rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored. Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    folder = create_output_dir(spark, path)
    encoder = tokenizer.encoder(spark)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_batches = (
            rows.append_column("ids", append_eos(encoder.get()(texts), end_id))
            for rows, texts in iter_document_chunks(batches)
        )
        if entries := _write_file(
            folder,
            TaskContext.get().partitionId(),
            _build_shards(encoded_batches, shard_tokens),
        ):
            yield pa.RecordBatch.from_pylist(entries)

    # Sort before encoding, because range partitioning makes an extra pass over its input to sample the boundaries.
    sort_keys = ("doc_id", xxhash64("text"))
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    shards = materialize_parquet(
        sorted_docs.mapInArrow(write_partition, f"partition long, {MANIFEST_SCHEMA}")
    )
    shards = shards.join(
        compute_partition_offsets(shards, col("n_tokens")), "partition"
    )
    manifest = shards.withColumn("start", col("partition_start") + col("start"))
    manifest.drop("partition", "partition_start").write.parquet(
        f"{folder}/_manifest/shards"
    )


def _build_shards(
    encoded_batches: Iterable[pa.RecordBatch], shard_tokens: int
) -> Iterator[Shard]:
    def build_shard(rows: pa.RecordBatch) -> Shard:
        ids, offsets = flat_ids(rows["ids"])
        return Shard(build_grammar(ids, offsets), np.diff(offsets), rows["doc_id"])

    pending: list[pa.RecordBatch] = []
    for batch in encoded_batches:
        rows = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = iter_chunk_slices(
            pc.binary_length(rows["ids"]).to_numpy(), shard_tokens * ID_TYPE.itemsize
        )
        yield from (build_shard(rows[span]) for span in full_slices)
        pending = [rows[last_slice]]
    yield from map(build_shard, pending)


def _write_file(folder: str, partition_id: int, shards: Iterable[Shard]) -> list[dict]:
    """Write one task's shards and return their manifest rows, with ``start`` relative to the task's first token."""
    entries, start = [], 0
    with AtomicFileWriter(folder) as writer:
        for shard in shards:
            content, n_tokens = shard.to_bytes(), int(shard.doc_tokens.sum())
            location = {
                "offset": writer.size,
                "n_bytes": len(content),
                "start": start,
                "n_tokens": n_tokens,
            }
            entries.append(
                location
                | {"n_docs": len(shard.doc_ids), "n_rules": len(shard.grammar.left)}
            )
            writer.write(content)
            start += n_tokens
        if not entries:
            return []
        file_name = writer.publish(
            f"part-{partition_id:06d}-{writer.fingerprint()}.repair"
        )
    return [{"partition": partition_id, "file": file_name} | entry for entry in entries]


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return each shard's location (``file``, ``offset``, ``n_bytes``), global token offset ``start``, and counts."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/_manifest/shards")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Decode each stored document to ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    folder = qualify_path(spark, path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, shard in _load_shards(folder, batches):
            offsets = sizes_to_offsets(shard.doc_tokens)
            ids = binary_from_buffers(
                offsets * ID_TYPE.itemsize, shard.grammar.decode().astype(ID_TYPE)
            )
            starts = shard_start + offsets[:-1]
            yield pa.record_batch(
                {
                    "doc_id": shard.doc_ids,
                    "start": starts,
                    "n_tokens": shard.doc_tokens,
                    "ids": ids,
                }
            )

    return (
        read_manifest(spark, path)
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(decode_partition, DOCUMENT_SCHEMA)
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the tokens at positions ``[start, stop)``, as one row of ``start`` and ``ids`` per overlapping shard.

    Only overlapping shards are read, and only the symbols that cover the range are expanded.
    """
    folder = qualify_path(spark, path)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_start, shard in _load_shards(folder, batches):
            overlap_start = max(start, shard_start)
            ids = shard.grammar.decode(
                overlap_start - shard_start, stop - shard_start
            ).astype(ID_TYPE)
            yield pa.record_batch({"start": [overlap_start], "ids": [ids.tobytes()]})

    overlaps = greatest("start", lit(start)) < least(
        col("start") + col("n_tokens"), lit(stop)
    )
    shards = (
        read_manifest(spark, path)
        .filter(overlaps)
        .repartition(get_shuffle_partitions(spark))
    )
    return shards.mapInArrow(decode_partition, "start long, ids binary")


def _load_shards(
    folder: str, manifest: Iterable[pa.RecordBatch]
) -> Iterator[tuple[int, Shard]]:
    for batch in manifest:
        for entry in batch.to_pylist():
            with open_file(f"{folder}/{entry['file']}") as file:
                content = file.read_at(entry["n_bytes"], entry["offset"])
            yield entry["start"], Shard.from_bytes(content)
