"""Build padding-free training sequences that never cross document boundaries.

Each document is split into sequences with power-of-two lengths, which are bucketed by length. A trainer samples each
batch from a single bucket, so the sequences stack without padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, desc, lit

from sensorlake.llm.arrays import (
    binary_from_buffers,
    iter_document_chunks,
    sizes_to_offsets,
)
from sensorlake.llm.frames import select_id_and_text, with_row_index
from sensorlake.llm.tokenizing import ID_TYPE, TokenizerFile, flat_ids, append_eos

SEQUENCE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"


def decompose_lengths(
    doc_lengths: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split each length into full ``max_length`` sequences, then one per set bit of the remainder, longest first.

    Returns the document index and length of each sequence.
    """
    powers = max_length >> np.arange(max_length.bit_length())
    counts = doc_lengths[:, None] // powers
    counts[:, 1:] %= 2
    doc_indices = np.repeat(np.arange(len(doc_lengths)), counts.sum(axis=1))
    return doc_indices, np.repeat(np.tile(powers, len(doc_lengths)), counts.ravel())


def split_into_sequences(
    docs: DataFrame, tokenizer: TokenizerFile, end_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize each full text, append ``end_id`` and split the token IDs into sequences, without a shuffle.

    Returns one row per sequence: ``doc_id``, the ``start`` offset in the document, ``length``, the document's token
    count ``doc_tokens``, and ``ids``. A null or empty text produces one sequence containing only ``end_id``. Rows with
    a null or duplicate ID are treated as separate documents. Other columns are ignored.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    encoder = tokenizer.encoder(docs.sparkSession)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_document_chunks(batches):
            token_ids, doc_offsets = flat_ids(append_eos(encoder.get()(texts), end_id))
            doc_lengths = np.diff(doc_offsets)
            doc_indices, sequence_lengths = decompose_lengths(doc_lengths, max_length)
            sequence_offsets = sizes_to_offsets(sequence_lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": sequence_offsets[:-1] - doc_offsets[doc_indices],
                    "length": sequence_lengths,
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": binary_from_buffers(
                        sequence_offsets * ID_TYPE.itemsize, token_ids
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(tokenize_and_split, SEQUENCE_SCHEMA)


def pack_documents(
    docs: DataFrame,
    tokenizer: TokenizerFile,
    path: str,
    end_id: int,
    max_length: int = 4096,
) -> DataFrame:
    """Write the output of ``split_into_sequences`` to a new table with one ``length=<n>`` partition per bucket.

    Returns the table's index: one row per sequence, with ``ids_crc32`` instead of the token IDs. Each row is a complete
    sequence, so its ``offset`` is 0. ``sequence_id`` is zero-based and ordered by descending length, then document and
    start, regardless of input partitioning. Only the index is shuffled, never the token IDs.
    """
    sequences = split_into_sequences(docs, tokenizer, end_id, max_length).withColumn(
        "ids_crc32", crc32("ids")
    )
    sequences.write.partitionBy("length").parquet(path, compression="zstd")
    # The file row index is only used to spread duplicate rows across sort tasks.
    index = read_buckets(docs.sparkSession, path).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "_metadata.row_index"
    )
    index = with_row_index(
        index,
        "sequence_id",
        desc("length"),
        "doc_id",
        "start",
        "ids_crc32",
        "doc_tokens",
        "row_index",
    )
    return index.drop("row_index").withColumn("offset", lit(0).cast("long"))


def read_buckets(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored sequences with their token IDs. Filtering on ``length`` prunes the other partitions."""
    return spark.read.schema(f"{SEQUENCE_SCHEMA}, ids_crc32 long").parquet(path)
