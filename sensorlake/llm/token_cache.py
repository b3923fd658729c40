"""Token counting backed by a persistent cache, so the same tokenizer never re-encodes a cached text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, sha2, unhex

from sensorlake.llm.arrays import iter_document_chunks
from sensorlake.llm.frames import select_id_and_text, materialize_parquet
from sensorlake.llm.tokenizing import TokenizerFile, flat_ids
from sensorlake.sources.files import exists, create_empty_df

ENTRY_SCHEMA = "content_digest binary, n_tokens long"


class TokenCountCache:
    """A Parquet table of token counts keyed by SHA-256 content digest and partitioned by ``tokenizer_version``.

    Content normalisation never affects a count: nulls become empty strings and invalid UTF-8 is repaired. The table
    is append-only, and duplicate entries from interrupted or rerun jobs are harmless. Concurrent writers for the same
    tokenizer are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, tokenizer: TokenizerFile):
        self._spark = spark
        self._tokenizer = tokenizer
        self._path = f"{path.rstrip('/')}/tokenizer_version={tokenizer.version()}"

    def entries(self) -> DataFrame:
        """Return the current cache entries for this tokenizer."""
        if not exists(self._spark, self._path):
            return create_empty_df(self._spark, ENTRY_SCHEMA)
        return self._spark.read.schema(ENTRY_SCHEMA).parquet(self._path)

    def count(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and the cache-hit flag ``was_cached`` for each row of ``docs``.

        Each distinct uncached text is encoded in full from the row with the lowest id, and appended to the cache once
        before this method returns. Null and empty texts have zero tokens. Rows with null or duplicate ids are counted
        normally, though rows with the same id and text may each be encoded. Other columns are ignored. Duplicate
        texts are matched by digest only, and adaptive query execution splits any skewed join partitions.
        """
        texts = select_id_and_text(docs).withColumn("content_digest", _digest("text"))
        keys = materialize_parquet(
            texts.select(
                "doc_id",
                "content_digest",
                octet_length("text").cast("long").alias("n_bytes"),
            )
        )
        distinct_keys = keys.groupBy("content_digest").agg(
            F.min("doc_id").alias("doc_id")
        )
        lookup_results = materialize_parquet(
            distinct_keys.join(self.entries(), "content_digest", "left").dropDuplicates(
                ["content_digest"]
            )
        )

        counts = lookup_results.filter("n_tokens IS NOT NULL").select(
            "content_digest", "n_tokens", lit(True)
        )
        cache_misses = lookup_results.filter("n_tokens IS NULL")
        if not cache_misses.isEmpty():
            new_entries = materialize_parquet(self._encode(texts, cache_misses))
            new_entries.hint("rebalance").write.mode("append").parquet(self._path)
            counts = counts.union(
                new_entries.select("content_digest", "n_tokens", lit(False))
            )
        counts = counts.toDF("content_digest", "n_tokens", "was_cached")
        return keys.join(counts, "content_digest").drop("content_digest")

    def _encode(self, texts: DataFrame, cache_misses: DataFrame) -> DataFrame:
        """Build a cache entry for each miss by encoding its representative document."""
        encoder = self._tokenizer.encoder(self._spark)

        def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, chunk in iter_document_chunks(batches):
                _, offsets = flat_ids(encoder.get()(chunk))
                yield rows.append_column("n_tokens", pa.array(np.diff(offsets)))

        # Materialize the keys so Spark knows their size and can broadcast them when small, avoiding a text shuffle.
        miss_keys = materialize_parquet(
            cache_misses.select(
                col("doc_id").alias("wanted_id"), col("content_digest").alias("wanted")
            )
        )
        join_condition = col("doc_id").eqNullSafe(col("wanted_id")) & (
            col("content_digest") == col("wanted")
        )
        uncached_texts = texts.join(miss_keys, join_condition, "left_semi").select(
            "content_digest", "text"
        )
        return uncached_texts.mapInArrow(count_tokens, ENTRY_SCHEMA).distinct()


def _digest(column: str) -> Column:
    return unhex(sha2(column, 256))
