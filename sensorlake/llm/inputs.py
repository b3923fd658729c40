"""Corpus tables and production settings shared by the predefined queries and the pipeline."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from sensorlake.llm.tokenizing import TokenizerFile

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
EOS_TOKEN_ID = 2
CONTEXT_TOKENS = 4096
MIN_QUALITY_SCORE = 0.3


def table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the full ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def get_tokenizer(filename: str, folder: str | None = None) -> TokenizerFile:
    """Return a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return TokenizerFile(os.path.join(folder or os.environ["TOKENIZER_DIR"], filename))


def held_out() -> Column:
    """Flag the holdout set: the 20% of ids whose labels are excluded from classifier training for evaluation."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )
