"""Build training sequences from raw documents: two quality filters, near-duplicate removal, and sequence packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``labels`` table. Every
stage except the last filters ``docs`` and passes all of its columns through unchanged, regardless of their names.
Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.cluster import new_scratch_path
from sensorlake.llm.compression_classifier import fit_classifier
from sensorlake.llm.frames import materialize_parquet
from sensorlake.llm.inputs import (
    CONTEXT_TOKENS,
    EOS_TOKEN_ID,
    MIN_QUALITY_SCORE,
    WORD_TOKENIZER,
    held_out,
    table,
    get_tokenizer,
)
from sensorlake.llm.minhash import MinHash
from sensorlake.llm.near_duplicates import drop_near_duplicates
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.quality_rules import drop_rejected


def keep_classified_good(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter by compression classifier score, also dropping null and empty texts. Rows are scored independently."""
    classifier = fit_classifier(
        docs, table(spark, sf_dir, "labels").filter(~held_out())
    )
    return docs.filter(classifier.score() >= MIN_QUALITY_SCORE)


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules (e.g. null or short texts) or the fitted per-language thresholds."""
    return drop_rejected(docs, table(spark, sf_dir, "labels"), stratum="lang")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near duplicates, keeping one row with the lowest id per group. All rows with a null id are kept."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, min_percent=80))


def pack(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Pack all documents into sequences, write them to ``path`` or a new scratch directory, and return their index."""
    path = path or new_scratch_path(spark, "sequences")
    return pack_documents(
        docs, get_tokenizer(WORD_TOKENIZER), path, EOS_TOKEN_ID, CONTEXT_TOKENS
    )


STAGES = [
    ("quality_classifier", keep_classified_good),
    ("quality_rules", keep_within_rules),
    ("near_duplicates", keep_one_per_group),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet.

    Returns the index of the sequences written to ``path``.
    """
    docs = table(spark, sf_dir, "documents")
    *filter_stages, (_, packing_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize_parquet(stage(spark, docs, sf_dir))
    return packing_stage(spark, docs, sf_dir, path)
