"""Predefined queries that run each corpus operator on a full table with production settings.

Each query takes ``(spark, data_dir)``. Queries that write files also accept a ``path``, which defaults to a new
directory under ``spark.checkpoint.dir``. Constants ending in ``_SQL`` are DuckDB reference queries that the tests use
to verify all or part of a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from sensorlake.cluster import new_scratch_path
from sensorlake.llm.compression_classifier import fit_classifier
from sensorlake.llm.embedding_duplicates import find_embedding_groups
from sensorlake.llm.frames import materialize_parquet
from sensorlake.llm.inputs import (
    CONTEXT_TOKENS,
    EOS_TOKEN_ID,
    MIN_QUALITY_SCORE,
    PIECE_TOKENIZER,
    WORD_TOKENIZER,
    held_out,
    table,
    get_tokenizer,
)
from sensorlake.llm.minhash import MinHash
from sensorlake.llm.near_duplicates import find_near_duplicate_groups
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.pseudo_likelihood import train_model
from sensorlake.llm.quality_rules import apply_cutoffs, fit_cutoffs
from sensorlake.llm.text_statistics import with_statistics
from sensorlake.llm.token_cache import TokenCountCache
from sensorlake.llm.token_shards import read_documents, write_shards
from sensorlake.llm.trie_bpe import TrieBpe
from sensorlake.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is good, using a compression classifier fit without holdout labels."""
    docs = table(spark, data_dir, "documents")
    classifier = fit_classifier(
        docs, table(spark, data_dir, "labels").filter(~held_out())
    )
    scored_df = docs.select(
        "doc_id", held_out().alias("held_out"), classifier.score().alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document using the cache at ``path``, and flag documents over the context length."""
    cache = TokenCountCache(
        spark,
        path or new_scratch_path(spark, "counts"),
        get_tokenizer(PIECE_TOKENIZER, tokenizer_dir),
    )
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    counts = cache.count(table(spark, data_dir, "documents"))
    return counts.select("doc_id", "n_bytes", "n_tokens", over_limit, "was_cached")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as sequences with power-of-two lengths, partitioned by length, and return their index."""
    docs = table(spark, data_dir, "documents")
    tokenizer = get_tokenizer(WORD_TOKENIZER, tokenizer_dir)
    return pack_documents(
        docs,
        tokenizer,
        path or new_scratch_path(spark, "sequences"),
        EOS_TOKEN_ID,
        CONTEXT_TOKENS,
    )


def grammar_shards(
    spark: SparkSession,
    data_dir: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token IDs to grammar-compressed shards, read them back, and return each document's offset and checksum."""
    path = path or new_scratch_path(spark, "shards")
    write_shards(
        table(spark, data_dir, "documents"),
        get_tokenizer(WORD_TOKENIZER, tokenizer_dir),
        path,
        EOS_TOKEN_ID,
    )
    return read_documents(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count and connected component at a cosine similarity of at least 0.95."""
    return find_embedding_groups(table(spark, data_dir, "embeddings"), min_cosine=0.95)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with trie-based BPE, and return digests of the token IDs and decoded text."""
    codec = TrieBpe(spark, get_tokenizer(WORD_TOKENIZER, tokenizer_dir))
    return codec.round_trip(table(spark, data_dir, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard similarity threshold of 80% on word bigrams."""
    return find_near_duplicate_groups(
        table(spark, data_dir, "documents"), MinHash(shingle_words=2, min_percent=80)
    )


TEXT_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([concat_ws(' ', w[i], w[i + 1]) FOR i IN range(1, greatest(len(w), 2))]) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 80 * (x.n + y.n - shared.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM words
    UNION
    SELECT reach.doc_id, b FROM reach JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents and return their pseudo-log-likelihood and pseudo-perplexity."""
    docs = table(spark, data_dir, "documents")
    return train_model(docs).score(docs)


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language's risk-controlled cutoffs."""
    docs = table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    stats_df = materialize_parquet(with_statistics(docs).drop("text"))
    results_df = apply_cutoffs(
        stats_df, fit_cutoffs(stats_df, table(spark, data_dir, "labels"))
    )
    base_cols = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    return results_df.select(
        *base_cols, "kept", array_join("failed_rules", ",").alias("failed_rules")
    )


BASE_RULES_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS w,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 1)) AS place,
        unnest([concat_ws(' ', w[i], w[i + 1], w[i + 2]) FOR i IN range(1, len(w) - 1)]) AS words
    FROM parts
), repeated AS (
    SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT place + shift) AS n FROM repeated, range(3) AS shifts(shift) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""


def warc_round_trip(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Write all pages to whole-file gzip archives, make them seekable, and read each record's metadata via the index."""
    path = path or new_scratch_path(spark, "archives")
    archives = write_archives(table(spark, data_dir, "pages"), f"{path}/whole")
    corrupt_archive = (
        normalise_archives(archives, f"{path}/seekable")
        .filter("error IS NOT NULL")
        .first()
    )
    if corrupt_archive:
        raise OSError(f"{corrupt_archive.source} is damaged: {corrupt_archive.error}")
    return read_records(read_index(spark, f"{path}/seekable"), f"{path}/seekable").drop(
        "payload"
    )
