"""Tests for token counts against sentencepiece, and for cache hits and misses."""

import pytest
import sentencepiece
from pyspark.sql.functions import lit

from sensorlake.llm import queries
from sensorlake.llm.inputs import PIECE_TOKENIZER, table, get_tokenizer
from sensorlake.llm.token_cache import TokenCountCache
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents


@pytest.fixture(scope="module")
def pieces():
    return get_tokenizer(PIECE_TOKENIZER)


@pytest.fixture(scope="module")
def sizes(pieces):
    processor = sentencepiece.SentencePieceProcessor(model_proto=pieces.content)
    return lambda text: (len((text or "").encode()), len(processor.encode(text or "")))


def test_counts_edge_case_rows_and_deduplicates_cache_entries(
    spark, odd_docs, pieces, sizes, tmp_path, at_any_size
):
    cache = TokenCountCache(spark, str(tmp_path), pieces)
    assert_same_rows(
        cache.count(odd_docs),
        [(doc_id, *sizes(text), False) for doc_id, text in EDGE_CASE_ROWS],
    )
    assert cache.entries().count() == len({text or "" for _, text in EDGE_CASE_ROWS})


def test_rerun_reuses_cached_counts_and_appends_only_misses(
    spark, pieces, sizes, tmp_path
):
    first_cache = TokenCountCache(spark, str(tmp_path / "first"), pieces)
    first_cache.count(make_documents(spark, [(1, "an old text")]))
    # Store a wrong count twice to verify that cached text is not re-encoded and that duplicate entries are harmless.
    sentinel_df = first_cache.entries().withColumn("n_tokens", lit(999).cast("long"))
    sentinel_df.union(sentinel_df).write.parquet(
        str(tmp_path / "second" / f"tokenizer_version={pieces.version()}")
    )

    cache = TokenCountCache(spark, str(tmp_path / "second"), pieces)
    docs_df = make_documents(
        spark, [(5, "an old text"), (6, "a new text"), (7, "a new text")]
    )
    new_counts = sizes("a new text")
    assert_same_rows(
        cache.count(docs_df),
        [(5, 11, 999, True), (6, *new_counts, False), (7, *new_counts, False)],
    )
    assert_same_rows(
        cache.count(docs_df),
        [(5, 11, 999, True), (6, *new_counts, True), (7, *new_counts, True)],
    )
    assert cache.entries().count() == 3


def test_cache_is_isolated_per_tokenizer(spark, pieces, words, library_ids, tmp_path):
    docs_df = make_documents(spark, [(1, "Spaces    count\n\nhere")])
    TokenCountCache(spark, str(tmp_path), pieces).count(docs_df)
    counts_df = TokenCountCache(spark, str(tmp_path), words).count(docs_df)
    assert collect_tuples(counts_df.select("n_tokens", "was_cached")) == [
        (len(library_ids("spaces count here")), False)
    ]


def test_empty_table_writes_no_cache_files(spark, no_docs, pieces, tmp_path):
    assert TokenCountCache(spark, str(tmp_path), pieces).count(no_docs).count() == 0
    assert not list(tmp_path.iterdir())


def test_query_flags_texts_exceeding_context_length(spark, tiny_data, sizes):
    rows = [
        (row.doc_id, *sizes(row.text))
        for row in table(spark, tiny_data, "documents").collect()
    ]
    assert_same_rows(
        queries.token_counts(spark, tiny_data),
        [(*row, row[2] > 4096, False) for row in rows],
    )
