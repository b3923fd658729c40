"""Test the corpus pipeline on synthetic filter cases, edge-case rows and an empty table."""

import pytest

import corpus_pipeline
from sensorlake.llm.frames import materialize_parquet
from sensorlake.llm.packing import read_buckets
from tests.compare import collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    replace_random_words,
    junk,
    make_labels,
    prose,
)

CLEAN_DOCS = [(100 + seed, prose(100 + seed, 300)) for seed in range(150)]
JUNK_DOCS = [(300 + seed, junk(seed, 300)) for seed in range(80)]
SHORT_DOCS = [(400 + seed, prose(400 + seed, 49)) for seed in range(5)]
DUPLICATE_DOCS = [
    (500, CLEAN_DOCS[0][1]),
    (501, replace_random_words(CLEAN_DOCS[1][1], 0, 2)),
    (502, CLEAN_DOCS[2][1].replace(" ", "  ", 3)),
]


def write_tables(spark, folder, rows):
    make_documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    labels = [(doc_id, 1) for doc_id, _ in CLEAN_DOCS[:100]] + [
        (doc_id, 0) for doc_id, _ in JUNK_DOCS[:60]
    ]
    make_labels(spark, labels).write.parquet(str(folder / "labels.parquet"))
    return str(folder)


def ids(*groups):
    return {row[0] for group in groups for row in group}


def test_each_filter_drops_expected_rows_and_preserves_the_rest(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path, CLEAN_DOCS + JUNK_DOCS + SHORT_DOCS + DUPLICATE_DOCS
    )
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for (name, stage), expected_dropped in zip(
        corpus_pipeline.STAGES, (JUNK_DOCS, SHORT_DOCS, DUPLICATE_DOCS)
    ):
        input_rows = set(collect_tuples(docs))
        columns = docs.columns
        docs = materialize_parquet(stage(spark, docs, folder))
        assert docs.columns == columns and set(collect_tuples(docs)) <= input_rows, name
        assert ids(input_rows) - ids(collect_tuples(docs)) == ids(
            expected_dropped
        ), name


@pytest.mark.parametrize(
    "rows",
    [CLEAN_DOCS + JUNK_DOCS + DUPLICATE_DOCS + EDGE_CASE_ROWS, []],
    ids=["odd", "empty"],
)
def test_pipeline_packs_all_tokens_of_retained_documents(spark, tmp_path, rows):
    index_df = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, rows), str(tmp_path / "sequences")
    )
    packed = collect_tuples(index_df.groupBy("doc_id", "doc_tokens").sum("length"))
    assert ids(packed) == (
        ids(CLEAN_DOCS) | {11, 12, 20, 21, -7, 2**62, None} if rows else set()
    )
    assert all(doc_tokens == total for _, doc_tokens, total in packed) and len(
        packed
    ) == len(ids(packed))
    assert read_buckets(spark, str(tmp_path / "sequences")).count() == index_df.count()
