"""Tests for running corpus queries from the CLI and recovering from executor loss."""

import pytest

from sensorlake.llm import queries
from sensorlake.llm.__main__ import main
from tests.compare import assert_same_rows, collect_tuples
from tests.crashes import simulate_executor_loss


def test_second_cli_run_uses_cached_token_counts(spark, tiny_data, tmp_path):
    for run, was_cached in (("first", False), ("second", True)):
        main(
            [
                "token_counts",
                "--data",
                tiny_data,
                "--path",
                str(tmp_path / "cache"),
                "--output",
                str(tmp_path / run),
            ]
        )
        assert collect_tuples(
            spark.read.parquet(str(tmp_path / run)).select("was_cached").distinct()
        ) == [(was_cached,)]


@pytest.mark.parametrize(
    "query", [queries.packed_sequences, queries.grammar_shards, queries.text_duplicates]
)
def test_result_is_unchanged_after_losing_all_executors(spark, tiny_data, query):
    result_df = query(spark, tiny_data)
    rows_before = collect_tuples(result_df)
    simulate_executor_loss(spark)
    assert rows_before
    assert_same_rows(result_df, rows_before)
