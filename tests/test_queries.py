"""Tests for catalogue queries against their reference SQL. Queries without SQL are tested with their operators."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlake.cluster import session_settings
from sensorlake.plans import catalogue, devices, learned, places, get_reference_sql
from sensorlake.sources.captures import CAPTURE_SCHEMAS
from tests.compare import assert_matches_sql, records

QUERIES = catalogue()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
# Queries that choose an execution plan based on input size or rows per key.
SIZE_AWARE_QUERIES = [
    *(
        name
        for name in WITH_SQL
        if QUERIES[name].__module__
        in (devices.__name__, places.__name__, learned.__name__)
    ),
]
NON_NULLABLE_COLUMNS = {"seq", "arrival_time"}


def inject_nulls_and_skew(rows, rng):
    """Inject random nulls, a hot key in about a third of the rows, and duplicates of one reading in another sixth."""
    template_row = next(row for row in rows if None not in row.values())
    for row in rows:
        random_value = rng.random()
        if random_value < 1 / 3 and "sensor_id" in row:
            yield row | {"sensor_id": template_row["sensor_id"]}
        elif random_value < 1 / 2:
            yield template_row | ({"seq": row["seq"]} if "seq" in row else {})
        else:
            yield {
                column: value
                for column, value in row.items()
                if column in NON_NULLABLE_COLUMNS or rng.random() > 0.03
            }


def copy_tables_with_transform(source_dir, target_dir, transform):
    """Apply `transform` to each captured table and write the result as a directory of three Parquet files."""
    for table_name in CAPTURE_SCHEMAS:
        table = pq.read_table(f"{source_dir}/{table_name}.parquet")
        rows = transform(table_name, table.to_pylist())
        table_dir = target_dir / f"{table_name}.parquet"
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(target_dir)


@pytest.fixture(scope="module")
def rough_data(tiny_data, tmp_path_factory):
    def corrupt_and_shuffle(table_name, rows):
        rng = random.Random(table_name)
        rows = (
            list(inject_nulls_and_skew(rows, rng))
            if table_name.endswith("_readings")
            else rows
        )
        return rng.sample(rows, len(rows))

    return copy_tables_with_transform(
        tiny_data, tmp_path_factory.mktemp("rough"), corrupt_and_shuffle
    )


@pytest.fixture(scope="module")
def no_data(tiny_data, tmp_path_factory):
    return copy_tables_with_transform(
        tiny_data, tmp_path_factory.mktemp("empty"), lambda table_name, rows: []
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql_in_non_utc_session_time_zone(spark, data, name):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/St_Johns"}):
        assert_matches_sql(
            QUERIES[name](spark, data), data, get_reference_sql(QUERIES[name])
        )


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_large_input_plan_matches_reference_sql_on_skewed_and_dirty_data(
    spark, rough_data, as_if_huge, name
):
    assert_matches_sql(
        QUERIES[name](spark, rough_data),
        rough_data,
        get_reference_sql(QUERIES[name]),
        may_be_empty=True,
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_row_count_on_empty_input(spark, no_data, name):
    expected_row_counts = {
        "gold_kpis": 1,
        "resume_after_stop": 3,
        "watermark_delay_study": 5,
    }
    assert len(records(QUERIES[name](spark, no_data))) == expected_row_counts.get(
        name, 0
    )
