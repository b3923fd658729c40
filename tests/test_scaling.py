"""Scalability tests for the jobs' physical plans and use of cluster resources."""

import re

import pytest

from sensorlake import cluster
from sensorlake.cluster import BROADCAST_ROWS, prepare_lookup, session_settings
from sensorlake.plans import dashboard, devices, feeds, layers, learned, places, trends
from tests.compare import assert_same_rows, collect_tuples
from tests.crashes import simulate_executor_loss


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_operators(operator, plan):
    return len(re.findall(rf"^\(\d+\) {operator}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        *(
            (query, 0)
            for query in (
                layers.bronze_decode,
                layers.silver_enrich,
                feeds.decode_batches,
            )
        ),
        *(
            (query, 0)
            for query in (
                feeds.decode_device_messages,
                dashboard.map_points,
                dashboard.silver_co2_preview,
            )
        ),
        *(
            (query, 1)
            for query in (
                layers.gold_zone_hour,
                trends.zone_window_summary,
                places.map_heat_cells,
            )
        ),
        *(
            (query, 1)
            for query in (
                devices.deduplicate_readings,
                devices.stuck_runs,
                devices.reporting_gaps,
            )
        ),
        *(
            (query, 1)
            for query in (
                devices.rolling_exposure,
                devices.zone_visits,
                places.rezone_history,
            )
        ),
    ],
)
def test_plan_has_single_scan_and_minimal_shuffles(
    spark, tiny_data, plan_of, query, shuffles
):
    plan = plan_of(query(spark, tiny_data))
    assert (
        count_plan_operators("Scan parquet", plan),
        count_plan_operators("Exchange", plan),
    ) == (1, shuffles)
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_deduplication_shuffles_only_keys_and_partial_aggregates(
    spark, tiny_data, plan_of
):
    plan = plan_of(devices.deduplicate_readings(spark, tiny_data))
    shuffled_columns = re.search(r"\) Exchange\nInput \[\d+\]: (.*)", plan)[1]
    assert re.findall(r"(\w+)#", shuffled_columns) == [
        "event_time",
        "sensor_id",
        "min",
        "count",
    ]


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_data, plan_of):
    plan = plan_of(dashboard.count_by_zone(spark, tiny_data))
    assert re.search(
        r"PushedFilters: .*GreaterThan\(co2_ppm,0.0\).*LessThan\(noise_db,150.0\)", plan
    )
    assert "timestamp" not in re.search("ReadSchema: .*", plan).group()
    gaps_plan = plan_of(devices.reporting_gaps(spark, tiny_data))
    assert (
        "ReadSchema: struct<seq:bigint,sensor_id:string,event_time:timestamp>"
        in gaps_plan
    )


def test_filters_on_decoded_fields_do_not_reparse_json(spark, tiny_data, plan_of):
    plan = plan_of(
        layers.bronze_decode(spark, tiny_data).filter("co2_ppm > 0 and noise_db > 0")
    )
    full_parse = "body"
    syntax_check = "end_of_payload"
    assert re.findall(r"from_json\(StructField\((\w+)", plan) == [
        full_parse,
        syntax_check,
        syntax_check,
    ]


@pytest.mark.parametrize(
    "query",
    [dashboard.hourly_chart_series, trends.peak_hours, trends.unusual_zone_hours],
)
def test_time_filters_do_not_reparse_timestamps(spark, tiny_data, plan_of, query):
    assert plan_of(query(spark, tiny_data)).count("regexp_extract") == 1


@pytest.mark.parametrize(
    "query", [devices.stuck_runs, devices.reporting_gaps, devices.co2_spikes]
)
def test_hot_key_is_partitioned_by_slice_with_single_scan(
    spark, tiny_data, as_if_huge, plan_of, query
):
    plan = plan_of(query(spark, tiny_data))
    assert "_slice" in re.search(r"hashpartitioning\(.*", plan).group()
    assert count_plan_operators("Scan parquet", plan) == 1


def test_health_report_sorts_readings_three_times(spark, tiny_data, plan_of, request):
    def get_operator_counts():
        plan = plan_of(devices.sensor_health_report(spark, tiny_data))
        full_shuffles = len(re.findall(r"hashpartitioning\(_key_hash", plan))
        return full_shuffles, *(
            count_plan_operators(operator, plan)
            for operator in ("Scan parquet", "Exchange", "Sort")
        )

    assert get_operator_counts() == (3, 4, 4, 3)
    # With a hot key, the extra operators process only a few rows per slice and the detected issues.
    request.getfixturevalue("as_if_huge")
    assert get_operator_counts() == (3, 6, 10, 7)


def test_lookup_table_is_broadcast_only_within_row_threshold(spark, plan_of):
    with session_settings(
        spark, {BROADCAST_ROWS: 10, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        small_plan, large_plan = (
            plan_of(spark.range(99).join(prepare_lookup(spark.range(size)), "id"))
            for size in (10, 11)
        )
    assert "Broadcast" in small_plan and "Broadcast" not in large_plan


def test_only_model_levels_above_broadcast_threshold_use_sort_merge_join(
    spark, tiny_data, plan_of
):
    zone_hour_rows = 24 * 2 * 4
    with session_settings(
        spark,
        {BROADCAST_ROWS: zone_hour_rows, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        plan = plan_of(learned.predict_high_impact(spark, tiny_data))
    assert (
        count_plan_operators("BroadcastHashJoin", plan),
        count_plan_operators("SortMergeJoin", plan),
    ) == (2, 2)


@pytest.mark.parametrize(
    "query", [devices.correct_clocks, devices.zone_visits, places.hotspot_regions]
)
def test_result_is_recomputed_identically_after_losing_all_executors(
    spark, tiny_data, as_if_huge, query
):
    result_df = query(spark, tiny_data)
    rows_before = collect_tuples(result_df)
    simulate_executor_loss(spark)
    assert rows_before
    assert_same_rows(result_df, rows_before)


def test_scratch_path_is_under_configured_shared_dir(spark, tmp_path, monkeypatch):
    cluster.get_shared_dir(spark)
    monkeypatch.setattr(type(spark.conf), "get", lambda _, name, default: str(tmp_path))
    assert cluster.new_scratch_path(spark, "job").startswith(f"{tmp_path}/job-")


def test_scratch_path_does_not_fall_back_to_local_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        cluster.new_scratch_path(spark, "job")
