"""Tests for model accuracy on the held-out last week and for data leakage."""

import numpy as np
import pandas as pd
import pytest

from sensorlake.models import calibration, imputation, outliers, outlook, profiles
from sensorlake.operators.silver import build_silver
from sensorlake.plans import learned, trends
from sensorlake.plans.inputs import load_silver
from sensorlake.rules import HIGH_IMPACT
from tests.compare import assert_same_rows, records, collect_tuples
from tests.samples import (
    INF,
    NAN,
    naive_time_at,
    bronze,
    make_fleet_df,
    make_df,
    aware_time_at,
    sent,
)

ONE_WEEK_LATER = str(naive_time_at(7 * 86400))


def table(df):
    return pd.DataFrame(records(df))


@pytest.fixture(scope="module")
def silver(spark, data):
    return table(load_silver(spark, data)).dropna(subset="timestamp_parsed")


@pytest.fixture(scope="module")
def training(silver):
    return silver[silver.timestamp_parsed < learned.TRAINING_END.replace(tzinfo=None)]


def test_co2_imputation_outperforms_training_mean_baseline(
    spark, data, silver, training
):
    predictions = table(learned.impute_co2(spark, data))
    labelled = predictions[predictions.co2_ppm.between(0, 10000, "neither")]
    assert len(predictions) > len(labelled) == len(silver) - len(training)
    assert predictions.predicted_co2.between(0, 10000, "neither").all()
    baseline_mae = (labelled.co2_ppm - training.co2_ppm.mean()).abs().mean()
    assert (labelled.co2_ppm - labelled.predicted_co2).abs().mean() < 0.4 * baseline_mae


def test_imputation_avoids_target_leakage_and_handles_invalid_values(spark):
    training_rows = [
        {"co2_ppm": 10.0 * noise, "noise_db": float(noise)} for noise in range(40, 80)
    ] + [{"temperature_c": INF}]
    holdout_rows = [
        {"timestamp": ONE_WEEK_LATER, "co2_ppm": co2, "noise_db": 60.0}
        for co2 in (None, NAN, -1.0, 9999.0)
    ]
    invalid_rows = [
        {"timestamp": None, "co2_ppm": None},
        {"timestamp": ONE_WEEK_LATER, "latitude": NAN},
    ]
    predictions = table(
        imputation.with_predicted_co2(
            bronze(spark, *training_rows, *holdout_rows, *invalid_rows),
            aware_time_at(1),
        )
    )
    assert len(predictions) == 4 and predictions.predicted_co2.nunique() == 1
    assert predictions.predicted_co2[0] == pytest.approx(600, rel=0.05)
    assert (
        table(
            imputation.with_predicted_co2(
                bronze(spark, *holdout_rows), aware_time_at(1)
            )
        )
        .predicted_co2.isna()
        .all()
    )


def test_forecast_outperforms_per_zone_training_mean_baseline(spark, data, training):
    forecast = table(learned.forecast_zone_co2(spark, data))
    assert (forecast.groupby("zone").window_start.nunique() == 168).all()
    assert (
        dict(zip(forecast.zone, forecast.training_rows))
        == training.zone.value_counts().to_dict()
    )
    hourly_results = forecast.merge(table(trends.zone_window_summary(spark, data)))

    def compute_weighted_mae(prediction):
        return np.average(
            (prediction - hourly_results.avg_co2).abs(),
            weights=hourly_results.record_count,
        )

    assert compute_weighted_mae(
        hourly_results.forecast_co2
    ) < 0.4 * compute_weighted_mae(
        hourly_results.zone.map(training.groupby("zone").co2_ppm.mean())
    )


def test_forecast_ignores_rows_after_cutoff_or_without_timestamp(spark, at_any_size):
    excluded_rows = [
        {"timestamp": timestamp, "co2_ppm": 9000.0, "latitude": lat}
        for timestamp in (ONE_WEEK_LATER, None)
        for lat in (51.729, 0.0)
    ]
    forecast_df = outlook.forecast_co2(
        build_silver(bronze(spark, {}, *excluded_rows)), aware_time_at(3600), hours=2
    )
    assert_same_rows(
        forecast_df,
        [
            ("residential", naive_time_at(3600), 1, 399.0),
            ("residential", naive_time_at(7200), 1, 399.0),
        ],
    )


def test_high_impact_risk_meets_auc_and_brier_score_thresholds(
    spark, data, silver, training
):
    predictions = table(learned.predict_high_impact(spark, data))
    is_high = predictions.is_high
    positive_count = predictions.is_high.sum()
    assert (
        len(predictions) == len(silver) - len(training)
        and predictions.risk.between(0, 1).all()
    )
    roc_auc = (predictions.risk.rank()[is_high].mean() - (positive_count + 1) / 2) / (
        len(predictions) - positive_count
    )
    assert roc_auc > 0.9
    base_rate = (training.pollution_category == HIGH_IMPACT).mean()
    assert ((predictions.risk - is_high) ** 2).mean() < 0.5 * (
        (base_rate - is_high) ** 2
    ).mean()


def test_risk_depends_only_on_location_and_time(spark, at_any_size):
    holdout_rows = [
        {"timestamp": ONE_WEEK_LATER},
        {"timestamp": ONE_WEEK_LATER, "co2_ppm": 900.0},
        {"timestamp": ONE_WEEK_LATER, "latitude": INF},
    ]
    silver_df = build_silver(bronze(spark, {}, {"noise_db": 80.0}, *holdout_rows))
    risk_df = outlook.predict_high_impact_risk(silver_df, aware_time_at(1)).select(
        "is_high", "risk"
    )
    assert_same_rows(risk_df, [(False, 0.5), (True, 0.5), (False, 0.5)])
    assert (
        table(outlook.predict_high_impact_risk(silver_df, aware_time_at(0)))
        .risk.isna()
        .all()
    )


def test_clustering_has_low_inertia_and_assigns_cells_to_nearest_centroid(
    spark, data, silver
):
    cells = (
        table(learned.cluster_day_profiles(spark, data))
        .set_index(["cell_y", "cell_x"])
        .sort_index()
    )
    cell_keys = [
        np.floor(silver[column] * 1000).astype("int64")
        for column in ("latitude", "longitude")
    ]
    expected = (
        silver.groupby([*cell_keys, "time_of_day"])
        .co2_ppm.mean()
        .unstack()
        .dropna()
        .add_suffix("_co2")
    )
    features = cells[expected.columns]
    assert list(features.index) == list(expected.index) and np.allclose(
        features, expected
    )

    centroids = features.groupby(cells.cluster_id).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and (squared_distances.argmin(axis=1) == cells.cluster_id).all()
    )
    assert (
        squared_distances.min(axis=1).sum()
        < 0.5 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_outlier_profiles_do_not_cause_empty_clusters(spark):
    co2_levels = [400 + i / 1000 for i in range(20)] * 2 + [450, 9999]
    profiles_df = make_df(
        spark, "night_co2 double", ({"night_co2": level} for level in co2_levels)
    )
    assignments = set(collect_tuples(profiles.cluster_profiles(profiles_df)))
    assert len(assignments) == 22 and {cluster_id for _, cluster_id in assignments} == {
        0,
        1,
        2,
        3,
    }


def test_outlier_scores_are_squared_mahalanobis_distances_and_skip_degenerate_zones(
    spark,
):
    training_samples = np.random.default_rng(1).multivariate_normal(
        [600, 55, 15], [[900, 60, 9], [60, 16, 2], [9, 2, 4]], 30
    )
    inlier_rows = [
        dict(zip(("co2_ppm", "noise_db", "temperature_c"), row))
        for row in training_samples
    ]
    collinear_rows = [
        row | {"latitude": 51.727, "noise_db": row["co2_ppm"] / 10}
        for row in inlier_rows
    ]
    undersized_zone_rows = [row | {"latitude": 0.0} for row in inlier_rows[1:]]
    anomalous_rows = [
        {"temperature_c": temperature, "latitude": lat}
        for temperature in (999.0, INF)
        for lat in (51.729, 51.727, 0.0)
    ]
    outliers_df = outliers.find_outliers(
        build_silver(
            bronze(
                spark,
                *inlier_rows,
                *collinear_rows,
                *undersized_zone_rows,
                *anomalous_rows
            )
        )
    )
    deviation = np.array([399, 49, 999]) - training_samples.mean(axis=0)
    expected_score = float(
        deviation @ np.linalg.solve(np.cov(training_samples.T), deviation)
    )
    assert_same_rows(
        outliers_df.select("zone", "score"), [("residential", expected_score)]
    )


def test_calibration_offsets_require_sensors_in_same_cell_and_time_window(spark):
    colocated_readings = (
        sent(0, co2_ppm=520),
        sent(1, co2_ppm=560),
        sent(2, sensor_id="b"),
        sent(3, sensor_id="b", co2_ppm=0),
    )
    isolated_readings = sent(3600, sensor_id="c"), sent(
        0, sensor_id="d", location={"lat": NAN, "lon": 5.362}
    )
    assert_same_rows(
        calibration.estimate_sensor_offsets(
            make_fleet_df(spark, *colocated_readings, *isolated_readings), 2
        ),
        [("a", 1, 10.0), ("b", 1, -10.0)],
    )
