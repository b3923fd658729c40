"""Test the compression classifier's held-out accuracy and calibration."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from sensorlake.llm import queries
from sensorlake.llm.compression_classifier import calibrate, fit_classifier
from sensorlake.llm.inputs import held_out, table
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    junk,
    make_labels,
    get_physical_plan,
    prose,
)


@pytest.fixture(scope="module")
def training(spark):
    docs = make_documents(
        spark, [(seed, (prose if seed % 3 else junk)(seed, 150)) for seed in range(300)]
    )
    return docs, make_labels(spark, [(seed, int(seed % 3 > 0)) for seed in range(300)])


@pytest.fixture(scope="module")
def classifier(training):
    return fit_classifier(*training, max_examples=80)


def collect_scores(classifier, docs):
    return dict(
        collect_tuples(docs.select("doc_id", classifier.score().alias("chance")))
    )


def test_held_out_predictions_are_accurate_and_calibrated(spark, data):
    result = queries.quality_scores(spark, data)
    assert "Exchange" not in get_physical_plan(result)
    rows = result.join(table(spark, data, "labels"), "doc_id", "left").toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in rows.doc_id
    ]
    assert (
        rows.score.between(0, 1).all() and (rows.predicted == (rows.score >= 0.3)).all()
    )

    holdout = rows[rows.held_out].dropna()
    assert (holdout.predicted == holdout.quality).mean() > 0.95
    assert (holdout[holdout.quality == 0].predicted == 0).mean() > 0.75
    assert ((holdout.score - holdout.quality) ** 2).mean() < holdout.quality.var() / 3


def test_held_out_labels_do_not_affect_scores(spark, tiny_data, tmp_path):
    table(spark, tiny_data, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped = when(held_out(), 1 - col("quality")).otherwise(col("quality"))
    table(spark, tiny_data, "labels").withColumn("quality", flipped).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    assert_same_rows(
        queries.quality_scores(spark, str(tmp_path)),
        queries.quality_scores(spark, tiny_data),
    )


def test_long_documents_are_scored_on_full_text(spark, classifier):
    rows = [
        (1, f"{prose(900, 400)} {junk(901, 20_000)}"),
        (2, f"{junk(901, 400)} {prose(900, 20_000)}"),
    ]
    scores = collect_scores(classifier, make_documents(spark, rows))
    assert scores[1] < 0.1 and scores[2] > 0.9


def test_fit_ignores_partitioning_duplicates_and_invalid_labels(
    spark, training, classifier
):
    docs, labels = training
    extra_docs = make_documents(
        spark,
        [
            (400, junk(1, 90)),
            (401, junk(2, 90)),
            (402, junk(3, 90)),
            (None, junk(4, 90)),
        ],
    )
    invalid_labels = make_labels(
        spark, [(400, None), (401, 7), (402, 0), (402, 1), (None, 1), (999, 1)]
    )
    refitted = fit_classifier(
        docs.union(docs).union(extra_docs),
        labels.union(labels).union(invalid_labels),
        max_examples=80,
    )
    assert refitted == classifier


def test_scores_all_edge_case_rows(odd_docs, no_docs, classifier):
    rows = collect_tuples(odd_docs.select("doc_id", classifier.score().alias("chance")))
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert (dict(rows)[0], dict(rows)[1]) == (0, 0) and dict(rows)[12] == dict(rows)[
        13
    ] > 0.9
    assert collect_scores(classifier, no_docs) == {}


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([(11, 1), (12, 1), (20, 1)], 0.8)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, odd_docs, marks, expected):
    assert set(
        collect_scores(
            fit_classifier(odd_docs, make_labels(spark, marks)), odd_docs
        ).values()
    ) == {0, expected}


def test_fits_on_a_few_short_examples(spark):
    docs = make_documents(
        spark, [(seed, (prose if seed % 2 else junk)(seed, 12)) for seed in range(16)]
    )
    scores = collect_scores(
        fit_classifier(
            docs, make_labels(spark, [(seed, seed % 2) for seed in range(16)])
        ),
        docs,
    )
    assert np.mean([scores[seed] for seed in range(1, 16, 2)]) > np.mean(
        [scores[seed] for seed in range(0, 16, 2)]
    )


def test_calibration_recovers_probabilities_when_one_class_is_downsampled():
    rng = np.random.default_rng(0)
    savings = rng.integers(0, 1000, 40_000)
    labels = (rng.random(len(savings)) < savings / 1000).astype(int)
    mask = (labels == 0) | (rng.random(len(savings)) < 0.25)
    curve = calibrate(
        labels[mask],
        savings[mask],
        np.full(mask.sum(), 5000),
        dict(enumerate(np.bincount(labels))),
    )
    assert curve.chance(np.array([200, 500, 800]), np.full(3, 5000)) == pytest.approx(
        [0.2, 0.5, 0.8], abs=0.05
    )
