"""A text quality classifier that compares compressed sizes under two zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. The bytes that the good dictionary
saves over the bad one, per input byte, are mapped to a probability of being good by isotonic regression on a holdout set.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    greatest,
    lit,
    octet_length,
    pmod,
    substring,
    xxhash64,
)

from sensorlake.llm.arrays import iter_text_chunks, to_list
from sensorlake.llm.frames import (
    select_id_and_text,
    get_valid_labels,
    materialize_parquet,
    clean_text,
)

# Compress texts in windows; otherwise a long text would soon match itself better than either dictionary.
WINDOW_BYTES = 1024
# Short texts give noisy estimates, so smooth each text with a prior of this many bytes at the median saving.
PRIOR_BYTES = 32
_LEVEL = 3


@dataclass(frozen=True)
class CompressionDictionaries:
    """The zstandard dictionaries trained on good and bad text."""

    good: bytes
    bad: bytes

    def saved_bytes(self, texts: pa.StringArray) -> np.ndarray:
        """Return the bytes saved by compressing each full text with the good dictionary instead of the bad one."""
        compress_good, compress_bad = (
            zstandard.ZstdCompressor(
                _LEVEL, zstandard.ZstdCompressionDict(dict_data), write_dict_id=False
            ).compress
            for dict_data in (self.good, self.bad)
        )

        def count_saved_bytes(text: bytes) -> int:
            windows = (
                text[start : start + WINDOW_BYTES]
                for start in range(0, len(text), WINDOW_BYTES)
            )
            return sum(
                len(compress_bad(window)) - len(compress_good(window))
                for window in windows
            )

        return np.fromiter(
            map(count_saved_bytes, to_list(texts.cast(pa.binary()))),
            np.int64,
            len(texts),
        )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing curve that maps a text's saving per byte to its probability of being good."""

    typical_saving: float
    savings: tuple[float, ...]
    chances: tuple[float, ...]

    def chance(self, saved_bytes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the calibrated probability for each text, given its saved and total bytes."""
        savings = _saving_per_byte(saved_bytes, sizes, self.typical_saving)
        return np.where(sizes > 0, np.interp(savings, self.savings, self.chances), 0.0)


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier. The ``fit_classifier`` parameters bound its size, so it is serialized in task closures."""

    dictionaries: CompressionDictionaries
    calibration: Calibration

    def score(self, column: str = "text") -> Column:
        """Return the probability that the full text is good, without a shuffle. Null and empty texts score 0."""

        @arrow_udf("double")
        def quality_score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for texts in iter_text_chunks(batch):
                    sizes = pc.binary_length(texts).to_numpy()
                    yield pa.array(
                        self.calibration.chance(
                            self.dictionaries.saved_bytes(texts), sizes
                        )
                    )

        return quality_score(clean_text(column))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 8000,
    dictionary_bytes: int = 64 << 10,
) -> CompressionClassifier:
    """Fit a classifier on the ``docs`` (``doc_id``, ``text``) that ``labels`` marks as 1 (good) or 0 (bad).

    Samples at most ``max_examples`` documents per class by id hash, so the sample is the same on any cluster. Half of
    the distinct texts contribute one window each to dictionary training; the rest are used in full for calibration.
    Null, unknown and conflicting labels are ignored, as are empty texts. If a class has no text to train its
    dictionary, every text scores the smoothed fraction of good labels, which is 0.5 when there are no labels.
    """
    valid_labels = materialize_parquet(
        get_valid_labels(labels, label_column).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    class_counts = {0: 0, 1: 0} | dict(valid_labels.groupBy("label").count().collect())
    examples = materialize_parquet(_sample_examples(docs, valid_labels, max_examples))
    is_train = xxhash64("text") % 2 == 0

    windows = _sample_windows(examples.filter(is_train))
    prior_calibration = Calibration(
        0.0, (0.0,), ((class_counts[1] + 1) / (class_counts[0] + class_counts[1] + 2),)
    )
    if not all(windows.values()):
        return CompressionClassifier(
            CompressionDictionaries(b"", b""), prior_calibration
        )

    # Use the same size for both dictionaries to avoid a bias towards the larger one.
    dict_size = min(
        dictionary_bytes,
        *(sum(map(len, class_windows)) // 2 for class_windows in windows.values()),
    )
    dictionaries = CompressionDictionaries(
        _build_dictionary(windows[1], dict_size),
        _build_dictionary(windows[0], dict_size),
    )

    @arrow_udf("long")
    def saved_bytes(texts: pa.Array) -> pa.Array:
        return pa.array(dictionaries.saved_bytes(texts))

    holdout_rows = (
        examples.filter(~is_train)
        .select("label", saved_bytes("text"), octet_length("text"))
        .collect()
    )
    calibration = (
        calibrate(*np.array(sorted(holdout_rows)).T, class_counts)
        if holdout_rows
        else prior_calibration
    )
    return CompressionClassifier(dictionaries, calibration)


def _sample_examples(
    docs: DataFrame, valid_labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_examples`` documents per class."""
    bad_sample, good_sample = (
        valid_labels.filter(col("label") == class_label)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
        for class_label in (0, 1)
    )
    sampled_docs = select_id_and_text(docs).join(
        broadcast(bad_sample.union(good_sample)), "doc_id"
    )
    return (
        sampled_docs.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .filter("text != ''")
        .drop("doc_id")
    )


def _sample_windows(examples: DataFrame) -> dict[int, list[bytes]]:
    """Sample one window per text at a hash-based offset, and return them by class in deterministic order."""
    num_offsets = greatest(octet_length("text") - WINDOW_BYTES + 1, lit(1))
    window = substring(
        col("text").cast("binary"), pmod(F.hash("text"), num_offsets) + 1, WINDOW_BYTES
    )
    rows = sorted(
        examples.select(xxhash64("text"), "label", window).distinct().collect()
    )
    return {
        class_label: [
            bytes(content) for _, label, content in rows if label == class_label
        ]
        for class_label in (0, 1)
    }


def _build_dictionary(windows: list[bytes], dict_size: int) -> bytes:
    try:
        return zstandard.train_dictionary(
            dict_size, windows, k=200, d=6, level=_LEVEL
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails with too few windows, so fall back to a raw-content dictionary.
        return b"".join(windows)[: 2 * dict_size]


def _saving_per_byte(
    saved_bytes: np.ndarray, sizes: np.ndarray, prior_saving: float
) -> np.ndarray:
    return (saved_bytes + PRIOR_BYTES * prior_saving) / (sizes + PRIOR_BYTES)


def calibrate(
    labels: np.ndarray,
    saved_bytes: np.ndarray,
    sizes: np.ndarray,
    class_counts: dict[int, int],
) -> Calibration:
    """Fit an isotonic regression by pooling adjacent violators, reweighting each class to its full label count."""
    median_saving = float(np.median(saved_bytes / sizes))
    savings, bin_indices = np.unique(
        _saving_per_byte(saved_bytes, sizes, median_saving), return_inverse=True
    )
    sample_counts = np.bincount(labels)[labels]
    weights = np.where(labels == 1, class_counts[1], class_counts[0]) / sample_counts
    # Smooth the targets, since a finite sample cannot justify a probability of exactly 0 or 1.
    targets = (labels * sample_counts + 1) / (sample_counts + 2)

    pools: list[tuple[float, float, float, float]] = []
    for saving, weight, positive_weight in zip(
        savings,
        np.bincount(bin_indices, weights),
        np.bincount(bin_indices, weights * targets),
    ):
        lower, probability = saving, positive_weight / weight
        while pools and pools[-1][3] >= probability:
            lower, _, pool_weight, pool_probability = pools.pop()
            probability = (probability * weight + pool_probability * pool_weight) / (
                weight + pool_weight
            )
            weight += pool_weight
        pools.append((lower, saving, weight, probability))
    knots = {
        float(bound): float(probability)
        for lower, upper, _, probability in pools
        for bound in (lower, upper)
    }
    return Calibration(median_saving, tuple(knots), tuple(knots.values()))
