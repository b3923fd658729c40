"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Cutoffs are fitted per stratum, such as language, on labelled holdout documents that were not used to design the rules.
A cutoff is valid only if an exact binomial test shows that its false rejection rate is low enough (Angelopoulos
et al., "Learn then test"). A Bonferroni correction splits the error budget across all rules and strata. The cutoffs
within a rule need no further correction, since they use fixed-sequence testing, from loosest to strictest.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    inline,
    lit,
    log,
    row_number,
    struct,
    try_divide,
    when,
)

from sensorlake.llm.binomial import lower_critical_value
from sensorlake.llm.frames import (
    get_valid_labels,
    materialize_parquet,
    temp_column_name,
)
from sensorlake.llm.text_statistics import with_statistics

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule limits a ratio of two ``text_statistics`` counts, given as (numerator, denominator).
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}
# Cutoffs are quantized to powers of this value, so the number of candidates does not grow with the data.
_GRID_STEP = 1.02


@dataclass(frozen=True)
class RiskConstraint:
    """Limits the cutoffs' combined false rejection rate to ``max_false_rejection`` in all strata, with ``confidence``.

    The rate is relative to good documents that pass the base rules. Labelled documents are assumed to be a random sample.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.max_false_rejection < 1 and 0.5 < self.confidence < 1):
            raise ValueError(
                f"{self} needs a share between 0 and 1 and a confidence between 0.5 and 1"
            )


def fails_base_rules() -> Column:
    """Flag texts with too few words or too many words in repeated trigrams. Null and empty texts fail."""
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _quantize_ratio(rule: str) -> Column:
    """Return the rule's ratio, rounded down to the cutoff grid."""
    exponent = floor(log(_GRID_STEP, try_divide(*RULES[rule])))
    return coalesce(F.pow(_GRID_STEP, exponent), lit(0.0))


def fit_cutoffs(
    stats_df: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConstraint = RiskConstraint(),
    label_col: str = "quality",
) -> DataFrame:
    """Fit cutoffs on all ``with_statistics`` rows that ``labels`` marks as 1 (good) or 0 (bad).

    Returns, per ``stratum`` and ``rule``, the ``cutoff`` at or above which rows are rejected, plus ``n_good``,
    ``good_rejected`` and ``bad_rejected`` over the labelled rows. The valid cutoff with the fewest errors is selected.
    Ties go to the loosest, so the risk budget is used only where it reduces errors. A rule gets no cutoff if no valid
    one rejects more bad rows than good, or if there are too few good labels to reach significance. Null is its own
    stratum. Duplicate rows count once; null, unknown and conflicting labels are ignored.
    """
    ratios = array(
        *(
            struct(lit(rule).alias("rule"), _quantize_ratio(rule).alias("cutoff"))
            for rule in RULES
        )
    )
    eligible_df = stats_df.filter(~fails_base_rules()).select(
        "doc_id", col(stratum).alias("stratum"), ratios.alias("levels")
    )
    holdout_df = eligible_df.join(
        get_valid_labels(labels, label_col), "doc_id"
    ).distinct()
    bins = holdout_df.select("stratum", "label", inline("levels")).groupBy(
        "stratum", "rule", "cutoff"
    )
    histogram = materialize_parquet(
        bins.agg(F.sum("label").alias("good"), F.sum(1 - col("label")).alias("bad"))
    )

    n_tests = max(1, histogram.select("stratum", "rule").distinct().count())
    max_rate = risk.max_false_rejection / len(RULES)
    alpha = (1 - risk.confidence) / n_tests

    @arrow_udf("long")
    def get_max_rejections(n_good: pa.Array) -> pa.Array:
        sample_sizes = n_good.dictionary_encode()
        critical_values = [
            lower_critical_value(size, max_rate, alpha)
            for size in sample_sizes.dictionary.to_pylist()
        ]
        return pa.array(critical_values, pa.int64()).take(sample_sizes.indices)

    rule_window = Window.partitionBy("stratum", "rule")
    candidates = histogram.select(
        "stratum",
        "rule",
        "cutoff",
        F.sum("good").over(rule_window).alias("n_good"),
        F.sum("good").over(rule_window.orderBy(desc("cutoff"))).alias("good_rejected"),
        F.sum("bad").over(rule_window.orderBy(desc("cutoff"))).alias("bad_rejected"),
    )
    gain = col("bad_rejected") - col("good_rejected")
    valid_cutoffs = candidates.filter(
        (gain > 0) & (col("good_rejected") <= get_max_rejections("n_good"))
    )
    ranked_cutoffs = valid_cutoffs.withColumn(
        "rank", row_number().over(rule_window.orderBy(gain.desc(), desc("cutoff")))
    )
    return ranked_cutoffs.filter("rank = 1").drop("rank")


def apply_cutoffs(
    stats_df: DataFrame, cutoffs: DataFrame, stratum: str = "lang"
) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` (rule names) and ``kept`` (true if no rule failed) to every row.

    Existing columns with these names are overwritten. Strata without cutoffs are checked against the base rules only.
    The cutoffs are joined from a materialized table, which Spark broadcasts if it is small enough.
    """
    join_key = temp_column_name()
    cutoffs_col = temp_column_name()
    cutoff_exprs = [
        F.max(when(col("rule") == rule, col("cutoff"))).alias(rule) for rule in RULES
    ]
    lookup_df = materialize_parquet(
        cutoffs.groupBy(col("stratum").alias(join_key)).agg(
            struct(*cutoff_exprs).alias(cutoffs_col)
        )
    )
    failed_rules = array_compact(
        array(
            *(
                when(_quantize_ratio(rule) >= col(cutoffs_col)[rule], rule)
                for rule in RULES
            )
        )
    )
    result_cols = {
        "base_failed": fails_base_rules(),
        "kept": ~fails_base_rules() & (F.size(failed_rules) == 0),
        "failed_rules": failed_rules,
    }
    return (
        stats_df.join(lookup_df, col(stratum).eqNullSafe(col(join_key)), "left")
        .withColumns(result_cols)
        .drop(join_key, cutoffs_col)
    )


def drop_rejected(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    risk: RiskConstraint = RiskConstraint(),
) -> DataFrame:
    """Fit cutoffs on the labelled ``docs`` and return the rows that pass, with all their columns unchanged.

    The texts are read twice, once to fit and once to filter, to avoid shuffling them in a join with the results.
    """
    input_df = docs.select(
        "doc_id", col(stratum).alias("stratum"), "text", struct("*").alias("row")
    )
    stats_df = with_statistics(input_df)
    cutoffs = fit_cutoffs(
        materialize_parquet(stats_df.drop("text", "row")), labels, "stratum", risk
    )
    return apply_cutoffs(stats_df, cutoffs, "stratum").filter("kept").select("row.*")
