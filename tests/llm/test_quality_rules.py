"""Tests for text statistics against a reference implementation, and cutoff risk bounds against exact binomial sums."""

import math
from collections import Counter
from fractions import Fraction

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from sensorlake.llm import queries
from sensorlake.llm.binomial import lower_critical_value
from sensorlake.llm.quality_rules import (
    RiskConstraint,
    apply_cutoffs,
    drop_rejected,
    fit_cutoffs,
)
from sensorlake.llm.text_statistics import (
    COUNT_COLUMNS,
    count_statistics,
    with_statistics,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents,
    make_df,
    junk,
    make_labels,
    reference_words,
    prose,
    run_sql_on_documents,
)

TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "a ", "b ", "a\n", *"é|\n\r\t\x1c\xa0"]), max_size=25
).map("".join)


def plain_counts(text):
    text, words = text or "", reference_words(text)
    lines = [line for line in text.split("\n") if reference_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(lines),
    )


def make_holdout(spark, groups):
    """Build statistics and labels for 100-word documents from (language, symbol count, label, document count) tuples."""
    rows = [group[:3] for group in groups for _ in range(group[3])]
    column_types = {"doc_id": pa.int64(), "lang": pa.string(), "n_symbols": pa.int64()}
    stats_df = make_df(
        spark, [(doc_id, *row[:2]) for doc_id, row in enumerate(rows)], **column_types
    )
    constants = {
        "n_words": 100,
        "word_chars": 500,
        "n_dup_lines": 0,
        "n_repeat_words": 0,
        "n_lines": 5,
    }
    stats_df = stats_df.withColumns(
        {name: lit(value) for name, value in constants.items()}
    )
    return stats_df, make_labels(
        spark, [(doc_id, row[2]) for doc_id, row in enumerate(rows)]
    )


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXT_STRATEGY, min_size=1))
def test_statistics_match_reference(texts):
    actual = count_statistics(pa.array(["skipped", *texts])[1:]).to_pylist()
    assert [tuple(row.values()) for row in actual] == list(map(plain_counts, texts))


def test_statistics_handle_edge_case_rows(odd_docs):
    expected = [(doc_id, *plain_counts(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        with_statistics(odd_docs).select("doc_id", *COUNT_COLUMNS), expected
    )


@pytest.mark.parametrize("trials", [0, 1, 50, 298, 299, 900])
@pytest.mark.parametrize("rate", [Fraction(1, 100), Fraction(4, 5)])
def test_lower_critical_value_matches_exact_binomial_cdf(trials, rate):
    def binomial_cdf(count):
        return sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(count + 1)
        )

    critical_value = lower_critical_value(trials, float(rate), 0.05)
    assert (
        binomial_cdf(critical_value)
        <= Fraction(1, 20)
        < binomial_cdf(critical_value + 1)
    )


def test_cutoff_is_selected_only_within_bonferroni_corrected_bound(spark):
    max_rejected = lower_critical_value(2000, 0.01, 0.05 / (5 * 4))
    assert 0 < max_rejected < lower_critical_value(2000, 0.01, 0.05) - 1
    stats_df, labels_df = make_holdout(
        spark,
        [
            *[
                ("within", 1, 1, 2000 - max_rejected),
                ("within", 60, 1, max_rejected),
                ("within", 50, 0, 100),
            ],
            *[
                ("beyond", 1, 1, 1999 - max_rejected),
                ("beyond", 60, 1, max_rejected + 1),
                ("beyond", 50, 0, 100),
            ],
            *[("scarce", 1, 1, 100), ("scarce", 50, 0, 100)],
            *[
                (None, 1, 1, 1995),
                (None, 20, 1, 5),
                (None, 20, 0, 5),
                (None, 80, 0, 100),
                (None, 90, None, 3),
            ],
        ],
    )
    cutoffs_df = fit_cutoffs(stats_df.union(stats_df), labels_df)
    summary_df = cutoffs_df.select(
        "stratum", "rule", "n_good", "good_rejected", "bad_rejected"
    )
    assert_same_rows(
        summary_df,
        [
            ("within", "symbols", 2000, max_rejected, 100),
            (None, "symbols", 2000, 0, 100),
        ],
    )
    rejected_df = (
        apply_cutoffs(stats_df, cutoffs_df)
        .filter("NOT kept")
        .groupBy("lang", "failed_rules")
        .count()
    )
    assert_same_rows(
        rejected_df,
        [("within", ["symbols"], 100 + max_rejected), (None, ["symbols"], 103)],
    )


def test_base_rules_at_boundary_values(spark):
    def make_text(n_repeated, n_unique):
        return " ".join([*["same"] * n_repeated, *map(str, range(n_unique))])

    docs_df = make_documents(
        spark,
        enumerate(
            [make_text(0, 49), make_text(0, 50), make_text(30, 30), make_text(31, 30)]
        ),
    )
    assert_same_rows(
        drop_rejected(docs_df, make_labels(spark, [])).select("doc_id"), [(1,), (2,)]
    )


def test_drops_unlabelled_junk_and_keeps_clean_rows_unchanged(spark, at_any_size):
    docs_df = make_documents(
        spark, [(seed, (prose if seed % 5 else junk)(seed, 80)) for seed in range(1500)]
    )
    labels_df = make_labels(spark, [(seed, int(seed % 5 > 0)) for seed in range(1000)])
    filtered_df = drop_rejected(docs_df, labels_df)
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(filtered_df, docs_df.filter("doc_id % 5 > 0"))


def test_base_rules_handle_edge_case_rows_and_empty_table(spark, odd_docs, no_docs):
    accepted_ids = collect_tuples(
        drop_rejected(odd_docs, make_labels(spark, [(12, 1), (0, 0)])).select("doc_id")
    )
    assert_same_rows(
        accepted_ids,
        [(doc_id,) for doc_id in (11, 12, 13, 20, 20, 21, 21, -7, 2**62, None)],
    )
    assert drop_rejected(no_docs, make_labels(spark, [])).count() == 0


def test_query_counts_match_reference_sql(spark, data):
    verdicts_df = queries.quality_rule_verdicts(spark, data)
    assert_same_rows(
        verdicts_df.drop("kept", "failed_rules"),
        run_sql_on_documents(data, queries.BASE_RULES_SQL),
    )
    assert (
        verdicts_df.filter("kept != (NOT base_failed AND failed_rules = '')").count()
        == 0
    )


def test_risk_constraint_rejects_invalid_confidence():
    with pytest.raises(ValueError, match="confidence"):
        RiskConstraint(confidence=1)
