"""Tests for the window network's gradient and masking, and for scores against a reference and on held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sensorlake.llm import queries
from sensorlake.llm.pseudo_likelihood import train_model
from sensorlake.llm.window_network import (
    NUM_CLASSES,
    PAD_CLASS,
    ForwardPass,
    init_weights,
    iter_stream_chunks,
    to_padded_stream,
)
from tests.compare import collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, reference_words, prose

TRAINING_DOCS = [(seed, prose(1000 + seed, 200)) for seed in range(400)]
OPTIONS = {"shard_words": 10_000, "batch_words": 128, "frequent_words": 600}


@pytest.fixture(scope="module")
def weights():
    initial_weights = init_weights(np.ones(NUM_CLASSES))
    return initial_weights + np.random.default_rng(0).normal(
        0, 0.3, len(initial_weights)
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_model(make_documents(spark, TRAINING_DOCS), **OPTIONS)


def compute_log_probability(weights, window):
    return ForwardPass(weights, np.array(window, np.int16)).log_chances()[0]


def test_masked_word_distribution_sums_to_one_and_uses_bidirectional_context(weights):
    assert sum(
        math.exp(compute_log_probability(weights, [1, 2, word, 3, 4]))
        for word in range(NUM_CLASSES)
    ) == pytest.approx(1)
    windows = [
        [1, 2, 5, 3, 4],
        [9, 2, 5, 3, 4],
        [1, 9, 5, 3, 4],
        [1, 2, 5, 9, 4],
        [1, 2, 5, 3, 9],
    ]
    assert len({compute_log_probability(weights, window) for window in windows}) == 5


def test_gradient_matches_finite_differences(weights):
    rng = np.random.default_rng(1)
    chunk = to_padded_stream(
        rng.integers(0, NUM_CLASSES, 60), np.array([0, 25, 25, 60])
    )
    gradient = ForwardPass(weights, chunk).gradient()
    for indices in np.array_split(np.arange(len(weights)), 60):
        step = np.zeros(len(weights))
        step[indices] = 1e-6 * rng.normal(size=len(indices))
        lower, higher = (
            ForwardPass(weights + sign * step, chunk).log_chances().sum()
            for sign in (-1, 1)
        )
        assert gradient @ step == pytest.approx(
            (lower - higher) / 2, rel=1e-4, abs=1e-11
        )


def test_each_word_is_predicted_once_regardless_of_chunk_size(weights):
    stream = to_padded_stream(np.arange(50), np.array([0, 1, 1, 30, 50]))
    expected = ForwardPass(weights, stream).log_chances()
    assert len(expected) == 50
    for chunk_size in (1, 7):
        chunk_log_probs = [
            ForwardPass(weights, chunk).log_chances()
            for chunk in iter_stream_chunks(stream, chunk_size)
        ]
        assert np.concatenate(chunk_log_probs) == pytest.approx(expected)


def test_scores_match_reference_with_exact_word_counts(spark, model):
    counts = Counter(
        word for _, text in TRAINING_DOCS for word in reference_words(text)
    )
    texts = [TRAINING_DOCS[0][1], f"{prose(1, 40)} unheard-of", "ka"]
    all_words = [*counts, *reference_words(" ".join(texts))]
    word_to_class = dict(
        zip(all_words, model.vocabulary.look_up(pa.array(all_words))[1])
    )
    class_counts = Counter(word_to_class[word] for word in counts.elements())
    assert len(counts) == model.word_counts.count() > 10 * len(model.vocabulary.hashes)

    def reference_score(words):
        classes = [
            PAD_CLASS,
            PAD_CLASS,
            *map(word_to_class.get, words),
            PAD_CLASS,
            PAD_CLASS,
        ]
        in_class_log_prob = sum(
            math.log(max(counts[word], 1) / (class_counts[word_to_class[word]] + 1))
            for word in words
        )
        total = in_class_log_prob + sum(
            compute_log_probability(model.weights, classes[i : i + 5])
            for i in range(len(words))
        )
        return len(words), total, math.exp(-total / len(words))

    for doc_id, *score in collect_tuples(
        model.score(make_documents(spark, enumerate(texts)))
    ):
        assert score == pytest.approx(
            reference_score(reference_words(texts[doc_id])), rel=1e-5
        )


def test_held_out_texts_score_higher_than_shuffled_copies(spark, model):
    texts = [prose(seed, 200).split() for seed in range(40)]
    shuffled = [random.Random(0).sample(words, len(words)) for words in texts]
    scores = (
        model.score(make_documents(spark, enumerate(map(" ".join, texts + shuffled))))
        .orderBy("doc_id")
        .toPandas()
    )
    assert (
        scores.log_likelihood[:40].to_numpy() > scores.log_likelihood[40:].to_numpy()
    ).all()


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained = train_model(
        make_documents(spark, reversed(TRAINING_DOCS)).coalesce(1), **OPTIONS
    )
    assert np.allclose(retrained.weights, model.weights, atol=1e-4)


def test_training_and_scoring_handle_edge_case_rows(odd_docs):
    rows = collect_tuples(train_model(odd_docs).score(odd_docs))
    assert Counter(row[:2] for row in rows) == Counter(
        (doc_id, len(reference_words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    for _, n_words, log_likelihood, perplexity in rows:
        assert (
            (log_likelihood < 0 and 1 < perplexity < math.inf)
            if n_words
            else (log_likelihood, perplexity) == (0, None)
        )


def test_model_trained_on_empty_table_can_score(spark, no_docs):
    empty_model = train_model(no_docs)
    assert empty_model.score(no_docs).count() == 0
    assert collect_tuples(empty_model.score(make_documents(spark, [(1, "two words")])))[
        0
    ][3] == pytest.approx(NUM_CLASSES, rel=1e-4)


def test_query_scores_every_document(spark, tiny_data):
    scores = queries.language_model_scores(spark, tiny_data).toPandas()
    assert (
        scores.doc_id.is_unique
        and len(scores) == spark.read.parquet(f"{tiny_data}/documents.parquet").count()
    )
    assert (scores.log_likelihood[scores.n_words > 0] < 0).all()
