"""Score documents with a masked language model trained on the corpus itself.

A document's pseudo-log-likelihood is the sum of each word's log-probability given its left and right context
(Salazar et al., "Masked language model scoring"). Here that probability is factorized as:

    P(word | context) = P(word class | context) * P(word | word class)

The window network predicts the first factor. The second comes from exact word counts over the whole corpus. The most
frequent words each have their own class, and the rest are grouped by capitalization and suffix.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from sensorlake.llm.arrays import (
    iter_document_chunks,
    hash_strings,
    sizes_to_offsets,
    split_words,
)
from sensorlake.llm.frames import select_id_and_text, materialize_parquet
from sensorlake.llm.window_network import (
    NUM_CLASSES,
    Adam,
    ForwardPass,
    init_weights,
    iter_stream_chunks,
    to_padded_stream,
)

_FREQUENT_WORD_CLASSES = NUM_CLASSES // 2
_SCORING_BATCH_SIZE = 4096
_WEIGHT_PARTS = 64


def _compute_shape_classes(words: pa.StringArray) -> np.ndarray:
    is_capitalized = pc.utf8_is_upper(pc.utf8_slice_codeunits(words, 0, 1)).to_numpy(
        zero_copy_only=False
    )
    suffixes = pc.utf8_slice_codeunits(words, -2).dictionary_encode()
    suffix_buckets = (
        hash_strings(suffixes.dictionary)
        % ((NUM_CLASSES - _FREQUENT_WORD_CLASSES) // 2)
    ).astype(np.int64)
    return (
        _FREQUENT_WORD_CLASSES
        + is_capitalized * ((NUM_CLASSES - _FREQUENT_WORD_CLASSES) // 2)
        + suffix_buckets[suffixes.indices.to_numpy()]
    )


@dataclass(frozen=True)
class Vocabulary:
    """Bounded-size word statistics sent to every task: per-class totals and counts of the frequent words."""

    class_counts: np.ndarray
    hashes: np.ndarray  # Sorted.
    counts: np.ndarray
    ranks: np.ndarray

    def look_up(
        self, words: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's hash, class and count. The count is 0 for words outside the frequent set."""
        hashes = hash_strings(words).view(np.int64)
        classes = _compute_shape_classes(words)
        if not len(self.hashes):
            return hashes, classes, np.zeros(len(words), np.int64)
        indices = np.searchsorted(self.hashes[:-1], hashes)
        found = self.hashes[indices] == hashes
        ranks = self.ranks[indices]
        return (
            hashes,
            np.where(found & (ranks < _FREQUENT_WORD_CLASSES), ranks, classes),
            found * self.counts[indices],
        )


@dataclass(frozen=True)
class MaskedLanguageModel:
    """A trained model. ``word_counts`` is a materialized table that grows with the corpus; the rest is fixed-size."""

    vocabulary: Vocabulary
    weights: np.ndarray
    word_counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_words``, ``log_likelihood`` (sum of natural logs) and ``pseudo_perplexity`` per row.

        Words are split on ASCII whitespace. Words not seen in training get a count of 1. Null texts and texts without
        words get a log-likelihood of 0 and a null perplexity. Rows with a null or duplicate ID are scored normally.
        Other columns are ignored.
        """
        partial_scores = _score_partitions(
            select_id_and_text(docs), self.vocabulary, self.weights
        )
        partial_scores = materialize_parquet(
            partial_scores.withColumn("row", monotonically_increasing_id())
        )
        # Tasks assumed a count of 1 for out-of-vocabulary words. These words are rare, so the join has no hot keys.
        rare_words = partial_scores.select("row", explode("rare_words").alias("word"))
        rare_words = rare_words.join(self.word_counts.filter("count > 1"), "word")
        corrections = rare_words.groupBy("row").agg(
            F.sum(log("count")).alias("correction")
        )
        log_likelihood = col("log_likelihood") + coalesce("correction", lit(0.0))
        return partial_scores.join(corrections, "row", "left").select(
            "doc_id",
            "n_words",
            log_likelihood.alias("log_likelihood"),
            exp(-try_divide(log_likelihood, "n_words")).alias("pseudo_perplexity"),
        )


def _score_partitions(
    texts: DataFrame, vocabulary: Vocabulary, weights: np.ndarray
) -> DataFrame:
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, chunk in iter_document_chunks(batches):
            words = split_words(chunk)
            hashes, classes, counts = vocabulary.look_up(words.distinct)
            stream = to_padded_stream(classes[words.codes], words.offsets)
            class_log_probs = [
                ForwardPass(weights, stream_chunk).log_chances()
                for stream_chunk in iter_stream_chunks(stream, _SCORING_BATCH_SIZE)
            ]
            within_class_log_probs = np.log(
                np.maximum(counts, 1) / (vocabulary.class_counts[classes] + 1)
            )
            log_probs = (
                np.concatenate([np.zeros(0), *class_log_probs])
                + within_class_log_probs[words.codes]
            )

            n_words = np.diff(words.offsets)
            is_rare = (counts == 0)[words.codes]
            log_likelihoods = np.bincount(
                np.repeat(np.arange(len(chunk)), n_words), log_probs, len(chunk)
            )
            rare_words = pa.ListArray.from_arrays(
                sizes_to_offsets(is_rare)[words.offsets], hashes[words.codes[is_rare]]
            )
            batch = batch.append_column("n_words", pa.array(n_words, pa.int64()))
            yield batch.append_column(
                "log_likelihood", pa.array(log_likelihoods, pa.float64())
            ).append_column("rare_words", rare_words)

    return texts.mapInArrow(
        score_batches,
        "doc_id long, n_words long, log_likelihood double, rare_words array<long>",
    )


def train_model(
    docs: DataFrame,
    rounds_per_epoch: int = 3,
    epochs: int = 1,
    shard_words: int = 2_000_000,
    batch_words: int = 4096,
    learning_rate: float = 0.01,
    frequent_words: int = 1 << 18,
) -> MaskedLanguageModel:
    """Count the words in ``docs`` and train the network on all of them for ``epochs`` epochs.

    Documents are hash-partitioned into ``rounds_per_epoch`` splits. Each round shuffles one split into shards of about
    ``shard_words`` words, trains a copy of the weights on each shard, and averages the copies to initialize the next
    round. The model is therefore independent of the cluster and the input partitioning. ``frequent_words`` limits how
    many word counts are sent to each task and does not affect scores.
    """
    texts = select_id_and_text(docs)
    word_counts = materialize_parquet(_count_words(texts))
    vocabulary = _build_vocabulary(
        word_counts, max(frequent_words, _FREQUENT_WORD_CLASSES)
    )
    n_shards = max(
        1, math.ceil(vocabulary.class_counts.sum() / rounds_per_epoch / shard_words)
    )

    hashed_df = texts.select(xxhash64("doc_id", "text").alias("lot"), "text")
    weights = init_weights(vocabulary.class_counts)
    for step in range(epochs * rounds_per_epoch):
        split_df = hashed_df.filter(
            pmod("lot", lit(rounds_per_epoch)) == step % rounds_per_epoch
        )
        shards = split_df.repartition(n_shards, "lot").sortWithinPartitions("lot")
        weights = _train_shards(
            shards,
            vocabulary,
            weights,
            batch_words,
            learning_rate / math.sqrt(step + 1),
        )
    return MaskedLanguageModel(vocabulary, weights, word_counts.select("word", "count"))


def _count_words(texts: DataFrame) -> DataFrame:
    """Return the 64-bit hash (``word``), ``shape_class`` and ``count`` of each distinct word."""

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, chunk in iter_document_chunks(batches):
            distinct_words, codes, _ = split_words(chunk)
            hashes = hash_strings(distinct_words).view(np.int64)
            classes = _compute_shape_classes(distinct_words)
            yield pa.record_batch(
                {"word": hashes, "shape_class": classes, "count": np.bincount(codes)}
            )

    counts = texts.mapInArrow(
        compute_partial_counts, "word long, shape_class long, count long"
    ).groupBy("word")
    return counts.agg(
        F.min("shape_class").alias("shape_class"), F.sum("count").alias("count")
    )


def _build_vocabulary(word_counts: DataFrame, frequent_words: int) -> Vocabulary:
    class_counts = np.zeros(NUM_CLASSES, np.int64)
    n_selected = 0
    min_count = 0
    for bit_length, n_words in sorted(
        word_counts.groupBy(length(F.bin("count"))).count().collect(), reverse=True
    ):
        if n_selected < frequent_words:
            n_selected = n_selected + n_words
            min_count = 1 << (bit_length - 1)
    for shape_class, count in word_counts.groupBy("shape_class").sum("count").collect():
        class_counts[shape_class] = count

    # Filter first so that tasks do not each send a full top-k list.
    top_words = (
        word_counts.filter(col("count") >= min_count)
        .orderBy(desc("count"), "word")
        .limit(frequent_words)
    )
    hashes, shape_classes, counts = (
        column.to_numpy() for column in top_words.toArrow().columns
    )
    singleton_class_counts = counts[:_FREQUENT_WORD_CLASSES]
    np.subtract.at(
        class_counts, shape_classes[:_FREQUENT_WORD_CLASSES], singleton_class_counts
    )
    class_counts[: len(singleton_class_counts)] = singleton_class_counts
    ranks = np.argsort(hashes)
    return Vocabulary(class_counts, hashes[ranks], counts[ranks], ranks)


def _train_shards(
    shards: DataFrame,
    vocabulary: Vocabulary,
    weights: np.ndarray,
    batch_words: int,
    learning_rate: float,
) -> np.ndarray:
    """Train a copy of the weights on each partition and return their average, weighted by partition word count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Adam(weights, learning_rate)
        n_words = 0
        for _, chunk in iter_document_chunks(batches):
            words = split_words(chunk)
            _, classes, _ = vocabulary.look_up(words.distinct)
            for stream_chunk in iter_stream_chunks(
                to_padded_stream(classes[words.codes], words.offsets), batch_words
            ):
                optimizer.step(ForwardPass(optimizer.weights, stream_chunk).gradient())
            n_words += len(words.codes)
        if n_words:
            weight_parts = np.array_split(optimizer.weights, _WEIGHT_PARTS)
            yield pa.record_batch(
                {
                    "part": range(len(weight_parts)),
                    "n_words": [n_words] * len(weight_parts),
                    "values": weight_parts,
                }
            )

    def average_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted_sum, n_words = 0.0, 0
        for batch in batches:
            shard_sizes = batch["n_words"].to_numpy()
            part_id = batch["part"][:1]
            weighted_sum += shard_sizes @ batch["values"].flatten().to_numpy().reshape(
                len(shard_sizes), -1
            )
            n_words += shard_sizes.sum()
        yield pa.record_batch({"part": part_id, "values": [weighted_sum / n_words]})

    shard_weights = shards.mapInArrow(
        train_partition, "part long, n_words long, values array<float>"
    )
    mean_weights = (
        shard_weights.groupBy("part")
        .applyInArrow(average_weights, "part long, values array<double>")
        .toArrow()
    )
    return (
        pc.list_flatten(mean_weights.sort_by("part")["values"])
        .to_numpy()
        .astype(np.float32)
        if len(mean_weights)
        else weights
    )
