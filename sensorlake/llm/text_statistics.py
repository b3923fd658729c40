"""Text statistics used by the quality rules."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from sensorlake.llm.arrays import (
    Words,
    get_buffers,
    group_keys,
    sum_segments,
    split_words,
    iter_text_chunks,
)
from sensorlake.llm.frames import clean_text, temp_column_name

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
SYMBOLS = "#*$%&|<>"


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add exact counts over each full ``text`` without a shuffle, overwriting any columns with the same names.

    - ``n_words``: words split on ASCII whitespace, and ``word_chars``: their total number of code points.
    - ``n_symbols``: occurrences of characters in ``SYMBOLS``.
    - ``n_lines``: non-blank lines, split on line feeds, and ``n_dup_lines``: those that duplicate an earlier line.
    - ``n_repeat_words``: words in a trigram that occurs more than once in the text, including its first occurrence.

    All counts are 0 for null and empty texts.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(count_statistics, iter_text_chunks(batch))

    stats_col = temp_column_name()
    # Mark the UDF as nondeterministic so Spark does not evaluate it again for a filter on the counts.
    stats_df = docs.withColumn(
        stats_col, compute_statistics.asNondeterministic()(clean_text())
    )
    return stats_df.withColumns(
        {name: col(stats_col)[name] for name in COUNT_COLUMNS}
    ).drop(stats_col)


def count_statistics(texts: pa.StringArray) -> pa.StructArray:
    """Compute the counts for each text. The input must not contain nulls."""
    words = split_words(texts)
    word_chars = sum_segments(
        pc.utf8_length(words.distinct).to_numpy()[words.codes], words.offsets
    )
    n_lines, n_distinct_lines = _count_lines(texts)
    counts = (
        np.diff(words.offsets),
        word_chars,
        _count_symbols(texts),
        n_lines - n_distinct_lines,
        _count_repeated_words(words),
        n_lines,
    )
    return pa.StructArray.from_arrays(
        [pa.array(values, pa.int64()) for values in counts], COUNT_COLUMNS
    )


def _count_symbols(texts: pa.StringArray) -> np.ndarray:
    offsets, data = get_buffers(texts)
    is_symbol = np.logical_or.reduce([data == byte for byte in SYMBOLS.encode()])
    return np.diff(np.searchsorted(np.flatnonzero(is_symbol), offsets))


def _count_lines(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    split_lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_ltrim_whitespace(split_lines.flatten()), "")
    doc_indices = split_lines.value_parent_indices().filter(has_word).to_numpy()
    lines = split_lines.flatten().filter(has_word).dictionary_encode()
    order, offsets = group_keys(
        doc_indices * len(lines.dictionary) + lines.indices.to_numpy()
    )
    return np.bincount(doc_indices, minlength=len(texts)), np.bincount(
        doc_indices[order[offsets[:-1]]], minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a repeated trigram.

    A trigram can only repeat if its leading bigram repeats in the same text, so only those bigrams are extended.
    """
    codes = words.codes.astype(np.int64)
    vocab_size = len(words.distinct)
    doc_indices = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    prefixes = doc_indices[starts] * vocab_size + codes[starts]
    for shift in (1, 2):
        order, offsets = group_keys(prefixes * vocab_size + codes[starts + shift])
        group_sizes = np.diff(offsets)
        starts = starts[order[np.repeat(group_sizes > 1, group_sizes)]]
        prefixes = np.repeat(
            np.arange(np.count_nonzero(group_sizes > 1)), group_sizes[group_sizes > 1]
        )
    is_repeated = np.zeros(len(codes), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return sum_segments(is_repeated, words.offsets)
