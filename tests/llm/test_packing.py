"""Test power-of-two sequence packing against a pure-Python reference implementation."""

import zlib

import numpy as np
import pytest

from sensorlake.llm import queries
from sensorlake.llm.inputs import table
from sensorlake.llm.packing import (
    split_into_sequences,
    pack_documents,
    decompose_lengths,
    read_buckets,
)
from sensorlake.llm.tokenizing import pack_ids
from tests.compare import assert_same_rows, records
from tests.llm.corpus import EDGE_CASE_ROWS


def reference_chunks(doc_id, token_ids, max_length):
    start, length = 0, max_length
    while start < len(token_ids):
        while start + length > len(token_ids):
            length //= 2
        yield doc_id, start, length, len(token_ids), pack_ids(
            token_ids[start : start + length]
        )
        start += length


def test_lengths_decompose_into_full_sequences_and_power_of_two_remainders():
    doc_indices, lengths = decompose_lengths(np.array([1, 7, 8, 9, 21]), 8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 4),
        (1, 2),
        (1, 1),
        (2, 8),
        (3, 8),
        (3, 1),
        (4, 8),
        (4, 8),
        (4, 4),
        (4, 1),
    ]


def test_buckets_contain_each_token_of_edge_case_rows_once(
    spark, odd_docs, words, library_ids, tmp_path
):
    index_df = pack_documents(
        odd_docs, words, str(tmp_path / "packed"), end_id=2, max_length=256
    )
    expected = [
        chunk
        for doc_id, text in EDGE_CASE_ROWS
        for chunk in reference_chunks(doc_id, [*library_ids(text), 2], 256)
    ]
    stored_df = read_buckets(spark, str(tmp_path / "packed"))
    assert_same_rows(
        stored_df.select("doc_id", "start", "length", "doc_tokens", "ids"), expected
    )
    assert {path.name for path in tmp_path.glob("packed/length=*")} == {
        f"length={2**power}" for power in range(9)
    }

    rows = sorted(records(index_df), key=lambda row: row["sequence_id"])
    assert [row["sequence_id"] for row in rows] == list(range(len(expected)))
    assert [row["length"] for row in rows] == sorted(
        (chunk[2] for chunk in expected), reverse=True
    )
    assert {row["offset"] for row in rows} == {0}


def test_query_assigns_deterministic_sequence_ids(
    spark, tiny_data, library_ids, at_any_size
):
    docs = table(spark, tiny_data, "documents").collect()
    chunks = [
        chunk
        for row in docs
        for chunk in reference_chunks(row.doc_id, [*library_ids(row.text), 2], 4096)
    ]
    chunks.sort(key=lambda chunk: (-chunk[2], *chunk))
    expected = [
        (*chunk[:3], zlib.crc32(chunk[4]), chunk[3], seq_id, 0)
        for seq_id, chunk in enumerate(chunks)
    ]
    assert_same_rows(queries.packed_sequences(spark, tiny_data), expected)


def test_empty_table_produces_no_sequences(no_docs, words, tmp_path):
    assert (
        pack_documents(no_docs, words, str(tmp_path / "packed"), end_id=2).count() == 0
    )


def test_rejects_non_power_of_two_max_length(no_docs, words):
    with pytest.raises(ValueError, match="power of two"):
        split_into_sequences(no_docs, words, end_id=2, max_length=3000)
