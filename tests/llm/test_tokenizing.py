"""Tests for the per-word and trie BPE encoders against full-text encoding by the tokenizers library."""

import hashlib
import itertools
import random
import sys

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers.models import BPE

from sensorlake.llm import queries, tokenizing
from sensorlake.llm.inputs import PIECE_TOKENIZER, table, get_tokenizer
from sensorlake.llm.tokenizing import (
    CachedEncoder,
    TokenizerFile,
    load_json_tokenizer,
    unpack_ids,
)
from sensorlake.llm.trie_bpe import Codec, MergeTable, TrieBpe, encode_words
from tests.compare import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, get_physical_plan

EDGE_CASE_FRAGMENTS = [
    *" \t\n.,!?'sSaAJΣİé1²\N{COMBINING CARON}\xa0\x1c",
    "'re",
    "<|endoftext|>",
    "<|",
    "The",
]
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"), max_size=30
).map("".join)


@pytest.fixture(scope="module")
def encoders(words):
    return tokenizing.json_encoder(words.content), Codec(words.content).encode


@settings(max_examples=300, deadline=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_both_encoders_match_library_token_ids(encoders, library_ids, texts):
    for encode in encoders:
        assert list(map(unpack_ids, encode(pa.array(texts)).to_pylist())) == list(
            map(library_ids, texts)
        )


def test_trailing_punctuation_split_matches_library_for_every_letter(encoders, library):
    characters = pa.array(
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if not 0xD800 <= code_point < 0xE000
    )
    texts = [
        f"J{letter}."
        for letter in characters.filter(pc.utf8_is_alpha(characters)).to_pylist()
    ]
    expected = library.encode_batch_fast(texts, add_special_tokens=False)
    actual = map(unpack_ids, encoders[0](pa.array(texts)).to_pylist())
    assert [
        text
        for text, ids, encoding in zip(texts, actual, expected)
        if ids != encoding.ids
    ] == []


def test_encoders_match_library_for_all_latin_1_pairs(encoders, library):
    texts = [
        "".join(pair) for pair in itertools.product(map(chr, range(256)), repeat=2)
    ]
    expected = [
        encoding.ids
        for encoding in library.encode_batch_fast(texts, add_special_tokens=False)
    ]
    for encode in encoders:
        assert list(map(unpack_ids, encode(pa.array(texts)).to_pylist())) == expected


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    content = get_tokenizer("byte_bpe_50k.json").content
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = [
        encoding.ids
        for encoding in load_json_tokenizer(content).encode_batch(
            texts, add_special_tokens=False
        )
    ]
    assert (
        list(
            map(
                unpack_ids,
                tokenizing.json_encoder(content)(pa.array(texts)).to_pylist(),
            )
        )
        == expected
    )


def test_cached_encoder_encodes_each_string_once_until_cache_is_full(monkeypatch):
    cache_misses = []
    encoder = CachedEncoder(
        lambda strings: [
            cache_misses.append(string) or string.encode() for string in strings
        ]
    )
    assert encoder(pa.array(["a", "b", "a"])).to_pylist() == [b"a", b"b", b"a"]
    assert encoder(pa.array(["c", "b"])).to_pylist() == [b"c", b"b"]
    monkeypatch.setattr(tokenizing, "MEMO_BYTES", 1)
    assert encoder(pa.array(["a"])).to_pylist() == [b"a"]
    assert cache_misses == ["a", "b", "c", "a"]


@pytest.mark.parametrize("seed", range(20))
def test_trie_encoding_matches_bpe_for_all_short_words_with_random_vocabulary(seed):
    rng = random.Random(seed)
    tokens, merges = ["a", "b", "a</w>", "b</w>"], []
    while len(merges) < 25:
        left, right = (
            rng.choice(tokens[: rng.randint(2, len(tokens))]) for _ in range(2)
        )
        if not left.endswith(">") and left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    vocab = {token: token_id for token_id, token in enumerate(tokens)}
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in itertools.product("ab", repeat=length)
    ]
    model = BPE(vocab, merges, end_of_word_suffix="</w>")
    expected = [[token.id for token in model.tokenize(word)] for word in words]
    assert encode_words(MergeTable(vocab, merges, "</w>"), words) == expected


def test_encodes_very_long_words_with_shared_prefix(encoders, library_ids):
    texts = ["ab" * 100_000, "ab" * 100_000 + "c"]
    assert list(map(unpack_ids, encoders[1](pa.array(texts)).to_pylist())) == list(
        map(library_ids, texts)
    )


def test_shared_prefix_is_encoded_once():
    class CountingMergeTable(MergeTable):
        steps = 0

        def extend(self, last_tokens, text, length):
            self.steps += length - len(last_tokens)
            super().extend(last_tokens, text, length)

    merge_table = CountingMergeTable(
        {"a": 0, "b": 1, "a</w>": 2, "b</w>": 3}, [], "</w>"
    )
    assert encode_words(merge_table, ["aaaab", "aaaaa", "aaaaba"]) == [
        [0, 0, 0, 0, 3],
        [0, 0, 0, 0, 2],
        [0, 0, 0, 0, 1, 2],
    ]
    assert merge_table.steps == 8


def test_edge_case_round_trip_matches_library(
    spark, odd_docs, words, library, library_ids
):
    codec = TrieBpe(spark, words)
    result_df = codec.decode(codec.encode(odd_docs))
    encoded = [(doc_id, library_ids(text)) for doc_id, text in EDGE_CASE_ROWS]
    assert_same_rows(
        result_df,
        [(*row, library.decode(row[1], skip_special_tokens=False)) for row in encoded],
    )


def test_decoding_skips_null_and_unknown_ids(spark, words, library):
    rows = [(1, None), (2, [320, None, 10**6, -4, 49407]), (3, [])]
    encoded_df = spark.createDataFrame(rows, "doc_id long, ids array<int>")
    decoded_df = (
        TrieBpe(spark, words).decode(encoded_df.coalesce(1)).select("doc_id", "decoded")
    )
    assert collect_tuples(decoded_df) == [
        (1, ""),
        (2, library.decode([320, 49407], skip_special_tokens=False)),
        (3, ""),
    ]


def test_replaces_invalid_utf8_and_handles_empty_table(
    spark, no_docs, words, library_ids
):
    codec = TrieBpe(spark, words)
    # The invalid bytes are synthetic test data.
    invalid_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"ab\xffcd").cast("string").alias("text")
    )
    assert collect_tuples(codec.encode(invalid_df)) == [
        (0, library_ids("ab\N{REPLACEMENT CHARACTER}cd"))
    ]
    assert codec.decode(codec.encode(no_docs)).count() == 0


def test_rejects_unsupported_tokenizers(spark):
    for name in (PIECE_TOKENIZER, "byte_bpe_50k.json"):
        with pytest.raises(ValueError, match="supported"):
            TrieBpe(spark, get_tokenizer(name))
    with pytest.raises(ValueError, match="neither"):
        TokenizerFile("ranks.tiktoken")


def test_round_trip_query_digests_match_library(spark, tiny_data, library, library_ids):
    def compute_digests(ids):
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return len(ids), *(hashlib.sha256(text.encode()).hexdigest() for text in texts)

    result_df = queries.bpe_round_trip(spark, tiny_data)
    rows = table(spark, tiny_data, "documents").collect()
    assert_same_rows(
        result_df,
        [(row.doc_id, *compute_digests(library_ids(row.text))) for row in rows],
    )
    assert "Exchange" not in get_physical_plan(result_df)
