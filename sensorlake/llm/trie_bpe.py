"""Trie-based byte-pair encoding (BPE), with a matching decoder.

Dropping the last token of an encoding gives the encoding of the remaining prefix. An encoding is therefore determined
by the last token of each prefix: the unique token ending at that position that can follow the preceding token (Berglund
and van der Merwe, "Formalizing BPE tokenization"). A depth-first traversal of a trie of distinct words computes this
state once per node, regardless of how many words share the prefix. Merges are never applied to a word directly.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col

from sensorlake.llm.arrays import CHUNK_BYTES, iter_document_chunks, iter_chunk_slices
from sensorlake.llm.frames import select_id_and_text
from sensorlake.llm.tokenizing import (
    ID_TYPE,
    CachedEncoder,
    WorkerSingleton,
    TokenizerFile,
    make_wordwise_encoder,
    flat_ids,
    load_json_tokenizer,
    pack_ids,
    make_latin1_normaliser,
    supports_wordwise_encoding,
)

# A word-final character is a distinct symbol, represented by adding this offset to its code point.
_WORD_END_SHIFT = 0x10000
_MAX_CACHED_PAIRS = 1 << 18
_ENCODED_SCHEMA = "doc_id long, ids array<int>"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, decoded string"


class MergeTable:
    """A BPE vocabulary and its merge rules, indexed for finding the last token of a prefix."""

    def __init__(
        self, vocab: dict[str, int], merges: list[list[str]], end_of_word_suffix: str
    ):
        self._rank_of_pair = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._origin: dict[int, tuple[int, int, int]] = (
            {}
        )  # token -> (merge rank, left token, right token)
        self._verdicts: dict[tuple[int, int], bool] = {}
        token_texts = {}
        for text, token in vocab.items():
            if text[1:] in ("", end_of_word_suffix):
                token_texts[token] = _mark_word_end(text[0]) if text[1:] else text
                self._origin[token] = (-1, token, token)
        for rank, (left_text, right_text) in enumerate(merges):
            token, left, right = (
                vocab[left_text + right_text],
                vocab[left_text],
                vocab[right_text],
            )
            if (
                token in self._origin
                or left not in self._origin
                or right not in self._origin
            ):
                raise ValueError(
                    "every token must come from one merge of earlier tokens"
                )
            self._origin[token] = (rank, left, right)
            # Skip unreachable tokens: if a token's own text does not encode to it, no encoding contains it.
            if (
                left in token_texts
                and right in token_texts
                and self._stay_apart(left, right, rank)
            ):
                token_texts[token] = token_texts[left] + token_texts[right]

        self.lengths = {token: len(text) for token, text in token_texts.items()}
        self._endings = {
            text[start:]: -1
            for text in token_texts.values()
            for start in range(1, len(text))
        }
        self._endings.update((text, token) for token, text in token_texts.items())

    def _stay_apart(self, left: int, right: int, rank_limit: float) -> bool:
        """Return True if no merge with a rank below ``rank_limit`` crosses the boundary between two adjacent tokens.

        Undoes the tokens' merges in reverse order to check every symbol pair that was ever adjacent at the boundary.
        """
        while self._rank_of_pair.get((left, right), math.inf) >= rank_limit:
            (left_rank, _, left_tail), (right_rank, right_head, _) = (
                self._origin[left],
                self._origin[right],
            )
            if left_rank > right_rank:
                left, rank_limit = left_tail, left_rank
            elif right_rank >= 0:
                # Identical pairs merge left to right, so the pair at the boundary takes precedence.
                right, rank_limit = right_head, right_rank + 1
            else:
                return True
        return False

    def _can_follow(self, left: int, right: int) -> bool:
        is_compatible = self._verdicts.get((left, right))
        if is_compatible is None:
            if len(self._verdicts) >= _MAX_CACHED_PAIRS:
                self._verdicts.clear()
            is_compatible = self._verdicts[left, right] = self._stay_apart(
                left, right, math.inf
            )
        return is_compatible

    def extend(self, last_tokens: list[int], text: str, length: int) -> None:
        """Extend ``last_tokens`` in place with the last token of each remaining prefix of ``text`` up to ``length``."""
        suffixes = self._endings
        for stop in range(len(last_tokens) + 1, length + 1):
            candidates = []
            for start in range(stop - 1, -1, -1):
                token = suffixes.get(text[start:stop])
                if token is None:
                    break
                if token >= 0:
                    candidates.append((start, token))
            # Exactly one candidate is valid. It is usually a long one, so try the longest first.
            start, token = candidates.pop()
            while (
                candidates
                and start
                and not self._can_follow(last_tokens[start - 1], token)
            ):
                start, token = candidates.pop()
            last_tokens.append(token)


def _mark_word_end(word: str) -> str:
    return word[:-1] + chr(ord(word[-1]) + _WORD_END_SHIFT)


def _build_trie(words: set[str]) -> dict:
    """Build a trie of ``character -> (first word inserted, subtrie)``. A one-word branch has a ``None`` subtrie."""
    root: dict = {}
    for word in words:
        node = root
        for depth, character in enumerate(word):
            first_word, subtrie = node.setdefault(character, (word, None))
            if first_word is word:
                break
            if subtrie is None:
                subtrie = {first_word[depth + 1]: (first_word, None)}
                node[character] = first_word, subtrie
            node = subtrie
    return root


def encode_words(merges: MergeTable, words: list[str]) -> list[list[int]]:
    """Return the token ids of each word. Words must be non-empty and use only characters in the vocabulary."""
    marked_words = [_mark_word_end(word) for word in words]
    encodings: dict[str, list[int]] = {}
    last_tokens: list[int] = []
    stack = [(0, *child) for child in _build_trie(set(marked_words)).values()]
    while stack:
        depth, word, subtrie = stack.pop()
        del last_tokens[depth:]
        if subtrie:
            merges.extend(last_tokens, word, depth + 1)
            stack += [(depth + 1, *child) for child in subtrie.values()]
        else:
            merges.extend(last_tokens, word, len(word))
            tokens, stop = [], len(word)
            while stop:
                tokens.append(last_tokens[stop - 1])
                stop -= merges.lengths[tokens[-1]]
            encodings[word] = tokens[::-1]
    return [encodings[word] for word in marked_words]


class Codec:
    """A per-worker encoder and decoder. The tokenizers library only handles normalisation and pre-tokenization."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        tokenizer = load_json_tokenizer(content)
        self._normalize = tokenizer.normalizer.normalize_str
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._single_piece = make_latin1_normaliser(tokenizer)
        self._merges = MergeTable(
            spec["model"]["vocab"],
            _parse_merge_pairs(spec),
            spec["model"]["end_of_word_suffix"],
        )
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        special_patterns = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._split_special = re.compile(
            f"({'|'.join(special_patterns) or '(?!)'})"
        ).split
        self._texts = pa.array(
            map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
            pa.string(),
        )
        self.encode = make_wordwise_encoder(CachedEncoder(self._encode_words))

    def _pieces(self, word: str) -> Iterator[str | int]:
        """Yield a word's pre-tokenized pieces, which merges never cross, and any special token ids between them."""
        for index, part in enumerate(self._split_special(word)):
            if index % 2:
                yield self._special[part]
            else:
                yield from (
                    piece for piece, _ in self._pre_tokenize(self._normalize(part))
                )

    def _encode_words(self, words: list[str]) -> list[bytes]:
        pieces_per_word = [
            [piece] if (piece := self._single_piece(word)) else list(self._pieces(word))
            for word in words
        ]
        text_pieces = [
            piece
            for pieces in pieces_per_word
            for piece in pieces
            if isinstance(piece, str)
        ]
        ids_by_piece = dict(
            zip(text_pieces, encode_words(self._merges, text_pieces), strict=True)
        )
        return [
            pack_ids(
                [
                    token
                    for piece in pieces
                    for token in ids_by_piece.get(piece) or [piece]
                ]
            )
            for pieces in pieces_per_word
        ]

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to space-separated tokens, skipping null and unknown ids."""
        token_ids = ids.flatten().fill_null(-1).to_numpy()
        texts = self._texts.take(
            pa.array(token_ids, mask=(token_ids < 0) | (token_ids >= len(self._texts)))
        )
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        n_skipped = np.searchsorted(
            pc.indices_nonzero(texts.is_null()).to_numpy(), offsets
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets - n_skipped, texts.drop_null()), " "
        )


def _parse_merge_pairs(spec: dict) -> list[list[str]]:
    return [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    ]


class TrieBpe:
    """An encoder and decoder for byte-level BPE with an end-of-word suffix, matching the tokenizers library's output.

    All methods are shuffle-free, return one row per input row (even for null or duplicate ids) and ignore other columns.
    """

    def __init__(self, spark: SparkSession, tokenizer: TokenizerFile):
        spec = (
            json.loads(tokenizer.content) if tokenizer.library == "tokenizers" else None
        )
        if not (
            spec
            and supports_wordwise_encoding(spec)
            and spec["model"].get("end_of_word_suffix")
            and not spec["decoder"]
        ):
            raise ValueError(
                "only byte-level BPE that folds case, marks word ends and has no decoder is supported"
            )
        self._codec = WorkerSingleton(spark, Codec, tokenizer.content)

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode each ``text`` in full and return ``doc_id`` and ``ids``. Null and empty texts produce no tokens.

        Special tokens are never added, but any that appear literally in the text are mapped to their ids.
        """
        return select_id_and_text(docs).mapInArrow(
            self._encode_batches, _ENCODED_SCHEMA
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``ids`` and ``decoded``, which holds the raw vocabulary tokens joined by spaces.

        Null and unknown ids are skipped, and a null list is treated as empty.
        """
        ids = coalesce(col("ids").cast("array<int>"), array()).alias("ids")
        return encoded.select(col("doc_id").cast("long"), ids).mapInArrow(
            self._decode_batches, _DECODED_SCHEMA
        )

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Compute ``decode(encode(docs))`` using one Python worker per task instead of two."""
        return select_id_and_text(docs).mapInArrow(
            lambda batches: self._decode_batches(self._encode_batches(batches)),
            _DECODED_SCHEMA,
        )

    def _encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for rows, texts in iter_document_chunks(batches):
            ids, offsets = flat_ids(self._codec.get().encode(texts))
            yield rows.append_column(
                "ids", pa.ListArray.from_arrays(offsets, ids.view(np.int32))
            )

    def _decode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for span in iter_chunk_slices(
                batch["ids"].value_lengths().to_numpy(), CHUNK_BYTES // ID_TYPE.itemsize
            ):
                yield batch[span].append_column(
                    "decoded", self._codec.get().decode(batch["ids"][span])
                )
