"""Run Hugging Face and SentencePiece tokenizers in Spark tasks.

Token ids are packed into binary values as little-endian unsigned 32-bit integers. This avoids per-token overhead in
Spark and lets training jobs memory-map the ids directly.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Sequence
from importlib import metadata
from pathlib import Path
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from sensorlake.llm.arrays import (
    binary_from_buffers,
    get_buffers,
    concat_segments,
    split_words,
    to_list,
)

ID_TYPE = np.dtype("<u4")
MAX_FILE_BYTES = 64 << 20
MEMO_BYTES = 128 << 20

# JSON pipeline configuration of tokenizers that lowercase text and discard whitespace.
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_CLOSING_MARKS = ".,;:!?"

T = TypeVar("T")
Encoder = Callable[[pa.StringArray], pa.BinaryArray]


def pack_ids(ids: Sequence[int]) -> bytes:
    """Pack token ids into a single binary value."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_ids(packed: bytes) -> list[int]:
    """Unpack a binary value into token ids."""
    return np.frombuffer(packed, ID_TYPE).tolist()


def flat_ids(packed: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all token ids and the offsets of each packed value within it."""
    offsets, data = get_buffers(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def append_eos(packed: pa.BinaryArray, end_id: int) -> pa.BinaryArray:
    """Append the end-of-sequence token ``end_id`` to each packed value."""
    return pc.binary_join_element_wise(packed, pack_ids([end_id]), b"")


class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    The file only needs to exist on the driver. Its content is size-checked and broadcast to the executors.
    """

    def __init__(self, path: str):
        self.library = {".json": "tokenizers", ".model": "sentencepiece"}.get(
            Path(path).suffix
        )
        if self.library is None:
            raise ValueError(f"{path} is neither a .json nor a .model file")
        if os.path.getsize(path) > MAX_FILE_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        self.content = Path(path).read_bytes()

    def version(self) -> str:
        """Return a digest of the file content and library version, which together determine the tokenization."""
        library_version = f"{self.library} {metadata.version(self.library)}\n"
        return hashlib.sha256(library_version.encode() + self.content).hexdigest()

    def encoder(self, spark: SparkSession) -> WorkerSingleton[Encoder]:
        """Return an encoder for use in tasks. It does not add special tokens, truncate or pad."""
        return WorkerSingleton(
            spark,
            json_encoder if self.library == "tokenizers" else model_encoder,
            self.content,
        )


class WorkerSingleton(Generic[T]):
    """An object built once per Python worker from broadcast bytes and reused across tasks."""

    def __init__(
        self, spark: SparkSession, build: Callable[[bytes], T], content: bytes
    ):
        self._build = build
        self._shared = spark.sparkContext.broadcast({"content": content})

    def get(self) -> T:
        """Return this worker's instance, building it on first use."""
        worker_state = self._shared.value
        if "built" not in worker_state:
            worker_state["built"] = self._build(worker_state["content"])
        return worker_state["built"]


class CachedEncoder:
    """A memoizing encoder for short strings. The cache is cleared when it exceeds ``MEMO_BYTES``."""

    _ENTRY_BYTES = 120

    def __init__(self, encode_fn: Callable[[list[str]], Iterable[bytes]]):
        self._compute = encode_fn
        self._known: dict[str, bytes] = {}
        self._bytes = 0

    def __call__(self, strings: pa.StringArray) -> pa.BinaryArray:
        if self._bytes > MEMO_BYTES:
            self._known, self._bytes = {}, 0
        dict_array = strings.dictionary_encode()
        packed = pa.array(
            list(map(self._known.get, to_list(dict_array.dictionary))), pa.binary()
        )
        if packed.null_count:
            cache_misses = to_list(dict_array.dictionary.filter(packed.is_null()))
            encoded = list(self._compute(cache_misses))
            self._known.update(zip(cache_misses, encoded, strict=True))
            self._bytes += (
                self._ENTRY_BYTES * len(cache_misses)
                + sum(map(len, cache_misses))
                + sum(map(len, encoded))
            )
            packed = pc.replace_with_mask(
                packed, packed.is_null(), pa.array(encoded, pa.binary())
            )
        return packed.take(dict_array.indices)


def load_json_tokenizer(content: bytes) -> tokenizers.Tokenizer:
    """Load a tokenizer without truncation or padding, single-threaded by default to leave cores for other tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_wordwise_encoding(spec: dict) -> bool:
    """Return whether a tokenizer is compatible with ``make_wordwise_encoder``.

    It must lowercase text, discard whitespace and split letters from punctuation.
    """
    return (
        (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
        and (spec["pre_tokenizer"] or {}).get("pretokenizers") == _WORD_PRE_TOKENIZERS
        and not spec["model"].get("dropout")
        and all(
            "<" in text and text.split() == [text]
            for text in (token["content"] for token in spec["added_tokens"])
        )
    )


def make_wordwise_encoder(encode_words: Encoder) -> Encoder:
    """Build a text encoder from a word encoder, for tokenizers that encode each word independently.

    Words repeat often, so with a ``CachedEncoder`` this produces the same ids many times faster than encoding full
    texts. To improve the cache hit rate, ``Word,`` is looked up as ``word`` and ``,``.
    """

    def encode(texts: pa.StringArray) -> pa.BinaryArray:
        words = split_words(texts)
        stripped = pc.ascii_rtrim(words.distinct, _CLOSING_MARKS)
        # Some letters outside Latin-1 normalise to end in an accent, which is tokenized with the trailing punctuation.
        can_split = pc.and_(
            pc.utf8_is_alpha(stripped),
            pc.less_equal(pc.utf8_slice_codeunits(stripped, -1), "\xff"),
        )
        offsets, data = get_buffers(
            pc.if_else(can_split, pc.ascii_lower(words.distinct), words.distinct)
        )
        split_offsets = np.repeat(offsets, 2)[:-1]
        split_offsets[1::2] += pc.binary_length(
            pc.if_else(can_split, stripped, words.distinct)
        ).to_numpy()
        encoded_parts = encode_words(
            binary_from_buffers(split_offsets, data).view(pa.string())
        )
        return concat_segments(
            concat_segments(encoded_parts, np.arange(0, len(split_offsets), 2)).take(
                words.codes
            ),
            words.offsets,
        )

    return encode


def make_latin1_normaliser(
    tokenizer: tokenizers.Tokenizer,
) -> Callable[[str], str | None]:
    """Build a function that maps a word of Latin-1 letters to its pre-tokenized form, and other words to ``None``.

    Requires a tokenizer that supports wordwise encoding. Latin-1 letters never combine or split a word, so the
    expensive normalisation and pre-tokenization steps can be precomputed once per letter.
    """
    letters = "".join(filter(str.isalpha, map(chr, range(256))))
    normalize = tokenizer.normalizer.normalize_str
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    translation_table = {
        ord(letter): pre_tokenize(normalize(letter))[0][0] for letter in letters
    }
    is_latin1_word = re.compile(f"[{letters}]+").fullmatch
    return lambda word: is_latin1_word(word) and word.translate(translation_table)


def json_encoder(content: bytes) -> Encoder:
    """Build an encoder from the content of a Hugging Face tokenizers JSON file."""
    tokenizer = load_json_tokenizer(content)

    def encode_text(text: str) -> bytes:
        return pack_ids(
            tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
        )

    if not supports_wordwise_encoding(json.loads(content)):
        return lambda texts: pa.array(map(encode_text, to_list(texts)), pa.binary())
    normalise_latin1 = make_latin1_normaliser(tokenizer)
    tokenize = tokenizer.model.tokenize

    def encode_word(word: str) -> bytes:
        return (
            pack_ids([token.id for token in tokenize(piece)])
            if (piece := normalise_latin1(word))
            else encode_text(word)
        )

    return make_wordwise_encoder(CachedEncoder(lambda words: map(encode_word, words)))


def model_encoder(content: bytes) -> Encoder:
    """Build an encoder from a serialized SentencePiece model."""
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: pa.array(
        [pack_ids(processor.encode(text)) for text in to_list(texts)], pa.binary()
    )
