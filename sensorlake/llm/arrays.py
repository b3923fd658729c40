"""Arrow and NumPy helpers that run inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maximum bytes of text that a task processes at once, unless a single document is larger.
CHUNK_BYTES = 4 << 20


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. Empty segments sum to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])


def get_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the zero-based offsets and a zero-copy view of the bytes of a string or binary array without nulls."""
    if not len(values):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(
        offsets, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def binary_from_buffers(offsets: np.ndarray, data: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting ``data`` at ``offsets``, without copying the bytes."""
    offsets_buffer = pa.array(offsets).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def concat_segments(values: pa.BinaryArray, offsets: np.ndarray) -> pa.BinaryArray:
    """Concatenate each segment of ``values`` into a single binary value."""
    value_offsets, data = get_buffers(values)
    return binary_from_buffers(value_offsets[offsets], data)


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def iter_chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive items whose sizes sum to at most ``max_size``. A larger item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.StringArray]:
    """Yield whole texts in size-bounded chunks, so that task memory does not depend on Spark's batch size."""
    for chunk_slice in iter_chunk_slices(
        pc.binary_length(texts).to_numpy(), CHUNK_BYTES
    ):
        yield texts[chunk_slice].cast(pa.string())


def iter_document_chunks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield size-bounded chunks of rows as (other columns, ``text`` column) pairs."""
    for batch in batches:
        other_columns = batch.drop_columns(["text"])
        start = 0
        for texts in iter_text_chunks(batch["text"]):
            yield other_columns.slice(start, len(texts)), texts
            start += len(texts)


class Words(NamedTuple):
    """Dictionary-encoded words from a batch of texts, split on ASCII whitespace."""

    distinct: pa.StringArray
    codes: np.ndarray  # Index into ``distinct`` for each word, in text order.
    offsets: np.ndarray  # Boundaries of each text's segment in ``codes``.


def split_words(texts: pa.StringArray) -> Words:
    """Split texts into dictionary-encoded words. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_empty = pc.binary_length(words).to_numpy() == 0
    encoded = (words.filter(~is_empty) if is_empty.any() else words).dictionary_encode()
    offsets = word_lists.offsets.to_numpy()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets - np.searchsorted(np.flatnonzero(is_empty), offsets),
    )


def hash_strings(values: pa.StringArray) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across processes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_list(values.view(pa.binary()))),
        np.uint64,
        len(values),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive hash for each sliding window of ``ngram_size`` hashes."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = mix64(hashes[:num_ngrams])
    for shift in range(1, ngram_size):
        ngram_hashes = mix64(ngram_hashes + hashes[shift : shift + num_ngrams])
    return ngram_hashes


def group_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable argsort of non-negative 64-bit keys, and the offsets of the groups of equal keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        # Sorting values is several times faster than argsort, so pack each index into its key's low bits.
        packed = keys << index_bits
        packed |= np.arange(len(keys))
        packed.sort()
        order = packed & ((1 << index_bits) - 1)
        sorted_keys = packed >> index_bits
    else:
        order = np.argsort(keys, kind="stable")
        sorted_keys = keys[order]
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = sorted_keys[1:] != sorted_keys[:-1]
    return order, np.flatnonzero(is_boundary)
