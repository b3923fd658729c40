"""Shingle sets and their MinHash signatures."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sensorlake.llm.arrays import (
    hash_strings,
    mix64,
    split_words,
    iter_text_chunks,
    hash_ngrams,
)
from sensorlake.llm.binomial import lower_critical_value

# A signature keeps the low 16 bits of each minimum hash. Collisions only add candidates, which are verified later.
SIGNATURE_TYPE = np.dtype("<u2")
# Probability that a pair exactly at the threshold fails the full signature comparison.
_FALSE_NEGATIVE_RATE = 1e-7
_SHINGLE_BATCH_SIZE = 512


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    Two texts are linked if the Jaccard similarity of their sets of ``shingle_words``-word shingles is at least
    ``min_percent``. With the defaults, the probability that a pair shares no band is 5 in a million at exactly 80%
    similarity and 6 in a billion at 85%. A lower threshold needs more or shorter bands.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_size: int = 6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.band_size) < 1
            or not 0 < self.min_percent <= 100
            or not 0 < self.bands <= 256
        ):
            raise ValueError(
                f"{self} needs positive sizes, a percentage, and at most 256 bands"
            )

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text with fewer than ``shingle_words`` words forms a single shingle, and a text with no words has none.
        """
        for chunk in iter_text_chunks(texts):
            words = split_words(chunk)
            word_hashes = hash_strings(pc.ascii_lower(words.distinct))[words.codes]
            ngram_hashes = hash_ngrams(word_hashes, self.shingle_words)
            for start, stop in zip(words.offsets[:-1], words.offsets[1:], strict=True):
                if stop - start < self.shingle_words:
                    yield hash_ngrams(word_hashes[start:stop], max(stop - start, 1))
                else:
                    shingles = np.sort(
                        ngram_hashes[start : stop - self.shingle_words + 1]
                    )
                    yield shingles[np.append(True, shingles[1:] != shingles[:-1])]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one MinHash signature row per set using multiply-add hashes. Empty sets get a constant signature."""
        seeds = mix64(np.arange(1, self.bands * self.band_size + 1, dtype=np.uint64))
        multipliers = seeds.astype(np.uint32) | 1
        addends = (seeds >> 32).astype(np.uint32)
        min_hashes = np.full(
            (len(shingle_sets), len(seeds)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(min_hashes, shingle_sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                hashes = (
                    shingles[start : start + _SHINGLE_BATCH_SIZE, None].astype(
                        np.uint32
                    )
                    * multipliers
                )
                hashes += addends
                np.minimum(signature, hashes.min(axis=0), out=signature)
        return min_hashes.astype(SIGNATURE_TYPE)

    def min_agreement(self) -> int:
        """Return the minimum number of matching signature positions for two texts to be a candidate pair."""
        return (
            lower_critical_value(
                self.bands * self.band_size,
                self.min_percent / 100,
                _FALSE_NEGATIVE_RATE,
            )
            + 1
        )

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two complete, non-empty shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return 100 * intersection_size >= self.min_percent * (
            len(merged) - intersection_size
        )
