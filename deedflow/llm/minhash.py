"""Task-local operations on shingle sets: MinHash half-keys, parity bitmaps and exact Jaccard similarity checks."""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from deedflow.llm.words import (
    RabinKarp,
    WordSpans,
    to_list_array,
    mix,
    counts_to_offsets,
    find_run_starts,
    iter_text_blocks,
)

SKETCH_SCHEMA = "size bigint, digest binary, halves array<bigint>, parity array<bigint>"

_PARITY_BITS_PER_SHINGLE = 3
_DIGEST_BYTES = 16


@dataclass(frozen=True)
class MinHash:
    """The similarity threshold and locality-sensitive hashing (LSH) parameters for near-duplicate detection.

    Texts are near-duplicates if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. Each text gets ``half_keys`` half-keys of ``hashes_per_half`` MinHash values each, and every
    pair of half-keys forms the key of one LSH table (Andoni and Indyk, 2006). The defaults yield 190 tables from 60
    hashes, where standard banding needs 1,140.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_keys: int = 20
    hashes_per_half: int = 3

    def miss_chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity do not collide in any table."""
        match_prob = similarity**self.hashes_per_half
        return (1 - match_prob) ** (self.half_keys - 1) * (
            1 + (self.half_keys - 1) * match_prob
        )

    def sketches(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, dict[str, np.ndarray | pa.Array]]:
        """Return the indices of the texts that contain words, and their ``SKETCH_SCHEMA`` columns."""
        shingles, sizes = self._distinct_shingles(texts)
        row_idx = np.flatnonzero(sizes)
        sizes, offsets = sizes[row_idx], counts_to_offsets(sizes[row_idx])
        multipliers = mix(np.arange(self.half_keys * self.hashes_per_half)) | np.uint64(
            1
        )
        half_keys = np.zeros((self.half_keys, len(row_idx)), np.uint64)
        for i, multiplier in enumerate(multipliers):
            key_idx = i // self.hashes_per_half
            half_keys[key_idx] = mix(
                half_keys[key_idx]
                ^ np.minimum.reduceat(shingles * multiplier, offsets[:-1]),
                i,
            )
        digests = [
            hashlib.sha256(shingles[start:stop]).digest()[:_DIGEST_BYTES]
            for start, stop in pairwise(offsets)
        ]
        return row_idx, {
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "halves": to_list_array(
                half_keys.T.ravel().view(np.int64),
                np.full(len(row_idx), self.half_keys),
            ),
            "parity": _build_parity_bitmaps(shingles, sizes),
        }

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as 64-bit hashes in ascending order."""
        for block in iter_text_blocks(texts):
            shingles, sizes = self._distinct_shingles(texts[block])
            yield from np.split(shingles, counts_to_offsets(sizes)[1:-1])

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two complete, non-empty shingle sets meet the Jaccard similarity threshold."""
        merged = np.sort(np.concatenate([left, right]), kind="stable")
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return bool(self.close_enough(len(merged) - 2 * intersection_size, len(merged)))

    def close_enough(
        self, sym_diff_size: np.ndarray | int, total_size: np.ndarray | int
    ) -> np.ndarray | bool:
        """Return whether two sets meet the threshold, given their symmetric difference size and the sum of their sizes."""
        return sym_diff_size * (100 + self.min_percent) <= total_size * (
            100 - self.min_percent
        )

    def _distinct_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans(pc.ascii_lower(texts))
        doc_idx, starts, stops = words.windows(self.shingle_words, keep_short=True)
        shingles = mix(RabinKarp(words.hashes()).of(starts, stops))
        for doc_shingles in np.split(shingles, find_run_starts(doc_idx)):
            doc_shingles.sort()
        distinct_idx = find_run_starts(doc_idx, shingles)
        return shingles[distinct_idx], np.bincount(
            doc_idx[distinct_idx], minlength=len(texts)
        )


def _build_parity_bitmaps(shingles: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Build one bitmap per set, with a power-of-two length, in which each shingle toggles one bit."""
    widths = 2 ** np.ceil(
        np.log2(np.maximum(sizes * _PARITY_BITS_PER_SHINGLE, 64))
    ).astype(np.int64)
    offsets = counts_to_offsets(widths)
    bit_idx = np.repeat(offsets[:-1], sizes) + (
        shingles.view(np.int64) & np.repeat(widths - 1, sizes)
    )
    parity_bits = np.bincount(bit_idx, minlength=offsets[-1]).astype(np.uint8) & 1
    return to_list_array(np.packbits(parity_bits).view(np.int64), widths // 64)


def symmetric_difference_lower_bound(
    parity: pa.Array, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a lower bound on the symmetric difference size for each pair of rows (Sandes et al., 2020).

    Shared shingles toggle the same bit in both bitmaps, so each differing bit implies at least one unshared shingle.
    If one bitmap is twice as long as the other, it is XOR-folded first. For larger length ratios, the bound is 0.
    """
    bitmap_words = parity.flatten().to_numpy().view(np.uint64)
    widths = parity.value_lengths().to_numpy()
    offsets = counts_to_offsets(widths)
    shorter, longer = np.where(
        widths[left] <= widths[right], [left, right], [right, left]
    )
    lower_bounds = np.zeros(len(left), np.int64)
    for width in np.unique(widths[shorter]):
        windows = sliding_window_view(bitmap_words, width)
        for num_folds in (1, 2):
            pair_idx = np.flatnonzero(
                (widths[shorter] == width) & (widths[longer] == num_folds * width)
            )
            diff_bits = windows[offsets[shorter[pair_idx]]]
            for fold in range(num_folds):
                diff_bits ^= windows[offsets[longer[pair_idx]] + fold * width]
            lower_bounds[pair_idx] = np.bitwise_count(diff_bits).sum(axis=1)
    return lower_bounds
