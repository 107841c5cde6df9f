"""Vectorized tokenization and n-gram hashing of text blocks within a task, without a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Translation tables that map word bytes to 1. Every byte of a non-ASCII character counts as a word byte.
NON_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

BLOCK_BYTES = 1 << 20

_CHUNK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [256**count - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixer. Different seeds give uncorrelated results."""
    values = values.view(np.uint64) + np.uint64(_GOLDEN * (seed + 1) % 2**64)
    for shift, multiplier in ((30, _FIRST_FACTOR), (27, _SECOND_FACTOR)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def spread(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each element's group index and its position within that group."""
    group_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        group_indices,
        np.arange(len(group_indices)) - counts_to_offsets(counts)[group_indices],
    )


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows with equal values in all ``columns``."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(is_run_start)


def split_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``sizes`` sum to at most ``max_size``, excluding each slice's last item."""
    split_points = find_run_starts(counts_to_offsets(sizes)[:-1] // max_size)
    return (slice(*bounds) for bounds in pairwise([*split_points.tolist(), len(sizes)]))


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Split a column into blocks of whole texts to bound the size of the arrays built per block."""
    return split_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, block_bytes
    )


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """Group consecutive ``values`` into lists whose lengths are given by ``counts``."""
    return pa.ListArray.from_arrays(counts_to_offsets(counts).astype(np.int32), values)


class WordSpans:
    """Byte spans of the words in a block of texts, indexed consecutively across the block.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte offset ``text_starts[t]``, is terminated by a
    newline, and has ``counts[t]`` words starting at word index ``first[t]``.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = NON_SPACE) -> None:
        terminated = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        self.text_starts = counts_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = (
            terminated.buffers()[2][: self.text_starts[-1]].to_pybytes()
            + b" " * _CHUNK_BYTES
        )
        edges = np.flatnonzero(
            np.diff(np.frombuffer(self.data.translate(word_bytes), bool), prepend=False)
        )
        self._edges = edges
        self.starts = edges[0::2].copy()
        self.ends = edges[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian uint64."""
        sliding_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=1
        )
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _CHUNK_BYTES)]

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        sums = mix(self._chunks(self.starts, lengths), seed) + lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
        parent_indices, chunk_indices = spread(
            (lengths[long_words] - 1) // _CHUNK_BYTES
        )
        word_indices = long_words[parent_indices]
        byte_offsets = (chunk_indices + 1) * _CHUNK_BYTES
        tail_chunks = self._chunks(
            self.starts[word_indices] + byte_offsets,
            lengths[word_indices] - byte_offsets,
        )
        np.add.at(sums, word_indices, mix(tail_chunks ^ mix(chunk_indices, seed), seed))
        return mix(sums, seed)

    def stem_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of words with at least ``length`` bytes (at most eight) and a hash of that prefix."""
        word_indices = np.flatnonzero(self.ends - self.starts >= length)
        return word_indices, mix(
            self._chunks(self.starts[word_indices], np.int64(length)), length
        )

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices as strings."""
        offsets = pa.py_buffer(np.append(self._edges, len(self.data)).astype(np.int32))
        words_and_gaps = pa.StringArray.from_buffers(
            len(self._edges), offsets, pa.py_buffer(self.data)
        )
        return words_and_gaps.take(2 * indices)

    def windows(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and start and exclusive end word indices of each ``width``-word window within a text.

        With ``keep_short``, a non-empty text with fewer than ``width`` words yields one window of all its words.
        """
        text_indices, positions = spread(
            np.maximum(self.counts - width + 1, keep_short & (self.counts > 0))
        )
        starts = self.first[text_indices] + positions
        return (
            text_indices,
            starts,
            (
                np.minimum(starts + width, self.first[1:][text_indices])
                if keep_short
                else starts + width
            ),
        )


class RabinKarp:
    """Polynomial rolling hash modulo 2^64 that uses prefix sums to hash any token range in constant time."""

    def __init__(self, tokens: np.ndarray) -> None:
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(
            tokens * np.cumprod(np.full(len(tokens), _GOLDEN, np.uint64)),
            out=self._sums[1:],
        )
        self._inverse_powers = np.cumprod(
            np.full(len(tokens) + 1, pow(_GOLDEN, -1, 2**64), np.uint64)
        )

    def of(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return the position-independent hash of ``tokens[start:stop]`` for each start and stop pair."""
        return (
            (self._sums[stops] - self._sums[starts]) * self._inverse_powers[starts]
        ).view(np.int64)
