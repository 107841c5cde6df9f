"""Task-level suffix operations: sampling suffixes, serializing sorted runs, and finding duplicates from the sort order.

A *window* is a substring of the minimum match length. Its *anchor* is the start of its minimizer, the substring of
``anchor_bytes`` with the smallest hash (Roberts et al., 2004). Equal windows have their anchors at the same offset,
and adjacent windows usually share one. Only suffixes at anchors are therefore sorted, each truncated after its last
window and followed by the preceding bytes back to its first window. Every window belongs to exactly one such suffix.
Hashes only select anchors and assign tasks; window equality is always decided by comparing bytes.
"""

import struct
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from deedflow.llm.string_merge import (
    merge_runs,
    decode_front_coding,
    compute_lcp_array,
    argsort_strings,
)
from deedflow.llm.words import mix, counts_to_offsets, spread

# A match covers the windows of a document that start in ``[start, stop)``. If ``echo`` is 0, they occur in an earlier
# document. Otherwise each equals the window ``echo`` bytes before it and inherits that window's duplicate status.
MATCH_DTYPE = np.dtype(
    [
        ("bucket", "u4"),
        ("id", "i8"),
        ("version", "i8"),
        ("start", "i4"),
        ("stop", "i4"),
        ("echo", "i4"),
    ]
)

_SIGN_BIT = np.uint64(1 << 63)
_HASH_MULTIPLIER = 0x9E3779B1
_CODEC, _HEADER = "zstd", "<III"


class DocumentChunk(NamedTuple):
    """A byte range of a document, at least one window long, with its offset in the document."""

    id: int
    version: int
    offset: int
    data: bytes


class Run(NamedTuple):
    """Sorted suffixes and their longest common prefix (LCP) array: the bytes each shares with its predecessor."""

    suffixes: np.ndarray
    shared: np.ndarray


def _as_byte_matrix(records: np.ndarray) -> np.ndarray:
    return records.view(np.uint8).reshape(len(records), records.itemsize)


def _take_rows(records: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``records[indices]``, copying whole rows rather than individual fields."""
    return _as_byte_matrix(records).take(indices, axis=0).view(records.dtype).ravel()


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 32-bit hash of the ``length`` bytes at each offset by repeatedly combining the hashes of two halves."""
    hashes = data.astype(np.uint32) + np.uint32(1)
    span = 1
    while span < length:
        step = min(span, length - span)
        hashes *= np.uint32(_HASH_MULTIPLIER)
        hashes = (hashes[:-step] ^ (hashes[:-step] >> 15)) * np.uint32(
            _HASH_MULTIPLIER
        ) + hashes[step:]
        span += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``window_size`` hashes."""
    minima = (hashes.astype(np.uint64) << 32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return minima.astype(np.uint32)


class SuffixFormat:
    """Record format for suffixes whose byte order sorts them by bucket, then text, then position in the corpus."""

    def __init__(self, window_bytes: int, anchor_bytes: int) -> None:
        if not 0 < anchor_bytes < window_bytes < 1 << 14:
            raise ValueError(
                "An anchor must be shorter than a window, and a window shorter than 16 KiB."
            )
        self.window_bytes = window_bytes
        self._anchor_bytes = anchor_bytes
        self._reach = window_bytes - anchor_bytes
        self.suffixes_per_byte = 2 / (self._reach + 2)
        # ``before`` is stored in reverse, starting at the anchor. Both text fields are zero-padded.
        text_fields = [
            ("bucket", ">u4"),
            ("after", "u1", (window_bytes,)),
            ("before", "u1", (self._reach,)),
        ]
        length_fields = [("n_after", ">u2"), ("n_before", ">u2")]
        self.dtype = np.dtype(
            [
                *text_fields,
                *length_fields,
                ("id", ">u8"),
                ("version", ">u8"),
                ("anchor", ">u4"),
            ]
        )
        self._text_end, self._content_end, self._document_end = (
            self.dtype.fields[name][1] for name in ("n_after", "id", "anchor")
        )

    def anchor_hashes(self, chunks: Sequence[DocumentChunk]) -> np.ndarray:
        """Return the hash of the leading bytes of each suffix in ``chunks``, which determines its bucket."""
        data, _, anchors, _, _ = self._anchored(chunks)
        return self._hashes(data, anchors, self._anchor_bytes)

    def suffixes(
        self,
        chunks: Sequence[DocumentChunk],
        num_buckets: int,
        hot_anchor_bitmap: np.ndarray | None = None,
    ) -> np.ndarray:
        """Extract the unsorted suffixes of ``chunks``.

        ``hot_anchor_bitmap``, indexed by :meth:`anchor_hashes`, flags anchors that are too frequent for one bucket.
        To avoid skew, each of their windows becomes a separate suffix, bucketed by the hash of the whole window.
        """
        data, chunk_starts, anchors, first_windows, window_counts = self._anchored(
            chunks
        )
        hashes = self._hashes(data, anchors, self._anchor_bytes)
        if hot_anchor_bitmap is not None:
            is_hot = (
                hot_anchor_bitmap[(hashes >> 6) % len(hot_anchor_bitmap)]
                >> (hashes & 63)
                & 1
            ).astype(bool)
            anchor_idx, window_offsets = spread(window_counts[is_hot])
            hot_windows = first_windows[is_hot][anchor_idx] + window_offsets
            anchors = np.append(anchors[~is_hot], hot_windows)
            first_windows = np.append(first_windows[~is_hot], hot_windows)
            window_counts = np.append(window_counts[~is_hot], np.ones_like(hot_windows))
            hashes = np.append(
                hashes[~is_hot], self._hashes(data, hot_windows, self.window_bytes)
            )

        suffixes = np.empty(len(anchors), self.dtype)
        suffixes["bucket"] = (hashes >> 32) % num_buckets
        suffixes["n_after"], suffixes["n_before"] = (
            first_windows + window_counts - 1 + self.window_bytes - anchors,
            anchors - first_windows,
        )
        suffixes["after"] = sliding_window_view(data, self.window_bytes)[anchors]
        suffixes["before"] = sliding_window_view(data[::-1].copy(), self._reach)[
            len(data) - anchors
        ]
        _as_byte_matrix(suffixes)[:, : self._text_end] *= self._is_text(suffixes)
        chunk_idx = np.searchsorted(chunk_starts, anchors, "right") - 1
        ids, versions, offsets = np.array([chunk[:3] for chunk in chunks], np.int64).T
        suffixes["id"], suffixes["version"] = (
            (key.astype(np.uint64) ^ _SIGN_BIT)[chunk_idx] for key in (ids, versions)
        )
        suffixes["anchor"] = anchors + (offsets - chunk_starts)[chunk_idx]
        return suffixes

    def _anchored(self, chunks: Sequence[DocumentChunk]) -> tuple[np.ndarray, ...]:
        """Return the concatenated bytes, chunk starts, anchors, and each anchor's first window and window count."""
        padding = bytes(self.window_bytes + 8)
        data = np.frombuffer(
            b"".join([padding, *(chunk.data for chunk in chunks), padding]), np.uint8
        )
        bounds = counts_to_offsets(
            np.array([len(chunk.data) for chunk in chunks])
        ) + len(padding)
        window_anchors = _sliding_argmin(
            _hash_substrings(data, self._anchor_bytes), self._reach + 1
        )
        # Windows that would cross a chunk boundary start between an odd-indexed edge and the next even-indexed one.
        edges = np.column_stack(
            [bounds[:-1], bounds[1:] - self.window_bytes + 1]
        ).ravel()
        is_boundary = np.append(False, window_anchors[1:] != window_anchors[:-1])
        is_boundary[edges] = True
        boundaries = np.flatnonzero(is_boundary)
        in_chunk = np.searchsorted(edges, boundaries[:-1], "right") % 2 == 1
        first_windows = boundaries[:-1][in_chunk]
        return (
            data,
            bounds[:-1],
            window_anchors[first_windows].astype(np.int64),
            first_windows,
            np.diff(boundaries)[in_chunk],
        )

    @staticmethod
    def _hashes(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=1)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, length, 8):
            hashes = mix(
                hashes
                ^ (uint64_view[starts + offset] << 8 * max(offset + 8 - length, 0))
            )
        return hashes

    def _is_text(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a mask of the non-padding bytes in each record's bucket and text fields."""
        prefix_masks = np.tri(self.window_bytes + 1, self.window_bytes, -1, bool)
        after_mask = prefix_masks.take(suffixes["n_after"], axis=0)
        before_mask = prefix_masks[:, : self._reach].take(suffixes["n_before"], 0)
        return np.hstack(
            [
                np.ones((len(suffixes), self.dtype["bucket"].itemsize), bool),
                after_mask,
                before_mask,
            ]
        )

    def _is_sent(self, run: Run) -> np.ndarray:
        unshared_masks = ~np.tri(self.dtype.itemsize + 1, self._text_end, -1, bool)
        return self._is_text(run.suffixes) & unshared_masks.take(run.shared, axis=0)

    def sort(self, parts: Sequence[np.ndarray]) -> Run:
        """Sort all suffixes in ``parts`` into a single run."""
        suffixes = (
            np.concatenate([_as_byte_matrix(part) for part in parts])
            .view(self.dtype)
            .ravel()
        )
        # Presorting by the leading bytes as an integer saves the string sort most of its work.
        suffixes = _take_rows(
            suffixes,
            np.argsort(
                _as_byte_matrix(suffixes)[:, :8].view(">u8").ravel().astype(np.uint64)
            ),
        )
        suffixes = _take_rows(suffixes, argsort_strings(_as_byte_matrix(suffixes)))
        return Run(suffixes, compute_lcp_array(_as_byte_matrix(suffixes)))

    def pack(self, run: Run) -> bytes:
        """Serialize a run with front coding, omitting the prefix that each text shares with its predecessor."""
        run = Run(
            run.suffixes, np.append(0, run.shared[1:])[: len(run.shared)].astype("<u2")
        )
        rows = _as_byte_matrix(run.suffixes)
        metadata = np.hstack([_as_byte_matrix(run.shared), rows[:, self._text_end :]])
        return _compress_tables(
            metadata, rows[:, : self._text_end][self._is_sent(run)][:, None]
        )

    def merge(self, packed_runs: Sequence[bytes]) -> Run:
        """Merge runs serialized by :meth:`pack` into a single sorted run."""
        runs, bounds = self._unpack(packed_runs)
        order, lcp = merge_runs(_as_byte_matrix(runs.suffixes), runs.shared, bounds)
        return Run(_take_rows(runs.suffixes, order), lcp)

    def _unpack(self, packed_runs: Sequence[bytes]) -> tuple[Run, np.ndarray]:
        """Deserialize the runs and return their concatenation with the offset of each."""
        bounds = counts_to_offsets(
            np.array([struct.unpack_from(_HEADER, packed)[0] for packed in packed_runs])
        )
        runs = Run(np.zeros(bounds[-1], self.dtype), np.zeros(bounds[-1], np.int64))
        for packed, (start, stop) in zip(packed_runs, pairwise(bounds)):
            (metadata, texts), run = _decompress_tables(packed), Run(
                runs.suffixes[start:stop], runs.shared[start:stop]
            )
            rows, run.shared[:] = (
                _as_byte_matrix(run.suffixes),
                metadata[:, :2].copy().view("<u2").ravel(),
            )
            rows[:, self._text_end :] = metadata[:, 2:]
            rows[:, : self._text_end][self._is_sent(run)] = texts.ravel()
        decode_front_coding(
            _as_byte_matrix(runs.suffixes), np.minimum(runs.shared, self._text_end)
        )
        return runs, bounds

    def settle_copies(self, run: Run) -> tuple[Run, np.ndarray]:
        """Deduplicate suffixes with identical content. Return the remaining run and matches for the duplicates."""
        suffixes, lcp = run
        is_duplicate = lcp >= self._content_end
        indices = np.arange(len(lcp))
        first_occurrence = np.maximum.accumulate(np.where(is_duplicate, 0, indices))
        first_in_document = np.maximum.accumulate(
            np.where(lcp >= self._document_end, 0, indices)
        )
        # Duplicate input rows produce byte-identical records, which need only one match.
        duplicate_idx = np.flatnonzero(is_duplicate & (lcp < self.dtype.itemsize))
        duplicates = _take_rows(suffixes, duplicate_idx)
        matches = self._verdicts(
            duplicates,
            duplicates["n_before"],
            self.window_bytes - duplicates["n_after"],
        )
        distance = (
            duplicates["anchor"].astype(np.int64)
            - suffixes["anchor"][duplicate_idx - 1]
        )
        matches["echo"] = np.where(
            first_in_document[duplicate_idx] == first_occurrence[duplicate_idx],
            distance,
            0,
        )
        return (
            Run(
                _take_rows(suffixes, np.flatnonzero(~is_duplicate)), lcp[~is_duplicate]
            ),
            matches,
        )

    def settle_windows(self, run: Run) -> np.ndarray:
        """Return matches for windows that occur in an earlier document. ``run`` must hold all suffixes of its buckets.

        Two windows that start ``lookback`` bytes before their anchors are equal if their suffixes share the rest of the
        window, which groups them together in the run, and their preceding texts share ``lookback`` bytes.
        """
        lcp = run.shared - self.dtype["bucket"].itemsize
        max_neighbor_lcp = np.maximum(lcp, np.append(lcp[1:], 0)[: len(lcp)])
        candidates = np.flatnonzero(
            max_neighbor_lcp + run.suffixes["n_before"] >= self.window_bytes
        )
        if not len(candidates):
            return np.empty(0, MATCH_DTYPE)
        suffixes = _take_rows(run.suffixes, candidates)
        lcp = np.minimum.reduceat(
            lcp[: candidates[-1] + 1], np.append(0, candidates[:-1] + 1)
        )
        before_order = argsort_strings(suffixes["before"])
        before_lcp = compute_lcp_array(suffixes["before"][before_order])
        before_rank = np.argsort(before_order)
        doc_keys = np.ascontiguousarray(
            _as_byte_matrix(suffixes)[:, self._content_end : self._document_end]
        )
        _, doc_rank = np.unique(
            doc_keys.view(f"S{doc_keys.shape[1]}").ravel(), return_inverse=True
        )

        min_lookback = self.window_bytes - suffixes["n_after"]
        max_lookback = suffixes["n_before"].astype(np.int64)
        is_duplicate = np.zeros((len(suffixes), self._reach + 3), bool)
        for lookback in range(self._reach + 1):
            active = np.flatnonzero(
                (min_lookback <= lookback) & (lookback <= max_lookback)
            )
            after_group = np.cumsum(lcp < self.window_bytes - lookback)
            before_group = np.cumsum(before_lcp < lookback)
            _, window_ids = np.unique(
                after_group[active] << 32 | before_group[before_rank[active]],
                return_inverse=True,
            )
            earliest_doc = np.full(len(active), len(suffixes))
            np.minimum.at(earliest_doc, window_ids, doc_rank[active])
            is_duplicate[active, lookback + 1] = (
                doc_rank[active] > earliest_doc[window_ids]
            )
        suffix_idx, edges = np.nonzero(np.diff(is_duplicate))
        return self._verdicts(
            _take_rows(suffixes, suffix_idx[::2]), edges[1::2] - 1, edges[::2]
        )

    @staticmethod
    def _verdicts(
        suffixes: np.ndarray, max_lookback: np.ndarray, min_lookback: np.ndarray
    ) -> np.ndarray:
        matches = np.zeros(len(suffixes), MATCH_DTYPE)
        anchors = suffixes["anchor"].astype(np.int64)
        matches["bucket"] = suffixes["bucket"]
        matches["id"], matches["version"] = (
            (suffixes[key] ^ _SIGN_BIT).view(np.int64) for key in ("id", "version")
        )
        matches["start"], matches["stop"] = (
            anchors - max_lookback,
            anchors - min_lookback + 1,
        )
        return matches


def serialize_matches(matches: np.ndarray) -> bytes:
    """Serialize match records into one compressed binary value."""
    return _compress_tables(_as_byte_matrix(matches))


def deserialize_matches(payloads: Sequence[bytes]) -> np.ndarray:
    """Deserialize and concatenate outputs of :func:`serialize_matches`."""
    return (
        np.concatenate([next(_decompress_tables(payload)) for payload in payloads])
        .ravel()
        .view(MATCH_DTYPE)
    )


def _compress_tables(*tables: np.ndarray) -> bytes:
    """Compress byte matrices into one binary value, in column-major order because a column's bytes are similar."""
    bodies = [pa.compress(table.T.ravel(), _CODEC, asbytes=True) for table in tables]
    return b"".join(
        struct.pack(_HEADER, *table.shape, len(body)) + body
        for table, body in zip(tables, bodies)
    )


def _decompress_tables(payload: bytes) -> Iterator[np.ndarray]:
    stream = pa.BufferReader(payload)
    while header := stream.read(struct.calcsize(_HEADER)):
        num_rows, num_columns, compressed_size = struct.unpack(_HEADER, header)
        body = pa.decompress(
            stream.read_buffer(compressed_size), num_rows * num_columns, _CODEC
        )
        yield np.frombuffer(body, np.uint8).reshape(num_columns, num_rows).T
