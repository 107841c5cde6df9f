"""Remove byte sequences that appear in an earlier document by sorting the suffixes of the corpus (Lee et al., 2022).

Uses an LCP-aware distributed merge sort (Bingmann et al., 2020). Each task sorts the suffixes of a few megabytes of
text and sends each bucket its slice as a front-coded run. The receiver merges its runs with a loser tree, which also
yields the longest common prefix (LCP) of adjacent suffixes, and uses those lengths to identify duplicates.
See :mod:`deedflow.llm.suffix_runs` for which suffixes are sorted and why the result is exact.

With many buckets, the shuffle uses multiple levels, each routing on one digit of the bucket id. This bounds the number
of slices per run regardless of corpus size. Copies are deduplicated at every level, so a very common passage reaches a
task at most once per run. The resulting matches are then routed to their documents in the same way.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, pairwise, starmap

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bit_or,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from deedflow.llm.batches import set_default_arrow_batch_size
from deedflow.llm.documents import (
    DOC_KEY,
    build_doc_key,
    get_unused_column_name,
    join_results,
    with_sparse_version,
)
from deedflow.llm.routing import ButterflyRouter, apply_by_receiver
from deedflow.llm.suffix_runs import (
    DocumentChunk,
    Run,
    SuffixFormat,
    serialize_matches,
    deserialize_matches,
)
from deedflow.llm.words import to_list_array, mix, find_run_starts
from deedflow.sources.storage import materialize

MATCH_BYTES = 50
TASK_TEXT_BYTES = 6 << 20
FAN_OUT = 1024

_CHUNK_BYTES = 256 << 10
# Matches are much smaller than suffixes, so each task processes several match buckets sequentially.
_MATCH_BUCKETS_PER_TASK = 16
# Skewed anchors are detected by sampling this fraction of the texts, and stored in a bitmap of at most this many words.
_PROBED_SHARE = 0.02
_DRAWS_PER_TASK = 64
_MAX_CROWDED_WORDS = 1 << 20
_PACKET_SCHEMA = "receiver int, run binary, verdicts binary"
_SPANS_TYPE = "array<struct<start: int, stop: int>>"


def remove_repeated_bytes(
    docs: DataFrame,
    match_bytes: int = MATCH_BYTES,
    *,
    anchor_bytes: int | None = None,
    task_text_bytes: int = TASK_TEXT_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from ``text`` every byte in a substring of ``match_bytes`` bytes that also occurs under a smaller ``doc_id``.

    Texts are compared as UTF-8 on the original input, before any removal, and matches never span documents. Duplicates
    within a single document are kept. Also adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal spans of removed
    bytes) and ``kept_bytes`` (the exact remaining bytes). A span may start or end inside a multi-byte character, in which
    case the rest of that character appears in ``kept_bytes`` but not in ``text``.

    A null text counts as zero bytes and stays null, and a text shorter than ``match_bytes`` is unchanged. Identical rows
    count as one document and are not deduplicated against each other. Null and duplicate ids, other columns and empty
    inputs follow the package conventions. Long texts are processed in overlapping chunks.

    The remaining parameters only affect performance. Each task holds the suffixes of about ``task_text_bytes`` of text and
    sends them to at most ``fan_out`` tasks. ``anchor_bytes`` defaults to a third of ``match_bytes``; longer anchors produce
    more suffixes but reduce skew from common phrases.
    """
    spark = docs.sparkSession
    version_col = get_unused_column_name(docs, "_version")
    set_default_arrow_batch_size(spark)
    versioned_df = with_sparse_version(docs, version_col)
    join_key = (build_doc_key()[0], col(version_col).alias("version"))
    texts = versioned_df.select(*join_key, col("text").cast("binary"))

    [(text_bytes,)] = docs.select(zeroifnull(F.sum(octet_length("text")))).collect()
    suffix_format = SuffixFormat(match_bytes, anchor_bytes or max(match_bytes // 3, 1))
    num_tasks = max(text_bytes / task_text_bytes, spark.sparkContext.defaultParallelism)
    sorter = DistributedMergeSort(
        suffix_format, task_text_bytes, ButterflyRouter(num_tasks, fan_out)
    )
    spans_df = materialize(
        sorter.removed_spans(
            texts, find_skewed_anchors(texts, suffix_format, task_text_bytes)
        ),
        "repeated-bytes",
    )
    remove_udf = arrow_udf(_remove_spans, "kept_bytes binary, text string")

    def build_output_columns(match: Column) -> dict[str, Column]:
        original_bytes = coalesce(col("text").cast("binary"), lit(b""))
        cleaned = remove_udf(when(match.isNotNull(), original_bytes), match["spans"])
        kept_bytes = coalesce(cleaned["kept_bytes"], original_bytes)
        return {
            "text": coalesce(cleaned["text"], "text"),
            "kept_bytes": kept_bytes,
            "n_bytes": octet_length(original_bytes).cast("bigint"),
            "n_removed": (octet_length(original_bytes) - octet_length(kept_bytes)).cast(
                "bigint"
            ),
            "removed": coalesce(match["spans"], array().cast(_SPANS_TYPE)),
        }

    return join_results(versioned_df, join_key, spans_df, build_output_columns).drop(
        version_col
    )


def _pieces(
    batches: Iterable[pa.RecordBatch], window_bytes: int, chunk_bytes: int
) -> Iterator[list[DocumentChunk]]:
    """Yield size-bounded lists of document chunks. Long texts are split so that each window lies in exactly one chunk."""
    chunks, buffered_bytes = [], 0
    for batch in batches:
        for doc_id, version, text in zip(*batch.to_pydict().values()):
            for offset in range(0, len(text or b"") - window_bytes + 1, chunk_bytes):
                chunks.append(
                    DocumentChunk(
                        doc_id,
                        version,
                        offset,
                        text[offset : offset + chunk_bytes + window_bytes - 1],
                    )
                )
                buffered_bytes += len(chunks[-1].data)
                if buffered_bytes >= chunk_bytes:
                    yield chunks
                    chunks, buffered_bytes = [], 0
    if chunks:
        yield chunks


def find_skewed_anchors(
    texts: DataFrame, suffix_format: SuffixFormat, task_text_bytes: int
) -> np.ndarray | None:
    """Return a bitmap of the anchors frequent enough to fill half a task on their own, or None if there are none.

    Like range partition boundaries, the bitmap is estimated from a sample and only affects how suffixes are partitioned.
    """
    suffixes_per_task = task_text_bytes * suffix_format.suffixes_per_byte
    sample_fraction = min(max(_PROBED_SHARE, _DRAWS_PER_TASK / suffixes_per_task), 1.0)
    stride = max(round(suffixes_per_task * sample_fraction / _DRAWS_PER_TASK), 1)

    def sample_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _pieces(batches, suffix_format.window_bytes, _CHUNK_BYTES):
            hashes = suffix_format.anchor_hashes(chunks)
            yield pa.record_batch(
                {
                    "hash": hashes[mix(np.arange(len(hashes))) % stride == 0].view(
                        np.int64
                    )
                }
            )

    counts_df = (
        texts.sample(sample_fraction, seed=0)
        .mapInArrow(sample_anchors, "hash bigint")
        .groupBy("hash")
        .count()
    )
    skewed_df = counts_df.filter(col("count") > _DRAWS_PER_TASK // 2)
    word_expr = f"shiftrightunsigned(hash, 6) % {_MAX_CROWDED_WORDS}"
    mask_expr = "shiftleft(1L, int(hash & 63))"
    word_indices, masks = (
        column.to_numpy()
        for column in skewed_df.groupBy(expr(word_expr))
        .agg(bit_or(expr(mask_expr)))
        .toArrow()
    )
    if not len(word_indices):
        return None
    bitmap = np.zeros(
        min(1 << (64 * len(word_indices)).bit_length(), _MAX_CROWDED_WORDS), np.uint64
    )
    np.bitwise_or.at(bitmap, word_indices % len(bitmap), masks.view(np.uint64))
    return bitmap


class DistributedMergeSort:
    """A multi-level shuffle and merge that leaves each task with all suffixes of its bucket.

    The route of a suffix or its match depends only on its bytes and input partition, so a retried task sends each
    receiver equivalent data even if it reads its rows in a different order.
    """

    def __init__(
        self, suffix_format: SuffixFormat, task_text_bytes: int, router: ButterflyRouter
    ) -> None:
        self._form = suffix_format
        self._task_text_bytes = task_text_bytes
        self._routes = router

    def removed_spans(
        self, texts: DataFrame, skew_bitmap: np.ndarray | None
    ) -> DataFrame:
        """Sort the suffixes of ``texts`` and return ``DOC_KEY`` and ``spans`` for each document with duplicate windows."""
        packets_df = texts.mapInArrow(
            lambda batches: self.sort(
                batches, TaskContext.get().partitionId(), skew_bitmap
            ),
            _PACKET_SCHEMA,
        )
        num_buckets = self._routes.buckets
        levels = range(1, self._routes.levels + 1)
        num_match_tasks = max(
            num_buckets // _MATCH_BUCKETS_PER_TASK,
            texts.sparkSession.sparkContext.defaultParallelism,
        )
        for level in levels:
            packets_df = apply_by_receiver(
                packets_df, num_buckets, partial(self._merge, level), _PACKET_SCHEMA
            )
        for level in levels[1:]:
            packets_df = apply_by_receiver(
                packets_df,
                num_match_tasks,
                partial(self._pass_on, level),
                _PACKET_SCHEMA,
            )
        schema = f"id bigint, version bigint, spans {_SPANS_TYPE}"
        spans_df = apply_by_receiver(
            packets_df,
            num_match_tasks,
            partial(_group_spans_by_document, self._form.window_bytes),
            schema,
        )
        return spans_df.filter("size(spans) > 0")

    def sort(
        self,
        batches: Iterable[pa.RecordBatch],
        partition: int,
        skew_bitmap: np.ndarray | None = None,
    ) -> Iterator[pa.RecordBatch]:
        """Sort the suffixes of an input partition and yield one batch of packets per sorted run."""
        suffix_format = self._form
        buffer = []
        buffered_bytes = 0
        for chunks in _pieces(
            batches,
            suffix_format.window_bytes,
            min(_CHUNK_BYTES, self._task_text_bytes),
        ):
            buffer.append(
                suffix_format.suffixes(chunks, self._routes.buckets, skew_bitmap)
            )
            buffered_bytes += len(buffer[-1]) / suffix_format.suffixes_per_byte
            if buffered_bytes >= self._task_text_bytes:
                yield self._packets(
                    *suffix_format.settle_copies(suffix_format.sort(buffer)),
                    partition,
                    level=1,
                )
                buffer, buffered_bytes = [], 0
        if buffer:
            yield self._packets(
                *suffix_format.settle_copies(suffix_format.sort(buffer)),
                partition,
                level=1,
            )

    def _merge(self, level: int, packets: pa.Table) -> pa.Table:
        """Merge one task's runs into packets for the next level. At the last level, emit only match packets."""
        run, matches = self._form.settle_copies(
            self._form.merge(packets["run"].to_pylist())
        )
        matches = np.append(matches, _read_matches(packets))
        sender = packets["receiver"][0].as_py()
        if level < self._routes.levels:
            return pa.table(self._packets(run, matches, sender, level + 1))
        matches = np.append(matches, self._form.settle_windows(run))
        matches["bucket"] = (
            mix(matches["id"] ^ matches["version"]) % self._routes.buckets
        )
        return pa.table(self._packets(None, matches, sender, level=1))

    def _pass_on(self, level: int, packets: pa.Table) -> pa.Table:
        return pa.table(
            self._packets(
                None, _read_matches(packets), packets["receiver"][0].as_py(), level
            )
        )

    def _packets(
        self, run: Run | None, matches: np.ndarray, sender: int, level: int
    ) -> pa.RecordBatch:
        """Partition a run and the matches into one packet per receiver at this level."""
        matches = matches.take(np.lexsort([matches["id"], matches["bucket"]]))
        buckets = matches["bucket"], run.suffixes["bucket"] if run else np.empty(0)
        destinations = [
            self._routes.receivers(column.astype(np.int64), sender, level)
            for column in buckets
        ]
        receivers = np.unique(np.concatenate(destinations))
        match_slices, run_slices = (
            starmap(slice, pairwise([*dest.searchsorted(receivers), None]))
            for dest in destinations
        )
        runs = [
            run and self._form.pack(Run(run.suffixes[part], run.shared[part]))
            for part in run_slices
        ]
        payloads = {
            "run": runs,
            "verdicts": [serialize_matches(matches[part]) for part in match_slices],
        }
        return pa.record_batch(
            {"receiver": receivers}
            | {name: pa.array(payloads[name], pa.binary()) for name in payloads}
        )


def _read_matches(packets: pa.Table) -> np.ndarray:
    return deserialize_matches(packets["verdicts"].to_pylist())


def _group_spans_by_document(match_bytes: int, packets: pa.Table) -> pa.Table:
    """Group matches by document and return the maximal byte spans covered by each document's duplicate windows."""
    matches = _read_matches(packets)
    matches = _merge_adjacent_matches(
        matches.take(np.lexsort([matches[field] for field in ("start", *DOC_KEY)]))
    )
    doc_starts = find_run_starts(*(matches[field] for field in DOC_KEY))
    match_rows = np.column_stack(
        [matches[field] for field in ("start", "stop", "echo")]
    )
    spans = [
        _compute_covered_spans(doc_matches, match_bytes)
        for doc_matches in np.split(match_rows, doc_starts[1:])
    ]
    span_structs = pa.StructArray.from_arrays(
        list(np.concatenate(spans, dtype=np.int32).T), ["start", "stop"]
    )
    span_counts = np.array([len(doc_spans) for doc_spans in spans])
    return pa.table(
        {field: matches[field][doc_starts] for field in DOC_KEY}
        | {"spans": to_list_array(span_structs, span_counts)}
    )


def _merge_adjacent_matches(matches: np.ndarray) -> np.ndarray:
    """Merge contiguous sorted matches that have the same document and back-reference distance (``echo``)."""
    segment_ids = np.cumsum(matches["start"] != np.roll(matches["stop"], 1))
    group_starts = find_run_starts(
        segment_ids, *(matches[field] for field in (*DOC_KEY, "echo"))
    )
    merged = matches.take(group_starts)
    merged["stop"] = np.maximum.reduceat(matches["stop"], group_starts)
    return merged


def _compute_covered_spans(matches: np.ndarray, match_bytes: int) -> np.ndarray:
    is_duplicate = np.zeros(matches[:, 1].max() + 1, bool)
    for start, stop, distance in matches.tolist():
        if not distance:
            is_duplicate[start:stop] = True
        elif (
            source := is_duplicate[start - distance : min(start, stop - distance)]
        ).any():
            is_duplicate[start:stop] |= np.resize(source, stop - start)
    starts, stops = (
        np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
    )
    stops = stops + match_bytes - 1
    is_span_start = np.append(True, starts[1:] > stops[:-1])[: len(starts)]
    return np.column_stack([starts[is_span_start], stops[np.roll(is_span_start, -1)]])


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Return each text with its spans removed, as raw bytes and as valid UTF-8, or null if it has no spans."""
    results = []
    for text, removed in zip(texts.to_pylist(), spans.to_pylist()):
        offsets = [
            0,
            *(offset for span in removed or () for offset in span.values()),
            None,
        ]
        parts = (
            [text[start:stop] for start, stop in batched(offsets, 2)]
            if removed
            else None
        )
        results.append(
            parts
            and (
                b"".join(parts),
                "".join(part.decode(errors="ignore") for part in parts),
            )
        )
    return pa.array(
        results, pa.struct({"kept_bytes": pa.binary(), "text": pa.string()})
    )
