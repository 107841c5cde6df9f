"""Remove passages that appear earlier in the corpus, following Lee et al., "Deduplicating Training Data Makes
Language Models Better" (2022), but using Rabin-Karp hashes instead of a suffix array.

Each sliding window of words is hashed and shuffled to its hash bucket, which forwards all but the first occurrence to
the bucket of their document. There is one window per word, so windows are serialized into packets at about twelve bytes
each instead of being shuffled as rows. With many buckets, both shuffles use multiple levels to keep packets large. Each
input block and intermediate level deduplicates locally and forwards each hash once, so common passages do not cause skew.

Windows are considered equal if their bucket and 80 further hash bits match. Bucket size does not grow with the corpus,
so the false positive probability per window stays near 2^-60 at any scale.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, octet_length, zeroifnull

from deedflow.llm.batches import map_text_blocks
from deedflow.llm.documents import (
    DOC_KEY,
    build_doc_key,
    get_unused_column_name,
    join_results,
    with_sparse_version,
)
from deedflow.llm.routing import ButterflyRouter, apply_by_receiver
from deedflow.llm.words import (
    RabinKarp,
    WordSpans,
    to_list_array,
    mix,
    find_run_starts,
    iter_text_blocks,
)
from deedflow.sources.storage import materialize

WINDOW_WORDS = 20
BUCKET_TEXT_BYTES = 6 << 20
FAN_OUT = 1024

_BLOCK_BYTES = 2 << 20
# Few windows are duplicates, so each task merges several buckets sequentially and writes a single file.
_MERGED_BUCKETS_PER_TASK = 16
# "settled" flags a known duplicate, whose hash is cleared. "route" holds the bucket digits that are still to be routed.
_POSITION_FIELDS = [("id", "i8"), ("version", "i8"), ("start", "i4")]
_WINDOW_DTYPE = np.dtype(
    [
        ("hash", "i8"),
        ("check", "u2"),
        ("route", "u4"),
        ("settled", "?"),
        *_POSITION_FIELDS,
    ]
)
_PACKET_SCHEMA = "receiver int, packet binary"
_INTERVAL_SCHEMA = "id bigint, version bigint, bounds array<int>"
_REMOVAL_RESULT_SCHEMA = "text binary, n_words bigint, n_removed bigint, removed array<struct<start: int, stop: int>>"


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_text_bytes: int = BUCKET_TEXT_BYTES,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Remove from ``text`` every word in a window of ``window_words`` words that also starts earlier in the corpus.

    Words are split on ASCII whitespace and compared without normalization. "Earlier" means a smaller ``doc_id`` or a
    smaller offset in the same document. Windows are compared on the original input, before any removal. Also adds
    ``n_words``, ``n_removed`` and ``removed``, the maximal intervals of removed word indices.

    Texts that are null, empty or shorter than a window are unchanged. Identical rows count as one document and are not
    deduplicated against each other. Null and duplicate ids, other columns and empty inputs follow the package conventions.
    Each task compares the windows of about ``bucket_text_bytes`` of text at a time and sends them to at most ``fan_out`` tasks.
    """
    version_col = get_unused_column_name(docs, "_version")
    versioned_df = with_sparse_version(docs, version_col)
    join_key = (build_doc_key()[0], col(version_col).alias("version"))
    [(text_bytes,)] = docs.select(zeroifnull(F.sum(octet_length("text")))).collect()
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    router = ButterflyRouter(max(text_bytes / bucket_text_bytes, parallelism), fan_out)
    num_merge_tasks = max(router.buckets // _MERGED_BUCKETS_PER_TASK, parallelism)

    def route_packets(packets_df: DataFrame, num_tasks: int) -> DataFrame:
        for level in range(2, router.levels + 1):
            packets_df = apply_by_receiver(
                packets_df,
                num_tasks,
                partial(_deduplicate_and_forward, router, level),
                _PACKET_SCHEMA,
            )
        return packets_df

    # Sort so that a retried task builds the same blocks regardless of input row order.
    texts_df = versioned_df.select(*join_key, "text").sortWithinPartitions(*DOC_KEY)
    hashed_df = map_text_blocks(
        texts_df,
        partial(hashed_windows, window_words, router),
        _PACKET_SCHEMA,
        _BLOCK_BYTES,
    )
    duplicates_df = apply_by_receiver(
        route_packets(hashed_df, router.buckets),
        router.buckets,
        partial(_repeats, router),
        _PACKET_SCHEMA,
    )
    intervals_df = apply_by_receiver(
        route_packets(duplicates_df, num_merge_tasks),
        num_merge_tasks,
        partial(_merge_intervals, window_words),
        _INTERVAL_SCHEMA,
    )
    remove_udf = arrow_udf(_remove_intervals, _REMOVAL_RESULT_SCHEMA)

    def build_output_columns(match: Column) -> dict[str, Column]:
        cleaned = remove_udf("text", match["bounds"])
        stats = {field: cleaned[field] for field in ("n_words", "n_removed", "removed")}
        return {"text": cleaned["text"].cast("string"), **stats}

    return join_results(
        versioned_df,
        join_key,
        materialize(intervals_df, "repeated-passages"),
        build_output_columns,
    ).drop(version_col)


def hashed_windows(
    width: int, router: ButterflyRouter, block: pa.RecordBatch
) -> list[pa.RecordBatch]:
    """Hash all windows in a block of documents and return one packet per first-level receiver."""
    words = WordSpans(block["text"])
    doc_indices, starts, stops = words.windows(width)
    second_hash = RabinKarp(words.hashes(seed=1)).of(starts, stops).view(np.uint64)
    windows = np.zeros(len(doc_indices), _WINDOW_DTYPE)
    windows["hash"], windows["check"] = (
        RabinKarp(words.hashes()).of(starts, stops),
        second_hash >> 48,
    )
    windows["id"], windows["version"] = (
        block[name].to_numpy()[doc_indices] for name in DOC_KEY
    )
    windows["start"] = starts - words.first[doc_indices]
    windows["route"] = (second_hash >> 16).astype(np.uint32) % router.buckets

    duplicate_indices = _find_duplicate_windows(windows)
    windows[duplicate_indices] = _mark_duplicates(
        windows.take(duplicate_indices), router
    )
    return _packets(
        windows, router, int(mix(windows["id"][:1] ^ windows["version"][:1]).sum()), 1
    ).to_batches()


def _mark_duplicates(windows: np.ndarray, router: ButterflyRouter) -> np.ndarray:
    """Mark windows as duplicates and reroute them to the buckets of their documents."""
    windows["settled"], windows["hash"], windows["check"] = True, 0, 0
    windows["route"] = mix(windows["id"] ^ windows["version"]) % router.buckets
    return windows


def _packets(
    windows: np.ndarray, router: ButterflyRouter, sender: int, level: int
) -> pa.Table:
    """Serialize windows into one packet per receiver, transposed into byte planes for better compression."""
    receivers = router.receivers(windows["route"], sender, level)
    windows["route"] %= router.unit(level)
    order = np.argsort(
        receivers.astype(np.min_scalar_type(receivers.max(initial=0))), kind="stable"
    )
    packet_starts = find_run_starts(receivers[order])
    window_bytes = (
        windows.take(order).view(np.uint8).reshape(-1, _WINDOW_DTYPE.itemsize)
    )
    packets = pa.array(
        [part.T.tobytes() for part in np.split(window_bytes, packet_starts)[1:]],
        pa.binary(),
    )
    return pa.table({"receiver": receivers[order[packet_starts]], "packet": packets})


def _deserialize_windows(packets: pa.Table) -> np.ndarray:
    planes = [
        np.frombuffer(packet.as_buffer(), np.uint8).reshape(_WINDOW_DTYPE.itemsize, -1)
        for packet in packets["packet"]
    ]
    return (
        np.concatenate([plane.T.copy() for plane in planes]).view(_WINDOW_DTYPE).ravel()
    )


def _find_duplicate_windows(windows: np.ndarray) -> np.ndarray:
    """Return the indices of unmarked windows whose hash also occurs earlier in the corpus."""
    unmarked_indices = np.flatnonzero(~windows["settled"])
    hashes = windows["hash"][unmarked_indices]
    order = np.argsort(hashes)
    counts = np.diff(find_run_starts(hashes[order]), append=len(order))
    candidates = unmarked_indices[order[np.repeat(counts > 1, counts)]]

    hash_fields = "route", "check", "hash"
    candidates = candidates[
        np.lexsort(
            [
                windows[field][candidates]
                for field in ("start", "version", "id", *hash_fields)
            ]
        )
    ]
    sorted_windows = windows.take(candidates)
    group_starts = find_run_starts(*(sorted_windows[field] for field in hash_fields))
    return candidates[
        sorted_windows
        != sorted_windows.take(
            np.repeat(group_starts, np.diff(group_starts, append=len(sorted_windows)))
        )
    ]


def _deduplicate_and_forward(
    router: ButterflyRouter, level: int, packets: pa.Table
) -> pa.Table:
    """Mark the duplicates found at an intermediate level and forward all windows."""
    windows = _deserialize_windows(packets)
    duplicate_indices = _find_duplicate_windows(windows)
    windows[duplicate_indices] = _mark_duplicates(
        windows.take(duplicate_indices), router
    )
    return _packets(windows, router, packets["receiver"][0].as_py(), level)


def _repeats(router: ButterflyRouter, packets: pa.Table) -> pa.Table:
    """Return a hash bucket's duplicate windows as packets routed to the buckets of their documents."""
    windows = _deserialize_windows(packets)
    duplicates = windows.take(
        np.append(np.flatnonzero(windows["settled"]), _find_duplicate_windows(windows))
    )
    return _packets(
        _mark_duplicates(duplicates, router), router, packets["receiver"][0].as_py(), 1
    )


def _merge_intervals(width: int, packets: pa.Table) -> pa.Table:
    """Merge each document's duplicate windows into maximal intervals, flattened as ``[start, stop, start, stop, ...]``."""
    duplicates = _deserialize_windows(packets)
    duplicates = duplicates.take(
        np.lexsort([duplicates[field] for field in ("start", *DOC_KEY)])
    )
    doc_starts = find_run_starts(*(duplicates[field] for field in DOC_KEY))
    starts = duplicates["start"]
    is_interval_start = np.diff(starts, prepend=0) > width
    is_interval_start[doc_starts] = True
    bounds = np.column_stack(
        [starts[is_interval_start], starts[np.roll(is_interval_start, -1)] + width]
    ).ravel()
    interval_counts = np.add.reduceat(is_interval_start, doc_starts, dtype=np.int64)
    return pa.table(
        {field: duplicates[field][doc_starts] for field in DOC_KEY}
        | {"bounds": to_list_array(bounds, 2 * interval_counts)}
    )


def _remove_intervals(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    """Remove the words in each interval from its text, along with their trailing whitespace."""
    return pa.concat_arrays(
        [
            _remove_intervals_in_block(texts[block], bounds[block])
            for block in iter_text_blocks(texts)
        ]
    )


def _remove_intervals_in_block(texts: pa.Array, bounds: pa.Array) -> pa.Array:
    words = WordSpans(texts)
    cleaned_texts = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(bounds.is_valid()):
        begin = words.text_starts[row]
        end = words.text_starts[row + 1] - 1
        word_bounds = bounds[row].values.to_numpy()
        word_starts = np.append(
            words.starts[words.first[row] : words.first[row + 1]], end
        )
        kept_ranges = np.r_[begin, word_starts[word_bounds], end].reshape(-1, 2)
        cleaned_texts[row] = b"".join(
            words.data[start:stop] for start, stop in kept_ranges.tolist()
        )
        n_removed[row] = word_bounds[1::2].sum() - word_bounds[0::2].sum()
    intervals = pa.StructArray.from_arrays(
        list(bounds.flatten().to_numpy().reshape(-1, 2).T), ["start", "stop"]
    )
    removed = to_list_array(
        intervals, bounds.value_lengths().fill_null(0).to_numpy() // 2
    )
    stats = {"n_words": words.counts, "n_removed": n_removed, "removed": removed}
    return pa.record_batch(
        {"text": pa.array(cleaned_texts, pa.binary()), **stats}
    ).to_struct_array()
