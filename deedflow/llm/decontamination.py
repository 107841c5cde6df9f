"""Detect benchmark contamination with a prefix-filtered set similarity join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is represented as a set of shingles with their offsets. A document span that contains
enough of that set must contain at least one of its rarest shingles (the prefix). Only prefix shingles are therefore
joined, and each candidate span is then verified word by word.

Documents are never shuffled. A fixed-size bitmap filters out nearly all of their shingles on the map side. A very large
benchmark only raises the false positive rate, and the subsequent join removes those false positives.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    asc_nulls_first,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_set,
    count_if,
    expr,
    lit,
    posexplode,
    row_number,
    sha2,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from deedflow.llm.batches import map_text_blocks
from deedflow.llm.documents import (
    DOC_KEY,
    build_doc_key,
    get_unused_column_name,
    join_results,
)
from deedflow.llm.words import (
    ALPHANUMERIC,
    RabinKarp,
    WordSpans,
    to_list_array,
    spread,
    iter_text_blocks,
)
from deedflow.scaling.joins import lookup_join
from deedflow.sources.storage import materialize_with_cleanup, materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 4

# The bitmap has 2^27 bits (16 MiB).
_BITMAP_INDEX_BITS = 27
_PROBE_SCHEMA = "id bigint, version bigint, shingle bigint, position int, n_words int, nearby array<string>, lead int"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Flag the word spans in each document that match a window of a ``benchmark`` item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each item (``item_id``, ``text``)
    is split into sliding windows of ``window_words`` words, or a single window if it is shorter. A span of the same
    length matches if it contains at least ``min_containment`` of the window's shingles at the same offsets; 1 requires
    an exact word match.

    Adds ``n_words``, ``n_hit``, ``hits`` (merged intervals of word positions), ``item_ids`` (distinct, ascending) and
    ``contaminated``. Null and empty texts have no words in either input. Duplicate items count once, and an item with
    a null id flags words but is omitted from ``item_ids``. See the package docstring for the handling of ids,
    duplicate rows, other columns and empty tables.
    """

    def build_result_columns(match: Column) -> dict[str, Column]:
        return {
            "n_words": arrow_udf(_count_words, "bigint")("text"),
            "n_hit": zeroifnull(match["n_hit"]),
            "hits": coalesce(match["hits"], array()),
            "item_ids": coalesce(match["item_ids"], array()),
            "contaminated": match.isNotNull(),
        }

    contaminated_df = _find_contaminated_docs(
        docs, benchmark, window_words, shingle_words, min_containment
    )
    return join_results(docs, build_doc_key(), contaminated_df, build_result_columns)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = 1.0,
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving the input columns."""
    is_clean_col = get_unused_column_name(docs, "_clean")
    contaminated_df = _find_contaminated_docs(
        docs, benchmark, window_words, shingle_words, min_containment
    ).select(*DOC_KEY)
    return (
        join_results(
            docs,
            build_doc_key(),
            contaminated_df,
            lambda match: {is_clean_col: match.isNull()},
        )
        .filter(is_clean_col)
        .drop(is_clean_col)
    )


def _find_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int,
    shingle_words: int,
    min_containment: float,
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1.")

    def compute_matches() -> DataFrame:
        item_windows = materialize(
            _build_item_windows(benchmark, window_words, shingle_words), "item-windows"
        )
        min_overlap = ceil(F.round(size("shingles") * min_containment, 9))
        windows = (
            item_windows.drop("item_id").distinct().withColumn("needed", min_overlap)
        )
        occurrences = _find_window_occurrences(
            docs.select(*build_doc_key(), "text"), windows, window_words
        )
        return _aggregate_by_document(
            materialize(occurrences, "occurrences"),
            item_windows.select("window", "item_id"),
        )

    return materialize_with_cleanup(docs.sparkSession, "contamination", compute_matches)


def _words(texts: pa.Array) -> WordSpans:
    return WordSpans(pc.ascii_lower(texts), ALPHANUMERIC)


def _count_words(texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate(
            [
                WordSpans(texts[block], ALPHANUMERIC).counts
                for block in iter_text_blocks(texts)
            ]
        )
    )


def _extract_word_lists(
    words: WordSpans, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    span_idx, offset = spread(stops - starts)
    return to_list_array(words.strings(starts[span_idx] + offset), stops - starts)


def _build_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return one row per item window, with its words, ordered shingles and a SHA-256 digest as the window key."""

    def split_into_windows(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _words(block["text"])
        item_idx, starts, stops = words.windows(window_words, keep_short=True)
        widths = np.minimum(stops - starts, shingle_words)
        shingle_counts = stops - starts - widths + 1
        window_idx, offset = spread(shingle_counts)
        shingles = RabinKarp(words.hashes()).of(
            starts[window_idx] + offset, (starts + widths)[window_idx] + offset
        )
        list_columns = {
            "words": _extract_word_lists(words, starts, stops),
            "shingles": to_list_array(shingles, shingle_counts),
        }
        yield pa.record_batch(
            {
                "item_id": block["item_id"].take(item_idx),
                **list_columns,
                "width": widths,
            }
        )

    items = benchmark.select("item_id", "text")
    schema = f"item_id {items.dtypes[0][1]}, words array<string>, shingles array<bigint>, width bigint"
    return map_text_blocks(items, split_into_windows, schema).withColumn(
        "window", unhex(sha2(array_join("words", " "), 256))
    )


def _broadcast_shingle_bitmap(shingles: DataFrame) -> Broadcast:
    """Broadcast a bitmap with a bit set for each ``shingle``, indexed by the high-order bits of its hash."""
    bit_indices = shingles.select(
        shiftrightunsigned("shingle", 64 - _BITMAP_INDEX_BITS).alias("bit")
    )
    bitmasks = (
        bit_indices.groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, int(bit & 63)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (_BITMAP_INDEX_BITS - 6), np.int64)
    bitmap[bitmasks[0].to_numpy()] = bitmasks[1].to_numpy()
    return shingles.sparkSession.sparkContext.broadcast(bitmap)


def _filter_shingles(
    words: WordSpans, widths: Sequence[int], bitmap: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """For each width, yield the text indices, start word indices and hashes of shingles that pass the bitmap filter."""
    rolling_hash = RabinKarp(words.hashes())
    for width in widths:
        text_idx, starts, stops = words.windows(width)
        shingles = rolling_hash.of(starts, stops)
        bit_idx = (shingles.view(np.uint64) >> (64 - _BITMAP_INDEX_BITS)).view(np.int64)
        candidate_idx = np.flatnonzero((bitmap[bit_idx >> 6] >> (bit_idx & 63)) & 1)
        yield text_idx[candidate_idx], starts[candidate_idx], shingles[candidate_idx]


def _count_shingle_frequencies(
    texts: DataFrame, widths: Sequence[int], bitmap: Broadcast
) -> DataFrame:
    """Count the corpus-wide occurrences of each shingle that passes the bitmap filter."""

    def count_shingles(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for *_, shingles in _filter_shingles(
            _words(block["text"]), widths, bitmap.value
        ):
            yield pa.record_batch(
                list(np.unique_counts(shingles)), ["shingle", "frequency"]
            )

    partial_counts = map_text_blocks(
        texts.select("text"), count_shingles, "shingle bigint, frequency bigint"
    )
    return partial_counts.groupBy("shingle").agg(F.sum("frequency").alias("frequency"))


def _select_prefix_shingles(
    texts: DataFrame, windows: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select enough of each window's rarest shingles that any match contains one, then drop those not in the corpus."""
    window_shingles = windows.select(
        "*", posexplode("shingles").alias("offset", "shingle")
    )
    frequencies = materialize(
        _count_shingle_frequencies(
            texts, widths, _broadcast_shingle_bitmap(window_shingles)
        ),
        "frequencies",
    )
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy(asc_nulls_first("frequency"), "offset")
    )
    return (
        lookup_join(
            window_shingles, frequencies, ["shingle"], "left", spread_by=["window"]
        )
        .withColumn("rarity", rarity_rank)
        .filter("rarity <= size(shingles) - needed + 1 AND frequency > 0")
        .select("shingle", "offset", "window", "words", "width", "needed")
    )


def _build_probes(
    texts: DataFrame, widths: Sequence[int], bitmap: Broadcast, window_words: int
) -> DataFrame:
    """Return the documents' candidate prefix shingles with their context words (``nearby``).

    ``lead`` is the number of context words that precede the shingle.
    """

    def extract_probes(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        words = _words(block["text"])
        for width, (text_idx, starts, shingles) in zip(
            widths, _filter_shingles(words, widths, bitmap.value)
        ):
            position = starts - words.first[text_idx]
            n_preceding = np.minimum(position, window_words - width)
            stops = np.minimum(starts + window_words, words.first[text_idx + 1])
            yield pa.record_batch(
                {name: block[name].take(text_idx) for name in DOC_KEY}
                | {
                    "shingle": shingles,
                    "position": position.astype(np.int32),
                    "n_words": words.counts[text_idx].astype(np.int32),
                    "nearby": _extract_word_lists(words, starts - n_preceding, stops),
                    "lead": n_preceding.astype(np.int32),
                }
            )

    return map_text_blocks(texts, extract_probes, _PROBE_SCHEMA)


def _find_window_occurrences(
    texts: DataFrame, windows: DataFrame, window_words: int
) -> DataFrame:
    """Return the document key, ``window``, ``start`` and ``stop`` of each window occurrence."""
    widths = [width for (width,) in windows.select("width").distinct().collect()]
    prefixes = materialize(_select_prefix_shingles(texts, windows, widths), "prefixes")
    probes = materialize(
        _build_probes(texts, widths, _broadcast_shingle_bitmap(prefixes), window_words),
        "probes",
    )
    in_bounds_sql = "size(words) <= n_words AND position - offset BETWEEN 0 AND n_words - size(words)"
    overlap_sql = """array_size(filter(
        sequence(1, size(words) - int(width) + 1),
        place -> slice(words, place, width) = slice(nearby, lead - offset + place, width)
    ))"""
    return (
        lookup_join(
            probes, prefixes, ["shingle"], "inner", spread_by=["id", "position"]
        )
        .filter(f"CASE WHEN {in_bounds_sql} THEN {overlap_sql} ELSE 0 END >= needed")
        .selectExpr(
            *DOC_KEY,
            "window",
            "position - offset AS start",
            "position - offset + size(words) AS stop",
        )
    )


def _aggregate_by_document(
    occurrences: DataFrame, window_items: DataFrame
) -> DataFrame:
    """Return the merged intervals, their total length and the matching item ids for each contaminated document."""
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    hits = (
        occurrences.groupBy(*DOC_KEY, "start")
        .agg(F.max("stop").alias("stop"))
        .withColumn("apart", col("start") > prev_max_stop)
        .withColumn("interval", count_if("apart").over(window_spec))
        .groupBy(*DOC_KEY, "interval")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .groupBy(*DOC_KEY)
        .agg(
            expr("sum(stop - start) AS n_hit"),
            expr("sort_array(collect_list(struct(start, stop))) AS hits"),
        )
    )
    item_ids = sort_array(collect_set("item_id")).alias("item_ids")
    return hits.join(
        match_documents_to_items(occurrences, window_items)
        .groupBy(*DOC_KEY)
        .agg(item_ids),
        list(DOC_KEY),
    )


def match_documents_to_items(
    occurrences: DataFrame, window_items: DataFrame
) -> DataFrame:
    """Pair each document with the ``item_id`` of every item that shares a window with it.

    Windows that belong to the same set of items, such as those of a shared preamble, form an equivalence class keyed
    by a 128-bit hash. To limit join fan-out, a document is joined to a class's items only once, regardless of how many
    of the class's windows it contains or how often they occur.
    """
    distinct_pairs = window_items.distinct()
    class_key = struct(
        *(
            bit_xor(xxhash64(lit(seed), "item_id")).alias(f"half_{seed}")
            for seed in (0, 1)
        )
    )
    window_classes = materialize(
        distinct_pairs.groupBy("window").agg(class_key.alias("class")), "window-classes"
    )
    representatives = window_classes.groupBy("class").agg(
        F.min("window").alias("window")
    )
    class_items = materialize(
        lookup_join(
            distinct_pairs, representatives, ["window"], "inner", spread_by=["item_id"]
        ),
        "items",
    )
    doc_classes = lookup_join(
        occurrences, window_classes, ["window"], "inner", spread_by=["id", "start"]
    ).select(*DOC_KEY, "class")
    return lookup_join(
        doc_classes.distinct(), class_items, ["class"], "inner", spread_by=DOC_KEY
    ).select(*DOC_KEY, "item_id")
