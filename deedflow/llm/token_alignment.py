"""Align the output of two tokenizers on the same texts, to transfer labels or embeddings between them.

Each text is encoded once and stored as packed ids. Tasks align whole blocks of texts by coalescing intervals, and
pre-aggregate links by id pair before the shuffle, so even the most frequent pair produces only a few rows. The counts
are then joined back to the texts: frequent pairs through a size-limited broadcast, and any others through a join.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_if,
    floor,
    log2,
    sha2,
    unhex,
    zeroifnull,
)

from deedflow.llm.batches import set_default_arrow_batch_size
from deedflow.llm.documents import (
    get_unused_column_name,
    with_derived_columns,
    join_results,
)
from deedflow.llm.tokenization import BlockEncoder, TokenizerFile, TokenBatch
from deedflow.llm.words import (
    to_list_array,
    counts_to_offsets,
    spread,
    iter_text_blocks,
)
from deedflow.settings import MAX_BROADCAST_BYTES
from deedflow.sources.storage import materialize

_ENCODED_BLOCK_BYTES = 2 << 20
_ALIGNED_BLOCK_BYTES = 128 << 10
_BLOCKS_PER_AGGREGATION = 128
# Size of one broadcast pair: two ids, a count and a flag.
_PAIR_BYTES = 17
# Separator after an id in the ``groups`` string: within a side, after side A, after side B, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")
_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_SCORE_COLUMNS = ("n_best", "count_sum")
_DETAIL_COLUMNS = ("a_ids", "b_ids", "links")
_SUMMARY_SCHEMA = ", ".join(
    [
        *(f"{name} bigint" for name in (*_COUNT_COLUMNS, *_SCORE_COLUMNS)),
        "groups string",
    ]
)
_DETAIL_SCHEMA = (
    "a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int>>"
)


class AlignedCorpus(NamedTuple):
    """The aligned ``documents``, and one row for each id pair linked anywhere in the corpus.

    ``pairs`` has ``a_id``, ``b_id``, their link ``count``, and ``is_best``, which is true if no pair with the same
    ``b_id`` has a higher count.
    """

    documents: DataFrame
    pairs: DataFrame


def align_tokenizers(
    docs: DataFrame, a: TokenizerFile, b: TokenizerFile
) -> AlignedCorpus:
    """Encode each text, with a leading space, using ``a`` and ``b``, and align the tokens by their byte spans.

    In the returned documents, ``text`` is replaced by these columns:

    - ``a_ids`` and ``b_ids``, with their lengths ``n_a`` and ``n_b``.
    - ``groups``, the ``n_groups`` spans between token boundaries common to both sides, as ``a1,a2|b1;a3|b2,b3``.
    - ``links``, the positions ``a`` and ``b`` of the ``n_links`` pairs of overlapping tokens.
    - ``count_sum``, the sum of the corpus-wide counts of the links' id pairs, and ``n_best``, the number of links whose
      pair ``is_best``. Pairs that tie for the highest count are all best.

    A text gets no tokens (zero counts, empty lists and empty groups) if it is null or empty, or if it does not
    round-trip through both tokenizers. Texts are never truncated. Document ids are ignored and, unlike elsewhere in
    this package, duplicate rows are each counted. Other columns are preserved, and empty input gives two empty tables.
    """
    spark = docs.sparkSession
    tokens_col = get_unused_column_name(docs, "_tokens")
    set_default_arrow_batch_size(spark)
    broadcast_files = spark.sparkContext.broadcast((a, b))
    aligner = Aligner(
        *([len(token) for token in file.load().token_bytes] for file in (a, b))
    )

    @arrow_udf("a binary, b binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = BlockEncoder(broadcast_files.value)
        for texts in batches:
            blocks = iter_text_blocks(texts, _ENCODED_BLOCK_BYTES)
            yield pa.concat_arrays(
                [aligner.pack(*encoder.encode(texts[block])) for block in blocks]
            )

    encoded = materialize(
        docs.withColumn(tokens_col, encode("text")).drop("text"), "tokens"
    )
    partial_counts = encoded.select(tokens_col).mapInArrow(
        aligner.tally, "pair bigint, count bigint"
    )
    pair_counts = partial_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    unpacked_pairs = pair_counts.selectExpr(
        "pair",
        "int(shiftright(pair, 32)) AS a_id",
        "int(pair & 4294967295) AS b_id",
        "count",
    )
    # Each window partition has at most one row per id in the other vocabulary.
    is_best = col("count") == F.max("count").over(Window.partitionBy("b_id"))
    pairs = materialize(unpacked_pairs.withColumn("is_best", is_best), "token-pairs")

    documents = _with_alignment_summary(encoded, tokens_col, aligner, pairs)
    # The large array columns use a separate UDF, which Spark prunes if they are not selected.
    details = arrow_udf(lambda tokens: aligner.details(tokens), _DETAIL_SCHEMA)(
        tokens_col
    )
    documents = with_derived_columns(
        documents,
        details,
        lambda result: {field: result[field] for field in _DETAIL_COLUMNS},
    )
    return AlignedCorpus(documents.drop(tokens_col), pairs.drop("pair"))


class _PairTable(NamedTuple):
    """Lookup table of sorted pairs and their statistics. The last entry is a sentinel for missing pairs."""

    pairs: np.ndarray
    counts: np.ndarray
    is_best: np.ndarray

    def find(self, pairs: np.ndarray) -> np.ndarray:
        """Return the index of each pair in the table, or -1 if it is missing."""
        dict_encoded = pa.array(pairs).dictionary_encode()
        distinct_pairs = dict_encoded.dictionary.to_numpy()
        indices = np.searchsorted(self.pairs[:-1], distinct_pairs)
        return np.where(self.pairs[indices] == distinct_pairs, indices, -1)[
            dict_encoded.indices.to_numpy()
        ]


class Alignment:
    """The groups and links for a block of texts, with tokens treated as intervals over the concatenated bytes.

    All tokens are sorted by start offset. A new group begins at a token that starts at or after every earlier end.
    Within a group, each subsequent token overlaps the latest token of the other side, so each overlap is found once.
    """

    def __init__(
        self, a: TokenBatch, b: TokenBatch, a_lengths: np.ndarray, b_lengths: np.ndarray
    ) -> None:
        self.a, self.b = a, b
        lengths = a_lengths[a.ids], b_lengths[b.ids]
        ends = np.concatenate([np.cumsum(side) for side in lengths])
        starts = ends - np.concatenate(lengths)
        # The sort is stable, so the token from A comes first when two have the same start.
        order = np.lexsort([starts])
        self._from_b = order >= len(a.ids)
        self._opens = (
            starts[order] >= np.append(0, np.maximum.accumulate(ends[order]))[:-1]
        )
        link_positions = np.flatnonzero(~self._opens)
        self.link_b = np.cumsum(self._from_b)[link_positions] - 1
        self.link_a = link_positions - 1 - self.link_b
        self.n_links = np.diff(
            np.searchsorted(link_positions, counts_to_offsets(a.counts + b.counts))
        )
        self.n_groups = a.counts + b.counts - self.n_links

    def pairs(self) -> np.ndarray:
        """Return the two ids of each link packed into one 64-bit integer."""
        return self.a.ids[self.link_a].astype(np.int64) << 32 | self.b.ids[self.link_b]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-link ``values`` for each text."""
        return np.diff(counts_to_offsets(values)[counts_to_offsets(self.n_links)])

    def marked_ids(self) -> np.ndarray:
        """Return the tokens in group order, side A first, each encoded as its id and trailing separator index."""
        group_ids = np.cumsum(self._opens)
        sort_keys = np.concatenate(
            [2 * group_ids[~self._from_b], 2 * group_ids[self._from_b] + 1]
        )
        order = np.argsort(sort_keys, kind="stable")
        sort_keys = sort_keys[order]
        separator_idx = (np.diff(sort_keys, append=0) != 0) * (1 + sort_keys % 2)
        separator_idx[
            counts_to_offsets(self.a.counts + self.b.counts)[1:][self.n_groups > 0] - 1
        ] = _SEPARATORS.index("")
        return (
            np.concatenate([self.a.ids, self.b.ids], dtype=np.int64)[order]
            * len(_SEPARATORS)
            + separator_idx
        )


class Aligner:
    """Executor-side operations on the packed tokens of two vocabularies, given the byte length of each token id."""

    def __init__(self, a_lengths: Sequence[int], b_lengths: Sequence[int]) -> None:
        self._lengths = np.array(a_lengths, np.int32), np.array(b_lengths, np.int32)
        self._id_count = max(len(a_lengths), len(b_lengths))
        self._id_type = np.min_scalar_type(self._id_count)

    def pack(self, a: TokenBatch, b: TokenBatch) -> pa.Array:
        """Pack the ids of each text into two binary values, which Spark stores far more cheaply than arrays."""

        def pack_side(tokens: TokenBatch) -> pa.Array:
            bounds = (counts_to_offsets(tokens.counts) * self._id_type.itemsize).astype(
                np.int32
            )
            buffers = [
                None,
                pa.py_buffer(bounds),
                pa.py_buffer(tokens.ids.astype(self._id_type)),
            ]
            return pa.Array.from_buffers(pa.binary(), len(tokens.counts), buffers)

        return pa.StructArray.from_arrays([pack_side(a), pack_side(b)], ["a", "b"])

    def _align(self, packed: pa.Array) -> Iterator[tuple[slice, Alignment]]:
        def unpack_side(side: pa.Array) -> TokenBatch:
            counts = (
                pc.binary_length(side).to_numpy().astype(np.int64)
                // self._id_type.itemsize
            )
            return TokenBatch(
                np.frombuffer(b"".join(side.to_pylist()), self._id_type), counts
            )

        for block in iter_text_blocks(packed.field("a"), _ALIGNED_BLOCK_BYTES):
            yield block, Alignment(
                *map(unpack_side, packed[block].flatten()), *self._lengths
            )

    def tally(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial link counts per pair, aggregating a few million links at a time."""
        blocks = (
            alignment.pairs()
            for batch in batches
            for _, alignment in self._align(batch[0])
        )
        for buffered_blocks in batched(blocks, _BLOCKS_PER_AGGREGATION):
            yield pa.record_batch(
                pc.value_counts(pa.chunked_array(buffered_blocks)).flatten(),
                names=["pair", "count"],
            )

    def summaries(
        self, batches: Iterator[pa.Array], pair_table: _PairTable
    ) -> Iterator[pa.Array]:
        """Compute the counts and groups of each text, and its scores from the pairs in ``pair_table``."""
        id_strings = pa.array(
            [
                f"{token_id}{separator}"
                for token_id in range(self._id_count)
                for separator in _SEPARATORS
            ]
        )

        def build_summary(alignment: Alignment) -> pa.Array:
            indices = pair_table.find(alignment.pairs())
            n_a = alignment.a.counts
            n_b = alignment.b.counts
            scores = (
                alignment.sum_by_text(metric[indices])
                for metric in (pair_table.is_best, pair_table.counts)
            )
            groups = pc.binary_join(
                to_list_array(id_strings.take(alignment.marked_ids()), n_a + n_b), ""
            )
            columns = [n_a, n_b, alignment.n_groups, alignment.n_links, *scores, groups]
            return pa.StructArray.from_arrays(
                columns, [*_COUNT_COLUMNS, *_SCORE_COLUMNS, "groups"]
            )

        return (
            pa.concat_arrays(
                [build_summary(alignment) for _, alignment in self._align(packed)]
            )
            for packed in batches
        )

    def details(self, packed: pa.Array) -> pa.Array:
        """Return the token ids and links of each text."""

        def build_details(alignment: Alignment) -> pa.Array:
            sides = (alignment.a, alignment.link_a), (alignment.b, alignment.link_b)
            ids = (
                to_list_array(tokens.ids.astype(np.int32), tokens.counts)
                for tokens, _ in sides
            )
            positions = (
                token_idx
                - np.repeat(counts_to_offsets(tokens.counts)[:-1], alignment.n_links)
                for tokens, token_idx in sides
            )
            links = pa.StructArray.from_arrays(
                [side.astype(np.int32) for side in positions], ["a", "b"]
            )
            return pa.StructArray.from_arrays(
                [*ids, to_list_array(links, alignment.n_links)], _DETAIL_COLUMNS
            )

        return pa.concat_arrays(
            [build_details(alignment) for _, alignment in self._align(packed)]
        )

    def other_links(
        self, batches: Iterator[pa.RecordBatch], pair_table: _PairTable
    ) -> Iterator[pa.RecordBatch]:
        """Yield the links whose pair is not in ``pair_table``, keyed by the input row's ``digest`` and link index."""
        for batch in batches:
            for block, alignment in self._align(batch[0]):
                pairs, (text_idx, link_idx) = alignment.pairs(), spread(
                    alignment.n_links
                )
                is_missing = pair_table.find(pairs) < 0
                digests = batch["digest"][block].take(text_idx[is_missing])
                yield pa.record_batch(
                    {
                        "digest": digests,
                        "link": link_idx[is_missing],
                        "pair": pairs[is_missing],
                    }
                )


def _split_frequent_pairs(pairs: DataFrame) -> tuple[_PairTable, DataFrame | None]:
    """Split ``pairs`` into a table of the most frequent that fit the broadcast limit, and the rest, if any."""
    max_pairs = MAX_BROADCAST_BYTES.of(pairs.sparkSession) // _PAIR_BYTES
    count_bucket = floor(log2("count"))
    bucket_sizes = dict(
        sorted(pairs.groupBy(count_bucket).count().collect(), reverse=True)
    )
    rare_buckets = [
        bucket
        for bucket, total in zip(bucket_sizes, accumulate(bucket_sizes.values()))
        if total > max_pairs
    ]
    is_frequent = count_bucket > max(rare_buckets, default=-1)
    frequent_pairs = (
        pairs.filter(is_frequent)
        .select("pair", "count", "is_best")
        .toArrow()
        .sort_by("pair")
    )
    pair_table = _PairTable(
        *(
            np.append(column.to_numpy(), sentinel)
            for column, sentinel in zip(frequent_pairs.columns, (-1, 0, False))
        )
    )
    return pair_table, pairs.filter(~is_frequent) if rare_buckets else None


def _with_alignment_summary(
    encoded: DataFrame, tokens_col: str, aligner: Aligner, pairs: DataFrame
) -> DataFrame:
    """Add the count, score and ``groups`` columns for the packed tokens in ``tokens_col``."""
    frequent_pairs, rare_pairs = _split_frequent_pairs(pairs)
    broadcast_pairs = encoded.sparkSession.sparkContext.broadcast(frequent_pairs)
    rare_scores_col = get_unused_column_name(encoded, "_rest")
    if rare_pairs is not None:
        digest = unhex(sha2(col(tokens_col)["a"], 256)).alias("digest")
        links = encoded.select(tokens_col, digest).mapInArrow(
            lambda batches: aligner.other_links(batches, broadcast_pairs.value),
            "digest binary, link bigint, pair bigint",
        )
        score_aggs = count_if("is_best").alias("n_best"), F.sum("count").alias(
            "count_sum"
        )
        rare_scores = materialize(
            links.distinct()
            .join(rare_pairs, "pair")
            .groupBy("digest")
            .agg(*score_aggs),
            "rare-pairs",
        )
        encoded = join_results(
            encoded, [digest], rare_scores, lambda result: {rare_scores_col: result}
        )

    @arrow_udf(_SUMMARY_SCHEMA)
    def summarise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return aligner.summaries(batches, broadcast_pairs.value)

    def build_columns(summary: Column) -> dict[str, Column]:
        total_scores = (
            {}
            if rare_pairs is None
            else {
                score: summary[score] + zeroifnull(col(rare_scores_col)[score])
                for score in _SCORE_COLUMNS
            }
        )
        return {
            field: summary[field]
            for field in (*_COUNT_COLUMNS, *_SCORE_COLUMNS, "groups")
        } | total_scores

    return with_derived_columns(encoded, summarise(tokens_col), build_columns).drop(
        rare_scores_col
    )
