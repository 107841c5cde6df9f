"""Detect periodic runs of words, common in generated and scraped text, and collapse each to a single repetition.

Runs are found with the suffix automaton in :mod:`deedflow.llm.suffix_automaton`. A run never spans documents, so no
shuffle is needed. The automaton processes one word at a time, so a prefilter skips words that cannot be part of a run:
every n-gram in a run recurs about as often as the run repeats, and n-gram counts can be vectorized over a block of texts.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce

from deedflow.llm.batches import set_default_arrow_batch_size
from deedflow.llm.documents import with_derived_columns
from deedflow.llm.suffix_automaton import Run, find_runs
from deedflow.llm.words import (
    RabinKarp,
    WordSpans,
    mix,
    find_run_starts,
    iter_text_blocks,
)

MIN_RUN_WORDS = 6
MIN_REPEATS = 4

_NGRAM_WORDS = 3
_RUNS_TYPE = pa.list_(pa.struct({name: pa.int64() for name in Run._fields}))
_RESULT_SCHEMA = """
    collapsed binary, n_words bigint, n_dropped bigint,
    runs array<struct<start: bigint, length: bigint, period: bigint>>
"""


def collapse_periodic_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, min_turns: int = MIN_REPEATS
) -> DataFrame:
    """Collapse each periodic run in ``text`` by removing every word after its first period.

    A run is a maximal periodic span of at least ``min_words`` words that repeats its smallest period at least
    ``min_turns`` times. Words are split on ASCII whitespace, compared without normalization and indexed from 0. Adds
    the columns ``n_words``, ``n_dropped`` and ``runs``. Each run has a ``start``, ``length`` and ``period``, and runs
    are sorted by start, then period. Runs may overlap or be nested.

    Null and empty texts have no words and are returned unchanged. Rows are processed independently, so ids, duplicate
    rows and other columns have no effect, and empty input gives empty output. There is no limit on text or period
    length; a task needs about 400 bytes of memory per word of the longest repetitive span.
    """
    if min_turns < 2:
        raise ValueError("A run has at least two turns.")

    @arrow_udf(_RESULT_SCHEMA)
    def collapse(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _collapse_block(texts[block], min_words, min_turns)
                for block in iter_text_blocks(texts)
            ]
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        stats = {name: result[name] for name in ("n_words", "n_dropped", "runs")}
        return {"text": coalesce(result["collapsed"].cast("string"), "text"), **stats}

    set_default_arrow_batch_size(docs.sparkSession)
    return with_derived_columns(docs, collapse("text"), build_output_columns)


def _collapse_block(texts: pa.Array, min_words: int, min_turns: int) -> pa.Array:
    """Return a result struct for each text in a block; ``collapsed`` is null for texts with no runs."""
    words = WordSpans(texts)
    n_dropped = np.zeros(len(texts), np.int64)
    runs = [[] for _ in range(len(texts))]
    collapsed = [None] * len(texts)
    for text_idx, spans in groupby(
        _find_candidate_spans(words, min_words, min_turns), itemgetter(0)
    ):
        for _, start, stop in spans:
            word_slices = map(
                slice,
                words.starts[start:stop].tolist(),
                words.ends[start:stop].tolist(),
            )
            runs[text_idx] += [
                run._replace(start=run.start + start - int(words.first[text_idx]))
                for run in find_runs(
                    words.data[word_slice] for word_slice in word_slices
                )
                if run.length >= max(min_words, min_turns * run.period)
            ]
        if runs[text_idx]:
            collapsed[text_idx], n_dropped[text_idx] = _remove_repeats(
                words, text_idx, runs[text_idx]
            )
    stats = {
        "n_words": words.counts,
        "n_dropped": n_dropped,
        "runs": pa.array(runs, _RUNS_TYPE),
    }
    return pa.record_batch(
        {"collapsed": pa.array(collapsed, pa.binary()), **stats}
    ).to_struct_array()


def _find_candidate_spans(
    words: WordSpans, min_words: int, min_turns: int
) -> Iterator[tuple[int, int, int]]:
    """Return ``(text index, start word, stop word)`` spans such that each run is fully contained in exactly one.

    In a run of ``t`` repetitions, every trigram occurs at least ``t - 1`` times, unless the run is just ``t``
    identical words; every unigram occurs ``t`` times. Hash collisions can only lengthen a span.
    """
    ngram_size, min_count = (
        (_NGRAM_WORDS, min_turns - 1) if min_words > min_turns > 2 else (1, min_turns)
    )
    text_indices, starts, stops = words.windows(ngram_size)
    ngram_hashes = RabinKarp(words.hashes()).of(starts, stops) ^ mix(text_indices).view(
        np.int64
    )
    order = np.argsort(ngram_hashes)
    counts = np.diff(find_run_starts(ngram_hashes[order]), append=len(order))
    frequent_indices = np.sort(order[np.repeat(counts >= min_count, counts)])
    text_indices = text_indices[frequent_indices]
    starts = starts[frequent_indices]
    span_offsets = find_run_starts(text_indices, starts - np.arange(len(starts)))
    lengths = np.diff(span_offsets, append=len(starts)) + ngram_size - 1
    span_offsets = span_offsets[lengths >= min_words]
    lengths = lengths[lengths >= min_words]
    return zip(
        text_indices[span_offsets].tolist(),
        starts[span_offsets].tolist(),
        (starts[span_offsets] + lengths).tolist(),
    )


def _remove_repeats(
    words: WordSpans, text_idx: int, runs: list[Run]
) -> tuple[bytes, int]:
    """Remove each run's repeats and their leading whitespace; return the text and the number of words removed."""
    drop_mask = np.zeros(words.counts[text_idx] + 1, bool)
    for start, length, period in runs:
        drop_mask[start + period : start + length] = True
    cut_offsets = words.ends[words.first[text_idx] + np.flatnonzero(np.diff(drop_mask))]
    kept_ranges = np.r_[
        words.text_starts[text_idx], cut_offsets, words.text_starts[text_idx + 1] - 1
    ].reshape(-1, 2)
    return b"".join(
        words.data[start:stop] for start, stop in kept_ranges.tolist()
    ), int(drop_mask.sum())
