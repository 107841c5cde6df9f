"""Extract terms (hashed words and stems) as text features, and select those that predict a label."""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    log,
    min_by,
    shiftright,
    struct,
    try_divide,
    xxhash64,
    zeroifnull,
)

from deedflow.llm.batches import map_text_blocks
from deedflow.llm.documents import DOC_KEY
from deedflow.llm.sieve import bloom_filter_join
from deedflow.llm.words import ALPHANUMERIC, WordSpans, find_run_starts
from deedflow.scaling.joins import lookup_join

# A term is a 64-bit hash whose lowest bit encodes its type. Stems are word prefixes of several byte lengths.
WORD, STEM = 0, 1
STEM_BYTES = (4, 5, 6)

_BLOCK_BYTES = 2 << 20
_TERM_FILTER_SIZE = 1 << 22
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def _extract_term_occurrences(
    texts: pa.Array, term_filter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms of each text's distinct words, ignoring case, and the row index of each term.

    A stem occurs once per distinct word that has it. ``term_filter`` keeps only words with a term whose bit is set.
    """
    words = WordSpans(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
        ),
        ALPHANUMERIC,
    )
    rows = np.repeat(np.arange(len(texts)), words.counts)
    word_hashes = words.hashes().view(np.int64)
    stems = [
        (word_idx, hashes.view(np.int64) | STEM)
        for word_idx, hashes in map(words.stem_hashes, STEM_BYTES)
    ]
    word_idx, terms = map(
        np.concatenate, zip((np.arange(len(rows)), word_hashes & ~STEM), *stems)
    )
    candidates = (
        np.arange(len(rows))
        if term_filter is None
        else np.unique(word_idx[term_filter[terms & (_TERM_FILTER_SIZE - 1)]])
    )
    dedup_keys = word_hashes[candidates] + rows[candidates]
    order = np.argsort(dedup_keys)
    is_selected = np.zeros(len(rows), bool)
    is_selected[candidates[order[find_run_starts(dedup_keys[order])]]] = True
    return terms[is_selected[word_idx]], rows[word_idx[is_selected[word_idx]]]


def terms_of(text: str) -> np.ndarray:
    """Return the terms of the distinct words in ``text``."""
    return _extract_term_occurrences(pa.array([text]))[0]


def find_terms(
    texts: DataFrame, vocabulary: DataFrame, patterns: Mapping[int, str]
) -> DataFrame:
    """Join each document's ``DOC_KEY`` to the ``vocabulary`` rows whose ``term`` it contains, with a ``hits`` count.

    ``patterns`` maps additional terms to RE2 patterns; a text contains such a term if it matches the pattern.
    ``vocabulary`` is a materialized table of any size: tasks hold only a fixed-size bitmap filter, whose false
    positive rate rises for very large tables.
    """
    bit_index = col("term").bitwiseAND(_TERM_FILTER_SIZE - 1)
    sparse_bitmap = (
        vocabulary.groupBy(shiftright(bit_index, 6))
        .agg(expr("bit_or(shiftleft(1L, int(term & 63)))"))
        .toArrow()
    )
    slots, bitmasks = (column.to_numpy() for column in sparse_bitmap)

    def count_hits(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bitmap = np.zeros(_TERM_FILTER_SIZE // 64, "<i8")
        bitmap[slots] = bitmasks
        occurrences = [
            _extract_term_occurrences(
                block["text"],
                np.unpackbits(bitmap.view(np.uint8), bitorder="little").view(bool),
            )
        ]
        for term, pattern in patterns.items():
            rows = np.flatnonzero(pc.match_substring_regex(block["text"], pattern))
            occurrences.append((np.full(len(rows), term), rows))
        (terms, rows), hits = np.unique(
            np.hstack(occurrences), axis=1, return_counts=True
        )
        yield pa.record_batch(
            {name: block[name].take(rows) for name in DOC_KEY}
            | {"term": terms, "hits": hits}
        )

    candidates = map_text_blocks(
        texts.select(*DOC_KEY, "text"),
        count_hits,
        "id bigint, version bigint, term bigint, hits bigint",
    )
    return lookup_join(candidates, vocabulary, ["term"], "inner", spread_by=DOC_KEY)


def find_predictive_terms(
    examples: DataFrame, min_precision: float, min_evidence: float
) -> DataFrame:
    """Return each ``term`` that predicts a ``label`` near 1 in ``examples``, with its ``evidence``.

    A term's occurrences must have a mean label of at least ``min_precision``, and the log-likelihood ratio of their
    labels under that mean versus the base rate must reach ``min_evidence`` nats. Means are weighted by ``weight``.
    """

    def aggregate_terms(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms, rows = _extract_term_occurrences(block["text"])
        labelled = pa.table(
            {"term": terms}
            | {name: block[name].take(rows) for name in ("weight", "yes")}
        )
        aggregations = [("weight", "count"), ("weight", "sum"), ("yes", "sum")]
        partial_sums = labelled.group_by("term", use_threads=False).aggregate(
            aggregations
        )
        yield from partial_sums.rename_columns(
            ["term", "n", "weight", "yes"]
        ).to_batches()

    def relative_entropy(observed: Column, expected: float) -> Column:
        return zeroifnull(observed * log(try_divide(observed, lit(expected))))

    weighted = examples.selectExpr("text", "double(weight)", "weight * label AS yes")
    precision = F.sum("yes") / F.sum("weight")
    [(base_rate,)] = weighted.select(zeroifnull(precision)).collect()
    evidence = F.sum("n") * (
        relative_entropy(precision, base_rate)
        + relative_entropy(1 - precision, 1 - base_rate)
    )
    return (
        map_text_blocks(
            weighted,
            aggregate_terms,
            "term bigint, n bigint, weight double, yes double",
            _BLOCK_BYTES,
        )
        .groupBy("term")
        .agg(precision.alias("precision"), F.round(evidence, 6).alias("evidence"))
        .filter(
            (col("precision") >= max(min_precision, base_rate))
            & (col("evidence") >= min_evidence)
        )
    )


def select_strongest_terms(texts: DataFrame, predictive_terms: DataFrame) -> DataFrame:
    """Return the ``predictive_terms`` that have the highest evidence of their type (word or stem) in at least one text.

    The rest only co-occur with stronger terms. ``predictive_terms`` can be any size and should be materialized.
    """

    def explode_terms(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms, rows = _extract_term_occurrences(block["text"])
        yield pa.record_batch(
            {"text_hash": block["text_hash"].take(rows), "term": terms}
        )

    hashed = texts.select("text", xxhash64("text").alias("text_hash"))
    occurrences = map_text_blocks(
        hashed, explode_terms, "text_hash bigint, term bigint"
    )
    top_terms = (
        bloom_filter_join(
            occurrences, predictive_terms, ["term"], spread_by=["text_hash"]
        )
        .groupBy("text_hash", col("term").bitwiseAND(STEM))
        .agg(min_by("term", struct(-col("evidence"), "term")).alias("term"))
    )
    return top_terms.select("term").distinct()
