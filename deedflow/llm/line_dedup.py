"""Remove templated boilerplate lines shared by many documents, such as bylines, notices and page counters.

Lines are parsed like log messages, with the fixed-depth tree of He et al., "Drain" (2017): tokens with digits are
masked, and each line is routed to a leaf by its token count and leading tokens. A token may also follow the wildcard
branch, so a line can reach several leaves; it is assigned to the one reachable by the most lines. Drain then merges a
leaf's lines sequentially, which is order-dependent and cannot be distributed. This implementation instead counts the
support of each field value per leaf, and treats a field as variable if the line's other fields have far higher support.
"""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    get,
    greatest,
    lit,
    max_by,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from deedflow.functions.general import bind_once
from deedflow.llm.batches import map_text_blocks
from deedflow.llm.documents import DOC_KEY, build_doc_key, join_results
from deedflow.llm.sieve import bloom_filter_join
from deedflow.llm.words import (
    RabinKarp,
    WordSpans,
    to_list_array,
    mix,
    counts_to_offsets,
)
from deedflow.scaling.joins import lookup_join
from deedflow.sources.storage import materialize_with_cleanup, materialize

MIN_DOCUMENTS = 10
LEADING_TOKENS = 2
TREE_DEPTH = 5
MIN_SIMILARITY = 0.6

_LINE_SCHEMA = "id bigint, version bigint, line_no int, shape bigint, width int, lead array<int>, fields array<int>"


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    keep_first: bool = True,
    leading_tokens: int = LEADING_TOKENS,
    depth: int = TREE_DEPTH,
    min_similarity: float = MIN_SIMILARITY,
    count_copies_once: bool = False,
    dropped_column: str = "dropped_lines",
) -> DataFrame:
    """Remove lines from ``text`` whose template occurs in at least ``min_documents`` documents.

    ``dropped_column`` lists the removed line numbers. With ``keep_first``, each template's lines are retained in the
    document with the smallest id, so one copy of a heavily duplicated text remains. Lines are split on ``\\n`` and
    numbered from 0; tokens are split on ASCII whitespace. At least ``min_similarity`` of a line's tokens must be
    constant in its template, regardless of line length. These must include either the first ``leading_tokens`` tokens
    or ``leading_tokens + 1`` of the first ``depth``. Lines that contain only numbers are compared without masking.

    With ``count_copies_once``, a document is not counted if it and an earlier one mostly consist of the same lines.
    Near-duplicates then retain their shared text, so a downstream step can still detect them.

    Blank lines are never removed, so null and empty texts are unchanged. Identical rows count as one document, and
    repeats within a document count once. Ties between equally sized leaves go to the one whose constant tokens come
    first. Null and duplicate ids, other columns and empty tables follow the package conventions.
    """

    def parse_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield _parse_lines(batch, depth)

    def find_lines_to_drop() -> DataFrame:
        lines = materialize(
            map_text_blocks(
                docs.select(*build_doc_key(), "text"), parse_batch, _LINE_SCHEMA
            ),
            "lines",
        )
        leaves = materialize(
            _assign_leaves(
                lines, enumerate_tree_paths(leading_tokens, depth), min_documents
            ),
            "leaves",
        )
        leaf_lines = bloom_filter_join(
            lines.select("id", "shape", "fields"), leaves, ["shape"], spread_by=["id"]
        )
        templates = materialize(
            _mine_templates(leaf_lines, min_documents, min_similarity), "templates"
        )
        matches = lookup_join(
            lines.drop("lead", "fields"),
            templates,
            ["shape"],
            "inner",
            spread_by=DOC_KEY,
        )
        matches = _filter_frequent_templates(
            materialize(matches, "uses"), min_documents
        )
        if count_copies_once:
            matches = _filter_frequent_templates(
                matches.drop("first"),
                min_documents,
                _find_duplicate_docs(matches, lines),
            )
        if keep_first:
            matches = matches.filter(struct(*DOC_KEY) != col("first"))
        return matches.groupBy(*DOC_KEY).agg(
            sort_array(collect_set("line_no")).alias("lines")
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        def remove_dropped_lines(lines: Column) -> Column:
            retained_line_nos = array_except(
                sequence(lit(0), size(lines) - 1), result["lines"]
            )
            return array_join(
                transform(retained_line_nos, lambda line_no: get(lines, line_no)), "\n"
            )

        return {
            "text": when(result.isNull(), col("text")).otherwise(
                bind_once(split("text", "\n"), remove_dropped_lines)
            ),
            dropped_column: coalesce(result["lines"], array()),
        }

    return join_results(
        docs,
        build_doc_key(),
        materialize_with_cleanup(
            docs.sparkSession, "template-lines", find_lines_to_drop
        ),
        build_output_columns,
    )


def enumerate_tree_paths(leading_tokens: int, depth: int) -> list[tuple[int, ...]]:
    """Return the token positions matched by each path through the parse tree. All other positions are wildcards.

    Paths with wildcards match one extra token, because with so many paths, ordinary prose would fill a leaf by chance.
    """
    prefix_path = tuple(range(leading_tokens))
    wildcard_paths = combinations(range(depth), leading_tokens + 1)
    return [prefix_path, *(path for path in wildcard_paths if path[:-1] != prefix_path)]


def _parse_lines(batch: pa.RecordBatch, depth: int) -> pa.RecordBatch:
    """Return one row per non-blank line, with the masked line's hash as ``shape`` and its token hashes as ``fields``."""
    words = WordSpans(batch["text"])
    data = np.frombuffer(words.data, np.uint8)
    newlines = np.flatnonzero(data == ord("\n"))
    line_offsets = np.searchsorted(words.starts, np.append(0, newlines))
    line_idx = np.flatnonzero(np.diff(line_offsets))
    starts = line_offsets[line_idx]
    stops = line_offsets[line_idx + 1]
    doc_idx = np.searchsorted(words.text_starts, newlines[line_idx], "right") - 1

    token_hashes = words.hashes()
    is_digit_free = np.ones(len(words.starts), bool)
    is_digit_free[
        np.searchsorted(
            words.ends, np.flatnonzero((data >= ord("0")) & (data <= ord("9"))), "right"
        )
    ] = False
    digit_free_offsets = counts_to_offsets(is_digit_free)
    token_hashes[
        ~is_digit_free
        & np.repeat(
            digit_free_offsets[stops] > digit_free_offsets[starts], stops - starts
        )
    ] = 1
    fields = to_list_array(token_hashes.astype(np.int32), stops - starts)
    return pa.record_batch(
        {name: batch[name].take(doc_idx) for name in DOC_KEY}
        | {
            "line_no": (
                line_idx - np.searchsorted(newlines, words.text_starts)[doc_idx]
            ).astype(np.int32),
            "shape": RabinKarp(token_hashes).of(starts, stops)
            ^ mix(stops - starts).view(np.int64),
            "width": (stops - starts).astype(np.int32),
            "lead": pc.list_slice(fields, 0, depth),
            "fields": fields,
        }
    )


def _assign_leaves(
    lines: DataFrame, paths: list[tuple[int, ...]], min_lines: int
) -> DataFrame:
    """Assign each ``shape`` to its largest reachable ``leaf``, ignoring leaves with fewer than ``min_lines`` lines."""
    leaf_hashes = (
        xxhash64(lit(i), "width", *(get("lead", pos) for pos in path))
        for i, path in enumerate(paths)
    )
    candidates = lines.select(
        "id", "shape", posexplode(array(*leaf_hashes)).alias("way", "leaf")
    )
    frequent_leaves = materialize(
        candidates.groupBy("leaf").count().filter(col("count") >= min_lines),
        "full-leaves",
    )
    largest_leaf = max_by("leaf", col("count") * len(paths) - col("way"))
    return (
        bloom_filter_join(candidates, frequent_leaves, ["leaf"], spread_by=["id"])
        .groupBy("shape")
        .agg(largest_leaf.alias("leaf"))
    )


def _mine_templates(
    lines: DataFrame, min_documents: int, min_similarity: float
) -> DataFrame:
    """Map each ``shape`` that may be frequent to a ``template``, the hash of its leaf and constant fields.

    The highest-support fields that cover ``min_similarity`` of the line are constant, as is any other field with more
    than half of their minimum support. That minimum bounds the template's line count, so it must be at least
    ``min_documents``. Values with support of at most half of ``min_documents`` therefore cannot be constant in a
    frequent template, and are filtered out before the join.
    """
    shapes = materialize(lines.groupBy("leaf", "shape", "fields").count(), "shapes")
    fields = shapes.withColumn("width", size("fields")).select(
        "leaf", "shape", "count", "width", posexplode("fields").alias("place", "value")
    )
    field_key = ["leaf", "place", "value"]
    support_counts = fields.groupBy(*field_key).agg(F.sum("count").alias("support"))
    support_counts = materialize(
        support_counts.filter(col("support") * 2 > min_documents), "supports"
    )
    frequent_fields = lookup_join(
        fields, support_counts, field_key, "inner", spread_by=["shape"]
    )
    fields_by_support = sort_array(
        collect_list(struct("support", "place", "value")), asc=False
    )
    min_constant_fields = ceil(F.round(col("width") * min_similarity, 9))
    min_support = get("fields", greatest(min_constant_fields, lit(1)).cast("int") - 1)[
        "support"
    ]
    constant_fields = F.filter(
        "fields", lambda field: field["support"] * 2 > col("floor")
    )
    return (
        frequent_fields.groupBy("leaf", "shape", "width")
        .agg(fields_by_support.alias("fields"))
        .withColumn("floor", min_support)
        .filter(col("floor") >= min_documents)
        .select("shape", xxhash64("leaf", constant_fields).alias("template"))
    )


def _filter_frequent_templates(
    matches: DataFrame, min_documents: int, duplicates: DataFrame | None = None
) -> DataFrame:
    """Keep matches of templates in enough documents, not counting ``duplicates``, and add the ``first`` document."""
    eligible = (
        matches
        if duplicates is None
        else lookup_join(
            matches, duplicates, DOC_KEY, "left_anti", spread_by=["line_no"]
        )
    )
    docs_by_template = (
        eligible.select("template", *DOC_KEY).distinct().groupBy("template")
    )
    doc_counts = docs_by_template.agg(
        count("*").alias("documents"), F.min(struct(*DOC_KEY)).alias("first")
    )
    frequent_templates = materialize(
        doc_counts.filter(col("documents") >= min_documents).drop("documents"),
        "recurring",
    )
    return lookup_join(
        matches, frequent_templates, ["template"], "inner", spread_by=DOC_KEY
    )


def _find_duplicate_docs(matches: DataFrame, lines: DataFrame) -> DataFrame:
    """Return documents whose lines shared with one ``first`` document account for over half the tokens of both."""

    def count_tokens(df: DataFrame, *keys: str) -> DataFrame:
        return (
            df.select(*keys, "line_no", "width")
            .distinct()
            .groupBy(*keys)
            .agg(F.sum("width").alias("tokens"))
        )

    doc_sizes = materialize(
        count_tokens(lines, *DOC_KEY).select(
            struct(*DOC_KEY).alias("document"), "tokens"
        ),
        "sizes",
    )
    overlaps = (
        count_tokens(matches, *DOC_KEY, "first")
        .withColumn("own", struct(*DOC_KEY))
        .filter("own <> first")
    )
    for join_key in ("own", "first"):
        with_size = lookup_join(
            overlaps,
            doc_sizes.toDF(join_key, "size"),
            [join_key],
            "inner",
            spread_by=DOC_KEY,
        )
        overlaps = with_size.filter("2 * tokens > size").drop("size")
    return materialize(overlaps.select(*DOC_KEY), "copies")
