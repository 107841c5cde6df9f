"""Boilerplate removal for web pages, using a minimum cut over each page's text blocks.

A classifier scores each block's log-odds of being content from its location, the markers on its enclosing elements and
its shape features. The weights start from priors and are fitted on all blocks in the corpus. The log-odds become the
source and sink capacities. Consecutive blocks and siblings are connected by edges that penalize assigning them
different labels. Only invisible content is removed before the cut.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    explode,
    get,
    lit,
    log2,
    make_valid_utf8,
    octet_length,
    right,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from deedflow.functions.general import clamp, bind_once, lookup_number
from deedflow.llm import html_marks
from deedflow.llm.batches import set_default_arrow_batch_size
from deedflow.llm.boosting import sigmoid
from deedflow.llm.documents import get_unused_column_name
from deedflow.llm.html_blocks import (
    AWAY,
    BLOCK_SCHEMA,
    CONTENT,
    NEAR,
    OUTSIDE,
    page_blocks,
)
from deedflow.llm.min_cut import find_source_partition
from deedflow.llm.words import to_list_array, counts_to_offsets, iter_text_blocks
from deedflow.sources.storage import materialize

SMOOTHNESS = 2.0

# Log-odds of content for each block location.
_LOCATION_LOG_ODDS = {OUTSIDE: -4.0, AWAY: -2.5, NEAR: 2.0, CONTENT: 5.0}
# Prior log-odds of content for each bin of each shape feature, weighted as _PRIOR_PSEUDOCOUNT observed blocks.
_PRIOR_SHAPE_LOG_ODDS = {
    "length": (-1.0, -0.7, -0.3, 0.3, 1.0, 1.5),
    "links": (0.5, 0.0, -1.5, -3.0),
    "family": (-2.0, -1.0, 0.5, 1.5, 2.0),
    "kind": (-0.5, 0.5, 0.5, 1.5),
}
_PRIOR_PSEUDOCOUNT = 200
# The features are strongly correlated, so each is clipped to the range of its prior, and their sum to this magnitude.
_MAX_SHAPE_LOG_ODDS = 3.0
# Markers are fitted on pseudo-labels they helped produce, so fitting may only weaken them, and by at most this much.
_MAX_MARKER_SHIFT = 2.0
_UNITS_PER_NAT = 100


class BlockWeights(NamedTuple):
    """Log-odds of content for each marker and for each bin of each shape feature."""

    marks: np.ndarray
    shapes: dict[str, np.ndarray]


_PRIOR_WEIGHTS = BlockWeights(
    np.array(list(html_marks.PRIOR_LOG_ODDS.values())),
    {name: np.array(odds) for name, odds in _PRIOR_SHAPE_LOG_ODDS.items()},
)


def extract_main_text(pages: DataFrame, smoothness: float = SMOOTHNESS) -> DataFrame:
    """Replace the ``html`` column with ``text``, containing the article's blocks in document order, one per line.

    Menus, headers, footers, sidebars, notices, ads, forms, comments, scripts, styles and hidden elements are removed.
    Character references are decoded, and whitespace within a block is collapsed to single spaces. ``smoothness`` is the
    penalty, in log-odds, for assigning different labels to adjacent siblings.

    Null or empty pages and pages without an article produce an empty string. Malformed markup is parsed on a
    best-effort basis. All rows, including duplicates, and all other columns are preserved, except that an existing
    ``text`` column is overwritten. Pages are never truncated, and an empty input produces an empty result.
    """
    set_default_arrow_batch_size(pages.sparkSession)
    temp_name = get_unused_column_name(pages, "_blocks")
    blocks = col(temp_name)
    parsed_df = materialize(
        pages.withColumn(temp_name, _parse_html_blocks(col("html"))).drop("html"),
        "blocks",
    )
    weights = fit_block_weights(parsed_df.select(explode(blocks).alias("block")))
    is_content = _label_by_min_cut(
        transform(blocks, lambda block: _build_graph_node(block, weights)), smoothness
    )
    content_texts = zip_with(
        blocks["text"], is_content, lambda text, keep: when(keep, text)
    )
    return parsed_df.withColumn("text", array_join(content_texts, "\n")).drop(temp_name)


def fit_block_weights(blocks_df: DataFrame) -> BlockWeights:
    """Fit the weights on the ``block`` column, using a single aggregation that counts each feature combination.

    Shape weights are fitted by naive Bayes on blocks with unambiguous markup, and so generalize to pages without markup
    hints. Each marker weight moves towards the log-odds of content among its blocks, as labelled by the prior model.
    """
    block = col("block")
    markup_label = (
        when(block["firm"], 0)
        .when((block["place"] == CONTENT) & (block["mark"] == 0), 1)
        .otherwise(2)
    )
    prior_label = (_compute_log_odds(block, _PRIOR_WEIGHTS) > 0).cast("int")
    columns = [
        markup_label,
        prior_label,
        block["mark"],
        *_bin_shape_features(block).values(),
    ]
    features_df = blocks_df.select(
        *(column.alias(f"feature_{i}") for i, column in enumerate(columns))
    )
    markup_label, prior_label, markers, *shape_bins, counts = (
        array.to_numpy()
        for array in features_df.groupBy(*features_df).count().toArrow()
    )

    def count_by_label(
        labels: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(labels * num_bins + values, counts, 3 * num_bins).reshape(
            3, num_bins
        )[:2]

    shape_weights = {}
    for (name, prior), bins in zip(_PRIOR_WEIGHTS.shapes.items(), shape_bins):
        observed = count_by_label(markup_label, bins, len(prior))
        boilerplate_likelihood, content_likelihood = (observed + 1) / (
            observed + 1
        ).sum(axis=1, keepdims=True)
        learned = np.log(content_likelihood / boilerplate_likelihood).clip(
            min(prior), max(prior)
        )
        support = np.minimum(observed.sum(axis=0), observed.sum(axis=1).min())
        shape_weights[name] = prior + (learned - prior) * support / (
            support + _PRIOR_PSEUDOCOUNT
        )
    prior = _PRIOR_WEIGHTS.marks
    boilerplate, content = count_by_label(
        prior_label, markers, len(prior)
    ) + _PRIOR_PSEUDOCOUNT * sigmoid(np.stack([-prior, prior]))
    return BlockWeights(
        np.log(content / boilerplate).clip(
            prior, np.minimum(prior + _MAX_MARKER_SHIFT, 0)
        ),
        shape_weights,
    )


def _parse_html_blocks(html: Column) -> Column:
    return_type = DataType.fromDDL(f"array<{BLOCK_SCHEMA}>")
    arrow_type = to_arrow_type(return_type)

    def parse_pages(pages: pa.Array) -> pa.Array:
        chunks = (
            map(page_blocks, pages[chunk_slice].to_pylist())
            for chunk_slice in iter_text_blocks(pages)
        )
        return pa.concat_arrays([pa.array(chunk, arrow_type) for chunk in chunks])

    return arrow_udf(parse_pages, return_type)(make_valid_utf8(coalesce(html, lit(""))))


def _bin_shape_features(block: Column) -> dict[str, Column]:
    """Return the block's bin index for each feature in ``_PRIOR_SHAPE_LOG_ODDS``."""
    ends_sentence = right(block["text"], lit(1)).isin(*".!?…。")
    features = {
        "length": log2(octet_length(block["text"])) - 3,
        "links": block["link_share"] * 4,
        "family": block["family_share"] * 5,
        "kind": when(block["heading"] > 0, block["heading"] + 1).otherwise(
            ends_sentence.cast("int")
        ),
    }
    return {
        name: clamp(features[name].cast("int"), 0, len(prior) - 1)
        for name, prior in _PRIOR_SHAPE_LOG_ODDS.items()
    }


def _compute_log_odds(block: Column, weights: BlockWeights) -> Column:
    """Return the block's log-odds of being content. Links inside the article get no location bonus."""
    shape_score = sum(
        get(lit(weights.shapes[name]), bin_index)
        for name, bin_index in _bin_shape_features(block).items()
    )
    link_discount = when(
        block["place"].isin(NEAR, CONTENT) & (block["heading"] == 0),
        1 - block["link_share"] ** 2,
    )
    clamped_shape_score = bind_once(
        shape_score,
        lambda total: clamp(total, -_MAX_SHAPE_LOG_ODDS, _MAX_SHAPE_LOG_ODDS),
    )
    location_score = lookup_number(
        block["place"], _LOCATION_LOG_ODDS
    ) * link_discount.otherwise(1)
    return location_score + get(lit(weights.marks), block["mark"]) + clamped_shape_score


def _build_graph_node(block: Column, weights: BlockWeights) -> Column:
    """Build a graph node from the block's log-odds, its markup role and the fields that define its edges."""
    role = when(block["firm"], -1).otherwise(block["place"])
    edge_fields = (block[name].alias(name) for name in ("distance", "sibling"))
    return struct(
        _compute_log_odds(block, weights).alias("odds"),
        role.alias("role"),
        *edge_fields,
    )


def _label_by_min_cut(nodes: Column, smoothness: float) -> Column:
    """Return a boolean array indicating which of a page's nodes fall on the content side of the minimum cut."""
    max_capacity = round(smoothness * _UNITS_PER_NAT)

    def iter_edges(
        roles: list[int], distances: list[int], siblings: list[int]
    ) -> Iterator[tuple[int, int, int]]:
        for node in range(1, len(roles)):
            capacities = {
                siblings[node]: max_capacity // 2,
                node - 1: max_capacity // max(distances[node] - 1, 1) ** 2,
            }
            for neighbor, capacity in capacities.items():
                if neighbor >= 0:
                    # Reduce the penalty where the markup role changes, since a label change is expected there.
                    yield neighbor, node, (
                        capacity if roles[neighbor] == roles[node] else capacity // 10
                    )

    def label_pages(pages: pa.Array) -> pa.Array:
        node_counts = pages.value_lengths().to_numpy()
        log_odds, *edge_fields = (
            field.to_numpy() for field in pages.flatten().flatten()
        )
        scores = np.round(log_odds * _UNITS_PER_NAT).astype(int)
        is_content = np.zeros(len(log_odds), bool)
        for start, stop in pairwise(counts_to_offsets(node_counts)):
            page_edges = iter_edges(
                *(field[start:stop].tolist() for field in edge_fields)
            )
            is_content[start:stop] = find_source_partition(
                scores[start:stop].tolist(), page_edges
            )
        return to_list_array(is_content, node_counts)

    return arrow_udf(label_pages, "array<boolean>")(nodes)
