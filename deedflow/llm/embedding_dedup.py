"""Near-duplicate detection for embeddings, using an exact cosine similarity search with early pruning.

Unit vectors are projected onto their principal axes, so the leading coordinates account for most of their norm. They
are partitioned into slabs along the first axis and tiles along the second, and two tiles are compared only if their
bounding boxes are close enough. Each task accumulates dot products a few dimensions at a time. The contribution of the
remaining dimensions is bounded by the product of their norms, so a vector is pruned as soon as none of its pairs can
reach the threshold.

Each tile is written once to a scratch file. Only tile paths are distributed to tasks, which read the files in sequence,
so vectors are not reshuffled however many tile pairs they belong to. A task emits one count and one edge per vector
instead of every matching pair, and identical vectors are deduplicated before comparison.
"""

import math
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    count,
    expr,
    lit,
    mode,
    monotonically_increasing_id,
    size,
    zeroifnull,
)

from deedflow.llm.documents import (
    DOC_KEY,
    build_component_columns,
    build_doc_key,
    join_results,
    with_representatives,
)
from deedflow.scaling.components import find_min_connected_nodes
from deedflow.scaling.joins import lookup_join, with_group_aggregates
from deedflow.scaling.totals import running_totals
from deedflow.sources.raw_files import open_file, write_new_file
from deedflow.sources.storage import (
    materialize_with_metrics,
    qualify_path,
    new_scratch_path,
    materialize_with_cleanup,
    materialize,
)

MIN_COSINE = 0.95
TILE_ROWS = 8192

_PRUNING_STEPS = 4
_BLOCK_ROWS = 512
_MEETINGS_PER_TASK, _MAX_TASKS = 64, 100_000
# Margin for the pruning bounds, which are computed in single precision. The final comparison uses double precision.
_TOLERANCE = 1e-3
_VALID_EMBEDDING_CONDITION = "forall(embedding, part -> abs(part) < double('inf')) AND exists(embedding, part -> part <> 0)"


def find_similar_vectors(
    vectors: DataFrame, min_cosine: float = MIN_COSINE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Link all vectors whose double-precision cosine similarity is at least ``min_cosine``, with no false negatives.

    Adds ``n_links`` (the number of directly linked vectors), ``component_id`` (the minimum ``vec_id`` in the connected
    component) and ``kept`` (whether the row is that representative). Each task holds two tiles of ``tile_rows`` vectors
    in memory, which it reads with ``pyarrow.fs``.

    An ``embedding`` that is null, empty or all zeros, or has a null or non-finite element, is never linked, and neither
    are vectors of different dimensions. Equal vectors are always linked; duplicate rows count as one vector. Null and
    duplicate ids, extra columns and empty inputs follow the package-wide conventions.
    """
    key_exprs = build_doc_key("vec_id", "embedding")

    def compute_results() -> DataFrame:
        valid_df = (
            vectors.select(*key_exprs, "embedding")
            .filter(_VALID_EMBEDDING_CONDITION)
            .distinct()
        )
        numbered_df = materialize(
            valid_df.withColumn("number", monotonically_increasing_id()), "vectors"
        )
        dedup_aggs = {"node": F.min("number"), "copies": count("*")}
        members_df = materialize(
            with_group_aggregates(
                numbered_df, ["embedding"], dedup_aggs, spread_by=["number"]
            ),
            "members",
        )
        nodes_df = members_df.filter("number = node").select(
            "node", "copies", "embedding"
        )
        matches_df = materialize(
            _compare_all_tiles(nodes_df, min_cosine, tile_rows), "met"
        )
        link_counts_df = materialize(
            matches_df.groupBy("node").agg(F.sum("links").alias("links")), "link-counts"
        )
        joined_df = lookup_join(
            members_df.select(*DOC_KEY, "node", "copies"),
            link_counts_df,
            ["node"],
            "left",
            spread_by=DOC_KEY,
        )
        return with_representatives(
            joined_df, matches_df.filter("node <> other").select("node", "other")
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_links = zeroifnull(result["links"]) + zeroifnull(result["copies"] - 1)
        return {"n_links": n_links, **build_component_columns(result, "vec_id")}

    results_df = materialize_with_cleanup(
        vectors.sparkSession, "similar-vectors", compute_results
    )
    return join_results(
        vectors, key_exprs, results_df, build_output_columns, sparse=False
    )


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors, scaling each by a power of two, which is exact and prevents overflow when squared."""
    matrix = embeddings.flatten().to_numpy().astype(float).reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(abs(matrix).max(axis=1, keepdims=True))[1])


def _project_onto_axes(matrix: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """L2-normalize the rows and project them onto the principal axes. Skip the projection if the dimensions differ."""
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return unit_vectors @ axes if unit_vectors.shape[1] == len(axes) else unit_vectors


def _compute_principal_axes(nodes_df: DataFrame) -> np.ndarray:
    """Return the eigenvectors of the unit vectors' second-moment matrix, in descending order of eigenvalue.

    Only vectors of the most common dimension are included.
    """
    [(dim,)] = nodes_df.select(zeroifnull(mode(size("embedding")))).collect()

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = _project_onto_axes(
                _to_scaled_matrix(batch["embedding"]), np.empty(0)
            )
            total += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "moment": total[total != 0]}
        )

    embeddings_df = nodes_df.select("embedding").filter(size("embedding") == dim)
    sums = (
        embeddings_df.mapInArrow(sum_moments, "cell bigint, moment double")
        .groupBy("cell")
        .sum("moment")
        .toArrow()
    )
    moment_matrix = np.zeros((dim, dim))
    moment_matrix.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return np.linalg.eigh(moment_matrix).eigenvectors[:, ::-1].copy()


def _assign_tiles(
    nodes_df: DataFrame, axes: Broadcast, max_distance: float, tile_rows: int
) -> DataFrame:
    """Add each vector's dimension (``length``), first two projected coordinates (``x``, ``y``), ``slab`` and ``tile``."""

    def project_to_2d(embeddings: pa.Array) -> pa.Array:
        dims = embeddings.value_lengths().to_numpy()
        points = np.zeros((len(embeddings), 2))
        for dim in np.unique(dims):
            rows = np.flatnonzero(dims == dim)
            points[rows, :dim] = _project_onto_axes(
                _to_scaled_matrix(embeddings.take(rows)), axes.value
            )[:, :2]
        return pa.StructArray.from_arrays(list(points.T), ["x", "y"])

    projected_df = nodes_df.withColumn(
        "point", arrow_udf(project_to_2d, "x double, y double")("embedding")
    ).selectExpr(
        *nodes_df.columns,
        "size(embedding) AS length",
        "point.*",
        f"floor(point.x / {max_distance!r}D) AS slab",
    )
    ranked_df = running_totals(
        projected_df, ["length", "slab"], ["y", "node"], {"rank": lit(1)}
    )
    return ranked_df.withColumn(
        "tile", expr(f"xxhash64(length, slab, (rank - 1) DIV {tile_rows})")
    )


def _write_tiles(tiled_df: DataFrame) -> DataFrame:
    """Write each tile to a file and return its ``length``, ``slab``, ``location`` and bounding ``box``."""
    tiles_dir = qualify_path(
        tiled_df.sparkSession, new_scratch_path(tiled_df.sparkSession, "tiles")
    )

    def write_tile(tile: pa.Table) -> pa.Table:
        vectors = tile.select(["node", "copies", "embedding"]).combine_chunks()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, vectors.schema) as writer:
            writer.write(vectors)
        bbox = [agg(tile[axis]).as_py() for agg in (pc.min, pc.max) for axis in "xy"]
        slab_key = {name: tile[name][0].as_py() for name in ("length", "slab")}
        return pa.Table.from_pylist(
            [
                slab_key
                | {
                    "location": write_new_file(tiles_dir, [sink.getvalue()]),
                    "box": bbox,
                }
            ]
        )

    schema = "length bigint, slab bigint, location string, box array<double>"
    return materialize(
        tiled_df.groupBy("tile").applyInArrow(write_tile, schema), "boxes"
    )


def _find_candidate_tile_pairs(tiles_df: DataFrame, max_distance: float) -> DataFrame:
    """Return the paths ``(one, two)`` of tiles in the same or adjacent slabs whose boxes are within ``max_distance``."""
    left_df = tiles_df.toDF("length", "own_slab", "one", "box")
    left_df = left_df.withColumn("slab", expr("explode(array(own_slab, own_slab + 1))"))
    right_df = tiles_df.toDF("length", "slab", "two", "other")
    gaps = (
        f"greatest(box[{axis}] - other[{axis + 2}], other[{axis}] - box[{axis + 2}], 0)"
        for axis in (0, 1)
    )
    return (
        lookup_join(left_df, right_df, ["length", "slab"], "inner", spread_by=["one"])
        .filter(
            f"(own_slab < slab OR one <= two) AND hypot({', '.join(gaps)}) <= {max_distance!r}D"
        )
        .select("one", "two")
    )


def _read_tile(location: str) -> pa.Table:
    with open_file({"location": location}) as file:
        return pa.ipc.open_stream(file).read_all()


def _compare_all_tiles(
    nodes_df: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Return one row per tile pair and linked ``node``, with its ``links`` count and local component root ``other``."""
    sc = nodes_df.sparkSession.sparkContext
    axes = sc.broadcast(_compute_principal_axes(nodes_df))
    max_distance = math.sqrt(2 * (1 - min_cosine) + _TOLERANCE)
    tiles_df = _write_tiles(_assign_tiles(nodes_df, axes, max_distance, tile_rows))
    pairs_df, metrics = materialize_with_metrics(
        _find_candidate_tile_pairs(tiles_df, max_distance), "meetings", count=count("*")
    )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        read_cached = lru_cache(2)(_read_tile)
        for batch in batches:
            for left_path, right_path in zip(*batch.to_pydict().values()):
                yield _compare_tiles(
                    read_cached(left_path),
                    read_cached(right_path),
                    axes.value,
                    min_cosine,
                )

    num_partitions = min(
        max(metrics["count"] // _MEETINGS_PER_TASK, sc.defaultParallelism), _MAX_TASKS
    )
    partitioned_df = pairs_df.repartitionByRange(
        num_partitions, "one", "two"
    ).sortWithinPartitions("one")
    return partitioned_df.mapInArrow(
        compare_partition, "node bigint, other bigint, links bigint"
    )


def _compare_tiles(
    left_tile: pa.Table, right_tile: pa.Table, axes: np.ndarray, min_cosine: float
) -> pa.RecordBatch:
    combined = (
        left_tile
        if left_tile is right_tile
        else pa.concat_tables([left_tile, right_tile])
    )
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    link_counts = np.zeros(len(combined), np.int64)
    roots = np.arange(len(combined))
    tile_indices = roots[: len(left_tile)], roots[-len(right_tile) :]
    for left, right in _find_similar_pairs(
        _to_scaled_matrix(combined["embedding"].combine_chunks()),
        axes,
        *tile_indices,
        min_cosine,
    ):
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = find_min_connected_nodes(len(combined), roots[left], roots[right])[
            roots
        ]
    linked = np.flatnonzero(link_counts)
    return pa.record_batch(
        {
            "node": nodes[linked],
            "other": nodes[roots[linked]],
            "links": link_counts[linked],
        }
    )


def _find_similar_pairs(
    matrix: np.ndarray,
    axes: np.ndarray,
    left_idx: np.ndarray,
    right_idx: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each similar pair between rows ``left_idx`` and ``right_idx`` once, in blocks that fit the CPU cache."""
    projected = _project_onto_axes(matrix, axes).astype(np.float32)
    norms = np.linalg.norm(matrix, axis=1)
    offsets = np.unique(np.linspace(0, matrix.shape[1], _PRUNING_STEPS + 1).astype(int))
    steps = [
        (projected[:, start:stop].copy(), np.linalg.norm(projected[:, stop:], axis=1))
        for start, stop in pairwise(offsets)
    ]
    same_tile = left_idx[0] == right_idx[0]
    for rows, columns in product(
        *(
            np.split(idx, range(_BLOCK_ROWS, len(idx), _BLOCK_ROWS))
            for idx in (left_idx, right_idx)
        )
    ):
        if same_tile and rows[0] > columns[0]:
            continue
        rows, columns = _prune_candidates(steps, rows, columns, min_cosine - _TOLERANCE)
        if len(rows):
            is_similar = (
                matrix[rows] @ matrix[columns].T / np.outer(norms[rows], norms[columns])
                >= min_cosine
            )
            left, right = np.nonzero(
                is_similar & (rows[:, None] < columns) if same_tile else is_similar
            )
            yield rows[left], columns[right]


def _prune_candidates(
    steps: list[tuple[np.ndarray, np.ndarray]],
    rows: np.ndarray,
    columns: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's rows and columns that still have a candidate after all ``(coordinates, tail_norms)`` steps."""
    partial_dots = np.zeros((len(rows), len(columns)), np.float32)
    if rows[0] == columns[0]:
        np.fill_diagonal(partial_dots, -np.inf)
    for coordinates, tail_norms in steps:
        partial_dots += coordinates[rows] @ coordinates[columns].T
        is_candidate = (
            partial_dots + np.outer(tail_norms[rows], tail_norms[columns]) >= threshold
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        rows = rows[row_mask]
        columns = columns[column_mask]
        partial_dots = partial_dots[row_mask][:, column_mask]
        if not len(rows):
            break
    return rows, columns
