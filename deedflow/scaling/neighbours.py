"""Exact 2D k-nearest-neighbour join between subjects (query points) and candidates with the same key.

The candidates of a non-hot key form one tile; those of a hot key are range-partitioned on ``x`` into tiles that fit
in a task. Each subject first searches an initial tile. The farthest neighbour found there sets the search radius,
and only the other tiles within that radius are then searched. Within a task, a k-d tree avoids comparing all pairs.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    when,
)
from pyspark.sql.types import StructType

from deedflow.scaling.hot_keys import SLICE_COLUMN, Slicing, find_hot_keys
from deedflow.scaling.joins import (
    SALT_COLUMN,
    replicate_for_salts,
    lookup_join,
    add_salt,
)
from deedflow.scaling.kd_tree import find_nearest_points
from deedflow.scaling.ordered import composite_sort_key, top_n_per_key
from deedflow.settings import MAX_TASK_ROWS
from deedflow.sources.storage import checkpoint_dataframe


def find_nearest_neighbours(
    subjects: DataFrame,
    candidates: DataFrame,
    keys: Sequence[str],
    *,
    subject_id: str,
    candidate_id: str,
    count: int,
) -> DataFrame:
    """Join each subject to its ``count`` nearest candidates, or all if there are fewer, and add their ``distance``.

    Both inputs must have ``keys``, an integer-valued ``x`` and a numeric ``y``, all non-null. The result has all
    subject columns plus the columns found only in ``candidates``.
    """
    hot = find_hot_keys(candidates, keys, MAX_TASK_ROWS.of(candidates.sparkSession))
    if not hot:
        return _search_tiles(
            subjects, candidates, keys, subject_id, candidate_id, count
        )

    sort_key = composite_sort_key(col("x"), col("y"))
    slicing = Slicing.fit(candidates, hot, sort_key)
    tile_keys = [*keys, SLICE_COLUMN]
    # Range partitioning cannot split identical points, but at most ``count`` of them are ever needed.
    pruned_candidates = top_n_per_key(
        candidates.filter(hot.is_hot()),
        [*keys, "x", "y"],
        [candidate_id],
        count,
        "_copy",
    )
    hot_tiles = checkpoint_dataframe(
        slicing.assign(pruned_candidates.drop("_copy"), sort_key)
    )
    all_tiles = hot_tiles.unionByName(
        candidates.filter(~hot.is_hot()), allowMissingColumns=True
    )
    bounds_exprs = (
        "count(*) AS _size",
        "min(x) AS _x0",
        "max(x) AS _x1",
        "min(y) AS _y0",
        "max(y) AS _y1",
    )
    tile_bounds = checkpoint_dataframe(
        hot_tiles.groupBy(*tile_keys).agg(*map(expr, bounds_exprs))
    )

    initial_tiles = checkpoint_dataframe(
        _assign_initial_tiles(tile_bounds.filter(col("_size") >= count), slicing)
    )
    tiled_subjects = lookup_join(
        slicing.assign(subjects, sort_key),
        initial_tiles,
        tile_keys,
        "left",
        spread_by=[subject_id],
    )
    tiled_subjects = checkpoint_dataframe(
        tiled_subjects.withColumn(SLICE_COLUMN, coalesce("_home", SLICE_COLUMN)).drop(
            "_home"
        )
    )
    initial_matches = checkpoint_dataframe(
        _search_tiles(
            tiled_subjects, all_tiles, tile_keys, subject_id, candidate_id, count
        )
    )

    expanded_subjects = checkpoint_dataframe(
        _expand_to_candidate_tiles(
            tiled_subjects.filter(hot.is_hot()),
            initial_matches,
            tile_bounds,
            slicing,
            subject_id,
            count,
        )
    )
    all_matches = initial_matches.unionByName(
        _search_tiles(
            expanded_subjects, hot_tiles, tile_keys, subject_id, candidate_id, count
        )
    )
    return top_n_per_key(
        all_matches, [subject_id], ["distance", candidate_id], count, "_rank"
    ).drop(SLICE_COLUMN, "_rank")


def _assign_initial_tiles(eligible_tiles: DataFrame, slicing: Slicing) -> DataFrame:
    """Map each key and slice to a nearby tile with enough candidates for that key to set a search radius."""
    window = Window.partitionBy(*slicing.hot.keys).orderBy(SLICE_COLUMN)
    first_slice = when(row_number().over(window) == 1, 0).otherwise(col(SLICE_COLUMN))
    last_slice = coalesce(lead(SLICE_COLUMN).over(window) - 1, lit(len(slicing.cuts)))
    slice_ranges = eligible_tiles.select(
        *slicing.hot.keys,
        col(SLICE_COLUMN).alias("_home"),
        sequence(first_slice, last_slice).alias(SLICE_COLUMN),
    )
    return slice_ranges.withColumn(SLICE_COLUMN, explode(SLICE_COLUMN))


def _expand_to_candidate_tiles(
    subjects: DataFrame,
    initial_matches: DataFrame,
    tile_bounds: DataFrame,
    slicing: Slicing,
    subject_id: str,
    count: int,
) -> DataFrame:
    """Replicate each subject to every other tile that could contain a closer candidate than its initial matches."""
    search_radii = (
        initial_matches.groupBy(subject_id)
        .agg(F.max("distance").alias("_reach"), F.count("*").alias("_found"))
        .filter(col("_found") == count)
    )
    bounded_subjects = subjects.join(
        search_radii, subject_id, "left"
    ).withColumnRenamed(SLICE_COLUMN, "_home")
    x = col("x")
    y = col("y")
    radius = col("_reach")
    for name, sign in (("_from", -1), ("_to", 1)):
        bounded_subjects = slicing.assign(
            bounded_subjects,
            composite_sort_key(x + sign * floor(radius), y + sign * radius),
            name,
        )
    slices_in_range = expr(
        f"explode(sequence(coalesce(_from, 0), coalesce(_to, {len(slicing.cuts)})))"
    )
    replicated_subjects = bounded_subjects.withColumn(
        SLICE_COLUMN, slices_in_range
    ).filter(f"{SLICE_COLUMN} <> _home")
    return (
        lookup_join(
            replicated_subjects,
            tile_bounds,
            [*slicing.hot.keys, SLICE_COLUMN],
            "inner",
            spread_by=[subject_id],
        )
        .filter(
            "_reach IS NULL OR hypot(greatest(_x0 - x, x - _x1, 0), greatest(_y0 - y, y - _y1, 0)) < _reach"
        )
        .select(*subjects.columns)
    )


def _search_tiles(
    subjects: DataFrame,
    candidates: DataFrame,
    tile_keys: Sequence[str],
    subject_id: str,
    candidate_id: str,
    count: int,
) -> DataFrame:
    """Find the nearest candidates within each subject's tile, salting tiles with too many subjects for one task."""
    candidate_fields = [
        field for field in candidates.schema if field.name not in subjects.columns
    ]
    subject_columns = subjects.columns
    candidate_columns = [field.name for field in candidate_fields]

    def search_tile(subject_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        points = (
            np.array([table["x"], table["y"]], dtype=float)
            for table in (subject_table, candidate_table)
        )
        subject_idx, candidate_idx, distances = find_nearest_points(
            *points, candidate_table[candidate_id].to_numpy(), count
        )
        pairs = subject_table.select(subject_columns).take(subject_idx)
        for name in candidate_columns:
            pairs = pairs.append_column(name, candidate_table[name].take(candidate_idx))
        return pairs.append_column("distance", pa.array(distances))

    schema = StructType([*subjects.schema, *candidate_fields]).add("distance", "double")
    if skewed_tiles := find_hot_keys(
        subjects, tile_keys, MAX_TASK_ROWS.of(subjects.sparkSession)
    ):
        subjects, candidates = add_salt(
            subjects, skewed_tiles, [subject_id]
        ), replicate_for_salts(candidates, skewed_tiles)
        tile_keys = [*tile_keys, SALT_COLUMN]
    return (
        subjects.groupBy(*tile_keys)
        .cogroup(candidates.groupBy(*tile_keys))
        .applyInArrow(search_tile, schema)
    )
