"""Tests that the skew-safe operations match plain Spark and actually split hot keys."""

import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    percentile,
    row_number,
    spark_partition_id,
    unix_date,
)

from deedflow.scaling import quantiles, ranges
from deedflow.scaling.components import find_component_roots
from deedflow.scaling.hot_keys import (
    SLICE_COLUMN,
    find_hot_keys,
    find_high_cardinality_keys,
    slice_hot_keys,
)
from deedflow.scaling.joins import (
    SALT_COLUMN,
    lookup_join,
    add_salt,
    salted_join,
    with_group_aggregates,
)
from deedflow.scaling.kd_tree import find_nearest_points
from deedflow.scaling.ordered import (
    collapse_runs,
    composite_sort_key,
    with_row_number,
    with_trailing_window,
)
from deedflow.scaling.paths import shortest_paths
from deedflow.scaling.quantiles import (
    Quantile,
    FrequencyTable,
    median,
    summarise,
    compute_table_quantiles,
)
from deedflow.scaling.totals import running_totals
from deedflow.settings import MAX_BROADCAST_BYTES, MAX_GROUP_VALUES
from tests.support import (
    assert_same_rows,
    column,
    with_read_counter,
    fail_first_task_attempt,
    physical_plan,
    session_settings,
)

NUM_ROWS = 6000
ORDER = ["day", "id"]
SORT_COLUMNS = ("key", *ORDER)


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a skewed DataFrame: a third of the rows share a key, a sixth have a null key, and half share a day."""
    return spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id",
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 <> 1 THEN string(id % 500) END AS key",
        "date_add(DATE '2020-01-01', IF(hash(id) > 0, 0, hash(id) % 300)) AS day",
        "IF(id % 11 = 0, NULL, double(hash(id, 1) % 5000)) AS value",
        "IF(hash(id, 2) % 9 = 0, 'rare', NULL) AS label",
    )


def max_group_size(df, *keys):
    return max(column(df.groupBy(*keys).count(), "count"))


def test_small_table_has_no_hot_keys(skewed):
    assert not find_hot_keys(skewed, ["key"])


def test_slices_are_small_and_ordered(skewed, split_everything):
    hot_keys = find_hot_keys(skewed, ["key"])
    sliced_df = slice_hot_keys(
        skewed, hot_keys, composite_sort_key(unix_date("day"), col("id"))
    )
    assert max_group_size(sliced_df, "key", SLICE_COLUMN) < NUM_ROWS / 16
    slice_ids = column(sliced_df.filter("key = 'hot'"), SLICE_COLUMN, ORDER)
    assert slice_ids == sorted(slice_ids)


def test_salting_splits_only_hot_keys(skewed, split_everything):
    salted_df = add_salt(skewed, find_hot_keys(skewed, ["key"]), ["id"])
    assert max_group_size(salted_df, "key", SALT_COLUMN) < NUM_ROWS / 16
    assert len(set(column(salted_df.filter(col(SALT_COLUMN) > 0), "key"))) < 5


def test_high_cardinality_depends_on_distinct_values_not_row_count(skewed):
    assert not find_high_cardinality_keys(skewed, ["key"], ["label"], 500)
    assert find_high_cardinality_keys(skewed, ["key"], ["label", "value"], 500)


def test_small_keys_sharing_a_hash_bucket_are_not_high_cardinality_or_hot(spark):
    df = spark.range(300_000).selectExpr(
        "IF(id < 500, -1, id DIV 10) AS key", "id AS value"
    )
    assert (
        len(find_high_cardinality_keys(df, ["key"], ["value"], 100).rows_by_lane) == 1
    )
    assert len(find_hot_keys(df, ["key"], ceiling=100).rows_by_lane) == 1


def test_ceiling_limits_slice_size_for_keys_below_skew_threshold(skewed):
    hot_keys = find_hot_keys(skewed, ["key"], ceiling=200)
    assert (
        max_group_size(slice_hot_keys(skewed, hot_keys, col("id")), "key", SLICE_COLUMN)
        <= 200
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("match_nulls", [False, True])
def test_salted_join_matches_plain_join(
    spark, skewed, split_everything, how, match_nulls
):
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('hot', 2), (NULL, 3), ('5', 4), ('none', 5) AS t(key, found)"
    )
    join_condition = (
        skewed.key.eqNullSafe(lookup_df.key)
        if match_nulls
        else skewed.key == lookup_df.key
    )
    joined_df = salted_join(
        skewed, lookup_df, ["key"], how, spread_by=["id"], match_nulls=match_nulls
    )
    assert_same_rows(
        joined_df, skewed.join(lookup_df, join_condition, how).drop(lookup_df.key)
    )


def test_salted_join_rejects_mismatched_key_types(spark, skewed, split_everything):
    with pytest.raises(ValueError, match="same types"):
        salted_join(
            skewed, spark.range(3).toDF("key"), ["key"], "inner", spread_by=["id"]
        )


@pytest.mark.parametrize(
    ("limit", "join"), [(10_000, "BroadcastHashJoin"), (100, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, limit, join):
    lookup_df = spark.range(2).selectExpr(
        "string(id) AS key", "repeat('x', 200) AS text"
    )
    with session_settings(
        spark,
        {MAX_BROADCAST_BYTES.key: limit, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        assert join in physical_plan(
            lookup_join(skewed, lookup_df, ["key"], "left", spread_by=["id"])
        )


@pytest.mark.parametrize(
    ("keys", "reach"), [(["key"], 0), (["key"], 3), (["key"], 400), ([], 44)]
)
def test_trailing_windows_span_slices(skewed, split_everything, keys, reach):
    def build_columns(window):
        return {
            "total": F.sum("value").over(window.rowsBetween(-reach, 0)),
            "first": lag("id", reach).over(window),
        }

    expected_df = skewed.withColumns(
        build_columns(Window.partitionBy(*keys).orderBy(*ORDER))
    )
    assert_same_rows(
        with_trailing_window(skewed, keys, ORDER, reach, build_columns), expected_df
    )


def test_row_numbers_continue_across_slices(skewed, both_routes):
    expected_df = skewed.withColumn(
        "place",
        row_number().over(Window.partitionBy("key").orderBy(*ORDER)).cast("bigint"),
    )
    assert_same_rows(with_row_number(skewed, ["key"], ORDER, "place"), expected_df)


def test_runs_continue_across_slices(skewed, both_routes):
    expected = []
    for row in skewed.orderBy(*SORT_COLUMNS).collect():
        last_run = expected[-1] if expected and expected[-1]["key"] == row.key else None
        if last_run and last_run["label"] == row.label:
            last_run["rows"] += 1
            continue
        if last_run:
            last_run["next"] = row.id
        run_no = last_run["no"] + 1 if last_run else 1
        expected.append(
            {"key": row.key, "no": run_no, "label": row.label, "rows": 1, "next": None}
        )
    runs_df = collapse_runs(
        skewed, ["key"], ORDER, ["label"], count("*"), next_start="id"
    )
    assert_same_rows(runs_df, [run.values() for run in expected])


@pytest.mark.parametrize("keys", [[], ["key"], ["key", "label"]])
def test_quantiles_of_large_groups_are_exact(skewed, split_everything, keys):
    quantile_specs = {
        f"q{i}": Quantile("value", probability)
        for i, probability in enumerate([0.5, 0.0, 1.0, 0.25, 0.501, 0.9])
    }
    quantile_specs["middle_id"] = Quantile("id", 0.5)
    percentile_exprs = [
        percentile(*quantile).alias(name) for name, quantile in quantile_specs.items()
    ]
    assert_same_rows(
        summarise(skewed, keys, **quantile_specs, total=F.sum("value")),
        skewed.groupBy(*keys).agg(*percentile_exprs, F.sum("value").alias("total")),
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_only_values_within_quantile_bounds_are_sorted(spark, monkeypatch, keys):
    sorted_group_sizes = []

    def spy_running_totals(counts_df, *args):
        sorted_group_sizes.append(max_group_size(counts_df, *keys))
        return running_totals(counts_df, *args)

    monkeypatch.setattr(quantiles, "running_totals", spy_running_totals)
    monkeypatch.setattr(quantiles, "_SKETCHES_PER_TASK", 3)
    df = spark.range(30_000).selectExpr(
        "id % 3 = 0 AS key", "IF(id % 11 = 0, NULL, double(hash(id))) AS value"
    )
    with session_settings(spark, {MAX_GROUP_VALUES.key: 200}):
        result_df = summarise(df, keys, low=Quantile("value", 0.3))
    assert_same_rows(
        result_df, df.groupBy(*keys).agg(percentile("value", 0.3).alias("low"))
    )
    assert len(sorted_group_sizes) == 1 and sorted_group_sizes[0] < 300


@pytest.mark.parametrize(
    ("size", "passes"), [(0, 1), (1, 1), (1000, 1), (3_000_000, 2)]
)
def test_table_median_takes_at_most_two_passes(spark, size, passes):
    df, read_counter = with_read_counter(
        spark.range(size).selectExpr("1D * id * id AS value", "double(NULL) AS missing")
    )
    expected_median = (((size - 1) // 2) ** 2 + (size // 2) ** 2) / 2 if size else None
    assert compute_table_quantiles(
        df, middle=median("value"), none=median("missing")
    ) == {"middle": expected_median, "none": None}
    assert read_counter.value == passes * size


def test_quantile_is_exact_when_estimated_bounds_miss(
    skewed, split_everything, monkeypatch
):
    monkeypatch.setattr(quantiles, "_RANK_MARGIN", -0.1)
    assert compute_table_quantiles(
        fail_first_task_attempt(skewed), middle=median("id")
    ) == {"middle": (NUM_ROWS - 1) / 2}


def test_frequency_table_quantiles_match_unaggregated_rows(skewed, both_routes):
    grouped_by_band = skewed.groupBy("key", expr("floor(value / 50) AS band"))
    frequency_table = FrequencyTable(
        grouped_by_band.agg(count("*").alias("repeats")), ["key"]
    )
    expected_df = skewed.groupBy("key").agg(
        expr("percentile(floor(value / 50), 0.3) AS low")
    )
    assert_same_rows(
        frequency_table.summarise(["key"], low=Quantile("band", 0.3)), expected_df
    )


@pytest.mark.parametrize(("values_of_one_key", "is_split"), [(0, False), (2000, True)])
def test_frequency_table_distinguishes_high_cardinality_key_from_many_small_keys(
    spark, values_of_one_key, is_split
):
    df = spark.range(400_000).selectExpr(
        f"IF(id < {values_of_one_key}, -1, id) AS key", "id", "1 AS repeats"
    )
    with session_settings(spark, {MAX_GROUP_VALUES.key: 100}):
        assert (
            "Join"
            in physical_plan(
                FrequencyTable(df, ["key"]).summarise(["key"], middle=median("id"))
            )
        ) == is_split


def test_long_range_is_exploded_across_partitions(spark):
    bounds_df = spark.createDataFrame(
        [(5, 2_000_004), (7, 7), (None, None)], "first bigint, last bigint"
    ).coalesce(1)
    exploded_df = ranges.explode_range(
        bounds_df, bounds_df["first"], bounds_df["last"], "number"
    )
    assert exploded_df.agg(
        count("*"), count_distinct("number"), F.max("number")
    ).first() == (2000002, 2000000, 2000004)
    assert max_group_size(exploded_df, spark_partition_id()) <= 400_000


def test_group_aggregates_match_window_function(skewed, split_everything):
    expected_df = skewed.withColumn(
        "total", F.sum("value").over(Window.partitionBy("key"))
    )
    assert_same_rows(
        with_group_aggregates(
            skewed, ["key"], {"total": F.sum("value")}, spread_by=["id"]
        ),
        expected_df,
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_function(skewed, split_everything, keys):
    expected_df = skewed.withColumn(
        "total", F.sum("id").over(Window.partitionBy(*keys).orderBy(desc("day"), "id"))
    )
    with session_settings(
        skewed.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert_same_rows(
            running_totals(skewed, keys, [desc("day"), "id"], {"total": col("id")}),
            expected_df,
        )


def test_shortest_paths_in_cycle_with_shortcut(spark, split_everything):
    edges = [(node, (node + 1) % 11) for node in range(11)] + [(0, 5), (0, 5)]
    paths_df = shortest_paths(spark.createDataFrame(edges, "source int, target int"))
    assert column(paths_df.filter("source = 0"), "steps", "target") == [
        7,
        1,
        2,
        3,
        4,
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert column(paths_df.filter("source = 1"), "steps", "target") == [
        10,
        11,
        *range(1, 10),
    ]


def test_shortest_paths_collects_statistics_only_on_first_iteration(spark):
    chain = [None, 1, 2, 3, 4, None]
    edges_df = spark.createDataFrame(
        list(zip(chain, chain[1:])), "source int, target int"
    )
    with patch.object(
        type(edges_df), "collect", autospec=True, side_effect=type(edges_df).collect
    ) as mock_collect:
        paths_df = shortest_paths(edges_df)
    assert mock_collect.call_count == 1
    assert_same_rows(
        paths_df,
        [
            (chain[start], chain[end], end - start)
            for end in range(6)
            for start in range(end)
        ],
    )


def test_connected_components_of_long_chain_and_star_graph(spark, split_everything):
    chain = random.Random(0).sample(range(100, 400), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 800)),
        (1, 1),
        (3, 2),
        (2, 3),
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "node int, other int"), edges_per_contraction=2
    )
    expected = (
        [(node, 100) for node in range(101, 400)]
        + [(node, 500) for node in [*range(501, 800), 999]]
        + [(3, 2)]
    )
    assert_same_rows(roots_df, expected)


@pytest.mark.parametrize("size", [1, 4, 5, 31, 32, 33, 1025, 5000])
@pytest.mark.parametrize("decimals", [0, 6])
def test_kd_tree_search_matches_brute_force(size, decimals):
    rng = np.random.default_rng(size)
    points = rng.normal(size=(size, 2)).round(decimals)
    query_points = rng.normal(scale=4, size=(200, 2)).round(decimals)
    query_idx, point_idx, distances = find_nearest_points(
        query_points.T, points.T, np.arange(size), 5
    )
    pairwise_distances = np.linalg.norm(query_points[:, None] - points, axis=-1)
    assert len(set(zip(query_idx, point_idx))) == len(query_idx)
    np.testing.assert_allclose(distances, pairwise_distances[query_idx, point_idx])
    np.testing.assert_allclose(
        distances.reshape(len(query_points), -1), np.sort(pairwise_distances)[:, :5]
    )
