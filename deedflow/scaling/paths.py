"""All-pairs shortest paths in a sparse directed graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deedflow.scaling.joins import broadcast_bytes_where, lookup_join
from deedflow.sources.storage import ScratchFolder, materialize_partitioned


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return every reachable pair in a ``(source, target)`` edge list, with its minimum hop count as ``steps``.

    Uses path doubling: any shortest path longer than ``max_steps`` starts with one of exactly that length, so each
    iteration appends known paths to those. A 1,000-edge chain takes ten iterations, and cycles need no special handling.
    """
    scratch_dir = ScratchFolder(edges_df.sparkSession, "paths")
    max_steps = 1
    paths_df = frontier_df = scratch_dir.table(
        edges_df.distinct().withColumn("steps", lit(1)), "paths"
    )
    frontier_bytes = None
    has_frontier = not paths_df.isEmpty()
    while has_frontier:
        prefixes_df = frontier_df.selectExpr("source AS start", "target AS source")
        joined_df = lookup_join(
            paths_df,
            prefixes_df,
            ["source"],
            "inner",
            spread_by=["target"],
            size=frontier_bytes,
        )
        extended_df = joined_df.selectExpr(
            "start AS source", "target", f"steps + {max_steps} AS steps"
        )
        shortest_df = (
            paths_df.unionByName(extended_df)
            .groupBy("source", "target")
            .agg(F.min("steps").alias("steps"))
        )
        previous_dir = scratch_dir
        scratch_dir = ScratchFolder(edges_df.sparkSession, "paths")
        max_steps = 2 * max_steps
        # The longest paths are the next iteration's frontier, so measure them now and write them to their own partition.
        flagged_df = shortest_df.withColumn("is_longest", col("steps") == max_steps)
        size_metric = broadcast_bytes_where(shortest_df.drop("steps"), "is_longest")
        stored_df, metrics = materialize_partitioned(
            flagged_df, "paths", ["is_longest"], scratch_dir, size=size_metric
        )
        paths_df = stored_df.drop("is_longest")
        frontier_df = stored_df.filter("is_longest")
        frontier_bytes = metrics["size"]
        has_frontier = frontier_bytes > 0
        previous_dir.release()
    return paths_df
