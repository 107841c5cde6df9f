"""Helpers for building document keys and joining per-document results back to the input rows.

Operators work on narrow tables that identify a document by ``DOC_KEY``: the id, plus a ``version`` that distinguishes
different contents sharing that id. These tables exclude the caller's other columns, so column names cannot collide.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    when,
    xxhash64,
)

from deedflow.llm.sieve import split_by_bloom_filter
from deedflow.scaling.components import find_component_roots
from deedflow.scaling.joins import fits_broadcast, salted_join
from deedflow.sources.storage import materialize

DOC_KEY = ("id", "version")

# Sentinel for null ids, so that they sort last.
MAX_ID = 2**63 - 1


def build_doc_key(
    id_column: str = "doc_id", content_column: str = "text"
) -> tuple[Column, Column]:
    """Return the expressions for the two ``DOC_KEY`` columns."""
    non_null_id = coalesce(col(id_column).cast("bigint"), lit(MAX_ID))
    return non_null_id.alias("id"), xxhash64(content_column).alias("version")


def get_unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, prefixed with underscores as needed to avoid colliding with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_derived_columns(
    df: DataFrame, expr: Column, build_columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Add the columns that ``build_columns`` derives from an expensive ``expr``, evaluating it only once."""
    temp_name = get_unused_column_name(df, "_value")
    return (
        df.withColumn(temp_name, expr)
        .withColumns(dict(build_columns(col(temp_name))))
        .drop(temp_name)
    )


def join_results(
    df: DataFrame,
    key_exprs: Sequence[Column],
    results_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
    *,
    sparse: bool = True,
) -> DataFrame:
    """Left join the materialized ``results_df`` and add the columns that ``build_columns`` derives from each match.

    ``build_columns`` receives the matching row as a struct, which is null if there is no match. The leading columns of
    ``results_df`` are the join key and correspond to ``key_exprs``. ``sparse`` means that few rows have a match, and
    avoids shuffling the rest: ``results_df`` is broadcast if its measured size is small enough, and otherwise ``df`` is
    pre-filtered with a Bloom filter on the join key.
    """
    result_name = get_unused_column_name(df, "_found")
    result = col(result_name)
    lookup_df = results_df.select(struct(*results_df.columns).alias(result_name))
    join_keys = {
        get_unused_column_name(df, f"_{field}"): field
        for field in results_df.columns[: len(key_exprs)]
    }
    keyed_df = df.withColumns(dict(zip(join_keys, key_exprs)))
    condition = [
        col(column).eqNullSafe(result[field]) for column, field in join_keys.items()
    ]
    if not sparse:
        joined_df = keyed_df.join(lookup_df, condition, "left")
    elif fits_broadcast(results_df):
        joined_df = keyed_df.join(broadcast(lookup_df), condition, "left")
    else:
        candidates_df, unmatched_df = split_by_bloom_filter(
            keyed_df, list(join_keys), results_df.select(*join_keys.values())
        )
        joined_df = candidates_df.join(lookup_df, condition, "left").union(
            unmatched_df.withColumn(result_name, lit(None))
        )
    return joined_df.withColumns(dict(build_columns(result))).drop(
        result_name, *join_keys
    )


def with_sparse_version(docs_df: DataFrame, name: str) -> DataFrame:
    """Add a version column that is 0 unless the id is duplicated, so it takes no space in most packed records."""
    doc_id, version = build_doc_key()
    duplicate_ids_df = materialize(
        docs_df.groupBy(doc_id).count().filter("count > 1").select("id"), "shared-ids"
    )
    return join_results(
        docs_df,
        [doc_id],
        duplicate_ids_df,
        lambda match: {name: when(match.isNotNull(), version).otherwise(0)},
    )


def with_component_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, given the output of :func:`find_component_roots`."""
    joined_df = salted_join(df, roots_df, ["node"], "left", spread_by=df.columns)
    return joined_df.withColumn("root", coalesce("root", "node"))


def with_representatives(members_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add ``leader``, the minimum ``DOC_KEY`` in the connected component that contains the row's ``node``."""
    rooted_df = materialize(
        with_component_roots(members_df, find_component_roots(edges_df)), "rooted"
    )
    components_df = rooted_df.groupBy("root").agg(
        F.min(struct(*DOC_KEY)).alias("leader"), count("*").alias("members")
    )
    representatives_df = materialize(
        components_df.filter("members > 1").drop("members"), "leaders"
    )
    joined_df = salted_join(
        rooted_df, representatives_df, ["root"], "left", spread_by=DOC_KEY
    )
    return joined_df.withColumn("leader", coalesce("leader", struct(*DOC_KEY))).drop(
        "node", "root"
    )


def build_component_columns(result: Column, id_column: str) -> dict[str, Column]:
    """Derive ``component_id`` and ``kept`` from a :func:`with_representatives` row. Unmatched rows are singletons."""
    representative = result["leader"]
    same_id = representative["id"].eqNullSafe(result["id"])
    return {
        "component_id": when(same_id, col(id_column)).otherwise(representative["id"]),
        "kept": same_id & representative["version"].eqNullSafe(result["version"]),
    }
