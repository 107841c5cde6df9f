"""Trace parcel lineage through the survey plan register, whose notices record which parcels replace which.

    LOTS 1-3, 7 PLAN 200042 REPLACES 5/10037 & LOT 2 PLAN 10074        1-12/SP10037 REPLACES 9/10037

Parsing ignores spaces and case. A parcel is identified as ``lot/plan``, and ``SP`` marks a strata plan (flats).
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    upper,
    when,
)

from deedflow.functions.general import prevent_inlining
from deedflow.scaling.hot_keys import find_hot_keys
from deedflow.scaling.joins import (
    broadcast_bytes,
    broadcast_bytes_where,
    lookup_join,
    salted_join,
    with_group_aggregates,
)
from deedflow.scaling.paths import shortest_paths
from deedflow.scaling.ranges import MAX_RANGE_LENGTH, explode_range
from deedflow.sources.storage import (
    materialize_partitioned,
    materialize_with_metrics,
    materialize,
)

_NUMBER = "[0-9]{1,18}+"
_ITEM = f"{_NUMBER}(?:-{_NUMBER})?+"
_GROUP = f"(?:LOTS?)?{_ITEM}(?:,{_ITEM})*+(?:/|PLAN)(?:SP)?{_NUMBER}"
_SIDE = f"{_GROUP}(?:&{_GROUP})*+"
_NOTICE = f"{_SIDE}REPLACES{_SIDE}"
_UNBOUNDED_LOT_RANGE = 10**18


class ValidatedNotices(NamedTuple):
    """Valid notices with a normalised ``text`` column, and invalid notices left unchanged."""

    readable: DataFrame
    unreadable: DataFrame


def validate_notices(notices: DataFrame) -> ValidatedNotices:
    """Split notices into valid and invalid, rejecting those whose ``legal_description`` is null or malformed.

    Notices with a descending range, or a range of more than ten billion lots, are also rejected.
    """
    normalised = _with_compact_text(notices)
    is_valid = _matches_format(_NOTICE, MAX_RANGE_LENGTH)
    valid_notices = normalised.filter(is_valid).withColumn("text", upper("text"))
    return ValidatedNotices(valid_notices, normalised.filter(~is_valid).drop("text"))


def explode_sold_parcels(
    sales: DataFrame, target_parcels: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per sale and target parcel it lists, for descriptions formatted like one side of a notice.

    Ranges are clipped to the minimum and maximum lot per plan in ``target_parcels`` before being exploded. That input
    is scanned twice, so it should be materialized. ``aggregates`` are computed over its rows for each parcel.
    The sales are scanned and parsed once, and ``legal_description`` is dropped from the output.
    """
    sale_cols = [name for name in sales.columns if name != "legal_description"]
    parsed = _explode_lot_ranges(
        _with_compact_text(sales).filter(_matches_format(_SIDE, _UNBOUNDED_LOT_RANGE)),
        upper("text"),
    )
    parsed = parsed.selectExpr(
        *sale_cols, "plan", "first", "last", "first < last AS is_range"
    )
    items, _ = materialize_partitioned(parsed, "sold-items", ["is_range"])
    plan = substring_index("parcel", "/", -1).alias("plan")
    lot = substring_index("parcel", "/", 1).cast("bigint")
    bounds = target_parcels.groupBy(plan).agg(
        F.min(lot).alias("least"), F.max(lot).alias("greatest")
    )
    plan_bounds, metrics = materialize_with_metrics(
        bounds, "plans", size=broadcast_bytes(bounds)
    )
    first_lot = greatest("first", "least")
    last_lot = least("last", "greatest")
    ranges = lookup_join(
        items.filter("is_range"),
        plan_bounds,
        ["plan"],
        "inner",
        spread_by=sale_cols,
        size=metrics["size"],
    )
    expanded = _expand_to_parcels(
        ranges.filter(first_lot <= last_lot), first_lot, last_lot
    ).select(*sale_cols, "parcel")
    sold_parcels = items.filter("NOT is_range").select(
        *sale_cols, _parcel_name("first").alias("parcel")
    )
    sold_parcels = sold_parcels.union(materialize(expanded, "sold-ranges"))
    parcel_lookup = (
        target_parcels.groupBy("parcel").agg(*aggregates)
        if aggregates
        else target_parcels.select("parcel").distinct()
    )
    return salted_join(
        sold_parcels, parcel_lookup, ["parcel"], "inner", spread_by=sale_cols
    )


def find_parcel_successors(valid_notices: DataFrame) -> DataFrame:
    """Return one row per ``parcel`` and ``successor`` reachable through a chain of notices, excluding self-pairs.

    ``n_links`` is the shortest path length, ``created_on`` is the earliest date the successor was registered as new,
    and ``is_current`` is true if it has not itself been replaced. The graph is traversed at notice level and only the
    result is expanded to parcels, so a plan with hundreds of lots costs no more to traverse than a small one.

    Duplicate pairs arise only when several notices list the successor as new, so only those pairs are shuffled.
    """
    deduplicated = valid_notices.groupBy("text").agg(
        F.min("registered_on").alias("registered_on")
    )
    notices_with_ids = materialize(
        deduplicated.withColumn("notice", monotonically_increasing_id()), "notices"
    )
    parcel_status = _with_parcel_status(
        materialize(_explode_notice_parcels(notices_with_ids), "parcels")
    )
    estimate_bytes = partial(
        broadcast_bytes_where, parcel_status.select("notice", "parcel")
    )
    size_exprs = {
        "old_bytes": estimate_bytes("side = 1"),
        "link_bytes": estimate_bytes("side = 1 AND is_link"),
    }
    parcels, metrics = materialize_partitioned(
        parcel_status, "standing", ["side", "is_link", "is_recreated"], **size_exprs
    )
    new_parcels, old_parcels = (parcels.filter(col("side") == side) for side in (0, 1))
    reachable = materialize(
        _find_reachable_notices(new_parcels, old_parcels, **metrics), "reached"
    )
    hot_keys = find_hot_keys(reachable, ["target"])

    def join_successors(created_parcels: DataFrame) -> DataFrame:
        successors = created_parcels.selectExpr(
            "notice AS target", "parcel AS successor", "created_on", "is_current"
        )
        # Both sides grow with the register. A sort-merge join keeps each notice's pairs adjacent, so they compress well.
        pairs = salted_join(
            reachable,
            successors.hint("merge"),
            ["target"],
            "inner",
            spread_by=["parcel"],
            hot=hot_keys,
        )
        return pairs.filter("parcel <> successor").select(
            "parcel", "successor", "n_links", "created_on", "is_current"
        )

    recreated_pairs = join_successors(new_parcels.filter("is_recreated")).groupBy(
        "parcel", "successor", "created_on", "is_current"
    )
    return join_successors(new_parcels.filter("NOT is_recreated")).unionByName(
        recreated_pairs.agg(F.min("n_links").alias("n_links"))
    )


def _with_compact_text(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "text", prevent_inlining(replace("legal_description", lit(" ")))
    )


def _matches_format(pattern: str, max_range_length: int) -> Column:
    """Check that ``text`` fully matches ``pattern`` and contains no descending or oversized range."""
    valid_ranges_sql = f"""forall(
        regexp_extract_all(text, '[0-9]+-[0-9]+', 0),
        lots -> bigint(substring_index(lots, '-', -1)) - bigint(substring_index(lots, '-', 1))
            BETWEEN 0 AND {max_range_length - 1}
    )"""
    return when(
        col("text").rlike(rf"(?i)^{pattern}\z"), expr(valid_ranges_sql)
    ).otherwise(False)


def _explode_lot_ranges(df: DataFrame, side_text: Column) -> DataFrame:
    """Explode one side of a notice into a row per lot or range, with its ``plan`` and ``first`` and ``last`` lot."""
    bounds = {
        name: substring_index("item", "-", index).cast("bigint")
        for name, index in (("first", 1), ("last", -1))
    }
    return (
        df.withColumn(
            "group", explode(split(replace(side_text, lit("PLAN"), lit("/")), "&"))
        )
        .withColumn(
            "plan",
            regexp_replace(
                substring_index("group", "/", -1), "^(SP)?0+(?=[0-9])", "$1"
            ),
        )
        .withColumn(
            "item",
            explode(split(btrim(substring_index("group", "/", 1), lit("LOTS")), ",")),
        )
        .withColumns(bounds)
    )


def _parcel_name(lot_col: str) -> Column:
    return expr(f"concat({lot_col}, '/', plan)")


def _expand_to_parcels(
    lot_ranges: DataFrame, first_lot: Column, last_lot: Column
) -> DataFrame:
    return explode_range(lot_ranges, first_lot, last_lot, "lot").withColumn(
        "parcel", _parcel_name("lot")
    )


def _single_parcel_or_null(side_text: Column) -> Column:
    """Return the parcel if one side of a notice lists exactly one distinct parcel, otherwise null."""
    normalised = regexp_replace(
        replace(side_text, lit("PLAN"), lit("/")), "(?<![0-9])0+(?=[0-9])", ""
    )
    lots, plans = (
        array_distinct(regexp_extract_all(normalised, lit(regex)))
        for regex in ("([0-9]+)[-,/]", "/([^&]+)")
    )
    return when(size(lots) + size(plans) == 2, concat_ws("/", lots, plans))


def _explode_notice_parcels(notices: DataFrame) -> DataFrame:
    """Explode each notice into its parcels, with ``side`` 0 for new parcels and 1 for old ones.

    ``is_replaced`` is true for an old parcel unless it is also the notice's only new parcel, i.e. it is just redrawn.
    """
    single_new_parcel = _single_parcel_or_null(substring_index("text", "REPLACES", 1))
    sides = notices.withColumn("sole", prevent_inlining(single_new_parcel)).selectExpr(
        "notice",
        "registered_on",
        "sole",
        "posexplode(split(text, 'REPLACES')) AS (side, groups)",
    )
    parcels = _expand_to_parcels(
        _explode_lot_ranges(sides, col("groups")), col("first"), col("last")
    )
    is_replaced = "side = 1 AND parcel IS DISTINCT FROM sole AS is_replaced"
    return parcels.selectExpr("notice", "registered_on", "side", "parcel", is_replaced)


def _with_parcel_status(parcels: DataFrame) -> DataFrame:
    """Deduplicate the parcels on each side of each notice and add per-parcel status aggregated over all notices.

    ``is_recreated`` flags parcels listed as new by several notices, and ``is_link`` those listed as both new and old.
    """
    aggregates = {
        "created_on": expr("min(IF(side = 0, registered_on, NULL))"),
        "is_current": expr("bool_and(NOT is_replaced)"),
        "is_old": expr("bool_or(side = 1)"),
        "first_creator": expr("min(IF(side = 0, notice, NULL))"),
        "last_creator": expr("max(IF(side = 0, notice, NULL))"),
    }
    flag_exprs = (
        "first_creator < last_creator AS is_recreated",
        "is_old AND first_creator IS NOT NULL AS is_link",
    )
    enriched = with_group_aggregates(
        parcels, ["parcel"], aggregates, spread_by=["notice"]
    )
    return enriched.selectExpr(
        "notice", "side", "parcel", "created_on", "is_current", *flag_exprs
    ).distinct()


def _find_reachable_notices(
    new_parcels: DataFrame, old_parcels: DataFrame, old_bytes: int, link_bytes: int
) -> DataFrame:
    """Return every ``target`` notice reachable from each old ``parcel``, with the shortest path length in ``n_links``.

    ``old_bytes`` and ``link_bytes`` are the :func:`broadcast_bytes` of all old parcels and of their ``is_link`` subset.
    """

    def select_notice_as(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(f"notice AS {alias}", "parcel")

    sources = select_notice_as(new_parcels.filter("is_link"), "source")
    targets = select_notice_as(old_parcels.filter("is_link"), "target")
    edges = lookup_join(
        sources, targets, ["parcel"], "inner", spread_by=["source"], size=link_bytes
    )
    paths = shortest_paths(edges.select("source", "target"))
    return (
        lookup_join(
            paths,
            select_notice_as(old_parcels, "source"),
            ["source"],
            "inner",
            spread_by=["target"],
            size=old_bytes,
        )
        .select("parcel", "target", "steps")
        .unionByName(
            select_notice_as(old_parcels, "target").withColumn("steps", lit(0))
        )
        .groupBy("parcel", "target")
        .agg((F.min("steps") + 1).alias("n_links"))
    )
