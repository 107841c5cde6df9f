"""Compare land sale prices before and after a subdivision or merger."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    asc_nulls_last,
    desc,
    expr,
    isnotnull,
    isnull,
    last,
    when,
)

from deedflow.operators.markets import filter_priced_sales
from deedflow.operators.subdivisions import explode_sold_parcels
from deedflow.scaling.hot_keys import find_hot_keys
from deedflow.scaling.joins import SALT_COLUMN, replicate_for_salts, add_salt
from deedflow.sources.storage import materialize_partitioned, materialize

_SALE_COLUMNS = ("contract_date", "purchase_price", "area", "legal_description")


def union_land_sales(history: DataFrame, lot_sales: DataFrame) -> DataFrame:
    """Union the dated, priced sales of both inputs. ``precedence`` breaks same-day ties: lot sale, then highest id."""
    sales = history.selectExpr(
        "struct(0 AS list, sale_id AS id) AS precedence", *_SALE_COLUMNS
    ).union(
        lot_sales.selectExpr("struct(1 AS list, lot_sale_id AS id)", *_SALE_COLUMNS)
    )
    return filter_priced_sales(sales).select(*sales.columns)


def compare_across_lineage(successors: DataFrame, sales: DataFrame) -> DataFrame:
    """Compare each parcel's last sale before a successor's creation with the successor's first sale on or after it.

    ``successors`` comes from :func:`find_parcel_successors` and ``sales`` from :func:`union_land_sales`. A sale is
    attributed to every parcel it lists, with its full price and area. ``rate`` is the price per square metre, and the
    ratios are after divided by before. Pairs missing either sale are dropped.
    """
    pairs = materialize(
        successors.filter("created_on IS NOT NULL").drop("is_current"), "lineage"
    )
    parcel_sales, successor_sales = _get_endpoint_sales(pairs, sales)
    # Pair rows have a null sale, so the null ordering determines whether same-day sales fall in their window frame.
    pairs = _join_last_sale_asof(
        pairs,
        parcel_sales,
        "parcel",
        "before",
        asc("created_on"),
        asc_nulls_first("sale"),
    )
    pairs = materialize(pairs, "sold-before")
    pairs = _join_last_sale_asof(
        pairs,
        successor_sales,
        "successor",
        "after",
        desc("created_on"),
        asc_nulls_last("sale"),
    )
    return pairs.selectExpr(
        "parcel",
        "successor",
        "n_links",
        "created_on",
        *(
            f"{side}.{field} AS {side}_{field}"
            for side in ("before", "after")
            for field in ("date", "price", "rate")
        ),
        "after.price / before.price AS price_ratio",
        "try_divide(after.rate, before.rate) AS rate_ratio",
    )


def _get_endpoint_sales(
    pairs: DataFrame, sales: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the sales of the pairs' parcels and of their successors, with ``parcel``, ``contract_date`` and ``sale``."""
    endpoints = pairs.selectExpr(
        "posexplode(array(parcel, successor)) AS (role, parcel)"
    )
    exploded_sales = explode_sold_parcels(
        sales,
        endpoints,
        expr("min(role) = 0 AS is_parcel"),
        expr("max(role) = 1 AS is_successor"),
    )
    sale_expr = "struct(precedence, purchase_price AS price, IF(area > 0, purchase_price / area, NULL) AS rate) AS sale"
    role_cols = ["is_parcel", "is_successor"]
    endpoint_sales, _ = materialize_partitioned(
        exploded_sales.selectExpr("parcel", "contract_date", sale_expr, *role_cols),
        "sold",
        role_cols,
    )
    return endpoint_sales.filter("is_parcel"), endpoint_sales.filter("is_successor")


def _join_last_sale_asof(
    pairs: DataFrame,
    endpoint_sales: DataFrame,
    key_col: str,
    output_col: str,
    *sort_exprs: Column,
) -> DataFrame:
    """As-of join each pair on ``key_col`` to the last sale preceding it in sort order, added as ``output_col``.

    Unmatched pairs are dropped. The pairs of a hot parcel are salted across several window partitions. Only one sale
    per day is replicated to each partition, so replication is bounded by the number of dates.
    """
    keys = [key_col]
    sales = endpoint_sales.selectExpr(
        f"parcel AS {key_col}", "contract_date AS created_on", "sale"
    )
    if hot_keys := find_hot_keys(
        pairs.select(key_col).union(sales.select(key_col)), keys
    ):
        daily_sales = sales.groupBy(key_col, "created_on").agg(
            F.max("sale").alias("sale")
        )
        keys = [key_col, SALT_COLUMN]
        pairs = add_salt(pairs, hot_keys, ["parcel", "successor"])
        sales = replicate_for_salts(daily_sales, hot_keys)
    asof_window = (
        Window.partitionBy(*keys)
        .orderBy(*sort_exprs)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    dated_sale = when(
        isnotnull("sale"), expr("struct(created_on AS date, sale.price, sale.rate)")
    )
    return (
        pairs.unionByName(sales, allowMissingColumns=True)
        .withColumn(output_col, last(dated_sale, ignorenulls=True).over(asof_window))
        .filter(isnull("sale") & isnotnull(output_col))
        .drop("sale", SALT_COLUMN)
    )
