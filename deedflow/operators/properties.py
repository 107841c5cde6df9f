"""Sales history of properties and dwellings. A dwelling is keyed by property id and an optional unit number."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lag,
    struct,
    when,
)

from deedflow.functions.calendar import DAYS_PER_YEAR
from deedflow.operators.markets import filter_priced_sales, compute_yearly_medians
from deedflow.scaling.components import find_component_roots
from deedflow.scaling.hot_keys import find_hot_keys
from deedflow.scaling.joins import lookup_join, with_group_aggregates
from deedflow.scaling.ordered import collapse_runs, get_latest_rows
from deedflow.scaling.quantiles import median, summarise
from deedflow.schema import DWELLING_KEY, HAS_SALE_KEY, SALE_KEY, STREET_KEY
from deedflow.sources.storage import checkpoint_dataframe

MIN_DAYS_FOR_ANNUAL_RATE = 365

_ADDRESS_KEY = (*STREET_KEY, "house_number")


def split_joint_dealings(sales: DataFrame) -> DataFrame:
    """Allocate the price of each multi-dwelling dealing: by area if all areas are positive, otherwise equally."""
    keyed_sales = sales.filter(HAS_SALE_KEY).select(
        "sale_id", *SALE_KEY, "area", "purchase_price"
    )
    hot_keys = find_hot_keys(keyed_sales, ["dealing_number"])
    # With no hot keys, a single shuffle on dealing_number serves both the deduplication and the aggregation.
    dwellings = get_latest_rows(
        keyed_sales if hot_keys else keyed_sales.repartition("dealing_number"),
        SALE_KEY,
        ["sale_id"],
    )
    aggregates = {
        "n_dwellings": count("*"),
        "dealing_price": F.max("purchase_price"),
        "total_area": F.sum("area"),
        "by_area": bool_and(expr("(area > 0) IS TRUE")),
    }
    joint_sales = with_group_aggregates(
        dwellings, hot_keys.keys, aggregates, spread_by=["sale_id"], hot=hot_keys
    ).filter("n_dwellings > 1")
    return joint_sales.selectExpr(
        "sale_id",
        "dealing_number",
        "n_dwellings",
        "dealing_price",
        "IF(by_area, 'area', 'equal') AS basis",
        "IF(by_area, dealing_price * (area / total_area), dealing_price / n_dwellings) AS allocated_price",
    )


def pair_resales(sales: DataFrame) -> DataFrame:
    """Pair each priced sale of a dwelling with its previous sale. Same-day rows are deduplicated to the last loaded."""
    priced_sales = filter_priced_sales(sales, "property_id").select(
        "sale_id", *DWELLING_KEY, "contract_date", "purchase_price"
    )
    # Keeping one row per day bounds each window partition by the number of dates, even for a hot key.
    daily_sales = get_latest_rows(
        priced_sales, [*DWELLING_KEY, "contract_date"], ["sale_id"]
    )
    dwelling_window = Window.partitionBy(*DWELLING_KEY).orderBy("contract_date")
    previous_sale = lag(struct("sale_id", "contract_date", "purchase_price")).over(
        dwelling_window
    )
    annual_factor_expr = f"IF(days_held >= {MIN_DAYS_FOR_ANNUAL_RATE}, pow(price_ratio, {DAYS_PER_YEAR}D / days_held), NULL)"
    return (
        daily_sales.withColumn("previous", previous_sale)
        .filter("previous IS NOT NULL")
        .selectExpr(
            "sale_id",
            "previous.sale_id AS previous_sale_id",
            *DWELLING_KEY,
            "contract_date",
            "datediff(contract_date, previous.contract_date) AS days_held",
            "purchase_price / previous.purchase_price AS price_ratio",
        )
        .withColumn("annual_factor", expr(annual_factor_expr))
    )


def _compute_local_medians(priced_sales: DataFrame, year: int) -> DataFrame:
    """Compute each year's median (``local_then``) and that of ``year`` (``local_now``) for localities with both."""
    sales_with_locality = priced_sales.filter("locality IS NOT NULL")
    medians = summarise(
        sales_with_locality,
        ["locality", "contract_year"],
        local_then=median("purchase_price"),
    )
    target_year_median = when(col("contract_year") == year, col("local_then"))
    return medians.withColumn(
        "local_now", F.max(target_year_median).over(Window.partitionBy("locality"))
    ).dropna()


def index_last_prices(sales: DataFrame, year: int) -> DataFrame:
    """Index each dwelling's last price to ``year`` using its locality's median, falling back to the market median."""
    priced_sales = filter_priced_sales(sales).filter(col("contract_year") <= year)
    market_medians = compute_yearly_medians(priced_sales)
    target_market_median = (
        market_medians.filter(col("contract_year") == year)
        .select("year_median")
        .scalar()
    )
    local_medians = checkpoint_dataframe(_compute_local_medians(priced_sales, year))

    projected_sales = priced_sales.select(
        "sale_id",
        *DWELLING_KEY,
        "locality",
        "contract_date",
        "contract_year",
        "purchase_price",
    )
    last_sales = get_latest_rows(
        projected_sales.filter("property_id IS NOT NULL"),
        DWELLING_KEY,
        ["contract_date", "sale_id"],
    )
    index_factor = coalesce(
        expr("local_now / local_then"), target_market_median / col("year_median")
    )
    return (
        lookup_join(
            last_sales,
            local_medians,
            ["locality", "contract_year"],
            "left",
            spread_by=["sale_id"],
        )
        .join(broadcast(market_medians), "contract_year")
        .select(
            "sale_id",
            *DWELLING_KEY,
            col("purchase_price").alias("last_price"),
            expr("IF(local_now IS NULL, 'market', 'locality') AS basis"),
            (col("purchase_price") * index_factor).alias("indexed_value"),
        )
    )


def build_zoning_periods(sales: DataFrame) -> DataFrame:
    """Collapse each property's consecutive sales with the same zoning into periods, with the next period's start."""
    zoned_sales = sales.select(
        "sale_id", "property_id", "contract_date", "zoning"
    ).filter(
        "property_id IS NOT NULL AND contract_date IS NOT NULL AND zoning IS NOT NULL"
    )
    periods = collapse_runs(
        zoned_sales,
        ["property_id"],
        ["contract_date", "sale_id"],
        ["zoning"],
        F.min("contract_date").alias("first_seen"),
        F.max("contract_date").alias("last_seen"),
        count("*").alias("n_sales"),
        next_start="contract_date",
    )
    return periods.selectExpr(
        "property_id",
        "int(run_no) AS period_no",
        "zoning",
        "first_seen",
        "last_seen",
        "n_sales",
        "next_start AS replaced_on",
    )


def cluster_property_ids(sales: DataFrame) -> DataFrame:
    """Return one row per property id with its cluster: the connected component of ids linked by shared addresses."""
    address_counts = checkpoint_dataframe(
        sales.filter("property_id IS NOT NULL")
        .groupBy("property_id", *_ADDRESS_KEY)
        .count()
    )
    complete_addresses = address_counts.dropna(subset=_ADDRESS_KEY)
    # Linking every id at an address to the minimum id there connects them all without generating every pair.
    edges = with_group_aggregates(
        complete_addresses,
        _ADDRESS_KEY,
        {"other": F.min("property_id")},
        spread_by=["property_id"],
    )
    roots = find_component_roots(
        edges.selectExpr("property_id AS node", "other").filter("node <> other")
    )

    cluster_members = checkpoint_dataframe(
        address_counts.groupBy("property_id")
        .agg(F.sum("count").alias("n_sales"))
        .join(roots.withColumnRenamed("node", "property_id"), "property_id", "left")
        .selectExpr(
            "property_id", "coalesce(root, property_id) AS cluster_id", "n_sales"
        )
    )
    aggregates = {"cluster_size": count("*"), "cluster_sales": F.sum("n_sales")}
    return with_group_aggregates(
        cluster_members, ["cluster_id"], aggregates, spread_by=["property_id"]
    ).drop("n_sales")
