"""Market comparisons across localities, zones, districts and years."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    rank,
    year,
)

from deedflow.functions.calendar import DAYS_PER_YEAR, REPORTING_DELAY_DAYS
from deedflow.functions.coercion import parse_publication_date
from deedflow.functions.general import prevent_inlining
from deedflow.operators.prices import OUTLIER_DEVIATIONS, is_outlier, spread_of, z_score
from deedflow.scaling.joins import lookup_join
from deedflow.scaling.quantiles import Quantile, median, summarise
from deedflow.sources.storage import checkpoint_dataframe

MIN_SALES_FOR_GROWTH = 5
MIN_DAYS_FOR_FIT = 365


def filter_priced_sales(sales: DataFrame, *required_cols: str) -> DataFrame:
    """Keep sales with a contract date, a positive price and non-null ``required_cols``, and add ``contract_year``."""
    not_null_conditions = "".join(
        f" AND {name} IS NOT NULL" for name in ("contract_date", *required_cols)
    )
    return sales.filter(f"purchase_price > 0{not_null_conditions}").withColumn(
        "contract_year", year("contract_date")
    )


def compute_yearly_medians(sales: DataFrame) -> DataFrame:
    """Compute the ``year_median`` price per ``contract_year``. With one row per year, it is always safe to broadcast."""
    return checkpoint_dataframe(
        summarise(sales, ["contract_year"], year_median=median("purchase_price"))
    )


def find_local_outliers(
    sales: DataFrame, z_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find sales whose price, normalised by the yearly median, is an outlier within their locality."""
    priced_sales = filter_priced_sales(sales, "locality")
    normalised_sales = priced_sales.join(
        broadcast(compute_yearly_medians(priced_sales)), "contract_year"
    ).withColumn("relative_price", expr("purchase_price / year_median"))
    locality_stats = checkpoint_dataframe(
        normalised_sales.groupBy("locality").agg(
            spread_of("relative_price").alias("spread")
        )
    )
    return (
        lookup_join(
            normalised_sales,
            locality_stats,
            ["locality"],
            "inner",
            spread_by=["sale_id"],
        )
        .select(
            *sales.columns,
            "relative_price",
            z_score("relative_price", col("spread")).alias("z_score"),
        )
        .filter(is_outlier(z_threshold))
    )


def rank_growth(sales: DataFrame, min_sales: int = MIN_SALES_FOR_GROWTH) -> DataFrame:
    """Rank localities within each year by their year-over-year median price ratio."""
    yearly_stats = summarise(
        filter_priced_sales(sales, "locality"),
        ["locality", "contract_year"],
        n_sales=count("*"),
        median_price=median("purchase_price"),
    ).filter(col("n_sales") >= min_sales)
    previous_year_window = (
        Window.partitionBy("locality").orderBy("contract_year").rangeBetween(-1, -1)
    )
    return (
        yearly_stats.withColumn(
            "previous_median", F.max("median_price").over(previous_year_window)
        )
        .filter("previous_median IS NOT NULL")
        .withColumn("growth_ratio", expr("median_price / previous_median"))
        .withColumn(
            "growth_rank",
            rank().over(
                Window.partitionBy("contract_year").orderBy(desc("growth_ratio"))
            ),
        )
    )


def fit_growth(sales: DataFrame, min_days: int = MIN_DAYS_FOR_FIT) -> DataFrame:
    """Regress log price on time for each locality whose sales span at least ``min_days``.

    Returns the annual growth factor and the fitted price at the latest contract date.
    """
    regressions = (
        filter_priced_sales(sales, "locality")
        .groupBy("locality")
        .agg(
            count("*").alias("n_sales"),
            expr("regr_slope(ln(purchase_price), unix_date(contract_date)) AS per_day"),
            expr("avg(ln(purchase_price)) AS mean_level"),
            expr("avg(unix_date(contract_date)) AS mean_day"),
            F.min("contract_date").alias("first_contract"),
            F.max("contract_date").alias("last_contract"),
        )
    )
    return regressions.filter(
        datediff("last_contract", "first_contract") >= min_days
    ).selectExpr(
        "locality",
        "n_sales",
        f"exp(per_day * {DAYS_PER_YEAR}) AS annual_factor",
        "last_contract",
        "exp(mean_level + per_day * (unix_date(last_contract) - mean_day)) AS fitted_price",
    )


def compute_zone_price_per_sqm(sales: DataFrame, zone_codes: DataFrame) -> DataFrame:
    """Compute quartiles of price per square metre by zone group and year. Unmatched zonings map to ``unknown``."""
    sales_with_rate = (
        filter_priced_sales(sales)
        .filter("area > 0")
        .withColumn("rate", expr("purchase_price / area"))
    )
    zoned_sales = lookup_join(
        sales_with_rate,
        zone_codes.select("zoning", "zone_group"),
        ["zoning"],
        "left",
        spread_by=["sale_id"],
    )
    return summarise(
        zoned_sales.fillna({"zone_group": "unknown"}),
        ["zone_group", "contract_year"],
        n_sales=count("*"),
        rate_p25=Quantile("rate", 0.25),
        rate_median=median("rate"),
        rate_p75=Quantile("rate", 0.75),
    )


def roll_up_districts(sales: DataFrame, districts: DataFrame) -> DataFrame:
    """Compute sale count, total price and median price per ``district_code`` and year, per district, and overall."""
    prices = checkpoint_dataframe(
        sales.selectExpr(
            "district_code", "year(contract_date) AS contract_year", "purchase_price"
        )
    )
    group_cols = ["level", "district_code", "contract_year"]
    stacked_prices = prices.selectExpr(
        f"""stack(3,
            'district_year', district_code, contract_year,
            'district', district_code, NULL,
            'total', NULL, NULL) AS ({", ".join(group_cols)})""",
        "purchase_price",
    )
    totals = summarise(
        stacked_prices,
        group_cols,
        n_sales=count("*"),
        total_price=F.sum("purchase_price"),
        median_price=median("purchase_price"),
    )
    totals_with_names = totals.join(districts, "district_code", "left")
    return totals_with_names.select(
        *group_cols, "district_name", "n_sales", "total_price", "median_price"
    )


def filter_published_sales(sales: DataFrame) -> DataFrame:
    """Keep sales with both a contract date and a publication date, adding the latter as ``published``."""
    dated_sales = sales.filter("contract_date IS NOT NULL").withColumn(
        "published", prevent_inlining(parse_publication_date())
    )
    return dated_sales.filter("published IS NOT NULL")


def compute_reporting_lags(sales: DataFrame) -> DataFrame:
    """Summarise days to publication, days to settlement and the number of late publications per contract year."""
    lags = filter_published_sales(sales).selectExpr(
        "year(contract_date) AS contract_year",
        "datediff(published, contract_date) AS days_to_publish",
        "datediff(settlement_date, contract_date) AS days_to_settle",
    )
    return summarise(
        lags,
        ["contract_year"],
        n_sales=count("*"),
        lag_median=median("days_to_publish"),
        lag_p90=Quantile("days_to_publish", 0.9),
        n_late=count_if(col("days_to_publish") > REPORTING_DELAY_DAYS),
        settlement_median=median("days_to_settle"),
    )
