"""Queries for approximate aggregates with known error bounds and for fitted models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedflow.models.forecast import backtest_forecast
from deedflow.models.indices import fit_repeat_sales_index, fit_street_premiums
from deedflow.models.non_market import (
    compute_market_only_medians,
    score_non_market_sales,
)
from deedflow.models.nowcast import nowcast_volume
from deedflow.models.segments import segment_localities
from deedflow.operators.estimates import (
    find_busiest_streets,
    estimate_price_ranges,
    estimate_traded_properties,
    sample_sales_by_year,
)
from deedflow.plans.valuation import find_vacant_land, price_new_sales
from deedflow.queries.presets import RUN_DATE
from deedflow.queries.searches import filled_sales
from deedflow.sources.storage import new_scratch_path
from deedflow.sources.tables import read_table, read_table_repartitioned

# Models train only on data available at these cutoff dates, so later sales can serve as a holdout set.
VACANT_LAND_TRAIN_CUTOFF = date(2020, 1, 1)
FORECAST_ORIGIN = date(2022, 6, 30)
NOWCAST_DATE = date(2019, 12, 31)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quantiles per locality and year, with subtotals, to within 1% rank error."""
    return estimate_price_ranges(filled_sales(spark, data_dir))


def approx_distinct_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct properties sold in each locality, per year and over five years."""
    return estimate_traded_properties(read_table(spark, data_dir, "sale_history"))


def approx_busiest_streets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the streets that account for at least 1 in 2,000 sales (heavy hitters), without counting every street."""
    return find_busiest_streets(read_table(spark, data_dir, "sale_history"))


def chart_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible stratified sample of 200 sales per year for plotting, weighted to recover the totals."""
    return sample_sales_by_year(
        filled_sales(spark, data_dir).select(
            "sale_id", "contract_date", "purchase_price"
        )
    )


def street_price_premiums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each street's price premium, controlling for the year of sale."""
    return fit_street_premiums(read_table(spark, data_dir, "sale_history"))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yearly repeat-sales price index, which is unaffected by changes in the mix of dwellings sold."""
    return fit_repeat_sales_index(read_table(spark, data_dir, "sale_history"))


def offer_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a price model on the sale history and predict a fair price for each newly published sale."""
    history_df = read_table(spark, data_dir, "sale_history")
    feed_df = read_table(spark, data_dir, "weekly_feed")
    return price_new_sales(
        history_df,
        feed_df,
        new_scratch_path(spark, "fair_prices"),
        baseline_year=RUN_DATE.year - 1,
    )


def vacant_land_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a vacant land classifier so that archived sales, which lack a purpose field, can also be searched."""
    sales_df = read_table(spark, data_dir, "sale_history")
    return find_vacant_land(
        sales_df, new_scratch_path(spark, "vacant_land"), VACANT_LAND_TRAIN_CUTOFF
    )


def non_market_sale_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each sale is a gift, partial interest or price typo, so it can be excluded from medians."""
    return score_non_market_sales(
        read_table_repartitioned(spark, data_dir, "sale_history")
    )


def market_only_monthly_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the change in each monthly median after excluding non-market sales and splitting multi-property dealings."""
    return compute_market_only_medians(non_market_sale_scores(spark, data_dir))


def locality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster localities into six market segments so that a buyer can find similar areas."""
    return segment_localities(read_table(spark, data_dir, "sale_history"))


def monthly_median_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each locality's monthly median price for the 12 months from July 2022, alongside the actuals."""
    return backtest_forecast(
        read_table(spark, data_dir, "sale_history"), FORECAST_ORIGIN
    )


def provisional_volume_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast the final sales volume for H2 2019 from data published by year end, alongside the actuals."""
    return nowcast_volume(read_table(spark, data_dir, "sale_history"), NOWCAST_DATE)
