"""Sketches and samples with known error bounds, for tables where exact aggregation is too expensive."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    hll_sketch_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    xxhash64,
    year,
)

from deedflow.operators.series import filter_dated_sales
from deedflow.scaling.ordered import top_n_per_key

# KLL and HyperLogLog sketch sizes. Typical errors are 0.15% in rank and 0.8% in distinct counts.
QUANTILE_SKETCH_SIZE = 800
DISTINCT_SKETCH_BITS = 14

PRICE_QUANTILES = {"price_p10": 0.1, "price_median": 0.5, "price_p90": 0.9}
TRAILING_YEARS = 5
BUSY_STREET_SHARE = 0.0005
CHART_SALES_PER_YEAR = 200

_STREET_HASH_BUCKETS = 1 << 16


def _by_year(sales: DataFrame) -> DataFrame:
    return filter_dated_sales(sales).withColumn("contract_year", year("contract_date"))


def estimate_price_ranges(sales: DataFrame) -> DataFrame:
    """Estimate the p10, median and p90 price per locality and year, with subtotals for each and a grand total.

    Each price is added to one sketch; subtotals merge the sketches instead of rescanning the sales.
    """
    sketches = (
        _by_year(sales.where("locality IS NOT NULL"))
        .groupBy("locality", "contract_year")
        .agg(
            count("*").alias("n_sales"),
            kll_sketch_agg_double("purchase_price", QUANTILE_SKETCH_SIZE).alias(
                "sketch"
            ),
        )
    )
    merged = sketches.cube("locality", "contract_year").agg(
        expr(
            "array('locality_year', 'locality', 'year', 'total')[int(grouping_id())] AS level"
        ),
        F.sum("n_sales").alias("n_sales"),
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    estimates = {
        name: kll_sketch_get_quantile_double("sketch", lit(quantile))
        for name, quantile in PRICE_QUANTILES.items()
    }
    return merged.withColumns(estimates).select(
        "level", "locality", "contract_year", "n_sales", *estimates
    )


def estimate_traded_properties(sales: DataFrame) -> DataFrame:
    """Estimate distinct properties sold per locality and year with sales, for that year and the trailing five years."""
    sales_with_id = _by_year(
        sales.where("locality IS NOT NULL AND property_id IS NOT NULL")
    )
    # Hash the id first, because the HLL sketch ignores empty strings.
    sketches = sales_with_id.groupBy("locality", "contract_year").agg(
        count("*").alias("n_sales"),
        hll_sketch_agg(xxhash64("property_id"), DISTINCT_SKETCH_BITS).alias("sketch"),
    )
    return (
        sketches.withColumn("age", explode(lit(list(range(TRAILING_YEARS)))))
        .groupBy("locality", expr("contract_year + age AS contract_year"))
        .agg(
            expr("max(n_sales) FILTER (WHERE age = 0) AS n_sales"),
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS properties_year"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS properties_five_years"),
        )
        .where("n_sales IS NOT NULL")
    )


def find_busiest_streets(
    sales: DataFrame, min_share: float = BUSY_STREET_SHARE
) -> DataFrame:
    """Return exact counts for the streets with at least ``min_share`` of all sales that have a street.

    The first pass counts sales in a fixed number of buckets by street hash. A bucket's count is an upper bound for
    each of its streets, so the second pass only counts and shuffles streets in the few buckets that meet the threshold.
    """
    bucket = pmod(xxhash64("locality", "street_name"), lit(_STREET_HASH_BUCKETS))
    bucketed_sales = sales.where(
        "locality IS NOT NULL AND street_name IS NOT NULL"
    ).withColumn("counter", bucket)
    bucket_counts = bucketed_sales.groupBy("counter").count().toArrow().to_pandas()
    total_sales = int(bucket_counts["count"].sum())
    min_count = math.ceil(Fraction(str(min_share)) * total_sales)
    candidate_buckets = bucket_counts.loc[
        bucket_counts["count"] >= min_count, "counter"
    ]
    return (
        bucketed_sales.where(
            f"counter IN ({', '.join(map(str, [-1, *candidate_buckets]))})"
        )
        .groupBy("locality", "street_name")
        .agg(
            count("*").alias("n_sales"),
            lit(total_sales).cast("bigint").alias("total_sales"),
        )
        .where(col("n_sales") >= min_count)
    )


def sample_sales_by_year(
    sales: DataFrame, sample_size: int = CHART_SALES_PER_YEAR, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` sales per year, with a ``weight`` that scales back to the year's count.

    Sales are selected by a hash of their id, so the sample is deterministic for a given table.
    """
    sales_with_year = _by_year(sales)
    sampled = top_n_per_key(
        sales_with_year,
        ["contract_year"],
        [xxhash64(lit(seed), "sale_id"), "sale_id"],
        sample_size,
    )
    weights = sales_with_year.groupBy("contract_year").agg(
        greatest(count("*") / sample_size, lit(1.0)).alias("weight")
    )
    return sampled.join(weights, "contract_year").select(*sales.columns, "weight")
