"""Analysis of individual sale prices. Missing values in the input sales must already be filled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from deedflow.functions.text import address_label
from deedflow.scaling.quantiles import median, compute_table_quantiles

# Analysis settings: outlier threshold in standard deviations, price band width, number of most expensive sales
# to return, and the factor by which areas are shrunk towards their median.
OUTLIER_DEVIATIONS = 3.0
BAND_WIDTH = 50_000
NUM_TOP_SALES = 5
AREA_DAMPING = 1000


def spread_of(values: str) -> Column:
    """Aggregate a column into a struct of its mean and population standard deviation, for :func:`z_score`.

    The deviation is null if all values are equal, since rounding error could otherwise produce a tiny deviation and
    huge z-scores.
    """
    stddev = when(F.min(values) < F.max(values), stddev_pop(values))
    return struct(avg(values).alias("mean"), stddev.alias("deviation"))


def z_score(values: str, stats: Column) -> Column:
    """Return the number of standard deviations a value lies above the mean, or null if the deviation is null or 0."""
    return try_divide(col(values) - stats["mean"], stats["deviation"])


def is_outlier(z_threshold: float = OUTLIER_DEVIATIONS) -> Column:
    """Return whether the absolute ``z_score`` is at least ``z_threshold``; false if the score is null."""
    return coalesce(F.abs("z_score") >= z_threshold, lit(False))


def with_z_score(sales: DataFrame) -> DataFrame:
    """Add the ``z_score`` of each price relative to all prices."""
    [(stats,)] = sales.agg(spread_of("purchase_price")).collect()
    stats_literal = struct(
        *(
            lit(value).cast("double").alias(name)
            for name, value in stats.asDict().items()
        )
    )
    return sales.withColumn("z_score", z_score("purchase_price", stats_literal))


def find_outliers(
    sales: DataFrame, z_threshold: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Return sales priced at least ``z_threshold`` standard deviations from the mean, with their ``z_score``."""
    return with_z_score(sales).filter(is_outlier(z_threshold))


def with_outlier_count(counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``n_outliers`` to a row of counts: the number of ``sales`` that outlier removal would drop."""
    return counts.withColumn(
        "n_outliers", lit(find_outliers(sales).count()).cast("bigint")
    )


def remove_outliers(
    sales: DataFrame, z_threshold: float = OUTLIER_DEVIATIONS
) -> tuple[DataFrame, int]:
    """Return the sales without outliers, and the number of rows removed."""
    scored_sales = with_z_score(sales)
    return (
        scored_sales.filter(~is_outlier(z_threshold)).drop("z_score"),
        scored_sales.filter(is_outlier(z_threshold)).count(),
    )


def count_price_bands(sales: DataFrame, width: int = BAND_WIDTH) -> DataFrame:
    """Count the sales in each non-empty price band ``band_start <= price < band_end``."""
    bands = sales.groupBy(
        (floor(col("purchase_price") / width) * width).alias("band_start")
    )
    return bands.count().selectExpr(
        "band_start", f"band_start + {width} AS band_end", "count AS n_sales"
    )


def get_most_expensive_sales(sales: DataFrame, n: int = NUM_TOP_SALES) -> DataFrame:
    """Return the top ``n`` sales by price, with ``position`` as the first column. Ties go to the lower ``sale_id``."""
    top_sales = sales.orderBy(desc("purchase_price"), "sale_id").limit(n)
    sort_struct = struct(
        (-col("purchase_price")).alias("rank"), "sale_id", struct("*").alias("sale")
    )
    ranked_sales = top_sales.agg(
        sort_array(collect_list(sort_struct)).alias("top")
    ).select(posexplode("top").alias("at", "entry"))
    return ranked_sales.selectExpr("at + 1 AS position", "entry.sale.*")


def filter_zero_priced(sales: DataFrame) -> DataFrame:
    """Keep sales priced at exactly 0, including those whose missing price was filled with 0."""
    return sales.filter(col("purchase_price") == 0)


def with_scaled_area(sales: DataFrame) -> DataFrame:
    """Add ``area_scaled``, the area shrunk towards the median so that farms do not dwarf flats on a chart."""
    median_area = lit(
        compute_table_quantiles(sales, middle=median("area"))["middle"]
    ).cast("double")
    return sales.withColumn(
        "area_scaled", median_area + (col("area") - median_area) / AREA_DAMPING
    )


def with_chart_columns(sales: DataFrame) -> DataFrame:
    """Add the ``area_scaled`` and ``address_label`` columns needed to chart individual sales."""
    return with_scaled_area(sales).withColumn("address_label", address_label())
