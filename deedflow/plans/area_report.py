"""Area report job: compute all price views for one buyer's search and write each as a Parquet table."""

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit

from deedflow.operators.prices import (
    with_chart_columns,
    count_price_bands,
    get_most_expensive_sales,
    is_outlier,
    with_z_score,
    filter_zero_priced,
)
from deedflow.operators.search import (
    Search,
    count_categories,
    fill_missing,
    build_search_count_aggregates,
    search_sales,
)
from deedflow.operators.series import (
    mark_provisional,
    compute_price_stats,
    count_price_frequencies,
    with_price_trend,
    with_trends,
)
from deedflow.operators.versions import with_content_ids
from deedflow.session import run_concurrently
from deedflow.sources.sales_csv import LoadedExport, load_export
from deedflow.sources.snapshots import read_snapshots, list_snapshot_dates
from deedflow.sources.storage import ScratchFolder, materialize, write_table
from deedflow.sources.yearly_store import YearPartitionedStore


def report_area(
    sales: DataFrame, output_dir: str, search: Search, run_date: date
) -> dict[str, DataFrame]:
    """Scan ``sales`` once, write each view of the search to a subdirectory of ``output_dir``, and return them by name.

    ``sale_id`` breaks ties. If absent, it is derived from row content, so no view depends on the storage layout.
    """
    counts = Observation()
    with ScratchFolder(sales.sparkSession, "report"):
        matches = materialize(
            search_sales(
                sales.observe(counts, *build_search_count_aggregates(search)), search
            ),
            "found",
        )
        return _write_views(matches, counts, output_dir, run_date)


def report_export(
    spark: SparkSession,
    csv_path: str,
    output_dir: str,
    search: Search,
    run_date: date,
    *,
    loose: bool = False,
) -> dict[str, DataFrame]:
    """Build the :func:`report_area` views from CSV via :func:`load_export`. Bad lines go to ``malformed_lines``."""
    counts, is_sale = Observation(), isnull("line")
    lines = load_export(spark, csv_path, loose=loose).lines.observe(
        counts, *build_search_count_aggregates(search, is_sale)
    )
    with ScratchFolder(spark, "report"):
        filtered_export = LoadedExport(
            materialize(lines.filter(~is_sale | search.condition()), "wanted")
        )
        return _write_views(
            filtered_export.sales,
            counts,
            output_dir,
            run_date,
            malformed_lines=filtered_export.malformed,
        )


def report_latest_snapshot(
    spark: SparkSession, location: str, output_dir: str, search: Search, run_date: date
) -> dict[str, DataFrame]:
    """Run :func:`report_area` on the latest complete snapshot. An extra ``snapshot`` view records its date."""
    latest_dates = list_snapshot_dates(spark, location)[-1:]
    views = report_area(
        read_snapshots(spark, location, latest_dates).drop("snapshot_date"),
        output_dir,
        search,
        run_date,
    )
    snapshot = spark.createDataFrame(
        pa.table({"snapshot_date": pa.array(latest_dates, pa.date32())})
    )
    return views | {"snapshot": write_table(snapshot, f"{output_dir}/snapshot")}


def report_yearly_store(
    spark: SparkSession, location: str, output_dir: str, search: Search, run_date: date
) -> dict[str, DataFrame]:
    """Run :func:`report_area` on a :class:`YearPartitionedStore`, pruning partitions outside the search's dates."""
    sales = YearPartitionedStore(spark, location).read(
        search.start_date, search.end_date
    )
    return report_area(sales.drop("contract_year"), output_dir, search, run_date)


def _build_sale_level_views(
    filled_sales: DataFrame, counts: Mapping[str, int]
) -> dict[str, DataFrame]:
    scored = with_z_score(filled_sales)
    outliers = scored.filter(is_outlier())
    chart_data = with_chart_columns(
        scored.withColumn("is_outlier", is_outlier()).drop("z_score")
    )
    count_cols = (
        lit(count).cast("bigint").alias(name) for name, count in counts.items()
    )
    return {
        "sales": with_price_trend(chart_data).unionByName(
            chart_data.filter("contract_date IS NULL"), allowMissingColumns=True
        ),
        "outliers": outliers,
        "counts": outliers.agg(*count_cols, F.count("*").alias("n_outliers")),
    }


def _build_time_series_views(
    filled_sales: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Build the monthly and daily series from a single frequency table of daily prices."""
    frequencies = count_price_frequencies(
        filled_sales, ["month_end"], finer=["contract_date"]
    )
    monthly = mark_provisional(
        with_trends(compute_price_stats(frequencies, ["month_end"])), run_date
    )
    return {
        "monthly": monthly,
        "daily": compute_price_stats(frequencies, ["contract_date"]),
    }


def _write_views(
    matches: DataFrame,
    counts: Observation,
    output_dir: str,
    run_date: date,
    **extra_views: DataFrame,
) -> dict[str, DataFrame]:
    spark = matches.sparkSession
    matches = matches if "sale_id" in matches.columns else with_content_ids(matches)
    filled_sales = fill_missing(matches)

    def build_basic_views() -> dict[str, DataFrame]:
        return extra_views | {
            "categories": count_categories(matches),
            "zero_price_sales": filter_zero_priced(filled_sales),
            "top_sales": get_most_expensive_sales(filled_sales),
            "price_histogram": count_price_bands(filled_sales),
        }

    def build_and_write(
        build_views: Callable[[], dict[str, DataFrame]],
    ) -> dict[str, DataFrame]:
        views = build_views()
        jobs = [
            partial(write_table, view, f"{output_dir}/{name}")
            for name, view in views.items()
        ]
        return dict(zip(views, run_concurrently(spark, jobs)))

    builders = partial(_build_sale_level_views, filled_sales, counts.get), partial(
        _build_time_series_views, filled_sales, run_date
    )
    results = run_concurrently(
        spark,
        [
            partial(build_and_write, builder)
            for builder in (*builders, build_basic_views)
        ],
    )
    return {name: view for result in results for name, view in result.items()}
