"""Test the physical plan properties that queries need to scale, such as pushdown, pruning and shuffle counts."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import count, spark_partition_id

from deedflow.operators.backfill import backfill_attributes
from deedflow.operators.legal import extract_records_with_descriptions
from deedflow.operators.search import Search
from deedflow.operators.series import (
    daily_medians,
    monthly_median_and_mean,
    monthly_trend,
    with_price_trend,
)
from deedflow.plans.area_report import report_yearly_store
from deedflow.plans.extraction import Extraction
from deedflow.plans.merged_sales import MergedSalesStore
from deedflow.queries import cleaning, downloads, estimates, prices, searches, series
from deedflow.queries.presets import DATE_RULES
from deedflow.settings import MAX_BROADCAST_BYTES
from deedflow.sources.tables import read_table
from deedflow.sources.yearly_store import YearPartitionedStore
from tests.support import (
    column,
    with_read_counter,
    physical_plan,
    session_settings,
    stop,
)


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of every table and checkpoint written during the test."""
    plans = []
    save = DataFrameWriter.save
    checkpoint = type(spark.range(0)).checkpoint

    def recording_save(writer, **options):
        plans.append(physical_plan(writer._df))
        save(writer, **options)

    def recording_checkpoint(df):
        plans.append(physical_plan(df))
        return checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "save", recording_save)
    monkeypatch.setattr(type(spark.range(0)), "checkpoint", recording_checkpoint)
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        yield plans


def get_partition_filters(plans, path):
    """Return the partition filters of every scan of ``path``, asserting that there is at least one scan."""
    filters = re.findall(
        rf"FileScan .*{re.escape(str(path))}.*?PartitionFilters: \[(.*?)\]",
        "\n".join(plans),
    )
    assert filters
    return filters


def test_search_predicates_are_pushed_down_to_scan(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": 2000}):
        plan = physical_plan(searches.area_search(spark, small_dir))
    for predicate in (
        "In(locality",
        "GreaterThanOrEqual(area,100.0)",
        "LessThanOrEqual(contract_date",
        "Not(In(zoning",
    ):
        assert predicate in plan
    assert "Exchange" not in plan


def test_series_scan_is_pruned_to_two_columns(spark, small_dir, stored_plans):
    plan = "\n".join(
        [physical_plan(series.monthly_median_price(spark, small_dir)), *stored_plans]
    )
    assert re.findall(r"sale_history.*ReadSchema: struct<(.*)>", plan) == [
        "contract_date:date,purchase_price:double"
    ]


def test_cleaning_uses_no_python_udfs_and_splits_each_line_once(
    spark, small_dir, stored_plans
):
    plan = "\n".join(
        [physical_plan(cleaning.clean_sale_records(spark, small_dir)), *stored_plans]
    )
    assert not re.search("Python|Arrow|Pandas", plan)
    assert plan.count("split(line") == plan.count("dat_lines.parquet") == 2


@pytest.mark.parametrize(
    ("table", "operator", "passes"),
    [
        (
            "dat_lines",
            lambda lines: extract_records_with_descriptions(lines, ["line_id"]),
            2,
        ),
        ("sale_history", with_price_trend, 2),
        ("sale_history", monthly_trend, 1),
    ],
)
def test_operator_scans_input_expected_number_of_times(
    spark, medium_dir, both_routes, table, operator, passes
):
    source_df = read_table(spark, medium_dir, table)
    counted_df, reads = with_read_counter(source_df)
    operator(counted_df).toArrow()
    assert reads.value == passes * source_df.count()


def test_hot_legal_key_triggers_skew_join(spark, split_everything):
    line = "concat(IF(id % 4 = 0, 'C', 'B'), ';7;', IF(id % 3 = 0, 0, id DIV 8), ';1;;', id, repeat(';', 20)) AS line"
    lines = spark.range(60_000, numPartitions=8).selectExpr("id AS line_id", line)
    small_partition_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.shuffle.partitions": 40,
    }
    with session_settings(spark, small_partition_conf):
        records = extract_records_with_descriptions(lines, ["line_id"])
        assert len(records.toArrow()) == 45_000
        assert "skew=true" in physical_plan(records)


def test_extraction_splits_lines_in_one_pass(spark, small_dir, tmp_path, stored_plans):
    Extraction(spark, str(tmp_path)).run(
        read_table(spark, small_dir, "release_archives"), DATE_RULES
    )
    [split_plan] = [plan for plan in stored_plans if "split(line" in plan]
    assert re.findall(r"StartsWith\(line#\d+, (.);\) THEN split\(line", split_plan) == [
        "C",
        "B",
    ]
    assert split_plan.count("split(line") == 2


def test_skewed_day_is_spread_across_partitions_in_two_scans(spark):
    day = "date_add(DATE '2020-01-01', IF(id % 3 = 0, int(id % 999), 500)) AS contract_date"
    sales, reads = with_read_counter(
        spark.range(90_000).selectExpr(
            "id AS sale_id", day, "1D * id AS purchase_price"
        )
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        counts_df = (
            with_price_trend(sales)
            .groupBy(spark_partition_id())
            .agg(count("trend_price").alias("rows"))
        )
        partition_sizes = column(counts_df, "rows")
    assert reads.value == 2 * 90_000
    assert sum(partition_sizes) == 90_000 - 44 and max(partition_sizes) < 90_000 / 4


@pytest.mark.parametrize(
    "operator", [daily_medians, monthly_trend, monthly_median_and_mean]
)
def test_median_series_does_not_collect_to_driver(
    spark, stored_plans, monkeypatch, operator
):
    day = "date_add(DATE '2020-01-01', int(id % 999)) AS contract_date"
    for action in ("collect", "toArrow"):
        monkeypatch.setattr(type(spark.range(0)), action, stop)
    operator(
        spark.range(2_000_000).selectExpr(day, "1D * (id % 100) AS purchase_price")
    )
    assert len(stored_plans) == 1


def test_small_table_medians_use_one_shuffle(spark, small_dir, stored_plans):
    plan = physical_plan(series.daily_median_price(spark, small_dir))
    assert plan.count("Exchange") == 1 and not stored_plans


def test_rolling_median_sorts_each_window_once(spark, small_dir):
    assert (
        physical_plan(
            monthly_trend(read_table(spark, small_dir, "sale_history"))
        ).count("sort_array(slice(")
        == 2
    )


def test_history_without_hot_keys_loads_with_one_shuffle(
    spark, small_dir, tmp_path, stored_plans
):
    MergedSalesStore(spark, str(tmp_path)).load_history(
        read_table(spark, small_dir, "sale_history")
    )
    assert re.findall(r"Exchange (\w+)", "".join(stored_plans)) == ["rangepartitioning"]


def make_sales_with_null_areas(spark, property_id_expr):
    """Build 60,000 sales, with a null area in every tenth row."""
    day = "date_add(DATE '2020-01-01', int(id % 999)) AS contract_date"
    attributes = (
        "IF(id % 10 = 0, NULL, 1D) AS area",
        "'R2' AS zoning",
        "2771 AS post_code",
    )
    dwelling_key = (
        f"string({property_id_expr}) AS property_id",
        "IF(id < 45000, NULL, '1') AS unit_number",
    )
    return spark.range(60_000, numPartitions=4).selectExpr(
        "id AS sale_id", *dwelling_key, day, *attributes
    )


def test_backfill_shuffles_all_sales_once_and_joins_only_rows_with_nulls(
    spark, stored_plans, capsys
):
    with session_settings(
        spark, {MAX_BROADCAST_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        backfilled = backfill_attributes(make_sales_with_null_areas(spark, "id DIV 3"))
        assert len(backfilled.toArrow()) == 60_000
    backfilled.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", capsys.readouterr().out
    )
    assert [
        (plan.count("Exchange"), plan.count("Sort [")) for plan in stored_plans
    ] == [(1, 1)]
    assert list(map(float, shuffle_row_counts)) == [6_000, 6_000]


def test_backfill_preaggregates_hot_dwelling_by_day(spark, stored_plans):
    backfilled = backfill_attributes(
        make_sales_with_null_areas(spark, "IF(id < 30000, -1, id DIV 3)")
    )
    assert backfilled.where("area IS NULL").isEmpty()
    assert re.search(
        r"Exchange hashpartitioning\(property_id#\d+, \S+, contract_date",
        stored_plans[0],
    )


def test_date_range_report_prunes_year_partitions(
    spark, small_dir, tmp_path, stored_plans
):
    YearPartitionedStore(spark, f"{tmp_path}/years").create(
        read_table(spark, small_dir, "sale_history")
    )
    search = Search(start_date=date(2014, 7, 1), end_date=date(2016, 6, 30))
    report_yearly_store(
        spark, f"{tmp_path}/years", f"{tmp_path}/report", search, date(2024, 3, 4)
    )
    [partition_filter] = get_partition_filters(stored_plans, f"{tmp_path}/years")
    assert re.search(
        r"contract_year#\d+ >= 2014.*contract_year#\d+ <= 2016", partition_filter
    )


def test_release_selection_does_not_read_content_column(spark, small_dir):
    assert "content" not in physical_plan(downloads.release_select(spark, small_dir))


def test_top_sales_avoids_global_sort(spark, small_dir):
    assert "TakeOrderedAndProject" in physical_plan(prices.top_sales(spark, small_dir))


@pytest.mark.parametrize(
    "query", [searches.saved_search_top_sales, estimates.chart_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", physical_plan(query(spark, small_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        series.saved_search_monthly_trend,
        searches.search_filter_funnel,
        prices.price_outliers,
        prices.price_size_points,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(
    spark, small_dir, both_routes, query
):
    assert not re.search("Cartesian|NestedLoop", physical_plan(query(spark, small_dir)))


def test_long_series_avoids_single_partition_sort(spark, small_dir, split_everything):
    plan = physical_plan(series.price_trend(spark, small_dir))
    assert re.search(
        r"Window \[.*avg\(purchase_price#\d+\) windowspecdefinition\(_slice", plan
    )
    assert "SinglePartition" not in plan
