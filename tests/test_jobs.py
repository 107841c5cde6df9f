"""Tests for the batch jobs and CLI: outputs, failure recovery and reruns.

All sale records are synthetic.
"""

from datetime import date

import pytest

from deedflow.cli import main
from deedflow.operators.search import Search
from deedflow.plans import incremental
from deedflow.plans import refresh as refresh_job
from deedflow.plans.area_report import (
    report_area,
    report_export,
    report_latest_snapshot,
)
from deedflow.plans.extraction import Extraction
from deedflow.plans.merged_sales import MergedSalesStore, split_into_release_batches
from deedflow.plans.monthly_market import MonthlyMarketStore
from deedflow.plans.staging import stage_releases
from deedflow.queries.presets import DATE_RULES, RUN_DATE
from deedflow.queries.stored import UPSERT_WEEKLY_FEED_SQL, locality_monthly_stats_sql
from deedflow.queries.streams import STREAM_OUTLIER_ALERTS_SQL
from deedflow.sources.sales_csv import load_export, read_sales_csv, write_export_lines
from deedflow.sources.snapshots import (
    publish_snapshot,
    read_latest_snapshot,
    list_snapshot_dates,
)
from deedflow.sources.tables import read_table
from tests.support import (
    Stop,
    assert_same_rows,
    column,
    connect_duckdb,
    make_archives_df,
    fail_first_task_attempt,
    physical_plan,
    make_sales_df,
    stop,
    make_zip,
)


def make_sale_line(property_id, day="20230115", price=500_000):
    return f"B;7;{property_id};1;;;;1;MILL LANE;VELMOOR;2771;600;M;{day};;{price};R2;R;RESIDENCE;;;;;D{property_id};"


def legal_line(property_id, text):
    return f"C;7;{property_id};1;x;{text}"


def make_archive(*lines):
    return make_zip({"week.dat": "\n".join(lines)})


RELEASES = {
    "north/2023.zip": make_archive(
        make_sale_line(1),
        make_sale_line(2, "20230301", 700_000),
        make_sale_line(3, "20990101"),
    ),
    "north/2022.zip": b"",
    "north/20240304.zip": make_archive(make_sale_line(4, "20240101")),
}


def list_files(directory):
    return {path for path in directory.rglob("*") if path.is_file()}


def test_extraction_records_rejects_and_counts_and_overwrites_on_rerun(spark, tmp_path):
    extraction = Extraction(spark, str(tmp_path))
    extraction.run(
        make_archives_df(spark, {"north/2020.zip": make_archive(make_sale_line(9))}),
        DATE_RULES,
    )
    extraction.run(make_archives_df(spark, RELEASES), DATE_RULES)
    assert column(extraction.sales(), "property_id", "property_id") == ["1", "2", "4"]
    assert column(spark.read.parquet(extraction.rejects_path), "source_path") == [
        "north/2022.zip"
    ]
    nonzero_counts = {
        name: count for name, count in extraction.totals().items() if count
    }
    assert nonzero_counts == {
        "n_lines": 4,
        "n_current": 4,
        "n_future": 1,
        "n_exported": 3,
    }


def test_task_retries_do_not_drop_or_duplicate_data(spark, tmp_path):
    archives_df = fail_first_task_attempt(make_archives_df(spark, RELEASES))
    stage_releases(archives_df, f"{tmp_path}/data", RUN_DATE)
    staged = {
        f"north/{path.name}": path.read_bytes()
        for path in (tmp_path / "data/north").iterdir()
    }
    assert staged == {
        path: RELEASES[path] for path in ("north/2022.zip", "north/2023.zip")
    }

    extraction = Extraction(spark, f"{tmp_path}/extract")
    extraction.run(archives_df, DATE_RULES)
    assert column(extraction.sales(), "property_id", "property_id") == ["1", "2", "4"]


def test_no_csv_is_written_when_all_rows_are_filtered_out(spark, tmp_path):
    extraction = Extraction(spark, str(tmp_path))
    extraction.run(
        make_archives_df(
            spark, {"north/2020.zip": make_archive(make_sale_line(1, "19800101"))}
        ),
        DATE_RULES,
    )
    assert not (tmp_path / "sales").exists()
    assert extraction.sales().isEmpty()


def test_empty_rerun_removes_stale_csv(spark, tmp_path):
    extraction = Extraction(spark, str(tmp_path))
    extraction.run(make_archives_df(spark, RELEASES), DATE_RULES)
    extraction.run(make_archives_df(spark, {"north/2020.zip": b""}), DATE_RULES)
    assert not list(tmp_path.rglob("*.csv"))


def test_reading_interrupted_extraction_raises(spark, tmp_path, monkeypatch):
    extraction = Extraction(spark, str(tmp_path))
    extraction.run(make_archives_df(spark, RELEASES), DATE_RULES)
    monkeypatch.setattr("deedflow.plans.extraction.export_sales", stop)
    with pytest.raises(Stop):
        extraction.run(
            make_archives_df(
                spark, {"north/2020.zip": make_archive(make_sale_line(9))}
            ),
            DATE_RULES,
        )
    with pytest.raises(RuntimeError, match="No extraction has finished"):
        extraction.sales()


def test_report_views_are_independent_of_partitioning_and_storage_format(
    spark, awkward_dir, tmp_path
):
    lines = read_table(spark, awkward_dir, "export_lines")

    def run_report(n_partitions):
        write_export_lines(
            lines.repartition(n_partitions), f"{tmp_path}/csv{n_partitions}"
        )
        return report_export(
            spark,
            f"{tmp_path}/csv{n_partitions}",
            f"{tmp_path}/report{n_partitions}",
            Search(),
            RUN_DATE,
        )

    baseline, *partitioned_reports = map(run_report, (1, 3, 8))
    publish_snapshot(
        load_export(spark, f"{tmp_path}/csv3").sales.repartition(5),
        f"{tmp_path}/snapshots",
        RUN_DATE,
    )
    partitioned_reports.append(
        report_latest_snapshot(
            spark, f"{tmp_path}/snapshots", f"{tmp_path}/published", Search(), RUN_DATE
        )
    )
    assert (
        len(set(column(baseline["sales"], "sale_id")))
        == baseline["counts"].first().n_kept
    )
    for views in partitioned_reports:
        for name in baseline.keys() - {"malformed_lines"}:
            assert_same_rows(views[name], baseline[name])


def test_report_writes_all_views(spark, tmp_path):
    sales = make_sales_df(
        spark,
        purchase_price=[None, 9e6, 1.0, *[5e5] * 45],
        contract_date=[None, *[date(2024, 1, 1)] * 47],
        locality=["Velmoor", "Velmoor", "Elsewhere", *["Velmoor"] * 45],
        house_number="1",
        street_name="Mill Lane",
    )
    views = report_area(sales, str(tmp_path), Search(localities=["Velmoor"]), RUN_DATE)
    assert {path.name for path in tmp_path.iterdir()} == set(views)
    assert_same_rows(views["counts"], [(48, 960, 47, 1)])
    assert_same_rows(
        views["categories"], [("zoning", None, 47), ("primary_purpose", None, 47)]
    )
    assert column(views["outliers"], "sale_id") == [2]
    assert column(views["zero_price_sales"], "sale_id") == [1]
    assert column(views["top_sales"], "sale_id", "position") == [2, 4, 5, 6, 7]
    assert column(views["price_histogram"], "n_sales", "band_start") == [1, 45, 1]
    assert column(views["sales"], "trend_price", "sale_id") == [None] * 45 + [
        pytest.approx(31e6 / 45),
        5e5,
    ]
    assert set(column(views["sales"], "address_label")) == {"1 Mill Lane, Velmoor"}
    assert_same_rows(views["daily"], [(date(2024, 1, 1), 46, 5e5)])
    assert_same_rows(views["monthly"], [(date(2024, 1, 31), 46, 5e5, None, None, True)])


def test_report_counts_input_rows_when_search_has_no_matches(spark, tmp_path):
    sales = make_sales_df(spark, locality=["Elsewhere"] * 3).drop("sale_id")
    views = report_area(sales, str(tmp_path), Search(localities=["Velmoor"]), RUN_DATE)
    assert_same_rows(views["counts"], [(3, 60, 0, 0)])


def test_refresh_resumes_after_failure_in_any_stage(spark, tmp_path, monkeypatch):
    stages = [
        (refresh_job, "stage_releases"),
        (Extraction, "run"),
        (refresh_job, "publish_snapshot"),
        (refresh_job, "report_area"),
    ]
    stage_calls = []

    def fail_once(name, run_stage):
        def wrapper(*args):
            stage_calls.append(name)
            result = run_stage(*args)
            return result if stage_calls.count(name) > 1 else stop()

        return wrapper

    for target, name in stages:
        monkeypatch.setattr(target, name, fail_once(name, getattr(target, name)))
    refresh_args = (
        make_archives_df(spark, RELEASES),
        str(tmp_path),
        Search(),
        DATE_RULES,
    )
    for _ in stages:
        with pytest.raises(Stop):
            refresh_job.refresh(*refresh_args)
    monthly = refresh_job.refresh(*refresh_args)

    assert stage_calls == [name for _, name in stages for _ in range(2)]
    assert column(monthly, "median_price", "month_end") == [500_000, None, 700_000]
    assert list_snapshot_dates(spark, f"{tmp_path}/snapshots") == [RUN_DATE]
    assert read_latest_snapshot(spark, f"{tmp_path}/snapshots").count() == 2

    monkeypatch.setattr(refresh_job, "stage_releases", stop)
    with pytest.raises(Stop):
        refresh_job.refresh(*refresh_args)


def test_incremental_extraction_recovers_from_failure_and_skips_processed_archives(
    spark, tmp_path, monkeypatch
):
    descriptions = legal_line(1, "OLD"), legal_line(2, "STAYS"), legal_line(3, "EARLY")
    initial_archives = {
        "m/2021.zip": make_archive(make_sale_line(1), make_sale_line(2), *descriptions)
    }
    new_archives = {
        "z/2022.zip": make_archive(legal_line(1, "NEW"), make_sale_line(3)),
        "a/2020.zip": make_archive(legal_line(2, "LOSES")),
        "a/2019.zip": b"",
    }
    all_archives_df = make_archives_df(spark, initial_archives | new_archives)
    extraction = incremental.IncrementalExtraction(spark, str(tmp_path))
    assert extraction.run(make_archives_df(spark, initial_archives), DATE_RULES) == 1

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(extraction.manifest, "write", stop)
        extraction.run(all_archives_df, DATE_RULES)
    assert column(extraction.sales(), "legal_description", "property_id") == [
        "OLD",
        "STAYS",
    ]

    assert extraction.run(all_archives_df, DATE_RULES) == 3
    assert column(extraction.sales(), "legal_description", "property_id") == [
        "NEW",
        "STAYS",
        "EARLY",
    ]
    assert column(extraction.rejects(), "run_no") == [2]

    files_before = list_files(tmp_path)
    monkeypatch.setattr(incremental, "unpack", stop)
    assert extraction.run(all_archives_df, DATE_RULES) == 0
    assert list_files(tmp_path) == files_before


def test_reingesting_changed_archives_matches_full_extraction(spark, tmp_path):
    unchanged = {
        "a/2020.zip": make_archive(
            make_sale_line(1),
            make_sale_line(2),
            make_sale_line(3),
            legal_line(1, "RETURNS"),
        )
    }
    retracted_lines = (
        legal_line(1, "GOES"),
        legal_line(2, "GOES TOO"),
        legal_line(3, "OLD"),
        make_sale_line(4),
    )
    original = unchanged | {
        "b/2021.zip": b"",
        "c/2022.zip": make_archive(*retracted_lines),
    }
    corrected = unchanged | {
        "b/2021.zip": make_archive(make_sale_line(5)),
        "c/2022.zip": make_archive("", "", legal_line(3, "NEW")),
    }
    incremental_extraction = incremental.IncrementalExtraction(
        spark, f"{tmp_path}/stored"
    )
    assert [
        incremental_extraction.run(make_archives_df(spark, files), DATE_RULES)
        for files in (original, corrected, corrected)
    ] == [3, 2, 0]

    full_extraction = Extraction(spark, f"{tmp_path}/full")
    full_extraction.run(make_archives_df(spark, corrected), DATE_RULES)
    assert column(full_extraction.sales(), "legal_description", "property_id") == [
        "RETURNS",
        None,
        "NEW",
        None,
    ]
    assert_same_rows(
        incremental_extraction.sales().select(full_extraction.sales().columns),
        full_extraction.sales(),
    )
    assert incremental_extraction.rejects().isEmpty()
    assert column(incremental_extraction.describe(), "run_no", "source_path") == [
        1,
        2,
        2,
    ]


def test_compaction_skips_uncommitted_run_and_retains_fallback_legal_lines(
    spark, tmp_path, monkeypatch
):
    def make_input_df(*lines):
        unchanged = make_archive(
            make_sale_line(1),
            make_sale_line(2),
            legal_line(1, "LOSES"),
            legal_line(1, "RETURNS"),
        )
        return make_archives_df(
            spark, {"a/2020.zip": unchanged, "b/2021.zip": make_archive(*lines)}
        )

    def get_descriptions():
        return column(extraction.sales(), "legal_description", "property_id")

    extraction = incremental.IncrementalExtraction(spark, str(tmp_path))
    extraction.compact()
    extraction.run(
        make_input_df(
            legal_line(1, "GOES"), legal_line(2, "GOES TOO"), make_sale_line(3)
        ),
        DATE_RULES,
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(extraction.manifest, "write", stop)
        extraction.run(
            make_input_df(legal_line(2, "NEVER TAKEN"), make_sale_line(9)), DATE_RULES
        )
    extraction.compact()
    assert get_descriptions() == ["GOES", "GOES TOO", None]

    extraction.run(make_input_df(), DATE_RULES)
    assert get_descriptions() == ["RETURNS", None]
    extraction.compact()
    assert get_descriptions() == ["RETURNS", None]
    assert "Join" not in physical_plan(extraction.sales())
    assert column(
        spark.read.parquet(f"{tmp_path}/legal_lines/compacted/batch=2"),
        "legal_description",
    ) == ["RETURNS"]

    files_before = list_files(tmp_path)
    extraction.compact()
    assert list_files(tmp_path) == files_before


def test_merge_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    history, feed = (
        read_table(spark, awkward_dir, name) for name in ("sale_history", "weekly_feed")
    )
    sales_store = MergedSalesStore(spark, f"{tmp_path}/sales")
    market_store = MonthlyMarketStore(spark, f"{tmp_path}/months", sales_store)
    oldest_batch, middle_batch, newest_batch = split_into_release_batches(feed, 3)
    sales_store.load_history(history)
    sales_store.merge(middle_batch)
    market_store.refresh()
    sales_store.merge(oldest_batch)
    sales_store.table.compact()
    market_store.compact()
    for batch in (newest_batch, feed):
        sales_store.load_history(history)
        sales_store.merge(batch)
    market_store.refresh()
    market_store.refresh()

    conn = connect_duckdb(awkward_dir)
    assert sales_store.table.log.read_last().isEmpty()
    assert_same_rows(sales_store.read(), conn.sql(UPSERT_WEEKLY_FEED_SQL))
    assert_same_rows(
        market_store.read(),
        conn.sql(locality_monthly_stats_sql(UPSERT_WEEKLY_FEED_SQL)),
    )


def test_individual_cli_commands_match_refresh(spark, tmp_path, capsys):
    for path, content in RELEASES.items():
        (tmp_path / "mirror" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "mirror" / path).write_bytes(content)

    def run_cli(command, source, target, *options):
        main(
            [
                command,
                f"{tmp_path}/{source}",
                f"{tmp_path}/{target}",
                "--run-date",
                "2024-03-04",
                *options,
            ]
        )

    search_args = (
        "--localities",
        "Velmoor",
        "Ashkettle",
        "--price-max",
        "600000",
        "--start-date",
        "2023-01-01",
    )
    run_cli("stage", "mirror", "data")
    assert "40 due releases are missing" in capsys.readouterr().out
    run_cli("extract", "data/north", "extract", "--flat")
    run_cli("publish", "extract/sales", "snapshots")
    run_cli("publish", "extract", "snapshots", "--run-date", "2024-02-26")
    main(["changes", f"{tmp_path}/snapshots", f"{tmp_path}/changes"])
    main(["store", f"{tmp_path}/extract", f"{tmp_path}/years"])
    run_cli("report", "snapshots", "report", *search_args)
    run_cli("report", "years", "report_of_years", *search_args)
    run_cli("refresh", "mirror", "whole", *search_args)
    run_cli("ingest", "mirror", "stored", "--keep-future", "--compact", "--export")

    monthly = spark.read.parquet(f"{tmp_path}/report/monthly")
    assert column(monthly, "median_price") == [500_000]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/whole/report/monthly"), monthly)
    assert_same_rows(spark.read.parquet(f"{tmp_path}/report_of_years/monthly"), monthly)
    assert spark.read.parquet(f"{tmp_path}/changes").isEmpty()
    assert read_sales_csv(spark, [f"{tmp_path}/stored/export"]).count() == 4


def test_curation_backfills_before_allocating_prices_and_overwrites_on_rerun(
    spark, tmp_path
):
    def make_joint_sale_line(property_id, area, price):
        return (
            make_sale_line(property_id, price=price)
            .replace(";600;", f";{area};")
            .replace(f";D{property_id};", ";JOINT;")
        )

    (tmp_path / "north").mkdir()
    (tmp_path / "north/2021.zip").write_bytes(b"")
    (tmp_path / "north/2022.zip").write_bytes(
        make_archive(
            make_sale_line(1, "20100101"),
            make_joint_sale_line(1, 999, 1),
            make_joint_sale_line(2, 200, 1),
        )
    )
    main(["curate", f"{tmp_path}/north", f"{tmp_path}/curated", "--flat"])
    (tmp_path / "north/2023.zip").write_bytes(
        make_archive(
            make_joint_sale_line(1, "", 800_000), make_joint_sale_line(2, 200, 800_000)
        )
    )
    main(["curate", f"{tmp_path}/north", f"{tmp_path}/curated", "--flat"])
    curated = spark.read.parquet(f"{tmp_path}/curated/sales")
    assert_same_rows(
        curated.selectExpr(
            "right(source_path, 8)",
            "line_no",
            "n_copies",
            "n_filled",
            "area",
            "allocated_price",
        ),
        [
            ("2022.zip", 1, 1, 0, 600.0, 5e5),
            ("2023.zip", 1, 2, 1, 600.0, 6e5),
            ("2023.zip", 2, 2, 0, 200.0, 2e5),
        ],
    )
    assert column(spark.read.parquet(f"{tmp_path}/curated/rejects"), "source_path") == [
        "north/2021.zip"
    ]


def test_merge_stream_and_query_cli_commands(spark, small_dir, tmp_path):
    feed_path, history_path = (
        f"{small_dir}/{name}.parquet" for name in ("weekly_feed", "sale_history")
    )
    main(
        [
            "merge",
            feed_path,
            f"{tmp_path}/merged",
            "--history",
            history_path,
            "--changes",
            f"{tmp_path}/changes",
            "--compact",
        ]
    )
    main(
        [
            "stream",
            "outlier-alerts",
            small_dir,
            f"{tmp_path}/stream",
            "--run-date",
            "2024-03-04",
        ]
    )
    main(["query", small_dir, str(tmp_path), "top_sales"])

    conn = connect_duckdb(small_dir)
    assert_same_rows(
        MergedSalesStore(spark, f"{tmp_path}/merged/sales").read(),
        conn.sql(UPSERT_WEEKLY_FEED_SQL),
    )
    expected_changes = conn.sql(
        f"SELECT row_id FROM ({UPSERT_WEEKLY_FEED_SQL}) WHERE action <> 'kept'"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/changes").select("row_id"), expected_changes
    )
    alerts = spark.read.parquet(f"{tmp_path}/stream/alerts").drop("batch")
    assert_same_rows(alerts, conn.sql(STREAM_OUTLIER_ALERTS_SQL))
    assert spark.read.parquet(f"{tmp_path}/top_sales").count() == 5
