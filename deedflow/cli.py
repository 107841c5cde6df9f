"""Command-line interface with one subcommand per job."""

import argparse
import logging
import posixpath
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.cleaning import MIN_CONTRACT_DATE, DateRules
from deedflow.operators.records import ALPHANUMERIC_TAG_PATTERN, LETTER_TAG_PATTERN
from deedflow.operators.search import CRITERIA, Rule, Search
from deedflow.operators.versions import with_content_ids
from deedflow.plans.area_report import (
    report_area,
    report_export,
    report_latest_snapshot,
    report_yearly_store,
)
from deedflow.plans.curation import curate_archives
from deedflow.plans.extraction import Extraction
from deedflow.plans.incremental import IncrementalExtraction
from deedflow.plans.merged_sales import MergedSalesStore
from deedflow.plans.monthly_market import MonthlyMarketStore
from deedflow.plans.refresh import refresh
from deedflow.plans.snapshot_changes import compare_snapshots
from deedflow.plans.staging import stage_releases
from deedflow.queries import all_queries
from deedflow.schema import SALE_FIELDS
from deedflow.session import build_session
from deedflow.sources.raw_files import list_files
from deedflow.sources.sales_csv import export_sales, read_sales_csv
from deedflow.sources.snapshots import publish_snapshot, list_snapshot_dates
from deedflow.sources.storage import exists, write_table
from deedflow.sources.tables import read_table, stream_table
from deedflow.sources.yearly_store import YearPartitionedStore
from deedflow.streaming.alerts import OutlierAlerts, SearchAlerts
from deedflow.streaming.ingest import ArchiveIngest, FeedIngest, LegalDescriptionJoin
from deedflow.streaming.markets import (
    LateReportCounts,
    LocalityTrend,
    MonthlyMarketStream,
)

_MONTHS_SHOWN = 12
_BASELINE_YEARS = 3
_SALES_INPUT_HELP = (
    "the output folder of an extraction, exported CSV files or a .parquet table"
)
_TYPE_PARSERS = {"int": int, "double": float, "date": date.fromisoformat}
_RULE_LABELS = {
    Rule.ONE_OF: "one of",
    Rule.NONE_OF: "none of",
    Rule.AT_LEAST: "at least",
    Rule.AT_MOST: "at most",
}

# Maps each streaming job name to its class and source table.
_STREAMING_JOBS = {
    "archives": (ArchiveIngest, "release_archives"),
    "legal": (LegalDescriptionJoin, "dat_lines"),
    "feed": (FeedIngest, "weekly_feed"),
    "market": (MonthlyMarketStream, "weekly_feed"),
    "trend": (LocalityTrend, "weekly_feed"),
    "late-reports": (LateReportCounts, "weekly_feed"),
    "search-alerts": (SearchAlerts, "weekly_feed"),
    "outlier-alerts": (OutlierAlerts, "weekly_feed"),
}


def _list_source_files(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.source.endswith(".parquet"):
        return spark.read.parquet(args.source)
    parent, name = posixpath.split(args.source.rstrip("/"))
    return (
        list_files(spark, parent or ".", [name])
        if args.flat
        else list_files(spark, args.source)
    )


def _build_date_rules(args: argparse.Namespace) -> DateRules:
    return DateRules(
        args.run_date,
        args.earliest,
        drop_future=not args.keep_future,
        drop_early=not args.keep_early,
    )


def _build_search(args: argparse.Namespace) -> Search:
    return Search(
        **{
            criterion.setting: getattr(args, criterion.setting)
            for criterion in CRITERIA
        }
    )


def _show_recent_months(monthly_df: DataFrame) -> None:
    monthly_df.orderBy("month_end", ascending=False).show(_MONTHS_SHOWN)


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the releases that are due into the data folders."""
    coverage_df = stage_releases(
        _list_source_files(spark, args), args.target, args.run_date
    )
    missing_df = coverage_df.filter("n_files = 0").select("folder", "release_name")
    print(f"{missing_df.count()} due releases are missing")
    missing_df.orderBy("folder", "release_name").show(truncate=False)


def _run_extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract clean sales from archives to CSV, along with tables of rejected records and row counts."""
    archived_tag_pattern = (
        ALPHANUMERIC_TAG_PATTERN if args.digit_tags else LETTER_TAG_PATTERN
    )
    Extraction(spark, args.output).run(
        _list_source_files(spark, args), _build_date_rules(args), archived_tag_pattern
    )


def _run_curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build a deduplicated sales table from archives, filling missing values and splitting joint prices."""
    curate_archives(
        _list_source_files(spark, args), args.output, _build_date_rules(args)
    )


def _read_clean_sales(spark: SparkSession, path: str) -> DataFrame:
    if path.endswith(".parquet"):
        return spark.read.parquet(path)
    extraction = Extraction(spark, path)
    return (
        extraction.sales()
        if exists(spark, extraction.status_path)
        else read_sales_csv(spark, [path])
    )


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the clean sales table as a compressed snapshot for the run date."""
    publish_snapshot(_read_clean_sales(spark, args.sales), args.location, args.run_date)


def _run_changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the sales added, corrected and withdrawn between two snapshots."""
    dates = args.dates or list_snapshot_dates(spark, args.location)[-2:]
    if len(dates) < 2:
        raise SystemExit(f"{args.location} holds fewer than two snapshots.")
    write_table(compare_snapshots(spark, args.location, *dates), args.output).groupBy(
        "change"
    ).count().show()


def _run_store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the clean sales table partitioned by contract year, or overwrite a single year's partition."""
    sales_df = _read_clean_sales(spark, args.sales)
    store = YearPartitionedStore(spark, args.location)
    sales_df = sales_df if "sale_id" in sales_df.columns else with_content_ids(sales_df)
    if args.year:
        store.replace_year(sales_df, args.year)
    else:
        store.create(sales_df)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Filter sales by the search criteria and write all price views."""
    report_args = args.output, _build_search(args), args.run_date
    if exists(spark, f"{args.sales}/attempt=*"):
        raise SystemExit(
            "Name the folder of all snapshots for the newest one, or one attempt of this day."
        )
    if exists(spark, f"{args.sales}/snapshot_date=*"):
        views = report_latest_snapshot(spark, args.sales, *report_args)
    elif exists(spark, f"{args.sales}/contract_year=*"):
        views = report_yearly_store(spark, args.sales, *report_args)
    elif args.sales.endswith(".parquet") or exists(
        spark, Extraction(spark, args.sales).status_path
    ):
        views = report_area(_read_clean_sales(spark, args.sales), *report_args)
    else:
        views = report_export(spark, args.sales, *report_args, loose=args.loose)
    _show_recent_months(views["monthly"])


def _run_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stage, extract, publish and report in a single resumable run."""
    _show_recent_months(
        refresh(
            _list_source_files(spark, args),
            args.folder,
            _build_search(args),
            _build_date_rules(args),
        )
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Incrementally extract unprocessed archives into a stored table."""
    extraction = IncrementalExtraction(spark, args.folder)
    extraction.run(_list_source_files(spark, args), _build_date_rules(args))
    if args.compact:
        extraction.compact()
    if args.export:
        export_sales(extraction.sales(), f"{args.folder}/export")


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge weekly feed rows into the stored sales table and refresh its monthly medians."""
    sales_store = MergedSalesStore(spark, f"{args.folder}/sales")
    if args.history:
        sales_store.load_history(spark.read.parquet(args.history))
    sales_store.merge(spark.read.parquet(args.feed))
    if args.changes:
        write_table(
            sales_store.changes(sales_store.table.log.batches()[-1:]), args.changes
        )
    market_store = MonthlyMarketStore(spark, f"{args.folder}/months", sales_store)
    market_store.refresh()
    if args.compact:
        sales_store.table.compact()
        market_store.compact()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the data that has arrived since its last run."""
    job_class, source_table = _STREAMING_JOBS[args.job]
    job_args = []
    if job_class is ArchiveIngest:
        job_args = [DateRules(args.run_date)]
    elif job_class is SearchAlerts:
        job_args = [read_table(spark, args.tables, "saved_searches")]
    elif job_class is OutlierAlerts:
        job_args = [
            read_table(spark, args.tables, "sale_history"),
            date(args.run_date.year - _BASELINE_YEARS, 1, 1),
        ]
    job = job_class(spark, args.folder, *job_args)
    job.catch_up(stream_table(spark, args.tables, source_table))
    if args.compact:
        job.compact()


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run predefined queries with their preset settings and write each result as Parquet."""
    for name in args.names:
        write_table(all_queries()[name](spark, args.tables), f"{args.output}/{name}")


def _add_compact_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--compact",
        action="store_true",
        help="afterwards condense the stored batches into one",
    )


def _add_source_options(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "source",
        help="a folder of download folders, or a .parquet table of files with their content",
    )
    command.add_argument(
        "--flat",
        action="store_true",
        help="the source is itself the one download folder",
    )


def _add_run_date_option(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )


def _add_date_rule_options(command: argparse.ArgumentParser) -> None:
    _add_run_date_option(command)
    group = command.add_argument_group("contract dates")
    group.add_argument(
        "--earliest",
        type=date.fromisoformat,
        default=MIN_CONTRACT_DATE,
        help="default: %(default)s",
    )
    group.add_argument(
        "--keep-early",
        action="store_true",
        help="keep sales dated before the earliest date",
    )
    group.add_argument(
        "--keep-future",
        action="store_true",
        help="keep sales that are undated or after the run date",
    )


def _add_search_options(command: argparse.ArgumentParser) -> None:
    group = command.add_argument_group("search")
    column_types = {field.name: field.type for field in SALE_FIELDS}
    for setting, column, rule in CRITERIA:
        parse_kwargs = (
            {"nargs": "+"}
            if column_types[column] == "string"
            else {"type": _TYPE_PARSERS[column_types[column]]}
        )
        option = "--" + setting.replace("_", "-")
        group.add_argument(
            option,
            metavar="VALUE",
            help=f"{column} is {_RULE_LABELS[rule]} VALUE",
            **parse_kwargs,
        )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deedflow", description="Jobs for bulk property-sale records."
    )
    subparsers = parser.add_subparsers(title="commands", dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., None], *option_adders: Callable[..., None]
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_options in option_adders:
            add_options(command)
        return command

    command = add_command(
        "stage", _run_stage, _add_source_options, _add_run_date_option
    )
    command.add_argument("target", help="the folder of the data folders")

    command = add_command(
        "extract", _run_extract, _add_source_options, _add_date_rule_options
    )
    command.add_argument("output", help="receives sales, rejects and stage_counts")
    command.add_argument(
        "--digit-tags",
        action="store_true",
        help="also read archived sales tagged like REGNET1",
    )

    command = add_command(
        "curate", _run_curate, _add_source_options, _add_date_rule_options
    )
    command.add_argument("output", help="receives sales and rejects")

    command = add_command("publish", _run_publish, _add_run_date_option)
    command.add_argument("sales", help=_SALES_INPUT_HELP)
    command.add_argument("location", help="the folder of snapshots")

    command = add_command("changes", _run_changes)
    command.add_argument("location", help="the folder of snapshots")
    command.add_argument("output", help="receives the changes")
    command.add_argument(
        "--dates",
        nargs=2,
        type=date.fromisoformat,
        help="old and new; default: the last two",
    )

    command = add_command("store", _run_store)
    command.add_argument("sales", help=_SALES_INPUT_HELP)
    command.add_argument("location", help="the folder of the years")
    command.add_argument(
        "--year", type=int, help="replace only this year of an existing store"
    )

    command = add_command(
        "report", _run_report, _add_run_date_option, _add_search_options
    )
    command.add_argument(
        "sales", help=f"a folder of snapshots, a yearly store, {_SALES_INPUT_HELP}"
    )
    command.add_argument("output", help="receives one table per view")
    command.add_argument(
        "--loose",
        action="store_true",
        help="CSV from another tool: optional quotes, line breaks",
    )

    command = add_command(
        "refresh",
        _run_refresh,
        _add_source_options,
        _add_date_rule_options,
        _add_search_options,
    )
    command.add_argument("folder", help="receives the outputs of all stages")

    command = add_command(
        "ingest",
        _run_ingest,
        _add_source_options,
        _add_date_rule_options,
        _add_compact_option,
    )
    command.add_argument("folder", help="holds the manifest and the stored table")
    command.add_argument(
        "--export",
        action="store_true",
        help="also write the whole table as CSV to FOLDER/export",
    )

    command = add_command("merge", _merge, _add_compact_option)
    command.add_argument("feed", help="a Parquet table of feed rows")
    command.add_argument("folder", help="holds the tables sales and months")
    command.add_argument(
        "--history", help="a Parquet table of sales with which to start a new table"
    )
    command.add_argument(
        "--changes",
        help="receives the versions that came into force, and what each replaced",
    )

    command = add_command(
        "stream", _run_stream, _add_run_date_option, _add_compact_option
    )
    command.add_argument("job", choices=_STREAMING_JOBS)
    command.add_argument("tables", help="the folder of the input tables")
    command.add_argument("folder", help="holds the job's tables and its checkpoint")

    command = add_command("query", _run_query)
    command.add_argument("tables", help="the folder of the input tables")
    command.add_argument("output", help="receives one folder per query")
    command.add_argument(
        "names", nargs="+", choices=all_queries(), metavar="name", help="%(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("deedflow").setLevel(logging.INFO)
    args.run(build_session(), args)
