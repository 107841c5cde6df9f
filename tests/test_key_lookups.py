"""Test that a batch reads only the data matching its keys, regardless of the size of the stored table.

The larger tables contain synthetic copies of the sample rows, with keys interleaved between the original keys.
"""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from deedflow.plans.described_sales import DescribedLinesStore
from deedflow.plans.merged_sales import MARKET_COLUMNS, MergedSalesStore
from deedflow.plans.monthly_market import MonthlyMarketStore
from deedflow.settings import MAX_LOOKUP_KEYS, PAGE_ROWS
from deedflow.sources.batch_tables import BatchTable
from deedflow.sources.key_lookup import LOOKUP_KEY, KeyLookup
from deedflow.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    column,
    make_sales_df,
    session_settings,
    make_table_df,
)

STORE_SIZES = [1, 8]


class ParquetScanRecorder:
    """Records the Parquet scans of every DataFrame that is written or collected."""

    def __init__(self):
        self.found = []

    def note(self, rows):
        leaves = rows._jdf.queryExecution().sparkPlan().collectLeaves()
        scans = (leaves.apply(i) for i in range(leaves.size()))
        self.found += [
            scan
            for scan in scans
            if scan.getClass().getSimpleName() == "FileSourceScanExec"
        ]

    def of(self, batch_dir):
        return [
            scan
            for scan in self.found
            if str(batch_dir) in scan.relation().location().rootPaths().toString()
        ]

    def rows_read(self, batch_dir):
        """Re-execute each scan that includes this batch and count the rows returned by the Parquet reader."""
        for scan in self.of(batch_dir):
            (
                scan.executeColumnar() if scan.supportsColumnar() else scan.execute()
            ).count()
        return sum(
            scan.metrics().apply("numOutputRows").value() for scan in self.of(batch_dir)
        )


@pytest.fixture
def scans(spark, monkeypatch):
    recorder = ParquetScanRecorder()

    def patch_action(cls, name, get_df):
        action = getattr(cls, name)

        def wrapper(self, *args, **kwargs):
            recorder.note(get_df(self))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, wrapper)

    patch_action(DataFrameWriter, "save", lambda writer: writer._df)
    for name in ("collect", "toArrow", "count", "isEmpty", "checkpoint"):
        patch_action(type(spark.range(0)), name, lambda rows: rows.alias("again"))
    return recorder


def copies(rows, copy_ids, **overrides):
    return rows.withColumn("copy", explode(lit(list(copy_ids)))).withColumns(
        {
            name: F.expr(f"IF(copy = 0, {name}, {expr})")
            for name, expr in overrides.items()
        }
    )


def make_keyed_df(spark, start, stop):
    return spark.range(start, stop).selectExpr(
        "id", f"concat(id % 50, ';', abs(hash(id))) AS {LOOKUP_KEY}"
    )


@pytest.mark.parametrize("most_keys", [0, 5000])
def test_lookup_returns_exactly_the_matching_rows(spark, tmp_path, most_keys):
    keys = [
        "",
        "'",
        "\\",
        "a\n",
        "%",
        "青松",
        "x" * 5000,
        "x" * 5001,
        None,
        *map(str, range(700)),
    ]
    table = BatchTable(spark, str(tmp_path), "id bigint, text string", "text", ["id"])
    rows = list(enumerate([*keys, *["7"] * 2000, "unwanted"]))
    table.write(0, spark.createDataFrame(rows, "id bigint, text string"))

    def run_lookup(lookup_keys):
        lookup = KeyLookup(
            spark.createDataFrame(
                [(key,) for key in lookup_keys], f"{LOOKUP_KEY} string"
            )
        )
        return lookup.find(table.read()).select("id", "text")

    with session_settings(spark, {MAX_LOOKUP_KEYS.key: most_keys}):
        for key_list in ([*keys, "absent", "7"], keys[::2], [None], []):
            assert_same_rows(
                run_lookup(key_list),
                [row for row in rows if row[1] is not None and row[1] in key_list],
            )


def test_lookup_reads_one_page_per_key_and_none_for_missing_keys(
    spark, tmp_path, scans
):
    table = BatchTable(spark, str(tmp_path), "id bigint", LOOKUP_KEY)
    for batch in range(3):
        table.write(batch, make_keyed_df(spark, batch * 100_000, (batch + 1) * 100_000))
    for start, stop, n_pages in [(0, 20, 20), (-2000, 0, 0)]:
        scans.found.clear()
        assert (
            len(
                KeyLookup(make_keyed_df(spark, start, stop))
                .find(table.read())
                .collect()
            )
            == n_pages
        )
        assert (
            n_pages
            <= scans.rows_read(tmp_path / "batch=0")
            <= n_pages * PAGE_ROWS.default
        )


def test_large_lookup_reads_only_matching_districts(spark, tmp_path, scans):
    table = BatchTable(spark, str(tmp_path), "id bigint", LOOKUP_KEY)
    df = make_keyed_df(spark, 0, 200_000)
    table.write(0, df)
    assert (
        len(KeyLookup(df.filter("id % 50 IN (3, 41)")).find(table.read()).toArrow())
        == 8000
    )
    assert scans.rows_read(tmp_path / "batch=0") <= 8000 + 4 * PAGE_ROWS.default


@pytest.mark.parametrize("size", STORE_SIZES)
def test_weekly_archive_reads_one_page_per_key_at_any_store_size(
    spark, medium_dir, tmp_path, scans, size
):
    lines = read_table(spark, medium_dir, "dat_lines")
    week = lines.filter("source_path LIKE '%/20231218.zip'")
    n_keys = (
        week.filter("line RLIKE '^[BC];'")
        .selectExpr("substring_index(substr(line, 3), ';', 3)")
        .distinct()
        .count()
    )
    exprs = {
        "line_id": "line_id - copy * 1000000",
        "line": "regexp_replace(line, '^(.;.*?;[0-9]+)', '$1-' || copy)",
    }
    store = DescribedLinesStore(spark, str(tmp_path))
    store.add(0, copies(lines, range(size), **exprs).drop("copy"))
    scans.found.clear()

    store.add(1, week.withColumn("line_id", F.expr("line_id + 1000000")))
    for table in ("sales", "legal_lines"):
        assert (
            0
            < scans.rows_read(tmp_path / table / "batch=0")
            <= n_keys * PAGE_ROWS.default
        )
    assert store.read().filter("batch = 1 AND line_id < 1000000").count()


@pytest.mark.parametrize("size", STORE_SIZES)
def test_weekly_merge_reads_one_page_per_row_and_refresh_skips_stored_sales(
    spark, medium_dir, tmp_path, scans, size
):
    feed = read_table(spark, medium_dir, "weekly_feed")
    release_date, n_rows = (
        feed.groupBy("release_date")
        .count()
        .orderBy(desc("count"), "release_date")
        .first()
    )
    in_release = col("release_date") == release_date
    other_releases = feed.filter(~in_release).withColumn("sale_id", -col("feed_id"))
    history = read_table(spark, medium_dir, "sale_history").unionByName(
        other_releases, allowMissingColumns=True
    )
    exprs = {name: f"{name} || '-' || copy" for name in ("locality", "dealing_number")}
    sales_store = MergedSalesStore(spark, f"{tmp_path}/sales", MARKET_COLUMNS)
    market_store = MonthlyMarketStore(spark, f"{tmp_path}/months", sales_store)
    sales_store.load_history(
        copies(history, range(size), sale_id="sale_id + copy * 1000000", **exprs)
    )
    market_store.refresh()
    scans.found.clear()

    sales_store.merge(feed.filter(in_release))
    assert 0 < scans.rows_read(tmp_path / "sales/batch=0") <= n_rows * PAGE_ROWS.default
    scans.found.clear()
    market_store.refresh()
    assert not scans.of(tmp_path / "sales/batch=0")
    for table in ("prices", "figures"):
        assert (
            0
            < scans.rows_read(tmp_path / "months" / table / "batch=0")
            <= n_rows * PAGE_ROWS.default
        )
    assert sales_store.changes([1]).filter("previous_row_id IS NOT NULL").count()


def test_replaying_change_feed_reproduces_table(spark, awkward_dir, tmp_path):
    store = MergedSalesStore(spark, str(tmp_path))
    feed = read_table(spark, awkward_dir, "weekly_feed")
    store.load_history(read_table(spark, awkward_dir, "sale_history"))
    for remainder in (1, 0, 0):
        store.merge(feed.filter(col("feed_id") % 2 == remainder))
    changes = store.changes(range(4))
    superseded = changes.select(
        *(f"previous_{name}" for name in ("row_id", *MARKET_COLUMNS))
    ).dropna(how="all")
    replayed = changes.select("row_id", *MARKET_COLUMNS).exceptAll(superseded)
    assert_same_rows(replayed, store.read().select("row_id", *MARKET_COLUMNS))
    assert set(column(changes, "batch")) == {0, 1, 2}


def test_repeated_key_reads_one_legal_line_after_compaction(spark, tmp_path, scans):
    def add_line(batch, line):
        store.add(
            batch,
            make_table_df(
                spark, "dat_lines", [{"line_id": line_ids[batch], "line": line}]
            ),
        )

    store = DescribedLinesStore(spark, str(tmp_path))
    line_ids = [20, 30, 10, 5]
    for batch, text in enumerate(["MIDDLE", "LAST", "FIRST"]):
        add_line(batch, f"C;7;1;1;x;{text}")
    store.compact()
    scans.found.clear()

    add_line(3, "B;7;1;1" + ";" * 21)
    assert not any(
        scans.of(tmp_path / f"legal_lines/batch={batch}") for batch in range(3)
    )
    assert scans.rows_read(tmp_path / "legal_lines/compacted") == 1
    assert_same_rows(
        store.read().select("line_id", "legal_line_id", "legal_description"),
        [(5, 30, "LAST")],
    )


def test_monthly_refresh_reads_only_current_prices_after_compaction(
    spark, tmp_path, scans
):
    def merge_and_refresh(feed_id, dealing, price):
        sale = {
            "property_id": "1",
            "dealing_number": dealing,
            "locality": "Velmoor",
            "contract_date": date(2024, 1, 9),
        }
        sales_store.merge(
            make_sales_df(spark, purchase_price=[price], **sale).withColumn(
                "feed_id", lit(feed_id)
            )
        )
        market_store.refresh()

    sales_store = MergedSalesStore(spark, f"{tmp_path}/sales", MARKET_COLUMNS)
    market_store = MonthlyMarketStore(spark, f"{tmp_path}/months", sales_store)
    for feed_id, price in enumerate([900.0, 100.0]):
        merge_and_refresh(feed_id, "corrected", price)
    market_store.compact()
    scans.found.clear()

    merge_and_refresh(2, "new", 300.0)
    assert not any(
        scans.of(tmp_path / f"months/prices/batch={batch}") for batch in range(2)
    )
    assert scans.rows_read(tmp_path / "months/prices/compacted") == 1
    assert_same_rows(
        market_store.last_changes(),
        [("Velmoor", date(2024, 1, 31), 1, 2, 100.0, 200.0)],
    )
    assert (
        column(market_store.trend(), "median_price")
        == column(market_store.read(), "median_price")
        == [200.0]
    )


@pytest.mark.parametrize(("count", "is_one_file"), [(1_000, True), (400_000, False)])
def test_only_small_batches_write_one_file_and_key_ranges_never_overlap(
    spark, tmp_path, count, is_one_file
):
    BatchTable(spark, str(tmp_path), "id bigint", LOOKUP_KEY).write(
        0, make_keyed_df(spark, 0, count)
    )
    files = sorted(tmp_path.glob("batch=0/part-*"))
    keys = [
        key for file in files for key in pq.read_table(file)[LOOKUP_KEY].to_pylist()
    ]
    assert (
        (len(files) == 1) == is_one_file and len(keys) == count and keys == sorted(keys)
    )
