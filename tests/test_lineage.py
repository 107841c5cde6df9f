"""Test that parcel and sale lineage queries shuffle few rows and return the same results under any partitioning."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import DataFrameWriter

from deedflow.operators.lineage import compare_across_lineage, union_land_sales
from deedflow.operators.subdivisions import find_parcel_successors, validate_notices
from deedflow.queries.properties import (
    PARCEL_SALE_LINEAGE_SQL,
    parcel_sale_lineage,
    parcel_subdivisions,
)
from deedflow.settings import MAX_BROADCAST_BYTES
from deedflow.sources.tables import TABLE_SCHEMAS, read_table
from tests.support import (
    assert_same_rows,
    with_read_counter,
    connect_duckdb,
    session_settings,
    write_tables,
)

LARGE_PLAN = "1-300/20 REPLACES 1-200/10"
ITS_PAIRS = 300 * 200


def day(offset):
    return date(2023, 1, 1) + timedelta(offset)


def register(data_dir, notices, sales=()):
    """Write notice and lot sale tables from ``(day offset, text)`` tuples. Each sale's price equals its 1-based ID."""
    tables = {name: [] for name in TABLE_SCHEMAS}
    for i, (offset, text) in enumerate(notices, 1):
        tables["plan_notices"].append(
            {"notice_id": i, "registered_on": day(offset), "legal_description": text}
        )
    for i, (offset, text) in enumerate(sales, 1):
        sale = {
            "lot_sale_id": i,
            "contract_date": day(offset),
            "purchase_price": i,
            "legal_description": text,
        }
        tables["lot_sales"].append(sale)
    return write_tables(data_dir, tables)


@pytest.fixture
def run_counting_shuffles(spark, monkeypatch, capsys):
    """Run a query with broadcasts disabled, as on large tables, and return its result and total shuffled row count."""
    original_save = DataFrameWriter.save

    def collect_and_explain(df):
        result = df.toArrow()
        df.explain("formatted")
        return result

    def explain_and_save(writer, **options):
        collect_and_explain(writer._df)
        original_save(writer, **options)

    def run(query, data_dir):
        with session_settings(
            spark,
            {MAX_BROADCAST_BYTES.key: 0, "spark.sql.autoBroadcastJoinThreshold": -1},
        ):
            result = collect_and_explain(query(spark, data_dir))
        row_counts = re.findall(
            r"ShuffleQueryStage .*rowCount=([0-9.E+]+)", capsys.readouterr().out
        )
        return result, sum(map(float, row_counts))

    monkeypatch.setattr(DataFrameWriter, "save", explain_and_save)
    return run


def test_large_plan_pairs_are_generated_without_being_shuffled(
    run_counting_shuffles, tmp_path
):
    result, n_shuffled = run_counting_shuffles(
        parcel_subdivisions, register(tmp_path, [(5, LARGE_PLAN)])
    )
    assert len(result) == ITS_PAIRS
    assert 0 < n_shuffled < ITS_PAIRS / 10


def test_pairs_without_sales_are_shuffled_only_once(run_counting_shuffles, tmp_path):
    data_dir = register(tmp_path, [(5, LARGE_PLAN)], [(1, "1-2/10"), (9, "7/20")])
    result, n_shuffled = run_counting_shuffles(parcel_sale_lineage, data_dir)
    expected = [("1/10", "7/20", 2.0), ("2/10", "7/20", 2.0)]
    assert_same_rows(result.select(["parcel", "successor", "price_ratio"]), expected)
    assert 0 < n_shuffled < 1.1 * ITS_PAIRS


def test_each_input_is_read_once(spark, tmp_path, both_routes):
    data_dir = register(
        tmp_path, [(5, "1-3/20 REPLACES 1-2/10")], [(1, "1-2/10"), (9, "3/20")]
    )
    notices, notice_reads = with_read_counter(
        read_table(spark, data_dir, "plan_notices")
    )
    lot_sales, lot_reads = with_read_counter(read_table(spark, data_dir, "lot_sales"))
    sales = union_land_sales(read_table(spark, data_dir, "sale_history"), lot_sales)
    assert (
        len(
            compare_across_lineage(
                find_parcel_successors(validate_notices(notices).readable), sales
            ).toArrow()
        )
        == 2
    )
    assert (notice_reads.value, lot_reads.value) == (1, 2)


def test_lineage_handles_duplicate_ids_and_malformed_rows(spark, tmp_path):
    # These unparseable descriptions are synthetic.
    invalid_texts = [None, "", "3-1/10", "1/10 &", "1-999999999999999999/99"]
    sale = {
        "lot_sale_id": 1,
        "contract_date": day(1),
        "purchase_price": 2,
        "legal_description": "1,1-2/10",
    }
    later = sale | {
        "contract_date": day(5),
        "purchase_price": 6,
        "area": 0,
        "legal_description": "lot 01 plan 20",
    }
    lot_sales = [
        sale,
        sale,
        later,
        later | {"purchase_price": 8},
        later | {"contract_date": None, "lot_sale_id": 2},
    ]
    lot_sales += [
        sale | {"contract_date": day(2), "legal_description": text}
        for text in invalid_texts
    ]
    notice = {
        "notice_id": 1,
        "registered_on": day(5),
        "legal_description": "1/20 REPLACES 1/10",
    }
    notices = [
        notice,
        notice,
        notice | {"legal_description": None},
        notice | {"registered_on": None},
    ]
    data_dir = write_tables(
        tmp_path, {"plan_notices": notices, "lot_sales": lot_sales, "sale_history": []}
    )
    expected = [
        ("1/10", "1/20", 1, day(5), day(1), 2.0, None, day(5), 8.0, None, 4.0, None)
    ]
    assert_same_rows(parcel_sale_lineage(spark, data_dir), expected)


def test_multi_path_pairs_are_deduplicated_and_self_replacing_parcels_stay_current(
    spark, tmp_path
):
    chains = [
        (1, "1-2/2 REPLACES 1,1/1"),
        (3, "1/3 REPLACES 1-2/2 & 1/1"),
        (2, "1/3 REPLACES 2/2"),
    ]
    self_loops = [
        (4, "LOTS 01,1-1 PLAN 03 & 1/3 REPLACES 1/3"),
        (5, "0/9 REPLACES 1/8"),
        (6, "0/9 & 0/SP9 REPLACES 0/9"),
    ]
    expected = [("1/1", lot, 1, day(1), False) for lot in ("1/2", "2/2")]
    expected += [(lot, "1/3", 1, day(2), True) for lot in ("1/1", "1/2", "2/2")]
    expected += [
        ("1/8", "0/9", 1, day(5), False),
        ("1/8", "0/SP9", 2, day(6), True),
        ("0/9", "0/SP9", 1, day(6), True),
    ]
    assert_same_rows(
        parcel_subdivisions(spark, register(tmp_path, chains + self_loops)), expected
    )


def test_skewed_parcels_match_their_nearest_sales(spark, tmp_path, both_routes):
    subdivisions = [(lot % 20, f"{lot}/2 REPLACES 1/1") for lot in range(1, 61)]
    sales = [
        (i % 17, text)
        for i in range(100)
        for text in ("1/1", "1-1/3", f"{i}-{i + 2}/2")
    ]
    data_dir = register(tmp_path, [*subdivisions, (9, "1/3 REPLACES 1-60/2")], sales)
    expected = connect_duckdb(data_dir).sql(PARCEL_SALE_LINEAGE_SQL).to_arrow_table()
    assert len(expected) > 50
    assert_same_rows(parcel_sale_lineage(spark, data_dir), expected)
