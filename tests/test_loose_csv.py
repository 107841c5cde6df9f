"""Test that third-party CSV parsing matches Python's ``csv`` module at any split boundary. All data is synthetic."""

import csv
import gzip
import io
import random
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from deedflow.cli import main
from deedflow.schema import SALE_COLUMNS, SALE_FIELDS
from deedflow.settings import CSV_SPLIT_BYTES
from deedflow.sources import csv_reader
from deedflow.sources.sales_csv import load_export
from tests.awkward import BOM
from tests.support import assert_same_rows, column, session_settings

HEADER = [field.header for field in SALE_FIELDS]


def sale(**values):
    return tuple(values.get(name) for name in SALE_COLUMNS)


def to_csv_bytes(rows, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows(rows)
    return buffer.getvalue().encode()


def parsed(text):
    return list(csv.reader(io.StringIO(text)))


def random_sales(count):
    rng, tokens = random.Random(0), ["\r\n", *f'"",\n\r\\ \t\x00#a青{BOM}']

    def rand_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 6))) or None

    typed_values = {"post_code": 2771, "area": 0.5, "contract_date": date(2020, 1, 2)}
    return [
        sale(
            property_id=rand_text(),
            locality=rand_text(),
            legal_description=rand_text(),
            **typed_values,
        )
        for _ in range(count)
    ]


@given(st.text('""",,\n\nab', max_size=60), st.integers(1, 20), st.integers(1, 9))
@settings(deadline=None, max_examples=1500)
def test_reading_in_splits_matches_parsing_whole_text(text, split_bytes, block_bytes):
    file = io.BytesIO(text.encode())
    records = []
    in_quotes = False
    with pytest.MonkeyPatch.context() as patch:
        for name in ("BLOCK_BYTES", "EDGE_BYTES"):
            patch.setattr(csv_reader, name, block_bytes)
        for start in range(0, len(text), split_bytes):
            for batch in csv_reader.read_records(
                file, start, start + split_bytes, in_quotes
            ):
                records += [record.decode() for record in batch.to_pylist()]
            in_quotes = csv_reader.ends_in_quotes(file, start, start + split_bytes)[
                in_quotes
            ]
    assert "".join(records) == text
    assert list(map(parsed, records)) == [[row] for row in parsed(text)]


def test_unclosed_quote_is_read_in_bounded_chunks(monkeypatch):
    monkeypatch.setattr(csv_reader, "MAX_RECORD_BYTES", 50_000)
    data = b'a,"' + b"line\n" * 100_000
    chunks = [
        chunk
        for batch in csv_reader.read_records(io.BytesIO(data), 0, 10, False)
        for chunk in batch.to_pylist()
    ]
    assert b"".join(chunks) == data and max(map(len, chunks)) < 100_000


@pytest.mark.parametrize("piece_bytes", [700, 1 << 20])
def test_third_party_csv_files_round_trip(spark, tmp_path, piece_bytes):
    embedded_csv = to_csv_bytes([sale(property_id="inner")] * 90).decode()
    sales = [*random_sales(300), sale(legal_description=embedded_csv), sale()]
    (tmp_path / "plain 50%.csv").write_bytes(to_csv_bytes([HEADER, *sales])[:-1])
    (tmp_path / "windows.csv").write_bytes(
        BOM.encode() + to_csv_bytes([HEADER, *sales[:40], []], lineterminator="\r\n")
    )
    (tmp_path / "quoted.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes([HEADER, *sales], quoting=csv.QUOTE_ALL))
    )
    (tmp_path / "header.csv").write_bytes(to_csv_bytes([HEADER]))
    with session_settings(spark, {CSV_SPLIT_BYTES.key: piece_bytes}):
        export = load_export(spark, str(tmp_path), loose=True)
    assert_same_rows(export.sales, [*sales, *sales[:40], *sales])
    assert export.malformed.isEmpty()


def test_bom_is_stripped_only_at_start_of_file(spark, tmp_path):
    bom_sale = sale(property_id=f"{BOM}1")
    plain_sale = sale(property_id="2")
    for name, rows in {
        "headed.csv": [HEADER, bom_sale],
        "bare.csv": [plain_sale],
    }.items():
        (tmp_path / name).write_bytes(BOM.encode() + to_csv_bytes(rows))
        assert_same_rows(
            load_export(spark, str(tmp_path / name), loose=True).sales, rows[-1:]
        )


def test_single_file_is_split_across_partitions(spark, tmp_path):
    (tmp_path / "sales.csv").write_bytes(
        to_csv_bytes([HEADER, *[sale(legal_description="LOT 1\nPLAN 2")] * 4000])
    )
    with session_settings(spark, {CSV_SPLIT_BYTES.key: 10_000}):
        partition_counts = (
            load_export(spark, str(tmp_path), loose=True)
            .sales.groupBy(spark_partition_id())
            .count()
        )
    counts = column(partition_counts, "count")
    assert sum(counts) == 4000 and max(counts) < 1500


def test_malformed_records_do_not_affect_valid_records(spark, tmp_path):
    valid = sale(property_id="1", legal_description="LOT 1\nPLAN 2")
    stray_quote = '2,,,The 5" Pipe' + "," * 16
    short = "3,too few"
    truncated = "4" + "," * 19 + '"LOT\n1'
    parts = [
        to_csv_bytes([HEADER]),
        f"{stray_quote}\n{short}\n".encode(),
        to_csv_bytes([valid] * 50),
        truncated.encode(),
    ]
    (tmp_path / "sales.csv").write_bytes(b"".join(parts))
    with session_settings(spark, {CSV_SPLIT_BYTES.key: 300}):
        export = load_export(spark, str(tmp_path), loose=True)
    assert_same_rows(
        export.sales,
        [sale(property_id="2", property_name='The 5" Pipe'), *[valid] * 50],
    )
    assert sorted(column(export.malformed, "line")) == [short, truncated]


def test_reordered_columns_raise_error(spark, tmp_path):
    (tmp_path / "sales.csv").write_bytes(to_csv_bytes([HEADER[::-1], sale()]))
    with pytest.raises(Exception, match="published order"):
        load_export(spark, str(tmp_path), loose=True).sales.collect()


def test_report_parses_multiline_records_only_with_loose_flag(spark, tmp_path):
    multiline_sale = sale(
        contract_date=date(2023, 1, 5),
        purchase_price=5e5,
        legal_description="LOT 1\nPLAN 2",
    )
    (tmp_path / "sales.csv").write_bytes(
        to_csv_bytes([HEADER, multiline_sale], quoting=csv.QUOTE_ALL)
    )
    assert load_export(spark, f"{tmp_path}/sales.csv").malformed.count() == 2
    main(["report", f"{tmp_path}/sales.csv", f"{tmp_path}/report", "--loose"])
    assert column(
        spark.read.parquet(f"{tmp_path}/report/sales"), "legal_description"
    ) == ["LOT 1\nPLAN 2"]
