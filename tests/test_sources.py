"""Tests for archives, CSV, snapshots and stored tables: round trips, reruns and failed writes.

The archives, their corruption and the edge-case text are synthetic.
"""

import csv
import gzip
import io
import random
import zipfile
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, spark_partition_id

from deedflow.schema import SALE_FIELDS
from deedflow.settings import ARCHIVE_SPLIT_BYTES
from deedflow.sources import zip_reader
from deedflow.sources.archives import unpack
from deedflow.sources.batch_tables import BatchTable, MergeOnReadTable
from deedflow.sources.raw_files import copy_files, list_files
from deedflow.sources.sales_csv import (
    export_sales,
    load_export,
    read_sales_csv,
    write_sales_csv,
)
from deedflow.sources.snapshots import (
    publish_snapshot,
    read_latest_snapshot,
    list_snapshot_dates,
)
from deedflow.sources.storage import (
    ScratchFolder,
    materialize_partitioned,
    exists,
    new_scratch_path,
    materialize,
)
from deedflow.sources.tables import read_table
from deedflow.sources.yearly_store import YearPartitionedStore
from tests.awkward import BOM, LINE_SEPARATOR, make_zip_with_bad_checksum
from tests.support import (
    assert_same_rows,
    column,
    make_archives_df,
    fail_first_task_attempt,
    physical_plan,
    make_sales_df,
    session_settings,
    make_zip,
)


def read_blocks(content):
    return list(zip_reader.read_archive(io.BytesIO(content), len(content)))


def random_texts(alphabet, count=400):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(1, 7))) for _ in range(count)]


def inject_task_failure(sales_df):
    return sales_df.withColumn(
        "purchase_price", raise_error(lit("executor lost")).cast("double")
    ).repartition(1)


@pytest.mark.parametrize("block_bytes", [1, 2, 3, 7])
def test_large_members_are_streamed_without_splitting_lines_or_characters(
    monkeypatch, block_bytes
):
    monkeypatch.setattr(zip_reader, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(zip_reader, "IN_MEMORY_BYTES", 0)
    text = f"{BOM}a\r\n\r\n青松{LINE_SEPARATOR}é\r\rlong line\nend"
    inner_zip = make_zip({"cut.dat": "fine\n青".encode()[:-1], "a.dat": text})
    corrupt_zip = make_zip_with_bad_checksum({"a.dat": b"1\n2\nMARKER"})
    skipped, *blocks, corrupt = read_blocks(
        make_zip({"w.zip": inner_zip, "x.zip": corrupt_zip})
    )
    numbered_lines = [
        pair for block in blocks for pair in enumerate(block.lines, block.first_line_no)
    ]
    assert numbered_lines == list(enumerate(text.splitlines(), 1))
    assert (skipped.member_no, skipped.reason, corrupt.member_no, corrupt.reason) == (
        1,
        "bad_encoding",
        3,
        "bad_entry",
    )


def test_corrupt_archive_never_raises():
    content = make_zip(
        {"w.zip": make_zip({"a.dat": "B;1\n" * 50}), "b.dat": "B;2\n" * 50}
    )
    for offset in range(len(content)):
        for byte in (b"\x00", b"\x0e", b"\xff"):
            read_blocks(content[:offset] + byte + content[offset + 1 :])
        assert read_blocks(content[:offset])[-1].reason in ("bad_archive", None)


def test_storage_failure_is_not_reported_as_corruption():
    class FailingStream(io.BytesIO):
        def read(self, size=None):
            raise ConnectionResetError

    with pytest.raises(zip_reader.StorageError):
        list(zip_reader.read_archive(FailingStream(), 1))


def test_archive_split_across_tasks_yields_same_rows(
    spark, awkward_dir, tmp_path, split_everything
):
    files_df = read_table(spark, awkward_dir, "release_archives").filter(
        "source_path LIKE 'north/20__.zip'"
    )
    copy_files(files_df, str(tmp_path))
    spark.conf.set("spark.deedflow.archivePieceBytes", "1500")
    assert_same_rows(
        unpack(list_files(spark, str(tmp_path))), unpack(files_df).collect()
    )


def make_large_inner_zip(compression=zipfile.ZIP_DEFLATED):
    members = {
        f"{i}.dat": random.Random(i).randbytes(400).hex("\n", 20) for i in range(40)
    }
    edge_cases = {
        "3.dat": b"\xff",
        "4.dat": b"",
        "30.dat": b"MARKER",
        "a.txt": b"x",
        "deep.zip": make_zip({"a.dat": "lost"}),
    }
    return make_zip(members | edge_cases, compression)


@pytest.mark.parametrize("as_files", [False, True])
def test_large_inner_zip_is_split_across_tasks_and_yields_same_rows(
    spark, tmp_path, as_files
):
    deflated_zip = make_large_inner_zip()
    stored_zip = make_large_inner_zip(zipfile.ZIP_STORED)

    def make_outer_zip(content, compression=zipfile.ZIP_DEFLATED):
        return make_zip(
            {
                "first.dat": "1",
                "year.zip": content,
                "again.zip": deflated_zip,
                "last.dat": "2",
            },
            compression,
        )

    contents = {
        "a/sound.zip": make_zip({"year.zip": deflated_zip}),
        "a/stored.zip": make_outer_zip(deflated_zip, zipfile.ZIP_STORED),
        "a/bad member.zip": make_outer_zip(stored_zip.replace(b"MARKER", b"marker")),
        "a/bad entry.zip": make_outer_zip(stored_zip, zipfile.ZIP_STORED).replace(
            b"MARKER", b"marker"
        ),
        "a/cut.zip": make_outer_zip(deflated_zip[:-100]),
        "a/small.zip": make_zip({"a.dat": "3"}),
    }
    files_df = make_archives_df(spark, contents)
    expected = unpack(files_df).toArrow()
    if as_files:
        copy_files(files_df, str(tmp_path))
    with session_settings(spark, {ARCHIVE_SPLIT_BYTES.key: len(deflated_zip) // 4}):
        source_df = (
            list_files(spark, str(tmp_path))
            if as_files
            else fail_first_task_attempt(files_df)
        )
        split_df = unpack(
            source_df,
            parse=lambda lines: lines.withColumn("task", spark_partition_id()),
        )
    assert_same_rows(split_df.drop("task"), expected)
    assert len(set(column(split_df.filter("source_path = 'a/sound.zip'"), "task"))) >= 3


def test_inner_zip_write_failure_is_not_reported_as_corruption():
    def failing_write(chunks):
        raise ConnectionResetError

    with pytest.raises(ConnectionResetError):
        list(
            zip_reader.extract_inner_zips(
                io.BytesIO(make_zip({"year.zip": make_large_inner_zip()})),
                0,
                4,
                failing_write,
            )
        )


def test_copy_files_preserves_bytes_and_prevents_path_traversal(spark, tmp_path):
    contents = {
        "a/_1.zip": b"\x00\xff",
        "a/2.gz": b"plain",
        "../3.zip": b"",
        "/4.zip": b"4",
        "b c/5%20.zip": b"5",
    }
    target_dir = tmp_path / "target é"
    copy_files(
        make_archives_df(spark, contents | {"a/2.gz": b"an earlier version"}),
        str(target_dir),
    )
    copy_files(make_archives_df(spark, contents), str(target_dir))
    assert list(tmp_path.iterdir()) == [target_dir]
    assert sorted(
        path.read_bytes() for path in target_dir.rglob("*") if path.is_file()
    ) == sorted(contents.values())
    listing_df = list_files(spark, str(target_dir)).select("source_path", "size_bytes")
    assert_same_rows(listing_df, [(path, len(data)) for path, data in contents.items()])


def test_csv_matches_published_format(spark, tmp_path):
    sales_df = make_sales_df(
        spark,
        property_id="",
        property_name=' "A", \\',
        purchase_price=[12e6],
        area=0.5,
        contract_date=date(2020, 1, 2),
    )
    publish_snapshot(sales_df, str(tmp_path), date(2024, 3, 4))
    [part_file] = tmp_path.glob("snapshot_date=2024-03-04/attempt=1/*.csv.gz")
    values = {
        "property_name": ' "A", \\',
        "purchase_price": "12000000.0",
        "area": "0.5",
        "contract_date": "2020-01-02",
    }
    expected = io.StringIO()
    csv.writer(expected, quoting=csv.QUOTE_ALL, lineterminator="\n").writerows(
        [
            [field.header for field in SALE_FIELDS],
            [values.get(field.name, "") for field in SALE_FIELDS],
        ]
    )
    assert gzip.decompress(part_file.read_bytes()).decode() == expected.getvalue()


def test_csv_round_trip_preserves_arbitrary_text_and_numbers(spark, tmp_path):
    texts = random_texts(f'",\\ \t\n\r\x00#a青{BOM}')
    rng = random.Random(0)
    numbers = [rng.uniform(-1, 1) * 10.0 ** rng.randint(-9, 30) for _ in texts]
    sales_df = make_sales_df(
        spark,
        property_id=texts,
        locality=texts[::-1],
        legal_description=texts,
        purchase_price=numbers,
    )
    write_sales_csv(sales_df, f"{tmp_path}/csv")
    assert_same_rows(
        read_sales_csv(spark, [f"{tmp_path}/csv"]), sales_df.drop("sale_id")
    )


def test_load_export_reads_all_exported_lines_and_quarantines_malformed_ones(
    spark, tmp_path
):
    texts = [*random_texts(f'",\\ \t\x00#a青{BOM}'), '"' * 20_000]
    sales_df = make_sales_df(
        spark, property_id=texts, locality=texts[::-1], legal_description=texts
    )
    write_sales_csv(sales_df, f"{tmp_path}/csv")
    (tmp_path / "csv/cut.csv").write_text('"1","2\n')
    export = load_export(spark, f"{tmp_path}/csv")
    assert_same_rows(export.sales, sales_df.drop("sale_id"))
    assert column(export.malformed, "line") == ['"1","2']


def test_csv_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "other.csv").write_text(
        ",".join(field.header for field in reversed(SALE_FIELDS)) + "\n"
    )
    with pytest.raises(Exception, match="header"):
        read_sales_csv(spark, [str(tmp_path)]).collect()


def test_incomplete_snapshot_is_not_visible_to_readers(spark, tmp_path):
    sales_df = make_sales_df(spark, purchase_price=[1.0])
    publish_snapshot(sales_df, str(tmp_path), date(2024, 3, 4))
    with pytest.raises(PySparkException):
        publish_snapshot(
            inject_task_failure(sales_df), str(tmp_path), date(2024, 3, 11)
        )
    assert list_snapshot_dates(spark, str(tmp_path)) == [date(2024, 3, 4)]
    assert column(read_latest_snapshot(spark, str(tmp_path)), "purchase_price") == [1.0]


def test_same_day_rerun_replaces_snapshot_only_on_success(spark, tmp_path):
    publish_snapshot(
        make_sales_df(spark, purchase_price=[1.0]), str(tmp_path), date(2024, 3, 4)
    )
    with pytest.raises(PySparkException):
        publish_snapshot(
            inject_task_failure(make_sales_df(spark, purchase_price=[2.0])),
            str(tmp_path),
            date(2024, 3, 4),
        )
    assert column(read_latest_snapshot(spark, str(tmp_path)), "purchase_price") == [1.0]
    publish_snapshot(
        make_sales_df(spark, purchase_price=[3.0]), str(tmp_path), date(2024, 3, 4)
    )
    assert column(read_latest_snapshot(spark, str(tmp_path)), "purchase_price") == [3.0]


@pytest.mark.parametrize("rows", [0, 1])
@pytest.mark.parametrize(
    ("name", "target"),
    [
        ("notes.txt", "."),
        ("notes.txt", "notes.txt"),
        ("_notes.txt", "."),
        (".git/HEAD", "."),
    ],
)
def test_export_does_not_overwrite_unrelated_files(spark, tmp_path, name, target, rows):
    (tmp_path / name).parent.mkdir(exist_ok=True)
    (tmp_path / name).write_text("keep")
    with pytest.raises(FileExistsError):
        export_sales(
            make_sales_df(spark, area=[1.0]).limit(rows), str(tmp_path / target)
        )
    assert (tmp_path / name).read_text() == "keep"


def test_empty_table_is_not_exported(spark, tmp_path):
    assert not export_sales(
        make_sales_df(spark, area=[1.0]).filter("area > 5"), f"{tmp_path}/csv"
    )
    assert not (tmp_path / "csv").exists()


def test_replace_year_leaves_other_partitions_untouched(spark, tmp_path):
    contract_dates = [date(2021, 5, 1), date(2022, 12, 31), date(2023, 1, 1), None]
    store = YearPartitionedStore(spark, f"{tmp_path}/sales")
    store.create(make_sales_df(spark, contract_date=contract_dates, purchase_price=1.0))
    files_2022 = set(tmp_path.glob("sales/contract_year=2022/*"))

    store.replace_year(
        store.read().drop("contract_year").withColumn("purchase_price", lit(2.0)), 2023
    )
    store.replace_year(make_sales_df(spark, contract_date=contract_dates[1:]), 2021)
    assert_same_rows(
        store.describe(), [(2022, 1, 0, 1.0), (2023, 1, 0, 2.0), (None, 1, 0, 1.0)]
    )
    assert set(tmp_path.glob("sales/contract_year=2022/*")) == files_2022

    recent_df = store.read(start=date(2023, 1, 1))
    assert column(recent_df, "sale_id") == [3]
    assert "PartitionFilters: [isnotnull(contract_year" in physical_plan(recent_df)


def test_materialize_partitioned_supports_partition_pruning(spark):
    df = spark.range(8, numPartitions=1).selectExpr(
        "id", "id % 2 = 0 AS is_even", "id % 4 < 2 AS is_low"
    )
    original_conf = spark.conf.getAll
    partitioned_df, metrics = materialize_partitioned(
        df, "numbers", ["is_even", "is_low"], total=F.sum("id")
    )
    assert metrics == {"total": 28} and spark.conf.getAll == original_conf
    assert_same_rows(partitioned_df, df.collect())
    assert "PartitionFilters: [isnotnull(is_even" in physical_plan(
        partitioned_df.filter("is_even")
    )
    assert materialize_partitioned(df.filter("id < 0"), "none", ["is_even"])[
        0
    ].isEmpty()


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "sale_id bigint, purchase_price double")
    sales_df = make_sales_df(spark, purchase_price=[1.0])
    for batch_id in (10, 2, 10):
        table.write(batch_id, sales_df)
    with pytest.raises(PySparkException):
        table.write(11, inject_task_failure(sales_df))
    assert_same_rows(table.read(), [(1, 1.0, 2), (1, 1.0, 10)])


def test_compaction_preserves_rows_and_allows_later_updates(
    spark, tmp_path, both_routes
):
    table = MergeOnReadTable(
        spark, str(tmp_path), "sale_id bigint, purchase_price double", "sale_id bigint"
    )

    def double_price(batch_id, sale_id):
        sale_df = table.read().filter(col("sale_id") == sale_id)
        table.write(
            batch_id,
            sale_df.withColumns(
                {
                    "purchase_price": sale_df.purchase_price * 2,
                    "replaces": table.address(),
                }
            ),
        )

    table.write(0, make_sales_df(spark, purchase_price=[1.0, 5.0, 7.0]))
    double_price(1, sale_id=1)
    table.compact()
    assert "Join" not in physical_plan(table.read())
    double_price(2, sale_id=1)
    double_price(3, sale_id=2)
    assert_same_rows(table.read(), [(1, 4.0, 2), (2, 10.0, 3), (3, 7.0, 0)])
    assert column(table.read(before=1), "purchase_price", "sale_id") == [1, 5, 7]


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "rows")


def test_scratch_folder_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3), "outer")
    with ScratchFolder(spark, "step"):
        inner_files = materialize(outer_df, "inner").inputFiles()
    assert inner_files and not any(exists(spark, path) for path in inner_files)
    assert outer_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}), "rows")
