"""Helpers for building inputs and comparing results."""

import io
import math
import zipfile
from contextlib import contextmanager
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedflow.sources.tables import TABLE_SCHEMAS

FILES_PER_TABLE = 3


class Stop(Exception):
    """Simulates a process crash in the middle of a job."""


def stop(*_, **__):
    raise Stop


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits them to simulate executor loss."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


def with_read_counter(df):
    """Return the same rows and an accumulator that counts how many have been read."""
    counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), counter


@contextmanager
def session_settings(spark, settings):
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def parametrize_query_results(*queries, ordinary="small"):
    """Parametrize a test to receive each query's ``result`` on regular, edge-case and empty tables."""
    return pytest.mark.parametrize(
        ("query", "tables"), list(product(queries, [ordinary, "awkward", "empty"]))
    )


def make_arrow_table(name, rows):
    """Build an Arrow table from dicts using the named input table's schema. Missing columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    )


def write_tables(data_dir, tables):
    """Write each table as multiple Parquet files so that a stream can read it in multiple micro-batches."""
    for name, rows in tables.items():
        (data_dir / f"{name}.parquet").mkdir(parents=True)
        for part in range(FILES_PER_TABLE):
            pq.write_table(
                make_arrow_table(name, rows[part::FILES_PER_TABLE]),
                data_dir / f"{name}.parquet/{part}.parquet",
            )
    return str(data_dir)


def make_table_df(spark, name, rows):
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_sales_df(spark, **columns):
    """Build a sales DataFrame with IDs starting at 1. Lists give per-row values; anything else is a constant."""
    num_rows = max(
        len(values) for values in columns.values() if isinstance(values, list)
    )
    columns = {
        name: values if isinstance(values, list) else [values] * num_rows
        for name, values in columns.items()
    }
    rows = [
        {"sale_id": i + 1} | {name: values[i] for name, values in columns.items()}
        for i in range(num_rows)
    ]
    return make_table_df(spark, "sale_history", rows)


def make_lines_df(spark, *lines):
    """Build a ``dat_lines`` DataFrame from the lines of a single archive member."""
    member = {"source_path": "office/2023.zip", "member_no": 1}
    rows = [
        member | {"line_id": line_no, "line_no": line_no, "line": line}
        for line_no, line in enumerate(lines, 1)
    ]
    return make_table_df(spark, "dat_lines", rows)


def make_archives_df(spark, contents):
    rows = [
        {"source_path": path, "size_bytes": len(data), "content": data}
        for path, data in contents.items()
    ]
    return make_table_df(spark, "release_archives", rows)


def make_zip(entries, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in entries.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def connect_duckdb(data_dir):
    """Return a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.sql(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def column(df, name, order_by=None):
    return [row[name] for row in (df.orderBy(order_by) if order_by else df).collect()]


def _as_arrow(rows):
    if isinstance(rows, DataFrame):
        return rows.toArrow()
    return rows.to_arrow_table() if isinstance(rows, duckdb.DuckDBPyRelation) else rows


def _sorted_rows(rows):
    def sort_key(row):
        non_float_values = [
            (value is None, value) for value in row if not isinstance(value, float)
        ]
        return repr(non_float_values), [
            value for value in row if isinstance(value, float)
        ]

    return sorted(
        (
            zip(*rows.to_pydict().values())
            if isinstance(rows, pa.Table)
            else map(tuple, rows)
        ),
        key=sort_key,
    )


def _values_match(found, wanted):
    both_floats = isinstance(found, float) and isinstance(wanted, float)
    return (
        math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
        if both_floats
        else found == wanted
    )


def assert_same_rows(found, wanted):
    """Assert that rows match in any order. Also compare column names and types if both sides have a schema."""
    found = _as_arrow(found)
    wanted = _as_arrow(wanted)
    if isinstance(found, pa.Table) and isinstance(wanted, pa.Table):
        assert list(zip(found.schema.names, found.schema.types)) == list(
            zip(wanted.schema.names, wanted.schema.types)
        )
    found = _sorted_rows(found)
    wanted = _sorted_rows(wanted)
    for actual_row, expected_row in zip(found, wanted):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(found) == len(wanted), (len(found), len(wanted))


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
