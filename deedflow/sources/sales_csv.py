"""Read and write the published sales CSV format: a header, all fields double-quoted, embedded quotes doubled."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_csv, lit, raise_error, when

from deedflow.functions.coercion import from_iso_date, to_number, to_whole_number
from deedflow.functions.general import prevent_inlining
from deedflow.schema import SALE_COLUMNS, SALE_FIELDS, SaleField
from deedflow.sources.csv_records import read_csv_records
from deedflow.sources.storage import exists, overwrite_writer

_DIALECT = {
    "escape": '"',
    # If unset, this defaults to the NUL character, which the reader would then drop.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# Level three compresses these files almost as well as the default, in a third of the time.
_GZIP = {"compression": "gzip", "zlib.compress.level": "THREE"}

# Limit the file size, since each file is read back by a single task.
_ROWS_PER_FILE = 1_000_000

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD_PATTERN = rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")[^,\n]*+)'
_HEADER_PREFIX = f'"{SALE_FIELDS[0].header}",'
_HEADER_FIELD_PATTERNS = [f'"?{field.header}"?' for field in SALE_FIELDS]
# Match a header written by other tools (optional BOM and quotes), in the published column order or in any order.
_LOOSE_HEADER_PATTERN = rf"^\uFEFF?{','.join(_HEADER_FIELD_PATTERNS)}\z"
_ANY_HEADER_PATTERN = rf"^\uFEFF?(?:(?:{'|'.join(_HEADER_FIELD_PATTERNS)})(?:,|\z)){{{len(_HEADER_FIELD_PATTERNS)}}}"
_CONVERSIONS = {"date": from_iso_date, "double": to_number, "int": to_whole_number}


class LoadedExport(NamedTuple):
    """An export's non-header lines, each with ``file_path`` and either the sale columns or the malformed ``line``."""

    lines: DataFrame

    @property
    def sales(self) -> DataFrame:
        """The parsed sales, with typed columns."""
        return self.lines.filter("line IS NULL").select(*SALE_COLUMNS)

    @property
    def malformed(self) -> DataFrame:
        """The lines that could not be parsed as a sale."""
        return self.lines.filter("line IS NOT NULL").select("file_path", "line")


def _format_field(field: SaleField) -> str:
    """Return SQL that formats a field, avoiding scientific notation (12000000.0, not 1.2E7) where it round-trips."""
    if field.type != "double":
        return field.name
    decimal_sql = f"regexp_replace(string(try_cast({field.name} AS decimal(38, 10))), '(?<=[0-9])0+$', '')"
    return f"IF(abs({field.name}) BETWEEN 1e7 AND 1e27, {decimal_sql}, string({field.name}))"


def write_sales_csv(sales: DataFrame, path: str, *, compressed: bool = False) -> None:
    """Write the 20 sale columns as a folder of CSV files, overwriting any previous output."""
    formatted_df = sales.selectExpr(
        *(f"{_format_field(field)} AS `{field.header}`" for field in SALE_FIELDS)
    )
    writer = overwrite_writer(formatted_df, path).options(
        **_DIALECT, **(_GZIP if compressed else {})
    )
    writer.save(
        format="csv",
        header=True,
        quoteAll=True,
        emptyValue="",
        maxRecordsPerFile=_ROWS_PER_FILE,
    )


def export_sales(sales: DataFrame, path: str, *, has_rows: bool | None = None) -> bool:
    """Like :func:`write_sales_csv`, but write no CSV file for an empty table. Return whether there were rows.

    Pass ``has_rows`` if it is already known, to skip the emptiness check.
    """
    if has_rows is None:
        has_rows = not sales.isEmpty()
    if has_rows:
        write_sales_csv(sales, path)
    elif exists(sales.sparkSession, path):
        # An empty result must still overwrite the previous output. A partitioned write creates no data file.
        overwrite_writer(sales.limit(0), path, partition_by=SALE_COLUMNS[0]).save(
            format="csv"
        )
    return has_rows


def read_sales_csv(
    spark: SparkSession, paths: Sequence[str], base_path: str | None = None
) -> DataFrame:
    """Read the output of :func:`write_sales_csv`. All values round-trip, except that empty strings become null.

    A mismatched header or malformed line raises an error. With ``base_path``, the ``column=value`` folders below it
    are added as partition columns.
    """
    schema = ", ".join(f"`{field.header}` {field.type}" for field in SALE_FIELDS)
    reader = spark.read.schema(schema).options(
        **_DIALECT, **({"basePath": base_path} if base_path else {})
    )
    csv_df = reader.csv(
        list(paths), header=True, enforceSchema=False, multiLine=True, mode="FAILFAST"
    )
    return csv_df.withColumnsRenamed(
        {field.header: field.name for field in SALE_FIELDS}
    )


def load_export(spark: SparkSession, path: str, *, loose: bool = False) -> LoadedExport:
    """Read possibly truncated or edited CSV files. Invalid values become null; malformed lines are quarantined.

    By default, each sale is one line with every field quoted. Use ``loose`` for files saved by another tool: quotes
    are then optional, quoted fields may contain line breaks, and a file with reordered columns raises an error.

    Each line's structure is validated before parsing, because Spark's CSV reader accepts a line that was truncated
    inside its last field.
    """
    line = col("line")
    well_formed = col("well_formed")
    if loose:
        lines = read_csv_records(spark, path)
        field_pattern = _FIELD_PATTERN
        column_order_error = raise_error(
            concat(
                "file_path", lit(" does not have its columns in the published order.")
            )
        )
        is_header = (
            when(~line.rlike(_ANY_HEADER_PATTERN), False)
            .when(line.rlike(_LOOSE_HEADER_PATTERN), True)
            .otherwise(column_order_error)
        )
    else:
        lines = spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_path", "value AS line"
        )
        field_pattern = _QUOTED_FIELD_PATTERN
        is_header = well_formed & line.startswith(_HEADER_PREFIX)
    # Prepend an empty field, since the parser treats a leading U+FEFF in a task's first line as a byte-order mark.
    schema = ", ".join(f"{name} string" for name in ("_ahead", *SALE_COLUMNS))
    fields = from_csv(concat(lit(","), line), schema, _DIALECT)
    typed_columns = {
        f.name: _CONVERSIONS[f.type](col(f.name))
        for f in SALE_FIELDS
        if f.type in _CONVERSIONS
    }
    return LoadedExport(
        lines.withColumn(
            "well_formed",
            prevent_inlining(
                line.rlike(
                    rf"^{field_pattern}(?:,{field_pattern}){{{len(SALE_FIELDS) - 1}}}\z"
                )
            ),
        )
        .filter(~is_header)
        .withColumn("fields", prevent_inlining(when(well_formed, fields)))
        .select("file_path", when(~well_formed, line).alias("line"), "fields.*")
        .drop("_ahead")
        .withColumns(typed_columns)
    )


def write_export_lines(lines: DataFrame, path: str) -> None:
    """Write the ``line`` column of a table of export lines back to CSV files."""
    lines.select("line").write.text(path)
