"""Queries that clean raw text records into sales, as individual steps and as a full pipeline."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from deedflow.operators.cleaning import (
    TITLE_CASE_COLUMNS,
    area_in_square_metres,
    clean_records,
    conform_to_schema,
    filter_dates,
    title_case_names,
    parse_dates,
    type_numbers,
)
from deedflow.operators.records import parse_digit_tag_records
from deedflow.queries.presets import DATE_RULES
from deedflow.queries.records import (
    ARCHIVED_FIELDS_SQL,
    PARSE_SALE_RECORDS_SQL,
    SALE_LINES_SQL,
    UNION_LAYOUTS_SQL,
    parse_sale_records,
    union_layouts,
)
from deedflow.schema import TEXT_COLUMNS
from deedflow.sources.tables import read_table


def number_sql(text: str) -> str:
    """Return a DuckDB expression that parses ``text`` as a finite decimal number."""
    number = f"try_cast({text} AS DOUBLE)"
    is_decimal = rf"regexp_full_match({text}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    return f"if({is_decimal} AND isfinite({number}), {number}, NULL)"


def whole_number_sql(text: str) -> str:
    """Return a DuckDB expression that parses ``text`` as an integer."""
    return f"if({number_sql(text)} % 1 = 0, try_cast({number_sql(text)} AS INT), NULL)"


def compact_date_sql(text: str) -> str:
    """Return a DuckDB expression that parses ``text`` as a ``YYYYMMDD`` date."""
    return rf"if(regexp_full_match({text}, '\d{{8}}') AND {text} >= '0001', try_strptime({text}, '%Y%m%d')::DATE, NULL)"


_DATES_SQL = ", ".join(
    f"{compact_date_sql(name)} AS {name}"
    for name in ("contract_date", "settlement_date")
)
_NUMBERS_SQL = f"""
    {whole_number_sql("post_code")} AS post_code, {number_sql("area")} AS area,
    {number_sql("purchase_price")} AS purchase_price
"""
_SQUARE_METRES_SQL = "if(area_type = 'H', area * 10000, area) AS area"
_TITLES_SQL = ", ".join(
    rf"""array_to_string(list_transform(
        regexp_extract_all({name}, '[\p{{Lu}}\p{{Ll}}\p{{Lt}}]+|[^\p{{Lu}}\p{{Ll}}\p{{Lt}}]+'),
        lambda word: upper(word[1]) || lower(word[2:])), '') AS {name}"""
    for name in TITLE_CASE_COLUMNS
)
BLANKS_AS_NULL_SQL = ", ".join(f"nullif({name}, '') AS {name}" for name in TEXT_COLUMNS)


def build_cleaning_sql(records_sql: str) -> str:
    """Build a DuckDB query that applies every cleaning step to the subquery ``records_sql``."""
    return f"""
        SELECT * REPLACE ({BLANKS_AS_NULL_SQL}) FROM (
            SELECT * REPLACE ({_SQUARE_METRES_SQL}, {_TITLES_SQL})
            FROM (SELECT * REPLACE ({_DATES_SQL}, {_NUMBERS_SQL}) FROM ({records_sql}))
            WHERE contract_date BETWEEN DATE '1990-01-01' AND DATE '2024-03-04'
        )
    """


COERCE_DATES_SQL = f"SELECT line_id, {_DATES_SQL} FROM ({UNION_LAYOUTS_SQL})"


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the contract and settlement dates; blank or invalid values become null."""
    return parse_dates(union_layouts(spark, data_dir)).select(
        "line_id", "contract_date", "settlement_date"
    )


COERCE_NUMBERS_SQL = (
    f"SELECT line_id, area_type, {_NUMBERS_SQL} FROM ({UNION_LAYOUTS_SQL})"
)


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast post code, area and purchase price to numeric types; blank or unparseable values become null."""
    typed_df = type_numbers(union_layouts(spark, data_dir))
    return typed_df.select(
        "line_id", "area_type", "post_code", "area", "purchase_price"
    )


DROP_FUTURE_SQL = (
    f"SELECT * FROM ({COERCE_DATES_SQL}) WHERE contract_date <= DATE '2024-03-04'"
)


def drop_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the future-contract filter, which also drops records with a null contract date."""
    return filter_dates(
        coerce_dates(spark, data_dir), replace(DATE_RULES, drop_early=False)
    )


DROP_EARLY_SQL = f"SELECT * FROM ({COERCE_DATES_SQL}) WHERE contract_date >= DATE '1990-01-01' OR contract_date IS NULL"


def drop_early(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply only the pre-1990 contract filter, which keeps records with a null contract date."""
    return filter_dates(
        coerce_dates(spark, data_dir), replace(DATE_RULES, drop_future=False)
    )


AREA_TO_SQM_SQL = (
    f"SELECT line_id, area_type, {_SQUARE_METRES_SQL} FROM ({COERCE_NUMBERS_SQL})"
)


def area_to_sqm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each record's area to square metres, keeping the original unit in ``area_type``."""
    return area_in_square_metres(coerce_numbers(spark, data_dir)).select(
        "line_id", "area_type", "area"
    )


TITLE_CASE_SQL = f"SELECT line_id, {_TITLES_SQL} FROM ({UNION_LAYOUTS_SQL})"


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the place name and purpose columns to title case."""
    return title_case_names(union_layouts(spark, data_dir)).select(
        "line_id", *TITLE_CASE_COLUMNS
    )


CLEAN_SALE_RECORDS_SQL = f"SELECT * EXCLUDE (layout, district_code) FROM ({build_cleaning_sql(PARSE_SALE_RECORDS_SQL)})"


def clean_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast, date-filter and normalise the parsed records, returning ``line_id`` followed by the 20 sale columns."""
    return conform_to_schema(
        clean_records(parse_sale_records(spark, data_dir), DATE_RULES), "line_id"
    )


CONFORM_SCHEMA_SQL = f"SELECT * EXCLUDE (line_id) FROM ({CLEAN_SALE_RECORDS_SQL})"


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the clean records to exactly the published columns, in the published order."""
    return conform_to_schema(clean_sale_records(spark, data_dir))


_DIGIT_TAGS_SQL = rf"""
    SELECT line_id, f[3] AS source_tag, len(f) >= 25 AS was_misread, {ARCHIVED_FIELDS_SQL}
    FROM ({SALE_LINES_SQL}) WHERE len(f) >= 18 AND regexp_full_match(f[3], '\p{{L}}+\d[\p{{L}}\d]*')
"""
RECOVER_ARCHIVED_SOURCES_SQL = (
    f"SELECT * EXCLUDE (district_code) FROM ({build_cleaning_sql(_DIGIT_TAGS_SQL)})"
)


def recover_archived_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover archived sales that are dropped or parsed incorrectly because their source tag contains a digit."""
    records_df = parse_digit_tag_records(read_table(spark, data_dir, "dat_lines"))
    return conform_to_schema(
        clean_records(records_df, DATE_RULES), "line_id", "source_tag", "was_misread"
    )
