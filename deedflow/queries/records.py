"""Queries for each step of parsing staged lines into string-typed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from deedflow.functions.text import strip
from deedflow.operators.legal import (
    extract_records_with_descriptions,
    legal_lines,
    count_legal_overwrites,
    reassemble_legal_texts,
)
from deedflow.operators.records import (
    classify_lines,
    is_sale_line,
    sale_records,
    split_fields,
)
from deedflow.schema import LEGAL_KEY, SALE_COLUMNS
from deedflow.sources.tables import read_table, read_table_repartitioned

_RECORD_COLUMNS = ("line_id", "layout", "district_code", *SALE_COLUMNS)


def _strip_whitespace_sql(expr: str) -> str:
    return rf"regexp_replace({expr}, '^[\p{{Z}}\t-\r\x1c-\x1f\x85]+|[\p{{Z}}\t-\r\x1c-\x1f\x85]+$', '', 'g')"


SALE_LINES_SQL = rf"""
    SELECT *, if(coalesce(regexp_full_match(f[3], '\p{{L}}+'), false), 'archived', 'current') AS layout
    FROM (
        SELECT *, list_transform(string_split(line, ';'), lambda field: {_strip_whitespace_sql("field")}) AS f
        FROM dat_lines WHERE starts_with(line, 'B;')
    )
"""

SALE_TOKENS_SQL = f"""
    SELECT line_id, unnest(range(len(f)))::INT AS field_no, unnest(f) AS token FROM ({SALE_LINES_SQL})
"""


def sale_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each sale line into one row per trimmed field, so that unmapped fields can also be inspected."""
    fields = split_fields(
        read_table_repartitioned(spark, data_dir, "dat_lines").filter(is_sale_line())
    )
    tokens = fields.select("line_id", posexplode("fields").alias("field_no", "token"))
    return tokens.withColumn("token", strip("token"))


LAYOUT_CLASSIFY_SQL = f"""
    SELECT line_id, layout, len(f)::INT AS n_fields, len(f) >= if(layout = 'archived', 18, 25) AS is_complete
    FROM ({SALE_LINES_SQL})
"""


def layout_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each sale line by layout and flag whether it has all the fields that layout requires."""
    classified_lines = classify_lines(
        read_table(spark, data_dir, "dat_lines").filter(is_sale_line())
    )
    return classified_lines.selectExpr(
        "line_id", "layout", "array_size(fields) AS n_fields", "is_complete"
    )


CURRENT_SALES_SQL = f"""
    SELECT line_id, layout, f[2] AS district_code, f[3] AS property_id, f[4] AS sale_counter,
        f[5] AS download_datetime, f[6] AS property_name, f[7] AS unit_number, f[8] AS house_number,
        f[9] AS street_name, f[10] AS locality, f[11] AS post_code, f[12] AS area, f[13] AS area_type,
        f[14] AS contract_date, f[15] AS settlement_date, f[16] AS purchase_price, f[17] AS zoning,
        f[18] AS nature_of_property, f[19] AS primary_purpose, f[20] AS strata_lot_number, f[24] AS dealing_number,
        NULL::VARCHAR AS legal_description
    FROM ({SALE_LINES_SQL}) WHERE layout = 'current' AND len(f) >= 25
"""


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse current-layout sales into named columns. This layout has no legal description field."""
    return union_layouts(spark, data_dir).filter("layout = 'current'")


ARCHIVED_FIELDS_SQL = r"""
    f[2] AS district_code, f[5] AS property_id, NULL::VARCHAR AS sale_counter, NULL::VARCHAR AS download_datetime,
    NULL::VARCHAR AS property_name, f[6] AS unit_number, f[7] AS house_number, f[8] AS street_name, f[9] AS locality,
    f[10] AS post_code, f[14] AS area, f[15] AS area_type,
    coalesce(
        if(regexp_full_match(f[11], '\d\d?/\d\d?/\d{4}'), strftime(try_strptime(f[11], '%d/%m/%Y'), '%Y%m%d'), NULL),
        f[11]
    ) AS contract_date,
    NULL::VARCHAR AS settlement_date, f[12] AS purchase_price, f[18] AS zoning, NULL::VARCHAR AS nature_of_property,
    NULL::VARCHAR AS primary_purpose, NULL::VARCHAR AS strata_lot_number, NULL::VARCHAR AS dealing_number,
    f[13] AS legal_description
"""

ARCHIVED_SALES_SQL = f"""
    SELECT line_id, layout, {ARCHIVED_FIELDS_SQL} FROM ({SALE_LINES_SQL}) WHERE layout = 'archived' AND len(f) >= 18
"""


def archived_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse archived-layout sales into named columns. Columns missing from this layout are null."""
    return union_layouts(spark, data_dir).filter("layout = 'archived'")


ARCHIVED_DATES_SQL = f"SELECT line_id, contract_date FROM ({ARCHIVED_SALES_SQL})"


def archived_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived contract dates, normalized from day/month/year to the current layout's yyyyMMdd format."""
    return archived_sales(spark, data_dir).select("line_id", "contract_date")


UNION_LAYOUTS_SQL = f"{CURRENT_SALES_SQL} UNION ALL {ARCHIVED_SALES_SQL}"


def union_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the sales from both layouts and all files into one string-typed table, keeping duplicates."""
    return sale_records(
        read_table_repartitioned(spark, data_dir, "dat_lines")
    ).selectExpr(*_RECORD_COLUMNS)


LEGAL_RECORDS_SQL = f"""
    SELECT line_id, f[2] AS district_code, f[3] AS property_id, f[4] AS sale_counter,
        {_strip_whitespace_sql("f[6]")} AS legal_description
    FROM (SELECT *, string_split(line, ';') AS f FROM dat_lines) WHERE f[1] = 'C' AND len(f) >= 6
"""


def legal_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the join key and text of every complete legal description line."""
    return legal_lines(read_table(spark, data_dir, "dat_lines")).select(
        "line_id", *LEGAL_KEY, "legal_description"
    )


LEGAL_LAST_WINS_SQL = f"""
    SELECT district_code, property_id, sale_counter, arg_max(legal_description, line_id) AS legal_description,
        max(line_id) AS line_id, count(*) AS n_lines, count(DISTINCT legal_description) AS n_texts
    FROM ({LEGAL_RECORDS_SQL}) GROUP BY ALL
"""


def legal_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup of the latest legal description per key, with counts showing where lines were overwritten."""
    return count_legal_overwrites(read_table(spark, data_dir, "dat_lines"), ["line_id"])


LEGAL_FULL_TEXT_SQL = f"""
    WITH keyed AS (
        SELECT *, string_split(line, ';') AS f, if(f[1] = 'C' AND len(f) >= 6, f[2:4], NULL) AS key FROM dat_lines
    ), runs AS (
        SELECT *, row_number() OVER (PARTITION BY source_path, member_no ORDER BY line_id)
            - row_number() OVER (PARTITION BY source_path, member_no, key ORDER BY line_id) AS run
        FROM keyed
    )
    SELECT min(line_id) AS first_line_id, key[1] AS district_code, key[2] AS property_id, key[3] AS sale_counter,
        count(*) AS n_pieces, {_strip_whitespace_sql("string_agg(f[6], '' ORDER BY line_id)")} AS full_text
    FROM runs WHERE key IS NOT NULL GROUP BY source_path, member_no, key, run
"""


def legal_full_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multi-line legal descriptions, since the lookup keeps only the last line of each."""
    return reassemble_legal_texts(read_table(spark, data_dir, "dat_lines"))


PARSE_SALE_RECORDS_SQL = f"""
    SELECT sale.* REPLACE (legal.legal_description AS legal_description)
    FROM ({CURRENT_SALES_SQL}) AS sale
    LEFT JOIN ({LEGAL_LAST_WINS_SQL}) AS legal USING (district_code, property_id, sale_counter)
    UNION ALL {ARCHIVED_SALES_SQL}
"""


def parse_sale_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse both layouts into one string-typed table and join legal descriptions to the current-layout sales."""
    return extract_records_with_descriptions(
        read_table_repartitioned(spark, data_dir, "dat_lines"), ["line_id"]
    ).selectExpr(*_RECORD_COLUMNS)


LEGAL_JOIN_SQL = f"""
    SELECT line_id, district_code, property_id, sale_counter, legal_description
    FROM ({PARSE_SALE_RECORDS_SQL}) WHERE layout = 'current'
"""


def legal_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each current-layout sale's legal description, or null if no legal line matches its join key."""
    current_records = parse_sale_records(spark, data_dir).filter("layout = 'current'")
    return current_records.select("line_id", *LEGAL_KEY, "legal_description")
