"""Data quality audits of the source files, the extraction and the clean table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deedflow.operators.audits import (
    count_coercion_failures,
    count_stages,
    find_rejected_lines,
    profile_columns,
)
from deedflow.operators.legal import parse_lines
from deedflow.operators.members import check_trailers, find_duplicate_members
from deedflow.operators.records import sale_records
from deedflow.queries.cleaning import (
    COERCE_DATES_SQL,
    compact_date_sql,
    number_sql,
    whole_number_sql,
)
from deedflow.queries.presets import DATE_RULES
from deedflow.queries.records import CURRENT_SALES_SQL, UNION_LAYOUTS_SQL
from deedflow.schema import SALE_COLUMNS
from deedflow.sources.storage import materialize
from deedflow.sources.tables import read_table, read_table_repartitioned

EXTRACT_STAGE_COUNTS_SQL = f"""
    SELECT source_path, count(*) AS n_lines,
        count(*) FILTER (starts_with(line, 'B;') AND layout IS NULL) AS n_short,
        count(*) FILTER (layout = 'current') AS n_current,
        count(*) FILTER (layout = 'archived') AS n_archived,
        count(*) FILTER (layout IS NOT NULL AND day IS NULL) AS n_null_date,
        count(*) FILTER (day > DATE '2024-03-04') AS n_future,
        count(*) FILTER (day < DATE '1990-01-01') AS n_early,
        count(*) FILTER (day BETWEEN DATE '1990-01-01' AND DATE '2024-03-04') AS n_exported
    FROM dat_lines
    LEFT JOIN (
        SELECT line_id, layout, {compact_date_sql("contract_date")} AS day FROM ({UNION_LAYOUTS_SQL})
    ) USING (line_id)
    GROUP BY ALL
"""


def extract_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an audit table that counts lines, parsed records, rows filtered by date and rows exported per release."""
    counts = count_stages(
        parse_lines(read_table(spark, data_dir, "dat_lines")), DATE_RULES
    )
    return materialize(counts, "stage_counts")


STAGE_COUNTS_SQL = (
    f"SELECT sum(COLUMNS('^n_'))::BIGINT FROM ({EXTRACT_STAGE_COUNTS_SQL})"
)


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stage counts of a full extraction into one row, from lines read to rows exported."""
    counts = count_stages(
        parse_lines(read_table(spark, data_dir, "dat_lines")), DATE_RULES
    ).drop("source_path")
    return counts.agg(*(F.sum(name).alias(name) for name in counts.columns))


QUARANTINE_BAD_RECORDS_SQL = f"""
    SELECT line_id, source_path,
        CASE
            WHEN f[1] = 'C' AND len(f) < 6 THEN 'short_legal'
            WHEN f[1] = 'C' THEN if(sale_keys.key IS NULL, 'orphan_legal', NULL)
            WHEN dates.line_id IS NULL THEN 'short_sale'
            WHEN contract_date IS NULL THEN 'no_date'
            WHEN contract_date > DATE '2024-03-04' THEN 'future_date'
            WHEN contract_date < DATE '1990-01-01' THEN 'early_date'
        END AS reason,
        line
    FROM (SELECT *, string_split(line, ';') AS f FROM dat_lines WHERE line[:2] IN ('B;', 'C;'))
    LEFT JOIN ({COERCE_DATES_SQL}) AS dates USING (line_id)
    LEFT JOIN (
        SELECT DISTINCT [district_code, property_id, sale_counter] AS key FROM ({CURRENT_SALES_SQL})
    ) AS sale_keys ON f[2:4] = sale_keys.key
    WHERE reason IS NOT NULL
"""


def quarantine_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every sale or legal line that extraction would silently drop to a quarantine table, with the reason."""
    rejected_lines = find_rejected_lines(
        read_table(spark, data_dir, "dat_lines"), ["line_id"], DATE_RULES
    )
    return materialize(
        rejected_lines.select("line_id", "source_path", "reason", "line"), "quarantine"
    )


_READABLE_SQL = " UNION ALL ".join(
    f"""
    SELECT line_id, '{name}' AS field, coalesce({name}, '') AS text, {cast_sql(name)} IS NOT NULL AS is_valid FROM records
    """
    for name, cast_sql in {
        "contract_date": compact_date_sql,
        "settlement_date": compact_date_sql,
        "purchase_price": number_sql,
        "area": number_sql,
        "post_code": whole_number_sql,
    }.items()
)
FIELD_COERCION_REPORT_SQL = f"""
    WITH records AS ({UNION_LAYOUTS_SQL}), cells AS (
        SELECT *, text <> '' AND NOT is_valid AS is_invalid,
            count(*) OVER (PARTITION BY source_path, field, text) AS repeats
        FROM ({_READABLE_SQL}) JOIN dat_lines USING (line_id)
    )
    SELECT source_path, field, count(*) FILTER (text = '') AS n_blank, count(*) FILTER (is_invalid) AS n_invalid,
        count(*) FILTER (is_valid) AS n_valid,
        first(text ORDER BY repeats DESC, text) FILTER (is_invalid) AS commonest_invalid
    FROM cells GROUP BY ALL
"""


def field_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per release, the date and numeric values that are coerced to null because they are blank or unparseable."""
    return count_coercion_failures(
        sale_records(read_table_repartitioned(spark, data_dir, "dat_lines"))
    )


MEMBER_TRAILER_CHECK_SQL = r"""
    SELECT source_path, member_no, n_sale_lines,
        if(regexp_full_match(declared, '\d{1,18}'), try_cast(declared AS BIGINT), NULL) AS declared_sales,
        CASE
            WHEN declared IS NULL THEN 'no_trailer'
            WHEN declared_sales IS NULL THEN 'bad_trailer'
            WHEN declared_sales <> n_sale_lines THEN 'mismatch'
            ELSE 'ok'
        END AS status
    FROM (
        SELECT source_path, member_no, count(*) FILTER (starts_with(line, 'B;')) AS n_sale_lines,
            arg_max(split_part(line, ';', 3), line_id) FILTER (starts_with(line, 'Z;')) AS declared
        FROM dat_lines GROUP BY ALL
    )
"""


def member_trailer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each data file against the sale count in its trailer, to detect truncated or incomplete deliveries."""
    return check_trailers(read_table(spark, data_dir, "dat_lines"))


REPEATED_MEMBERS_SQL = """
    SELECT source_path, member_no, first(source_path) OVER copies AS original_path,
        first(member_no) OVER copies AS original_member_no, n_lines, n_sale_lines
    FROM (
        SELECT source_path, member_no, list(line ORDER BY line_id) AS content, min(line_id) AS first_line_id,
            count(*) AS n_lines, count(*) FILTER (starts_with(line, 'B;')) AS n_sale_lines
        FROM dat_lines GROUP BY ALL
    )
    WINDOW copies AS (PARTITION BY content ORDER BY first_line_id)
    QUALIFY row_number() OVER copies > 1
"""


def repeated_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate data files, whose sales would be double-counted."""
    return find_duplicate_members(read_table(spark, data_dir, "dat_lines"))


COLUMN_QUALITY_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT layout, '{name}' AS column_name, sum(n)::BIGINT AS n_rows, sum(if(value IS NULL, n, 0))::BIGINT AS n_null,
        count(value) AS n_distinct, max(if(value IS NULL, 0, n)) AS top_count
    FROM (
        SELECT if(sale_counter IS NULL, 'archived', 'current') AS layout, {name} AS value, count(*) AS n
        FROM sale_history GROUP BY ALL
    )
    GROUP BY ALL
    """ for name in SALE_COLUMNS)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every sale column per record layout, to show which fields a search can rely on."""
    return profile_columns(read_table_repartitioned(spark, data_dir, "sale_history"))
