"""Data quality audits: row counts per extraction stage, rejected lines, coercion failures and column profiles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, inline, lit, struct, when

from deedflow.operators.cleaning import (
    DATE_CONVERSIONS,
    NUMBER_CONVERSIONS,
    DateRules,
    parse_dates,
)
from deedflow.operators.legal import is_complete_legal, legal_key
from deedflow.operators.records import (
    classify_lines,
    is_legal_line,
    is_sale_line,
    extract_named_fields,
    sale_records,
    split_fields,
)
from deedflow.scaling.joins import salted_join
from deedflow.schema import LEGAL_KEY, SALE_FIELDS, SaleField


def _with_sale_outcome(parsed: DataFrame, rules: DateRules) -> DataFrame:
    """Add an ``outcome`` column: ``exported`` or the rejection reason for sale lines, and null for other lines."""
    is_complete = col("is_complete")
    outcome = when(~is_complete, "short_sale").when(
        is_complete, coalesce(rules.fault(), lit("exported"))
    )
    return parse_dates(parsed).withColumn("outcome", outcome)


def count_stages(parsed: DataFrame, rules: DateRules) -> DataFrame:
    """Count lines read, records parsed per layout, rows dropped per date rule and rows exported, by ``source_path``.

    ``parsed`` is the output of :func:`parse_lines`. If it is materialized, only four narrow columns are read.
    """
    conditions = {
        "n_lines": "true",
        "n_short": "outcome = 'short_sale'",
        "n_current": "is_complete AND layout = 'current'",
        "n_archived": "is_complete AND layout = 'archived'",
        "n_null_date": "outcome = 'no_date'",
        "n_future": "outcome = 'future_date'",
        "n_early": "outcome = 'early_date'",
        "n_exported": "outcome = 'exported'",
    }
    counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    return _with_sale_outcome(parsed, rules).groupBy("source_path").agg(*counts)


def find_rejected_lines(
    lines: DataFrame, order_cols: Sequence[str], rules: DateRules
) -> DataFrame:
    """Return the sale and legal lines that extraction rejects, each with its ``reason``.

    ``order_cols`` uniquely identify a line. A legal line that is only superseded by a later one is not rejected.
    """
    parsed_sales = extract_named_fields(classify_lines(lines.filter(is_sale_line())))
    rejected_sales = _with_sale_outcome(parsed_sales, rules).filter(
        "outcome <> 'exported'"
    )

    legal_lines = split_fields(lines.filter(is_legal_line())).withColumns(
        {**legal_key(), "is_complete": is_complete_legal()}
    )
    sale_keys = (
        sale_records(lines).filter("layout = 'current'").select(*LEGAL_KEY).distinct()
    )
    joined = salted_join(
        legal_lines,
        sale_keys.withColumn("has_sale", lit(True)),
        LEGAL_KEY,
        "left",
        spread_by=order_cols,
    )
    rejected_legal = joined.filter("NOT is_complete OR has_sale IS NULL")

    return rejected_sales.selectExpr(*lines.columns, "outcome AS reason").unionByName(
        rejected_legal.selectExpr(
            *lines.columns, "IF(is_complete, 'orphan_legal', 'short_legal') AS reason"
        )
    )


def count_coercion_failures(records: DataFrame) -> DataFrame:
    """Count blank, invalid and valid values per ``source_path`` and date or numeric field."""

    def check_coercion(name, convert):
        raw_value = col(name)
        is_blank = coalesce(raw_value == "", lit(True))
        invalid_value = when(~is_blank & convert(raw_value).isNull(), raw_value)
        return struct(
            lit(name).alias("field"),
            is_blank.alias("is_blank"),
            invalid_value.alias("invalid"),
        )

    checks = array(
        *(
            check_coercion(*conversion)
            for conversion in (DATE_CONVERSIONS | NUMBER_CONVERSIONS).items()
        )
    )
    grouped = records.select("source_path", inline(checks)).groupBy(
        "source_path", "field", "is_blank", "invalid"
    )
    return (
        grouped.count()
        .groupBy("source_path", "field")
        .agg(
            expr("sum(IF(is_blank, count, 0)) AS n_blank"),
            expr("sum(IF(invalid IS NOT NULL, count, 0)) AS n_invalid"),
            expr("sum(IF(NOT is_blank AND invalid IS NULL, count, 0)) AS n_valid"),
            expr(
                "min_by(invalid, struct(-count, invalid)) FILTER (WHERE invalid IS NOT NULL) AS commonest_invalid"
            ),
        )
    )


def profile_columns(sales: DataFrame) -> DataFrame:
    """Return the row count, null count, exact distinct count and mode frequency per record layout and sale column."""

    def build_stack_args(field: SaleField) -> str:
        if field.type == "string":
            return f"'{field.name}', {field.name}, double(NULL)"
        numeric_expr = (
            f"unix_date({field.name})" if field.type == "date" else field.name
        )
        return f"'{field.name}', string(NULL), double({numeric_expr})"

    unpivoted = sales.selectExpr(
        "sale_counter IS NULL AS is_archived",
        f"stack({len(SALE_FIELDS)}, {', '.join(map(build_stack_args, SALE_FIELDS))}) AS (column_name, text, number)",
    )
    value_counts = (
        unpivoted.groupBy(*unpivoted.columns)
        .count()
        .withColumn("is_null", expr("text IS NULL AND number IS NULL"))
    )
    return value_counts.groupBy(
        expr("IF(is_archived, 'archived', 'current') AS layout"), "column_name"
    ).agg(
        expr("sum(count) AS n_rows"),
        expr("sum(IF(is_null, count, 0)) AS n_null"),
        expr("count_if(NOT is_null) AS n_distinct"),
        expr("max(IF(is_null, 0, count)) AS top_count"),
    )
