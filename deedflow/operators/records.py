"""Parse raw lines into sale records with string-typed fields.

Fields are semicolon-delimited and unquoted. Field 0 is the record tag: ``B`` for a sale and ``C`` for its legal
description. Sales use either the current layout or the archived layout, which has a source tag where the current one
has the property id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, expr, get, isnotnull, split, when

from deedflow.functions.coercion import day_first_to_compact
from deedflow.functions.general import prevent_inlining
from deedflow.functions.text import get_trim_chars, strip
from deedflow.schema import SALE_FIELDS, SaleField

# Minimum field count, including the tag, for a valid line of each type.
MIN_CURRENT_FIELDS = 25
MIN_ARCHIVED_FIELDS = 18
MIN_LEGAL_FIELDS = 6

# Patterns for field 2 of an archived sale: the default, and a variant that also accepts source tags such as REGNET1.
LETTER_TAG_PATTERN = r"^\p{L}+\z"
ALPHANUMERIC_TAG_PATTERN = r"^\p{L}[\p{L}0-9]*\z"

_RECORD_FIELDS = (
    SaleField("district_code", "string", "District code", 1, 1),
    *SALE_FIELDS,
)


def is_sale_line() -> Column:
    """Return whether ``line`` is tagged as a sale, regardless of its field count."""
    return col("line").startswith("B;")


def is_legal_line() -> Column:
    """Return whether ``line`` is tagged as a legal description, regardless of its field count."""
    return col("line").startswith("C;")


def split_fields(lines: DataFrame, condition: Column | None = None) -> DataFrame:
    """Split ``line`` into untrimmed ``fields``, keeping trailing empty ones; null where ``condition`` is not met."""
    fields = split("line", ";")
    return lines.withColumn(
        "fields",
        prevent_inlining(fields if condition is None else when(condition, fields)),
    )


def classify_lines(
    lines: DataFrame, archived_tag: str = LETTER_TAG_PATTERN
) -> DataFrame:
    """Add ``fields``, ``layout`` and ``is_complete`` (enough fields for that layout); all null for non-sale lines."""
    is_archived = strip(get("fields", 2)).rlike(archived_tag)
    layout = when(is_archived, "archived").when(isnotnull("fields"), "current")
    min_fields_expr = (
        f"IF(layout = 'archived', {MIN_ARCHIVED_FIELDS}, {MIN_CURRENT_FIELDS})"
    )
    return (
        split_fields(lines, is_sale_line())
        .withColumn("layout", prevent_inlining(layout))
        .withColumn("is_complete", expr(f"array_size(fields) >= {min_fields_expr}"))
    )


def extract_named_fields(classified_lines: DataFrame) -> DataFrame:
    """Add ``district_code`` and the sale columns as trimmed strings; null where the layout has no such field.

    Both layouts are parsed in one pass, and their contract dates are normalised to the same format.
    """

    def build_field_expr(field: SaleField) -> str:
        position_expr = f"IF(layout = 'archived', {field.archived or 'NULL'}, {field.current or 'NULL'})"
        return f"btrim(get(fields, {position_expr}), _padding) AS {field.name}"

    lines_with_trim_chars = classified_lines.withColumn(
        "_padding", prevent_inlining(get_trim_chars("line"))
    )
    records = lines_with_trim_chars.selectExpr(
        *classified_lines.columns, *map(build_field_expr, _RECORD_FIELDS)
    )
    raw_date = col("contract_date")
    return records.withColumn(
        "contract_date",
        when(col("layout") == "archived", day_first_to_compact(raw_date)).otherwise(
            raw_date
        ),
    )


def sale_records(lines: DataFrame, archived_tag: str = LETTER_TAG_PATTERN) -> DataFrame:
    """Return one record per complete sale line, replacing ``line`` with ``layout`` and the named fields.

    Current-layout records have no legal description at this stage; see :mod:`deedflow.operators.legal`.
    """
    complete_lines = classify_lines(lines.filter(is_sale_line()), archived_tag).filter(
        "is_complete"
    )
    return extract_named_fields(complete_lines).drop("line", "fields", "is_complete")


def parse_digit_tag_records(lines: DataFrame) -> DataFrame:
    """Parse the archived records that the default pattern misses because their ``source_tag`` contains a digit.

    ``was_misread`` flags lines with enough fields to be misclassified as current records; the default parsing drops
    shorter ones.
    """
    classified_lines = classify_lines(
        lines.filter(is_sale_line()), ALPHANUMERIC_TAG_PATTERN
    )
    digit_tag_lines = (
        classified_lines.filter("layout = 'archived' AND is_complete")
        .withColumn("source_tag", strip(get("fields", 2)))
        .withColumn("was_misread", array_size("fields") >= MIN_CURRENT_FIELDS)
        .filter(~col("source_tag").rlike(LETTER_TAG_PATTERN))
    )
    return extract_named_fields(digit_tag_lines).drop("line", "fields", "is_complete")
