"""Parse land parcels from free-text legal descriptions.

A description lists one or more plans, each with its lots, in short or long form:

    12/34567    12/SP34567    12/3/34567 (lot, section, plan)
    LOT 12 PLAN 34567    LOTS 1, 2, 5-8 SEC 2 & PT 9 SEC 3 D.P. 34567 EXCL "STOCK ROUTE"
"""

from string import digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    arrays_zip,
    btrim,
    coalesce,
    col,
    explode_outer,
    expr,
    flatten,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    transform,
    translate,
    upper,
    when,
)

from deedflow.functions.general import prevent_inlining
from deedflow.functions.text import blank_to_null, strip
from deedflow.scaling.ranges import MAX_RANGE_LENGTH, explode_range

_IDENTIFIER = r"(?:[0-9]++[A-Z]?|[A-Z](?!\.[A-Z]))\b"
_SEPARATOR = r"\s*+(?:[,;&]|AND\b)\s*+"
_LOT_WORD = r"(?:LOTS?|PT|PART)(?![A-Z])"
_LOT_PREFIX = r"(?:(?:PT|PART)\b\.?\s*+(?:OF\s++)?)?(?:LOTS?(?:\s++|(?=[0-9])))?"
_LOT = rf"(?<![0-9A-Z/]){_LOT_PREFIX}{_IDENTIFIER}(?:\s*+(?:-|TO\b)\s*+[0-9]++\b)?"
_LOT_SEPARATOR = rf"(?:{_SEPARATOR}|\s++(?={_LOT_WORD}))"
# Captures a list of lots and their optional section.
_SECTION = rf"({_LOT}(?:{_LOT_SEPARATOR}{_LOT})*+)(?:(?:\s*+/(?=\s*+\w++\s*+/)|[\s,]++SEC(?:TION)?\b\.?)\s*+({_IDENTIFIER}))?"
_PLAN_WORD = r"(?:STRATA PLAN|DEPOSITED PLAN|PLAN|[DS]\.? ?P\.?)"
_PLAN = rf"(?:\s*+/{{1,2}}\s*+|[\s,]++(?:IN\s++)?(?={_PLAN_WORD}))({_PLAN_WORD})?\s*+([0-9]++)"
# The plan is optional so that a long lot list without one is scanned once, rather than rescanned from every lot.
_CLAUSE = rf"({_SECTION}(?:{_LOT_SEPARATOR}{_SECTION})*+)(?:{_PLAN})?"
# Rewrites a clause as sections, plan keyword and plan number. The slash lets a short-form section be matched again.
_CLAUSE_REPLACEMENT = "$1/|$6|$7"

_SHARE = r"\b[0-9]++/[0-9]++\s*+(?:SHARE|INTEREST)S?\b"
# An exclusion extends to the end of the text, unless it has no number and is followed by another lot.
_EXCLUSION = rf'(?s)\bEXCL(?:UDING|UDES)?\b\.?(\s*+(?:"[^"]*+"|[^0-9,;&"]*?)(?={_SEPARATOR}(?:{_LOT_WORD}|\w++/))|.*)'
_LOT_RANGE = r"^([0-9]++)\s*+(?:-|TO)\s*+([0-9]++)\z"


def strip_leading_zeros(number: Column | str) -> Column:
    """Strip leading zeros from a lot, section or plan number."""
    return regexp_replace(number, "^0+(?=[0-9])", "")


def _remove_matches(text: Column, guard_pattern: str, pattern: str) -> Column:
    """Replace matches of ``pattern`` with a space, evaluating it only where ``text`` matches ``guard_pattern``."""
    return when(
        text.rlike(guard_pattern), regexp_replace(text, pattern, " ")
    ).otherwise(text)


def _extract_plans(text: Column) -> Column:
    """Return an array of ``[sections, plan keyword, plan number]``, one for each clause that has a plan."""
    clauses = regexp_extract_all(text, lit(_CLAUSE), 0)
    clause_parts = transform(
        clauses,
        lambda clause: split(
            regexp_replace(clause, _CLAUSE, _CLAUSE_REPLACEMENT), r"\|"
        ),
    )
    return F.filter(clause_parts, lambda clause: clause[2] != "")


def _digit_count(text: Column) -> Column:
    return length(text) - length(translate(text, digits, ""))


def _explode_clauses(sales: DataFrame) -> DataFrame:
    """Explode each description into one row per ``clause``, with its ``excluded`` text and ``is_partly_read`` flag."""
    text, land, clauses, excluded = map(col, ("text", "land", "clauses", "excluded"))
    exclusions = when(
        text.contains("EXCL"), regexp_extract_all(text, lit(_EXCLUSION), 1)
    )
    exclusions = transform(
        exclusions, lambda exclusion: btrim(strip(exclusion), lit('"'))
    )
    has_unparsed_digits = _digit_count(land) > _digit_count(
        array_join(flatten(clauses), "")
    )
    has_ambiguous_exclusion = excluded.rlike(
        rf"[0-9]{_SEPARATOR}(?:{_LOT_WORD}|\w++/)"
    ).eqNullSafe(True)
    return (
        sales.filter("legal_description IS NOT NULL")
        .withColumn(
            "text",
            prevent_inlining(
                _remove_matches(upper("legal_description"), "SHARE|INTEREST", _SHARE)
            ),
        )
        .withColumn(
            "excluded", prevent_inlining(blank_to_null(array_join(exclusions, "; ")))
        )
        .withColumn("land", prevent_inlining(_remove_matches(text, "EXCL", _EXCLUSION)))
        .withColumn("clauses", prevent_inlining(_extract_plans(land)))
        .withColumn(
            "is_partly_read",
            prevent_inlining(
                (size(clauses) == 0) | has_unparsed_digits | has_ambiguous_exclusion
            ),
        )
        .withColumn("clause", explode_outer(array_distinct(clauses)))
    )


def split_parcels(sales: DataFrame) -> DataFrame:
    """Explode ``legal_description`` into one row per sale and parcel, appending parcel columns to the other columns.

    ``parcel_id`` is a canonical id, identical across description formats. ``is_part`` flags that only part of the lot
    was sold, and ``excluded`` holds the exclusion text. ``is_partly_read`` flags a description that has no plan, a
    number that belongs to no parcel, or lots whose exclusion is ambiguous. A description with no parsable plan yields
    one row with null parcel columns; a null description yields no rows. A range of over ten billion lots can only be a
    data entry error, so it stays a single row with the range as its ``lot`` and is also flagged.
    """
    passthrough_cols = [
        lot_name for lot_name in sales.columns if lot_name != "legal_description"
    ]
    sections = col("clause")[0]
    item = col("item")
    lot_name = col("name")
    lot_lists = arrays_zip(
        regexp_extract_all(sections, lit(_SECTION), 1).alias("lots"),
        regexp_extract_all(sections, lit(_SECTION), 2).alias("section"),
    )
    range_start, range_end = (
        regexp_extract(lot_name, _LOT_RANGE, group_index).try_cast("bigint")
        for group_index in (1, 2)
    )
    # Fast path: plain numbers are by far the most common items, so they skip the regexes.
    is_numeric = btrim(item, lit(digits)) == ""
    items = (
        _explode_clauses(sales)
        .withColumn("plan", strip_leading_zeros(col("clause")[2]))
        .withColumn(
            "plan_kind",
            expr(
                "IF(clause[1] LIKE 'S%', 'strata', IF(clause IS NULL, NULL, 'deposited'))"
            ),
        )
        .withColumn("list", explode_outer(lot_lists))
        .withColumn("section", blank_to_null(strip_leading_zeros("list.section")))
        .withColumn(
            "item",
            explode_outer(
                array_distinct(regexp_extract_all("list.lots", lit(_LOT), 0))
            ),
        )
        .withColumn(
            "name",
            when(is_numeric, item).otherwise(
                regexp_replace(item, f"^{_LOT_PREFIX}", "")
            ),
        )
        .withColumn(
            "is_endless",
            ~is_numeric
            & lot_name.rlike(_LOT_RANGE)
            & ~(range_end - range_start < MAX_RANGE_LENGTH).eqNullSafe(True),
        )
        .withColumn(
            "range",
            when(
                ~is_numeric & ~col("is_endless") & (range_start <= range_end),
                array(range_start, range_end),
            ),
        )
    )
    lots = explode_range(items, col("range")[0], col("range")[1], "number")
    return lots.withColumn(
        "lot", coalesce(col("number").cast("string"), strip_leading_zeros(lot_name))
    ).selectExpr(
        *passthrough_cols,
        "concat(lot, '/', coalesce(section, ''), '/', IF(plan_kind = 'strata', 'SP', 'DP'), plan) AS parcel_id",
        "lot",
        "section",
        "plan",
        "plan_kind",
        "startswith(item, 'PT') OR startswith(item, 'PART') AS is_part",
        "excluded",
        "is_partly_read OR is_endless IS TRUE AS is_partly_read",
    )
