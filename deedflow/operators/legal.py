"""Parse legal descriptions and join them to sales. Current-layout sales store them on separate lines, in any file.

``order_cols`` lists the columns that define the read order of lines and uniquely identify each line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    broadcast,
    coalesce,
    collect_list,
    count,
    get,
    sort_array,
    struct,
    when,
)

from deedflow.functions.text import strip
from deedflow.operators.records import (
    LETTER_TAG_PATTERN,
    MIN_LEGAL_FIELDS,
    classify_lines,
    is_legal_line,
    extract_named_fields,
    sale_records,
    split_fields,
)
from deedflow.scaling.joins import fits_broadcast, equi_join
from deedflow.scaling.ordered import collapse_runs, get_latest_rows
from deedflow.schema import LEGAL_KEY, MEMBER_KEY
from deedflow.sources.storage import materialize

_TEXT_FIELD_INDEX = 5


def is_complete_legal() -> Column:
    """Return whether a legal line has enough ``fields`` to include the description text."""
    return array_size("fields") >= MIN_LEGAL_FIELDS


def legal_key() -> dict[str, Column]:
    """Return the join key columns of a legal line. Values are not trimmed, so a padded key matches no sale."""
    return {
        name: get("fields", position)
        for position, name in enumerate(LEGAL_KEY, start=1)
    }


def _legal_columns() -> dict[str, Column]:
    return {**legal_key(), "legal_description": strip(get("fields", _TEXT_FIELD_INDEX))}


def legal_lines(lines: DataFrame) -> DataFrame:
    """Return one row per complete legal line, replacing ``line`` with the key columns and ``legal_description``."""
    complete_lines = split_fields(lines.filter(is_legal_line())).filter(
        is_complete_legal()
    )
    return complete_lines.withColumns(_legal_columns()).drop("line", "fields")


def parse_lines(lines: DataFrame, archived_tag: str = LETTER_TAG_PATTERN) -> DataFrame:
    """Parse all lines in one pass, for jobs that materialize the result and derive records, legal lines and counts.

    No rows are dropped. ``line`` is replaced by ``layout``, ``is_complete`` and the named fields for sale lines, and by
    a ``legal`` struct with the key and text for complete legal lines. Each column is null for other line types.
    """
    parsed_lines = split_fields(
        extract_named_fields(classify_lines(lines, archived_tag)), is_legal_line()
    )
    legal_struct = struct(
        *(column.alias(name) for name, column in _legal_columns().items())
    )
    return parsed_lines.withColumn(
        "legal", when(is_complete_legal(), legal_struct)
    ).drop("line", "fields")


def select_sale_records(parsed_lines: DataFrame) -> DataFrame:
    """Select the :func:`sale_records` from the output of :func:`parse_lines`."""
    return parsed_lines.filter("is_complete").drop("is_complete", "legal")


def select_legal_lines(parsed_lines: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Select the :func:`legal_lines` from the output of :func:`parse_lines`."""
    return parsed_lines.select(*order_cols, "legal.*").filter(
        "legal_description IS NOT NULL"
    )


def get_latest_legal_lines(
    descriptions: DataFrame, order_cols: Sequence[str], keys: Sequence[str] = LEGAL_KEY
) -> DataFrame:
    """Return the last legal line in read order for each key, even if its text is blank."""
    return get_latest_rows(
        descriptions.select(*dict.fromkeys([*keys, *order_cols]), "legal_description"),
        keys,
        order_cols,
    )


def extract_records_with_descriptions(
    lines: DataFrame,
    order_cols: Sequence[str],
    *,
    archived_tag: str = LETTER_TAG_PATTERN
) -> DataFrame:
    """Extract sale records, giving current-layout records the latest legal description for their key, or null.

    The input is scanned twice, once for legal lines and once for sales, but each line is split only once.
    """
    return _join_descriptions(
        sale_records(lines, archived_tag), legal_lines(lines), order_cols, LEGAL_KEY
    )


def select_records_with_descriptions(
    parsed_lines: DataFrame, order_cols: Sequence[str], *, within: Sequence[str] = ()
) -> DataFrame:
    """Like :func:`extract_records_with_descriptions`, but for the materialized output of :func:`parse_lines`.

    ``within`` lists order columns to add to the join key between legal lines and sales, such as ``source_path``.
    """
    return _join_descriptions(
        select_sale_records(parsed_lines),
        select_legal_lines(parsed_lines, order_cols),
        order_cols,
        [*within, *LEGAL_KEY],
    )


def _join_descriptions(
    records: DataFrame,
    descriptions: DataFrame,
    order_cols: Sequence[str],
    keys: Sequence[str],
) -> DataFrame:
    latest_texts = get_latest_legal_lines(descriptions, order_cols, keys).selectExpr(
        *keys, "legal_description AS found"
    )
    latest_texts = materialize(latest_texts, "legal-texts")
    # With the lookup materialized, both sides of a shuffle join are plain inputs, so Spark can split skewed keys itself.
    lookup = broadcast(latest_texts) if fits_broadcast(latest_texts) else latest_texts
    # Archived records have their own description and a null sale counter, so they never match.
    joined_records = equi_join(records, lookup, keys, "left")
    return joined_records.withColumn(
        "legal_description", coalesce("legal_description", "found")
    ).drop("found")


def count_legal_overwrites(lines: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the latest legal line for each key, with the key's line count and distinct text count."""
    descriptions = legal_lines(lines).select(
        *LEGAL_KEY, "legal_description", *order_cols
    )
    distinct_texts = get_latest_rows(
        descriptions,
        [*LEGAL_KEY, "legal_description"],
        order_cols,
        count("*").alias("repeats"),
    )
    count_exprs = F.sum("repeats").alias("n_lines"), count("*").alias("n_texts")
    return get_latest_rows(distinct_texts, LEGAL_KEY, order_cols, *count_exprs).drop(
        "repeats"
    )


def reassemble_legal_texts(lines: DataFrame) -> DataFrame:
    """Concatenate the text of a member's consecutive legal lines that share a key, in ``line_id`` order."""
    key_struct = struct(*(column.alias(name) for name, column in legal_key().items()))
    fragments = split_fields(lines, is_legal_line()).select(
        *MEMBER_KEY,
        "line_id",
        when(is_complete_legal(), key_struct).alias("key"),
        get("fields", _TEXT_FIELD_INDEX).alias("piece")
    )
    runs = collapse_runs(
        fragments,
        MEMBER_KEY,
        ["line_id"],
        ["key"],
        F.min("line_id").alias("first_line_id"),
        count("*").alias("n_pieces"),
        sort_array(collect_list(struct("line_id", "piece"))).alias("pieces"),
    )
    full_text = strip(array_join("pieces.piece", ""))
    return runs.filter("key IS NOT NULL").select(
        "first_line_id", "key.*", "n_pieces", full_text.alias("full_text")
    )
