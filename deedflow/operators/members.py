"""File-level data quality checks. Inputs are lines with a ``line_id`` that increases in read order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    max_by,
    regexp_extract,
    struct,
    when,
)

from deedflow.functions.general import prevent_inlining
from deedflow.operators.records import is_sale_line
from deedflow.scaling.joins import with_group_aggregates
from deedflow.scaling.ordered import with_row_number
from deedflow.schema import MEMBER_KEY
from deedflow.sources.storage import checkpoint_dataframe

# A fingerprint is four 64-bit words, each derived from a quarter of the hex digits of the lines' SHA-256 digests.
_FINGERPRINT_WORDS, _WORD_DIGITS = 4, 16


def check_trailers(lines: DataFrame) -> DataFrame:
    """Validate each member's sale line count against the count declared in its last trailer record."""
    trailer_id = when(col("line").startswith("Z;"), col("line_id"))
    declared_count = regexp_extract("line", r"^Z;[^;]*;([0-9]{1,18})(?:;|\z)", 1)
    members = lines.groupBy(*MEMBER_KEY).agg(
        count_if(is_sale_line()).alias("n_sale_lines"),
        max_by(
            when(trailer_id.isNotNull(), declared_count).try_cast("bigint"), trailer_id
        ).alias("declared_sales"),
        count(trailer_id).alias("n_trailers"),
    )
    status = (
        when(col("n_trailers") == 0, "no_trailer")
        .when(isnull("declared_sales"), "bad_trailer")
        .when(col("declared_sales") != col("n_sale_lines"), "mismatch")
        .otherwise("ok")
    )
    return members.withColumn("status", status).drop("n_trailers")


def _fingerprint_members(lines: DataFrame) -> DataFrame:
    """Return one row per member with an order-sensitive fingerprint of its lines.

    Each line is hashed with its row number, and the hashes are combined with XOR. This captures line order while
    allowing partial aggregation across tasks, so a member's lines never have to be collected in one task.
    """
    numbered_lines = with_row_number(
        lines.select(*MEMBER_KEY, "line_id", "line"), MEMBER_KEY, ["line_id"], "place"
    )
    hashed_lines = numbered_lines.withColumn(
        "digest", prevent_inlining(expr("binary(sha2(concat(place, ':', line), 256))"))
    )
    word_exprs = (
        f"bit_xor(xxhash64(substr(digest, {word_index * _WORD_DIGITS + 1}, {_WORD_DIGITS})))"
        for word_index in range(_FINGERPRINT_WORDS)
    )
    return hashed_lines.groupBy(*MEMBER_KEY).agg(
        expr(f"array({', '.join(word_exprs)}) AS fingerprint"),
        F.min("line_id").alias("first_line_id"),
        count("*").alias("n_lines"),
        count_if(is_sale_line()).alias("n_sale_lines"),
    )


def find_duplicate_members(lines: DataFrame) -> DataFrame:
    """Find members that duplicate an earlier member line for line, each with a reference to the original."""
    members = checkpoint_dataframe(_fingerprint_members(lines))
    aggregates = {"original": F.min(struct("first_line_id", *MEMBER_KEY))}
    return (
        with_group_aggregates(
            members, ["fingerprint"], aggregates, spread_by=["first_line_id"]
        )
        .filter("first_line_id <> original.first_line_id")
        .selectExpr(
            *MEMBER_KEY,
            "original.source_path AS original_path",
            "original.member_no AS original_member_no",
            "n_lines",
            "n_sale_lines",
        )
    )
