"""Strict string parsing. Values that do not match the expected format become null.

Spark's built-in casts are too lenient for raw records: they parse ``12d`` as 12, ``NaN`` as a number and ``2020`` as a
date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    lit,
    regexp_replace,
    replace,
    rint,
    substring,
    when,
)

_NUMBER_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_COMPACT_DATE_PATTERN = r"^(?!0000)[0-9]{8}\z"
_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/((?!0000)[0-9]{4})\z"


def to_number(text: Column) -> Column:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    number = text.try_cast("double")
    return when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def to_whole_number(text: Column) -> Column:
    """Parse a whole number that fits in an int. Values such as ``2771.0`` are accepted."""
    number = text.try_cast("double")
    return when(
        text.rlike(_NUMBER_PATTERN) & (rint(number) == number), number.try_cast("int")
    )


def from_compact_date(text: Column) -> Column:
    """Parse a valid date in ``YYYYMMDD`` format."""
    iso_text = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(text.rlike(_COMPACT_DATE_PATTERN), iso_text.try_cast("date"))


def from_iso_date(text: Column) -> Column:
    """Parse a valid date in ``YYYY-MM-DD`` format."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def day_first_to_compact(text: Column) -> Column:
    """Reformat a valid day/month/year date as ``YYYYMMDD``, leaving other values unchanged."""
    parsed_date = when(
        text.rlike(_DAY_FIRST_DATE_PATTERN),
        regexp_replace(text, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1").try_cast("date"),
    )
    return coalesce(replace(parsed_date.cast("string"), lit("-")), text)


def parse_publication_date() -> Column:
    """Parse a sale's publication date from the date prefix of ``download_datetime``."""
    return from_compact_date(substring("download_datetime", 1, 8))
