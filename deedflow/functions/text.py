"""Text expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    initcap,
    length,
    lit,
    nullif,
    octet_length,
    regexp_replace,
    replace,
    when,
)

# Every character that counts as white space around a field. A byte-order mark is not among them.
WHITESPACE_CHARS = (
    " \t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_UNCASED_CHAR_PATTERN = r"[^ \p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
_WORD_BREAK_MARKER = "| "


def strip(text: Column | str) -> Column:
    """Remove Unicode white space from both ends; ``trim`` would remove plain spaces only."""
    return btrim(text, lit(WHITESPACE_CHARS))


def get_trim_chars(text: Column | str) -> Column:
    """The white space that ``text`` could hold. For ASCII text it is a short list, which is quicker to trim by."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, "".join(filter(str.isascii, WHITESPACE_CHARS))).otherwise(
        WHITESPACE_CHARS
    )


def blank_to_null(text: Column | str) -> Column:
    """Turn empty text into null."""
    return nullif(text, lit(""))


def title_case(text: Column | str) -> Column:
    """Capitalise each letter that does not follow a cased letter, and lower the rest: O'Brimm, 3Rd, Miller'S.

    ``initcap`` starts words only after spaces, so a marked space stands behind every other uncased character
    while it runs.
    """
    spaced = regexp_replace(text, _UNCASED_CHAR_PATTERN, "$0" + _WORD_BREAK_MARKER)
    return replace(initcap(spaced), lit(_WORD_BREAK_MARKER))


def address_label() -> Column:
    """A sale's address as ``12 Mill Lane, Velmoor``; null if any of the three parts is null."""
    return concat("house_number", lit(" "), "street_name", lit(", "), "locality")
