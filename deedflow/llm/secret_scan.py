"""Detect keys, tokens and passwords in text using only native Spark expressions, with no shuffle.

Three regexes match secrets with a recognizable format or context. Any other long token is a candidate, and is
reported if one of its sliding windows has entropy close to that of a random string from the same character class.
"""

import math
import string
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    concat,
    flatten,
    get,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from deedflow.functions.general import bind_once

PATTERN_KINDS = ("assign", "access", "hex")
ENTROPY_KIND = "entropy"
WINDOW_CHARS = 20
MIN_TOKEN_CHARS = 16

_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{12,}"
_HEX_DIGEST_PATTERN = r"[0-9a-f]{32,}"
_TOKEN_ALPHABET = string.ascii_letters + string.digits + "+/_-"
# Captures the segment before each slash in a URL, starting at the host.
_URL_SEGMENT_PATTERN = r"((?:\G(?!^)|:/|\.[a-z]{2,6}+(?=/))[^/\s?#\"'<>]*+)/"
_SPAN_FIELDS = ("kind", "start", "end", "bits")


class CharacterClass(NamedTuple):
    """The character set of a key encoding and its entropy threshold, in bits per character."""

    characters: str
    min_bits: float


# Ordered narrowest first. Over 95% of random windows of WINDOW_CHARS characters reach the threshold of their class.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-f", 3.0),
    CharacterClass("0-9A-F", 3.0),
    CharacterClass("0-9a-z", 3.5),
    CharacterClass("0-9A-Z", 3.5),
    CharacterClass("0-9A-Za-z+/_-", 3.75),
)

_IDENTIFIER_PART_PATTERN = r"[A-Z]{0,5}[a-z]{2,}+|[A-Z][a-z](?=[A-Z][a-z]{2})|(?<!\p{Alnum})[A-Z]++(?![a-z])|v(?=[0-9])|[+/_-]"

# Known false positives: tokens and substrings that look random but are not secrets.
ALLOW_LIST = (
    r"^[0-9+/_-]+$",  # numbers and dates
    r"^(?:[A-Z]?[a-z+/_-]+|[A-Z+/_-]+)$",  # single-case words, constants and paths
    rf"^(?:{_IDENTIFIER_PART_PATTERN}|[0-9]++(?![A-Za-z]))++$",  # multi-word identifiers whose parts may end in digits
    r"(?<!\p{Alnum})(?:[a-z]{2,}+[_-]){3,}+",  # slugs
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",  # UUIDs
    r"^sha(?:1|256|384|512)-.*",  # integrity checksums
    r"(?i)(?<!\p{Alnum})\p{Alnum}*?(?:example|placeholder|changeme|redacted|abcdefgh|01234567)\p{Alnum}*+",  # placeholders
)


def find_secrets(
    docs: DataFrame,
    window_chars: int = WINDOW_CHARS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    min_token_chars: int = MIN_TOKEN_CHARS,
) -> DataFrame:
    """Add a ``secrets`` column with the ``(kind, start, end, bits)`` span of each secret detected in ``text``.

    Offsets are zero-based and count code points. The kinds are ``assign`` (a name such as ``password`` and its value of
    at least eight characters), ``access`` (a cloud access key), ``hex`` (at least 32 hex digits) and ``entropy``. For
    ``entropy`` spans, ``bits`` is the maximum Shannon entropy over any ``window_chars`` consecutive characters. Spans of
    different kinds may overlap. They are sorted by start, with ties broken by kind in the order listed.

    Tokens have at least ``min_token_chars`` characters. A token shorter than the window is scored as a whole, against a
    proportionally lower threshold. URL segments are treated as separate tokens. Substrings matching a Java regex in
    ``allow_list`` are removed from a token, and each remaining fragment is evaluated as a token.

    Rows are scanned independently, regardless of id and other columns, and texts are never truncated. A null or empty
    text has no spans, and an empty input returns an empty result.
    """
    text = coalesce("text", lit(""))

    def has_min_value_length(match: Column) -> Column:
        return (
            length(regexp_extract(match["value"], _ASSIGNMENT_PATTERN, 1))
            >= _MIN_ASSIGNED_CHARS
        )

    matches = {
        "assign": F.filter(
            _find_matches(text, _ASSIGNMENT_PATTERN), has_min_value_length
        ),
        "access": _find_matches(text, _ACCESS_KEY_PATTERN),
        "hex": _find_matches(text, _HEX_DIGEST_PATTERN),
        ENTROPY_KIND: _filter_high_entropy(
            _extract_candidates(text, min_token_chars, allow_list),
            window_chars,
            classes,
        ),
    }
    sorted_spans = sort_array(
        concat(
            *(
                _to_ranked_spans(matches[kind], kind, rank)
                for rank, kind in enumerate(matches)
            )
        )
    )
    spans = transform(
        sorted_spans,
        lambda span: _build_struct(**{name: span[name] for name in _SPAN_FIELDS}),
    )
    return docs.withColumn("secrets", spans)


def max_window_entropy(token: Column, window_chars: int) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over a token's windows of ``window_chars`` characters.

    The entropy of a window is ``log2(w) - sum(c * log2(c)) / w`` over its character counts ``c``. Sliding the window
    increments one count and decrements another, so the sum is updated incrementally instead of recomputed. The counts
    are packed as bit fields into a few 64-bit words. A token shorter than the window is treated as a single window.
    """
    bits_per_count = window_chars.bit_length()
    counts_per_word = 63 // bits_per_count
    terms = [count * math.log2(count or 1) for count in range(window_chars + 2)]
    term_deltas = lit([higher - lower for lower, higher in pairwise(terms)])

    def to_bit_field(character: Column) -> Column:
        symbol = F.position(character, lit(_TOKEN_ALPHABET))
        unit = call_function(
            "shiftleft",
            lit(1).cast("bigint"),
            symbol % counts_per_word * bits_per_count,
        )
        return _build_struct(word=(symbol / counts_per_word).cast("int"), unit=unit)

    def slide_window(fields: Column, state: Column, position: Column) -> Column:
        # The outgoing field is null until the first window is full.
        incoming = get(fields, position)
        outgoing = get(fields, position - window_chars)

        def get_count(field: Column) -> Column:
            return (
                call_function("div", get(state["counts"], field["word"]), field["unit"])
                % 2**bits_per_count
            ).cast("int")

        def get_unit(field: Column, word: Column) -> Column:
            return when(field["word"] == word, field["unit"]).otherwise(0)

        delta = get(term_deltas, get_count(incoming)) - zeroifnull(
            get(term_deltas, get_count(outgoing) - 1)
        )
        return _build_struct(
            counts=transform(
                state["counts"],
                lambda packed, word: packed
                - get_unit(outgoing, word)
                + get_unit(incoming, word),
            ),
            total=state["total"] + when(incoming == outgoing, 0.0).otherwise(delta),
            least=least(state["least"], when(position >= window_chars, state["total"])),
        )

    def find_min_sum(fields: Column) -> Column:
        initial = _build_struct(
            counts=lit([0] * (len(_TOKEN_ALPHABET) // counts_per_word + 1)),
            total=lit(0),
            least=lit(None),
        )
        return aggregate(
            sequence(lit(0), size(fields) - 1),
            initial.cast("struct<counts: array<bigint>, total: double, least: double>"),
            lambda state, position: slide_window(fields, state, position),
            lambda state: least(state["least"], state["total"]),
        )

    width = least(length(token), lit(window_chars))
    return log2(width) - try_divide(
        bind_once(transform(split(token, ""), to_bit_field), find_min_sum), width
    )


def _extract_candidates(
    text: Column, min_chars: int, allow_list: Sequence[str]
) -> Column:
    """Tokenize the text and return the tokens or fragments that remain after removing allow-listed substrings."""
    segmented_text = when(
        text.contains("/"), regexp_replace(text, _URL_SEGMENT_PATTERN, "$1 ")
    ).otherwise(text)
    tokens = bind_once(
        segmented_text,
        lambda text: _find_matches(text, f"[A-Za-z0-9+/_-]{{{min_chars},}}"),
    )
    if not allow_list:
        return tokens
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list)

    def split_token(token: Column) -> Column:
        # An allow-listed match also consumes a separator on either side. Other fragments extend to the next such match.
        padded_pattern = f"[/_-]?(?:{allow_pattern})[/_-]?"
        start = token["end"] - length(token["value"])
        parts = _find_matches(
            token["value"], f"{padded_pattern}|(?:(?!{padded_pattern}).)++"
        )
        return transform(parts, lambda part: part.withField("end", start + part["end"]))

    remaining_tokens = F.filter(
        tokens, lambda token: ~token["value"].rlike(f"^(?:{allow_pattern})$")
    )
    fragments = flatten(transform(remaining_tokens, split_token))
    return F.filter(
        fragments,
        lambda part: (length(part["value"]) >= min_chars)
        & ~part["value"].rlike(allow_pattern),
    )


def _filter_high_entropy(
    candidates: Column, window_chars: int, classes: Sequence[CharacterClass]
) -> Column:
    """Keep candidates whose maximum entropy reaches the threshold of the first character class they match."""

    def get_threshold(token: Column) -> Column:
        window_threshold = coalesce(
            *(
                when(token.rlike(f"^[{characters}]+$"), bits)
                for characters, bits in classes
            )
        )
        return window_threshold * least(
            log2(length(token)) / math.log2(window_chars), lit(1)
        )

    def with_entropy(match: Column) -> Column:
        return match.withField("bits", max_window_entropy(match["value"], window_chars))

    return F.filter(
        transform(candidates, with_entropy),
        lambda match: match["bits"] >= get_threshold(match["value"]),
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(value, end, bits)``, deriving offsets from the gaps between them."""

    def with_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        ends = _prefix_sums(
            zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        )
        null_bits = lit(None).cast("double")
        matches = zip_with(
            values,
            ends,
            lambda value, end: _build_struct(value=value, end=end, bits=null_bits),
        )
        return when(size(values) > 0, matches).otherwise(array())

    return bind_once(regexp_extract_all(text, lit(pattern), 0), with_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute the prefix sums of a non-empty array by stride doubling. Appending one sum at a time would be quadratic."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            sums, lambda total, index: total + zeroifnull(get(sums, index - stride))
        )

    return bind_once(
        numbers.cast("array<int>"),
        lambda initial: aggregate(
            sequence(lit(0), ceil(log2(size(initial)))), initial, add_shifted
        ),
    )


def _to_ranked_spans(matches: Column, kind: str, rank: int) -> Column:
    """Convert matches to span structs that sort by start offset, then by ``rank``."""

    def to_span(match: Column) -> Column:
        start = match["end"] - length(match["value"])
        return _build_struct(
            start=start,
            rank=lit(rank),
            kind=lit(kind),
            end=match["end"],
            bits=match["bits"],
        )

    return transform(matches, to_span)


def _build_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
