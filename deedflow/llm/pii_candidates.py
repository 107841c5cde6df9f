"""Strict matching rules, high-recall candidate generation and feature extraction for PII detection.

Every pattern runs in linear time, even on long sequences of letters or digits.
"""

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

RULE_KINDS = ("email", "ip", "card", "phone")
PII_KINDS = (*RULE_KINDS, "iban", "ssn")

# RE2 prefilter that matches every text containing a rule match or a candidate.
PREFILTER_PATTERN = (
    r"[0-9@]|(?i:[\[({]at[\])}]| at [a-z0-9-]+( ?[\[({]dot| dot |\.[a-z]))"
)

# Context keywords that indicate each kind of PII, and negative keywords that indicate a false positive.
CONTEXT_KEYWORDS = {
    "email": ("contact", "e-mail", "email", "mail", "reach", "write"),
    "ip": ("address", "client", "host", "ip", "login", "server"),
    "card": (
        "amex",
        "card",
        "carte",
        "credit",
        "karte",
        "mastercard",
        "tarjeta",
        "visa",
    ),
    "phone": (
        "call",
        "cell",
        "fax",
        "mobile",
        "phone",
        "tel",
        "telefon",
        "teléfono",
        "telephone",
        "téléphone",
    ),
    "iban": ("account", "bank", "compte", "cuenta", "iban", "konto", "transfer"),
    "ssn": ("security", "ssn", "taxpayer"),
}
NEGATIVE_KEYWORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "ref",
    "section",
    "serial",
    "sku",
    "total",
    "tracking",
    "version",
)

_RULE_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_AT = r"(?: ?@ ?| ?[\[({]at[\])}] ?| at )"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LABEL = r"[\w%+-]++"
_REVERSED_DOT = r"(?:\.| ?[\])}]tod[\[({] ?| tod )"
_EMAIL_DOMAIN_PATTERN = re.compile(
    rf"(?=[ @\[({{]){_AT}{_LABEL}(?:{_DOT}{_LABEL})++", re.IGNORECASE
)
# Match the local part backwards from the domain to avoid attempting a match at every word of ordinary prose.
_REVERSED_LOCAL_PART_PATTERN = re.compile(
    rf"{_LABEL}(?:{_REVERSED_DOT}{_LABEL})*+", re.IGNORECASE
)
_WORD_AT_PATTERN = re.compile(r"[^\W\d_]+ at ")
_CANDIDATE_PATTERNS = (
    (
        "ip",
        re.compile(
            r"(?<![0-9])(?=([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9]))"
        ),
    ),
    ("ip", re.compile(r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?!\w)")),
)
# An IBAN has 15 to 34 characters, so a candidate may end after any group that puts its length in that range.
_IBAN_PATTERN = re.compile(
    r"\b(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){10})((?: ?[A-Z0-9]){1,20})\b)"
)
_IBAN_GROUP_PATTERN = re.compile(r"[A-Z0-9]+")
_NUMBER_SEQUENCE_PATTERN = re.compile(
    r"[+(]?[0-9]++(?:(?:\)[ -]?| ?\(|[ ./-])[0-9]++)*+"
)
_NUMBER_PATTERN = re.compile(r"[+(]?([0-9]+)")
_DIGITS_PATTERN = re.compile(r"[0-9]+")
_DIGIT_COUNTS_BY_KIND = {"card": range(13, 20), "phone": range(7, 16), "ssn": (9,)}
_MAX_DIGITS = max(map(max, _DIGIT_COUNTS_BY_KIND.values()))
_DATE_PATTERN = re.compile(
    r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?\b|\d\d?[./-]\d\d?[./-](?:19|20)\d\d"
)
_COMMON_TLD_PATTERN = re.compile(
    r"\W(?:com|de|edu|es|fr|gov|info|io|net|org|uk)\Z", re.IGNORECASE
)
_CONTEXT_WORD_PATTERN = re.compile(r"[^\W\d]+(?:-[^\W\d]+)?")
_CONTEXT_CHARS = 28


class Span(NamedTuple):
    """A text span with zero-based code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid card number."""
    weighted_digits = (
        digit * (1 + position % 2)
        for position, digit in enumerate(map(int, reversed(digits)))
    )
    return sum(value - 9 * (value > 9) for value in weighted_digits) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum of an IBAN given without spaces, which is 1 if it is valid."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def find_rule_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each strict pattern that pass validation for their kind."""
    kinds = RULE_KINDS if "@" in text else RULE_KINDS[1:]
    matches = (
        (kind, match) for kind in kinds for match in _RULE_PATTERNS[kind].finditer(text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if _passes_rule(kind, match)
    ]


def _passes_rule(kind: str, match: re.Match) -> bool:
    if kind == "email":
        return match[1] is not None
    groups = _DIGITS_PATTERN.findall(match[0])
    if kind == "ip":
        return all(int(group.lstrip("0")[:4] or 0) <= 255 for group in groups)
    digits = "".join(groups)
    return (
        8 <= len(digits) <= 15
        if kind == "phone"
        else 16 <= len(digits) <= 19 and not luhn_remainder(digits)
    )


def candidates(text: str) -> Iterator[Span]:
    """Yield candidate PII spans. Candidates may overlap, and the same range may be yielded for several kinds."""
    search_start = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        if local_part := _REVERSED_LOCAL_PART_PATTERN.match(
            text[search_start : domain.start()][::-1]
        ):
            yield Span("email", domain.start() - local_part.end(), domain.end())
        search_start = domain.start()
    for iban in _IBAN_PATTERN.finditer(text):
        for last_group in _IBAN_GROUP_PATTERN.finditer(text, *iban.span(2)):
            yield Span("iban", iban.start(), last_group.end())
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (Span(kind, *match.span(1)) for match in pattern.finditer(text))
    for sequence in _NUMBER_SEQUENCE_PATTERN.finditer(text):
        groups = [
            (*group.span(), len(group[1]))
            for group in _NUMBER_PATTERN.finditer(text, *sequence.span())
        ]
        for first_idx, (start, *_) in enumerate(groups):
            n_digits = 0
            for last_idx in range(first_idx, len(groups)):
                _, end, length = groups[last_idx]
                n_digits += length
                if n_digits > _MAX_DIGITS:
                    break
                yield from (
                    Span(kind, start, end)
                    for kind, valid_counts in _DIGIT_COUNTS_BY_KIND.items()
                    if n_digits in valid_counts
                )


def features(text: str, span: Span) -> list[int]:
    """Extract small integer features that describe a candidate's format and context."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + 2]
    groups = _DIGITS_PATTERN.findall(value) or [""]
    digits = "".join(groups)
    lengths = [len(group) for group in groups]
    context_words = set(_CONTEXT_WORD_PATTERN.findall(before.lower())[-3:])
    return [
        PII_KINDS.index(span.kind),
        _is_valid_value(span.kind, value, digits),
        *(len(value), len(digits), int(digits[:1] or 0), len(groups)),
        *(
            lengths[0],
            lengths[len(groups) > 1],
            lengths[-1],
            min(lengths),
            max(lengths),
        ),
        *map(value.count, (" ", "-", ".", "/", "+", "(", "[", "@", "dot")),
        value.count("(") == value.count(")"),
        bool(_DATE_PATTERN.search(value)),
        bool(_WORD_AT_PATTERN.match(value)),
        not context_words.isdisjoint(CONTEXT_KEYWORDS[span.kind]),
        not context_words.isdisjoint(NEGATIVE_KEYWORDS),
        _score_boundary_attachment(before[::-1]),
        _score_boundary_attachment(after),
    ]


def _is_valid_value(kind: str, value: str, digits: str) -> bool:
    """Return whether a value passes the checksum or range check for its kind."""
    match kind:
        case "email":
            return bool(_COMMON_TLD_PATTERN.search(value))
        case "ip":
            try:
                return not ipaddress.ip_address(
                    value.replace("[.]", ".")
                ).is_unspecified
            except ValueError:
                return False
        case "card":
            return not luhn_remainder(digits)
        case "iban":
            return iban_remainder(value.replace(" ", "")) == 1
        case "ssn":
            return (
                "000" < digits[:3] < "900"
                and digits[3:5] != "00"
                and digits[5:] != "0000"
            )
    return len(set(digits)) > 2


def _score_boundary_attachment(adjacent_chars: str) -> int:
    """Score from 0 to 3 how strongly the adjacent characters, nearest first, suggest a span is part of a longer token."""
    nearest = adjacent_chars[:1]
    following = adjacent_chars[1:2]
    if nearest.isalnum() or nearest in ("#", "$", "€", "£", "%", "_"):
        return 3
    return following.isdigit() * (1 if nearest.isspace() else 2)
