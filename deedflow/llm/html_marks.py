"""Boilerplate markers: the tags and attribute keywords that suggest an element is boilerplate, and their priors."""

import re
from collections.abc import Mapping

_BOILERPLATE_TAGS = "aside dialog footer form header menu nav".split()
# Boilerplate keywords in classes, ids and roles. Strong keywords rarely mean anything else; weak ones are ambiguous.
_STRONG_KEYWORDS = (
    "ad ads adsbygoogle advert adverts advertisement banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav "
    "navbar navigation newsletter notice pager pagination popup promo sidebar signup sponsor sponsored subscribe "
    "toolbar topbar"
).split()
_WEAK_KEYWORDS = "alert foot header login related replies reply respond search share sharing side social widget".split()

NO_MARK = ""
CAPTION = "caption"
INNER_HEADER = "part header"

# Prior log-odds of content for a block with each marker. A keyword is a "name" match if all of the element's attribute
# words are boilerplate keywords, and a "part" match otherwise.
PRIOR_LOG_ODDS = {
    NO_MARK: 0.0,
    CAPTION: -11.0,
    **{f"tag {tag}": -11.0 for tag in _BOILERPLATE_TAGS},
    **{f"name {word}": -11.0 for word in _STRONG_KEYWORDS},
    **{f"part {word}": -9.0 for word in _STRONG_KEYWORDS},
    **{f"name {word}": -7.0 for word in _WEAK_KEYWORDS},
    **{f"part {word}": -2.5 for word in _WEAK_KEYWORDS},
}
MARKER_IDS = {marker: index for index, marker in enumerate(PRIOR_LOG_ODDS)}
# Blocks with these markers are excluded when locating the main content.
STRONG_MARKERS = frozenset(
    marker for marker, log_odds in PRIOR_LOG_ODDS.items() if log_odds < -5
)

# Classes such as "has-sidebar" and "comments-open" describe an element's context or state rather than its role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:(?:category|has|is|no|tag|with)[-_]\S*|(?:ads?|comments)[-_](?:closed|disabled|enabled|free|open)\b)"
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def split_identifiers(identifiers: str) -> set[str]:
    """Split identifiers such as ``cookieBanner`` and ``side-bar`` into lowercase words."""
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(identifiers)}


def extract_attribute_words(attributes: Mapping[str, str]) -> set[str]:
    """Return the words in an element's ``class``, ``id``, ``role`` and ``itemprop`` attributes."""
    identifiers = " ".join(
        attributes[name]
        for name in ("class", "id", "role", "itemprop")
        if name in attributes
    )
    return (
        split_identifiers(_DESCRIPTIVE_CLASS_PATTERN.sub("", identifiers))
        if identifiers
        else set()
    )


def get_markers(tag: str, words: set[str]) -> list[str]:
    """Return the boilerplate markers for an element with the given tag and attribute words."""
    keywords = sorted(word for word in words if f"name {word}" in PRIOR_LOG_ODDS)
    match_type = "name" if len(keywords) == len(words) else "part"
    return [f"tag {tag}"] * (tag in _BOILERPLATE_TAGS) + [
        f"{match_type} {word}" for word in keywords
    ]


def get_strongest_marker(*markers: str) -> str:
    """Return the marker with the lowest prior log-odds of content, taking the first on ties."""
    return min(markers, key=PRIOR_LOG_ODDS.get, default=NO_MARK)
