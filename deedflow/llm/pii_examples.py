"""Generate synthetic training data for the PII model, for users who have no annotated texts of their own.

All values are randomly generated. Each text contains PII, hard negatives or both, with or without a preceding context
keyword.
"""

import string
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from deedflow.llm.pii_candidates import (
    NEGATIVE_KEYWORDS,
    CONTEXT_KEYWORDS,
    PII_KINDS,
    Span,
    iban_remainder,
    luhn_remainder,
)

NUM_EXAMPLES = 4_000

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
_SCHEMA = pa.schema({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})

# Format templates for each kind. "#" is a digit, "N" a digit from 2 to 9, "~" a number up to 255, "^" a hex digit
# and "&" an uppercase letter.
_FORMATS = {
    "ip": (
        "~.~.~.~",
        "~[.]~[.]~[.]~",
        "~.~.~[.]~",
        "2###:^^^^::^^^:^^",
        "2###:^^^:^^^^:^:^^^^:^^^^:^^^:^^^^",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "37## ###### #####",
        "34#############",
    ),
    "phone": (
        *(
            "(N##) N##-####",
            "(###) ###-####",
            "N##-N##-####",
            "N##.N##.####",
            "1-N##-N##-####",
            "+1 (###) ###-####",
        ),
        *(
            "+N# ## #### ####",
            "+N# ### #######",
            "+N##########",
            "0N ## ## ## ##",
            "0N# #### ####",
            "0N##/#######",
        ),
    ),
    "iban": (
        *(
            "DE00 #### #### #### #### ##",
            "ES00 #### #### #### #### ####",
            "FR00#######################",
        ),
        *(
            "GB00 &&&& #### #### #### ##",
            "NO00 #### #### ###",
            "&&00 &&&& #### #### #### &&&& &&&# ##&",
        ),
    ),
    "ssn": ("1##-N#-N###", "4##-#N-##N#", "7##-N#-###N"),
}
# These formats are labeled as PII only when preceded by a context keyword.
_AMBIGUOUS_FORMATS = {
    "card": (
        "N# ## ## ## ## ## ## ##",
        " ".join("N###############"),
        " ".join("37#############"),
    ),
    "phone": (
        *("N#########", "N##-####", "N## ### ####", "N## ### ###"),
        *(
            "00 N# N ## ## ## ##",
            "00 N# ## ## ## ## ##",
            " ".join("N##N######"),
            " ".join("0N#########"),
        ),
    ),
    "ssn": ("2##N####N", " ".join("2##N####N")),
}
_HARD_NEGATIVE_FORMATS = (
    *(
        "20##-0N-1#",
        "1#.0N.19##",
        "0N/2#/20##",
        "20##-0N-1# 1#:3#:4#",
        "1#:2#:3#",
        "19##-20##",
        "N##-1###",
    ),
    *(
        "N#.######",
        "N.##############",
        "$N######",
        "N ### ###",
        "N## ### ###",
        "N.###.###",
        "N.N##.9##.###",
    ),
    *(
        "17########",
        "16###########",
        "N######",
        "N########",
        "N#########",
        "978-#-###-#####-#",
        "#####-####",
    ),
    *(
        "## ## ## ## ## ## ## ##",
        "~ ~ ~ ~ ~ ~",
        "19## 19## 20## 20## 20##",
        "1.3.6.1.~.~.~",
        "^^:^^:^^:^^:^^:^^",
    ),
    *(
        "^^^^^^^^-####-4###-####-############",
        "^^^^a#########b^^^^",
        "N#####################",
    ),
    *(
        "################",
        "#### #### #### ####",
        " ".join("##########"),
        " ".join("####################"),
    ),
    *("&&## &&&& #### &&## ###", "&&##&#&&##&#&&&#&#"),
)
# These formats are labeled as non-PII only because a negative keyword precedes them.
_REFERENCE_NUMBER_FORMATS = (
    "################",
    "N##-N##-####",
    "#.#.#.~",
    "1##-N#-N###",
    "####-####-####",
    "0N##########",
)
_NAMES = (
    "alex",
    "j",
    "doe",
    "kim_lee",
    "maria",
    "ruiz",
    "sam84",
    "info",
    "rené",
    "van-berg",
)
_HOSTS = ("example", "mail", "cs", "uni-example", "dept", "eu", "office365")
_FILLER_WORDS = "and are but for from here in it later more not now of on see that the then this to was we with you".split()


def generate_synthetic_examples(
    spark: SparkSession, count: int = NUM_EXAMPLES, seed: int = 0
) -> DataFrame:
    """Generate ``count`` short texts, each annotated with its PII ``spans``."""
    rng = Random(seed)
    return spark.createDataFrame(
        pa.Table.from_pylist([_generate_example(rng) for _ in range(count)], _SCHEMA)
    )


def _generate_example(rng: Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 3)):
        text += "".join(
            f"{word} "
            for word in rng.choices(_FILLER_WORDS, k=rng.choice((0, 3, 4, 5, 6, 7)))
        )
        kind = rng.choice(PII_KINDS) if rng.random() < 0.55 else None
        has_keyword = rng.random() < 0.4
        if has_keyword:
            keyword = rng.choice(CONTEXT_KEYWORDS[kind] if kind else NEGATIVE_KEYWORDS)
            text += rng.choice((keyword, keyword.title())) + rng.choice(
                (" ", ": ", " number ", " is ")
            )
        value = (
            _generate_pii_value(rng, kind, has_keyword)
            if kind
            else _generate_hard_negative(rng, has_keyword)
        )
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value))._asdict())
        # Consecutive values teach the model that adjacent numbers are not always parts of one longer number.
        if kind and rng.random() < 0.15:
            text = f"{text}{value} "
            value = _generate_pii_value(rng, kind, False)
            spans.append(Span(kind, len(text), len(text) + len(value))._asdict())
        text += value + rng.choice((" ", " ", ". ", ", ", "\n", "!! "))
    return {"text": text, "spans": spans}


def _fill_template(rng: Random, template: str) -> str:
    choices = {
        "#": string.digits,
        "N": string.digits[2:],
        "^": string.hexdigits[:16],
        "~": range(256),
    }
    choices["&"] = string.ascii_uppercase
    return "".join(str(rng.choice(choices.get(symbol, symbol))) for symbol in template)


def _sample_parts(rng: Random, parts: tuple[str, ...], least: int = 1) -> list[str]:
    return rng.choices(parts, k=least + rng.choice((0, 0, 0, 0, 1, 1, 2, 4, 8)))


def _generate_domain(rng: Random, dot: str) -> str:
    return dot.join(
        [*_sample_parts(rng, _HOSTS), rng.choice(("com", "org", "net", "de", "uk"))]
    )


def _generate_email(rng: Random) -> str:
    at = rng.choice(("@", " @ ", " [at] ", "(at)", "[at]", " at ", " at "))
    dot = rng.choice(
        (".", at.replace("at", "dot").replace("@", ".").replace(" . ", "."))
    )
    # A single word before " at example.com" is ordinary prose, so that format needs at least two name parts.
    name_parts = _sample_parts(
        rng, _NAMES, least=2 if (at, dot) == (" at ", ".") else 1
    )
    return rng.choice((dot, ".")).join(name_parts) + at + _generate_domain(rng, dot)


def _generate_pii_value(rng: Random, kind: str, has_keyword: bool) -> str:
    if kind == "email":
        return _generate_email(rng)
    value = _fill_template(
        rng,
        rng.choice(
            _FORMATS[kind] + (_AMBIGUOUS_FORMATS.get(kind, ()) if has_keyword else ())
        ),
    )
    if kind == "iban":
        value = value.replace(" ", rng.choice((" ", " ", "")))
        return f"{value[:2]}{98 - iban_remainder(value.replace(' ', '')):02}{value[4:]}"
    # A mistyped card number still leaks most of the real one, so some that follow a keyword keep an invalid check digit.
    if kind == "card" and (not has_keyword or rng.random() < 0.5):
        return value[:-1] + str(
            -luhn_remainder("".join(filter(str.isdigit, value[:-1])) + "0") % 10
        )
    return value


def _generate_hard_negative(rng: Random, has_keyword: bool) -> str:
    if rng.random() < 0.2:
        first_word, second_word, third_word = rng.choices(
            (*_FILLER_WORDS, "look", "available", "downloaded"), k=3
        )
        site_mention = f"{first_word} at {_generate_domain(rng, '.')}"
        joined_sentences = f"{first_word} at {second_word}.{third_word.title()}"
        return rng.choice(
            (
                site_mention,
                site_mention,
                joined_sentences,
                _fill_template(rng, "N @ N.##"),
                _fill_template(rng, f"{first_word} at N.##"),
            )
        )
    return _fill_template(
        rng,
        rng.choice(
            _REFERENCE_NUMBER_FORMATS
            if has_keyword and rng.random() < 0.7
            else _HARD_NEGATIVE_FORMATS
        ),
    )
