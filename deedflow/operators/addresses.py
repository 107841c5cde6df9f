"""Standardize locality and street names to one canonical spelling each.

Spellings that differ only in case, punctuation or street suffix abbreviation are treated as the same name.
A name is a typo of another if they are one edit apart and the other is far more frequent in the same block:
the same post code for a locality, and the same locality, suffix and digits for a street.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
    substring_index,
    trim,
    try_element_at,
    when,
)

from deedflow.functions.general import prevent_inlining
from deedflow.scaling.joins import lookup_join
from deedflow.sources.storage import checkpoint_dataframe

# A correction must be at least this many times as frequent as the typo it replaces.
MIN_FREQUENCY_RATIO = 4

# Normalized street suffixes mapped to their variants.
STREET_SUFFIXES = {
    "ave": ("av", "avenue"),
    "bvd": ("blvd", "boulevard", "boulevarde"),
    "cct": ("circuit",),
    "cl": ("close",),
    "cres": ("cr", "crescent"),
    "ct": ("court", "crt"),
    "dr": ("drive", "drv"),
    "esp": ("esplanade",),
    "gr": ("grove",),
    "hwy": ("highway",),
    "lane": ("la", "ln"),
    "pde": ("parade",),
    "pl": ("place",),
    "rd": ("road",),
    "sq": ("square",),
    "st": ("str", "street"),
    "tce": ("ter", "terrace"),
    "way": ("wy",),
}

# Minimum length of a correction. One edit to a shorter name tends to give a different word rather than a typo.
MIN_CORRECTION_LETTERS = 5


def _normalize_spelling(col_name: str) -> Column:
    """Normalize text to lower-case words separated by single spaces."""
    return trim(
        regexp_replace(replace(lower(col_name), lit("'")), r"[^\p{L}\p{M}\p{N}]+", " ")
    )


def _edit_pattern_hashes(col_name: str) -> Column:
    """Hash the patterns that two names share only if within one substitution, insertion, deletion or transposition."""
    prefix = f"left({col_name}, at)"
    bigram = f"substr({col_name}, at + 1, 2)"
    return expr(
        f"""flatten(transform(sequence(0, length({col_name})), at -> array(
            xxhash64(concat({prefix}, '?', substr({col_name}, at + 1))),
            xxhash64(concat({prefix}, '?', substr({col_name}, at + 2))),
            xxhash64(concat({prefix}, '~', least({bigram}, reverse({bigram})), substr({col_name}, at + 3))))))"""
    )


def _find_typos(
    names: DataFrame, blocking_keys: Sequence[str], dominance: float, min_letters: int
) -> DataFrame:
    """Return the names that are typos, each with its correction and that correction's count in ``meant``.

    ``names`` has the ``blocking_keys`` columns, ``name`` and ``n_sales``. No pairwise comparison is needed. A pattern
    has one wildcard character, so the alphabet size bounds the number of names that share it.
    """
    candidate = when(length("name") >= min_letters, struct("n_sales", "name"))
    most_frequent = F.max(candidate).over(Window.partitionBy("pattern", *blocking_keys))
    return (
        names.withColumn("pattern", explode(_edit_pattern_hashes("name")))
        .withColumn("meant", most_frequent)
        .filter(col("meant.n_sales") >= dominance * col("n_sales"))
        .select(*blocking_keys, "name", "meant")
    )


def _choose_canonical_spellings(
    spellings: DataFrame,
    scope: Sequence[str],
    evidence: Sequence[str],
    dominance: float,
    min_letters: int,
) -> DataFrame:
    """Map each ``spelling`` within a ``scope`` to the most frequent spelling of its typo-corrected name.

    ``spellings`` also has ``name``, ``n_sales`` and the ``evidence`` columns. A typo must match its correction on the
    ``evidence`` columns at least once.
    """
    name_key = [*scope, "name"]
    spelling_counts = spellings.groupBy(*name_key, "spelling").agg(
        F.sum("n_sales").alias("n_sales")
    )
    most_frequent = expr(
        "min_by(spelling, struct(-n_sales, length(spelling), spelling)) AS canonical"
    )
    names = checkpoint_dataframe(
        spelling_counts.groupBy(*name_key).agg(
            F.sum("n_sales").alias("n_sales"), most_frequent
        )
    )
    candidates = names
    if evidence:
        candidates = names.join(
            spellings.select(*name_key, *evidence).dropna(subset=evidence).distinct(),
            name_key,
        )
    typos = _find_typos(
        candidates.drop("canonical"), [*scope, *evidence], dominance, min_letters
    )
    corrections = checkpoint_dataframe(
        typos.groupBy(*name_key).agg(F.max("meant")["name"].alias("meant"))
    )
    # Drop corrections whose target is itself a typo, so that the mapping is idempotent.
    corrections = corrections.join(
        corrections.select(*scope, col("name").alias("meant")),
        [*scope, "meant"],
        "left_anti",
    )
    corrected = spelling_counts.join(corrections, name_key, "left").withColumn(
        "name", coalesce("meant", "name")
    )
    return corrected.join(names.drop("n_sales"), name_key).select(
        *scope, "spelling", "canonical"
    )


def _with_street_parts(addresses: DataFrame) -> DataFrame:
    """Add the street ``name`` without its suffix, and a ``scope`` struct of locality, suffix and digits."""
    map_entries = (
        f"'{variant}', '{normalized}'"
        for normalized, variants in STREET_SUFFIXES.items()
        for variant in (normalized, *variants)
    )
    words = col("words")
    last_word = when(words.contains(" "), substring_index(words, " ", -1))
    suffix = try_element_at(expr(f"map({', '.join(map_entries)})"), last_word)
    return (
        addresses.withColumn(
            "words", prevent_inlining(_normalize_spelling("street_name"))
        )
        .withColumn(
            "name",
            when(suffix.isNull(), words).otherwise(
                regexp_replace(words, r" \S+\z", "")
            ),
        )
        .withColumn(
            "scope",
            struct("canonical_locality", suffix, regexp_replace(words, r"\P{N}+", "")),
        )
    )


def build_canonical_spellings(
    sales: DataFrame,
    dominance: float = MIN_FREQUENCY_RATIO,
    min_correction_letters: int = MIN_CORRECTION_LETTERS,
) -> DataFrame:
    """Return one row per raw ``locality`` and ``street_name`` pair, including nulls, with their canonical spellings."""
    raw_counts = checkpoint_dataframe(
        sales.groupBy("locality", "street_name", "post_code").agg(
            count("*").alias("n_sales")
        )
    )

    localities = raw_counts.filter("locality IS NOT NULL").select(
        col("locality").alias("spelling"),
        _normalize_spelling("locality").alias("name"),
        "post_code",
        "n_sales",
    )
    canonicalize = partial(
        _choose_canonical_spellings,
        dominance=dominance,
        min_letters=min_correction_letters,
    )
    localities = canonicalize(localities, [], ["post_code"]).toDF(
        "locality", "canonical_locality"
    )
    addresses = raw_counts.groupBy("locality", "street_name").agg(
        F.sum("n_sales").alias("n_sales")
    )
    addresses = lookup_join(
        addresses,
        checkpoint_dataframe(localities),
        ["locality"],
        "left",
        spread_by=["street_name"],
    )
    addresses = checkpoint_dataframe(_with_street_parts(addresses))

    streets = addresses.filter("street_name IS NOT NULL").withColumnRenamed(
        "street_name", "spelling"
    )
    streets = canonicalize(streets, ["scope"], []).toDF(
        "scope", "street_name", "canonical_street"
    )
    return addresses.join(streets, ["scope", "street_name"], "left").selectExpr(
        "locality",
        "street_name",
        "canonical_locality",
        "canonical_street",
        "n_sales",
        "NOT (locality <=> canonical_locality AND street_name <=> canonical_street) AS is_respelt",
    )


def standardize_addresses(sales: DataFrame, spellings: DataFrame) -> DataFrame:
    """Standardize ``locality`` and ``street_name`` using a materialized result of :func:`build_canonical_spellings`."""
    corrections = spellings.filter("is_respelt").drop("n_sales", "is_respelt")
    joined = lookup_join(
        sales,
        corrections,
        ["locality", "street_name"],
        "left",
        spread_by=["sale_id"],
        match_nulls=True,
    )
    standardized_cols = {
        "locality": coalesce("canonical_locality", "locality"),
        "street_name": coalesce("canonical_street", "street_name"),
    }
    return joined.withColumns(standardized_cols).selectExpr(*sales.columns)
