"""Mixture model for the probability that a recorded price is not a market price.

Each price is compared with the property's fair price. Market prices are distributed around the fair price, part
shares and digit errors scale it by a known factor, and gifts can lie anywhere far below it. The mixture weights and
a shared scale are fitted to a histogram of the log price ratios, and each sale is scored by its posterior probability.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnotnull, rint, when

from deedflow.functions.general import clamp
from deedflow.models.fair_price import PriceModel
from deedflow.operators.series import fill_missing_months, compute_monthly_stats
from deedflow.scaling.joins import lookup_join
from deedflow.scaling.quantiles import median
from deedflow.schema import DWELLING_KEY
from deedflow.sources.storage import checkpoint_dataframe

# Mixture components that scale the fair price, as (cause, price factor, prior share of sales). The second component
# is vacant land that was not recorded as such, which occurs only among sales with a null primary_purpose.
_SCALED_COMPONENTS = (
    ("market", 1.0, 0.96),
    ("market", 0.4, 0.0),
    ("part_share", 1 / 2, 0.01),
    ("part_share", 1 / 3, 0.005),
    ("part_share", 1 / 4, 0.005),
    ("mistyped", 1 / 10, 0.004),
    ("mistyped", 10.0, 0.005),
    ("mistyped", 100.0, 0.001),
)
_UNRECORDED_LAND, _LAND_SHARE = 1, 0.1
_GIFTS_BELOW, _GIFT_SHARE = 1 / 20, 0.01
_CAUSES = np.array([cause for cause, _, _ in _SCALED_COMPONENTS] + ["gift"])
_PRIOR_SHARES = np.array([share for _, _, share in _SCALED_COMPONENTS] + [_GIFT_SHARE])
_PRIOR_SALES = 100

# Resolution and half-width of the log(price / fair price) histogram.
_BINS_PER_UNIT, _REACH = 50, 8
_BINS = np.arange(-_REACH * _BINS_PER_UNIT, _REACH * _BINS_PER_UNIT + 1)

# Market prices use a heavy-tailed Student's t distribution, so unusual houses are less likely to be flagged as errors.
_DEGREES_OF_FREEDOM = 8
_MIN_SCALE = 0.05
_EM_ITERATIONS = 100


def _fit_mixture(histogram: np.ndarray, prior_counts: np.ndarray) -> np.ndarray:
    """Return each component's posterior per bin, by expectation maximisation with ``prior_counts`` as pseudo-counts."""
    bin_centres = _BINS / _BINS_PER_UNIT
    residuals = bin_centres - np.log([[factor] for _, factor, _ in _SCALED_COMPONENTS])
    component_counts, scale = prior_counts, 0.2
    for _ in range(_EM_ITERATIONS):
        t_weights = (_DEGREES_OF_FREEDOM + 1) / (
            _DEGREES_OF_FREEDOM + (residuals / scale) ** 2
        )
        densities = np.vstack(
            [
                t_weights ** ((_DEGREES_OF_FREEDOM + 1) / 2),
                bin_centres < math.log(_GIFTS_BELOW),
            ]
        )
        posteriors = (
            component_counts[:, None] * densities / densities.sum(axis=1, keepdims=True)
        )
        posteriors /= posteriors.sum(axis=0)
        expected_counts = posteriors @ histogram
        sum_squares = ((posteriors[:-1] * t_weights * residuals**2) @ histogram).sum()
        component_counts = expected_counts + prior_counts
        scale = max(
            math.sqrt(sum_squares / max(expected_counts[:-1].sum(), 1)), _MIN_SCALE
        )
    return posteriors


def _score_bins(binned: DataFrame) -> DataFrame:
    """Build a fixed-size lookup table of the score and likely cause per ``has_purpose`` and ``bin``."""
    counts = {
        (has_purpose, bin_id): count
        for has_purpose, bin_id, count in binned.groupBy("has_purpose", "bin")
        .count()
        .collect()
    }
    histograms = {
        has_purpose: np.array(
            [counts.get((has_purpose, bin_id), 0) for bin_id in _BINS]
        )
        for has_purpose in (True, False)
    }
    posteriors = {True: _fit_mixture(histograms[True], _PRIOR_SALES * _PRIOR_SHARES)}
    # Without a purpose, land is indistinguishable from a part share, so use the sales that have one as the prior.
    prior_counts = posteriors[True] @ histograms[True] + _PRIOR_SALES * _PRIOR_SHARES
    prior_counts[_UNRECORDED_LAND] = _LAND_SHARE * prior_counts.sum()
    posteriors[False] = _fit_mixture(histograms[False], prior_counts)

    cause_names = np.unique(_CAUSES)
    tables = [
        pa.table(
            {
                "has_purpose": np.full(len(_BINS), has_purpose),
                "bin": _BINS,
                "non_market_score": ((_CAUSES != "market") @ posterior).clip(0, 1),
                "likely_cause": cause_names[
                    ((cause_names[:, None] == _CAUSES) @ posterior).argmax(axis=0)
                ],
            }
        )
        for has_purpose, posterior in posteriors.items()
    ]
    return binned.sparkSession.createDataFrame(pa.concat_tables(tables))


def _with_dwelling_counts(sales: DataFrame) -> DataFrame:
    """Add ``n_dwellings`` per dealing. Sales without a dealing number are grouped by locality, date and price."""
    with_dealing_key = sales.withColumn(
        "dealing",
        expr(
            "coalesce(dealing_number, concat(locality, '|', contract_date, '|', purchase_price))"
        ),
    )
    dwellings = (
        with_dealing_key.filter("property_id IS NOT NULL")
        .select("dealing", *DWELLING_KEY)
        .distinct()
    )
    multi_dwelling_counts = (
        dwellings.groupBy("dealing")
        .agg(F.count("*").alias("n_dwellings"))
        .filter("n_dwellings > 1")
    )
    with_counts = lookup_join(
        with_dealing_key,
        checkpoint_dataframe(multi_dwelling_counts),
        ["dealing"],
        "left",
        spread_by=["sale_id"],
    )
    return with_counts.fillna({"n_dwellings": 1})


def score_non_market_sales(sales: DataFrame) -> DataFrame:
    """Return one row per sale with a ``non_market_score`` from 0 to 1 and the ``likely_cause`` of its price.

    The cause is ``market``, ``part_share``, ``mistyped`` or ``gift``, or ``no_price`` for a missing or non-positive
    price, which scores 1. A dealing's price is first divided by ``n_dwellings``, since every row repeats the total.
    """
    predictions = PriceModel.fit(sales).predict(_with_dwelling_counts(sales))
    log_ratio = clamp(
        expr("ln(purchase_price / n_dwellings / predicted_price)"), -_REACH, _REACH
    )
    output_cols = [
        "sale_id",
        "contract_date",
        "purchase_price",
        "n_dwellings",
        "predicted_price",
    ]
    binned = checkpoint_dataframe(
        predictions.select(
            *output_cols,
            isnotnull("primary_purpose").alias("has_purpose"),
            rint(log_ratio * _BINS_PER_UNIT).cast("bigint").alias("bin"),
        )
    )
    scored = binned.join(broadcast(_score_bins(binned)), ["has_purpose", "bin"], "left")
    return scored.select(*output_cols, "non_market_score", "likely_cause").fillna(
        {"non_market_score": 1.0, "likely_cause": "no_price"}
    )


def compute_market_only_medians(scores: DataFrame, max_score: float = 0.5) -> DataFrame:
    """Compute monthly median prices with and without the sales flagged by :func:`score_non_market_sales`."""
    market_price = when(
        col("non_market_score") <= max_score, expr("purchase_price / n_dwellings")
    )
    monthly_stats = compute_monthly_stats(
        scores.withColumn("market_price", market_price),
        n_sales=F.count("*"),
        n_market_sales=F.count("market_price"),
        median_price=median("purchase_price"),
        market_median_price=median("market_price"),
    )
    return fill_missing_months(monthly_stats)
