"""Classify sales as vacant or built-on land using only fields in the archived layout, which has no primary purpose.

The model is a logistic regression on a few low-cardinality categorical features. Spark counts the sales for each
combination of feature values. Those counts are sufficient statistics, so fitting takes one pass over the sales.
"""

from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    floor,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from deedflow.functions.general import clamp, lookup_number
from deedflow.models.fair_price import PriceModel, with_property_features

VACANT_PURPOSE = "Vacant Land"

_FEATURE_COLUMNS = ["is_unit", "is_numbered", "size_band", "zoning_slot", "price_band"]
_MISSING_VALUE = -99
_MAX_SIZE_BAND = 32
_ZONING_HASH_BUCKETS = 64
_PRICE_BANDS_PER_LOG_UNIT, _MAX_PRICE_BAND = 5, 15

_RIDGE_PENALTY = 1.0
_NEWTON_ITERATIONS = 25
_SCORE_DECIMALS = 4


def _with_features(sales: DataFrame, price_model: PriceModel) -> DataFrame:
    """Add integer-encoded features. The strongest signal is a price far below that predicted for the locality and date."""
    predictions = with_property_features(price_model.predict(sales))
    log_price_ratio = when(
        isnotnull("contract_date"), expr("ln(purchase_price / predicted_price)")
    )
    features = {
        "is_unit": col("is_unit"),
        "is_numbered": col("is_numbered"),
        "size_band": clamp(col("size_band"), 0, _MAX_SIZE_BAND),
        "zoning_slot": pmod(xxhash64("zoning"), lit(_ZONING_HASH_BUCKETS)),
        "price_band": clamp(
            floor(log_price_ratio * _PRICE_BANDS_PER_LOG_UNIT),
            -_MAX_PRICE_BAND,
            _MAX_PRICE_BAND,
        ),
    }
    return predictions.withColumns(
        {name: feature.cast("int") for name, feature in features.items()}
    ).fillna(_MISSING_VALUE, _FEATURE_COLUMNS)


def _fit_log_odds(counts: pd.DataFrame) -> dict[str, dict[int, float]]:
    """Fit a log-odds coefficient for each value of each feature, using Newton's method with a ridge penalty."""
    terms = [
        (feature, value)
        for feature in _FEATURE_COLUMNS
        for value in np.unique(counts[feature]).tolist()
    ]
    design = np.array(
        [counts[feature] == value for feature, value in terms], dtype=float
    ).reshape(len(terms), len(counts))
    n_sales = counts.n_sales.to_numpy()
    n_vacant = counts.n_vacant.to_numpy()
    weights = np.zeros(len(terms))
    for _ in range(_NEWTON_ITERATIONS):
        probability = (1 + np.tanh(weights @ design / 2)) / 2
        gradient = (
            design @ (n_vacant - n_sales * probability) - _RIDGE_PENALTY * weights
        )
        hessian = (
            design * n_sales * probability * (1 - probability)
        ) @ design.T + _RIDGE_PENALTY * np.eye(len(terms))
        step = np.linalg.solve(hessian, gradient)
        # Cap the step size, since Newton's method can overshoot far from the optimum.
        weights += step / np.abs(step).max(initial=1.0)

    log_odds = {feature: {} for feature in _FEATURE_COLUMNS}
    for (feature, value), weight in zip(terms, weights.tolist()):
        log_odds[feature][value] = weight
    return log_odds


def score_vacant_land(sales: DataFrame, train_before: date) -> DataFrame:
    """Train on labelled sales dated before ``train_before`` and return a ``vacant_score`` for every other sale.

    ``is_vacant`` is the ground-truth label, available where the sale has a primary purpose. A scored sale does not
    affect the score of any other.
    """
    is_training = (
        isnotnull("primary_purpose") & (col("contract_date") < train_before)
    ).eqNullSafe(True)
    price_model = PriceModel.fit(sales.where(is_training), ["locality"])
    featurized = _with_features(sales, price_model).withColumn(
        "is_vacant", col("primary_purpose") == VACANT_PURPOSE
    )
    count_exprs = count("*").alias("n_sales"), count_if("is_vacant").alias("n_vacant")
    counts = (
        featurized.where(is_training)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(*count_exprs)
        .toArrow()
        .to_pandas()
        .sort_values(_FEATURE_COLUMNS)
    )
    terms = (
        coalesce(lookup_number(col(feature), weights), lit(0.0))
        for feature, weights in _fit_log_odds(counts).items()
    )
    score = 1 / (1 + exp(-sum(terms)))
    return featurized.where(~is_training).select(
        "sale_id", "is_vacant", score.alias("vacant_score")
    )


def evaluate_auc(scores: DataFrame) -> dict[str, float | None]:
    """Return the class counts and the area under the ROC curve (``auc``) for the scored sales that have a label.

    Ties count as half. Scores are rounded to four decimals, so at most 10,001 score buckets are ranked.
    """
    score_buckets = scores.groupBy(
        F.round("vacant_score", _SCORE_DECIMALS).alias("score")
    ).agg(
        count_if("is_vacant").alias("vacant"),
        count_if(~col("is_vacant")).alias("other"),
    )
    counts = score_buckets.toArrow().sort_by("score")
    positives = counts["vacant"].to_numpy()
    negatives = counts["other"].to_numpy()
    n_vacant = int(positives.sum())
    n_other = int(negatives.sum())
    auc = (
        float(positives @ (negatives.cumsum() - negatives / 2)) / (n_vacant * n_other)
        if n_vacant and n_other
        else None
    )
    return {"n_vacant": n_vacant, "n_other": n_other, "auc": auc}
