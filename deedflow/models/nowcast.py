"""Nowcast the final sales volume of recent months whose sales are not yet fully published.

Uses the Bornhuetter-Ferguson method from insurance reserving. Older months give the fraction of a month's sales
published at each reporting delay; the unpublished fraction is applied to the volume expected from seasonality and
the recent level.
"""

from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from deedflow.operators.markets import filter_published_sales

RECENT_MONTHS = 6

# Half-life of a month's weight when estimating the delay pattern and seasonal factors.
_PATTERN_HALF_LIFE_MONTHS = 60
# Half-life of a month's weight when estimating the current sales level.
_LEVEL_HALF_LIFE_MONTHS = 6
# Pseudo-count that shrinks each seasonal factor towards 1.
_SEASON_PRIOR_SALES = 50


def nowcast_volume(
    sales: DataFrame, as_of: date, months: int = RECENT_MONTHS
) -> DataFrame:
    """Return the published, estimated and final sale counts for each of the last ``months`` months up to ``as_of``.

    Sales published after ``as_of`` count only in ``n_final``, so passing an earlier date runs a backtest. The model
    is fitted on all earlier months, aggregated to one count per month and delay.
    """

    def months_ago_sql(date_col: str) -> str:
        return f"{as_of.year * 12 + as_of.month} - (year({date_col}) * 12 + month({date_col}))"

    # Measure delays in whole months back from as_of, so every month is observed at the same development stage.
    months_since_published = (
        f"floor(months_between(date_add(DATE '{as_of}', 1), date_add(published, 1)))"
    )
    triangle = (
        filter_published_sales(sales)
        .withColumn("age", expr(months_ago_sql("contract_date")))
        .filter("age >= 0")
        .groupBy(
            "age",
            expr(
                f"IF(published <= DATE '{as_of}', greatest(age - {months_since_published}, 0), NULL) AS delay"
            ),
        )
        .count()
    )
    age, delay, count = (
        column.to_numpy()
        for column in triangle.fillna(-1).toArrow().sort_by("age").columns
    )
    n_months = max(months, age.max(initial=0) + 1)
    is_published = delay >= 0
    monthly_counts = {
        "n_known": np.bincount(age, count * is_published, n_months).astype(np.int64),
        "n_final": np.bincount(age, count, n_months).astype(np.int64),
        "n_estimated": _estimate_monthly_totals(
            age[is_published], delay[is_published], count[is_published], n_months
        ),
    }
    recent = sales.sparkSession.createDataFrame(
        pa.table({"age": np.arange(n_months), **monthly_counts})[:months]
    )
    return recent.selectExpr(
        f"last_day(add_months(DATE '{as_of}', -int(age))) AS month_end", *monthly_counts
    )


def _estimate_monthly_totals(
    age: np.ndarray, delay: np.ndarray, count: np.ndarray, n_months: int
) -> np.ndarray:
    """Estimate the total sales for each of ``n_months`` months from the ``count`` per month age and delay."""
    ages = np.arange(n_months)
    n_known = np.bincount(age, count, n_months)
    pattern_weights = 0.5 ** (ages / _PATTERN_HALF_LIFE_MONTHS)
    # Chain-ladder ratios: sales known at each delay over those known a month later, for months old enough to have both.
    incremental = np.bincount(delay, count * pattern_weights[age], n_months)
    cumulative = np.cumsum(incremental - n_known * pattern_weights)[:-1] + 1
    completeness = np.cumprod(
        [1.0, *reversed(cumulative / (cumulative + incremental[1:]))]
    )[::-1]

    exposure = (
        np.bincount(ages % 12, pattern_weights * completeness)
        * (pattern_weights @ n_known)
        / (pattern_weights @ completeness)
    )
    seasonality = (
        (np.bincount(ages % 12, pattern_weights * n_known) + _SEASON_PRIOR_SALES)
        / (exposure + _SEASON_PRIOR_SALES)
    )[ages % 12]
    level_weights = 0.5 ** (ages / _LEVEL_HALF_LIFE_MONTHS)
    level = level_weights @ n_known / (level_weights @ (completeness * seasonality))
    return n_known + (1 - completeness) * seasonality * level
