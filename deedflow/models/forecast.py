"""Forecasts of monthly median prices per locality.

A locality's latest month has too few sales to be reliable. The forecast therefore extrapolates the overall market
level at its long-run growth rate and adds the locality's average offset from the market.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    datediff,
    exp,
    explode,
    expr,
    last_day,
    lit,
    log,
)

from deedflow.functions.calendar import DAYS_PER_YEAR
from deedflow.functions.general import clamp
from deedflow.models.market_level import MarketLevel
from deedflow.operators.markets import filter_priced_sales
from deedflow.operators.series import compute_monthly_stats
from deedflow.scaling.quantiles import median

FORECAST_HORIZON_MONTHS = 12

# Half-life of a sale's exponentially decaying weight in its locality's offset.
_HALF_LIFE_YEARS = 6
# Weight of the prior that shrinks the offset towards zero, relative to one recent sale.
_PRIOR_WEIGHT = 0.25
_MAX_DEVIATION = 1.5


def _forecast_months_sql(cutoff_date: date, months: int) -> str:
    return f"transform(sequence(1, {months}), ahead -> last_day(add_months(DATE '{cutoff_date}', ahead)))"


def forecast_medians(
    sales: DataFrame, cutoff_date: date, months: int = FORECAST_HORIZON_MONTHS
) -> DataFrame:
    """Return a ``forecast_price`` per locality and month after ``cutoff_date``, using sales up to that date."""
    history = filter_priced_sales(sales, "locality").filter(
        col("contract_date") <= cutoff_date
    )
    market = MarketLevel.fit(history)
    origin = lit(cutoff_date)
    residual = clamp(
        log("purchase_price") - market.on("contract_date"),
        -_MAX_DEVIATION,
        _MAX_DEVIATION,
    )
    weight = F.pow(
        0.5, datediff(origin, "contract_date") / (DAYS_PER_YEAR * _HALF_LIFE_YEARS)
    )
    offset = F.sum(weight * residual) / (F.sum(weight) + _PRIOR_WEIGHT)
    locality_offsets = history.groupBy("locality").agg(offset.alias("distance"))

    years_ahead = (
        datediff("month_end", lit(cutoff_date + timedelta(days=15))) / DAYS_PER_YEAR
    )
    log_price = market.on(origin) + market.growth * years_ahead + col("distance")
    locality_months = locality_offsets.withColumn(
        "month_end", explode(expr(_forecast_months_sql(cutoff_date, months)))
    )
    return locality_months.select(
        "locality", "month_end", exp(log_price).alias("forecast_price")
    )


def backtest_forecast(
    sales: DataFrame, cutoff_date: date, months: int = FORECAST_HORIZON_MONTHS
) -> DataFrame:
    """Join the forecast as of ``cutoff_date`` with ``actual_median``, which is null for months without sales."""
    horizon_end = last_day(add_months(lit(cutoff_date), months))
    holdout = filter_priced_sales(sales, "locality").filter(
        col("contract_date").between(cutoff_date + timedelta(1), horizon_end)
    )
    actuals = compute_monthly_stats(
        holdout, ["locality"], actual_median=median("purchase_price")
    )
    return forecast_medians(sales, cutoff_date, months).join(
        actuals, ["locality", "month_end"], "left"
    )
