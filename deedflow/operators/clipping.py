"""Iterative sigma clipping of each year's prices, repeated because extreme outliers mask smaller ones.

The prices retained for a year always form one contiguous range. Each pass aggregates that range into narrow bands,
then iterates the clipping on the band statistics for as long as every band lies entirely inside or outside the
bounds. If a bound falls within a band, the next pass applies it to the individual prices. The result is exact and
takes few passes.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expm1, expr, floor, signum

from deedflow.functions.general import signed_log
from deedflow.operators.prices import OUTLIER_DEVIATIONS
from deedflow.operators.series import filter_dated_sales
from deedflow.sources.storage import checkpoint_dataframe

# Number of bands per unit of log price, i.e. per factor of e.
BANDS_PER_LOG_UNIT = 4096

_CLIP_STATE_SCHEMA = (
    "contract_year int, n_sales bigint, n_kept bigint, n_rounds int, mean_price double, min_price double, "
    "max_price double, settled boolean"
)


def clip_outliers_by_year(
    sales: DataFrame,
    deviations: float = OUTLIER_DEVIATIONS,
    bands_per_log_unit: int = BANDS_PER_LOG_UNIT,
) -> DataFrame:
    """Return total and retained sale counts, rounds that removed outliers and retained price statistics per year."""
    if deviations <= 1:
        raise ValueError(
            "Clipping at one deviation or less could remove every price of a year."
        )
    yearly_prices = filter_dated_sales(sales).selectExpr(
        "year(contract_date) AS contract_year", "purchase_price AS price"
    )
    price_counts = checkpoint_dataframe(
        yearly_prices.groupBy("contract_year", "price").count()
    )

    def run_pass(remaining: DataFrame) -> DataFrame:
        bands = _aggregate_bands(remaining, bands_per_log_unit).groupBy("contract_year")
        state = bands.applyInPandas(
            lambda year_bands: _clip_bands(year_bands, deviations), _CLIP_STATE_SCHEMA
        )
        return sales.sparkSession.createDataFrame(state.toArrow(), _CLIP_STATE_SCHEMA)

    state = run_pass(
        price_counts.selectExpr("*", "bigint(0) AS n_sales", "0 AS n_rounds")
    )
    converged_years = state.where("settled")
    while not (pending_years := state.where("NOT settled")).isEmpty():
        remaining = price_counts.join(broadcast(pending_years), "contract_year").where(
            "price BETWEEN min_price AND max_price"
        )
        state = run_pass(remaining)
        converged_years = converged_years.unionByName(state.where("settled"))
    return converged_years.drop("settled")


def _aggregate_bands(price_counts: DataFrame, bands_per_log_unit: int) -> DataFrame:
    """Aggregate prices per band. Sums use offsets from the band edge to avoid losing precision on large squares."""
    band = floor(signed_log("price") * bands_per_log_unit) / bands_per_log_unit
    return (
        price_counts.withColumn("edge", signum(band) * expm1(F.abs(band)))
        .groupBy("contract_year", "n_sales", "n_rounds", "edge")
        .agg(
            expr("sum(count) AS weight"),
            expr("min(price) AS least"),
            expr("max(price) AS greatest"),
            expr("sum(count * (price - edge)) AS offsets"),
            expr("sum(count * (price - edge) * (price - edge)) AS squares"),
        )
    )


def _clip_bands(bands: pd.DataFrame, deviations: float) -> pd.DataFrame:
    """Clip one year's bands until convergence, or until a bound falls inside a band."""
    year, n_sales, n_rounds = (
        bands[name].iloc[0] for name in ("contract_year", "n_sales", "n_rounds")
    )
    weight, band_min, band_max, edge, offset_sum, offset_sq_sum = (
        bands[name].to_numpy()
        for name in ("weight", "least", "greatest", "edge", "offsets", "squares")
    )
    band_mean = np.clip(edge + offset_sum / weight, band_min, band_max)
    within_band_ss = np.where(
        band_min < band_max,
        np.maximum(
            offset_sq_sum - offset_sum**2 / weight, (band_max - band_min) ** 2 / 2
        ),
        0.0,
    )

    keep_mask = np.ones(len(bands), dtype=bool)
    while True:
        n_kept = weight[keep_mask].sum()
        min_price = band_min[keep_mask].min()
        max_price = band_max[keep_mask].max()
        mean = weight[keep_mask] @ band_mean[keep_mask] / n_kept
        threshold = deviations * np.sqrt(
            (
                within_band_ss[keep_mask].sum()
                + weight[keep_mask] @ (band_mean[keep_mask] - mean) ** 2
            )
            / n_kept
        )
        lower_bound = np.nextafter(mean - threshold, mean)
        upper_bound = np.nextafter(mean + threshold, mean)
        converged = min_price == max_price or (
            lower_bound <= min_price and max_price <= upper_bound
        )
        if converged:
            break
        n_rounds = n_rounds + 1
        min_price = max(min_price, lower_bound)
        max_price = min(max_price, upper_bound)
        keep_mask &= (band_max >= min_price) & (band_min <= max_price)
        if (
            band_min[keep_mask].min() < min_price
            or band_max[keep_mask].max() > max_price
        ):
            break
    return pd.DataFrame(
        [
            (
                year,
                n_sales or weight.sum(),
                n_kept,
                n_rounds,
                mean,
                min_price,
                max_price,
                converged,
            )
        ]
    )
