"""Least-squares price indices.

Spark aggregates the sales into normal equations with one unknown per calendar year, which are then solved exactly.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    log,
    struct,
)

from deedflow.functions.general import lookup_number
from deedflow.operators.markets import filter_priced_sales
from deedflow.operators.properties import pair_resales
from deedflow.schema import STREET_KEY
from deedflow.sources.storage import checkpoint_dataframe

INDEX_BASE = 100.0


def fit_repeat_sales_index(sales: DataFrame) -> DataFrame:
    """Fit a yearly repeat-sales ``price_index``. It is null for years not connected to the first year by resales."""
    year_pairs = (
        pair_resales(sales)
        .selectExpr(
            "year(date_sub(contract_date, days_held)) AS bought",
            "year(contract_date) AS sold",
            "price_ratio",
        )
        .filter("bought < sold")
        .groupBy("bought", "sold")
        .agg(count("*").alias("n_pairs"), F.sum(log("price_ratio")).alias("gain"))
        .toArrow()
    )
    years, (bought_idx, sold_idx) = np.unique(
        [year_pairs["bought"].to_numpy(), year_pairs["sold"].to_numpy()],
        return_inverse=True,
    )
    pair_counts, log_returns = np.zeros((2, len(years), len(years)))
    pair_counts[bought_idx, sold_idx], log_returns[bought_idx, sold_idx] = (
        year_pairs["n_pairs"],
        year_pairs["gain"],
    )
    pair_counts += pair_counts.T

    is_connected = np.arange(len(years)) == 0
    for _ in years:
        is_connected |= pair_counts @ is_connected > 0
    free_idx = np.flatnonzero(is_connected)[1:]
    normal_matrix = np.diag(pair_counts.sum(axis=0)) - pair_counts
    log_levels = np.zeros(len(years))
    log_levels[free_idx] = np.linalg.solve(
        normal_matrix[np.ix_(free_idx, free_idx)],
        (log_returns.sum(axis=0) - log_returns.sum(axis=1))[free_idx],
    )

    columns = {
        "contract_year": pa.array(years, pa.int32()),
        "n_pairs": pa.array(pair_counts.sum(axis=0).astype(np.int64)),
        "price_index": pa.array(INDEX_BASE * np.exp(log_levels), mask=~is_connected),
    }
    return sales.sparkSession.createDataFrame(pa.table(columns))


def fit_street_premiums(sales: DataFrame) -> DataFrame:
    """Fit each street's ``premium`` over a typical street, jointly with year fixed effects.

    Street effects have a ridge penalty of 1. Given the year effects, a street's effect is the sum of its log price
    residuals divided by (number of sales + 1), so street effects can be eliminated from the normal equations.
    """
    street_years = (
        filter_priced_sales(sales, *STREET_KEY)
        .groupBy(*STREET_KEY, "contract_year")
        .agg(
            count("*").alias("n_sales"),
            F.sum(log("purchase_price")).alias("log_prices"),
        )
    )
    yearly_stats = collect_list(struct("contract_year", "n_sales", "log_prices")).alias(
        "years"
    )
    streets = checkpoint_dataframe(
        street_years.groupBy(*STREET_KEY).agg(
            F.sum("n_sales").alias("n_sales"), yearly_stats
        )
    )
    years = sorted(
        year
        for (year,) in streets.select(explode("years.contract_year"))
        .distinct()
        .collect()
    )
    year_effects = dict(zip(years, _solve_year_effects(streets, years)))

    def add_residual(acc: Column, stats: Column) -> Column:
        return (
            acc
            + stats.log_prices
            - stats.n_sales * lookup_number(stats.contract_year, year_effects)
        )

    street_effect = aggregate("years", lit(0.0), add_residual) / (col("n_sales") + 1)
    return streets.select(*STREET_KEY, "n_sales", exp(street_effect).alias("premium"))


def _solve_year_effects(streets: DataFrame, years: Sequence[int]) -> list[float]:
    """Accumulate the year effects' normal equations, one matrix product per batch of streets, and solve them."""
    num_years = len(years)

    def accumulate_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system = np.zeros((num_years, num_years + 1))
        for batch in batches:
            stats = batch["years"].flatten()
            indices = batch["years"].value_parent_indices().to_numpy(), np.searchsorted(
                years, stats.field("contract_year")
            )
            counts, log_prices = np.zeros((2, len(batch), num_years))
            counts[indices], log_prices[indices] = stats.field("n_sales"), stats.field(
                "log_prices"
            )
            scaled_counts = counts.T / (counts.sum(axis=1) + 1)
            system[:, :num_years] += (
                np.diag(counts.sum(axis=0)) - scaled_counts @ counts
            )
            system[:, num_years] += log_prices.sum(
                axis=0
            ) - scaled_counts @ log_prices.sum(axis=1)
        yield pa.record_batch({"cell": np.arange(system.size), "term": system.ravel()})

    partial_sums = streets.select("years").mapInArrow(
        accumulate_normal_equations, "cell bigint, term double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("term").alias("term"))
        .toArrow()
        .sort_by("cell")
    )
    system = totals["term"].to_numpy().reshape(num_years, num_years + 1)
    return np.linalg.solve(system[:, :num_years], system[:, num_years]).tolist()
