"""Tests for sketches, sampling, nearest-neighbour search and least-squares fits against brute-force results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row

from deedflow.models.indices import fit_repeat_sales_index
from deedflow.operators.estimates import sample_sales_by_year
from deedflow.queries import estimates
from deedflow.queries.markets import PRICED_SALES_SQL
from deedflow.queries.properties import REPEAT_SALE_PAIRS_SQL, nearest_comparables
from deedflow.queries.searches import FILLED_SALES_SQL, filled_sales
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    parametrize_query_results,
    make_sales_df,
)

DATED_SQL = f"SELECT *, year(contract_date) AS contract_year FROM ({FILLED_SALES_SQL}) WHERE contract_date IS NOT NULL"


def as_rows(result):
    return [Row(**row) for row in result.to_pylist()]


@parametrize_query_results(estimates.approx_price_quantiles, ordinary="medium")
def test_price_quantiles_are_within_one_percent_rank_error(data_dir, result):
    groups = connect_duckdb(data_dir).sql(f"""
        SELECT locality, contract_year, list(purchase_price ORDER BY purchase_price) FROM ({DATED_SQL})
        WHERE locality IS NOT NULL GROUP BY CUBE (locality, contract_year) HAVING count(*) > 0
    """)
    actual = {(row.locality, row.contract_year): row for row in as_rows(result)}
    for locality, year, prices in groups.fetchall():
        row, n_sales = actual.pop((locality, year)), len(prices)
        level = "_".join(
            name
            for name, key in (("locality", locality), ("year", year))
            if key is not None
        )
        assert (row.level, row.n_sales) == (level or "total", n_sales)
        for quantile, estimate in zip((0.1, 0.5, 0.9), row[-3:]):
            min_rank = max(math.floor((quantile - 0.01) * n_sales), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n_sales) + 1, n_sales)
            assert prices[min_rank - 1] <= estimate <= prices[max_rank - 1]
    assert not actual


@parametrize_query_results(estimates.approx_distinct_properties, ordinary="medium")
def test_approx_distinct_property_counts_are_within_tolerance(data_dir, result):
    expected = connect_duckdb(data_dir).sql(f"""
        SELECT locality, contract_year, count(*), count(DISTINCT property_id), list_unique(flatten(
            list(list(property_id)) OVER (PARTITION BY locality ORDER BY contract_year RANGE 4 PRECEDING)))
        FROM ({DATED_SQL}) WHERE locality IS NOT NULL AND property_id IS NOT NULL GROUP BY 1, 2
    """)
    actual = {row[:2]: row[2:] for row in as_rows(result)}
    for locality, year, n_sales, *counts in expected.fetchall():
        assert actual.pop((locality, year)) == (
            n_sales,
            *(pytest.approx(count, rel=0.05, abs=2) for count in counts),
        )
    assert not actual


@parametrize_query_results(estimates.approx_busiest_streets, ordinary="medium")
def test_busiest_streets_are_exact(data_dir, result):
    expected = connect_duckdb(data_dir).sql("""
        SELECT locality, street_name, count(*) AS n_sales, (sum(count(*)) OVER ())::BIGINT AS total_sales
        FROM sale_history WHERE locality IS NOT NULL AND street_name IS NOT NULL
        GROUP BY 1, 2 QUALIFY 2000 * n_sales >= total_sales
    """)
    assert_same_rows(result, expected)


@parametrize_query_results(estimates.chart_sample, ordinary="medium")
def test_chart_sample_preserves_yearly_distributions(data_dir, result):
    sales = connect_duckdb(data_dir).sql(DATED_SQL).df()
    sample = result.to_pandas()
    assert sample.sale_id.is_unique and sample.weight.sum() == pytest.approx(len(sales))
    for _, year_sales in sales.groupby("contract_year"):
        year_sample = year_sales[year_sales.sale_id.isin(sample.sale_id)]
        assert len(year_sample) == min(200, len(year_sales))
        for name in ("purchase_price", "contract_date"):
            ecdfs = [
                np.searchsorted(np.sort(rows[name]), year_sales[name], "right")
                / len(rows)
                for rows in (year_sales, year_sample)
            ]
            assert abs(ecdfs[0] - ecdfs[1]).max() <= 0.2


def test_chart_sample_is_independent_of_partitioning(spark, medium_dir):
    sales = filled_sales(spark, medium_dir).select("sale_id", "contract_date")
    assert_same_rows(
        sample_sales_by_year(sales.repartition(5), 20), sample_sales_by_year(sales, 20)
    )


@parametrize_query_results(nearest_comparables, ordinary="medium")
def test_nearest_comparables_match_brute_force(data_dir, result):
    conn = connect_duckdb(data_dir)
    conn.register("found", result)
    conn.sql(f"""
        CREATE TABLE pairs AS
        SELECT feed_id, sale_id,
            sqrt((ln(subject.area / past.area) / 0.2) ^ 2 + ((subject.contract_date - past.contract_date) / 365) ^ 2)
                AS distance,
            past.purchase_price AS comparable_price
        FROM (SELECT DISTINCT * FROM weekly_feed WHERE area > 0 AND contract_date IS NOT NULL) AS subject
        JOIN (FROM ({PRICED_SALES_SQL}) WHERE area > 0) AS past USING (locality)
    """)
    nearest_sql = "SELECT feed_id, unnest(min(distance, 5)) AS distance FROM pairs GROUP BY feed_id"
    assert_same_rows(
        conn.sql("SELECT feed_id, distance FROM found"), conn.sql(nearest_sql)
    )
    assert_same_rows(
        conn.sql("FROM found"),
        conn.sql("FROM pairs SEMI JOIN found USING (feed_id, sale_id)"),
    )


@parametrize_query_results(estimates.street_price_premiums, ordinary="medium")
def test_street_premiums_match_closed_form_ridge_solution(data_dir, result):
    sales = (
        connect_duckdb(data_dir)
        .sql(f"FROM ({PRICED_SALES_SQL}) WHERE locality || street_name IS NOT NULL")
        .df()
    )
    streets = sales.groupby(["locality", "street_name"])
    design = np.hstack(
        [pd.get_dummies(streets.ngroup()), pd.get_dummies(sales.contract_year)]
    ).astype(float)
    penalty = np.diag(np.arange(design.shape[1]) < streets.ngroups)
    effects = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.log(sales.purchase_price)
    )
    expected = [
        (*street, n_sales, math.exp(effect))
        for (street, n_sales), effect in zip(streets.size().items(), effects)
    ]
    assert_same_rows(result, expected)


@parametrize_query_results(estimates.repeat_sales_index, ordinary="medium")
def test_repeat_sales_index_matches_least_squares_fit(data_dir, result):
    pairs = connect_duckdb(data_dir).sql(f"""
        SELECT year(contract_date - days_held) AS bought, year(contract_date) AS sold, ln(price_ratio) AS gain
        FROM ({REPEAT_SALE_PAIRS_SQL}) WHERE bought < sold
    """)
    buy_years, sell_years, log_returns = pairs.fetchnumpy().values()
    years = np.union1d(buy_years, sell_years)
    design = (sell_years[:, None] == years).astype(int) - (buy_years[:, None] == years)
    log_levels = [0, *np.linalg.lstsq(design[:, 1:], log_returns, rcond=None)[0]]
    expected = zip(
        years.tolist(), abs(design).sum(axis=0).tolist(), 100 * np.exp(log_levels)
    )
    assert_same_rows(result, list(expected))


def test_index_is_null_for_years_disconnected_from_base_year(spark):
    dates = [pd.Timestamp(year, 1, 1).date() for year in (2000, 2003, 2001, 2002)]
    sales = make_sales_df(
        spark,
        property_id=["a", "a", "b", "b"],
        contract_date=dates,
        purchase_price=[1.0, 2.0, 1.0, 3.0],
    )
    expected = [(2000, 1, 100.0), (2001, 1, None), (2002, 1, None), (2003, 1, 200.0)]
    assert_same_rows(fit_repeat_sales_index(sales), expected)
