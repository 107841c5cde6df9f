"""Tests for searches, price analysis and time series, using hand-computed expected results."""

import random
from datetime import date

import numpy as np
import pytest

from deedflow.operators.clipping import clip_outliers_by_year
from deedflow.operators.prices import (
    count_price_bands,
    get_most_expensive_sales,
    find_outliers,
    remove_outliers,
    with_scaled_area,
)
from deedflow.operators.saved_searches import match_searches
from deedflow.operators.search import Search, search_sales
from deedflow.operators.series import daily_medians, monthly_trend, with_price_trend
from deedflow.sources.tables import read_table
from tests.support import assert_same_rows, column, make_sales_df

DEFAULT_DATE = date(2020, 1, 15)


@pytest.mark.parametrize(
    ("search", "kept"),
    [
        (Search(), [1, 2, 3]),
        (Search(price_max=0, localities=[]), [1, 2, 3]),
        (Search(price_min=5, price_max=5), [1]),
        (Search(exclude_zonings=["B2", None]), [2, 3]),
        (Search(localities=[None]), []),
    ],
)
def test_search_filters(spark, search, kept):
    sales = make_sales_df(
        spark, purchase_price=[5.0, 6.0, None], zoning=["B2", "b2", None]
    )
    assert column(search_sales(sales, search), "sale_id") == kept


def test_search_rejects_string_for_list_filter(spark):
    with pytest.raises(TypeError, match="localities"):
        Search(localities="Velmoor").condition()


def test_saved_searches_match_individual_searches(spark, awkward_dir):
    sales, searches = (
        read_table(spark, awkward_dir, name)
        for name in ("sale_history", "saved_searches")
    )
    searches_by_id = {
        row.pop("search_id"): Search(**row) for row in searches.toArrow().to_pylist()
    }
    match_rows = sales.select(
        "sale_id", *(search.condition() for search in searches_by_id.values())
    ).collect()
    expected = [
        (search_id, sale_id)
        for sale_id, *flags in match_rows
        for search_id, is_match in zip(searches_by_id, flags)
        if is_match
    ]
    assert_same_rows(
        match_searches(sales, searches).select("search_id", "sale_id"), expected
    )


def test_outliers_use_population_stddev(spark):
    sales = make_sales_df(spark, purchase_price=[0.0] * 9 + [20.0, 100.0])
    assert column(find_outliers(sales), "z_score") == [pytest.approx(3.10, abs=0.005)]
    inliers, n_removed = remove_outliers(sales)
    assert (inliers.count(), n_removed) == (10, 1)


def test_equal_prices_have_no_outliers(spark):
    sales = make_sales_df(spark, purchase_price=[0.1] * 50).repartition(7)
    assert find_outliers(sales).isEmpty()
    assert remove_outliers(sales)[0].count() == 50


@pytest.mark.parametrize("bands_per_log_unit", [1, 4096])
def test_clipping_is_exact_regardless_of_band_width(spark, bands_per_log_unit):
    rng = random.Random(0)
    prices = [
        rng.choice([-1, 1, 1]) * rng.lognormvariate(10, 1) for _ in range(500)
    ] + [1e15]
    inliers, n_iterations = np.array(prices), 0
    while not (inlier_mask := abs(inliers - inliers.mean()) < 3 * inliers.std()).all():
        inliers = inliers[inlier_mask]
        n_iterations = n_iterations + 1
    clipped = clip_outliers_by_year(
        make_sales_df(spark, purchase_price=prices, contract_date=DEFAULT_DATE),
        3,
        bands_per_log_unit,
    )
    assert_same_rows(
        clipped,
        [
            (
                2020,
                501,
                len(inliers),
                n_iterations,
                inliers.mean(),
                inliers.min(),
                inliers.max(),
            )
        ],
    )


def test_price_bands_are_half_open(spark):
    bands = count_price_bands(
        make_sales_df(spark, purchase_price=[-0.5, 0.0, 49999.9, 50000.0])
    )
    assert_same_rows(bands, [(-50000, 0, 1), (0, 50000, 2), (50000, 100000, 1)])


def test_price_ranking_breaks_ties_by_sale_id(spark):
    top_sales = get_most_expensive_sales(
        make_sales_df(spark, purchase_price=[1.0, 7.0, 9.0, 7.0]), 3
    )
    assert column(top_sales, "sale_id", "position") == [3, 2, 4]


def test_scaled_area_shrinks_towards_median(spark):
    assert column(
        with_scaled_area(make_sales_df(spark, area=[0.0, 1000.0, 3000.0])),
        "area_scaled",
    ) == [999, 1000, 1002]


def test_daily_median_averages_middle_values_for_even_count(spark):
    sales = make_sales_df(
        spark, purchase_price=[100.0, 201.0], contract_date=DEFAULT_DATE
    )
    assert_same_rows(daily_medians(sales), [(DEFAULT_DATE, 2, 150.5)])


def test_price_trend_starts_at_45th_sale(spark, both_routes):
    sales = make_sales_df(
        spark,
        purchase_price=[float(price) for price in range(1, 47)],
        contract_date=DEFAULT_DATE,
    )
    assert column(with_price_trend(sales), "trend_price", "sale_id") == [None] * 44 + [
        23,
        24,
    ]


def test_empty_month_nulls_rolling_price_for_six_months_but_not_rolling_volume(spark):
    month_offsets = [offset for offset in range(15) if offset != 7]
    dates = [date(2020 + offset // 12, offset % 12 + 1, 28) for offset in month_offsets]
    trend = monthly_trend(
        make_sales_df(
            spark,
            purchase_price=[float(offset) for offset in month_offsets],
            contract_date=dates,
        )
    )
    rows = trend.orderBy("month_end").collect()
    assert rows[7][:3] == (date(2020, 8, 31), 0, None)
    assert [row.rolling_median_price for row in rows] == [None] * 5 + [2.5, 3.5] + [
        None
    ] * 6 + [10.5, 11.5]
    assert [row.rolling_median_sales for row in rows] == [None] * 5 + [1] * 10
