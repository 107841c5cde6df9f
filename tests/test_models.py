"""Test that the models are accurate on held-out sales and free of data leakage."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit

from deedflow.models.forecast import forecast_medians
from deedflow.models.non_market import (
    compute_market_only_medians,
    score_non_market_sales,
)
from deedflow.models.nowcast import nowcast_volume
from deedflow.models.segments import segment_localities
from deedflow.models.vacant_land import score_vacant_land
from deedflow.plans.valuation import find_vacant_land, price_new_sales
from deedflow.queries import estimates
from deedflow.queries.markets import PRICED_SALES_SQL, PUBLISHED_SALES_SQL
from deedflow.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    column,
    connect_duckdb,
    parametrize_query_results,
    make_sales_df,
)


@pytest.fixture
def history(spark, medium_dir):
    return read_table(spark, medium_dir, "sale_history")


def median_log_error(predicted, actual):
    return np.median(abs(np.log(predicted / actual)))


def test_price_model_beats_median_baseline_without_target_leakage(
    spark, medium_dir, history, tmp_path
):
    feed = read_table(spark, medium_dir, "weekly_feed")
    predictions = price_new_sales(history, feed, f"{tmp_path}/a", 2023)
    scored = predictions.where("purchase_price > 0").toPandas()
    last_median = (
        history.where("year(contract_date) = 2023 AND purchase_price > 0")
        .toPandas()
        .purchase_price.median()
    )
    error = median_log_error(scored.predicted_price, scored.purchase_price)
    baseline = median_log_error(last_median, scored.purchase_price)
    assert error <= 0.7 * baseline
    metrics = json.loads((tmp_path / "a/errors.json").read_text())
    assert metrics == pytest.approx(
        {"n_scored": len(scored), "model_error": error, "baseline_error": baseline}
    )

    masked_predictions = price_new_sales(
        history, feed.withColumn("purchase_price", lit(1.0)), f"{tmp_path}/b", 2023
    )
    assert_same_rows(
        masked_predictions.drop("purchase_price"), predictions.drop("purchase_price")
    )


def test_vacant_land_model_has_high_auc_without_label_leakage(history, tmp_path):
    scores = find_vacant_land(history, str(tmp_path), date(2020, 1, 1))
    labeled = scores.dropna().toPandas()
    vacant, non_vacant = (
        labeled.vacant_score[labeled.is_vacant == label].to_numpy()
        for label in (True, False)
    )
    auc = (1 + np.sign(vacant[:, None] - non_vacant).mean()) / 2
    assert auc >= 0.9
    assert json.loads((tmp_path / "quality.json").read_text())["auc"] == pytest.approx(
        auc, abs=0.005
    )

    masked = history.withColumn(
        "primary_purpose",
        expr("IF(year(contract_date) < 2020, primary_purpose, 'Shop')"),
    )
    masked_scores = score_vacant_land(
        masked.drop("nature_of_property"), date(2020, 1, 1)
    )
    assert_same_rows(masked_scores.drop("is_vacant"), scores.drop("is_vacant"))


def test_held_out_prices_do_not_affect_other_vacant_land_scores(history):
    is_changed = "year(contract_date) >= 2020 AND sale_id % 2 = 0"
    changed = history.withColumn(
        "purchase_price", expr(f"IF({is_changed}, 3 * purchase_price, purchase_price)")
    )
    before, after = (
        score_vacant_land(sales, date(2020, 1, 1)) for sales in (history, changed)
    )
    assert_same_rows(after.where("sale_id % 2 = 1"), before.where("sale_id % 2 = 1"))


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    result = estimates.locality_segments(spark, medium_dir)
    expected_features = connect_duckdb(medium_dir).sql("""
        SELECT locality, median(purchase_price) AS median_price, median(area) AS median_area,
            count(unit_number) / count(*) AS unit_share
        FROM sale_history WHERE locality IS NOT NULL AND purchase_price > 0 AND area > 0 GROUP BY 1 HAVING count(*) >= 5
    """)
    assert_same_rows(result.drop("segment"), expected_features)

    pdf = result.toPandas()
    features = np.column_stack(
        [np.log(pdf.median_price), np.log(pdf.median_area), pdf.unit_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [features[pdf.segment == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.segment].sum()
        <= 0.35 * (features**2).sum()
    )


@pytest.mark.parametrize("prices", [[1.0, 1.0, 1.0], [1.0, 1.0, 9.0], [1.0, 5.0, 9.0]])
def test_segment_count_is_capped_at_distinct_feature_vectors(spark, prices):
    sales = make_sales_df(
        spark, locality=["a", "b", "c"] * 5, purchase_price=prices * 5, area=600.0
    )
    assert len(set(column(segment_localities(sales), "segment"))) == len(set(prices))


def test_forecast_beats_naive_last_month_baseline(spark, medium_dir, history):
    result = estimates.monthly_median_forecast(spark, medium_dir)
    monthly_sql = f"""
        SELECT locality, last_day(contract_date) AS month_end, median(purchase_price) AS actual_median
        FROM ({PRICED_SALES_SQL}) WHERE locality IS NOT NULL GROUP BY ALL
    """
    baseline_sql = f"""
        SELECT locality, arg_max(actual_median, month_end) AS repeated
        FROM ({monthly_sql}) WHERE month_end <= '2022-06-30' GROUP BY locality
    """
    actuals_sql = f"""
        FROM ({monthly_sql}) SEMI JOIN ({baseline_sql}) USING (locality) WHERE month_end BETWEEN '2022-07-31' AND '2023-06-30'
    """
    connection = connect_duckdb(medium_dir)
    assert_same_rows(
        result.drop("forecast_price").dropna(), connection.sql(actuals_sql)
    )

    pdf = result.toPandas().merge(connection.sql(baseline_sql).df(), how="outer")
    assert set(pdf.groupby("locality").forecast_price.count()) == {12}
    pdf = pdf.dropna()
    error, baseline = (
        median_log_error(pred, pdf.actual_median)
        for pred in (pdf.forecast_price, pdf.repeated)
    )
    assert error <= 0.95 * baseline

    train_df = history.where(col("contract_date") <= estimates.FORECAST_ORIGIN)
    assert_same_rows(
        forecast_medians(train_df, estimates.FORECAST_ORIGIN),
        result.drop("actual_median"),
    )


def test_nowcast_beats_provisional_counts_without_lookahead(spark, medium_dir, history):
    result = estimates.provisional_volume_nowcast(spark, medium_dir)
    expected_counts = connect_duckdb(medium_dir).sql(f"""
        SELECT last_day(contract_date) AS month_end, count(*) FILTER (year(published) <= 2019) AS n_known,
            count(*) AS n_final
        FROM ({PUBLISHED_SALES_SQL}) WHERE contract_date BETWEEN '2019-07-01' AND '2019-12-31' GROUP BY ALL
    """)
    assert_same_rows(result.drop("n_estimated"), expected_counts)
    pdf = result.toPandas()
    assert (
        abs(pdf.n_estimated - pdf.n_final).sum()
        <= 0.6 * (pdf.n_final - pdf.n_known).sum()
    )
    as_of_result = nowcast_volume(
        history.where("download_datetime < '2020'"), estimates.NOWCAST_DATE
    )
    assert_same_rows(as_of_result.drop("n_final"), result.drop("n_final"))


def test_nowcast_trains_on_months_of_any_age(spark):
    old = {
        "contract_date": [date(1995, 12, 5)] * 400,
        "download_datetime": ["19951210", "19960110"] * 200,
    }
    recent = {
        "contract_date": [date(2019, 12, 5)] * 10,
        "download_datetime": ["20191210"] * 10,
    }
    sales = make_sales_df(spark, **{name: old[name] + recent[name] for name in old})
    assert (
        nowcast_volume(sales, estimates.NOWCAST_DATE, months=1).first().n_estimated > 10
    )


def test_detects_injected_gifts_part_shares_and_mistyped_prices(history):
    with_factor = history.withColumn(
        "factor", expr("coalesce(get(array(0.0001, 0.25, 10), int(sale_id % 70)), 1)")
    )
    scores = score_non_market_sales(
        with_factor.withColumn("purchase_price", expr("purchase_price * factor"))
    )
    factors = with_factor.selectExpr("sale_id", "double(factor)")
    pdf = scores.join(factors, "sale_id").where("purchase_price > 0").toPandas()
    flag_rate = (pdf.non_market_score > 0.5).groupby(pdf.factor).mean()
    assert (
        flag_rate[0.0001] > 0.99
        and flag_rate[10] > 0.9
        and flag_rate[0.25] > 0.7
        and flag_rate[1] < 0.05
    )
    top_causes = pdf.groupby("factor").likely_cause.agg(lambda causes: causes.mode()[0])
    assert top_causes.to_dict() == {
        0.0001: "gift",
        0.25: "part_share",
        1: "market",
        10: "mistyped",
    }


def test_market_medians_exclude_non_market_sales_and_use_price_per_dwelling(spark):
    january = date(2020, 1, 31)
    february = date(2020, 2, 29)
    march = date(2020, 3, 31)
    scores = spark.createDataFrame(
        [
            (january, 1.0, 1, 0.9),
            (january, 400.0, 1, 0.1),
            (january, 1200.0, 2, 0.5),
            (march, None, 1, 1.0),
        ],
        "contract_date date, purchase_price double, n_dwellings bigint, non_market_score double",
    )
    expected = [
        (january, 3, 2, 400.0, 500.0),
        (february, 0, 0, None, None),
        (march, 1, 0, None, None),
    ]
    assert_same_rows(compute_market_only_medians(scores), expected)


# Maps each model query to the SQL for its expected row count and a predicate that every output row must satisfy.
MODEL_SANITY_CHECKS = {
    estimates.offer_price_model: (
        "count(DISTINCT feed_id) FROM weekly_feed",
        "predicted_price BETWEEN 1 AND 1e9",
    ),
    estimates.vacant_land_scores: (
        "count(*) FROM sale_history WHERE (primary_purpose IS NOT NULL AND year(contract_date) < 2020) IS NOT TRUE",
        "vacant_score BETWEEN 0 AND 1",
    ),
    estimates.non_market_sale_scores: (
        "count(*) FROM sale_history",
        "non_market_score BETWEEN 0 AND 1",
    ),
    estimates.locality_segments: (
        """count(locality) FROM (
            SELECT locality FROM sale_history WHERE purchase_price > 0 AND area > 0 GROUP BY 1 HAVING count(*) >= 5)""",
        "segment BETWEEN 0 AND 5",
    ),
    estimates.monthly_median_forecast: (
        f"12 * count(DISTINCT locality) FROM ({PRICED_SALES_SQL}) WHERE contract_date <= '2022-06-30'",
        "forecast_price BETWEEN 1 AND 1e9",
    ),
    estimates.provisional_volume_nowcast: ("6", "n_estimated BETWEEN n_known AND 1000"),
}


@parametrize_query_results(*MODEL_SANITY_CHECKS)
def test_model_output_has_expected_row_count_and_value_range(query, data_dir, result):
    row_count_sql, predicate = MODEL_SANITY_CHECKS[query]
    connection = connect_duckdb(data_dir)
    connection.register("found", result)
    assert connection.sql(f"SELECT {row_count_sql}").fetchall() == [(result.num_rows,)]
    assert not connection.sql(f"FROM found WHERE ({predicate}) IS NOT TRUE").fetchall()
