"""Jobs that train a model, write its predictions and report evaluation metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from deedflow.models.fair_price import PriceModel, compute_prediction_errors
from deedflow.models.vacant_land import evaluate_auc, score_vacant_land
from deedflow.operators.cleaning import MIN_CONTRACT_DATE
from deedflow.operators.markets import filter_priced_sales
from deedflow.scaling.quantiles import median, compute_table_quantiles
from deedflow.session import run_concurrently
from deedflow.sources.storage import report_metrics, write_table


def price_new_sales(
    history: DataFrame, feed: DataFrame, output_dir: str, baseline_year: int
) -> DataFrame:
    """Train a model on ``history``, save and reload it, then predict a fair price for each feed row.

    Writes ``model``, ``prices`` and ``errors.json`` under ``output_dir``. ``errors.json`` compares the model's error
    with a baseline that always predicts the median price of ``baseline_year``.
    """
    spark = history.sparkSession
    baseline_sales = filter_priced_sales(history).filter(
        col("contract_year") == baseline_year
    )
    _, baseline = run_concurrently(
        spark,
        [
            lambda: PriceModel.fit(history).save(spark, f"{output_dir}/model"),
            lambda: compute_table_quantiles(
                baseline_sales, price=median("purchase_price")
            ),
        ],
    )
    # If the contract date is implausible, the release date is a better indicator of market conditions.
    is_plausible = col("contract_date").between(MIN_CONTRACT_DATE, col("release_date"))
    valuation_date = when(is_plausible, col("contract_date")).otherwise(
        col("release_date")
    )
    predictions = PriceModel.load(spark, f"{output_dir}/model").predict(
        feed, valuation_date, sale_id="feed_id"
    )
    deduplicated = predictions.select(
        "feed_id", "purchase_price", "predicted_price"
    ).distinct()
    prices = write_table(deduplicated, f"{output_dir}/prices")
    report_metrics(
        spark,
        f"{output_dir}/errors.json",
        compute_prediction_errors(prices, baseline["price"]).first().asDict(),
    )
    return prices


def find_vacant_land(
    sales: DataFrame, output_dir: str, train_before: date
) -> DataFrame:
    """Score the sales outside the training set with the vacant land classifier.

    Writes ``scores`` and ``quality.json`` under ``output_dir``. Metrics cover only scored sales that have a purpose.
    """
    scores = write_table(score_vacant_land(sales, train_before), f"{output_dir}/scores")
    report_metrics(
        sales.sparkSession, f"{output_dir}/quality.json", evaluate_auc(scores)
    )
    return scores
