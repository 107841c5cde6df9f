"""Cluster localities into market segments by price, lot size and share of unit sales."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from deedflow.operators.prices import spread_of
from deedflow.scaling.quantiles import median, summarise
from deedflow.session import run_concurrently
from deedflow.sources.storage import checkpoint_dataframe

NUM_SEGMENTS = 6
MIN_SALES = 5

# k-means can converge to a poor local optimum, so keep the best of several initializations.
_NUM_INITIALIZATIONS = 4
_MAX_ITERATIONS = 50
_CONVERGENCE_TOLERANCE = 0.01

_FEATURE_EXPRESSIONS = {
    "_price": "ln(median_price)",
    "_area": "ln(median_area)",
    "_units": "unit_share",
}


def segment_localities(
    sales: DataFrame, num_segments: int = NUM_SEGMENTS, min_sales: int = MIN_SALES
) -> DataFrame:
    """Return the profile and ``segment`` of each locality with at least ``min_sales`` sales with a price and area."""
    profiles = summarise(
        sales.filter("locality IS NOT NULL AND purchase_price > 0 AND area > 0"),
        ["locality"],
        n_sales=count("*"),
        median_price=median("purchase_price"),
        median_area=median("area"),
        unit_share=count("unit_number") / count("*"),
    )
    profiles = profiles.filter(col("n_sales") >= min_sales).drop("n_sales")
    features = checkpoint_dataframe(
        profiles.withColumns(
            {name: F.expr(expr) for name, expr in _FEATURE_EXPRESSIONS.items()}
        ).sortWithinPartitions("locality")
    )
    [feature_stats] = features.agg(*map(spread_of, _FEATURE_EXPRESSIONS)).collect()
    if not any(stats.deviation for stats in feature_stats):
        return profiles.withColumn("segment", lit(0))

    standardized = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(_FEATURE_EXPRESSIONS, feature_stats)
    ]
    vectors = features.withColumn("features", array_to_vector(array(*standardized)))
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            maxIter=_MAX_ITERATIONS,
            tol=_CONVERGENCE_TOLERANCE,
            predictionCol="segment",
        )
        for seed in range(_NUM_INITIALIZATIONS)
    ]
    models = run_concurrently(
        sales.sparkSession,
        [partial(estimator.fit, vectors) for estimator in estimators],
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(vectors).select(*profiles.columns, "segment")
