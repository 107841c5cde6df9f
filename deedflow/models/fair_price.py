"""Fair price model based on the market level at a given date, property location and property type.

Log price is modelled as the market level plus one premium per factor. Factors are fitted sequentially, each as the
mean residual of the previous ones, shrunk towards zero for groups with few sales. This takes one narrow
aggregation per factor, and the fitted model is a set of ordinary tables.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, log

from deedflow.functions.general import clamp
from deedflow.models.market_level import MarketLevel
from deedflow.operators.markets import filter_priced_sales
from deedflow.scaling.joins import lookup_join
from deedflow.scaling.quantiles import median, summarise
from deedflow.schema import STREET_KEY
from deedflow.session import run_concurrently
from deedflow.sources.storage import (
    checkpoint_dataframe,
    read_text_file,
    write_text_file,
    write_table,
)

# Grouping columns for each factor, ordered from coarsest to finest.
FACTORS = {
    "locality": ("locality",),
    "kind": ("primary_purpose", "is_unit", "is_numbered", "size_band"),
    "zoning": ("zoning",),
    "street": STREET_KEY,
}

# A group with this many sales has its premium shrunk by half.
_SHRINKAGE_PRIOR_SALES = 3
# Log residuals are clipped to this magnitude to limit the influence of gifts and data entry errors.
_MAX_RESIDUAL = 1.5
# Keeps a prediction finite and positive for a date that is centuries off.
_MAX_LOG_PRICE = 700.0


def with_property_features(sales: DataFrame) -> DataFrame:
    """Add the property features available in both record layouts: ``is_unit``, ``is_numbered`` and ``size_band``."""
    return sales.selectExpr(
        "*",
        "unit_number IS NOT NULL AS is_unit",
        "house_number IS NOT NULL AS is_numbered",
        "floor(2 * ln(area)) AS size_band",
    )


def _add_premium(
    sales: DataFrame, premiums: DataFrame, factor: str, sale_id: str
) -> DataFrame:
    join_keys = FACTORS[factor]
    joined = lookup_join(
        sales,
        premiums.select(*join_keys, "premium"),
        join_keys,
        "left",
        spread_by=[sale_id],
        match_nulls=True,
    )
    return joined.withColumn("_level", expr("_level + coalesce(premium, 0)")).drop(
        "premium"
    )


@dataclass(frozen=True)
class PriceModel:
    """The market level and, for each factor, a lookup table of log price premiums by factor value."""

    market: MarketLevel
    premiums: Mapping[str, DataFrame]

    @classmethod
    def fit(
        cls, sales: DataFrame, factors: Sequence[str] = tuple(FACTORS)
    ) -> "PriceModel":
        """Fit the model to all sales that have a date and a positive price."""
        market = MarketLevel.fit(sales)
        with_level = with_property_features(filter_priced_sales(sales)).withColumn(
            "_level", market.on("contract_date")
        )
        residual = clamp(
            expr("ln(purchase_price) - _level"), -_MAX_RESIDUAL, _MAX_RESIDUAL
        )
        agg_exprs = count("*").alias("n_sales"), (
            F.sum(residual) / (count("*") + _SHRINKAGE_PRIOR_SALES)
        ).alias("premium")
        premiums = {}
        for previous, factor in zip([None, *factors], factors):
            if previous:
                with_level = _add_premium(
                    with_level, premiums[previous], previous, "sale_id"
                )
            premiums[factor] = checkpoint_dataframe(
                with_level.groupBy(*FACTORS[factor]).agg(*agg_exprs)
            )
        return cls(market, premiums)

    def predict(
        self,
        sales: DataFrame,
        date_col: Column | str = "contract_date",
        sale_id: str = "sale_id",
    ) -> DataFrame:
        """Add ``predicted_price`` as of ``date_col``. It is never null and does not depend on the sale's own price."""
        with_level = with_property_features(sales).withColumn(
            "_level", self.market.on(date_col)
        )
        for factor, premiums in self.premiums.items():
            with_level = _add_premium(with_level, premiums, factor, sale_id)
        price_sql = (
            f"exp(greatest(least(_level, {_MAX_LOG_PRICE}D), -{_MAX_LOG_PRICE}D))"
        )
        return with_level.selectExpr(*sales.columns, f"{price_sql} AS predicted_price")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory, overwriting any existing model."""
        run_concurrently(
            spark,
            [
                partial(write_table, table, f"{path}/{name}")
                for name, table in self.premiums.items()
            ],
        )
        write_text_file(spark, f"{path}/market.json", self.market.to_json())
        write_text_file(spark, f"{path}/factors.txt", "\n".join(self.premiums))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PriceModel":
        """Load a saved model."""
        factors = read_text_file(spark, f"{path}/factors.txt").split()
        if not factors:
            raise FileNotFoundError(f"No price model is stored in {path}")
        tables = run_concurrently(
            spark,
            [partial(spark.read.parquet, f"{path}/{factor}") for factor in factors],
        )
        return cls(
            MarketLevel.from_json(read_text_file(spark, f"{path}/market.json")),
            dict(zip(factors, tables)),
        )


def compute_prediction_errors(
    predictions: DataFrame, baseline_price: float | None
) -> DataFrame:
    """Return one row with the median absolute log error of ``predicted_price`` and of a constant ``baseline_price``."""
    errors = predictions.filter("purchase_price > 0").select(
        expr("abs(ln(predicted_price / purchase_price)) AS model"),
        F.abs(log(lit(baseline_price).cast("double") / col("purchase_price"))).alias(
            "baseline"
        ),
    )
    return summarise(
        errors,
        [],
        n_scored=count("*"),
        model_error=median("model"),
        baseline_error=median("baseline"),
    )
