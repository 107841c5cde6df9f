"""The market-wide price level over time, which the other models use to detrend prices before comparing sales."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, dayofyear, lit

from deedflow.functions.calendar import DAYS_PER_YEAR
from deedflow.functions.general import lookup_number
from deedflow.operators.markets import filter_priced_sales
from deedflow.scaling.quantiles import median, summarise

# A year with this many sales has its level shrunk halfway towards the long-run trend.
_SHRINKAGE_PRIOR_SALES = 30


@dataclass(frozen=True)
class MarketLevel:
    """The log median price, modelled as a linear trend plus a residual for each year (``departures``)."""

    mean_year: float
    mean_level: float
    growth: float
    departures: Mapping[int, float]

    @classmethod
    def fit(cls, sales: DataFrame) -> "MarketLevel":
        """Fit to the yearly medians of the sales that have a date and a positive price."""
        yearly_stats = summarise(
            filter_priced_sales(sales),
            ["contract_year"],
            n_sales=count("*"),
            mean_day=avg(dayofyear("contract_date")),
            price=median("purchase_price"),
        ).collect()
        if not yearly_stats:
            return cls(0.0, 0.0, 0.0, {})
        year, n_sales, mean_day, price = np.array(sorted(yearly_stats), dtype=float).T
        time = year + mean_day / DAYS_PER_YEAR
        level = np.log(price)
        mean_year = np.average(time, weights=n_sales)
        mean_level = np.average(level, weights=n_sales)
        weighted_time = n_sales * (time - mean_year)
        growth = (
            weighted_time
            @ (level - mean_level)
            / (weighted_time @ (time - mean_year) + _SHRINKAGE_PRIOR_SALES)
        )
        residuals = (
            (level - mean_level - growth * (time - mean_year))
            * n_sales
            / (n_sales + _SHRINKAGE_PRIOR_SALES)
        )
        return cls(
            float(mean_year),
            float(mean_level),
            float(growth),
            dict(zip(map(int, year), residuals.tolist())),
        )

    def on(self, date_col: Column | str) -> Column:
        """Return the level on a date, using the trend for years without sales and the mean level for null dates."""
        centred_time = coalesce(
            F.year(date_col) + dayofyear(date_col) / DAYS_PER_YEAR - self.mean_year,
            lit(0.0),
        )
        residual = coalesce(lookup_number(F.year(date_col), self.departures), lit(0.0))
        return self.mean_level + self.growth * centred_time + residual

    def to_json(self) -> str:
        """Serialize the model to JSON."""
        return json.dumps(asdict(self))

    @classmethod
    def from_json(cls, json_str: str) -> "MarketLevel":
        """Deserialize a model from the output of :meth:`to_json`."""
        params = json.loads(json_str)
        return cls(
            **params
            | {
                "departures": {
                    int(year): value for year, value in params["departures"].items()
                }
            }
        )
