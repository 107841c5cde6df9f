"""Find comparable sales: earlier sales in the same street, and the most similar sales in the same locality."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_size,
    collect_list,
    desc,
    expr,
    first,
    lag,
    sort_array,
)

from deedflow.operators.markets import filter_priced_sales
from deedflow.scaling.hot_keys import find_hot_keys
from deedflow.scaling.joins import salted_join
from deedflow.scaling.neighbours import find_nearest_neighbours
from deedflow.scaling.ordered import top_n_per_key
from deedflow.schema import STREET_KEY

NUM_COMPARABLES = 5

# Distance scaling: a difference of 0.2 in log area counts the same as one year between contract dates.
LOG_AREA_SCALE = 0.2
DAYS_SCALE = 365

_STREET_DAY_KEY = (*STREET_KEY, "contract_date")


def _with_earlier_sales(sales: DataFrame, num_comparables: int) -> DataFrame:
    """Add ``prices`` and ``latest_comparable_id`` from the street's last ``num_comparables`` sales on earlier days."""
    street_window = Window.partitionBy(*STREET_KEY).orderBy("contract_date", "sale_id")
    day_window = Window.partitionBy(*_STREET_DAY_KEY).orderBy("sale_id")
    lookback_cols = {
        "prices": sort_array(
            collect_list("purchase_price").over(
                street_window.rowsBetween(-num_comparables, -1)
            )
        ),
        "latest_comparable_id": lag("sale_id").over(street_window),
    }
    return sales.withColumns(lookback_cols).withColumns(
        {name: first(name).over(day_window) for name in lookback_cols}
    )


def compare_to_street_median(
    sales: DataFrame, num_comparables: int = NUM_COMPARABLES
) -> DataFrame:
    """Compare each priced sale to the median of the last ``num_comparables`` sales in its street on earlier days."""
    priced_sales = filter_priced_sales(sales, *STREET_KEY).select(
        "sale_id", *_STREET_DAY_KEY, "purchase_price"
    )
    hot_keys = find_hot_keys(priced_sales, STREET_KEY)
    if hot_keys:
        # Only the last sales of each day can be comparables, so limit the window for hot streets to those rows.
        hot_sales = priced_sales.filter(hot_keys.is_hot())
        last_sales_per_day = top_n_per_key(
            hot_sales, _STREET_DAY_KEY, [desc("sale_id")], num_comparables
        )
        one_row_per_day = _with_earlier_sales(
            last_sales_per_day, num_comparables
        ).filter("position = 1")
        daily_comparables = one_row_per_day.select(
            *_STREET_DAY_KEY, "prices", "latest_comparable_id"
        )
        with_comparables = _with_earlier_sales(
            priced_sales.filter(~hot_keys.is_hot()), num_comparables
        ).unionByName(
            salted_join(
                hot_sales,
                daily_comparables,
                _STREET_DAY_KEY,
                "inner",
                spread_by=["sale_id"],
            )
        )
    else:
        with_comparables = _with_earlier_sales(priced_sales, num_comparables)
    median_expr = "(get(prices, (n_comparables - 1) DIV 2) + get(prices, n_comparables DIV 2)) / 2"
    return (
        with_comparables.withColumn("n_comparables", array_size("prices"))
        .withColumn("comparable_median", expr(median_expr))
        .selectExpr(
            "sale_id",
            "n_comparables",
            "latest_comparable_id",
            "comparable_median",
            "purchase_price / comparable_median AS price_ratio",
        )
    )


def find_most_similar_sales(
    feed: DataFrame, history: DataFrame, num_comparables: int = NUM_COMPARABLES
) -> DataFrame:
    """Return each feed sale's exact ``num_comparables`` nearest historical sales in its locality, by area and date."""
    coordinate_exprs = [
        "locality",
        "unix_date(contract_date) AS x",
        f"ln(area) * {DAYS_SCALE / LOG_AREA_SCALE}D AS y",
    ]
    subjects = feed.filter(
        "locality IS NOT NULL AND contract_date IS NOT NULL AND area > 0"
    )
    candidates = filter_priced_sales(history, "locality").filter("area > 0")
    pairs = find_nearest_neighbours(
        subjects.selectExpr("feed_id", *coordinate_exprs).distinct(),
        candidates.selectExpr("sale_id", "purchase_price", *coordinate_exprs),
        ["locality"],
        subject_id="feed_id",
        candidate_id="sale_id",
        count=num_comparables,
    )
    return pairs.selectExpr(
        "feed_id",
        "sale_id",
        f"distance / {DAYS_SCALE} AS distance",
        "purchase_price AS comparable_price",
    )
