"""Filter sales by a single buyer's search and prepare the result for analysis."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum, auto
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from deedflow.schema import SALE_COLUMNS

# Default values that replace nulls in the analysis.
FILL_VALUES = {"zoning": "None", "area": 0.0, "purchase_price": 0.0}

CATEGORY_COLUMNS = ("zoning", "primary_purpose")


class Rule(Enum):
    """The comparison a setting applies to a column. A null sale value passes ``NONE_OF`` and fails the other rules."""

    ONE_OF = auto()
    NONE_OF = auto()
    AT_LEAST = auto()
    AT_MOST = auto()


class Criterion(NamedTuple):
    """A search setting, the sale column it filters, and the comparison rule."""

    setting: str
    column: str
    rule: Rule


CRITERIA = (
    Criterion("localities", "locality", Rule.ONE_OF),
    Criterion("street_names", "street_name", Rule.ONE_OF),
    Criterion("area_min", "area", Rule.AT_LEAST),
    Criterion("area_max", "area", Rule.AT_MOST),
    Criterion("post_code_min", "post_code", Rule.AT_LEAST),
    Criterion("post_code_max", "post_code", Rule.AT_MOST),
    Criterion("price_min", "purchase_price", Rule.AT_LEAST),
    Criterion("price_max", "purchase_price", Rule.AT_MOST),
    Criterion("exclude_zonings", "zoning", Rule.NONE_OF),
    Criterion("start_date", "contract_date", Rule.AT_LEAST),
    Criterion("end_date", "contract_date", Rule.AT_MOST),
    Criterion("exclude_purposes", "primary_purpose", Rule.NONE_OF),
    Criterion("include_purposes", "primary_purpose", Rule.ONE_OF),
)


@dataclass(frozen=True, kw_only=True)
class Search:
    """Filter settings for sales. Bounds are inclusive, strings match exactly, and None, () or 0 disables a setting."""

    localities: Sequence[str] | None = None
    street_names: Sequence[str] | None = None
    include_purposes: Sequence[str] | None = None
    exclude_zonings: Sequence[str] | None = None
    exclude_purposes: Sequence[str] | None = None
    post_code_min: int | None = None
    post_code_max: int | None = None
    price_min: float | None = None
    price_max: float | None = None
    area_min: float | None = None
    area_max: float | None = None
    start_date: date | None = None
    end_date: date | None = None

    def condition(self) -> Column:
        """Combine all active settings into one predicate on literals, which Spark can push down to the scan."""
        active_criteria = [
            (criterion, value)
            for criterion in CRITERIA
            if (value := getattr(self, criterion.setting))
        ]
        return reduce(
            and_,
            (
                _criterion_predicate(criterion, value)
                for criterion, value in active_criteria
            ),
            lit(True),
        )


def _criterion_predicate(
    criterion: Criterion, value: Sequence[str] | float | date
) -> Column:
    column = col(criterion.column)
    if criterion.rule is Rule.AT_LEAST:
        return column >= value
    if criterion.rule is Rule.AT_MOST:
        return column <= value
    if isinstance(value, str):
        raise TypeError(f"{criterion.setting} takes a list of values, not one string")
    is_in_list = column.isin([item for item in value if item is not None])
    return (
        is_in_list if criterion.rule is Rule.ONE_OF else column.isNull() | ~is_in_list
    )


def search_sales(sales: DataFrame, search: Search) -> DataFrame:
    """Return the sales that match ``search``."""
    return sales.filter(search.condition())


def fill_missing(sales: DataFrame) -> DataFrame:
    """Fill null zoning, area and price values. Apply after filtering, since a filled zero would pass upper bounds."""
    return sales.fillna(
        {name: value for name, value in FILL_VALUES.items() if name in sales.columns}
    )


def build_search_count_aggregates(
    search: Search, is_sale: Column | None = None
) -> list[Column]:
    """Build aggregate expressions that count a table's rows, its cells, and the rows that match ``search``.

    If ``is_sale`` is given, only rows that satisfy it are counted.
    """
    is_sale = lit(True) if is_sale is None else is_sale
    return [
        count_if(is_sale).alias("n_rows"),
        (count_if(is_sale) * len(SALE_COLUMNS)).alias("n_cells"),
        count_if(is_sale & search.condition()).alias("n_kept"),
    ]


def count_categories(sales: DataFrame) -> DataFrame:
    """Count the sales for each distinct zoning and purpose, including null."""
    unpivoted = sales.unpivot([], list(CATEGORY_COLUMNS), "field", "value")
    return unpivoted.groupBy("field", "value").agg(count("*").alias("n_sales"))
