"""Batch evaluation of saved searches, given a table with a ``search_id`` and one column per search setting.

Searches are indexed by a location join key: their localities, or else their post codes. Each sale is compared only with
the searches for its location and the few wildcard searches, so cost scales with the matches rather than a cross join.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    lit,
    posexplode,
    sqrt,
    when,
)

from deedflow.operators.prices import NUM_TOP_SALES
from deedflow.operators.search import CRITERIA, Criterion, Rule, fill_missing
from deedflow.operators.series import monthly_trend
from deedflow.scaling.joins import lookup_join
from deedflow.scaling.ordered import top_n_per_key
from deedflow.scaling.quantiles import FrequencyTable, median
from deedflow.schema import SALE_COLUMNS
from deedflow.sources.storage import checkpoint_dataframe

# Skip the first criterion (locality), which the candidate join already enforces.
_CRITERIA_AFTER_LOCALITY = CRITERIA[1:]

# Wider post code ranges are indexed under the wildcard key instead of being exploded into one key per code.
_MAX_INDEXED_POST_CODES = 200

# Bucket width on the square root of the price. Buckets are about 50,000 wide at a price of one million.
_SQRT_PRICE_BUCKET_WIDTH = 25

# Join key format: '=' prefixes a locality, '#' prefixes a post code, and '*' is the wildcard.
_SALE_JOIN_KEYS_SQL = "array(concat('=', locality), concat('#', post_code), '*')"
_LOCALITY_KEYS_SQL = """
    WHEN array_size(localities) > 0 THEN transform(array_distinct(array_compact(localities)), name -> concat('=', name))
"""
_POST_CODE_KEYS_SQL = f"""
    WHEN bigint(post_code_max) - post_code_min BETWEEN 0 AND {_MAX_INDEXED_POST_CODES}
    THEN transform(sequence(post_code_min, post_code_max), code -> concat('#', code))
"""

_RULE_SQL_TEMPLATES = {
    Rule.ONE_OF: "coalesce(array_size({setting}), 0) = 0 OR array_contains({setting}, {column}) IS TRUE",
    Rule.NONE_OF: "array_contains({setting}, {column}) IS NOT TRUE",
    Rule.AT_LEAST: "{setting} IS NULL OR ({column} >= {setting}) IS TRUE",
    Rule.AT_MOST: "{setting} IS NULL OR ({column} <= {setting}) IS TRUE",
}


def _criterion_predicate(criterion: Criterion) -> Column:
    return expr(
        _RULE_SQL_TEMPLATES[criterion.rule].format(
            setting=criterion.setting, column=criterion.column
        )
    )


def _is_range_criterion(criterion: Criterion) -> bool:
    return criterion.rule in (Rule.AT_LEAST, Rule.AT_MOST)


def _join_candidates(
    sales: DataFrame, searches: DataFrame, sale_id: str, *key_clauses: str
) -> DataFrame:
    """Join sales to searches by location. Search keys come from the first matching WHEN clause in ``key_clauses``."""
    numeric_settings = [
        criterion.setting
        for criterion in filter(_is_range_criterion, CRITERIA)
        if criterion.column != "contract_date"
    ]
    search_index = (
        searches.withColumns(
            {setting: expr(f"nullif({setting}, 0)") for setting in numeric_settings}
        )
        .withColumn(
            "place", expr(f"explode(CASE {' '.join(key_clauses)} ELSE array('*') END)")
        )
        .drop("localities")
    )
    keyed_sales = sales.withColumn("place", explode(expr(_SALE_JOIN_KEYS_SQL)))
    return lookup_join(
        keyed_sales, search_index, ["place"], "inner", spread_by=[sale_id]
    )


def match_searches(
    sales: DataFrame, searches: DataFrame, sale_id: str = "sale_id"
) -> DataFrame:
    """Return one row per search and matching sale, with ``search_id`` and the columns of ``sales``."""
    criteria_by_cost = sorted(
        _CRITERIA_AFTER_LOCALITY, key=_is_range_criterion, reverse=True
    )
    predicate = reduce(and_, map(_criterion_predicate, criteria_by_cost))
    candidates = _join_candidates(
        sales, searches, sale_id, _LOCALITY_KEYS_SQL, _POST_CODE_KEYS_SQL
    )
    return candidates.filter(predicate).selectExpr("search_id", *sales.columns)


def summarise_searches(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Return counts, median price and area, mean price and latest contract date per search, even if it has no matches.

    A sale can match many searches, so the matches are scanned only once, to build price and area frequency counts.
    """
    unpivoted = fill_missing(match_searches(sales, searches)).selectExpr(
        "search_id",
        "contract_date",
        "stack(2, true, purchase_price, false, area) AS (is_price, value)",
    )
    frequencies = unpivoted.groupBy("search_id", "is_price", "value").agg(
        F.count("*").alias("repeats"), F.max("contract_date").alias("last_contract")
    )
    stats = FrequencyTable(frequencies, ["search_id", "is_price"]).summarise(
        ["search_id", "is_price"],
        n_sales=F.sum("repeats"),
        n_zero=expr("sum(IF(value = 0, repeats, 0))"),
        middle=median("value"),
        total=expr("sum(value * repeats)"),
        last_contract=F.max("last_contract"),
    )
    all_search_stats = stats.unionByName(
        searches.select("search_id"), allowMissingColumns=True
    )
    return all_search_stats.groupBy("search_id").agg(
        expr("coalesce(max(n_sales), 0) AS n_sales"),
        expr("max(IF(is_price, n_zero, 0)) AS n_zero_price"),
        expr("max(middle) FILTER (WHERE is_price) AS median_price"),
        expr("max(middle) FILTER (WHERE NOT is_price) AS median_area"),
        expr("max(total / n_sales) FILTER (WHERE is_price) AS mean_price"),
        expr("max(last_contract) AS last_contract"),
    )


def compute_trend_per_search(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the monthly price and volume series for each search that has dated matches."""
    return monthly_trend(fill_missing(match_searches(sales, searches)), ["search_id"])


def get_most_expensive_per_search(
    sales: DataFrame, searches: DataFrame, count: int = NUM_TOP_SALES
) -> DataFrame:
    """Return the top ``count`` matches by price per search, ranked in ``position``. The lower ``sale_id`` wins ties.

    Sorting all matches would dominate the cost. The first pass therefore builds a price histogram per search to find
    a threshold that at least ``count`` matches reach, and the second pass sorts only the matches at or above it.
    """
    histogram = (
        match_searches(sales.filter("purchase_price > 0"), searches)
        .groupBy(
            "search_id",
            floor(sqrt("purchase_price") / _SQRT_PRICE_BUCKET_WIDTH).alias("band"),
        )
        .agg(F.count("*").alias("n_sales"), F.min("purchase_price").alias("least"))
    )
    thresholds = (
        histogram.withColumn(
            "reached",
            F.sum("n_sales").over(
                Window.partitionBy("search_id").orderBy(desc("band"))
            ),
        )
        .filter(col("reached") >= count)
        .groupBy("search_id")
        .agg(F.max("least").alias("floor"))
    )
    narrowed_searches = searches.join(thresholds, "search_id", "left").withColumn(
        "price_min", coalesce("floor", "price_min")
    )
    matches = fill_missing(
        match_searches(sales, checkpoint_dataframe(narrowed_searches.drop("floor")))
    )
    return top_n_per_key(
        matches, ["search_id"], [desc("purchase_price"), "sale_id"], count
    )


def compute_filter_funnel(sales: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the sales removed and remaining at each filter step of each search. Step 0 is the unfiltered table."""
    failures = (
        when(~_criterion_predicate(criterion), step)
        for step, criterion in enumerate(_CRITERIA_AFTER_LOCALITY, start=2)
    )
    first_failed_step = coalesce(*failures, lit(0))
    # Post code cannot be a join key here: earlier steps must still see the sales that the post code filter removes.
    candidates = _join_candidates(sales, searches, "sale_id", _LOCALITY_KEYS_SQL)
    step_counts = candidates.groupBy(
        "search_id", first_failed_step.alias("step_no")
    ).count()

    step_names = lit(["all", *(criterion.setting for criterion in CRITERIA)])
    steps = searches.select(
        "search_id", posexplode(step_names).alias("step_no", "setting")
    )
    search_window = Window.partitionBy("search_id")
    step = col("step_no")
    n_rows = sales.count()
    n_removed = (
        when(step == 0, 0)
        .when(step == 1, n_rows - F.sum("count").over(search_window))
        .otherwise(col("count"))
    )
    return (
        steps.join(step_counts, ["search_id", "step_no"], "left")
        .fillna(0, ["count"])
        .withColumn("n_removed", n_removed)
        .withColumn(
            "n_kept", n_rows - F.sum("n_removed").over(search_window.orderBy("step_no"))
        )
        .withColumn("n_cells", col("n_kept") * len(SALE_COLUMNS))
        .select("search_id", "step_no", "setting", "n_kept", "n_removed", "n_cells")
    )
