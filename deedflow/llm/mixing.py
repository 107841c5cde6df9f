"""Mix data sources according to weights that vary during training, using only DataFrame functions.

Training runs from position 0 to position 1. Each source has a piecewise linear schedule, defined by weights at evenly
spaced knots. The integral of the schedule determines the source's share of the token budget, and its CDF gives the
fraction of that share consumed by each position. A source's documents are concatenated in a seeded order that repeats
every epoch, and each document is positioned by evaluating the inverse CDF at its midpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    desc,
    element_at,
    explode,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from deedflow.llm.documents import (
    DOC_KEY,
    build_doc_key,
    get_unused_column_name,
    join_results,
)
from deedflow.scaling.joins import fits_broadcast, lookup_join
from deedflow.scaling.totals import running_totals
from deedflow.sources.storage import materialize_with_cleanup, materialize

BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def assign_schedules_round_robin(
    docs: DataFrame, weight_curves: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``weight_curves`` round-robin to the sources in ``docs``, ordered by code point with nulls last."""
    sources = docs.select("source").distinct()
    ranked = running_totals(sources, [], [asc_nulls_last("source")], {"rank": lit(1)})
    curves_array = lit([[float(weight) for weight in curve] for curve in weight_curves])
    return ranked.select(
        "source",
        get(curves_array, ((col("rank") - 1) % len(weight_curves)).cast("int")).alias(
            "weights"
        ),
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget_ratio: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times, and at which training positions, each document is sampled.

    ``schedules`` has one row per ``source``, with a list of non-negative ``weights``. The budget is ``budget_ratio``
    times the total word count. Each source is capped at ``max_epochs`` times its own word count, and any shortfall is
    redistributed to the other sources by weight. Documents are never split, so a source deviates from its target by at
    most half of its longest document.

    Adds ``size`` (the word count, split on ASCII whitespace), the source's ``source_size`` and ``target``, and
    ``positions``, which has one entry per epoch that includes the document. The plan is deterministic for the same
    rows and ``seed``.

    A null source is treated as a regular source. Sources with no schedule or all-zero weights are not sampled. A null
    or empty text has size 0 and no positions. Identical rows are all counted and get the same positions. Ids, other
    columns and empty tables follow the package conventions.
    """
    plan = _materialize_plan(docs, schedules, budget_ratio, max_epochs, seed)
    output_cols = ("size", "source_size", "target", "positions")
    return join_results(
        docs,
        _build_row_key(),
        plan,
        lambda result: {name: result[name] for name in output_cols},
        sparse=False,
    )


def mix_in_training_order(
    docs: DataFrame,
    schedules: DataFrame,
    budget_ratio: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return the mix described by :func:`plan_mix`, with one row per document and ``epoch``, sorted by ``position``.

    The output is range partitioned, so the written files can be read sequentially. Ties are broken by ascending id.
    Input columns named ``epoch`` or ``position`` are overwritten.
    """
    plan = _materialize_plan(docs, schedules, budget_ratio, max_epochs, seed).select(
        *DOC_KEY, "source", "positions"
    )
    temp_col = get_unused_column_name(docs, "_turn")

    def to_epoch_struct(position: Column, epoch: Column) -> Column:
        return struct(epoch.alias("epoch"), position.alias("position"))

    def explode_positions(result: Column) -> dict[str, Column]:
        return {temp_col: explode(transform(result["positions"], to_epoch_struct))}

    exploded = join_results(
        docs,
        _build_row_key(),
        broadcast(plan) if fits_broadcast(plan) else plan,
        explode_positions,
        sparse=False,
    )
    flattened = exploded.withColumns(
        {name: col(temp_col)[name] for name in ("epoch", "position")}
    ).drop(temp_col)
    return flattened.orderBy(
        "position", asc_nulls_last("doc_id"), asc_nulls_last("source")
    )


def _build_row_key() -> list[Column]:
    return [*build_doc_key(), col("source")]


def _materialize_plan(
    docs: DataFrame,
    schedules: DataFrame,
    budget_ratio: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    def build_plan() -> DataFrame:
        word_count = zeroifnull(regexp_count("text", lit(_WORD_PATTERN))).cast("bigint")
        doc_sizes = docs.select(*_build_row_key(), word_count.alias("size"))
        unique_docs = doc_sizes.groupBy(*doc_sizes.columns).agg(
            F.sum("size").alias("words")
        )
        unique_docs = materialize(
            unique_docs.withColumn("draw", xxhash64(lit(seed), *DOC_KEY)), "sizes"
        )
        targets = materialize(
            _compute_source_targets(unique_docs, schedules, budget_ratio, max_epochs),
            "targets",
        )
        with_offsets = running_totals(
            unique_docs,
            ["source"],
            ["draw", *DOC_KEY, "size"],
            {"through": col("words")},
        )
        with_targets = lookup_join(
            with_offsets,
            targets,
            ["source"],
            "inner",
            spread_by=DOC_KEY,
            match_nulls=True,
        )
        return with_targets.select(
            *DOC_KEY,
            "source",
            "size",
            "source_size",
            "target",
            _compute_epoch_positions().alias("positions"),
        )

    return materialize_with_cleanup(docs.sparkSession, "mix", build_plan)


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate the schedules and add the mean ``weight`` and cumulative ``areas`` per knot, using unit-width segments."""
    if not schedules.groupBy("source").count().filter("count > 1").isEmpty():
        raise ValueError("A source has more than one schedule.")
    is_valid_expr = "size(weights) > 0 AND forall(weights, weight -> weight >= 0 AND weight < double('inf'))"
    if not schedules.filter(f"({is_valid_expr}) IS NOT TRUE").isEmpty():
        raise ValueError(
            "A schedule needs at least one weight, and its weights must be finite and not negative."
        )
    knots_expr = "CAST(IF(size(weights) = 1, concat(weights, weights), weights) AS array<double>) AS weights"
    areas_expr = """aggregate(
        sequence(1, size(weights) - 1), array(0D),
        (sums, knot) -> array_append(sums, sums[knot - 1] + (weights[knot - 1] + weights[knot]) / 2)
    ) AS areas"""
    mean_expr = "element_at(areas, -1) / (size(areas) - 1) AS weight"
    return (
        schedules.selectExpr("source", knots_expr)
        .selectExpr("*", areas_expr)
        .selectExpr("*", mean_expr)
    )


def _compute_source_targets(
    unique_docs: DataFrame, schedules: DataFrame, budget_ratio: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: the smaller of its cap and its weight times a common scale.

    Sources reach their caps in ascending order of cap / weight. Assuming that all sources before a given one are capped
    yields a lower bound on the scale, which is exact for one of them. The scale is therefore the maximum of these bounds.
    """
    source_sizes = unique_docs.groupBy("source").agg(
        F.sum("words").alias("source_size")
    )
    weights = _integrate_schedules(
        materialize(schedules.select("source", "weights"), "schedules")
    )
    sources = lookup_join(
        source_sizes,
        weights,
        ["source"],
        "left",
        spread_by=["source_size"],
        match_nulls=True,
    )
    sources = materialize(
        sources.withColumn("cap", col("source_size") * float(max_epochs)), "sources"
    )
    total_words, total_cap = sources.selectExpr(
        "zeroifnull(sum(source_size))", "zeroifnull(sum(IF(weight > 0, cap, 0)))"
    ).first()
    uncapped_totals = running_totals(
        sources.filter("weight > 0").selectExpr(
            "source", "cap", "weight", "cap / weight AS full_at"
        ),
        [],
        [desc("full_at"), "source"],
        {"open_weight": col("weight"), "open_caps": col("cap")},
    )
    candidate_scale = (
        budget_ratio * total_words - (total_cap - col("open_caps"))
    ) / col("open_weight")
    [(scale,)] = uncapped_totals.select(zeroifnull(F.max(candidate_scale))).collect()
    return sources.withColumn(
        "target", least("cap", zeroifnull("weight") * scale)
    ).drop("cap", "weight")


def _compute_epoch_positions() -> Column:
    """Return a document's position for each epoch in which its midpoint falls within the source's target."""
    midpoint = col("through") - col("words") / 2
    num_epochs = ceil(try_divide(col("target") - midpoint, "source_size"))
    positions = transform(
        sequence(lit(0), num_epochs - 1),
        lambda epoch: _invert_schedule_cdf(
            (epoch * col("source_size") + midpoint) / col("target")
        ),
    )
    return when((col("size") > 0) & (num_epochs > 0), positions).otherwise(array())


def _invert_schedule_cdf(fraction: Column) -> Column:
    """Return the position at which the schedule's CDF reaches ``fraction``. The CDF is quadratic within each segment."""
    areas, weights = col("areas"), col("weights")
    num_segments = size(areas) - 1
    target_area = fraction * element_at(areas, -1)
    segment = (
        least(size(F.filter(areas, lambda area: area < target_area)), num_segments) - 1
    )
    remaining_area = target_area - get(areas, segment)
    start_weight = get(weights, segment)
    slope = get(weights, segment + 1) - start_weight
    # This form of the quadratic formula is numerically stable when the slope is close to 0.
    offset = (
        2
        * remaining_area
        / (
            start_weight
            + sqrt(
                greatest(
                    start_weight * start_weight + 2 * slope * remaining_area, lit(0.0)
                )
            )
        )
    )
    return (segment + offset) / num_segments
