"""Tests that the data mix meets its per-source targets and follows its weight schedules."""

import numpy as np
import pytest

from deedflow.llm.mixing import (
    mix_in_training_order,
    plan_mix,
    assign_schedules_round_robin,
)
from deedflow.llm.queries import curriculum_mix
from tests.llm.support import load_texts, split_words
from tests.support import assert_same_rows, physical_plan

SCHEMA = "doc_id bigint, text string, source string"


def make_schedules_df(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def reference_mix_targets(sizes, weights, budget):
    """Compute per-source targets by capping and redistributing the excess until no source exceeds its cap."""
    capped = {}
    while True:
        budget_per_weight = (budget - sum(capped.values())) / sum(
            weights[source] for source in sizes if source not in capped
        )
        over_cap = {
            source: 2 * size
            for source, size in sizes.items()
            if weights[source] * budget_per_weight > 2 * size
        }
        if over_cap.keys() <= capped.keys():
            return {
                source: capped.get(source, weights[source] * budget_per_weight)
                for source in sizes
            }
        capped |= over_cap


def test_query_meets_source_targets(spark, medium_dir):
    mix_df = curriculum_mix(spark, medium_dir)
    mix_pdf = mix_df.toPandas()
    texts = load_texts(spark, medium_dir)
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    sizes = mix_pdf.groupby("source")["size"].sum().to_dict()
    weights = {source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted(sizes))}
    targets = reference_mix_targets(sizes, weights, 1.5 * sum(sizes.values()))
    for source, source_pdf in mix_pdf.groupby("source"):
        assert set(source_pdf.source_size) == {
            sizes[source]
        } and source_pdf.target.to_numpy() == pytest.approx(targets[source])
        assert (
            abs(source_pdf.taken.sum() - targets[source])
            <= source_pdf["size"].max() / 2
        )
    assert (
        mix_pdf.taken <= 2 * mix_pdf["size"]
    ).all() and mix_pdf.first_position.dropna().is_monotonic_increasing
    assert "Python" not in physical_plan(mix_df)


def test_each_source_follows_its_cumulative_schedule_regardless_of_partitioning(
    spark, split_everything
):
    rows = [
        (doc_id, "w " * (1 + doc_id % 5), ("falls", "rises", "late")[doc_id % 3])
        for doc_id in range(900)
    ]
    schedules_df = make_schedules_df(
        spark, falls=[2.0, 0.0], rises=[0.0, 2.0], late=[0.0, 0.0, 4.0]
    )
    docs_df = spark.createDataFrame(rows, SCHEMA)
    mix_pdf = mix_in_training_order(docs_df, schedules_df).toPandas()
    assert mix_pdf.position.is_monotonic_increasing and set(mix_pdf.epoch) == {0, 1}
    cdf_by_source = {
        "falls": lambda t: 1 - (1 - t) ** 2,
        "rises": lambda t: t**2,
        "late": lambda t: (2 * t - 1) ** 2,
    }
    for source, source_pdf in mix_pdf.groupby("source"):
        sizes = source_pdf.text.str.len() / 2
        assert np.allclose(
            sizes.cumsum() - sizes / 2,
            1_350 * cdf_by_source[source](source_pdf.position),
        )
    assert mix_pdf.equals(
        mix_in_training_order(docs_df.repartition(5), schedules_df).toPandas()
    )


def test_null_source_sorts_last_and_duplicate_rows_are_counted(spark):
    rows = [
        (1, "a b", "é"),
        (2, "a b c d", "Z"),
        (3, "a", None),
        (3, "a", None),
        (None, None, "Z"),
        (4, "", "a"),
    ]
    docs_df = spark.createDataFrame(rows, SCHEMA)
    plan_df = plan_mix(
        docs_df, assign_schedules_round_robin(docs_df, [[1], [5], [2], [1]])
    )
    assert_same_rows(
        plan_df.selectExpr(
            "doc_id", "size", "source_size", "target", "size(positions)"
        ),
        [
            (1, 2, 2, 4.0, 2),
            (2, 4, 4, 4.0, 1),
            *[(3, 1, 2, 4.0, 2)] * 2,
            (None, 0, 4, 4.0, 0),
            (4, 0, 0, 0.0, 0),
        ],
    )


@pytest.mark.parametrize("weights", [[], [1.0, -1.0], [None]])
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        plan_mix(
            spark.createDataFrame([(1, "a", "web")], SCHEMA),
            make_schedules_df(spark, web=weights),
        )
