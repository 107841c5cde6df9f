"""Test that Bloom filtering has no false negatives and keeps most non-matching rows out of the shuffle."""

import pytest
from pyspark.sql.functions import col, length, lit

from deedflow.llm.documents import build_doc_key, join_results
from deedflow.llm.sieve import split_by_bloom_filter, bloom_filter_join
from deedflow.llm.substring_dedup import remove_repeated_passages
from deedflow.settings import MAX_BROADCAST_BYTES
from deedflow.sources.storage import materialize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    reference_passage_dedup,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    column,
    fail_first_task_attempt,
    physical_plan,
    session_settings,
)

NUM_ROWS = 5_000


@pytest.fixture(autouse=True)
def room_for_a_filter_only(spark):
    with session_settings(
        spark,
        {MAX_BROADCAST_BYTES.key: 2_000, "spark.sql.autoBroadcastJoinThreshold": -1},
    ):
        yield


@pytest.fixture
def rows(spark):
    return spark.range(NUM_ROWS).selectExpr(
        "id AS number", "nullif(id, 0) AS key", "'mine' AS block", "'mine' AS words"
    )


def test_matching_keys_including_null_pass_with_few_false_positives(rows):
    candidates, rejected = (
        column(split_df, "number")
        for split_df in split_by_bloom_filter(
            rows, ["key"], rows.filter("number < 500").select("key")
        )
    )
    assert sorted(candidates + rejected) == list(range(NUM_ROWS))
    assert set(range(500)) <= set(candidates) and len(candidates) < 550


def test_empty_key_set_rejects_all_rows(rows):
    assert [
        split_df.count()
        for split_df in split_by_bloom_filter(
            rows, ["key"], rows.select("key").limit(0)
        )
    ] == [0, NUM_ROWS]


@pytest.mark.parametrize(("count", "key_type"), [(4_000, "bigint"), (100, "int")])
def test_all_rows_pass_on_too_many_keys_or_key_type_mismatch(
    spark, rows, count, key_type
):
    keys_df = spark.range(count).select(col("id").cast(key_type))
    assert [
        split_df.count() for split_df in split_by_bloom_filter(rows, ["key"], keys_df)
    ] == [NUM_ROWS, 0]


@pytest.mark.parametrize(
    "step", [1_000, 10, 1], ids=["broadcast", "sifted", "shuffled"]
)
def test_bloom_filter_join_matches_inner_join(spark, rows, step):
    lookup_df = spark.range(0, NUM_ROWS, step).selectExpr("id AS key", "-id AS value")
    joined_df = bloom_filter_join(rows, lookup_df, ["key"], spread_by=["number"])
    assert_same_rows(joined_df, rows.join(lookup_df, "key").select(*joined_df.columns))


def test_join_results_with_bloom_filter_handles_edge_cases_and_preserves_columns(spark):
    texts = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(generate_text(seed, 3) for seed in range(400))]
        ),
        *[(None, "ab")] * 2,
        (None, None),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("mine"))
    )
    even_length_df = (
        docs_df.filter("length(text) % 2 = 0")
        .select(*build_doc_key(), length("text").alias("size"))
        .distinct()
    )
    joined_df = join_results(
        docs_df,
        build_doc_key(),
        materialize(even_length_df, "even"),
        lambda result: {"size": result["size"]},
    )
    assert "LeftAnti" in physical_plan(joined_df)
    expected_sizes = [
        None if text is None or len(text) % 2 else len(text) for _, text in texts
    ]
    assert_same_rows(
        joined_df,
        [
            (*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES), size)
            for row, size in zip(texts, expected_sizes)
        ],
    )


def test_passage_dedup_with_bloom_filter_and_task_retries(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, 9)} {generate_text(f'shared {seed % 200}', 6)}"
            for seed in range(300)
        ),
    ]
    rows_by_id = collect_by_id(
        remove_repeated_passages(
            fail_first_task_attempt(make_documents_df(spark, texts)), 4
        )
    )
    assert {
        doc_id: split_words(row.text) for doc_id, row in rows_by_id.items()
    } == reference_passage_dedup(dict(enumerate(texts)), 4)
