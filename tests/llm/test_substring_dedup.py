"""Test passage deduplication against a brute-force scan over all word windows."""

from hashlib import sha256

import pyarrow as pa
import pytest

from deedflow.llm.queries import repeated_passages
from deedflow.llm.routing import ButterflyRouter
from deedflow.llm.substring_dedup import (
    FAN_OUT,
    hashed_windows,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    reference_passage_dedup,
    generate_text,
    load_texts,
    split_words,
)
from tests.support import assert_same_rows, fail_first_task_attempt


def test_query_matches_brute_force(spark, medium_dir):
    texts = load_texts(spark, medium_dir)
    word_counts = {doc_id: len(split_words(text)) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            word_counts[doc_id],
            word_counts[doc_id] - len(kept_words),
            sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, kept_words in reference_passage_dedup(texts, 20).items()
    ]
    assert_same_rows(repeated_passages(spark, medium_dir), expected)


@pytest.mark.parametrize("fan_out", [5, FAN_OUT])
def test_dense_duplicates_across_many_buckets_with_task_retries(
    spark, split_everything, fan_out
):
    dense_texts = [generate_text(seed, 40, vocabulary=7) for seed in range(60)]
    texts = [
        *EDGE_CASE_TEXTS,
        *dense_texts,
        *[generate_text("hot", 30)] * 40,
        generate_text("long", 400_000, vocabulary=30),
        "ha " * 50,
    ]
    rows_by_id = collect_by_id(
        remove_repeated_passages(
            fail_first_task_attempt(make_documents_df(spark, texts)), 4, 20_000, fan_out
        )
    )
    assert {
        doc_id: split_words(row.text) for doc_id, row in rows_by_id.items()
    } == reference_passage_dedup(dict(enumerate(texts)), 4)
    assert [rows_by_id[doc_id].text for doc_id in range(len(EDGE_CASE_TEXTS))] == list(
        EDGE_CASE_TEXTS
    )
    for row in rows_by_id.values():
        endpoints = [endpoint for interval in row.removed for endpoint in interval]
        assert endpoints == sorted(set(endpoints)) and row.n_removed == sum(
            endpoints[1::2]
        ) - sum(endpoints[::2])


def test_packets_per_block_are_bounded_by_fan_out():
    block = pa.record_batch(
        {"id": [1], "version": [0], "text": [generate_text("block", 300_000)]}
    )
    [packets] = hashed_windows(20, ButterflyRouter(16_000_000, FAN_OUT), block)
    assert 100 < len(packets) <= FAN_OUT


def test_preserves_whitespace_and_keeps_first_occurrence_by_doc_id(spark):
    rows = [
        (None, "a b c"),
        (-5, "a b c"),
        (-5, "a b c"),
        (7, "x\ny  a b\tc z\n"),
        (7, "p q r s"),
    ]
    deduped_df = remove_repeated_passages(make_documents_df(spark, rows), 3).select(
        "doc_id", "text", "n_removed"
    )
    assert_same_rows(
        deduped_df,
        [
            (None, "", 3),
            (-5, "a b c", 0),
            (-5, "a b c", 0),
            (7, "x\ny  z\n", 3),
            (7, "p q r s", 0),
        ],
    )
