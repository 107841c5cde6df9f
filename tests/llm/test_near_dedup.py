"""Tests that MinHash finds the same near-duplicate clusters as an all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from deedflow.llm.minhash import MinHash
from deedflow.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from deedflow.llm.queries import near_duplicates
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_near_duplicate_clusters,
    generate_text,
    load_texts,
)
from tests.support import assert_same_rows, fail_first_task_attempt


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(("this", "that"))
    return " ".join(words)


def test_query_matches_brute_force(spark, medium_dir):
    expected = [
        (doc_id, *cluster)
        for doc_id, cluster in reference_near_duplicate_clusters(
            load_texts(spark, medium_dir), 4
        ).items()
    ]
    assert_same_rows(near_duplicates(spark, medium_dir), expected)


def test_clusters_near_threshold_in_small_tiles_with_task_retries(
    spark, split_everything
):
    words = generate_text("chain", 400).split()
    long_text = generate_text("long", 200_000)
    chain = [" ".join(words[start : start + 94]) for start in (0, 10, 20, 30, 41, 51)]
    borderline = [
        apply_random_edits(generate_text("hot", 110), 1 + seed % 3, seed)
        for seed in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "",
        *chain,
        *borderline,
        *[generate_text("copy", 50)] * 30,
        long_text,
        apply_random_edits(long_text, 500, 0),
    ]
    Random(0).shuffle(texts)
    expected = reference_near_duplicate_clusters(dict(enumerate(texts)), 5)
    assert [
        expected[texts.index(text)][1] == expected[texts.index(chain[0])][1]
        for text in chain[3:5]
    ] == [True, False]
    result_df = find_near_duplicates(
        fail_first_task_attempt(make_documents_df(spark, texts)), tile_shingles=8_000
    )
    assert_same_rows(
        result_df.drop("text"),
        [(doc_id, *cluster) for doc_id, cluster in expected.items()],
    )


def test_finds_near_duplicates_among_many_texts_sharing_a_passage(spark):
    texts = [
        f"{generate_text('passage', 100)} {generate_text(seed, 10 + seed % 40)}"
        for seed in range(300)
    ]
    texts += [f"{text} again" for text in texts[::7]]
    result_df = find_near_duplicates(
        make_documents_df(spark, texts), tile_shingles=10_000
    ).drop("text")
    assert_same_rows(
        result_df,
        [
            (doc_id, *cluster)
            for doc_id, cluster in reference_near_duplicate_clusters(
                dict(enumerate(texts)), 5
            ).items()
        ],
    )


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a, text_b, text_c = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (None, text_a),
        (5, text_a),
        (5, text_a),
        (6, f"{text_a} more"),
        (6, text_b),
        (None, text_c),
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        deduplicated_df, [(5, text_a), (6, text_b), (None, text_c), (8, None), (9, "")]
    )


def test_half_key_collision_rate_matches_predicted_miss_probability():
    minhash, n_pairs = MinHash(shingle_words=1), 2_000
    texts = [
        " ".join(f"{pair}-{word + shift}" for word in range(30))
        for pair in range(n_pairs)
        for shift in (0, 10)
    ]
    half_keys = np.array(minhash.sketches(pa.array(texts))[1]["halves"].to_pylist())
    missed = (half_keys[0::2] == half_keys[1::2]).sum(axis=1) < 2
    assert missed.mean() == pytest.approx(minhash.miss_chance(0.5), abs=0.03)
    assert minhash.miss_chance(0.8) < 1 / 75_000
