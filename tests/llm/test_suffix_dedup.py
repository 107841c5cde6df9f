"""Test suffix-sort deduplication against a brute-force scan over all byte windows."""

import random
import re
from hashlib import sha256
from itertools import compress
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm.queries import repeated_bytes
from deedflow.llm.routing import ButterflyRouter
from deedflow.llm.string_merge import merge_runs, compute_lcp_array
from deedflow.llm.suffix_dedup import (
    DistributedMergeSort,
    find_skewed_anchors,
    remove_repeated_bytes,
)
from deedflow.llm.suffix_runs import DocumentChunk, SuffixFormat
from deedflow.llm.words import counts_to_offsets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    reference_duplicate_byte_masks,
    load_texts,
)
from tests.support import assert_same_rows, fail_first_task_attempt

SUFFIX_FORMAT = SuffixFormat(50, 16)


def extract_spans_and_remainder(text, mask):
    """Return the byte spans flagged in ``mask`` and the remaining bytes of the text."""
    kept_bytes = bytes(compress((text or "").encode(), (not flag for flag in mask)))
    return [match.span() for match in re.finditer(rb"\x01+", mask)], kept_bytes


def make_record_batch(texts):
    return pa.record_batch(
        {
            "id": range(len(texts)),
            "version": [0] * len(texts),
            "text": map(str.encode, texts),
        }
    )


@pytest.mark.parametrize("stretch", [1, 3, 5])
@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.lists(st.sampled_from([0, 1, 255]), min_size=4, max_size=4), max_size=9
        ),
        min_size=1,
    )
)
def test_loser_tree_merge_returns_sort_order_and_lcp_array(stretch, runs):
    runs = [
        np.array(sorted(run), np.uint8).reshape(-1, 4).repeat(stretch, axis=1)
        for run in runs
    ]
    strings = np.concatenate(runs)
    lcp = np.concatenate([compute_lcp_array(run) for run in runs])
    order, merged_lcp = merge_runs(
        strings, lcp, counts_to_offsets([len(run) for run in runs])
    )
    expected = sorted(strings.tolist())
    assert strings[order].tolist() == expected and sorted(order) == list(
        range(len(expected))
    )
    assert merged_lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip(expected, [[], *expected])
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0ab"), min_size=8, max_size=60).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_front_coding_round_trips_and_each_window_has_one_suffix(texts):
    suffix_format = SuffixFormat(8, 3)
    run = suffix_format.sort(
        [
            suffix_format.suffixes(
                [DocumentChunk(-i, i, 0, text) for i, text in enumerate(texts)], 3
            )
        ]
    )
    restored = suffix_format.merge([suffix_format.pack(run)])
    assert (
        restored.suffixes.tobytes() == run.suffixes.tobytes()
        and restored.shared.tolist() == run.shared.tolist()
    )
    window_counts = run.suffixes["n_before"].astype(int) + run.suffixes["n_after"] - 7
    assert window_counts.sum() == sum(len(text) - 7 for text in texts)


def test_query_matches_brute_force(spark, medium_dir):
    texts = load_texts(spark, medium_dir)
    expected = []
    for doc_id, mask in reference_duplicate_byte_masks(texts, 50).items():
        spans, kept_bytes = extract_spans_and_remainder(texts[doc_id], mask)
        expected.append(
            (doc_id, len(mask), sum(mask), len(spans), sha256(kept_bytes).hexdigest())
        )
    assert_same_rows(repeated_bytes(spark, medium_dir), expected)


@pytest.mark.parametrize(("match_bytes", "fan_out"), [(50, 3), (12, 1024)])
def test_dense_and_skewed_duplicates_with_multilevel_merge_and_task_retries(
    spark, split_everything, match_bytes, fan_out
):
    dense_texts = [generate_text(seed, 80, vocabulary=2) for seed in range(60)]
    boilerplate_texts = [
        f"{generate_text(seed, 3, 4)} all rights are reserved by the press {generate_text(-seed, 3, 4)}"
        for seed in range(900)
    ]
    periodic_texts = [
        "a" * 9_000,
        "ab" * 70,
        "b" + "a" * 12_000,
        "ba" * 4_000,
        "é😀" * 40,
        "\0" * 60,
        "x" + "\0" * 51,
    ]
    repetitive_texts = [
        generate_text("echo", 15),
        " ".join([generate_text("echo", 30)] * 60),
        generate_text("long", 40_000, vocabulary=5),
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *dense_texts,
                *[generate_text("hot", 30)] * 200,
                *boilerplate_texts,
                *periodic_texts,
                *repetitive_texts,
            ]
        )
    )
    docs_df = fail_first_task_attempt(make_documents_df(spark, list(texts.items())))
    rows_by_id = collect_by_id(
        remove_repeated_bytes(
            docs_df, match_bytes, task_text_bytes=12_000, fan_out=fan_out
        )
    )
    for doc_id, mask in reference_duplicate_byte_masks(texts, match_bytes).items():
        row = rows_by_id[doc_id]
        assert (row.removed, row.kept_bytes) == extract_spans_and_remainder(
            texts[doc_id], mask
        )
        assert (row.n_bytes, row.n_removed) == (len(mask), sum(mask))
    assert [rows_by_id[doc_id].text for doc_id in range(len(EDGE_CASE_TEXTS))] == list(
        EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize(("match_bytes", "anchor_bytes"), [(6, 1), (9, 8), (50, 16)])
def test_spliced_and_periodic_texts_match_brute_force(spark, match_bytes, anchor_bytes):
    rng, texts = random.Random(match_bytes), []
    for group in range(150):
        alphabet = "".join(chr(0x100 + 3 * group + i) for i in range(3)) + "\0a"
        parts = [
            "".join(rng.choices(alphabet, k=rng.randint(1, match_bytes)))
            for _ in range(3)
        ]
        for _ in range(6):
            spliced = "".join(
                part[rng.randrange(len(part)) :] * rng.randint(1, 4)
                for part in rng.sample(parts, 2)
            )
            parts.append(spliced[: 12 * match_bytes])
        texts += parts
    texts = dict(zip(rng.sample(range(-(2**61), 2**61), len(texts)), texts))
    docs_df = make_documents_df(spark, list(texts.items()))
    options = {
        "anchor_bytes": anchor_bytes,
        "task_text_bytes": 300 * match_bytes,
        "fan_out": 8,
    }
    rows_by_id = collect_by_id(remove_repeated_bytes(docs_df, match_bytes, **options))
    for doc_id, mask in reference_duplicate_byte_masks(
        dict(sorted(texts.items())), match_bytes
    ).items():
        assert (
            rows_by_id[doc_id].removed,
            rows_by_id[doc_id].kept_bytes,
        ) == extract_spans_and_remainder(texts[doc_id], mask)


def test_keeps_first_occurrence_by_doc_id_and_drops_partial_utf8_characters(spark):
    rows = [
        (None, "abcd"),
        (-5, "abcd abcd"),
        (-5, "abcd abcd"),
        (2, "xyzé"),
        (3, "1 xyzè 2"),
        (3, "other"),
        (4, None),
    ]
    deduped_df = remove_repeated_bytes(make_documents_df(spark, rows), 4).select(
        "doc_id", "text", "kept_bytes"
    )
    expected = [
        (None, "", b""),
        *[(-5, "abcd abcd", b"abcd abcd")] * 2,
        (2, "xyzé", "xyzé".encode()),
        (4, None, b""),
    ]
    assert_same_rows(
        deduped_df, [*expected, (3, "1  2", b"1 \xa8 2"), (3, "other", b"other")]
    )


def test_texts_with_same_doc_id_keep_one_copy_of_shared_bytes(spark):
    deduped_df = remove_repeated_bytes(
        make_documents_df(spark, [(1, "shared one"), (1, "shared two")]), 7
    )
    assert sorted(row.n_removed for row in deduped_df.collect()) == [0, 7]


def test_packets_per_run_are_bounded_with_many_buckets():
    router = ButterflyRouter(16e6, fan_out=1024)
    sorter = DistributedMergeSort(SUFFIX_FORMAT, 6 << 20, router)
    [packets] = sorter.sort(
        [make_record_batch([generate_text(seed, 500) for seed in range(200)])],
        partition=7,
    )
    assert router.buckets >= 16e6 and router.levels == 3 and len(packets) <= 256


def test_skewed_anchors_are_spread_across_buckets(spark):
    texts = [
        f"{generate_text(seed, 5)} all rights are reserved by the press {generate_text(-seed, 5)}"
        for seed in range(1, 4_000)
    ]
    is_skewed = find_skewed_anchors(
        spark.createDataFrame(pa.table(make_record_batch(texts))),
        SUFFIX_FORMAT,
        task_text_bytes=10_000,
    )
    chunks = [
        DocumentChunk(doc_id, 0, 0, text.encode()) for doc_id, text in enumerate(texts)
    ]

    def max_bucket_fraction(is_skewed):
        run, _ = SUFFIX_FORMAT.settle_copies(
            SUFFIX_FORMAT.sort([SUFFIX_FORMAT.suffixes(chunks, 100, is_skewed)])
        )
        return np.bincount(run.suffixes["bucket"]).max() / len(run.suffixes)

    assert max_bucket_fraction(is_skewed) < 0.02 < 0.1 < max_bucket_fraction(None)
