"""Tests that the prefix-filtered join finds the same benchmark windows as a brute-force scan."""

from hashlib import sha256

from deedflow.llm.decontamination import match_documents_to_items, find_contamination
from deedflow.llm.queries import benchmark_overlap
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_benchmark_hits,
    collect_by_id,
    make_documents_df,
    generate_text,
    load_texts,
)
from tests.support import assert_same_rows, fail_first_task_attempt


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_query_matches_brute_force(spark, medium_dir):
    hits = reference_benchmark_hits(
        load_texts(spark, medium_dir),
        load_texts(spark, medium_dir, "benchmark").items(),
    )
    expected = [
        (
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(sorted(map(str, item_ids))).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, (n_words, hit_positions, item_ids) in hits.items()
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_overlap(spark, medium_dir), expected)


def test_short_duplicate_and_edge_case_items_with_task_retries(spark, split_everything):
    item = generate_text("item", 14)
    items = [
        (1, item),
        (1, item),
        (10, item),
        (2, "One"),
        (3, None),
        (4, "?!"),
        (None, "left, right"),
        (5, "ÉÉ x"),
    ]
    items += [
        (20 + length, generate_text(length, length, vocabulary=3))
        for length in range(3, 13)
    ]
    words = item.split()
    item_variants = [
        item.upper().replace(" ", "--"),
        " ".join(words[:9]),
        " ".join(words[9:]),
        " ".join(words[4:]),
    ]
    small_vocab_texts = [
        generate_text(f"text {seed}", 300, vocabulary=3) for seed in range(30)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *item_variants,
        "LEFT right",
        *small_vocab_texts,
        *[f"see {item}"] * 20,
        f"{generate_text('long', 300_000)} {item}",
    ]
    rows_by_id = collect_by_id(
        find_contamination(
            fail_first_task_attempt(make_documents_df(spark, texts)),
            make_benchmark_df(spark, items),
        )
    )
    for doc_id, (n_words, hit_positions, item_ids) in reference_benchmark_hits(
        dict(enumerate(texts)), items
    ).items():
        row = rows_by_id[doc_id]
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (
            n_words,
            len(hit_positions),
            item_ids,
            bool(hit_positions),
        )
        assert {
            position for start, stop in row.hits for position in range(start, stop)
        } == hit_positions


def test_preamble_shared_by_many_items_is_joined_once_per_document(spark):
    windows_df = spark.range(2_000).selectExpr(
        "id AS item_id", "explode(array_append(sequence(1, 15), -id)) AS window"
    )
    occurrences_df = spark.range(3_000).selectExpr(
        "id DIV 15 AS id", "0 AS version", "id % 15 + 1 AS window", "0 start"
    )
    assert match_documents_to_items(occurrences_df, windows_df).count() == 200 * 2_000


def test_lower_containment_threshold_tolerates_one_changed_word(spark):
    texts = ["so a b c d X f g h i j", "a b X d e f g X i j", "a b c d e f g h i"]
    benchmark_df = make_benchmark_df(spark, [(1, "a b c d e f g h i j")])
    result_df = find_contamination(
        make_documents_df(spark, texts),
        benchmark_df,
        shingle_words=2,
        min_containment=0.75,
    )
    assert_same_rows(result_df.select("doc_id", "n_hit"), [(0, 10), (1, 0), (2, 0)])


def test_empty_benchmark_flags_no_documents(spark):
    result_df = find_contamination(
        make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
    )
    assert_same_rows(result_df, [(0, "a b", 2, 0, [], [], False)])
