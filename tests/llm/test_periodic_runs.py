"""Tests that the suffix automaton finds the same periodic runs as a brute-force search over all periods."""

import random
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm.periodic_runs import collapse_periodic_runs
from deedflow.llm.queries import looping_texts, summarise_runs
from deedflow.llm.suffix_automaton import find_runs
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    reference_run_summary,
    reference_periodic_runs,
    load_texts,
    split_words,
)
from tests.support import assert_same_rows, fail_first_task_attempt, physical_plan

# Generates nested repetitions by recursively repeating and concatenating short strings.
NESTED_LOOPS = st.recursive(
    st.text("abc", min_size=1, max_size=3),
    lambda inner: st.lists(
        st.builds(str.__mul__, inner, st.integers(1, 5)), min_size=1, max_size=3
    ).map("".join),
    max_leaves=6,
)


def test_all_short_binary_sequences_match_brute_force():
    for symbols in (
        symbols for size in range(12) for symbols in product("ab", repeat=size)
    ):
        assert find_runs(symbols) == reference_periodic_runs(symbols, 2, 2)


@settings(deadline=None)
@given(NESTED_LOOPS)
def test_nested_runs_match_brute_force(symbols):
    assert find_runs(symbols[:600]) == reference_periodic_runs(symbols[:600], 2, 2)


def test_run_dense_fibonacci_word_matches_brute_force():
    previous, word = "a", "ab"
    while len(word) < 1500:
        previous, word = word, word + previous
    assert find_runs(word) == reference_periodic_runs(word, 2, 2)


def test_query_matches_brute_force(spark, small_dir):
    expected = [
        reference_run_summary(doc_id, split_words(text))
        for doc_id, text in load_texts(spark, small_dir).items()
    ]
    result_df = looping_texts(spark, small_dir)
    assert_same_rows(result_df, expected)
    assert (
        "Exchange" not in physical_plan(result_df)
        and physical_plan(result_df).count("ArrowEvalPython") == 1
    )


def generate_periodic_texts():
    repetitions = [
        [generate_text(seed, seed % 9 + 1, vocabulary=3)] * (seed % 7)
        for seed in range(150)
    ]
    periodic_texts = [
        " ".join([generate_text(seed, 3), *run, generate_text(seed, 5, vocabulary=3)])
        for seed, run in enumerate(repetitions)
    ]
    tie_cases = "x " * 8 + "p q " * 8, "a b " * 4 + "b " * 5 + "a b c " * 4 + "a"
    return [
        *EDGE_CASE_TEXTS,
        *periodic_texts,
        *tie_cases,
        *(generate_text(seed, 300, vocabulary=2) for seed in range(30)),
        ("o " * 6 + "k ") * 4,
    ]


def test_summarises_edge_case_and_overlapping_runs_with_task_retries(spark):
    texts = generate_periodic_texts()
    expected = [
        reference_run_summary(doc_id, split_words(text))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        summarise_runs(fail_first_task_attempt(make_documents_df(spark, texts))),
        expected,
    )


@pytest.mark.parametrize(
    ("min_words", "min_turns"), [(2, 2), (3, 3), (4, 3), (5, 4), (9, 2)]
)
def test_custom_thresholds_match_brute_force(spark, min_words, min_turns):
    texts = generate_periodic_texts()
    rows_by_id = collect_by_id(
        collapse_periodic_runs(make_documents_df(spark, texts), min_words, min_turns)
    )
    assert all(
        rows_by_id[doc_id].runs
        == reference_periodic_runs(split_words(text), min_words, min_turns)
        for doc_id, text in enumerate(texts)
    )


def test_randomly_truncated_nested_runs_match_brute_force(spark):
    rng = random.Random(0)

    def generate_nested_run(depth):
        if not depth:
            return rng.choices("abcdefgh", k=rng.randint(1, 2))
        repeat_unit = [
            word
            for _ in range(rng.randint(1, 2))
            for word in generate_nested_run(rng.randrange(depth))
        ]
        return (repeat_unit * 6)[: rng.randint(len(repeat_unit), 6 * len(repeat_unit))]

    word_lists = [generate_nested_run(3) + generate_nested_run(2) for _ in range(1500)]
    expected = [
        reference_run_summary(doc_id, words) for doc_id, words in enumerate(word_lists)
    ]
    assert_same_rows(
        summarise_runs(
            make_documents_df(spark, [" ".join(words) for words in word_lists])
        ),
        expected,
    )


def test_collapse_preserves_whitespace_and_handles_long_periods(spark):
    repeat_unit = generate_text("turn", 30_000)
    texts = [
        None,
        " Menu\n\ngo on go on\tgo on go on go\nEnd ",
        "ha " * 200_000,
        f"{repeat_unit} " * 4 + "end",
        "a a a a a",
    ]
    result_df = (
        collapse_periodic_runs(make_documents_df(spark, texts))
        .orderBy("doc_id")
        .select("text", "n_dropped", "runs")
    )
    assert result_df.collect() == [
        (None, 0, []),
        (" Menu\n\ngo on\nEnd ", 7, [(1, 9, 2)]),
        ("ha ", 199_999, [(0, 200_000, 1)]),
        (f"{repeat_unit} end", 90_000, [(0, 120_000, 30_000)]),
        ("a a a a a", 0, []),
    ]
