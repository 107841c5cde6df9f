"""Tests that line deduplication removes recurring template lines and preserves prose."""

import math
import re
from collections import Counter, defaultdict

from deedflow.llm.line_dedup import (
    TREE_DEPTH,
    LEADING_TOKENS,
    MIN_DOCUMENTS,
    drop_template_lines,
    enumerate_tree_paths,
)
from deedflow.llm.queries import template_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    load_texts,
    split_words,
)
from tests.support import assert_same_rows, fail_first_task_attempt


def reference_removed_lines(texts):
    """Return the (doc_id, line number) pairs to remove, using a dict-based template tree keyed on the tokens themselves."""

    def mask_numeric_tokens(tokens):
        masked = tuple(None if re.search("[0-9]", token) else token for token in tokens)
        return masked if any(masked) else tuple(tokens)

    def get_candidate_leaves(tokens):
        paths = enumerate_tree_paths(LEADING_TOKENS, TREE_DEPTH)
        return [
            (len(tokens), path, *(tokens[i : i + 1] for i in path)) for path in paths
        ]

    numbered_lines = (
        (doc_id, *line)
        for doc_id, text in texts.items()
        for line in enumerate(text.split("\n"))
    )
    tokens_by_line = {
        (doc_id, line_no): mask_numeric_tokens(split_words(line))
        for doc_id, line_no, line in numbered_lines
        if split_words(line)
    }
    leaf_counts = Counter(
        leaf
        for tokens in tokens_by_line.values()
        for leaf in get_candidate_leaves(tokens)
    )
    leaf_by_line = {
        line_id: max(get_candidate_leaves(tokens), key=leaf_counts.get)
        for line_id, tokens in tokens_by_line.items()
    }
    field_counts = Counter(
        (leaf_by_line[line_id], field)
        for line_id, tokens in tokens_by_line.items()
        for field in enumerate(tokens)
    )
    lines_by_template = defaultdict(list)
    for line_id, tokens in tokens_by_line.items():
        support = {
            field: field_counts[leaf_by_line[line_id], field]
            for field in enumerate(tokens)
        }
        support_cutoff = sorted(support.values())[-math.ceil(len(tokens) * 3 / 5)]
        lines_by_template[
            leaf_by_line[line_id],
            *(field for field in support if 2 * support[field] > support_cutoff),
        ].append(line_id)
    recurring_groups = (
        line_ids
        for line_ids in lines_by_template.values()
        if len({doc_id for doc_id, _ in line_ids}) >= MIN_DOCUMENTS
    )
    return {
        line_id
        for line_ids in recurring_groups
        for line_id in line_ids
        if line_id[0] != min(line_ids)[0]
    }


def test_query_matches_reference_template_tree(spark, medium_dir):
    texts = load_texts(spark, medium_dir)
    expected = []
    removed_lines = reference_removed_lines(texts)
    for doc_id, text in texts.items():
        retained_lines = [
            line
            for line_no, line in enumerate(text.split("\n"))
            if (doc_id, line_no) not in removed_lines
        ]
        expected.append(
            (
                doc_id,
                text.count("\n") + 1 - len(retained_lines),
                "\n".join(retained_lines),
            )
        )
    assert_same_rows(template_lines(spark, medium_dir), expected)


def test_short_small_vocabulary_lines_match_reference_template_tree(spark):
    texts = {
        doc_id: "\n".join(
            generate_text(f"{doc_id} {size}", size, vocabulary=4)
            for size in range(1, 9)
        )
        for doc_id in range(300)
    }
    rows = drop_template_lines(make_documents_df(spark, list(texts.items()))).collect()
    assert (
        {(row.doc_id, line_no) for row in rows for line_no in row.dropped_lines}
        == reference_removed_lines(texts)
        != set()
    )


def test_leading_names_and_short_counters_are_treated_as_variable_fields(spark):
    def make_lines(doc_id):
        first_name, last_name = generate_text(doc_id, 2, vocabulary=10**6).split()
        bylines = (
            f"By {first_name} for the Daily Planet news desk",
            f"{first_name} {last_name} wrote this for the Daily Planet",
        )
        return (
            generate_text(doc_id, 12),
            *bylines,
            f"Page {doc_id}",
            f"{doc_id} comments",
        )

    cleaned = collect_by_id(
        drop_template_lines(
            make_documents_df(
                spark, ["\n".join(make_lines(doc_id)) for doc_id in range(40)]
            )
        )
    )
    assert [cleaned[doc_id].dropped_lines for doc_id in range(40)] == [[]] + [
        [1, 2, 3, 4]
    ] * 39


def test_count_copies_once_keeps_near_duplicate_bodies_and_drops_shared_boilerplate(
    spark,
):
    body = [generate_text(f"body {line_no}", 20) for line_no in range(8)]
    near_duplicates = [
        "\n".join([*body[: i % 8], f"{body[i % 8]} w{'x' * i}", *body[i % 8 + 1 :]])
        for i in range(15)
    ]
    texts = [
        *(generate_text(seed, 30) for seed in range(MIN_DOCUMENTS)),
        *near_duplicates,
    ]
    docs_df = make_documents_df(spark, [f"{text}\nShare this page" for text in texts])
    cleaned = collect_by_id(
        drop_template_lines(docs_df, keep_first=False, count_copies_once=True)
    )
    assert [cleaned[doc_id].text for doc_id in range(len(texts))] == texts


def test_query_deduplicates_frequent_lines_with_few_false_positives(spark, medium_dir):
    texts = load_texts(spark, medium_dir)
    cleaned = collect_by_id(template_lines(spark, medium_dir))
    counts_before = Counter(
        line
        for text in texts.values()
        for line in set(text.split("\n"))
        if line.strip()
    )
    counts_after = Counter(
        line for row in cleaned.values() for line in set(row.text.split("\n"))
    )
    frequent_lines = {
        line for line, count in counts_before.items() if count >= MIN_DOCUMENTS
    }
    assert frequent_lines and all(counts_after[line] <= 1 for line in frequent_lines)
    assert (
        sum(
            counts_before[line] != counts_after[line]
            for line in counts_before.keys() - frequent_lines
        )
        <= len(counts_before) / 500
    )
    for doc_id, row in cleaned.items():
        remaining_lines = iter(texts[doc_id].split("\n"))
        assert not row.text or all(
            line in remaining_lines for line in row.text.split("\n")
        )


def test_drops_templates_with_variable_fields_with_task_retries(
    spark, split_everything
):
    notice_tokens = generate_text("notice", 40).split()

    def make_content_lines(doc_id):
        return [
            generate_text(doc_id, 12),
            "",
            f"Posted by {generate_text(f'same leaf {doc_id}', 6)}",
            f"{doc_id} {doc_id + 1}",
        ]

    def make_template_lines(doc_id):
        return [
            f"Posted by {generate_text(doc_id % 2, 1)} in {generate_text(doc_id % 3, 1)} on day {doc_id}",
            f"Page {doc_id} of  {doc_id + 7}",
            " ".join(
                [
                    *notice_tokens[:20],
                    generate_text(f"name {doc_id}", 1),
                    *notice_tokens[20:],
                ]
            ),
            "Advertisement",
        ]

    texts = [
        "\n".join(make_content_lines(doc_id) + make_template_lines(doc_id))
        for doc_id in range(30)
    ]
    cleaned = collect_by_id(
        drop_template_lines(
            fail_first_task_attempt(
                make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS])
            ),
            keep_first=False,
        )
    )
    for doc_id in range(30):
        assert (cleaned[doc_id].text, cleaned[doc_id].dropped_lines) == (
            "\n".join(make_content_lines(doc_id)),
            [4, 5, 6, 7],
        )
    assert [cleaned[30 + i].text for i in range(len(EDGE_CASE_TEXTS))] == list(
        EDGE_CASE_TEXTS
    )


def test_similarity_is_measured_in_tokens_at_any_line_length(spark, both_routes):
    def make_line(doc_id, length, n_variable):
        tokens = generate_text(f"notice {length} {n_variable}", length).split()
        for slot, name in enumerate(
            generate_text(f"names {doc_id}", n_variable, vocabulary=10**9).split()
        ):
            tokens[2 + slot * (length - 2) // n_variable] = name
        return " ".join(tokens)

    similar = [(14, 5), (50, 6), (50, 20), (5_000, 2_000)]
    dissimilar = [(14, 6), (50, 21), (5_000, 2_001)]
    texts = [
        "\n".join(make_line(doc_id, *layout) for layout in similar + dissimilar)
        for doc_id in range(MIN_DOCUMENTS)
    ]
    cleaned = collect_by_id(drop_template_lines(make_documents_df(spark, texts)))
    assert [cleaned[doc_id].dropped_lines for doc_id in range(len(texts))] == [[]] + [
        [0, 1, 2, 3]
    ] * (len(texts) - 1)


def test_uses_document_frequency_and_keeps_line_in_first_document(spark):
    long_text = "end\nshare this\n" * 50_000
    rows = [
        (4, "share this\nown"),
        (None, "share this"),
        (9, long_text),
        *[(1, "again\nagain\nagain")] * 3,
    ]
    cleaned_df = drop_template_lines(
        make_documents_df(spark, rows), min_documents=3
    ).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, [rows[0], (None, ""), (9, "end\n" * 50_000), *rows[3:]]
    )
