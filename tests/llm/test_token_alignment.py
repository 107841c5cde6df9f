"""Test token alignment against a token-by-token reference that encodes each full text with both libraries."""

import os
from collections import Counter
from functools import cache
from hashlib import sha256
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from deedflow.llm import tokenization
from deedflow.llm.queries import BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE, aligned_tokens
from deedflow.llm.token_alignment import align_tokenizers
from deedflow.llm.tokenization import BlockEncoder, ByteLevelBpe, SentencePiece
from deedflow.settings import MAX_BROADCAST_BYTES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    load_texts,
)
from tests.support import (
    assert_same_rows,
    fail_first_task_attempt,
    physical_plan,
    session_settings,
)

METRIC_COLUMNS = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
FRAGMENTS = [
    *"   \n\t\r'.,-sé1😀中\xa0\x85 \x1f\x7f\xad",
    "the",
    "'ll",
    "<|endoftext|>",
    "<s>",
    "<unk>",
    "<0x41>",
]
FRAGMENTS += [
    " да",
    "\N{IDEOGRAPHIC SPACE}",
    "\N{OGHAM SPACE MARK}",
    "\N{ZERO WIDTH NO-BREAK SPACE}",
    " a▁",
]


def load_tokenizers():
    return ByteLevelBpe(BYTE_LEVEL_FILE), SentencePiece(SENTENCE_PIECE_FILE)


@cache
def libraries():
    tokenizer_a = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{BYTE_LEVEL_FILE}"
    )
    tokenizer_a.encode_special_tokens = True
    return tokenizer_a, SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{SENTENCE_PIECE_FILE}"
    )


def reference_alignment(text):
    """Return both tokenizers' IDs, the links and the serialized groups, based on which token covers each byte."""
    tokenizer_a, tokenizer_b = libraries()
    encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    pieces = [
        (
            bytes([int(piece[1:-1], 16)])
            if tokenizer_b.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, tokenizer_b.id_to_piece(b_ids))
    ]
    [(byte_level_text, _)] = ByteLevel(
        add_prefix_space=False, use_regex=False
    ).pre_tokenize_str(f" {text}")
    if (
        not text
        or b"".join(pieces) != f" {text}".encode()
        or "".join(encoding.tokens) != byte_level_text
    ):
        return [], [], [], ""
    byte_to_token = (
        [index for index, token in enumerate(tokens) for _ in token]
        for tokens in (encoding.tokens, pieces)
    )
    links = [link for link, _ in groupby(zip(*byte_to_token))]
    groups = []
    a_ids = encoding.ids
    for (a_index, b_index), (prev_a_index, prev_b_index) in zip(
        links, [(-1, -1), *links]
    ):
        if a_index != prev_a_index and b_index != prev_b_index:
            groups.append(({}, {}))
        groups[-1][0][a_index], groups[-1][1][b_index] = str(a_ids[a_index]), str(
            b_ids[b_index]
        )
    return (
        a_ids,
        b_ids,
        links,
        ";".join(
            "|".join(",".join(side.values()) for side in group) for group in groups
        ),
    )


def reference_corpus_alignment(texts):
    """Return the metrics and :func:`reference_alignment` output for each document ID, and the token pair rows."""
    alignments = {doc_id: reference_alignment(text) for doc_id, text in texts.items()}
    pairs = {
        doc_id: [(a_ids[i], b_ids[j]) for i, j in links]
        for doc_id, (a_ids, b_ids, links, _) in alignments.items()
    }
    counts = Counter(pair for doc_pairs in pairs.values() for pair in doc_pairs)
    max_counts = Counter()
    rows = {}
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for doc_id, (a_ids, b_ids, links, groups) in alignments.items():
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in pairs[doc_id])
        metrics = (
            len(a_ids),
            len(b_ids),
            groups.count("|"),
            len(links),
            n_best,
            sum(map(counts.get, pairs[doc_id])),
        )
        rows[doc_id] = *metrics, a_ids, b_ids, links, groups
    return rows, [
        (*pair, count, count == max_counts[pair[1]]) for pair, count in counts.items()
    ]


def generate_random_texts(count):
    rng = Random(0)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(1, 25))) for _ in range(count)
    ]


def test_query_matches_brute_force(spark, medium_dir):
    rows, _ = reference_corpus_alignment(load_texts(spark, medium_dir))
    expected = [
        (doc_id, *row[:6], row[-1] and sha256(row[-1].encode()).hexdigest())
        for doc_id, row in rows.items()
    ]
    result_df = aligned_tokens(spark, medium_dir)
    assert_same_rows(result_df, expected)
    assert physical_plan(result_df).count("ArrowEvalPython") == 1


def test_per_word_encoding_matches_full_text_encoding(monkeypatch):
    monkeypatch.setattr(tokenization, "_KNOWN_WORD_BYTES", 30_000)
    encoder = BlockEncoder(load_tokenizers())
    texts = generate_random_texts(6_000)
    for start in range(0, len(texts), 500):
        expected = [reference_alignment(text) for text in texts[start : start + 500]]
        for side, (ids, counts) in enumerate(
            encoder.encode(pa.array(texts)[start : start + 500])
        ):
            assert counts.tolist() == [len(row[side]) for row in expected]
            assert ids.tolist() == [token for row in expected for token in row[side]]


@pytest.mark.parametrize("broadcast_bytes", [MAX_BROADCAST_BYTES.default, 2_000, 0])
def test_edge_case_texts_with_task_retries_and_pairs_exceeding_broadcast_limit(
    spark, broadcast_bytes
):
    texts = [
        *EDGE_CASE_TEXTS,
        "low▁line",
        *generate_random_texts(200),
        *[generate_text("hot", 20)] * 50,
        generate_text("long", 40_000),
    ]
    expected_rows, expected_pairs = reference_corpus_alignment(dict(enumerate(texts)))
    with session_settings(spark, {MAX_BROADCAST_BYTES.key: broadcast_bytes}):
        corpus = align_tokenizers(
            fail_first_task_attempt(make_documents_df(spark, texts)), *load_tokenizers()
        )
        rows_by_id = collect_by_id(
            corpus.documents.select(
                "doc_id", *METRIC_COLUMNS, "a_ids", "b_ids", "links", "groups"
            )
        )
    assert {doc_id: row[1:] for doc_id, row in rows_by_id.items()} == expected_rows
    assert_same_rows(corpus.pairs, expected_pairs)


def test_worked_example_counts_duplicate_row_twice(spark):
    rows = [(1, "a 12"), (1, "a 12"), (2, "a"), (None, "▁"), (3, ""), (4, None)]
    result_df = align_tokenizers(
        make_documents_df(spark, rows), *load_tokenizers()
    ).documents.select("doc_id", *METRIC_COLUMNS)
    # Tokenizer A produces " a" and " 12"; tokenizer B produces " a", " ", "1" and "2".
    expected = [*[(1, 2, 4, 2, 4, 4, 3 + 2 + 2 + 2)] * 2, (2, 1, 1, 1, 1, 1, 3)]
    assert_same_rows(
        result_df, [*expected, *((doc_id, 0, 0, 0, 0, 0, 0) for doc_id in (None, 3, 4))]
    )
