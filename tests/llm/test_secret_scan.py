"""Test the secret scanner against reference regexes and brute-force window entropy. All secrets are synthetic."""

import math
import re
import string
from collections import Counter
from hashlib import sha256
from random import Random

import pytest
import regex
from pyspark.sql.functions import col

from deedflow.llm.queries import secrets
from deedflow.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    MIN_TOKEN_CHARS,
    PATTERN_KINDS,
    find_secrets,
    max_window_entropy,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    format_spans,
    load_texts,
)
from tests.support import assert_same_rows, physical_plan

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_pattern_spans(text):
    rules = (
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def peak_of(token, width):
    windows = (
        token[start : start + width] for start in range(max(len(token) - width, 0) + 1)
    )
    return max(
        sum(math.log2(len(window) / window.count(char)) for char in window)
        / len(window)
        for window in windows
    )


def reference_secret_spans(text):
    """Return the spans flagged by the patterns and the entropy check. Assumes the text contains no URLs."""
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in ALLOW_LIST)
    spans = reference_pattern_spans(text)
    for token in re.finditer("[A-Za-z0-9+/_-]{16,}", text or ""):
        masked = regex.sub(
            f"(?V1)[/_-]?(?:{allow_pattern})[/_-]?",
            lambda match: " " * len(match[0]),
            token[0],
        )
        for part in re.finditer(r"\S{16,}", masked):
            min_entropy = next(
                bits
                for characters, bits in CHARACTER_CLASSES
                if re.fullmatch(f"[{characters}]+", part[0])
            )
            is_high_entropy = peak_of(part[0], 20) >= min_entropy * min(
                math.log(len(part[0]), 20), 1
            )
            if is_high_entropy and not regex.search(f"(?V1){allow_pattern}", part[0]):
                spans.append(
                    (
                        "entropy",
                        token.start() + part.start(),
                        token.start() + part.end(),
                    )
                )
    return sorted(spans, key=lambda span: span[1])


def random_key(seed, length):
    return "".join(Random(seed).choices(string.ascii_letters + string.digits, k=length))


def test_query_matches_reference_without_python_udfs_or_shuffle(spark, medium_dir):
    def summarize(text):
        counts = Counter(kind for kind, *_ in reference_pattern_spans(text))
        digest = sha256(format_spans(reference_pattern_spans(text)).encode())
        return (
            *(counts[kind] for kind in PATTERN_KINDS),
            digest.hexdigest(),
            format_spans(reference_secret_spans(text)),
        )

    result_df = secrets(spark, medium_dir)
    assert_same_rows(
        result_df,
        [
            (doc_id, *summarize(text))
            for doc_id, text in load_texts(spark, medium_dir).items()
        ],
    )
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))


def test_spans_match_reference_on_random_and_long_texts(spark):
    fragments = [
        "token",
        "API_KEY",
        "PassWd",
        "ſecret",
        ": ",
        "AKIA",
        "ABCD1234",
        "0123abcd" * 2,
        *"=' 😀x",
    ]
    fragments += ["example", "one-two-", random_key(0, 9), random_key(1, 15), *"/-"]
    random_texts = [
        "".join(Random(seed).choices(fragments, k=40)) for seed in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "é token=abcdefgh " * 20_000,
        "ab" * 200_000,
    ]
    rows_by_id = collect_by_id(find_secrets(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert [
            span[:3] for span in rows_by_id[doc_id].secrets
        ] == reference_secret_spans(text)


def test_incremental_entropy_matches_brute_force(spark):
    tokens = [
        "".join(Random(seed).choices("aB3-_x+/Z"[: 1 + seed % 9], k=7 + seed))
        for seed in range(40)
    ]
    max_entropies = dict(
        make_documents_df(spark, tokens)
        .select("text", max_window_entropy(col("text"), 8))
        .collect()
    )
    assert max_entropies == pytest.approx(
        {token: peak_of(token, 8) for token in tokens}, abs=1e-9
    )


@pytest.mark.parametrize(
    ("length", "least_recall"), [(12, 0.85), (16, 0.9), (24, 0.95)]
)
def test_detects_keys_shorter_than_entropy_window(spark, length, least_recall):
    docs_df = make_documents_df(
        spark, [f"key {random_key(seed, length)}." for seed in range(300)]
    )
    scanned_df = find_secrets(docs_df, min_token_chars=min(length, MIN_TOKEN_CHARS))
    assert scanned_df.filter("size(secrets) = 1").count() >= least_recall * 300


def test_detects_keys_next_to_allow_listed_text_and_scans_urls_by_segment(spark):
    key = random_key(0, 40)
    key_with_slash = f"{random_key(1, 19)}/{random_key(2, 20)}"
    cases = {
        f"/example/{key}": [key],
        f"9f1c2d3e-4b5a-4c6d-8e7f-a0b1c2d3e4f5-{key_with_slash}": [key_with_slash],
        f"https://hooks.example.com/services/T024/{key}/send?sig={key_with_slash} {key_with_slash}": [
            key,
            *[key_with_slash] * 2,
        ],
        "https://www.example.com/2024/03/04/us/politics/quick-vote-jumps-by-5pc.html": [],
        "news.example.org/World/AsiaPacific/2023/Q4/x7k2p/markets-fall-again-8f3a2c1d?ref=home": [],
    }
    rows = find_secrets(make_documents_df(spark, cases)).collect()
    assert {
        row.text: [row.text[span.start : span.end] for span in row.secrets]
        for row in rows
    } == cases


def test_detects_random_tokens_and_ignores_benign_tokens(spark):
    alphabets = (
        "0123456789ABCDEF",
        string.ascii_lowercase + string.digits,
        string.ascii_letters + string.digits,
    )
    keys = [
        "".join(Random(seed).choices(alphabets[seed % 3], k=30)) for seed in range(150)
    ]
    keys.append("z" * 200 + keys[2] + "z" * 200)
    benign_tokens = [
        *(
            "AbstractSingletonProxyFactoryBean",
            "src/main/java/HTTPServer_v2",
            "Donaudampfschifffahrtsgesellschaft",
        ),
        *(
            "9f1c2d3e-4b5a-4c6d-8e7f-a0b1c2d3e4f5",
            f"sha256-{keys[2]}",
            f"{keys[5]}EXAMPLE",
        ),
        *("z1" * 20, "8302759164" * 3),
    ]
    rows_by_id = collect_by_id(
        find_secrets(
            make_documents_df(spark, [f"é {token}." for token in benign_tokens + keys])
        )
    )
    assert not any(rows_by_id[doc_id].secrets for doc_id in range(len(benign_tokens)))
    detected = [
        [span[:3] for span in rows_by_id[doc_id].secrets]
        == [("entropy", 2, 2 + len(key))]
        for doc_id, key in enumerate(keys, len(benign_tokens))
    ]
    assert detected[-1] and sum(detected) >= 0.95 * len(keys)
