"""Tests that the strict PII rules match reference regexes and the model detects what they miss. All PII is synthetic."""

import re
from collections import Counter
from hashlib import sha256
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedflow.llm.boosting import BoostedTrees, sigmoid, fit_platt_scaling
from deedflow.llm.pii import fit_pii_model, redact_personal_data
from deedflow.llm.pii_candidates import (
    PII_KINDS,
    RULE_KINDS,
    Span,
    candidates,
    find_rule_spans,
)
from deedflow.llm.pii_examples import generate_synthetic_examples
from deedflow.llm.queries import personal_data
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    format_spans,
    load_texts,
)
from tests.support import assert_same_rows, column

REDACTIONS = {
    "😀 Write to pat@example.org or +44 20 7946 0000.": "😀 Write to [EMAIL] or [PHONE].",
    "Ask robin [at] example [dot] net about it": "Ask [EMAIL] about it",
    "Our desk, (212) 555-0147, is open": "Our desk, [PHONE], is open",
    "Phone: 2125550147": "Phone: [PHONE]",
    "Paid by 3782 822463 10005 today": "Paid by [CARD] today",
    "My card is 4111 1111 1111 1112, I think": "My card is [CARD], I think",
    "Both 4111111111111111 5500005555555559 work": "Both [CARD] [CARD] work",
    "It came from 2001:db8::8a2e:7334 and 203[.]0[.]113[.]9 alike": "It came from [IP] and [IP] alike",
    "Pay into DE89 3704 0044 0532 0130 00 soon": "Pay into [IBAN] soon",
    "SSN 219-09-9999": "SSN [SSN]",
    "Use MT84 MALT 0110 0001 2345 MTLC AST0 01S PLEASE": "Use [IBAN] PLEASE",
    "Ask john.ronald.reuel.the.third [at] a.b.c.d.e.lab.example [dot] com now": "Ask [EMAIL] now",
    f"Ask {'a' * 90} dot b at example dot org now": "Ask [EMAIL] now",
}
NON_PII_TEXTS = (
    "On 2024-03-04 at 10:15:30 we sold 1 250 000 units for $4500000.",
    "From 1990-2001, pi was still 3.14159265358979, see ISBN 978-0-306-40615-7.",
    "The counter then stood at 4111111111111112 exactly.",
    "Your order number 7304518829610473 has shipped; look at example.com.",
    "It is available at amazon.com",
)
# Handwritten passages that differ from the training data. Angle brackets mark the ground-truth PII.
ANNOTATED_PASSAGES = """
    Hi all, I moved last week. New landline is <020 7946 0321>, same e-mail as before.
    For bookings ring <(03) 9555 0172> between 9 and 5.
    Bitte überweisen Sie den Betrag auf <AT61 1904 3002 3457 3201>, Verwendungszweck 2024-117.
    Mon numéro : <06 39 98 12 34>. À demain !
    Failed password for root from <2001:db8:85a3::370:7334> port 52144
    The implant beacons to <198.51.100[.]23> every 60 seconds.
    Questions go to <p.okafor(at)physics.example.edu>, not to the list.
    You can find me as <sunny dot day at example dot org> most evenings.
    Visa <4012-8888-8888-1881>, expires 09/27
    Her social security number, <536-22-8726>, was printed on the envelope.
    Refunds are sent to <NL91ABNA0417164300> within ten days.
    Text me on <415.555.0132> when you land.
    Fax: <0221/4710123>
    Diners Club card <3056 930902 5904> was declined.
    The paper is hosted at arxiv.org and mirrored at example.edu.
    We met at 10.30 and left at noon.It rained.
    The population rose from 1 204 388 to 1 377 902 between 2001-2011.
    Commit 4f2a9c1 fixes bug 1234567, reported on 12/03/2023.
    Upgrade from 10.2.14 to 11.0.3 before 2025-01-31 23:59:59.
    The parcel's tracking code is 9400 1000 0000 0000 0000 00.
    Coordinates 51.507351, -0.127758 lie near the river.
    Flights BA2490 LH1189 AF1680 were all late.
    The timestamp 1709553600 is midday in March.
    See pages 112-118, 240-251 and 377-390.
""".strip().split("\n    ")


def reference_pattern_spans(text):
    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def is_valid_card(match):
        luhn_terms = (
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(match)[::-1])
        )
        return 16 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_pii_model(generate_synthetic_examples(spark))


@given(
    st.lists(
        st.sampled_from(
            [*"a@.-+ (é1", "b.c", "255.", "0256", "1.2.3.", "4111 1111", "11111111"]
        )
    )
)
@settings(deadline=None, max_examples=1_000)
def test_rules_match_reference_patterns(fragments):
    assert find_rule_spans("".join(fragments)) == reference_pattern_spans(
        "".join(fragments)
    )


def test_query_keeps_every_rule_span_and_adds_none_to_plain_prose(spark, medium_dir):
    def summarise_spans(spans):
        counts = Counter(kind for kind, *_ in spans)
        return (
            *(counts[kind] for kind in RULE_KINDS),
            sha256(format_spans(spans).encode()).hexdigest(),
        )

    texts = load_texts(spark, medium_dir)
    rows = personal_data(spark, medium_dir).collect()
    expected_spans = {
        doc_id: reference_pattern_spans(text) for doc_id, text in texts.items()
    }
    assert_same_rows(
        [row[:-1] for row in rows],
        [
            (doc_id, *summarise_spans(doc_spans))
            for doc_id, doc_spans in expected_spans.items()
        ],
    )
    for row in rows:
        assert all(
            format_spans([span]) in row.spans.split(",")
            for span in expected_spans[row.doc_id]
        )
        assert not row.spans or re.search("[0-9@]", texts[row.doc_id])


def test_redacts_handwritten_cases_and_long_texts(spark, model):
    long_prefix = f"{'a' * 200_000} {'7' * 200_000} {'word ' * 200_000}"
    cases = (
        REDACTIONS
        | {text: text for text in (*NON_PII_TEXTS, *EDGE_CASE_TEXTS)}
        | {f"{long_prefix}pat@example.org": f"{long_prefix}[EMAIL]"}
    )
    assert column(
        redact_personal_data(make_documents_df(spark, cases), model), "text", "doc_id"
    ) == list(cases.values())


def test_candidates_cover_full_number_regardless_of_digit_grouping():
    numbers = {
        "phone": "00 33 1 23 45 67 89",
        "ssn": " ".join("219099999"),
        "card": " ".join("4" * 19),
    }
    for kind, number in numbers.items():
        assert Span(kind, 0, len(number)) in candidates(number)
    assert max(span.end - span.start for span in candidates("1 " * 5_000)) == len(
        " ".join("1" * 19)
    )


def test_fully_redacts_multi_group_numbers_after_context_keywords(spark, model):
    cases = {
        "tel 00 33 1 23 45 67 89": "tel [PHONE]",
        "Call 2 1 2 5 5 5 0 1 4 7 today": "Call [PHONE] today",
        "My card is 3 7 8 2 8 2 2 4 6 3 1 0 0 0 5, I think": "My card is [CARD], I think",
    } | {
        text: text
        for text in (
            "Pages 1 2 3 4 5 6 7 8 9 10 11 12",
            "The dice gave 3 1 4 1 5 6 2 6 5 3 in turn",
        )
    }
    assert column(
        redact_personal_data(make_documents_df(spark, cases), model), "text", "doc_id"
    ) == list(cases.values())


def test_precision_and_recall_on_handwritten_passages(spark, model):
    texts = [re.sub("[<>]", "", passage) for passage in ANNOTATED_PASSAGES]
    ground_truth = {
        value
        for passage in ANNOTATED_PASSAGES
        for value in re.findall("<(.*?)>", passage)
    }
    rows = redact_personal_data(make_documents_df(spark, texts), model).collect()
    predicted = {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.personal_data
    }
    assert len(predicted & ground_truth) >= 0.85 * max(
        len(ground_truth), len(predicted)
    )


def test_probability_ties_prefer_longer_then_earlier_span(spark):
    constant_model = SimpleNamespace(
        chances=lambda rows: np.full(len(rows), 0.9),
        thresholds=dict.fromkeys(PII_KINDS, 0.5),
    )
    redacted_df = redact_personal_data(
        make_documents_df(spark, ["1234567 7654321 1234567"]), constant_model
    )
    assert column(redacted_df, "text") == ["[CARD] [PHONE]"]


def test_precision_and_recall_on_held_out_examples(spark, model):
    rows = redact_personal_data(
        generate_synthetic_examples(spark, 1_000, seed=1), model
    ).collect()
    ground_truth = {
        (row_index, *span) for row_index, row in enumerate(rows) for span in row.spans
    }
    predicted = {
        (row_index, *span[:3]): span.chance
        for row_index, row in enumerate(rows)
        for span in row.personal_data
    }
    model_spans = {
        span for span, probability in predicted.items() if probability is not None
    }
    assert len(model_spans & ground_truth) >= 0.95 * len(model_spans) > 0 and len(
        ground_truth & predicted.keys()
    ) >= 0.93 * len(ground_truth)


def test_calibrated_trees_recover_feature_interaction_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(8, size=(20_000, 3))
    true_probabilities = np.where((features[:, 0] > 2) ^ (features[:, 1] > 4), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probabilities
    margins = BoostedTrees.fit(features[::2], labels[::2], trees=8, depth=2).margins(
        features[1::2]
    )
    calibrated = sigmoid(np.polyval(fit_platt_scaling(margins, labels[1::2]), margins))
    assert calibrated == pytest.approx(true_probabilities[1::2], abs=0.03)
