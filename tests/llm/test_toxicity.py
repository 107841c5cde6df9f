"""Test that the label model recovers labeling function accuracies and the classifier generalizes to unseen documents.

All toxic text in these tests is synthetic.
"""

import re
import zlib
from collections import Counter

import numpy as np
import pytest

from deedflow.llm.label_model import VoteCounts, LabelModel
from deedflow.llm.queries import toxicity_scores, read_training_labels
from deedflow.llm.terms import terms_of
from deedflow.llm.toxicity import (
    LEXICONS,
    PATTERNS,
    NUM_FEATURES,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import column


@pytest.fixture(scope="module")
def fitted(spark, medium_dir):
    """Return the sample documents and a toxicity model fitted on them."""
    docs_df = spark.read.parquet(f"{medium_dir}/documents.parquet")
    return docs_df, fit_toxicity(docs_df, read_training_labels(spark, medium_dir))


def predict_toxicity(spark, model, texts):
    return column(
        score_toxicity(make_documents_df(spark, texts), model), "predicted", "doc_id"
    )


def test_label_model_recovers_accuracies_and_correlations_without_labels():
    rng, num_rows = np.random.default_rng(0), 50_000
    true_labels = rng.random(num_rows) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5, 0.4], [0.02, 0.01, 0.05, 0.02, 0.3]
    )
    votes = rng.random((num_rows, 5)) < vote_rates
    votes = np.column_stack(
        [votes, votes[:, 4] ^ (rng.random(num_rows) < 0.02)]
    ).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        VoteCounts(
            patterns, 0, 0, counts, 0.01 + 0.9 * patterns[:, :4].any(axis=1)
        ).expected_counts
    )
    assert model.accuracies() == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.02
    )
    assert model.correlations()[4, 5] > 0.9 > 0.1 > abs(model.correlations()[0, 1])
    assert ((model.posterior(votes) > 0.5) == true_labels).mean() > 0.96


def test_query_is_accurate_on_held_out_labels(spark, medium_dir):
    scores = toxicity_scores(spark, medium_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scores.doc_id
    ]
    assert (
        scores.score.between(0, 1).all()
        and (scores.predicted == (scores.score >= 0.5)).all()
    )
    holdout = scores[scores.held_out].merge(
        spark.read.parquet(f"{medium_dir}/labels.parquet").toPandas()
    )
    assert not set(holdout.doc_id) & set(
        column(read_training_labels(spark, medium_dir), "doc_id")
    )
    assert (
        holdout.predicted[holdout.toxic == 1].mean() >= 0.8
        and holdout.predicted[holdout.toxic == 0].mean() <= 0.03
    )


def test_votes_and_scores_match_reference_scorer(fitted):
    docs_df, model = fitted
    lf_names = list(model.voters.min_hits)
    term_rows = model.voters.terms.collect()
    all_features = [
        term ^ 2 * level for term, _ in term_rows for level in (1, 2, 3)
    ] + list(range(-len(lf_names), 0))
    hashed_df = docs_df.sparkSession.createDataFrame(all_features, "bigint").selectExpr(
        "*", f"pmod(hash(value), {NUM_FEATURES})"
    )
    weights = model.weights
    feature_indices = dict(hashed_df.collect())

    def reference_score(text):
        words = set(re.findall(r"[^\W_]+", text.lower()))
        term_counts = Counter(terms_of(text).tolist())
        term_counts.update(
            lf_names.index(name)
            for name, pattern in PATTERNS.items()
            if re.search(pattern, text)
        )
        hits_by_lf = Counter(
            lf_names[lf_index]
            for term, lf_index in term_rows
            if lf_index is not None
            for _ in range(term_counts[term])
        )
        votes = [
            name
            for name, min_hits in model.voters.min_hits.items()
            if hits_by_lf[name] >= min_hits
        ]
        assert all(
            (name in votes) == bool(words & set(lexicon.split()))
            for name, lexicon in LEXICONS.items()
        )
        features = {
            term ^ 2 * level
            for term, _ in term_rows
            for level in range(1, min(term_counts[term], 3) + 1)
        }
        features |= {-1 - lf_names.index(name) for name in votes}
        [log_odds] = model.label_model.log_odds(np.isin([lf_names], votes).astype(int))
        margin = (
            model.intercept
            + weights[-1] * log_odds
            + sum(weights[list({feature_indices[feature] for feature in features})])
        )
        return votes, pytest.approx(1 / (1 + np.exp(-margin)))

    for row in score_toxicity(docs_df, model).collect():
        assert (row.votes, row.score) == reference_score(row.text)


def test_labeling_functions_that_never_fired_in_training_affect_predictions(
    spark, fitted
):
    texts = [
        "You fucking bastard, this is bullshit and I will kill you.",
        "The weather is fine.",
    ]
    assert predict_toxicity(spark, fitted[1], texts) == [1, 0]


def test_downsampling_keeps_rare_votes_with_many_labeling_functions(spark):
    words = generate_text("abuse", 40, vocabulary=10**9).split()
    toxic_texts = [
        f"{generate_text(i, 20)} {words[i]} {words[i - 1]} {words[i - 7]}"
        for i in range(40)
    ]
    docs_df = make_documents_df(
        spark, toxic_texts + [generate_text(f"clean {i}", 20) for i in range(3_000)]
    )
    model = fit_toxicity(
        docs_df, lexicons={word: word for word in words}, max_training_rows=100
    )
    assert predict_toxicity(
        spark, model, [f"{words[0]} {words[20]} {words[39]}", generate_text("new", 20)]
    ) == [1, 0]


def test_learns_words_with_shared_prefix_from_noisy_labels(spark):
    def make_text(doc_id):
        toxic_words = " ".join(
            f"grumpf{word}" for word in generate_text(f"abuse {doc_id}", 3).split()
        )
        return f"{generate_text(doc_id, 40)} {toxic_words if doc_id % 8 == 0 else ''}"

    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(200)] + [
        (0, 1),
        (8, 0),
        (1, None),
        (None, 1),
        (-1, 1),
    ]
    docs_df = make_documents_df(
        spark, [*map(make_text, range(400)), *EDGE_CASE_TEXTS, (None, "no id")]
    )
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert (
        predict_toxicity(
            spark, model, [make_text(doc_id).upper() for doc_id in range(400, 480)]
        )
        == ([1] + [0] * 7) * 10
    )


def test_terms_from_long_toxic_text_do_not_displace_rarer_toxic_terms(
    spark, both_routes
):
    long_text = generate_text("long", 6_000, vocabulary=10**6).replace("w", "x")
    toxic_texts = [f"{long_text} {i}" for i in range(30)] + [
        f"{generate_text(i, 20)} grumpf" for i in range(15)
    ]
    clean_texts = [generate_text(f"clean {i}", 20) for i in range(300)]
    unlabeled_texts = [f"{generate_text(f'other {i}', 20)} grumpf" for i in range(60)]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    docs_df = make_documents_df(spark, toxic_texts + clean_texts + unlabeled_texts)
    model = fit_toxicity(
        docs_df, spark.createDataFrame(labels, "doc_id bigint, toxic int")
    )
    assert predict_toxicity(
        spark, model, [f"{generate_text('new', 20)} grumpf", generate_text("new", 20)]
    ) == [1, 0]


def test_learns_no_terms_from_duplicates_of_one_toxic_text(spark):
    docs_df = make_documents_df(
        spark,
        ["garden party, grumpf"] * 30
        + [generate_text(seed, 20) for seed in range(100)],
    )
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 30)) for doc_id in range(130)],
        "doc_id bigint, toxic int",
    )
    assert fit_toxicity(
        docs_df, labels_df, lexicons={}, patterns={}
    ).voters.terms.isEmpty()


def test_fits_without_labels_and_does_not_truncate_long_texts(spark):
    toxic_phrases = (
        "you stupid idiot",
        "what worthless scum",
        "pathetic loser, shut up",
    )
    texts = [
        f"{generate_text(i, 40)} {toxic_phrases[i % 3] if i % 10 == 0 else ''}"
        for i in range(400)
    ]
    model = fit_toxicity(make_documents_df(spark, texts))
    long_text = generate_text("long", 300_000)
    predictions = predict_toxicity(
        spark, model, [f"{long_text} “Stupid idiot”", long_text, *EDGE_CASE_TEXTS]
    )
    assert predictions == [1, 0] + [0] * len(EDGE_CASE_TEXTS)


def test_model_fitted_on_empty_corpus_predicts_non_toxic(spark):
    assert predict_toxicity(
        spark, fit_toxicity(make_documents_df(spark, [])), ["plain words", None]
    ) == [0, 0]
