"""Document toxicity scoring with weak supervision.

Lexicons and regex patterns act as labeling functions (voters) on every document. When some documents are labelled,
additional word and stem lexicons are learned from them, which extends the method to languages the built-in lexicons
do not cover. A label model turns the votes into probabilistic labels, which are used to train a logistic regression.
Its features are hashed terms and votes plus the label model's log-odds, so it also accounts for voters that never
fire in the training sample.

Terms stay in DataFrames regardless of vocabulary size, and only documents that match a term are shuffled.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSlicer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zeroifnull,
)

from deedflow.llm.boosting import sigmoid
from deedflow.llm.documents import (
    DOC_KEY,
    build_doc_key,
    get_unused_column_name,
    join_results,
)
from deedflow.llm.label_model import VoteCounts, LabelModel
from deedflow.llm.sieve import bloom_filter_join
from deedflow.llm.terms import (
    WORD,
    select_strongest_terms,
    find_terms,
    find_predictive_terms,
    terms_of,
)
from deedflow.scaling.joins import fits_broadcast, lookup_join
from deedflow.sources.storage import (
    ScratchFolder,
    empty_dataframe,
    materialize_with_metrics,
    materialize_with_cleanup,
    materialize,
)

MAX_TRAINING_ROWS = 50_000
NUM_FEATURES = 1 << 18
TOXICITY_THRESHOLD = 0.5

# Common abusive English words by category. Each lexicon is one labeling function.
LEXICONS = {
    "insults": "clown cretin dumbass fool idiot idiots imbecile jerk loser losers moron morons stupid",
    "contempt": "despicable disgusting filth pathetic repulsive scum trash vermin vile worthless",
    "swearing": "asshole bastard bitch bullshit crap dickhead fuck fucker fucking shit",
}
# RE2 patterns for abusive phrases and writing styles. Each pattern is one labeling function.
PATTERNS = {
    "hostility": r"(?i)(kill|hurt|hate|screw) you|shut up|drop dead|go to hell|nobody (likes|wants) you",
    "belittling": r"(?i)you('re| are) (such an?|nothing but|a total|a complete|the worst) ",
    "masked swearing": r"(?i)f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole|1d[i1][o0]t|m0r[o0]n",
    "shouting": r"([A-Z]{3,}[ ,.!]+){3}[A-Z]{3,}!",
}

_LEXICON_CONFIDENCE = 0.9
_MIN_PRECISION = 0.7
_MIN_LEXICON_EVIDENCE = 10.0
_MIN_FEATURE_EVIDENCE = 15.0
# A single match on a predictive stem may be a false positive, so voters and features count matches up to this cap.
_MIN_TERM_HITS = 3
# Elastic net regularization: its strength expressed in training rows, and its L1 ratio.
_PENALTY_ROWS, _L1_SHARE = 0.1, 0.9
_MAX_ITERATIONS = 80


@dataclass(frozen=True)
class Voters:
    """Lexicon and pattern labeling functions. Each fires when a text's distinct words have ``min_hits`` term matches.

    ``terms`` has one row per ``term`` and ``voter``, where ``voter`` is an index into ``min_hits``. A pattern's only
    term is its voter index. Terms with a null voter are used only as classifier features.
    """

    min_hits: Mapping[str, int]
    patterns: Mapping[int, str]
    terms: DataFrame

    def signs(self, texts: DataFrame) -> DataFrame:
        """Return ``DOC_KEY``, the fired ``votes`` and the feature ids (``signs``) of documents that match any term."""
        matches = collect_set(struct("term", "voter", "hits")).alias("found")
        hits_sql = "aggregate(found, 0L, (total, entry) -> total + IF(entry.voter = voter, entry.hits, 0))"
        min_hits_sql = f"array({', '.join(map(str, self.min_hits.values()))})[voter]"
        levels_sql = f"transform(sequence(1L, least(entry.hits, {_MIN_TERM_HITS})), level -> entry.term ^ level * 2)"
        return (
            find_terms(texts, self.terms, self.patterns)
            .groupBy(*DOC_KEY)
            .agg(matches)
            .selectExpr(
                *DOC_KEY,
                f"sort_array(filter(array_distinct(found.voter), voter -> {hits_sql} >= {min_hits_sql})) AS votes",
                f"array_union(flatten(transform(found, entry -> {levels_sql})), transform(votes, vote -> -1L - vote)) AS signs",
            )
        )

    def as_matrix(self, votes: pa.Array) -> np.ndarray:
        """Convert lists of votes to a binary matrix with one column per voter."""
        matrix = np.zeros((len(votes), len(self.min_hits)), int)
        matrix[votes.value_parent_indices().to_numpy(), votes.flatten().to_numpy()] = 1
        return matrix

    def ballots(self, vote_counts: pa.RecordBatch) -> VoteCounts:
        """Build the label model's input, initially treating any lexicon vote as toxic."""
        votes = self.as_matrix(vote_counts["votes"])
        initial_probs = np.where(
            np.delete(votes, list(self.patterns), axis=1).any(axis=1), 0.95, 0.01
        )
        counts = (vote_counts[name].to_numpy() for name in ("no", "yes", "unlabelled"))
        return VoteCounts(votes, *counts, initial_probs, _LEXICON_CONFIDENCE)

    def for_tasks(self) -> "Voters":
        """Return a copy without the ``terms`` DataFrame, which cannot be serialized to executors."""
        return replace(self, terms=None)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier with its voters and label model. The last weight applies to the label model's log-odds."""

    voters: Voters
    label_model: LabelModel
    weights: np.ndarray
    intercept: float

    def scores(self, votes: pa.Array, indices: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability, given its votes and distinct hashed feature indices."""
        log_odds = self.label_model.log_odds(self.voters.as_matrix(votes))
        weight_sums = np.bincount(
            indices.value_parent_indices(),
            self.weights[indices.flatten().to_numpy()],
            len(indices),
        )
        return sigmoid(self.intercept + weight_sums + self.weights[-1] * log_odds)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_training_rows: int = MAX_TRAINING_ROWS,
    num_features: int = NUM_FEATURES,
) -> ToxicityModel:
    """Fit a toxicity model to ``docs``, with optional ``labels`` (``doc_id``, 0/1 ``toxic``) for a subset of them.

    Lexicons are learned from all terms of the deduplicated labelled texts. The label model uses the votes on all
    documents and supports any number of voters. Only the classifier is fitted on a sample, capped at roughly
    ``max_training_rows`` distinct texts, half of which is allocated to rare vote combinations. Every predictive term in
    the sample is hashed into one of ``num_features`` buckets. The model's terms are stored in a scratch table.

    Null labels and labels without a matching document are ignored, and conflicting labels resolve to toxic. Null texts
    are treated as empty. Without labels, the model relies on the given voters only; without documents, on their priors.
    """
    spark = docs.sparkSession
    model_folder = ScratchFolder(spark, "toxicity-model")
    with ScratchFolder(spark, "toxicity"):
        doc_labels = (
            empty_dataframe(spark, "doc_id bigint, toxic int")
            if labels is None
            else labels
        ).select("doc_id", "toxic")
        doc_labels = (
            doc_labels.dropna()
            .groupBy(build_doc_key()[0])
            .agg(F.max(col("toxic").cast("double")).alias("label"))
        )
        texts, doc_labels = _normalize_texts(docs), materialize(doc_labels, "labels")

        voters = _build_labeling_functions(
            lexicons, patterns, _learn_toxic_terms(texts, doc_labels)
        )
        votes = materialize(
            voters.signs(texts).select(*DOC_KEY, "votes").filter("size(votes) > 0"),
            "votes",
        )
        texts_with_votes = join_results(
            texts,
            [*map(col, DOC_KEY)],
            votes,
            lambda result: {"votes": _coalesce_empty_array(result["votes"])},
        )
        conditions = {
            "no": "label = 0",
            "yes": "label = 1",
            "unlabelled": "label IS NULL",
            "rows": "true",
        }
        vote_counts = _join_labels(texts_with_votes.drop("text"), doc_labels).groupBy(
            "votes"
        )
        vote_counts = materialize(
            vote_counts.agg(
                *(
                    expr(f"count_if({conditions[name]}) AS {name}")
                    for name in conditions
                )
            ),
            "tally",
        )
        label_model = _fit_label_model(vote_counts, voters)

        sample = _join_labels(
            _stratified_sample(texts_with_votes, vote_counts, max_training_rows),
            doc_labels,
        )
        deduped = sample.groupBy("text", "votes", "weight").agg(
            F.max("label").alias("label"), F.min("id").alias("id")
        )
        with_log_odds = deduped.withColumn(
            "odds", _log_odds(voters, label_model)
        ).withColumn("version", build_doc_key()[1])
        examples = materialize(
            with_log_odds.withColumn(
                "label", expr("coalesce(label, 1 / (1 + exp(-odds)))")
            ),
            "sample",
        )
        predictive_terms = find_predictive_terms(
            examples, _MIN_PRECISION, _MIN_FEATURE_EVIDENCE
        ).selectExpr("term", "int(NULL)")
        voters = replace(
            voters,
            terms=model_folder.table(voters.terms.union(predictive_terms), "terms"),
        )
        training_df = examples.drop("text", "votes").join(
            voters.signs(examples), list(DOC_KEY), "left"
        )
        classifier = _fit_classifier(
            training_df,
            _build_synthetic_examples(spark, voters, label_model),
            num_features,
        )
        return ToxicityModel(voters, label_model, *classifier)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted``: 1 if the score is at least 0.5, else 0.

    ``votes`` lists the names of the voters that fire. The score depends only on the full text, so ids, duplicate rows
    and other columns do not affect it. A null or empty text gets the default score of a text with no matching terms.
    Empty input produces an empty result.
    """
    scores, default_score = _compute_scores(docs, model)
    voter_names = lit(list(model.voters.min_hits))

    def build_output_columns(result: Column) -> dict[str, Column]:
        score = coalesce(result["score"], lit(default_score))
        votes = transform(
            _coalesce_empty_array(result["votes"]),
            lambda voter: get(voter_names, voter),
        )
        return {
            "score": score,
            "predicted": (score >= TOXICITY_THRESHOLD).cast("int"),
            "votes": votes,
        }

    return join_results(docs, build_doc_key(), scores, build_output_columns)


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Filter out rows that :func:`score_toxicity` predicts to be toxic, preserving the input columns."""
    (scores, default_score), score_col = _compute_scores(
        docs, model
    ), get_unused_column_name(docs, "_score")
    scored = join_results(
        docs,
        build_doc_key(),
        scores.drop("votes"),
        lambda result: {score_col: result["score"]},
    )
    return scored.filter(
        coalesce(score_col, lit(default_score)) < TOXICITY_THRESHOLD
    ).drop(score_col)


def _normalize_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *build_doc_key(), make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )


def _coalesce_empty_array(array_col: Column) -> Column:
    return coalesce(array_col, array())


def _log_odds(voters: Voters, label_model: LabelModel) -> Column:
    """Compute the label model's log-odds from the ``votes`` column."""
    voters = voters.for_tasks()
    return arrow_udf(
        lambda votes: pa.array(label_model.log_odds(voters.as_matrix(votes))), "double"
    )("votes")


def _feature_indices(num_features: int) -> Column:
    """Return the distinct feature indices that ``HashingTF`` assigns to the ``signs`` column."""
    return sort_array(
        array_distinct(transform("signs", lambda x: pmod(F.hash(x), lit(num_features))))
    )


def _compute_scores(docs: DataFrame, model: ToxicityModel) -> tuple[DataFrame, float]:
    """Return materialized ``votes`` and ``score`` for documents with features, and the default score for the rest."""
    serializable_model = replace(model, voters=model.voters.for_tasks())
    empty_row = pa.array([[]], pa.list_(pa.int32()))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("slots").append_column(
                "score", serializable_model.scores(batch["votes"], batch["slots"])
            )

    features = model.voters.signs(_normalize_texts(docs)).select(
        *DOC_KEY, "votes", _feature_indices(len(model.weights) - 1).alias("slots")
    )
    scores = features.mapInArrow(
        score_batches, "id bigint, version bigint, votes array<int>, score double"
    )
    return materialize(scores, "scores"), model.scores(empty_row, empty_row).item()


def _join_labels(df: DataFrame, doc_labels: DataFrame) -> DataFrame:
    return lookup_join(df, doc_labels, ["id"], "left", spread_by=DOC_KEY)


def _learn_toxic_terms(texts: DataFrame, doc_labels: DataFrame) -> DataFrame:
    """Select the words and stems that best predict the toxic label."""

    def select_terms() -> DataFrame:
        labelled = (
            bloom_filter_join(texts, doc_labels, ["id"], spread_by=DOC_KEY)
            .groupBy("text")
            .agg(F.max("label").alias("label"))
        )
        deduped = materialize(labelled, "texts").withColumn("weight", lit(1))
        predictive_terms = materialize(
            find_predictive_terms(deduped, _MIN_PRECISION, _MIN_LEXICON_EVIDENCE),
            "terms",
        )
        return select_strongest_terms(deduped.filter("label = 1"), predictive_terms)

    return materialize_with_cleanup(texts.sparkSession, "lexicons", select_terms)


def _build_labeling_functions(
    lexicons: Mapping[str, str], patterns: Mapping[str, str], learned_terms: DataFrame
) -> Voters:
    """Build the given voters, followed by one for learned words and one per hit threshold for learned stems."""
    min_hits = dict.fromkeys([*patterns, *lexicons, "learned words"], 1)
    min_hits |= {
        f"learned stems, {hits} or more": hits for hits in range(1, _MIN_TERM_HITS + 1)
    }
    num_given = len(patterns) + len(lexicons)
    if len(min_hits) != num_given + 1 + _MIN_TERM_HITS:
        raise ValueError("Every voter needs a name of its own.")
    term_lists = [[index] for index in range(len(patterns))]
    term_lists += [
        terms[terms % 2 == WORD] for terms in map(terms_of, lexicons.values())
    ]
    given_terms = pa.table(
        {
            "terms": pa.array(term_lists, pa.list_(pa.int64())),
            "voter": np.arange(num_given, dtype=np.int32),
        }
    )
    terms = learned_terms.sparkSession.createDataFrame(given_terms).selectExpr(
        "explode(terms) AS term", "voter"
    )
    voter_sql = f"explode(IF(term & 1 = {WORD}, array({num_given}), sequence({num_given + 1}, {num_given + _MIN_TERM_HITS})))"
    terms = materialize(
        terms.union(learned_terms.selectExpr("term", voter_sql)), "voters"
    )
    return Voters(min_hits, dict(enumerate(patterns.values())), terms)


def _fit_label_model(vote_counts: DataFrame, voters: Voters) -> LabelModel:
    """Fit to the vote combination counts: on the driver if small enough to broadcast, else with a job per iteration."""
    voters, num_voters = voters.for_tasks(), len(voters.min_hits)

    def sum_expected_counts(
        batches: Iterator[pa.RecordBatch], model: LabelModel | None
    ) -> np.ndarray:
        return sum(
            (voters.ballots(batch).expected_counts(model) for batch in batches),
            np.zeros((2, num_voters, num_voters, 2, 2)),
        )

    def sum_expected_counts_distributed(model: LabelModel | None) -> np.ndarray:
        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = sum_expected_counts(batches, model).ravel()
            yield pa.record_batch({"cell": np.arange(len(counts)), "count": counts})

        sums = (
            vote_counts.mapInArrow(aggregate_partition, "cell bigint, count double")
            .groupBy("cell")
            .sum("count")
        )
        return (
            sums.toArrow()
            .sort_by("cell")[1]
            .to_numpy()
            .reshape(2, num_voters, num_voters, 2, 2)
        )

    if not fits_broadcast(vote_counts):
        return LabelModel.fit(sum_expected_counts_distributed)
    local_batches = vote_counts.toArrow().combine_chunks().to_batches()
    return LabelModel.fit(lambda model: sum_expected_counts(local_batches, model))


def _stratified_sample(
    texts_with_votes: DataFrame, vote_counts: DataFrame, sample_size: int
) -> DataFrame:
    """Sample texts deterministically by hash and add ``weight``, the inverse of the sampling rate.

    Half of ``sample_size`` is drawn uniformly from all texts, and half is split equally across vote combinations.
    """
    [(total_rows, num_strata)] = vote_counts.agg(
        greatest(F.sum("rows"), lit(1)), count("*")
    ).collect()
    rate = least(
        lit(1.0),
        sample_size / 2 / total_rows + sample_size / 2 / (col("rows") * num_strata),
    )
    [(no_vote_rate,)] = (
        vote_counts.filter("size(votes) = 0").agg(zeroifnull(F.max(rate))).collect()
    )
    uniform_hash = xxhash64("text") / 2.0**64 + 0.5
    candidates = texts_with_votes.filter(
        (size("votes") > 0) | (uniform_hash <= no_vote_rate)
    )
    with_rates = lookup_join(
        candidates,
        vote_counts.select("votes", rate.alias("rate")),
        ["votes"],
        "inner",
        spread_by=DOC_KEY,
    )
    return with_rates.filter(uniform_hash <= col("rate")).withColumn(
        "weight", 1 / col("rate")
    )


def _build_synthetic_examples(
    spark: SparkSession, voters: Voters, label_model: LabelModel
) -> DataFrame:
    """Build examples without terms on which no, one or all voters fire, to anchor the fit where the sample has gaps."""
    num_voters = len(voters.min_hits)
    votes = np.vstack(
        [
            np.zeros(num_voters, int),
            np.eye(num_voters, dtype=int),
            np.ones(num_voters, int),
        ]
    )
    return spark.createDataFrame(
        pa.table(
            {"odds": label_model.log_odds(votes), "label": label_model.posterior(votes)}
        )
    )


def _fit_classifier(
    examples: DataFrame, synthetic_examples: DataFrame, num_features: int
) -> tuple[np.ndarray, float]:
    """Fit a logistic regression, using soft labels as instance weights, and return its coefficients and intercept."""
    weighted_examples = (
        examples.unionByName(synthetic_examples, allowMissingColumns=True)
        .withColumn("signs", sort_array(_coalesce_empty_array(col("signs"))))
        .selectExpr(
            "signs", "odds", "stack(2, 1, label, 0, 1 - label) AS (toxic, share)"
        )
        .groupBy("signs", "odds", "toxic")
        .agg(F.sum("share").alias("share"))
        .repartition(examples.sparkSession.sparkContext.defaultParallelism)
    )
    training_df, metrics = materialize_with_metrics(
        weighted_examples, "outcomes", texts=F.sum("share")
    )
    hashed = HashingTF(
        numFeatures=num_features, binary=True, inputCol="signs", outputCol="slots"
    ).transform(training_df)
    # Drop features that occur in no example to reduce the optimiser's work.
    active_indices = sorted(
        {
            0,
            *training_df.select(explode(_feature_indices(num_features)))
            .distinct()
            .toArrow()[0]
            .to_pylist(),
        }
    )
    sliced = VectorSlicer(
        inputCol="slots", outputCol="used", indices=active_indices
    ).transform(hashed)
    lr_model = LogisticRegression(
        labelCol="toxic",
        weightCol="share",
        regParam=_PENALTY_ROWS / metrics["texts"],
        elasticNetParam=_L1_SHARE,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    ).fit(
        VectorAssembler(inputCols=["used", "odds"], outputCol="features").transform(
            sliced
        )
    )
    return (
        np.bincount([*active_indices, num_features], lr_model.coefficients.toArray()),
        lr_model.intercept,
    )
