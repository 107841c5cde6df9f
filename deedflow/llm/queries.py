"""Predefined queries that run each corpus operator on a full table in a data directory and summarize each row.

The directory contains the Parquet tables ``documents``, ``benchmark``, ``labels``, ``pages`` and ``embeddings``. Long
texts and arrays are replaced with hashes in the output, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from deedflow.llm import secret_scan
from deedflow.llm.decontamination import find_contamination
from deedflow.llm.embedding_dedup import find_similar_vectors
from deedflow.llm.html_extraction import extract_main_text
from deedflow.llm.line_dedup import drop_template_lines
from deedflow.llm.minhash import MinHash
from deedflow.llm.mixing import plan_mix, assign_schedules_round_robin
from deedflow.llm.near_dedup import find_near_duplicates
from deedflow.llm.periodic_runs import collapse_periodic_runs
from deedflow.llm.pii import fit_pii_model, redact_personal_data
from deedflow.llm.pii_candidates import RULE_KINDS
from deedflow.llm.pii_examples import generate_synthetic_examples
from deedflow.llm.substring_dedup import remove_repeated_passages
from deedflow.llm.suffix_dedup import remove_repeated_bytes
from deedflow.llm.token_alignment import align_tokenizers
from deedflow.llm.tokenization import ByteLevelBpe, SentencePiece
from deedflow.llm.toxicity import fit_toxicity, score_toxicity

# Source weights at the start, middle and end of training. Their means are 3, 1 and 2: the first source decreases, the
# second increases, and the third peaks halfway.
CURRICULUM = ((4, 3, 2), (0.5, 1, 1.5), (1.5, 2.5, 1.5))

# Model files for the two tokenizers to align.
BYTE_LEVEL_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split used for model evaluation. False for null ids."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 5).eqNullSafe(0)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that duplicate an earlier passage, and a hash of the remaining words."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", _hash_words().alias("kept_sha256")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, ordered by first position in training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    plan_df = plan_mix(docs, assign_schedules_round_robin(docs, CURRICULUM)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    )
    return plan_df.orderBy(asc_nulls_last("first_position"), "doc_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap the benchmark, and a summary of the matched items."""
    contamination_df = find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )
    return contamination_df.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    extracted_df = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted_df.withColumn("n_chars", length("text").cast("bigint"))


def template_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many documents; return each cleaned text and its dropped line count."""
    cleaned_df = drop_template_lines(read_corpus_table(spark, data_dir, "documents"))
    return cleaned_df.selectExpr(
        "doc_id", "bigint(size(dropped_lines)) AS n_dropped", "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained without the holdout split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs,
        fit_toxicity(
            docs.filter(~is_held_out()), read_training_labels(spark, data_dir)
        ),
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans and the match count for each strict rule."""
    model = fit_pii_model(generate_synthetic_examples(spark))
    redacted_df = redact_personal_data(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    spans = col("personal_data")
    rule_spans = F.filter(spans, lambda span: span["chance"].isNull())
    return redacted_df.select(
        "doc_id", *_summarise_spans(spans, rule_spans, RULE_KINDS)
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count and connected component."""
    components_df = find_similar_vectors(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return components_df.select("vec_id", "n_links", "component_id", "kept")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using MinHash over four-word shingles."""
    components_df = find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHash(shingle_words=4)
    )
    return components_df.select("doc_id", "n_shingles", "component_id", "kept")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans and the match count for each pattern."""
    scanned_df = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans = col("secrets")
    pattern_spans = F.filter(
        spans, lambda span: span["kind"] != secret_scan.ENTROPY_KIND
    )
    return scanned_df.select(
        "doc_id", *_summarise_spans(spans, pattern_spans, secret_scan.PATTERN_KINDS)
    )


def aligned_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return per-document alignment statistics for two tokenizers, including how frequent the linked id pairs are."""
    tokenizer_a = ByteLevelBpe(BYTE_LEVEL_FILE, tokenizer_dir)
    tokenizer_b = SentencePiece(SENTENCE_PIECE_FILE, tokenizer_dir)
    alignment = align_tokenizers(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text"),
        tokenizer_a,
        tokenizer_b,
    )
    stat_cols = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return alignment.documents.selectExpr(
        "doc_id", *stat_cols, "IF(n_groups = 0, '', sha2(groups, 256)) AS groups_sha256"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of bytes in substrings duplicated from earlier documents, and a hash of the rest."""
    deduped_df = remove_repeated_bytes(read_corpus_table(spark, data_dir, "documents"))
    stat_cols = "n_bytes", "n_removed", "bigint(size(removed)) AS n_spans"
    return deduped_df.selectExpr(
        "doc_id", *stat_cols, "sha2(kept_bytes, 256) AS kept_sha256"
    )


def looping_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply :func:`summarise_runs` to the ``documents`` table."""
    return summarise_runs(read_corpus_table(spark, data_dir, "documents"))


def summarise_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, most repeated run, and hashes of its runs and collapsed text.

    Repeat counts are compared as exact fractions, and ties go to the first run. The top run's columns are null for
    documents with no runs.
    """
    top_run_sql = """
        aggregate(runs, get(runs, 0), (best, run) -> IF(run.length * best.period > best.length * run.period, run, best))
    """
    serialized_runs_sql = "array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\\n')), '')"
    return (
        collapse_periodic_runs(docs)
        .withColumn("top", expr(top_run_sql))
        .select(
            "doc_id",
            size("runs").cast("bigint").alias("n_runs"),
            "top.*",
            expr("1000 * top.length DIV top.period AS exponent_milli"),
            sha2(expr(serialized_runs_sql), 256).alias("runs_sha256"),
            _hash_words().alias("collapsed_sha256"),
        )
    )


def _hash_words() -> Column:
    """Return the SHA-256 hash of the words in ``text``, joined by single spaces."""
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\x09-\x0D]", " "))
    return sha2(coalesce(normalized_text, lit("")), 256)


def _summarise_spans(
    spans: Column, base_spans: Column, kinds: tuple[str, ...]
) -> list[Column]:
    """Return columns with the count of ``base_spans`` per kind, their hash, and all ``spans`` as a string."""

    def serialize_spans(spans: Column) -> Column:
        span_strings = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(span_strings, ",")

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return [
        *map(count_spans, kinds),
        sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
