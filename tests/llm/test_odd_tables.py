"""Tests that every operator handles empty tables, nulls, duplicate rows and conflicting column names."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit

from deedflow.llm.decontamination import find_contamination
from deedflow.llm.embedding_dedup import find_similar_vectors
from deedflow.llm.html_extraction import extract_main_text
from deedflow.llm.line_dedup import drop_template_lines
from deedflow.llm.mixing import plan_mix, assign_schedules_round_robin
from deedflow.llm.near_dedup import find_near_duplicates
from deedflow.llm.periodic_runs import collapse_periodic_runs
from deedflow.llm.pii import fit_pii_model, redact_personal_data
from deedflow.llm.pii_examples import generate_synthetic_examples
from deedflow.llm.queries import BYTE_LEVEL_FILE, SENTENCE_PIECE_FILE
from deedflow.llm.secret_scan import find_secrets
from deedflow.llm.substring_dedup import remove_repeated_passages
from deedflow.llm.suffix_dedup import remove_repeated_bytes
from deedflow.llm.token_alignment import align_tokenizers
from deedflow.llm.tokenization import ByteLevelBpe, SentencePiece
from deedflow.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import CONFLICTING_COLUMN_NAMES, EDGE_CASE_TEXTS, generate_text

SCHEMA = "doc_id bigint, text string, source string, vec_id bigint, embedding array<float>, html string"
PASSAGE = generate_text("passage", 30)
ROWS = [
    *(
        (row_id, text, "web", row_id, [1.0, float(row_id)], text)
        for row_id, text in enumerate(EDGE_CASE_TEXTS)
    ),
    *[(50, PASSAGE, None, 50, [0.0, 1.0], f"<p>{PASSAGE}")] * 2,
    *[(None,) * 6] * 2,
    (None, PASSAGE, "books", None, [0.0, 1.0], "<"),
]


def redact(docs_df):
    return redact_personal_data(
        docs_df, fit_pii_model(generate_synthetic_examples(docs_df.sparkSession, 300))
    )


def decontaminate(docs_df):
    return find_contamination(
        docs_df,
        docs_df.sparkSession.createDataFrame(
            [("a", PASSAGE)], "item_id string, text string"
        ),
    )


def align(docs_df):
    return align_tokenizers(
        docs_df, ByteLevelBpe(BYTE_LEVEL_FILE), SentencePiece(SENTENCE_PIECE_FILE)
    ).documents


# Each operator is keyed by the name of one of its output columns.
OPERATORS = {
    "n_removed": remove_repeated_passages,
    "target": lambda docs_df: plan_mix(
        docs_df, assign_schedules_round_robin(docs_df, [[1, 2]])
    ),
    "n_hit": decontaminate,
    "text": extract_main_text,
    "dropped_lines": lambda docs_df: drop_template_lines(docs_df, min_documents=2),
    "score": lambda docs_df: score_toxicity(docs_df, fit_toxicity(docs_df)),
    "personal_data": redact,
    "n_links": find_similar_vectors,
    "component_id": find_near_duplicates,
    "secrets": find_secrets,
    "groups": align,
    "kept_bytes": remove_repeated_bytes,
    "runs": collapse_periodic_runs,
}


@pytest.fixture(scope="module")
def outcomes(spark):
    """Yield each operator's futures for the edge-case and empty tables, run concurrently as such small jobs mostly wait."""

    def run_operator(result_column, rows):
        extra_columns = dict.fromkeys(
            [*CONFLICTING_COLUMN_NAMES, result_column], lit("mine")
        )
        return OPERATORS[result_column](
            spark.createDataFrame(rows, SCHEMA).withColumns(extra_columns)
        ).toArrow()

    with ThreadPoolExecutor(5) as pool:
        yield {
            name: [pool.submit(run_operator, name, rows) for rows in (ROWS, [])]
            for name in OPERATORS
        }


@pytest.mark.parametrize("result_column", OPERATORS)
def test_preserves_all_rows_and_passthrough_columns(outcomes, result_column):
    rows = outcomes[result_column][0].result().to_pylist()
    assert len(rows) == len(ROWS)
    assert all(
        row[name] == "mine" != row[result_column]
        for row in rows
        for name in CONFLICTING_COLUMN_NAMES
    )
    first, second = (row for row in rows if row["doc_id"] == 50)
    assert first == second


@pytest.mark.parametrize("result_column", OPERATORS)
def test_empty_input_returns_empty_output_with_same_schema(outcomes, result_column):
    non_empty_result, empty_result = (
        future.result() for future in outcomes[result_column]
    )
    assert (len(empty_result), empty_result.schema) == (0, non_empty_result.schema)
