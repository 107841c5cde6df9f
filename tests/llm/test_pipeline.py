"""Test that each pipeline stage removes only the documents seeded for it. All toxic text is synthetic."""

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import (
    STAGES,
    mix_sources,
    remove_near_duplicates,
    remove_template_lines,
    run,
)
from deedflow.sources.storage import materialize
from tests.llm.support import CONFLICTING_COLUMN_NAMES, make_documents_df, generate_text
from tests.support import column

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = generate_text("item", 15)
CLEAN = range(60)
TOXIC = range(100, 110)
ONLY_FOOTER = 200
NEAR_COPY = 300
LEAK = 400
LONG = 500
BLANK = (600, 601)


def generate_seeded_corpus():
    texts = {
        doc_id: f"{generate_text(doc_id, 60)}\nPage {doc_id} of our site"
        for doc_id in CLEAN
    }
    texts |= {
        doc_id: f"{generate_text(doc_id, 60)} you stupid worthless idiot"
        for doc_id in TOXIC
    }
    texts |= {
        ONLY_FOOTER: "Page 7 of our site\n",
        NEAR_COPY: f"{generate_text(5, 60)} indeed",
        LEAK: f"So {BENCHMARK_ITEM.upper()}!",
    }
    return (
        texts
        | {LONG: generate_text("long", 200_000), None: generate_text("no id", 60)}
        | dict(zip(BLANK, ("", None)))
    )


def write_data_dir(spark, data_dir, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(
        [(1, BENCHMARK_ITEM)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    labels = [(doc_id, int(doc_id in TOXIC)) for doc_id in (*CLEAN[:30], *TOXIC[:5])]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stage_results(spark, tmp_path_factory):
    rows = [
        (
            doc_id,
            text,
            None,
            ("web", "books", None)[(doc_id or 0) % 3],
            None if text is None else len(text),
        )
        for doc_id, text in generate_seeded_corpus().items()
    ]
    data_dir = write_data_dir(
        spark, tmp_path_factory.mktemp("corpus"), rows + rows[3:4]
    )
    extra_columns = dict.fromkeys(
        [
            *CONFLICTING_COLUMN_NAMES,
            "score",
            "kept",
            "dropped_lines",
            "contaminated",
            "size",
        ],
        lit("mine"),
    )
    results = [
        spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(extra_columns)
    ]
    for name, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], data_dir), name))
    return results


def test_each_filter_drops_only_targeted_documents(stage_results):
    ids_by_stage = [set(column(docs_df, "doc_id")) for docs_df in stage_results[:-1]]
    assert [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ] == [set(TOXIC), {ONLY_FOOTER}, {NEAR_COPY}, {LEAK}]
    assert [column(docs_df, "doc_id").count(3) for docs_df in stage_results[:-1]] == [
        2,
        2,
        2,
        1,
        1,
    ]


def test_filters_preserve_schema_and_column_semantics(stage_results):
    input_df, *filtered_dfs, _ = stage_results
    for docs_df in filtered_dfs:
        assert (
            docs_df.dtypes == input_df.dtypes
            and docs_df.filter("NOT n_chars <=> length(text)").isEmpty()
        )
        assert {value for row in docs_df.collect() for value in row[5:]} == {"mine"}
    assert column(filtered_dfs[-1].filter("text LIKE '%our site%'"), "doc_id") == [0]


def test_mix_assigns_epochs_and_positions_to_remaining_documents(stage_results):
    *_, cleaned_df, mixed_df = stage_results
    rows = mixed_df.collect()
    assert mixed_df.columns == [*cleaned_df.columns, "epoch", "position"]
    assert {row.doc_id for row in rows} <= set(column(cleaned_df, "doc_id")) - set(
        BLANK
    )
    assert {row.epoch for row in rows} == {0, 1} and all(
        0 < row.position < 1 for row in rows
    )


def test_multiline_near_duplicates_leave_one_intact_document(spark):
    body_lines = [generate_text(f"body {i}", 25) for i in range(8)]
    near_duplicates = [
        "\n".join([*body_lines[: i % 8], generate_text(i, 7), *body_lines[i % 8 :]])
        for i in range(15)
    ]
    cleaned_df = materialize(
        remove_template_lines(spark, make_documents_df(spark, near_duplicates), ""),
        "cleaned",
    )
    assert (
        column(remove_near_duplicates(spark, cleaned_df, ""), "text")
        == near_duplicates[:1]
    )


def test_dedup_breaks_ties_by_minimum_of_other_columns(spark):
    rows = [(1, "the same text", lang, "web", 13) for lang in ("fr", "de", "en")]
    assert column(
        remove_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), ""), "lang"
    ) == ["de"]


def test_mix_overwrites_existing_epoch_and_position_columns(spark):
    docs_df = spark.createDataFrame([(1, "two words", "en", "web", 9)], SCHEMA)
    mixed_df = mix_sources(
        spark,
        docs_df.withColumns(dict.fromkeys(["epoch", "position"], lit("mine"))),
        "",
    )
    assert mixed_df.collect() == mix_sources(spark, docs_df, "").collect() != []


def test_run_on_sample_tables_sorts_by_position(spark, small_dir):
    positions = column(run(spark, small_dir), "position")
    assert positions and positions == sorted(positions)


def test_run_without_documents(spark, tmp_path):
    assert run(spark, write_data_dir(spark, tmp_path, [])).isEmpty()
