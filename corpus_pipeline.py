"""Build a training mix from raw documents: toxicity filtering, line and near deduplication, decontamination, mixing.

Every stage takes the session, the previous stage's output, and the data directory containing ``labels`` and
``benchmark``. All stages except the last preserve their input columns, whatever their names. Documents with null or
empty text pass the four filters but are excluded from the mix. Null ids, sources and languages are allowed, exact
duplicate rows are removed during near deduplication, and empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from deedflow.llm.decontamination import drop_contaminated
from deedflow.llm.documents import get_unused_column_name
from deedflow.llm.line_dedup import drop_template_lines
from deedflow.llm.mixing import mix_in_training_order, assign_schedules_round_robin
from deedflow.llm.near_dedup import drop_near_duplicates
from deedflow.llm.queries import CURRICULUM, read_corpus_table, read_training_labels
from deedflow.llm.toxicity import drop_toxic, fit_toxicity
from deedflow.session import build_session
from deedflow.sources.storage import ScratchFolder, write_table


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, fit_toxicity(docs, read_training_labels(spark, sf_dir)))


def remove_template_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove recurring template lines and update ``n_chars``. Documents containing only such lines are dropped.

    Near duplicates are counted once. Otherwise their shared text would be removed here, and the remaining fragments
    would pass near deduplication.
    """
    dropped_col = get_unused_column_name(docs, "dropped_lines")
    cleaned_df = drop_template_lines(
        docs, count_copies_once=True, dropped_column=dropped_col
    )
    is_changed = size(dropped_col) > 0
    if "n_chars" in docs.columns:
        cleaned_df = cleaned_df.withColumn(
            "n_chars", when(is_changed, length("text")).otherwise(col("n_chars"))
        )
    return cleaned_df.filter(~is_changed | col("text").rlike(r"\S")).drop(dropped_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster of near duplicates (at least 80% similarity on five-word shingles).

    Ties between rows with the same id and text are broken by the sort order of the remaining columns.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or an entire shorter item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order documents according to the curriculum, adding or replacing ``epoch`` and ``position``."""
    return mix_in_training_order(docs, assign_schedules_round_robin(docs, CURRICULUM))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_template_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the mix in training order.

    Intermediate results are materialized as Parquet in shared scratch storage and released once consumed.
    """
    *filter_stages, (_, last_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_scratch = None
    for name, stage in filter_stages:
        scratch = ScratchFolder(spark, name)
        with ScratchFolder(spark, f"{name}-steps"):
            docs = scratch.table(stage(spark, docs, sf_dir), "documents")
        if previous_scratch:
            previous_scratch.release()
        previous_scratch = scratch
    return last_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="where to write the mix")
    args = parser.parse_args()
    write_table(run(build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
