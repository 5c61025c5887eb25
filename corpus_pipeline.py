"""Turn raw documents into training sequences: drop toxic texts, near duplicates and benchmark leaks, pseudonymise
personal data, and pack the remaining documents.

Every stage takes (spark, docs, sf_dir), where `sf_dir` is the data directory containing the labels and the benchmark.
All stages except the last return the same columns as their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.llm import jobs
from aeromart.llm.decontamination import drop_contaminated
from aeromart.llm.near_duplicates import drop_near_duplicates
from aeromart.llm.surrogates import replace_personal_data
from aeromart.llm.tables import AliasedTable
from aeromart.llm.toxicity import drop_toxic
from aeromart.sources.scratch import keeps_only_its_result


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the `sf_dir` labels. Null and empty texts are kept."""
    return drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 0.8 similarity, keeping one row with each group's lowest id. Texts with no words are all kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, jobs.read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data with surrogates and recompute `n_chars` for modified texts. No rows are dropped."""
    table = AliasedTable(docs)
    df = replace_personal_data(table.rows, text_column=table.slot("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(
            F.col("n_replaced") > 0, F.length(table.slot("text"))
        ).otherwise(F.col(table.slot("n_chars")))
        df = df.withColumn(table.slot("n_chars"), n_chars)
    return table.restore(df)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document to a 2048-token sequence. A null or empty text yields only its EOS token."""
    return jobs.build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each result is written as Parquet and read by the next stage."""
    return _run_stages(jobs.read_table(spark, sf_dir, "documents"), STAGES, sf_dir)


@keeps_only_its_result
def _run_stages(docs: DataFrame, stages: list, sf_dir: str) -> DataFrame:
    """Run the last stage on the materialized output of the upstream stages, which is released once consumed."""
    *upstream_stages, (_, last_stage) = stages
    return last_stage(
        docs.sparkSession,
        _run_stages(docs, upstream_stages, sf_dir) if upstream_stages else docs,
        sf_dir,
    )
