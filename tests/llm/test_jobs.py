"""Test the jobs on the sample tables against brute-force reference SQL."""

from importlib.resources import files

import duckdb
import pyarrow as pa
import pytest

from aeromart.llm import jobs
from aeromart.llm.__main__ import main
from tests.comparing import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.group_similar_embeddings, "groups_by_cosine"),
        (jobs.group_similar_documents, "groups_by_shingles"),
        (jobs.find_benchmark_leaks, "benchmark_containment"),
        (jobs.archive_pages, "archive_records"),
    ],
)
def test_job_matches_reference_sql(spark, data, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark", "pages"):
            connection.read_parquet(f"{data('sf0.01')}/{name}.parquet").create_view(
                name
            )
        expected = pa.table(
            connection.sql(
                (files(jobs.__package__) / "sql" / f"{statement}.sql").read_text()
            )
        )
    assert_same_rows(
        collect_rows(job(spark, data("sf0.01")).select(*expected.column_names)),
        expected.to_pylist(),
    )


def test_cli_writes_job_files_alongside_result_table(spark, data, tmp_path):
    main(["shard_documents", "--data", data("sf0.001"), "--output", str(tmp_path)])
    result_df, shards_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("result", "files/rows")
    )
    assert {row.doc_id: (row.shard, row.size) for row in result_df.collect()} == {
        row.doc_id: (row.shard, len(row.text.encode()) + 8)
        for row in shards_df.collect()
    }
