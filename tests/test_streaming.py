"""Tests that streams match batch results after a failure between a micro-batch write and its checkpoint commit."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from aeromart.functions.times import epoch_minutes
from aeromart.jobs import live
from aeromart.schemas import DELAYS, DIM_FLIGHT, FLIGHTS, PASSENGERS
from aeromart.streaming import ingest, monitors
from aeromart.streaming.runner import finish
from tests.comparing import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_reference_sql,
)
from tests.made_up import make_feed_df, write_feeds
from tests.stopping import stopped_after


@pytest.fixture
def assert_holds(data, warehouse):
    return lambda table, query_name: assert_same_rows(
        collect_rows(warehouse.read(table)),
        run_reference_sql(data("awkward"), query_name),
    )


def received_at_minutes():
    return epoch_minutes(F.col("received_at"))


@pytest.mark.parametrize(
    "starter, feed, varying",
    [
        (ingest.type_first_bookings, PASSENGERS, ["first_name"]),
        (monitors.keep_status_board, FLIGHTS, ["flight_id", "source_airport_code"]),
    ],
)
def test_single_row_batch_does_not_shuffle_stored_history(
    spark, warehouse, tmp_path, starter, feed, varying
):
    def measure_shuffle_records(first_id: int, last_id: int) -> int:
        batch_df = make_feed_df(spark, feed, {}).withColumn(
            "record_id", F.expr(f"explode(sequence({first_id}L, {last_id}L))")
        )
        batch_df = batch_df.withColumns(
            dict.fromkeys(varying, F.expr("string(record_id % 5000)"))
        )
        batch_df.write.mode("append").parquet(f"{tmp_path}/inbox/{feed.name}")
        (query,) = starter(warehouse, f"{tmp_path}/inbox")
        finish([query])
        tracker = spark.sparkContext.statusTracker()
        jvm_context = spark.sparkContext._jsc.sc()
        jvm_context.listenerBus().waitUntilEmpty()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(query.runId)
            for stage in tracker.getJobInfo(job).stageIds
        }
        tracked_stages = (stage for stage in stages if tracker.getStageInfo(stage))
        return sum(
            jvm_context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in tracked_stages
        )

    assert measure_shuffle_records(1, 5000) >= 5000
    assert 0 < measure_shuffle_records(5001, 5001) < 30


def test_backfill_preserves_tables_and_processes_each_input_once(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("aeromart.sources.warehouse.FOLDERS_PER_MERGE", 2)
    first_folder = write_feeds(
        tmp_path / "1", flights=[{"flight_id": flight_id} for flight_id in "ABC"]
    )
    second_folder = write_feeds(
        tmp_path / "2", flights=[{"flight_id": "D", "record_id": 9}]
    )
    with stopped_after(DIM_FLIGHT):
        live.stream_dim_flight(spark, first_folder, warehouse.root)
    for folder in (first_folder, second_folder, first_folder):
        live.stream_dim_flight(spark, folder, warehouse.root)
    stored_df = warehouse.read(DIM_FLIGHT)
    assert collect_column(stored_df, "flight_id_txt", "flight_id_txt") == list("ABCD")
    assert len({Path(path).parent for path in stored_df.inputFiles()}) < len(
        warehouse.loads(DIM_FLIGHT)
    )


def test_file_stream_appends_to_batch_loaded_table(spark, warehouse, tmp_path):
    batch_df = make_feed_df(spark, DELAYS, {"delay_code": "D0"}).selectExpr(
        "*", "'old.csv' file_name", "1 record_no"
    )
    warehouse.append(DELAYS.staged, batch_df, 1)
    folder = tmp_path / "inbox" / DELAYS.name
    folder.mkdir(parents=True)
    start_streams = partial(
        ingest.stage_files, warehouse, str(folder.parent), feeds=[DELAYS]
    )

    (folder / "1.csv").write_text('code,text\nD1,"two\nlines"\nshort\n')
    with stopped_after(DELAYS.staged):
        finish(start_streams())
    (folder / "2.csv").write_text("code,text\nD2,later\n")
    finish(start_streams())

    assert collect_column(warehouse.read(DELAYS.staged), "delay_code") == [
        "D0",
        "D1",
        "D2",
    ]
    assert [
        (row.file_name, row.record_no)
        for row in warehouse.read(DELAYS.rejected).collect()
    ] == [("1.csv", 3)]
