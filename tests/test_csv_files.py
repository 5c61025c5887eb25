"""Tests for reading and writing CSV files on disk. The corrupt records are synthetic."""

import csv
import io
import random
from datetime import date, datetime

import pyarrow as pa
import pytest

from aeromart.loading.staging import stage_delivery
from aeromart.operators.layout import Load
from aeromart.schemas import DELAYS, PASSENGERS, Table
from aeromart.sources.csv_export import read_csv, write_csv
from tests.comparing import assert_same_rows, collect_column, collect_rows
from tests.made_up import make_arrow_table


@pytest.fixture
def tiny_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def make_fuzz_text(rng: random.Random, alphabet: str = 'ab é,"\n\\') -> str:
    return "".join(rng.choices(alphabet, k=rng.randrange(6)))


def archive(spark, feed, *record_texts: str):
    rows = [
        {"record_id": n, "file_name": "a.csv", "record_no": n, "record_text": t}
        for n, t in enumerate(record_texts)
    ]
    return spark.createDataFrame(make_arrow_table(feed.archived, rows))


def test_redelivered_booking_is_staged_only_once(spark, warehouse):
    delivery_df = archive(
        spark,
        PASSENGERS,
        "header",
        "Ada,,first" + "," * 19,
        "Ada,,second" + "," * 19,
        "short",
    )
    assert collect_column(
        stage_delivery(warehouse, PASSENGERS, delivery_df, Load(1)), "gender"
    ) == ["first"]
    assert collect_column(
        stage_delivery(warehouse, PASSENGERS, delivery_df, Load(1)), "gender"
    ) == ["first"]
    assert stage_delivery(warehouse, PASSENGERS, delivery_df, Load(2)).count() == 0
    assert warehouse.read(PASSENGERS.staged).count() == 1
    assert [
        row.record_text for row in warehouse.read_load(PASSENGERS.rejected, 1).collect()
    ] == ["short"]


def test_deliveries_without_load_number_are_deduplicated_by_content(spark, warehouse):
    first_df, second_df = (
        archive(spark, DELAYS, "header", record) for record in ("D1,Fog", "D2,Ice")
    )
    for delivery_df in (first_df, second_df, first_df):
        stage_delivery(warehouse, DELAYS, delivery_df)
    assert collect_column(warehouse.read(DELAYS.staged), "delay_code") == ["D1", "D2"]
    with pytest.raises(ValueError, match="already stored from other input"):
        stage_delivery(warehouse, DELAYS, second_df, Load(1))


def test_csv_export_round_trips_through_spark_and_csv_module(spark, tmp_path):
    table = Table(
        "sample",
        {
            "a": "string",
            "n": "double",
            "day": "date",
            "time": "timestamp_ntz",
            "b": "string",
        },
    )
    rng, alphabet = random.Random(0), 'a 𝒜,"\n\r\t\\#\ufeff\x00'
    constants = {
        "day": date(1900, 1, 1),
        "time": datetime(2024, 3, 10, 2, 30, 0, 123456),
    }
    rows = [
        {
            "a": make_fuzz_text(rng, alphabet) or None,
            "n": rng.random() * 10.0**n,
            **constants,
        }
        | {"b": make_fuzz_text(rng, alphabet) or None}
        for n in range(-300, 300)
    ]
    write_csv(
        spark.createDataFrame(pa.Table.from_pylist(rows), table.ddl).coalesce(1),
        table,
        str(tmp_path),
    )

    assert_same_rows(collect_rows(read_csv(spark, table, str(tmp_path))), rows)
    with next((tmp_path / "sample").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        assert [(r["a"], r["b"]) for r in csv.DictReader(file)] == [
            (r["a"] or "", r["b"] or "") for r in rows
        ]
