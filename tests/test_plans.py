"""Tests for physical plans: scans, shuffles and the distribution of rows across tasks."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aeromart.jobs import inputs
from aeromart.operators.joins import salted_join
from aeromart.operators.layout import Load
from aeromart.operators.ordered import with_row_number

ROW_COUNT = 30_000


def get_physical_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.fixture
def one_hot_key(spark):
    """Yield a DataFrame with two thirds of its rows on one key, with auto-broadcast and AQE coalescing disabled."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
    }
    original_conf = {name: spark.conf.get(name) for name in conf_overrides}
    for name, value in conf_overrides.items():
        spark.conf.set(name, value)
    yield spark.range(ROW_COUNT).selectExpr(
        "id AS record_id", "if(id % 3 = 0, id, -1) AS key"
    )
    for name, value in original_conf.items():
        spark.conf.set(name, value)


def max_rows_per_task(df) -> int:
    partition_ids = df.withColumn("task", F.spark_partition_id()).toArrow()["task"]
    return max(Counter(partition_ids.to_pylist()).values())


@pytest.mark.parametrize("group", [["key"], []])
def test_row_numbering_distributes_hot_group_across_partitions(one_hot_key, group):
    assert (
        max_rows_per_task(with_row_number(one_hot_key, group, ["record_id"], "n"))
        < ROW_COUNT / 8
    )


def test_salted_join_distributes_hot_key_across_partitions(one_hot_key):
    key_counts_df = one_hot_key.groupBy("key").count()
    assert (
        max_rows_per_task(one_hot_key.join(key_counts_df, "key")) >= ROW_COUNT * 2 / 3
    )
    assert (
        max_rows_per_task(salted_join(one_hot_key, key_counts_df, ["key"]))
        < ROW_COUNT / 8
    )


def test_bookings_are_deduplicated_map_side_before_single_shuffle(spark, data):
    plan = get_physical_plan(inputs.bookings(spark, data("sf0.001")))
    assert re.search(r"row_number\(\), 1, Partial", plan)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1


@pytest.mark.parametrize("dimension", [inputs.dim_flight, inputs.dim_operations])
def test_flight_and_operations_dimensions_need_no_shuffle(spark, data, dimension):
    assert not re.search(
        r"\(\d+\) Exchange",
        get_physical_plan(dimension(spark, data("sf0.001"), Load())),
    )
