"""Helpers for conforming DataFrames to table schemas: column order, types and audit columns."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeromart.functions.times import timestamp_ntz_literal, utc_now
from aeromart.schemas import Table


@dataclass(frozen=True)
class Load:
    """A load's number and timestamp. The timestamp is captured once so that retried tasks write the same value."""

    number: int = 1
    time: datetime = field(default_factory=utc_now)


def with_audit_columns(
    df: DataFrame, load: Load, source: str | None = None
) -> DataFrame:
    """Add the load number and timestamp and, for dimensions, the source name."""
    audited = df.withColumns(
        {
            "etl_load_nbr": F.lit(load.number),
            "etl_loaded_date": timestamp_ntz_literal(load.time),
        }
    )
    return (
        audited if source is None else audited.withColumn("filename_txt", F.lit(source))
    )


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select the table's columns in schema order and cast them to its types. A missing column raises an error."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in table.columns.items()
        )
    )


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column through `explode` so that Spark does not inline its expression into later filters."""
    return df.withColumn(name, F.explode(F.array(value)))


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Create a DataFrame with the table's schema that the optimizer knows is empty, so joins with it are pruned."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in table.columns.items()
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def literal_struct_array(rows: Iterable[Sequence], schema: Mapping[str, str]) -> Column:
    """Build a literal array of structs with the given schema from a few JSON-serializable rows."""
    rows_json = F.lit(json.dumps([dict(zip(schema, row)) for row in rows]))
    fields = ", ".join(f"`{name}`: {dtype}" for name, dtype in schema.items())
    return F.from_json(rows_json, f"array<struct<{fields}>>")


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame using `literal_struct_array`. Unlike `createDataFrame`, this starts no Python workers."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_struct_array(rows, schema))
    )
