"""Helpers for comparing job results with their reference SQL, run in DuckDB."""

import math

import duckdb
import pyarrow as pa

from aeromart.jobs.statements import build_statement
from aeromart.schemas import FEEDS, TICKETS


def query_duckdb(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in (
            TICKETS.received,
            *(table for feed in FEEDS for table in (feed.received, feed.archived)),
        ):
            connection.read_parquet(f"{data_dir}/{table.name}.parquet").create_view(
                table.name
            )
        return pa.table(connection.sql(sql))


def run_reference_sql(data_dir: str, name: str) -> list[dict]:
    """Run a job's reference SQL in DuckDB and return the rows as dicts."""
    return query_duckdb(data_dir, build_statement(name)).to_pylist()


def collect_rows(df) -> list[dict]:
    """Collect a DataFrame's rows as dicts, excluding the load timestamp."""
    return df.drop("etl_loaded_date").toArrow().to_pylist()


def collect_column(df, name: str, order: str = "record_id") -> list:
    return [row[name] for row in sorted(collect_rows(df), key=lambda row: row[order])]


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 tolerance for floats."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert all(
            _values_equal(actual_row[name], expected_row[name]) for name in actual_row
        ), f"{actual_row} != {expected_row}"


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    return [repr(v) if not isinstance(v, float) else "" for v in values], [
        v for v in values if isinstance(v, float)
    ]


def _values_equal(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return type(actual) is type(expected) and actual == expected
