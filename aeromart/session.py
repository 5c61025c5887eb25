"""SparkSession setup for the CLI and helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import suppress
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Loads run many similar plans, so a shared class loader and a larger codegen cache avoid recompiling generated code.
# The other settings skip plan descriptions and call site capture, which batch runs do not need.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library requires no specific settings, so any other session also works."""
    builder = SparkSession.builder.appName("aeromart").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def derive_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Create a session on the same SparkContext with config overrides, leaving the original session unchanged."""
    new_session = spark.newSession()
    for name, value in {
        **spark.conf.getAll,
        **overrides,
    }.items() - new_session.conf.getAll.items():
        # Application-wide configs cannot be set at runtime; the new session already shares them.
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    return new_session


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent actions concurrently on the cluster and return their results in order.

    All actions run to completion even if some fail; the first failure is then raised.
    """
    futures = [run_in_background(spark, action) for action in actions]
    wait(futures)
    return [future.result() for future in futures]


def run_in_background(
    spark: SparkSession, action: Callable[[], Result]
) -> Future[Result]:
    """Run an action in a background thread and return its future."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
    pool.shutdown(wait=False)
    return future
