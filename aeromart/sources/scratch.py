"""Intermediate tables stored in the cluster's shared checkpoint folder, so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from aeromart.sources.folders import make_session_folder, passing_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}

_session_folder = cache(make_session_folder)
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder. It must be configured except in local mode, which defaults to the temp folder."""
    checkpoint_folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_folder:
        return checkpoint_folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def new_scratch_path(spark: SparkSession, prefix: str, lasting: bool = False) -> str:
    """Return a unique path, deleted when its `scratch_scope` exits, or on application exit if `lasting` or unscoped."""
    scope_folder = None if lasting else _scope.get()
    return f"{scope_folder or _session_folder(spark, get_checkpoint_folder(spark))}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created in the block on exit, so that long-running applications do not exhaust storage."""
    with passing_folder(
        spark, _session_folder(spark, get_checkpoint_folder(spark))
    ) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, truncating its lineage.

    Uses Parquet rather than an RDD checkpoint so that downstream reads benefit from column pruning.
    """
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "table"))


def keeps_only_its_result(
    operator: Callable[..., DataFrame],
) -> Callable[..., DataFrame]:
    """Decorate a DataFrame operator to materialize its result and delete its intermediate scratch tables."""

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(df.sparkSession, "table")
        with scratch_scope(df.sparkSession):
            return _write_and_read_back(operator(df, *args, **kwargs), path)

    return wrapper


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.options(**NO_SUCCESS_MARKER_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
