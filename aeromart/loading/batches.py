"""Split input into per-load batches, each with a fingerprint that distinguishes a rerun from new input."""

from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aeromart.session import run_in_background
from aeromart.sources.scratch import new_scratch_path
from aeromart.sources.warehouse import Source

EMPTY_FINGERPRINT = "empty"

# Cap the file size, since a load written to a single file would be staged and typed by a single task.
ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class Batch:
    """The `rows` of one load, with their fingerprint in `source`."""

    rows: DataFrame
    source: Source


def fingerprint(rows: DataFrame) -> Future[str]:
    """Compute a short content hash in the background, independent of file layout, partitioning and row order."""
    return run_in_background(
        rows.sparkSession, lambda: rows.agg(_digest(rows)).first()[0]
    )


def split_by_load(records: DataFrame) -> dict[int, Batch]:
    """Return one batch per `load_nbr`, ascending. Records are partitioned by load on disk to allow partition pruning."""
    spark = records.sparkSession
    scratch_path = new_scratch_path(records.sparkSession, "loads")
    records.write.option("maxRecordsPerFile", ROWS_PER_FILE).partitionBy(
        "load_nbr"
    ).parquet(scratch_path)
    partitioned_df = (
        spark.read.schema(records.schema).parquet(scratch_path).select(*records.columns)
    )
    fingerprints = sorted(
        partitioned_df.groupBy("load_nbr").agg(_digest(partitioned_df)).collect()
    )
    return {
        load_nbr: Batch(partitioned_df.filter(F.col("load_nbr") == load_nbr), digest)
        for load_nbr, digest in fingerprints
    }


def _digest(rows: DataFrame) -> Column:
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in rows.columns)
    return F.expr(
        f"coalesce(left(md5(string(sum(CAST(xxhash64({hash_args}) AS decimal(20))))), 16), '{EMPTY_FINGERPRINT}')"
    )
