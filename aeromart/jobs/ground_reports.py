"""Reports on ground operations."""

from pyspark.sql import DataFrame, SparkSession

from aeromart.jobs import inputs
from aeromart.operators.layout import Load
from aeromart.plans import ground
from aeromart.sources.warehouse import Warehouse


def operations_summary(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the ground dashboard table: operations, flights and contacts by airport and type, with subtotals."""
    summary_df = ground.summary(inputs.dim_operations(spark, data_dir, Load()))
    return Warehouse.at(spark, warehouse_dir).publish("operations_summary", summary_df)


def match_operations_to_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each operation to its flight's next departure from the same airport within six hours."""
    return ground.with_next_departure(
        inputs.read_distinct_operations(spark, data_dir),
        inputs.departures(spark, data_dir),
    )


def ground_handling_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and 90th percentile of ground handling time per departure, by airport and status."""
    return ground.compute_handling_times(
        match_operations_to_departures(spark, data_dir)
    )


def operator_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each ground worker's operations into shifts, splitting on gaps of more than four hours."""
    return ground.sessionize_shifts(inputs.read_distinct_operations(spark, data_dir))
