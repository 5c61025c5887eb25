"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from aeromart.operators.graphs import connected_components
from aeromart.operators.joins import fits_broadcast, salted_join
from aeromart.sources.scratch import materialize


class AliasedTable:
    """An input DataFrame with its columns aliased to avoid name collisions with an operator's working columns."""

    def __init__(self, table: DataFrame):
        self._names = table.columns
        self.slots = [f"_carried_{i}" for i in range(len(self._names))]
        self.rows = table.toDF(*self.slots)

    def slot(self, name: str) -> str:
        """Return the internal alias of an input column."""
        return self.slots[self._names.index(name)]

    def restore(self, df: DataFrame, *added: str) -> DataFrame:
        """Restore the original column names and append the `added` columns, which replace any with the same name."""
        original = (
            F.col(alias).alias(name)
            for alias, name in zip(self.slots, self._names)
            if name.lower() not in added
        )
        return df.select(*original, *added)


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if it is small enough.

    Otherwise the join falls back to a shuffle, with the same result.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def sorted_array_literal(df: DataFrame) -> Column:
    """Collect a bounded number of rows, such as range boundaries, into a sorted array literal of structs."""
    json_rows = ",".join(
        row[0] for row in df.select(F.to_json(F.struct("*"))).collect()
    )
    return F.sort_array(F.from_json(F.lit(f"[{json_rows}]"), ArrayType(df.schema)))


def search_sorted(boundaries: Column, key: Column) -> Column:
    """Count the elements of a sorted array that are less than or equal to `key`, using binary search."""
    exponents = F.sequence(
        F.floor(F.log2(F.size(boundaries) + 1)).cast("int"), F.lit(0)
    )

    def advance(position: Column, exponent: Column) -> Column:
        candidate = position + F.call_function("shiftleft", F.lit(1), exponent)
        return F.when(F.get(boundaries, candidate - 1) <= key, candidate).otherwise(
            position
        )

    return F.aggregate(exponents, F.lit(0), advance)


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `root` and `component_id` (minimum id) of each node's connected component.

    Expects materialized (`node`, `id`) rows and (`a`, `b`) edges.
    """
    labeled = nodes.join(connected_components(edges), "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    labeled = materialize(labeled)
    component_ids = labeled.groupBy("root").agg(F.min("id").alias("component_id"))
    return salted_join(labeled, component_ids, ["root"], spread_by=["node"])
