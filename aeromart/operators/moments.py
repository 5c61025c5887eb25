"""Sums of products: the sufficient statistics for a linear fit, computed in one pass."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot_product(left: Column, right: Column) -> Column:
    """Return the dot product of two array columns."""
    return F.aggregate(
        F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda acc, x: acc + x
    )


def cross_products(values: Sequence[str]) -> Column:
    """Aggregate SQL expressions into the lower triangle of their Gram matrix (summed pairwise products), row by row."""
    row_exprs = (
        ", ".join(f"sum(({a}) * ({b}))" for b in values[: i + 1])
        for i, a in enumerate(values)
    )
    return F.array(*(F.expr(f"array({row_expr})") for row_expr in row_exprs))


def to_symmetric_matrix(
    lower_triangle: Sequence[Sequence[float | None]],
) -> list[list[float]]:
    """Expand a `cross_products` result into a full symmetric matrix, replacing null sums (empty input) with zero."""
    size = len(lower_triangle)
    return [
        [lower_triangle[max(i, j)][min(i, j)] or 0 for j in range(size)]
        for i in range(size)
    ]
