"""Checks and arithmetic on dense vectors, stored as ``array<float>``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, desc, expr, lit, zip_with

from shardloom.functions import ColumnOrName

SCORE_DECIMALS = 6


def vector_validation_error(vector: str, dimension: int) -> Column:
    """Return an error code, or null if the vector has ``dimension`` components, all finite."""
    # array_contains returns null rather than false if there is no match and an element is null.
    # NaN sorts above infinity, so the array_max check catches both.
    return expr(f"""CASE WHEN {vector} IS NULL THEN 'missing'
                 WHEN size({vector}) != {dimension} THEN 'wrong_length'
                 WHEN array_contains({vector}, float('nan')) IS NULL THEN 'null_component'
                 WHEN array_max({vector}) >= float('inf') OR array_min({vector}) = float('-inf')
                 THEN 'not_finite' END""")


def inner_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Compute the inner product of two vectors in double precision."""
    products = zip_with(left, right, lambda x, y: x.cast("double") * y)
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def rounded_desc(score: str, decimals: int | None = SCORE_DECIMALS) -> Column:
    """Return a descending sort expression on the score rounded to ``decimals`` places.

    Floating-point sums depend on summation order. Rounding off the last digits lets a
    tie-breaker order equal scores deterministically, regardless of partitioning.
    """
    return (
        desc(score)
        if decimals is None
        else expr(f"rint({score} * 1e{decimals})").desc()
    )
