"""Arithmetic on short fixed-length vector columns, unrolled per element so that Spark can use code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_max, array_min, expr, sqrt


def dot(left_col: str, right_col: str, size: int) -> Column:
    return expr(
        " + ".join(f"`{left_col}`[{i}] * `{right_col}`[{i}]" for i in range(size))
    )


def norm(vector_col: str, size: int) -> Column:
    return sqrt(dot(vector_col, vector_col, size))


def distance(left_col: str, right_col: str, size: int) -> Column:
    return sqrt(
        expr(
            " + ".join(
                f"pow(`{left_col}`[{i}] - `{right_col}`[{i}], 2)" for i in range(size)
            )
        )
    )


def is_nonzero(vector_col: str) -> Column:
    return (array_max(vector_col) != 0) | (array_min(vector_col) != 0)


def mean_vector(vector_col: str, size: int) -> Column:
    """Aggregate function: compute the element-wise mean of a group's vectors using map-side partial sums."""
    return array(*(expr(f"sum(`{vector_col}`[{i}]) / count(*)") for i in range(size)))
