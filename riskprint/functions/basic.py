"""General-purpose helpers for building column expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    date_format,
    forall,
    from_json,
    isnull,
    lit,
    shiftrightunsigned,
    transform,
    try_divide,
    xxhash64,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it.

    Lambdas nested in ``func`` must not reference the bound value: Spark 4.1 fails to resolve a variable
    captured by a nested lambda when the result is passed to a Python UDF.
    """
    return transform(array(value), func)[0]


def array_literal(values: Iterable[float], element_type: str) -> Column:
    """Build a constant array of any length, passed to Spark as a single JSON literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    value = as_column(value)
    return (value > -math.inf) & (value < math.inf)


def is_finite_array(values: ColumnOrName, length: int) -> Column:
    """Check that an array has exactly ``length`` elements and that all of them are finite."""
    return coalesce(
        (array_size(values) == length) & forall(values, is_finite), lit(False)
    )


def array_sum(values: ColumnOrName) -> Column:
    """Sum an array's elements from left to right as a double."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(value: ColumnOrName) -> Column:
    """Aggregate function: sum a group's values, returning 0 instead of null if there are none."""
    return coalesce(F.sum(value), lit(0))


def deterministic_uniform(*keys: ColumnOrName) -> Column:
    """Hash ``keys`` to a uniform value in [0, 1), so that task retries produce the same result."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(1 << 53)


def row_hash(seed: int, columns: Iterable[str]) -> Column:
    """Compute a 64-bit hash of the columns. Spark's hash skips nulls, so null indicators are hashed too."""
    return xxhash64(
        lit(seed), *(expr for name in columns for expr in (col(name), isnull(name)))
    )


def is_before(timestamp: ColumnOrName, cutoff: date) -> Column:
    """Check whether a ``timestamp_ntz`` is before the start of ``cutoff``, regardless of the session time zone."""
    return as_column(timestamp) < lit(cutoff.isoformat()).cast("timestamp_ntz")


def day_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return date_format(day_of(timestamp), "yyyy-MM")
