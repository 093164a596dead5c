"""Helpers for comparing and filtering floating-point numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    pmod,
    shiftrightunsigned,
    signum,
    when,
    xxhash64,
)

# Computed scores are compared at nine decimal places, so that summation order never breaks a tie.
COMPARISON_SCALE = 1e9


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinities with null so that aggregates skip them."""
    return when(is_finite(value), as_column(value))


def nine_decimals(value: Column | str) -> Column:
    """Round to nine decimal places, half away from zero, like ``round`` but without its slow decimal arithmetic."""
    value = as_column(value)
    rounded = (value * COMPARISON_SCALE + signum(value) / 2).try_cast(
        "bigint"
    ) / COMPARISON_SCALE
    return when(F.abs(value) < COMPARISON_SCALE, rounded).otherwise(value)


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a uniform value in [0, 1) that is stable across task retries."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / 2.0**53


def hash_bucket(value: Column | str, n_buckets: Column | int) -> Column:
    """Hash the value to a uniformly distributed bucket index in ``[0, n_buckets)``."""
    return pmod(xxhash64(value), lit(n_buckets)).cast("int")
