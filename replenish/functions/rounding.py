"""Rounding helpers for reported values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, digits: int = 0) -> Column:
    """Round to ``digits`` decimals with ties to even, as NumPy does; ``F.round`` rounds them up.

    Adding 0.0 normalises negative zero, so that reports never show ``-0.0``.
    """
    scale = 10.0**digits
    return F.rint(value * scale) / scale + 0.0


def zero_below(value: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to suppress rounding error."""
    return F.when(F.abs(value) < tolerance, 0.0).otherwise(value)
