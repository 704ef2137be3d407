"""Means and standard deviations of unit counts, computed from exact integer sums.

Floating-point running variances depend on row order and partitioning, so a constant series can
get a tiny non-zero standard deviation and ties can round nondeterministically. Integer sums have
neither problem. They can also be added across groups and subtracted as prefix sums, which makes
the cost of a rolling window independent of its size.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER = "decimal(38,0)"

# Squares of values below this bound fit a BIGINT even when summed over every possible date.
_SMALL_VALUE_LIMIT = 2**20


class Moments(NamedTuple):
    """Count, sum and sum of squares of one SKU's integer values, as column expressions.

    Decimal arithmetic is slow, so it is only used to square the rare large values. Their squares
    are summed in ``large_squares``, which is null if there are none.
    """

    n: Column
    total: Column
    squares: Column
    large_squares: Column

    @classmethod
    def of(cls, units: Column) -> "Moments":
        """Build aggregates over the non-null ``units`` of a group or window frame."""
        is_small = units.between(-_SMALL_VALUE_LIMIT, _SMALL_VALUE_LIMIT)
        decimal_units = units.cast("decimal(19,0)")
        return cls(
            F.count(units),
            F.sum(units),
            F.sum(F.when(is_small, units.cast("bigint") * units).otherwise(0)),
            F.sum(F.when(~is_small, decimal_units * decimal_units)),
        )

    @classmethod
    def carried(cls, suffix: int | str = "") -> "Moments":
        """Reference the moment columns that an earlier step selected with ``as_columns``."""
        return cls(*(F.col(f"_{field}{suffix}") for field in cls._fields))

    def as_columns(self, suffix: int | str = "") -> list[Column]:
        """Alias the moments as intermediate columns for use in a later step.

        This is required for window functions, which Spark otherwise re-evaluates per reference.
        """
        return [
            expr.alias(f"_{field}{suffix}") for field, expr in zip(self._fields, self)
        ]

    def map(self, func: Callable[[Column], Column]) -> "Moments":
        return Moments(*(func(expr) for expr in self))

    def pooled(self) -> "Moments":
        """Build aggregates that combine the moments of any number of SKUs."""
        squares = self.squares + F.zeroifnull(self.large_squares)
        return Moments(F.sum(self.n), F.sum(self.total), F.lit(0), F.sum(squares))

    @property
    def mean(self) -> Column:
        """The mean, or null if there are no values."""
        return F.try_divide(self.total, self.n)

    @property
    def std(self) -> Column:
        """The sample standard deviation, or null if there are fewer than two values."""
        # Centre the sum of squares on the integer part of the mean first. The large terms then
        # cancel in exact arithmetic, which avoids catastrophic cancellation in floating point.
        int_mean = F.call_function("div", self.total, self.n)
        remainder = self.total % self.n
        shift_factor = self.total + remainder
        centred_decimal = (
            self.large_squares
            + self.squares
            - int_mean.cast("decimal(19,0)") * shift_factor
        )
        centred_squares = F.coalesce(
            centred_decimal.cast("double"), self.squares - int_mean * shift_factor
        )
        n = self.n.cast("double")
        return F.when(
            n > 1, F.sqrt((n * centred_squares - F.pow(remainder, 2)) / (n * (n - 1)))
        )
