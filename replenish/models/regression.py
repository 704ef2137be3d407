"""Per-SKU least-squares fit of trend, weekend and promotion effects in a single aggregation.

Columns are named after the regression terms: t is the day, w the weekend flag, p the promotion
strength and y the units sold. A one-letter column holds the term's sum; a two-letter column holds
n^2 times the covariance of the two terms.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.config import PROMOTIONS, Calendar
from replenish.functions.calendar import is_weekend, promo_strength
from replenish.functions.moments import WIDE_INTEGER
from replenish.functions.rounding import zero_below

# Express promotion strengths in thousandths so that every sum is an integer.
_STRENGTH_SCALE = 1000
_TERM_PAIRS = ("tt", "tw", "tp", "ww", "wp", "pp", "ty", "wy", "py")


def trend_season_regression(
    sales: DataFrame, promotions: Calendar = PROMOTIONS, min_days: int = 30
) -> DataFrame:
    """Estimate each SKU's first-day base demand, daily trend, and weekend and promotion effects.

    A term with zero variance within a SKU is excluded and its coefficient is null. If the weekend
    and promotion terms are collinear, all coefficients are null.
    """
    solved_df = _solve_normal_equations(
        _build_normal_equations(sales, promotions).filter(F.col("n_days") >= min_days)
    )
    n, trend, weekend, promo = map(F.col, ["n_days", "trend", "weekend", "promo"])
    elapsed_days_sum = F.col("t") - n * F.col("first_t")
    explained_units = (
        trend * elapsed_days_sum + weekend * F.col("w") + promo * F.col("p")
    )
    coefficients = {
        "base_units": (F.col("y") - explained_units) / n,
        "trend_per_day": trend,
        "weekend_units": F.when(F.col("ww") > 0, weekend),
        "promo_units": F.when(F.col("pp") > 0, promo * _STRENGTH_SCALE),
    }
    return solved_df.select(
        "sku_id",
        "n_days",
        *(zero_below(c, 1e-8).alias(name) for name, c in coefficients.items()),
    )


def _build_normal_equations(sales: DataFrame, promotions: Calendar) -> DataFrame:
    """Compute sums and covariances in integer arithmetic so a constant's variance is exactly 0."""
    terms_df = sales.filter(F.col("units_sold").isNotNull()).select(
        "sku_id",
        F.unix_date("date").cast("bigint").alias("t"),
        is_weekend("date").alias("w"),
        F.rint(promo_strength("date", promotions) * _STRENGTH_SCALE)
        .cast("bigint")
        .alias("p"),
        F.col("units_sold").cast("decimal(19,0)").alias("y"),
    )
    n = F.count("*")
    sums = {term: F.sum(term).cast(WIDE_INTEGER) for term in "twpy"}

    def scaled_covariance(a: str, b: str) -> Column:
        product_sum = F.sum(F.col(a) * F.col(b)).cast(WIDE_INTEGER)
        return (n * product_sum - sums[a] * sums[b]).cast("double")

    return terms_df.groupBy("sku_id").agg(
        n.alias("n_days"),
        F.min("t").alias("first_t"),
        *(total.alias(term) for term, total in sums.items()),
        *(scaled_covariance(*pair).alias(pair) for pair in _TERM_PAIRS),
    )


def _solve_normal_equations(equations_df: DataFrame) -> DataFrame:
    """Eliminate the two calendar terms, solve for the trend, then back-substitute."""
    tt, tw, tp, ww, wp, pp, ty, wy, py = map(F.col, _TERM_PAIRS)
    # A constant term has an all-zero row and column. Set its diagonal to 1 to solve without it.
    ww, pp = F.greatest(ww, F.lit(1.0)), F.greatest(pp, F.lit(1.0))
    # A SKU has too many distinct days for the trend to be collinear with the calendar terms, so
    # only this determinant can be 0.
    determinant = F.nullif(ww * pp - wp * wp, F.lit(0.0))

    def fit_calendar_terms(cov_w: Column, cov_p: Column) -> tuple[Column, Column]:
        return (pp * cov_w - wp * cov_p) / determinant, (
            ww * cov_p - wp * cov_w
        ) / determinant

    t_on_w, t_on_p = fit_calendar_terms(tw, tp)
    trend = F.try_divide(ty - t_on_w * wy - t_on_p * py, tt - t_on_w * tw - t_on_p * tp)
    weekend, promo = fit_calendar_terms(
        wy - F.col("trend") * tw, py - F.col("trend") * tp
    )
    return equations_df.withColumn("trend", trend).withColumns(
        {"weekend": weekend, "promo": promo}
    )
