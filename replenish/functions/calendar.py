"""Calendar columns: weekdays, date parts and yearly promotions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from replenish.config import PROMOTIONS, SALE_SEASON, Calendar

WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def day_of_week(date: Column | str) -> Column:
    """Return the weekday index, where Monday is 0 and Sunday is 6."""
    return F.weekday(date)


def is_weekend(date: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (day_of_week(date) >= 5).cast("int")


def get_weekday_name(weekday_index: Column) -> Column:
    """Return the English name for a ``day_of_week`` index."""
    return F.lit(list(WEEKDAY_NAMES))[weekday_index]


def weekday_name(date: Column | str) -> Column:
    """Return the date's English weekday name, regardless of session locale and time zone."""
    return get_weekday_name(day_of_week(date))


def date_parts(date: Column | str) -> dict[str, Column]:
    """Return the 1-based ``day_of_month``, ``month`` and ``day_of_year`` columns."""
    return {
        "day_of_month": F.dayofmonth(date),
        "month": F.month(date),
        "day_of_year": F.dayofyear(date),
    }


def month_day(date: Column | str) -> Column:
    """Return month * 100 + day. Unlike the day of the year, it does not shift in leap years."""
    return F.month(date) * 100 + F.dayofmonth(date)


def in_yearly_range(mmdd: Column, start: Column | int, end: Column | int) -> Column:
    """Check whether ``mmdd`` is in ``[start, end]``, wrapping at year end if ``start > end``."""
    on_or_after_start = mmdd >= start
    on_or_before_end = mmdd <= end
    return F.when(F.lit(start <= end), on_or_after_start & on_or_before_end).otherwise(
        on_or_after_start | on_or_before_end
    )


def in_calendar(date: Column | str, calendar: Calendar) -> Column:
    """Check whether any promotion in ``calendar`` is active on the date."""
    mmdd, is_active = month_day(date), F.lit(False)
    for promotion in calendar:
        is_active |= in_yearly_range(mmdd, promotion.start_mmdd, promotion.end_mmdd)
    return is_active


def is_sale_season(date: Column | str, calendar: Calendar = SALE_SEASON) -> Column:
    """Return 1 during the sale season, otherwise 0."""
    return in_calendar(date, calendar).cast("int")


def promo_strength(date: Column | str, calendar: Calendar = PROMOTIONS) -> Column:
    """Return the maximum strength of the promotions active on the date, or 0 if there are none."""
    mmdd, strength = month_day(date), F.lit(0.0)
    for promotion in sorted(calendar, key=lambda p: p.strength):
        is_active = in_yearly_range(mmdd, promotion.start_mmdd, promotion.end_mmdd)
        strength = F.when(is_active, float(promotion.strength)).otherwise(strength)
    return strength


def calendar_features(
    date: Column | str, sale_season: Calendar = SALE_SEASON
) -> dict[str, Column]:
    """Return the six calendar features in model order, for use with ``withColumns``."""
    return {
        "day_of_week": day_of_week(date),
        "is_weekend": is_weekend(date),
        **date_parts(date),
        "is_sale_season": is_sale_season(date, sale_season),
    }


def day_offsets(n_days: Column | int) -> Column:
    """Explode each row into one row per day, with offsets from 0 to ``n_days`` - 1."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_days - 1), F.lit(1)))
