"""Tag promotion days and measure the demand uplift from promotions and weekends."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import (
    PEAK_PROMOTIONS,
    PROMOTIONS,
    SALE_SEASON,
    YEAR_END_PROMOTIONS,
    Calendar,
)
from replenish.functions import calendar
from replenish.schemas import SKU_DAY_KEY

_LEAP_YEAR_START = datetime.date(2024, 1, 1)


def tag_promo_days(
    sales: DataFrame,
    sale_season: Calendar = SALE_SEASON,
    promotions: Calendar = PROMOTIONS,
) -> DataFrame:
    """Tag each sales row with its sale-season flag and promotion strength."""
    return sales.select(
        *SKU_DAY_KEY,
        "units_sold",
        calendar.is_sale_season("date", sale_season).alias("is_sale_season"),
        calendar.promo_strength("date", promotions).alias("promo_strength"),
    )


def tag_campaigns(sales: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Tag each sales row with the number of matching ``campaigns`` and the strongest match.

    Campaigns are first aggregated to one row per category and day of the year, so the range join
    becomes an equi-join that cannot fan out sales rows. Storewide campaigns aggregate to at most
    366 rows and are broadcast.
    """
    strength = F.coalesce("strength", F.lit(0.0))
    candidate = F.struct(
        (-strength).alias("place"), "promo_id", strength.alias("strength")
    )
    daily_campaigns = (
        _explode_campaign_days(campaigns)
        .groupBy("category", "mmdd")
        .agg(
            F.struct(F.count("*").alias("n"), F.min(candidate).alias("best")).alias(
                "own"
            )
        )
    )
    storewide_campaigns = daily_campaigns.filter("category IS NULL").select(
        "mmdd", F.col("own").alias("shop")
    )
    joined = (
        sales.withColumn("mmdd", calendar.month_day("date"))
        .join(F.broadcast(storewide_campaigns), "mmdd", "left")
        .join(daily_campaigns, ["category", "mmdd"], "left")
    )
    strongest_campaign = F.least("shop.best", "own.best")
    return joined.select(
        *sales.columns,
        (F.zeroifnull("shop.n") + F.zeroifnull("own.n")).alias("n_campaigns"),
        strongest_campaign["promo_id"].alias("promo_id"),
        F.zeroifnull(strongest_campaign["strength"]).alias("promo_strength"),
    )


def campaign_lift(
    sales: DataFrame, campaigns: DataFrame, sale_season: Calendar = SALE_SEASON
) -> DataFrame:
    """Compute sales lift per campaign and category against the same SKUs' non-campaign baseline.

    A day counts toward every campaign that covers it. Its baseline is the SKU's mean on
    non-campaign days of the same type: weekday or weekend, inside or outside the sale season.
    ``lift`` uses only the ``n_compared`` SKU-days that have a baseline, and is null unless the
    baseline total is positive. Sales with a null category form a separate group.
    """
    units = F.col("units_sold")
    day_type_keys = [
        calendar.is_weekend("date"),
        calendar.in_calendar("date", sale_season),
    ]
    baseline = F.avg(F.when(F.col("n_campaigns") == 0, units))
    aggregations = {
        "n_sku_days": F.count("*"),
        "units_sold": F.sum(units),
        "n_compared": F.count("usual"),
        "usual_units": F.sum("usual"),
        "compared_units": F.sum(F.when(F.col("usual").isNotNull(), units)),
    }
    # Pre-aggregate by category and day of the year before overlapping campaigns fan out the rows.
    daily_totals = (
        tag_campaigns(sales.filter(units.isNotNull()), campaigns)
        .withColumn(
            "usual", baseline.over(Window.partitionBy("sku_id", *day_type_keys))
        )
        .groupBy("category", calendar.month_day("date").alias("mmdd"))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )
    # Join each day to its category's campaigns and to storewide ones, whose category is null.
    scope = F.array("category")
    scopes = F.array_distinct(F.array(scope, F.array(F.lit(None))))
    campaign_days = _explode_campaign_days(campaigns).select(
        "promo_id", scope.alias("scope"), "mmdd"
    )
    joined = daily_totals.withColumn("scope", F.explode(scopes)).join(
        campaign_days, ["scope", "mmdd"]
    )
    campaign_totals = joined.groupBy("promo_id", "category").agg(
        *(F.sum(name).alias(name) for name in aggregations)
    )
    lift = F.when(
        F.col("usual_units") > 0, F.col("compared_units") / F.col("usual_units")
    )
    return campaign_totals.withColumn("lift", lift).drop("compared_units")


def seasonal_uplift(
    sales: DataFrame,
    peak: Calendar = PEAK_PROMOTIONS,
    year_end: Calendar = YEAR_END_PROMOTIONS,
) -> DataFrame:
    """Compute per-SKU ratios of weekend, peak and year-end mean units to the ordinary-day mean."""
    day_type = (
        F.when(calendar.in_calendar("date", peak), "peak")
        .when(calendar.in_calendar("date", year_end), "year_end")
        .when(calendar.is_weekend("date") == 1, "weekend")
        .otherwise("ordinary")
    )

    def get_mean_units(name: str) -> Column:
        return F.avg(F.when(F.col("kind") == name, F.col("units_sold")))

    baseline = get_mean_units("ordinary")
    uplifts = [
        F.when(baseline > 0, get_mean_units(name) / baseline).alias(f"{name}_uplift")
        for name in ("weekend", "peak", "year_end")
    ]
    by_sku = sales.withColumn("kind", day_type).groupBy("sku_id")
    return by_sku.agg(baseline.alias("ordinary_mean"), *uplifts)


def _explode_campaign_days(campaigns: DataFrame) -> DataFrame:
    """Explode each campaign into one row per day of the year (``mmdd``) on which it is active."""
    day = F.date_add(F.lit(_LEAP_YEAR_START), "offset")
    is_active = calendar.in_yearly_range(
        F.col("mmdd"), F.col("start_mmdd"), F.col("end_mmdd")
    )
    exploded = campaigns.withColumn("offset", calendar.day_offsets(366))
    return exploded.withColumn("mmdd", calendar.month_day(day)).filter(is_active)
