"""Demand profiling: trends, weekday patterns, category and monthly summaries, and outliers."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.functions.calendar import (
    day_of_week,
    day_offsets,
    is_sale_season,
    get_weekday_name,
)
from replenish.functions.moments import WIDE_INTEGER, Moments
from replenish.functions.rounding import round_half_even
from replenish.operators.features import with_previous_moments
from replenish.operators.panel import series_window
from replenish.scaling import running_totals
from replenish.schemas import SKU_DAY_KEY


class DemandProfile(NamedTuple):
    trend: DataFrame
    weekdays: DataFrame
    categories: DataFrame


def demand_profile(sales: DataFrame) -> DemandProfile:
    """Build the trend, weekday and category tables for exploratory analysis."""
    weekdays = complete_weekdays(weekday_profile(sales))
    return DemandProfile(demand_trend(sales), weekdays, category_summary(sales))


def demand_trend(sales: DataFrame, window: int = 7) -> DataFrame:
    """Compute a trailing mean over ``window`` rows; null unless that many have non-null units."""
    frame = series_window().rowsBetween(1 - window, 0)
    is_full_window = F.count("units_sold").over(frame) == window
    trend = F.when(is_full_window, F.sum("units_sold").over(frame) / window)
    return sales.select(*SKU_DAY_KEY, "units_sold", trend.alias(f"trend_{window}"))


def weekday_profile(sales: DataFrame) -> DataFrame:
    """Compute mean units for each SKU and weekday present in ``sales``."""
    return sales.groupBy("sku_id", day_of_week("date").alias("day_of_week")).agg(
        F.count("units_sold").alias("n_days"), F.avg("units_sold").alias("avg_units")
    )


def complete_weekdays(profile: DataFrame) -> DataFrame:
    """Expand a ``weekday_profile`` to seven named days per SKU; missing days get a null mean."""
    weekday_map = _collect_weekday_map(F.struct("n_days", "avg_units"))
    day_stats = F.col("week")[F.col("day_of_week")]
    return _explode_weekdays(
        profile.groupBy("sku_id").agg(weekday_map.alias("week"))
    ).select(
        "sku_id",
        "day_of_week",
        "weekday_name",
        F.zeroifnull(day_stats["n_days"]).alias("n_days"),
        day_stats["avg_units"].alias("avg_units"),
    )


def weekday_pivot(profile: DataFrame, skus: Sequence[str]) -> DataFrame:
    """Pivot mean units to one row per weekday and one column per SKU in ``skus``."""
    weekday_maps = [
        _collect_weekday_map(F.col("avg_units"), F.col("sku_id") == sku) for sku in skus
    ]
    aggregated = profile.filter(F.col("sku_id").isin(*skus)).agg(
        F.array(*weekday_maps).alias("weeks")
    )
    means = [
        F.col("weeks")[i][F.col("day_of_week")].alias(sku) for i, sku in enumerate(skus)
    ]
    return _explode_weekdays(aggregated).select("day_of_week", "weekday_name", *means)


def best_seller_weekdays(sales: DataFrame, top_n: int = 3) -> DataFrame:
    """Pivot the mean units of the ``top_n`` SKUs by volume to one row per weekday."""
    weekday_stats = (
        sales.filter(F.col("units_sold").isNotNull())
        .groupBy("sku_id", day_of_week("date").alias("day_of_week"))
        .agg(F.sum("units_sold").alias("units"), F.avg("units_sold").alias("avg_units"))
    )
    sku_stats = weekday_stats.groupBy("sku_id").agg(
        (-F.sum("units")).alias("place"),
        _collect_weekday_map(F.col("avg_units")).alias("week"),
    )
    sorted_skus = F.array_sort(
        F.collect_list(F.struct(F.struct("place", "sku_id").alias("rank"), "week")),
        lambda a, b: F.when(a["rank"] < b["rank"], -1).otherwise(1),
    )
    top_skus = (
        sku_stats.orderBy("place", "sku_id").limit(top_n).agg(sorted_skus.alias("best"))
    )
    columns = []
    for rank in range(1, top_n + 1):
        sku = F.get("best", rank - 1)
        columns.append(sku["rank"]["sku_id"].alias(f"sku_{rank}"))
        columns.append(sku["week"][F.col("day_of_week")].alias(f"avg_units_{rank}"))
    return _explode_weekdays(top_skus).select("day_of_week", "weekday_name", *columns)


def category_summary(sales: DataFrame) -> DataFrame:
    """Compute the mean, standard deviation and sum of SKU-day units per category over all input."""
    sku_moments = (
        sales.filter(F.col("category").isNotNull())
        .groupBy("category", "sku_id")
        .agg(*Moments.of(F.col("units_sold")).as_columns())
    )
    moments = Moments.carried().pooled()
    return sku_moments.groupBy("category").agg(
        round_half_even(moments.mean, 1).alias("avg_daily_units"),
        round_half_even(moments.std, 1).alias("std_dev"),
        F.zeroifnull(moments.total).alias("total_units_2yr"),
    )


def category_trend(sales: DataFrame, window: int = 7) -> DataFrame:
    """Compute daily units per category and their trailing mean over ``window`` calendar days."""
    daily_totals = (
        sales.filter("category IS NOT NULL AND units_sold IS NOT NULL")
        .groupBy("category", "date")
        .agg(F.count("*").alias("n_skus"), F.sum("units_sold").alias("total_units"))
        .withColumn("day", F.unix_date("date"))
    )
    category_window = Window.partitionBy("category").orderBy("day")
    is_full_window = F.col("day") - F.min("day").over(category_window) >= window - 1
    trend = (
        F.sum("total_units").over(category_window.rangeBetween(1 - window, 0)) / window
    )
    return daily_totals.withColumn(
        f"trend_{window}", F.when(is_full_window, trend)
    ).drop("day")


def demand_rollup(sales: DataFrame) -> DataFrame:
    """Roll up monthly units by SKU, by category and in total, with year-over-year growth."""
    monthly_sales = (
        sales.filter(F.col("units_sold").isNotNull())
        .groupBy("sku_id", "category", F.trunc("date", "month").alias("month_start"))
        .agg(F.count("*").alias("n_rows"), F.sum("units_sold").alias("total_units"))
        .withColumnRenamed("sku_id", "sku")
        .withColumn("total", F.lit("all"))
    )
    id_columns = ["month_start", "n_rows", "total_units"]
    rollup = (
        monthly_sales.unpivot(
            id_columns, ["sku", "category", "total"], "rollup_level", "member"
        )
        .filter(F.col("member").isNotNull())
        .groupBy("rollup_level", "member", "month_start")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("total_units").alias("total_units"))
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    member_window = Window.partitionBy("rollup_level", "member").orderBy(month_index)
    prior_year_units = F.max("total_units").over(member_window.rangeBetween(-12, -12))
    yoy_growth = F.when(
        F.col("year_ago") > 0, F.col("total_units") / F.col("year_ago") - 1
    )
    with_prior_year = rollup.withColumn("year_ago", prior_year_units)
    return with_prior_year.withColumn("yoy_growth", yoy_growth).drop("year_ago")


def demand_spikes(
    sales: DataFrame, window: int = 30, z_threshold: int = 3
) -> DataFrame:
    """Find days over ``z_threshold`` standard deviations from the prior ``window`` rows' mean."""
    full_windows = with_previous_moments(sales, [window]).filter(
        Moments.carried(window).n == window
    )
    moments = Moments.carried(window)._replace(n=F.lit(window))
    units = F.col("units_sold")
    # Floating point is accurate enough for most rows. Borderline rows use exact integer arithmetic,
    # with both sides of |units - mean| > z_threshold * std squared and denominators cleared.
    margin = F.abs(units - moments.mean) - z_threshold * moments.std
    is_borderline = F.abs(margin) < 1e-9 * (F.abs(units) + F.abs(moments.mean))
    scaled_diff = units.cast("decimal(19,0)") * window - moments.total
    scaled_squares = F.try_multiply(
        moments.squares + F.zeroifnull(moments.large_squares), F.lit(window)
    )
    scaled_variance = (
        scaled_squares - moments.total.cast("decimal(19,0)") * moments.total
    )
    bound = F.try_multiply(scaled_variance, F.lit(z_threshold**2 * window))
    exceeds_exact_bound = (
        F.try_multiply(scaled_diff * (window - 1), scaled_diff) > bound
    )
    is_spike = F.coalesce(F.when(is_borderline, exceeds_exact_bound), margin > 0)
    return full_windows.filter(is_spike).select(
        *SKU_DAY_KEY,
        "units_sold",
        moments.mean.alias(f"roll_mean_{window}"),
        moments.std.alias(f"roll_std_{window}"),
        F.when(scaled_diff > 0, "up").otherwise("down").alias("direction"),
        is_sale_season("date").alias("is_sale_season"),
    )


def volume_ranking(
    sales: DataFrame, class_thresholds_pct: tuple[int, int] = (80, 95)
) -> DataFrame:
    """Rank SKUs by volume and compute each one's ABC class and coefficient of variation."""
    moments = Moments.of(F.col("units_sold"))
    units = F.col("total_units")
    sku_stats = sales.groupBy("sku_id").agg(
        moments.total.alias("total_units"),
        F.try_divide(moments.std, moments.mean).alias("variability"),
    )
    sum_columns = {"sales_rank": F.lit(1), "upto": units.cast(WIDE_INTEGER)}
    ranked = running_totals(
        sku_stats.filter(units > 0), [units.desc(), "sku_id"], sum_columns
    )
    scaled_prior_units = (F.col("upto") - units) * 100
    grand_total = F.col("upto_overall")
    a_threshold, b_threshold = (grand_total * pct for pct in class_thresholds_pct)
    volume_class = (
        F.when(scaled_prior_units < a_threshold, "A")
        .when(scaled_prior_units < b_threshold, "B")
        .otherwise("C")
    )
    return ranked.select(
        "sku_id",
        "total_units",
        "sales_rank",
        (F.col("upto").cast("double") / grand_total).alias("cumulative_share"),
        volume_class.alias("volume_class"),
        "variability",
    )


def demand_patterns(
    sales: DataFrame, adi_threshold: float = 1.32, cv2_threshold: float = 0.49
) -> DataFrame:
    """Classify SKUs by average demand interval (ADI) and squared coefficient of variation (CV2).

    The default thresholds are from Syntetos, Boylan and Croston (2005). The normality assumption
    behind safety stock suits 'smooth' demand and is least reliable for 'lumpy' demand.

    Days are counted from a SKU's first date to its last. Missing days count as zero demand, and
    days with null units are excluded. A SKU with fewer than two demand days is 'none' or 'single'.
    """
    span_days = F.datediff(F.max("date"), F.min("date")) + 1
    n_days = span_days - F.count_if(F.col("units_sold").isNull())
    demand_moments = Moments.of(F.when(F.col("units_sold") > 0, F.col("units_sold")))
    sku_stats = sales.groupBy("sku_id").agg(
        n_days.alias("n_days"),
        demand_moments.n.alias("n_demand_days"),
        F.try_divide(n_days, demand_moments.n).alias("mean_interval"),
        F.pow(demand_moments.std / demand_moments.mean, 2).alias("squared_variation"),
    )
    is_intermittent = F.col("mean_interval") > adi_threshold
    is_erratic = F.col("squared_variation") > cv2_threshold
    pattern = (
        F.when(F.col("n_demand_days") == 0, "none")
        .when(F.col("n_demand_days") == 1, "single")
        .when(is_intermittent & is_erratic, "lumpy")
        .when(is_intermittent, "intermittent")
        .when(is_erratic, "erratic")
        .otherwise("smooth")
    )
    return sku_stats.withColumn("pattern", pattern)


def _collect_weekday_map(value: Column, condition: Column | bool = True) -> Column:
    """Aggregate at most seven matching rows into a map from ``day_of_week`` to ``value``."""
    entry = F.when(F.lit(condition), F.struct("day_of_week", value))
    return F.map_from_entries(F.collect_list(entry))


def _explode_weekdays(df: DataFrame) -> DataFrame:
    exploded = df.withColumn("day_of_week", day_offsets(7))
    return exploded.withColumn("weekday_name", get_weekday_name(F.col("day_of_week")))
