"""Exponential smoothing with weekday effects, run in the JVM as a per-SKU array aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.config import DEFAULT_FEATURES, TEST_FRACTION
from replenish.functions.calendar import day_of_week
from replenish.functions.rounding import zero_below


def seasonal_smoothing_backtest(
    sales: DataFrame,
    level_gain: float = 0.3,
    weekday_gain: float = 0.1,
    warm_up: int = DEFAULT_FEATURES.history,
    test_fraction: float = TEST_FRACTION,
) -> DataFrame:
    """Return each SKU's one-step-ahead test errors and next-day forecast.

    Each forecast is the level plus the weekday effect; both are then updated by a fraction of the
    error. The test set is the last ``test_fraction`` of the non-null sales rows that follow the
    first ``warm_up`` rows.
    """
    day_struct = F.struct("date", day_of_week("date").alias("weekday"), "units_sold")
    n_test = F.greatest(F.lit(1), F.floor((F.size("days") - warm_up) * test_fraction))
    series_df = (
        sales.filter(F.col("units_sold").isNotNull())
        .groupBy("sku_id")
        .agg(
            F.sort_array(F.collect_list(day_struct)).alias("days"),
            F.max("date").alias("last_date"),
        )
        .filter(F.size("days") > warm_up)
        .withColumn("n_test", n_test)
        .withColumn(
            "test_start", F.element_at("days", -F.col("n_test").cast("int"))["date"]
        )
    )

    def update_state(state: Column, day: Column) -> Column:
        weekday = day["weekday"]
        error = day["units_sold"] - (state["level"] + state["effects"][weekday])
        abs_test_error = F.when(
            day["date"] >= F.col("test_start"), F.abs(error)
        ).otherwise(0.0)
        effects = F.transform(
            state["effects"],
            lambda effect, i: F.when(
                i == weekday, effect + weekday_gain * error
            ).otherwise(effect),
        )
        return F.struct(
            (state["level"] + level_gain * error).alias("level"),
            effects.alias("effects"),
            (state["absolute"] + abs_test_error).alias("absolute"),
            (state["squared"] + abs_test_error * abs_test_error).alias("squared"),
        )

    # Initialize the level to the first observation, so the first update has zero error (a no-op).
    initial_state = F.struct(
        F.col("days")[0]["units_sold"].cast("double").alias("level"),
        F.array_repeat(F.lit(0.0), 7).alias("effects"),
        F.lit(0.0).alias("absolute"),
        F.lit(0.0).alias("squared"),
    )
    next_effect = F.col("end.effects")[day_of_week(F.date_add("last_date", 1))]
    results = {
        "mae": F.col("end.absolute") / F.col("n_test"),
        "rmse": F.sqrt(F.col("end.squared") / F.col("n_test")),
        "next_day_forecast": F.col("end.level") + next_effect,
    }
    return series_df.withColumn(
        "end", F.aggregate("days", initial_state, update_state)
    ).select(
        "sku_id",
        "n_test",
        *(zero_below(v, 1e-9).alias(name) for name, v in results.items())
    )
