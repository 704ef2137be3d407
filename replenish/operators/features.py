"""Lag, rolling and calendar features for training models on daily sales.

Lags and windows are row-based, so missing days shift them; use ``panel.fill_gaps`` to get one row
per day. To avoid target leakage, no feature depends on same-day sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.config import DEFAULT_FEATURES, FeatureSpec
from replenish.functions.calendar import calendar_features
from replenish.functions.moments import Moments
from replenish.operators.panel import parse_dates, series_window
from replenish.schemas import SKU_DAY_KEY


def lag_features(
    sales: DataFrame, lags: Sequence[int] = DEFAULT_FEATURES.lags
) -> DataFrame:
    """Add ``lag_k``, the units sold k rows earlier."""
    return sales.select("*", *_lag_columns(lags))


def with_previous_moments(
    sales: DataFrame, windows: Sequence[int], *extra_columns: Column
) -> DataFrame:
    """Add ``Moments.carried(n)`` over the preceding n rows, for each n in ``windows``.

    Each is a cumulative sum minus its value n rows earlier. ``extra_columns`` are computed in the
    same pass.
    """
    sku_window = series_window()
    preceding_window = sku_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative = Moments.of(F.col("units_sold")).map(
        lambda moment: moment.over(preceding_window)
    )

    def build_rolling_moments(n: int) -> list[Column]:
        rolling = Moments.carried().map(
            lambda moment: moment - F.zeroifnull(F.lag(moment, n).over(sku_window))
        )
        return rolling.as_columns(n)

    columns = [column for n in windows for column in build_rolling_moments(n)]
    return sales.select("*", *cumulative.as_columns()).select(
        *sales.columns, *extra_columns, *columns
    )


def history_features(
    sales: DataFrame,
    lags: Sequence[int] = DEFAULT_FEATURES.lags,
    windows: Sequence[int] = DEFAULT_FEATURES.windows,
    statistics: Sequence[str] = ("mean", "std"),
) -> DataFrame:
    """Add lags, plus ``roll_mean_n`` and ``roll_std_n`` (null unless all n values are present)."""
    rolling_columns = []
    for n in windows:
        moments = Moments.carried(n)
        is_full_window, full_moments = moments.n == n, moments._replace(n=F.lit(n))
        rolling_columns += [
            F.when(is_full_window, getattr(full_moments, s)).alias(f"roll_{s}_{n}")
            for s in statistics
        ]
    moments_df = with_previous_moments(sales, windows, *_lag_columns(lags))
    return moments_df.select(
        *sales.columns, *(f"lag_{k}" for k in lags), *rolling_columns
    )


def rolling_mean_features(
    sales: DataFrame, windows: Sequence[int] = DEFAULT_FEATURES.windows
) -> DataFrame:
    """Add only the rolling means."""
    return history_features(sales, [], windows, ["mean"])


def rolling_std_features(
    sales: DataFrame, windows: Sequence[int] = DEFAULT_FEATURES.windows
) -> DataFrame:
    """Add only the rolling sample standard deviations."""
    return history_features(sales, [], windows, ["std"])


def drop_incomplete_rows(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna("any", subset=columns)


def build_features(sales: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES) -> DataFrame:
    """Add all features to ``sales`` and drop rows with missing values.

    Dropped rows still serve as history for later ones.
    """
    features_df = history_features(parse_dates(sales), spec.lags, spec.windows)
    # If the longest window is complete, every feature within it is non-null. Checking only that
    # window lets Spark prune the feature columns that a caller does not select.
    max_window = max(spec.windows)
    required_columns = [
        f"roll_mean_{max_window}",
        *(f"lag_{k}" for k in spec.lags if k > max_window),
    ]
    complete_df = drop_incomplete_rows(features_df, [*sales.columns, *required_columns])
    return complete_df.withColumns(calendar_features("date", spec.sale_season))


def feature_matrix(
    features_df: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES
) -> DataFrame:
    """Select the keys, ``target``, ``is_test`` if present, and a feature array in model order."""
    return features_df.select(
        *SKU_DAY_KEY,
        F.col("units_sold").cast("double").alias("target"),
        *(["is_test"] if "is_test" in features_df.columns else []),
        F.array(*spec.columns).alias("features"),
    )


def next_day_features(
    sales: DataFrame, spec: FeatureSpec = DEFAULT_FEATURES
) -> DataFrame:
    """Build the features for the day after each SKU's latest row."""
    latest_first_window = Window.partitionBy("sku_id").orderBy(F.desc("date"))
    ranked_df = sales.withColumn("age", F.row_number().over(latest_first_window))
    features_df = next_step_history_features(
        ranked_df.filter(F.col("age") <= spec.history), spec
    )
    return features_df.withColumns(calendar_features("date", spec.sale_season))


def next_step_history_features(
    recent_df: DataFrame, spec: FeatureSpec, *extra_aggs: Column
) -> DataFrame:
    """Compute each SKU's next-day lags and rolling statistics from its recent sales.

    The ``age`` column must be 1 for a SKU's latest row, 2 for the row before, and so on.
    """
    age, units = F.col("age"), F.col("units_sold")
    columns = [
        F.max(F.when(age == k, units)).cast("double").alias(f"lag_{k}")
        for k in spec.lags
    ]
    for n in spec.windows:
        moments = Moments.of(F.when(age <= n, units))
        columns.append(F.when(moments.n == n, moments.mean).alias(f"roll_mean_{n}"))
        columns.append(F.when(moments.n == n, moments.std).alias(f"roll_std_{n}"))
    return recent_df.groupBy("sku_id").agg(
        F.date_add(F.max("date"), 1).alias("date"), *columns, *extra_aggs
    )


def _lag_columns(lags: Sequence[int]) -> list[Column]:
    sku_window = series_window()
    return [
        F.lag("units_sold", k).over(sku_window).cast("double").alias(f"lag_{k}")
        for k in lags
    ]
