"""Build, clean and validate the daily sales table at a grain of one row per SKU and day."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from replenish.functions.calendar import day_offsets
from replenish.schemas import SKU_DAY_KEY

# Enough hash buckets to make SKU collisions rare; a collision only slows down the aggregation.
_SKU_RUNS = 2**24


def series_window() -> WindowSpec:
    """Return a window partitioned by SKU and ordered by date."""
    return Window.partitionBy("sku_id").orderBy("date")


def parse_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Cast a string or timestamp column to date. Malformed values fail regardless of ANSI mode."""
    if dict(df.dtypes)[column] == "date":
        return df
    raw = F.col(column)
    parse_error = F.raise_error(
        F.concat(F.lit(f"malformed {column}: "), raw.cast("string"))
    )
    parsed = F.coalesce(raw.try_cast("date"), F.when(raw.isNotNull(), parse_error))
    return df.withColumn(column, parsed)


def as_sales(df: DataFrame) -> DataFrame:
    """Select the four sales columns of an external table and cast them to the expected schema.

    Units may be floats with NaN for missing values, as in pandas, but must be whole numbers.
    """
    units = F.when(~F.isnan("units_sold"), F.col("units_sold"))
    cast_error = F.raise_error(
        F.concat(F.lit("malformed units_sold: "), units.cast("string"))
    )
    integer_units = F.when(units != units.cast("bigint"), cast_error).otherwise(
        units.cast("bigint")
    )
    string_columns = [F.col(name).cast("string") for name in ("sku_id", "category")]
    return parse_dates(df).select(
        "date", *string_columns, integer_units.alias("units_sold")
    )


def distinct_days(rows: DataFrame) -> DataFrame:
    """Deduplicate raw sales rows, leaving them partitioned for joins on SKU and date."""
    return _drop_null_keys(rows).dropDuplicates(SKU_DAY_KEY)


def sku_series(rows: DataFrame) -> DataFrame:
    """Deduplicate raw sales rows, leaving them partitioned for per-SKU window functions.

    Deduplicating and then repartitioning by SKU would take two shuffles. ``collect_set`` does both
    in one: duplicates are removed map-side, and each set holds one entry per calendar day.
    Conflicting rows for the same SKU and day have no defined order and fail the job.
    Spark cannot prune columns inside the set, so select the required ones first.
    """
    day_record = F.struct(
        "date", *(name for name in rows.columns if name not in SKU_DAY_KEY)
    )
    # With many SKUs, Spark aggregates by sorting their string IDs, which is slow when interleaved.
    # Pre-sorting by an integer hash bucket takes linear time and leaves only whole runs to merge.
    presorted = _drop_null_keys(rows).sortWithinPartitions(
        F.pmod(F.hash("sku_id"), F.lit(_SKU_RUNS))
    )
    sku_records = presorted.groupBy("sku_id").agg(
        F.collect_set(day_record).alias("days")
    )
    has_unique_dates = F.size(F.array_distinct("days.date")) == F.size("days")
    conflict_error = F.raise_error(
        F.concat(F.lit("different rows for one day of "), "sku_id")
    )
    # Sorting by date also makes each SKU one presorted run for downstream sorts by SKU and date.
    sorted_days = F.when(has_unique_dates, F.sort_array("days")).otherwise(
        conflict_error
    )
    return sku_records.select("sku_id", F.inline(sorted_days)).select(rows.columns)


def sort_series(df: DataFrame) -> DataFrame:
    """Order by SKU, then date. For output only: windows do their own ordering."""
    return df.orderBy(*SKU_DAY_KEY)


def fill_gaps(sales: DataFrame) -> DataFrame:
    """Add rows for missing days between each SKU's first and last date, flagged by ``is_filled``.

    Added rows get 0 units and the last non-null category. Other columns copy the previous row.
    Each row is exploded into the dates up to the next row, which avoids joining a calendar table.
    """
    sku_window = series_window()
    days_covered = F.coalesce(
        F.datediff(F.lead("date").over(sku_window), "date"), F.lit(1)
    )
    is_filled = F.col("_offset") > 0
    temp_columns = {"_days": days_covered}
    output_columns = {
        "date": F.date_add("date", "_offset"),
        "units_sold": F.when(is_filled, 0).otherwise(F.col("units_sold")),
        "is_filled": is_filled,
    }
    if "category" in sales.columns:
        cumulative_window = sku_window.rowsBetween(Window.unboundedPreceding, 0)
        temp_columns["_known"] = F.last("category", ignorenulls=True).over(
            cumulative_window
        )
        output_columns["category"] = F.when(is_filled, F.col("_known")).otherwise(
            F.col("category")
        )
    exploded = sales.withColumns(temp_columns).withColumn(
        "_offset", day_offsets(F.col("_days"))
    )
    return exploded.withColumns(output_columns).select(*sales.columns, "is_filled")


def daily_quantities(
    transactions: DataFrame, product: str, time: str, quantity: str
) -> DataFrame:
    """Sum finite, positive quantities into ``units`` per ``product_id`` and non-null ``date``.

    Lines without a product are summed under a null ``product_id``.
    """
    lines = transactions.select(
        F.col(product).alias("product_id"),
        F.to_date(time).alias("date"),
        F.col(quantity).cast("double").alias("units"),
    )
    # Spark orders NaN above infinity, so the upper bound excludes both.
    is_finite_positive = (F.col("units") > 0) & (F.col("units") < float("inf"))
    valid_lines = lines.where(F.col("date").isNotNull() & is_finite_positive)
    return valid_lines.groupBy("product_id", "date").agg(F.sum("units").alias("units"))


def daily_sales_grid(
    transactions: DataFrame, date: str, sku: str, category: str, units: str
) -> DataFrame:
    """Aggregate any transaction table into gap-filled daily sales, given its column names.

    If a SKU has conflicting categories on one day, the maximum is used. Units are never rounded,
    so fractional quantities are preserved; ``as_sales`` validates that they are whole numbers.
    """
    rows = transactions.select(
        F.to_date(date).alias("date"),
        F.col(sku).cast("string").alias("sku_id"),
        F.col(category).cast("string").alias("category"),
        F.col(units).alias("units"),
    )
    daily_sales = (
        _drop_null_keys(rows)
        .groupBy("date", "sku_id")
        .agg(
            F.max("category").alias("category"),
            F.zeroifnull(F.sum("units")).alias("units_sold"),
        )
    )
    return fill_gaps(daily_sales).drop("is_filled")


def lead_time_windows(sales: DataFrame, days: int) -> DataFrame:
    """Return rows starting ``days`` consecutive days of non-null sales, with ``window_units``."""
    if days < 1:
        raise ValueError(f"a window needs at least one day, got {days}")
    sku_window = series_window()
    span_days = F.datediff(F.lead("date", days - 1).over(sku_window), "date") + 1
    window_units = F.sum("units_sold").over(sku_window.rowsBetween(0, days - 1))
    non_null_sales = sales.where(F.col("units_sold").isNotNull())
    windows = non_null_sales.withColumns(
        {"_span": span_days, "window_units": window_units}
    )
    return windows.where(F.col("_span") == days).drop("_span")


def sku_categories(catalog: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the catalog SKUs that have a category."""
    return catalog.where(F.col("category").isNotNull()).select(
        "sku_id", "category", *extra_columns
    )


def dataset_summary(rows: DataFrame) -> DataFrame:
    """Summarize raw sales in one row: row, SKU-day and SKU counts, date range and total units."""
    sku_days = rows.groupBy(SKU_DAY_KEY).agg(
        F.count("*").alias("n_rows"), F.max("units_sold").alias("units")
    )
    return sku_days.agg(
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.count("*").alias("n_sku_days"),
        F.count_distinct("sku_id").alias("n_skus"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.zeroifnull(F.sum("units")).alias("total_units"),
    )


def grain_audit(rows: DataFrame) -> DataFrame:
    """Report per-SKU data quality issues in raw sales that violate feature assumptions."""
    row_counts = rows.groupBy(*SKU_DAY_KEY, "category", "units_sold").count()
    days_since_previous = F.coalesce(
        F.datediff("date", F.lag("date").over(series_window())), F.lit(1)
    )
    n_days = F.count_if(F.col("step") > 0)
    gap_days = F.greatest(F.col("step") - 1, F.lit(0))
    quality_metrics: dict[str, Column] = {
        "repeated_rows": F.sum("count") - n_days,
        "missing_days": F.sum(gap_days),
        "longest_gap": F.max(gap_days).cast("bigint"),
        "null_units": F.count_if(F.col("units_sold").isNull()),
        "negative_units": F.count_if(F.col("units_sold") < 0),
        "null_categories": F.count_if(F.col("category").isNull()),
    }
    audit = (
        row_counts.withColumn("step", days_since_previous)
        .groupBy("sku_id")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            n_days.alias("n_days"),
            *(metric.alias(name) for name, metric in quality_metrics.items()),
            F.count_distinct("category").alias("n_categories"),
        )
    )
    return audit.withColumn(
        "is_clean", (F.greatest(*quality_metrics) == 0) & (F.col("n_categories") == 1)
    )


def _drop_null_keys(rows: DataFrame) -> DataFrame:
    return rows.where("sku_id IS NOT NULL AND date IS NOT NULL")
