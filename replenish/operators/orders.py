"""Aggregate the raw order log into daily demand and report on its quality and activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.functions.calendar import day_offsets
from replenish.operators.panel import fill_gaps
from replenish.scaling import get_shuffle_partitions
from replenish.schemas import SALES_COLUMNS, SKU_DAY_KEY


def get_valid_order_lines(order_lines: DataFrame) -> DataFrame:
    """Filter to lines that record demand and add their order ``date``. Duplicates are kept."""
    valid_lines = order_lines.filter(
        "sku_id IS NOT NULL AND ordered_at IS NOT NULL AND units > 0"
    )
    return valid_lines.withColumn("date", F.to_date("ordered_at"))


def deduplicate_order_lines(order_lines: DataFrame) -> DataFrame:
    """Deduplicate valid lines. Only four narrow columns are shuffled, distributed by line."""
    return (
        get_valid_order_lines(order_lines)
        .select("line_id", *SKU_DAY_KEY, "units")
        .distinct()
    )


def daily_units(order_lines: DataFrame) -> DataFrame:
    """Compute ``units_sold`` for each SKU and day with orders."""
    return (
        deduplicate_order_lines(order_lines)
        .groupBy(SKU_DAY_KEY)
        .agg(F.sum("units").alias("units_sold"))
    )


def daily_sales_from_orders(order_lines: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build gap-filled daily sales with the catalog's category, which is null for unlisted SKUs."""
    daily_sales = fill_gaps(daily_units(order_lines))
    enriched = daily_sales.join(catalog.select("sku_id", "category"), "sku_id", "left")
    return enriched.select(SALES_COLUMNS)


def order_log_audit(
    order_lines: DataFrame, catalog: DataFrame, lines_per_task: int = 500_000
) -> DataFrame:
    """Count valid, duplicate and rejected order lines per received date, by rejection reason.

    A rejected line is counted under the first check it fails. Late lines and unlisted SKUs are
    subsets of the usable lines. Each task holds aggregation state for every distinct line, so the
    log is counted first and repartitioned to at most about ``lines_per_task`` lines per task.
    """
    status = (
        F.when(F.col("sku_id").isNull(), "missing_sku")
        .when(F.col("ordered_at").isNull(), "missing_time")
        .when(F.col("units") > 0, "usable")
        .when(F.col("units") < 0, "returns")
        .otherwise("no_units")
    )
    received_date = F.to_date("received_at")
    audit_columns = {
        "date": received_date,
        "verdict": status,
        "late": received_date > F.to_date("ordered_at"),
    }
    n_partitions = max(
        get_shuffle_partitions(order_lines.sparkSession),
        order_lines.count() // lines_per_task + 1,
    )
    partition_id = F.pmod(F.hash("line_id"), n_partitions).alias("share")
    tagged_lines = order_lines.withColumns(audit_columns).select(
        partition_id, "line_id", "sku_id", *audit_columns
    )
    line_counts = (
        tagged_lines.repartitionById(n_partitions, "share")
        .groupBy(tagged_lines.columns)
        .count()
    )
    # Pre-aggregating within each partition needs no shuffle and reduces skew from high-volume SKUs.
    partial_counts = (
        line_counts.groupBy("share", "sku_id", *audit_columns)
        .agg(F.count("*").alias("lines"), F.sum(F.col("count") - 1).alias("repeats"))
        .repartition(n_partitions, "sku_id")
    )
    catalog_skus = catalog.select("sku_id", F.lit(True).alias("listed"))
    conditions = {
        name: F.col("verdict") == name
        for name in ("missing_sku", "missing_time", "no_units", "returns", "usable")
    }
    conditions["late"] = conditions["usable"] & F.col("late")
    conditions["unlisted"] = conditions["usable"] & F.col("listed").isNull()
    totals = [
        F.sum(F.when(condition, F.col("lines")).otherwise(0)).alias(f"n_{name}")
        for name, condition in conditions.items()
    ]
    by_date = partial_counts.join(catalog_skus, "sku_id", "left").groupBy("date")
    return by_date.agg(
        F.sum("lines").alias("n_lines"), F.sum("repeats").alias("n_repeats"), *totals
    )


def new_order_days(sales: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Build daily rows from orders for the dates each SKU in ``sales`` lacks in the log's range."""
    start_date, n_days = _log_date_range(order_lines)
    last_seen = sales.groupBy("sku_id", "category").agg(F.max("date").alias("date"))
    latest_category = F.max_by(
        "category", F.when(F.col("category").isNotNull(), F.col("date"))
    )
    date_spine = (
        last_seen.groupBy("sku_id")
        .agg(latest_category.alias("category"))
        .withColumns({"first": start_date, "n_days": n_days})
        .withColumn("offset", day_offsets(F.col("n_days")))
        .withColumn("date", F.date_add("first", "offset"))
    )
    missing_days = date_spine.join(
        sales.filter(F.col("date") >= start_date), SKU_DAY_KEY, "left_anti"
    )
    return missing_days.join(daily_units(order_lines), SKU_DAY_KEY, "left").select(
        "date", "sku_id", "category", F.zeroifnull("units_sold").alias("units_sold")
    )


def demand_drift(
    stats: DataFrame, order_lines: DataFrame, z_threshold: float = 3.0
) -> DataFrame:
    """Z-test each SKU's mean daily demand against its history in ``inventory.sku_demand_stats``."""
    _, n_days = _log_date_range(order_lines)
    recent_totals = (
        deduplicate_order_lines(order_lines)
        .groupBy("sku_id")
        .agg(F.sum("units").alias("units"))
    )
    means = (
        stats.filter(F.col("demand_std").isNotNull())
        .join(recent_totals, "sku_id", "left")
        .withColumn("span", n_days)
        .filter(F.col("span").isNotNull())
        .withColumnRenamed("avg_daily_demand", "history_mean")
        .withColumn("recent_mean", F.zeroifnull("units") / F.col("span"))
    )
    mean_diff = F.col("recent_mean") - F.col("history_mean")
    z_score = F.try_divide(mean_diff, F.col("demand_std") / F.sqrt("span"))
    has_drifted = F.coalesce(F.abs(z_score) > z_threshold, mean_diff != 0)
    return means.select(
        "sku_id",
        "history_mean",
        "recent_mean",
        z_score.alias("drift_z"),
        has_drifted.alias("drifted"),
    )


def active_skus(
    order_lines: DataFrame, trailing_days: int = 30, lg_entries: int = 14
) -> DataFrame:
    """Estimate distinct SKUs and orders per day, and distinct SKUs over a trailing window.

    The log is scanned once, and only per-task daily sketches are shuffled. Theta sketches keep the
    smallest hashes, so duplicates and row order do not affect the estimates. They are exact up to
    2 ** ``lg_entries`` values; beyond that the default has a standard error of 0.8%.
    """
    daily_sketches = (
        get_valid_order_lines(order_lines)
        .groupBy("date")
        .agg(
            F.theta_sketch_agg(F.xxhash64("sku_id"), lg_entries).alias("skus"),
            F.theta_sketch_estimate(F.theta_sketch_agg("order_id", lg_entries)).alias(
                "orders"
            ),
        )
        .withColumn("age", day_offsets(trailing_days))
    )
    is_same_day = F.col("age") == 0
    trailing_sku_count = F.theta_sketch_estimate(F.theta_union_agg("skus", lg_entries))
    return (
        daily_sketches.groupBy(F.date_add("date", "age").alias("date"))
        .agg(
            F.max(F.when(is_same_day, F.theta_sketch_estimate("skus"))).alias(
                "skus_day"
            ),
            F.max(F.when(is_same_day, F.col("orders"))).alias("orders_day"),
            trailing_sku_count.alias(f"skus_{trailing_days}_days"),
        )
        .filter(F.col("skus_day").isNotNull())
    )


def weekly_best_sellers(order_lines: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's ``top_n`` SKUs by units, along with the weekly total.

    Deduplication already requires the only large shuffle, so a sketch would save nothing and the
    results are exact. Spark applies the rank limit within each task before shuffling by week.
    """
    weekly_units = (
        deduplicate_order_lines(order_lines)
        .groupBy(F.trunc("date", "week").alias("week_start"), "sku_id")
        .agg(F.sum("units").alias("est_units"))
    )
    totals = weekly_units.groupBy("week_start").agg(
        F.sum("est_units").alias("week_units")
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.desc("est_units"), "sku_id"
    )
    ranked = weekly_units.withColumn("sales_rank", F.row_number().over(rank_window))
    top_skus = ranked.filter(F.col("sales_rank") <= top_n).join(totals, "week_start")
    return top_skus.select(
        "week_start", "sales_rank", "sku_id", "est_units", "week_units"
    )


def _log_date_range(order_lines: DataFrame) -> tuple[Column, Column]:
    """Return the log's start date and length in days via a scalar subquery; null if it is empty."""
    n_days = F.datediff(F.max("date"), F.min("date")) + 1
    bounds = F.struct(F.min("date").alias("first"), n_days.alias("n_days"))
    date_range = get_valid_order_lines(order_lines).agg(bounds).scalar()
    return date_range["first"], date_range["n_days"]
