"""Jobs on the order stream: daily sales, category trends and each SKU's latest features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish import schemas
from replenish.config import DEFAULT_FEATURES, FeatureSpec
from replenish.functions.calendar import day_offsets
from replenish.operators.features import next_step_history_features
from replenish.operators.orders import get_valid_order_lines
from replenish.operators.panel import sku_categories
from replenish.scaling import broadcast_if_small
from replenish.schemas import SKU_DAY_KEY
from replenish.sources.folders import materialize
from replenish.sources.stored import KeyedTable
from replenish.streaming.job import StreamJob
from replenish.streaming.repeats import deduplicate_stream


class _OrderStream(StreamJob):
    """Base job that deduplicates order lines by ``line_id`` without dropping late data.

    Every line ID is kept in state, so the result is independent of arrival order.
    """

    inputs = ("order_lines",)

    def prepare(self, order_lines: DataFrame) -> DataFrame:
        is_late = F.to_date("received_at") > F.col("date")
        valid_lines = get_valid_order_lines(order_lines).withColumn("is_late", is_late)
        return deduplicate_stream(
            valid_lines.select("line_id", *SKU_DAY_KEY, "units", "is_late"), ["line_id"]
        )


class DailySalesStream(_OrderStream):
    """Aggregates units and line counts per SKU and day. Late lines count toward their order date."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "sku_id STRING, date DATE, units_sold BIGINT, n_lines BIGINT, n_late_lines BIGINT"
        self.table = KeyedTable(spark, f"{folder}/daily_sales", schema, SKU_DAY_KEY)

    def prepare(self, order_lines: DataFrame) -> DataFrame:
        lines_by_sku_day = super().prepare(order_lines).groupBy(SKU_DAY_KEY)
        return lines_by_sku_day.agg(
            F.sum("units").alias("units_sold"),
            F.count("*").alias("n_lines"),
            F.count_if("is_late").alias("n_late_lines"),
        )


class DemandTrendStream(_OrderStream):
    """Sums units per category over each non-empty sliding window of ``days`` calendar days."""

    def __init__(
        self, spark: SparkSession, folder: str, catalog: DataFrame, days: int = 7
    ):
        super().__init__(spark, folder)
        self.categories = sku_categories(catalog)
        self.days = days
        schema = "category STRING, window_end DATE, total_units BIGINT, avg_daily_units DOUBLE"
        self.table = KeyedTable(
            spark, f"{folder}/windows", schema, ["category", "window_end"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Aggregate before the join to avoid skew from high-volume SKUs.
        daily_units = batch_df.groupBy(SKU_DAY_KEY).agg(F.sum("units").alias("units"))
        window_increments = (
            daily_units.join(self.categories, "sku_id")
            .withColumn("offset", day_offsets(self.days))
            .groupBy("category", F.date_add("date", "offset").alias("window_end"))
            .agg(F.sum("units").alias("units"))
        )
        total = F.col("units") + F.zeroifnull("total_units")
        windows = window_increments.join(
            self.table.read(), self.table.key, "left"
        ).withColumns({"total_units": total, "avg_daily_units": total / self.days})
        self.table.merge(windows, batch_id)


class LatestFeaturesStream(_OrderStream):
    """Maintains each SKU's lag and rolling features for the day after its latest order.

    Each row also stores the daily sales in the feature lookback window. The window only moves
    forward, so older days can be dropped and the state per SKU stays bounded.
    """

    def __init__(
        self, spark: SparkSession, folder: str, spec: FeatureSpec = DEFAULT_FEATURES
    ):
        super().__init__(spark, folder)
        self.spec = spec
        feature_fields = schemas.build_history_features_schema(spec)
        schema = f"sku_id STRING, date DATE, {feature_fields}, recent MAP<DATE, BIGINT>"
        self.table = KeyedTable(spark, f"{folder}/features", schema, ["sku_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        units_by_date = F.map_from_entries(
            F.collect_list(F.struct("date", "units_sold"))
        )
        daily_units = materialize(
            batch_df.groupBy(SKU_DAY_KEY).agg(F.sum("units").alias("units_sold")),
            "days",
        )
        existing_features = self.table.read(
            keys=broadcast_if_small(daily_units.select("sku_id").distinct())
        )
        dates = F.concat(
            F.map_keys("added"), F.coalesce(F.map_keys("recent"), F.array())
        )
        sku_history = (
            daily_units.groupBy("sku_id")
            .agg(units_by_date.alias("added"))
            .join(existing_features.select("sku_id", "recent"), "sku_id", "left")
            .withColumns({"first": F.array_min(dates), "last": F.array_max(dates)})
        )
        n_days = F.least(F.datediff("last", "first") + 1, F.lit(self.spec.history))
        date = F.date_sub("last", "offset")
        units = F.zeroifnull(F.col("added")[date]) + F.zeroifnull(F.col("recent")[date])
        lookback_sales = sku_history.withColumn(
            "offset", day_offsets(n_days)
        ).withColumns({"date": date, "age": F.col("offset") + 1, "units_sold": units})
        updated_features = next_step_history_features(
            lookback_sales, self.spec, units_by_date.alias("recent")
        )
        self.table.merge(updated_features, batch_id)

    def read(self) -> DataFrame:
        return self.table.read().drop("recent")
