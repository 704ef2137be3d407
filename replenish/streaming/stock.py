"""Streaming jobs that maintain the running stock plan and reorder alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish import schemas
from replenish.config import DEFAULT_POLICY, InventoryPolicy
from replenish.operators.inventory import sku_demand_stats, with_stock_levels
from replenish.operators.stock import (
    READING_FIELDS,
    get_monthly_closing_readings,
    get_readings_since,
    reorder_alerts,
    get_stock_readings,
)
from replenish.scaling import broadcast_if_small, salted_join
from replenish.schemas import SKU_DAY_KEY
from replenish.sources.folders import materialize
from replenish.sources.stored import (
    COMPACTION_INTERVAL,
    AppendTable,
    DateFilter,
    KeyedTable,
    row_changes,
)
from replenish.streaming.job import StreamJob
from replenish.streaming.repeats import deduplicate_stream


class RunningPlanStream(StreamJob):
    """Maintains each SKU's unrounded stock plan from the running mean and stddev of daily sales."""

    inputs = ("daily_sales",)
    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, policy: InventoryPolicy = DEFAULT_POLICY
    ):
        super().__init__(spark, folder)
        self.policy = policy
        schema = (
            "sku_id STRING, last_date DATE, n_days BIGINT, avg_daily_demand DOUBLE, "
            f"demand_std DOUBLE, {schemas.STOCK_LEVELS_SCHEMA}"
        )
        self.table = KeyedTable(spark, f"{folder}/plan", schema, ["sku_id"])

    def prepare(self, sales: DataFrame) -> DataFrame:
        stats = sku_demand_stats(
            deduplicate_stream(sales.select(*SKU_DAY_KEY, "units_sold"), SKU_DAY_KEY)
        )
        return with_stock_levels(stats, self.policy, sigma="demand_std")


class ReorderAlertsStream(StreamJob):
    """Records an alert for each stock count at which a SKU fell to its reorder point in ``plan``.

    A late-arriving count can add or retract an alert anywhere in a SKU's history, so all readings
    are retained and the SKU's alerts are recomputed from its earliest new count onward.
    Each batch only scans readings from the month of its earliest count onward. Earlier state comes
    from ``closings``, which holds one row per SKU with its last reading of each month.
    """

    inputs = ("stock_counts",)

    def __init__(self, spark: SparkSession, folder: str, plan: DataFrame):
        super().__init__(spark, folder)
        self.points = materialize(
            plan.select("sku_id", "reorder_point_units"), "reorder-points"
        )
        common_fields = "count_id BIGINT, sku_id STRING, counted_at TIMESTAMP_NTZ, stock_position BIGINT"
        alerts_schema = f"{common_fields}, reorder_point_units DOUBLE"
        readings_schema = f"{common_fields}, on_hand BIGINT"
        closings_schema = f"sku_id STRING, closings ARRAY<STRUCT<{READING_FIELDS}>>"
        key_columns = ["sku_id", "counted_at", "count_id"]
        self.readings = AppendTable(
            spark,
            f"{folder}/readings",
            readings_schema,
            COMPACTION_INTERVAL,
            "counted_at",
        )
        self.closings = KeyedTable(
            spark, f"{folder}/closings", closings_schema, ["sku_id"]
        )
        self.table = KeyedTable(
            spark, f"{folder}/alerts", alerts_schema, key_columns, dated_by="counted_at"
        )

    def prepare(self, stock_counts: DataFrame) -> DataFrame:
        return get_stock_readings(stock_counts)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Deduplicate first, since duplicate counts would all get the same salt in the join below.
        new_readings = materialize(batch_df.distinct(), "counts")
        self.readings.append(new_readings, batch_id)
        first_month = new_readings.agg(
            F.trunc(F.min("counted_at").cast("date"), "month")
        ).first()[0]
        date_filter = (
            DateFilter(since=first_month) if first_month else DateFilter(only=[])
        )
        affected_skus = broadcast_if_small(new_readings.select("sku_id").distinct())
        closings = self.closings.read(keys=affected_skus).select(
            "sku_id", F.inline("closings")
        )
        self.closings.merge(
            get_monthly_closing_readings(closings.unionByName(new_readings)), batch_id
        )

        recent_readings = self.readings.read(date_filter).join(
            affected_skus, "sku_id", "left_semi"
        )
        sku_cutoffs = new_readings.groupBy("sku_id").agg(
            F.min("counted_at").alias("since")
        )
        readings, existing_alerts = (
            salted_join(df, sku_cutoffs, ["sku_id"], spread_by="count_id")
            for df in (
                recent_readings.unionByName(closings),
                self.table.read(date_filter, affected_skus),
            )
        )
        reorder_points = self.points.join(affected_skus, "sku_id", "left_semi")
        updated_alerts = reorder_alerts(
            get_readings_since(readings), reorder_points
        ).drop("on_hand")
        is_affected = F.col("counted_at") >= F.col("since")
        changes = row_changes(
            existing_alerts.filter(is_affected),
            updated_alerts.filter(is_affected),
            self.table.key,
        )
        self.table.apply(changes, batch_id)
