"""Incremental updates to the stored sales history, features and stock plan.

Each job builds its table in ``folder`` on the first run. Later runs commit only changed rows, so
the jobs are idempotent.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish import schemas
from replenish.config import (
    DEFAULT_FEATURES,
    DEFAULT_POLICY,
    FeatureSpec,
    InventoryPolicy,
)
from replenish.operators import corrections
from replenish.operators.features import build_features
from replenish.operators.inventory import inventory_plan
from replenish.operators.orders import new_order_days
from replenish.operators.panel import sku_series
from replenish.scaling import broadcast_if_small
from replenish.schemas import SALES_COLUMNS, SKU_DAY_KEY
from replenish.sources.folders import materialize, temporary_tables, write_parquet
from replenish.sources.stored import AppendTable, DateFilter, KeyedTable, row_changes


class StoredTables(NamedTuple):
    history: KeyedTable
    rejected_updates: KeyedTable
    extended_history: AppendTable
    features: KeyedTable
    plan: KeyedTable


def get_stored_tables(
    spark: SparkSession, folder: str, spec: FeatureSpec = DEFAULT_FEATURES
) -> StoredTables:
    """Return the tables that these jobs maintain in ``folder``."""
    history_schema = f"{schemas.SALES_SCHEMA}, update_id BIGINT, is_deleted BOOLEAN"
    return StoredTables(
        KeyedTable(spark, f"{folder}/history", history_schema, SKU_DAY_KEY),
        KeyedTable(
            spark,
            f"{folder}/rejected_updates",
            schemas.REJECTED_UPDATES_SCHEMA,
            ["update_id"],
        ),
        AppendTable(
            spark,
            f"{folder}/extended_history",
            f"{schemas.SALES_SCHEMA}, origin STRING",
        ),
        KeyedTable(
            spark,
            f"{folder}/features",
            schemas.features(spec),
            SKU_DAY_KEY,
            dated_by="date",
        ),
        KeyedTable(
            spark,
            f"{folder}/plan",
            f"{schemas.PLAN_SCHEMA}, refreshed BOOLEAN",
            ["sku_id"],
        ),
    )


def merge_sales_updates(
    raw_sales: DataFrame, updates: DataFrame, folder: str
) -> DataFrame:
    """Upsert ``updates`` into ``history``, seeded from ``raw_sales``, and return its active rows.

    Each corrected row stores its update ID and deleted rows are kept as tombstones, so a stale
    update in a later merge is ignored. Invalid updates are stored in ``rejected_updates``.
    """
    tables = get_stored_tables(raw_sales.sparkSession, folder)
    history = tables.history
    if not history.exists():
        default_metadata = {
            "update_id": F.lit(None).cast("bigint"),
            "is_deleted": F.lit(False),
        }
        history.replace(
            sku_series(raw_sales.select(SALES_COLUMNS)).withColumns(default_metadata)
        )

    tables.rejected_updates.merge(corrections.get_invalid_updates(updates))
    applied_ids = history.read().select(
        *SKU_DAY_KEY, F.col("update_id").alias("applied_id")
    )
    history.merge(
        corrections.resolve_updates(updates)
        .join(applied_ids.filter("applied_id IS NOT NULL"), SKU_DAY_KEY, "left")
        .filter("applied_id IS NULL OR applied_id < update_id")
    )
    return history.read().filter("NOT is_deleted").drop("is_deleted")


def append_order_days(
    raw_sales: DataFrame, order_lines: DataFrame, folder: str
) -> DataFrame:
    """Append the order log's new days to ``extended_history``, seeded from ``raw_sales``."""
    history = get_stored_tables(raw_sales.sparkSession, folder).extended_history
    if not history.exists():
        sales = sku_series(raw_sales.select(SALES_COLUMNS))
        history.append(sales.withColumn("origin", F.lit("history")))
    new_days = new_order_days(history.read(), order_lines)
    history.append(new_days.withColumn("origin", F.lit("orders")))
    return history.read()


def refresh_features(
    raw_sales: DataFrame,
    updates: DataFrame,
    folder: str,
    spec: FeatureSpec = DEFAULT_FEATURES,
) -> DataFrame:
    """Incrementally refresh ``features`` from ``raw_sales`` with ``updates`` applied.

    Only affected SKUs are recomputed, and they are diffed from their first corrected date onward.
    Earlier corrections must be in either ``raw_sales`` or ``updates``. Returns the changed rows,
    which are also written to ``feature_changes.parquet``.
    """
    raw_sales = raw_sales.select(SALES_COLUMNS)
    features = get_stored_tables(raw_sales.sparkSession, folder, spec).features
    if not features.exists():
        features.replace(build_features(sku_series(raw_sales), spec))

    def filter_affected(df: DataFrame) -> DataFrame:
        return (
            df.join(affected_skus, "sku_id")
            .filter("date >= first_corrected")
            .select(df.columns)
        )

    with temporary_tables():
        affected_skus = _get_affected_skus(updates)
        start_date = affected_skus.agg(F.min("first_corrected")).first()[0]
        date_filter = (
            DateFilter(since=start_date) if start_date else DateFilter(only=[])
        )
        existing = features.read(date_filter, affected_skus.select("sku_id"))
        recomputed = build_features(
            _get_corrected_series(raw_sales, affected_skus, updates), spec
        )
        changes = row_changes(
            filter_affected(existing), filter_affected(recomputed), SKU_DAY_KEY
        )
        changes = write_parquet(changes, f"{folder}/feature_changes.parquet")
    features.apply(changes)
    return changes


def refresh_plan(
    raw_sales: DataFrame,
    updates: DataFrame,
    metrics: DataFrame,
    folder: str,
    policy: InventoryPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Refresh ``plan`` for the SKUs affected by ``updates``, as ``refresh_features`` does."""
    raw_sales = raw_sales.select(*SKU_DAY_KEY, "units_sold")
    plan = get_stored_tables(raw_sales.sparkSession, folder).plan
    if not plan.exists():
        initial_plan = inventory_plan(sku_series(raw_sales), metrics, policy)
        plan.replace(initial_plan.withColumn("refreshed", F.lit(False)))
    with temporary_tables():
        affected_skus = _get_affected_skus(updates)
        affected_metrics = metrics.join(affected_skus, "sku_id", "left_semi")
        recomputed = inventory_plan(
            _get_corrected_series(raw_sales, affected_skus, updates),
            affected_metrics,
            policy,
        )
        existing = plan.read(keys=affected_skus.select("sku_id"))
        plan.apply(
            row_changes(
                existing, recomputed.withColumn("refreshed", F.lit(True)), plan.key
            )
        )
    return plan.read()


def _get_affected_skus(updates: DataFrame) -> DataFrame:
    return broadcast_if_small(
        materialize(corrections.get_affected_skus(updates), "touched-skus")
    )


def _get_corrected_series(
    raw_sales: DataFrame, affected_skus: DataFrame, updates: DataFrame
) -> DataFrame:
    """Return corrected sales for ``affected_skus``, filtering out other SKUs before any shuffle."""
    return corrections.apply_updates(
        sku_series(raw_sales.join(affected_skus, "sku_id", "left_semi")), updates
    )
