"""Schemas for the source tables and the tables shared between jobs."""

from replenish.config import CALENDAR_FEATURES, FeatureSpec

SKU_DAY_KEY = ["sku_id", "date"]
SALES_COLUMNS = ["date", "sku_id", "category", "units_sold"]

SALES_SCHEMA = "date DATE, sku_id STRING, category STRING, units_sold BIGINT"
PREDICTIONS_SCHEMA = (
    "sku_id STRING, date DATE, model STRING, actual DOUBLE, prediction DOUBLE"
)
METRICS_SCHEMA = "sku_id STRING, model STRING, mae DOUBLE, rmse DOUBLE, mape_pct DOUBLE"
STOCK_LEVELS_SCHEMA = "safety_stock_units DOUBLE, reorder_point_units DOUBLE, economic_order_qty_units DOUBLE"
PLAN_SCHEMA = (
    f"sku_id STRING, avg_daily_demand DOUBLE, forecast_rmse DOUBLE, {STOCK_LEVELS_SCHEMA}, "
    "service_level_target DOUBLE, lead_time_days INT"
)
REJECTED_LINES_SCHEMA = (
    "file_name STRING, line_no BIGINT, reason STRING, line_text STRING"
)

TABLE_SCHEMAS = {
    "daily_sales": SALES_SCHEMA,
    "order_lines": (
        "line_id BIGINT, order_id BIGINT, sku_id STRING, ordered_at TIMESTAMP_NTZ, "
        "received_at TIMESTAMP_NTZ, units INT, channel STRING, note STRING"
    ),
    "sku_catalog": (
        "sku_id STRING, category STRING, title STRING, stocked BOOLEAN, unit_cost DOUBLE"
    ),
    "sales_csv_lines": "file_name STRING, line_no BIGINT, line_text STRING",
    "sales_updates": f"update_id BIGINT, received_at TIMESTAMP_NTZ, change_type STRING, {SALES_SCHEMA}",
    "saved_metrics": METRICS_SCHEMA,
    "forecast_log": (
        "forecast_id BIGINT, sku_id STRING, date DATE, issued_at TIMESTAMP_NTZ, "
        "naive_units DOUBLE, forest_units DOUBLE, boosting_units DOUBLE"
    ),
    "inventory_policies": (
        "policy_id BIGINT, sku_id STRING, valid_from DATE, lead_time_days INT, "
        "service_level DOUBLE, order_cost DOUBLE, holding_cost DOUBLE"
    ),
    "stock_counts": (
        "count_id BIGINT, sku_id STRING, counted_at TIMESTAMP_NTZ, on_hand BIGINT, on_order BIGINT"
    ),
    "promo_calendar": (
        "promo_id BIGINT, promo_name STRING, category STRING, start_mmdd INT, end_mmdd INT, "
        "strength DOUBLE"
    ),
}
REJECTED_UPDATES_SCHEMA = f"{TABLE_SCHEMAS['sales_updates']}, reason STRING"


def build_history_features_schema(spec: FeatureSpec) -> str:
    """Return DDL for the lag columns, then each window's rolling mean and standard deviation."""
    names = [f"lag_{k}" for k in spec.lags]
    names += [
        f"roll_{statistic}_{n}" for n in spec.windows for statistic in ("mean", "std")
    ]
    return ", ".join(f"{name} DOUBLE" for name in names)


def features(spec: FeatureSpec) -> str:
    """Return the DDL schema of the feature table."""
    return ", ".join(
        [
            SALES_SCHEMA,
            build_history_features_schema(spec),
            *(f"{c} INT" for c in CALENDAR_FEATURES),
        ]
    )
