"""Daily forecast accuracy, from forecasts and sales that arrive on separate streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish.operators.backtest import evaluate_forecasts, stack_models
from replenish.operators.forecast_log import LOG_MODELS, latest_forecast_aggregates
from replenish.scaling import cached
from replenish.schemas import SKU_DAY_KEY
from replenish.sources.stored import DateFilter, KeyedTable, row_changes
from replenish.streaming.job import StreamJob


class ForecastAccuracyStream(StreamJob):
    """Maintains daily MAE, RMSE and MAPE per model, using each SKU's latest forecast.

    The two streams are unioned and aggregated by SKU and day rather than joined. This keeps one
    state row per SKU and day regardless of the number of forecasts, tolerates duplicates, and lets
    either side arrive first. Metrics are recomputed for dates whose forecast/actual pairs changed,
    so superseded forecasts do not affect the result.
    """

    inputs = ("forecast_log", "daily_sales")
    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        value_fields = ", ".join(
            f"{name} DOUBLE" for name in ["actual", *LOG_MODELS.values()]
        )
        metrics_schema = "date DATE, model STRING, n_skus BIGINT, mae DOUBLE, rmse DOUBLE, mape_pct DOUBLE"
        pairs_schema = f"sku_id STRING, date DATE, {value_fields}"
        self.pairs = KeyedTable(
            spark, f"{folder}/pairs", pairs_schema, SKU_DAY_KEY, dated_by="date"
        )
        self.table = KeyedTable(
            spark, f"{folder}/accuracy", metrics_schema, ["date", "model"]
        )

    def prepare(self, forecasts: DataFrame, sales: DataFrame) -> DataFrame:
        events = forecasts.unionByName(sales, allowMissingColumns=True)
        actual = F.max("units_sold").cast("double").alias("actual")
        daily_pairs = events.groupBy(SKU_DAY_KEY).agg(
            actual, *latest_forecast_aggregates()
        )
        return daily_pairs.filter("actual IS NOT NULL AND forecast_id IS NOT NULL")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.pairs.merge(batch_df, batch_id)
            # Safe to collect to the driver: the number of distinct dates is small.
            changed_dates = DateFilter(
                only=batch_df.agg(F.collect_set("date")).first()[0]
            )
        pairs = stack_models(self.pairs.read(changed_dates), LOG_MODELS)
        updated_metrics = evaluate_forecasts(pairs, self.table.key, count_as="n_skus")
        existing_metrics = self.table.read().filter(changed_dates.include("date"))
        self.table.apply(
            row_changes(existing_metrics, updated_metrics, self.table.key), batch_id
        )
