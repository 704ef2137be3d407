"""Streaming jobs that ingest seller files and sales corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from replenish import schemas
from replenish.operators import corrections, seller_files
from replenish.scaling import broadcast_if_small, cached
from replenish.schemas import SKU_DAY_KEY
from replenish.sources.csv_files import add_line_numbers, stream_text
from replenish.sources.folders import materialize
from replenish.sources.stored import AppendTable, DateFilter, KeyedTable
from replenish.streaming.job import StreamJob
from replenish.streaming.repeats import deduplicate_stream


class SalesInboxStream(StreamJob):
    """Ingests each sales file once and records a per-file summary in the ledger table.

    The input is either ``csv_files.stream_text`` on a folder of CSV files, or pre-numbered lines
    that arrive as complete files. Valid lines go to ``sales`` and invalid lines to ``rejected``.
    """

    inputs = ("sales_files",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        sales_schema = f"{schemas.SALES_SCHEMA}, file_name STRING, line_no BIGINT"
        ledger_schema = (
            "file_name STRING, n_valid BIGINT, n_rejected BIGINT, total_units BIGINT, "
            "last_date DATE"
        )
        self.sales = AppendTable(spark, f"{folder}/sales", sales_schema)
        self.rejected = AppendTable(
            spark, f"{folder}/rejected_lines", schemas.REJECTED_LINES_SCHEMA
        )
        self.table = AppendTable(spark, f"{folder}/ledger", ledger_schema)

    def streams_from(self, inbox: str) -> list[DataFrame]:
        return [stream_text(self.spark, f"{inbox}/{name}") for name in self.inputs]

    def prepare(self, files: DataFrame) -> DataFrame:
        return files

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = (
            batch_df if "line_no" in batch_df.columns else add_line_numbers(batch_df)
        )
        with cached(seller_files.validate_lines(lines)) as validated_lines:
            self.sales.append(seller_files.get_valid_lines(validated_lines), batch_id)
            self.rejected.append(
                seller_files.get_rejected_lines(validated_lines), batch_id
            )
            self.table.append(
                seller_files.summarize_files(lines, validated_lines), batch_id
            )


class SalesUpdatesStream(StreamJob):
    """Maintains the latest correction and the update count for each SKU and day.

    Deletes are kept as tombstones so that an older, late-arriving update cannot restore the row.
    Invalid updates go to ``rejected``.
    """

    inputs = ("sales_updates",)

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = (
            "sku_id STRING, date DATE, update_id BIGINT, is_deleted BOOLEAN, category STRING, "
            "units_sold BIGINT, n_updates BIGINT"
        )
        self.rejected = AppendTable(
            spark, f"{folder}/rejected_updates", schemas.REJECTED_UPDATES_SCHEMA
        )
        self.table = KeyedTable(
            spark, f"{folder}/corrections", schema, SKU_DAY_KEY, dated_by="date"
        )

    def prepare(self, updates: DataFrame) -> DataFrame:
        return deduplicate_stream(updates, ["update_id"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # The batch is read several times, so materialize it to run its stateful operators only once.
        updates = materialize(batch_df, "updates")
        self.rejected.append(corrections.get_invalid_updates(updates), batch_id)
        valid_updates = corrections.get_valid_updates(updates).withColumn(
            "n_updates", F.lit(1)
        )
        # Safe to collect to the driver: the number of distinct dates is small.
        changed_dates = DateFilter(
            only=valid_updates.agg(F.collect_set("date")).first()[0]
        )
        existing = self.table.read(
            changed_dates,
            broadcast_if_small(valid_updates.select(SKU_DAY_KEY).distinct()),
        )
        n_updates = F.sum("n_updates").alias("n_updates")
        self.table.merge(
            corrections.get_latest_per_sku_day(
                existing.unionByName(valid_updates), n_updates
            ),
            batch_id,
        )
