"""Base class for streaming jobs, each with one folder, one checkpoint and commits by batch ID."""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from replenish.scaling import get_shuffle_partitions
from replenish.sources.folders import Folder, temporary_tables
from replenish.sources.stored import AppendTable, KeyedTable
from replenish.sources.tables import stream_table

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class StreamJob(ABC):
    """A streaming query and the tables that it maintains in ``folder``.

    Commits are versioned by batch ID, and ``table`` commits last. Writes are idempotent: when a
    batch is retried after a restart, tables that already committed it skip it, so no data is lost
    or duplicated. Batch IDs are only valid for the checkpoint that issued them, so the job fails
    if either the checkpoint or the table was replaced or rolled back.
    """

    inputs: Sequence[str]
    output_mode = "append"
    table: AppendTable | KeyedTable

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Commit one micro-batch of ``prepare``'s output."""
        self.table.merge(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the job's result as of the last committed batch."""
        return self.table.read()

    def streams_from(self, inbox: str) -> list[DataFrame]:
        """Return a Parquet file stream from ``<inbox>/<table>`` for each table in ``inputs``."""
        return [
            stream_table(self.spark, f"{inbox}/{name}", name) for name in self.inputs
        ]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every`` (e.g. '5 minutes'), or ``availableNow`` if unset."""
        Folder(self.spark, self.folder).claim(type(self).__name__)
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(*streams)
            .writeStream.foreachBatch(self._on_batch)
            .trigger(**trigger)
        )
        with _use_default_conf(
            self.spark, _get_state_store_conf(self.spark, continuous=bool(every))
        ):
            return writer.start(
                outputMode=self.output_mode,
                checkpointLocation=f"{self.folder}/checkpoint",
            )

    def catch_up(self, *streams: DataFrame) -> None:
        """Process everything that has arrived since the last run, then return."""
        self.start(*streams).awaitTermination()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The offset log records a batch's offsets and planning time, which are stable across retries.
        offset_log_entry = Folder(
            self.spark, f"{self.folder}/checkpoint/offsets"
        ).read_text(str(batch_id))
        Folder(self.spark, f"{self.folder}/batches/{batch_id}").claim(
            offset_log_entry, "checkpoints"
        )
        version = self.table.version()
        if batch_id not in (version, version + 1):
            raise ValueError(
                f"{self.folder} has batch {version}; its checkpoint is at {batch_id}"
            )
        if batch_id > version:
            with temporary_tables():
                self.store(batch_df, batch_id)
        else:
            # The batch is already committed, but it must still run to update Spark's state store.
            batch_df.write.format("noop").mode("append").save()


def _get_state_store_conf(
    spark: SparkSession, continuous: bool
) -> dict[str, str | int | bool]:
    """Return RocksDB state store settings, since deduplication state can outgrow the executor heap.

    Changelog checkpointing makes frequent commits cheap, but is only enabled for long-running
    queries. A short-lived query stops before its changelogs are compacted into a snapshot, so each
    restart would have more of them to replay.
    """
    return {
        "spark.sql.shuffle.partitions": get_shuffle_partitions(spark),
        f"{_STATE_STORE_CONF_PREFIX}.providerClass": _ROCKSDB_PROVIDER,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": continuous,
        f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": False,
    }


@contextmanager
def _use_default_conf(
    spark: SparkSession, settings: Mapping[str, str | int | bool]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config when it starts."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
