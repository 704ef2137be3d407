"""Backfill a streaming job's tables from historical batch tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replenish.sources.folders import Folder, get_writer_with_success_marker
from replenish.sources.tables import BATCH_BYTES, stream_table
from replenish.streaming.job import StreamJob


class Feed(NamedTuple):
    """Historical ``rows`` of table ``name``, and how to partition them into deliveries.

    If ``arrival`` names a timestamp column, deliveries are equal-width time buckets in
    chronological order. Otherwise rows are distributed evenly in no particular order, and rows
    with the same values in the ``together`` columns go to the same delivery.
    """

    name: str
    rows: DataFrame
    arrival: str | None = None
    together: Sequence[str] = ()

    def digest(self) -> tuple:
        """Return the row count and a checksum that is independent of row order and file layout."""
        columns = [self.rows[name] for name in self.rows.columns]
        row_hash = F.xxhash64(*columns, *(column.isNull() for column in columns))
        return tuple(
            self.rows.agg(F.count("*"), F.sum(row_hash.cast("decimal(19)"))).first()
        )

    def delivery(self, n_deliveries: int) -> Column:
        if self.arrival:
            arrival_seconds = F.unix_seconds(F.col(self.arrival).cast("timestamp"))
            bounds = F.struct(
                F.min(arrival_seconds).alias("first"),
                (F.max(arrival_seconds) + 1).alias("end"),
            )
            span = self.rows.agg(bounds).scalar()
            return F.zeroifnull(
                F.width_bucket(
                    arrival_seconds, span["first"], span["end"], n_deliveries
                )
                - 1
            )
        partition_key = (
            F.xxhash64(*self.together)
            if self.together
            else F.monotonically_increasing_id()
        )
        return F.pmod(partition_key, n_deliveries)


def replay(job: StreamJob, *feeds: Feed, n_deliveries: int = 3) -> DataFrame:
    """Replay historical rows through ``job`` in several deliveries and return its final result.

    Each delivery is moved to ``<job folder>/inbox/<table>`` while the job is stopped. The job then
    resumes from its checkpoint and processes it, as it would on later scheduled runs. An
    interrupted replay can be rerun with the same rows, but fails if the job folder was backfilled
    with different input. Write new rows to the inbox instead.
    """
    staged_feeds = [_StagedFeed(job, feed, n_deliveries) for feed in feeds]
    for delivery_id in range(n_deliveries):
        for staged_feed in staged_feeds:
            staged_feed.deliver(delivery_id)
        job.catch_up(*(staged_feed.stream for staged_feed in staged_feeds))
    return job.read()


class _StagedFeed:
    """Stages a feed as partitioned Parquet and moves each delivery into the stream's inbox."""

    def __init__(self, job: StreamJob, feed: Feed, n_deliveries: int):
        self.outbox = Folder(job.spark, f"{job.folder}/outbox/{feed.name}")
        self.inbox = Folder(job.spark, f"{job.folder}/inbox/{feed.name}").create()
        metadata_folder = Folder(job.spark, f"{job.folder}/feeds/{feed.name}")
        metadata_folder.claim(f"{feed.digest()} in {n_deliveries}", "input")
        if not self.outbox.is_finished():
            deliveries = feed.rows.withColumn("delivery", feed.delivery(n_deliveries))
            get_writer_with_success_marker(deliveries).partitionBy("delivery").mode(
                "overwrite"
            ).parquet(self.outbox.path)
        # Rows sharing a ``together`` key may span several files, so read each delivery as one batch.
        batch_bytes = None if feed.together else BATCH_BYTES
        self.stream = stream_table(job.spark, self.inbox.path, feed.name, batch_bytes)

    def deliver(self, delivery_id: int) -> None:
        if f"delivery={delivery_id}" in self.outbox.names():
            self.outbox.hand_over(f"delivery={delivery_id}", self.inbox)
