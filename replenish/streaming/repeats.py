"""Streaming deduplication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_stream(stream: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate ``stream`` on ``key_columns``, assuming rows that share a key are identical.

    Every key is kept in state. A watermark would bound that state, but only by dropping late rows.
    """

    # Unlike batch deduplication, streaming deduplication has no map-side combine, so a burst of
    # duplicates would overload one task. Drop exact duplicates within each Arrow batch first.
    def deduplicate_within_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return stream.mapInArrow(deduplicate_within_batches, stream.schema).dropDuplicates(
        list(key_columns)
    )
