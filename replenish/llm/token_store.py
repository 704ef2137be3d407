"""Storage for a corpus as a single compressed stream of token ids, in ascending ``doc_id`` order.

A store is a directory with two Parquet tables, so Spark can commit it safely on any file system.

    segments/   groups of whole documents: their ids, lengths and range-coded token blocks (see
                ``range_coder``); ``offset`` is the segment's token offset within its partition
    parts/      one row per partition, with its global token offset; written last as a commit marker
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from replenish.llm.batches import WorkerLocal, iter_batch_slices
from replenish.llm.columns import sanitized_text
from replenish.llm.range_coder import (
    BLOCK_IDS,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from replenish.llm.vocabulary import build_library_encoder, read_tokenizer_definition

_SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "blocks": pa.list_(pa.binary()),
    }
)
_DOCUMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "offset": pa.int64(),
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "ids": pa.binary(),
    }
)
# Blocks encoded or decoded per batch: enough for efficient NumPy vectorisation, in about 150 MB.
_LANES = 2048
_SEGMENT_TEXT_BYTES = 8 * 2**20


def write_token_store(
    docs_df: DataFrame, path: str, end_id: int, tokenizer_file: str | None = None
) -> None:
    """Encode every text with the ``tokenizers`` library, append ``end_id``, and write a new store.

    Requires one range shuffle of the texts; only per-partition totals move to a single partition.
    Null or empty text is stored as ``end_id`` alone, and long text spans multiple blocks. Null ids
    sort first. Rows with duplicate ids are all stored, ordered by a hash of their text. Other
    columns are ignored, and empty input produces an empty store. An existing store is never
    overwritten.
    """
    spark = docs_df.sparkSession
    definition = read_tokenizer_definition(tokenizer_file)
    encoder = WorkerLocal(spark, lambda: build_library_encoder(definition))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segments = (
            (
                batch["doc_id"][chunk].to_pylist(),
                *_build_token_blocks(encoder.get()(batch["text"][chunk]), end_id),
            )
            for batch in batches
            for chunk in iter_batch_slices(batch["text"], _SEGMENT_TEXT_BYTES)
        )
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for doc_ids, lengths, blocks in _convert_blocks_in_batches(
            segments, encode_blocks
        ):
            row = [partition_id, offset, int(lengths.sum()), doc_ids, lengths, blocks]
            yield pa.record_batch([[value] for value in row], _SEGMENT_SCHEMA)
            offset += int(lengths.sum())

    # Salt with the source partition id so that heavily duplicated rows spread across tasks.
    salted_df = docs_df.select(
        F.col("doc_id").cast("long"),
        sanitized_text().alias("text"),
        F.spark_partition_id().alias("origin"),
    ).withColumn("tie", F.xxhash64("text"))
    sort_cols = ["doc_id", "tie"]
    sorted_df = salted_df.repartitionByRange(*sort_cols, "origin").sortWithinPartitions(
        sort_cols
    )
    segments_df = sorted_df.select("doc_id", "text").mapInArrow(
        encode_partition, from_arrow_schema(_SEGMENT_SCHEMA)
    )
    # Rows are large and already compressed, so the writer must check the page size after each row.
    write_options = {
        "parquet.enable.dictionary": False,
        "parquet.page.size.row.check.min": 1,
    }
    segments_df.write.options(**write_options).parquet(
        f"{path}/segments", compression="none"
    )

    totals_df = (
        _read_segments(spark, path)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    totals_df.withColumn("start", start_offset).write.parquet(f"{path}/parts")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    ``ids`` contains little-endian unsigned 32-bit integers, including the end id. Every block's
    checksum is verified, and corrupt data or a missing file fails the job. Token ids are never
    shuffled.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (tuple(row.values()) for batch in batches for row in batch.to_pylist())
        for (
            partition_id,
            offset,
            _,
            doc_ids,
            lengths,
            blocks,
        ) in _convert_blocks_in_batches(rows, decode_blocks):
            ids = np.concatenate(blocks)
            bounds = np.cumsum([0, *lengths])
            if bounds[-1] != len(ids):
                raise CorruptBlockError(
                    "a segment's blocks do not add up to its documents"
                )
            buffers = [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)]
            packed_ids = pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers)
            columns = [
                [partition_id] * len(lengths),
                offset + bounds[:-1],
                doc_ids,
                lengths,
                packed_ids,
            ]
            yield pa.record_batch(columns, _DOCUMENT_SCHEMA)

    segments_df = _read_segments(spark, path)
    parts_df = spark.read.schema("part int, n_tokens long, start long").parquet(
        f"{path}/parts"
    )
    if (
        segments_df.agg(F.sum("n_tokens")).first()
        != parts_df.agg(F.sum("n_tokens")).first()
    ):
        raise ValueError(f"{path} is unfinished, or has lost files")
    docs_df = segments_df.mapInArrow(
        decode_partition, from_arrow_schema(_DOCUMENT_SCHEMA)
    )
    # Small enough to broadcast: one narrow row per written partition.
    parts_df = F.broadcast(parts_df.drop("n_tokens"))
    start = F.col("start") + F.col("offset")
    return docs_df.join(parts_df, "part").select(
        "doc_id", start.alias("start"), "n_tokens", "ids"
    )


def _read_segments(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SEGMENT_SCHEMA)).parquet(
        f"{path}/segments"
    )


def _build_token_blocks(
    ids: pa.ListArray, end_id: int
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Append ``end_id`` to each document; return the lengths and the id stream split into blocks."""
    bounds = ids.offsets.to_numpy().astype(np.int64)
    stream = np.insert(ids.values.to_numpy(), bounds[1:], end_id)
    return np.diff(bounds) + 1, np.split(
        stream, range(BLOCK_IDS, len(stream), BLOCK_IDS)
    )


def _convert_blocks_in_batches(
    rows: Iterable[tuple], convert: Callable[[list], list]
) -> Iterator[tuple]:
    """Convert the blocks in each row's last field, batching up to ``_LANES`` blocks across rows."""

    def convert_batch(batch: list[tuple]) -> Iterator[tuple]:
        blocks = [block for row in batch for block in row[-1]]
        starts = range(0, len(blocks), _LANES)
        results = (
            result
            for start in starts
            for result in convert(blocks[start : start + _LANES])
        )
        return ((*row[:-1], list(islice(results, len(row[-1])))) for row in batch)

    batch, n_blocks = [], 0
    for row in rows:
        if n_blocks + len(row[-1]) > _LANES:
            yield from convert_batch(batch)
            batch, n_blocks = [], 0
        batch.append(row)
        n_blocks += len(row[-1])
    yield from convert_batch(batch)
