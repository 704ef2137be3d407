"""Arrow UDF helpers that apply Python functions to a column in size-bounded slices."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import replenish
from replenish.llm.columns import sanitized_text

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(replenish)

SLICE_BYTES = 4 * 2**20

BatchFunction = Callable[[pa.Array], Sequence]


class WorkerLocal:
    """An object lazily initialised once per Python worker and cached across a stage's tasks."""

    def __init__(self, spark: SparkSession, build: Callable[[], object]):
        self._shared = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self):
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = pickle.loads(cache["build"])()
        return cache["built"]


def iter_batch_slices(values: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice an array of texts or id lists, with at most ``n_bytes`` after each slice's first value."""
    if pa.types.is_list(values.type):
        sizes = 4 * pc.list_value_length(values).to_numpy().astype(np.int64)
    else:
        sizes = pc.binary_length(values).to_numpy()
    boundaries = np.flatnonzero(
        np.diff(np.cumsum(sizes, dtype=np.int64) // n_bytes, prepend=-1)
    )
    return (
        slice(start, end)
        for start, end in pairwise([*boundaries.tolist(), len(values)])
    )


def apply_batch_udf(
    spark: SparkSession,
    values: Column,
    build: Callable[[], BatchFunction],
    schema_ddl: str,
) -> Column:
    """Apply an Arrow UDF that maps each of the non-null ``values`` to a ``schema_ddl`` struct.

    ``build`` runs once per worker. It returns a function that maps an Arrow array of values to one
    sequence per struct field.
    """
    worker_func = WorkerLocal(spark, build)
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_schema(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch):
                columns = worker_func.get()(batch[batch_slice])
                arrays = [
                    pa.array(column, field.type)
                    for column, field in zip(columns, arrow_fields)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    # Mark the UDF nondeterministic so the optimiser does not evaluate it both in and after a filter.
    return F.arrow_udf(apply, schema).asNondeterministic()(values)


def apply_text_udf(
    spark: SparkSession, func: Callable[[str], tuple], schema_ddl: str
) -> Column:
    """Apply ``func`` to each document's full text using ``apply_batch_udf``."""

    def apply(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(func, texts.to_pylist())))

    return apply_batch_udf(spark, sanitized_text(), lambda: apply, schema_ddl)
