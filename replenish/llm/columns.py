"""Column helpers that let operators accept document tables with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def row_key() -> Column:
    """Return a document key that tolerates null or reused ids. Duplicate rows share a key."""
    # Make the fields nullable to match a stored key; otherwise a join casts it and shuffles again.
    key = F.struct("doc_id", F.xxhash64(sanitized_text()))
    return key.cast("struct<doc_id: long, text_hash: long>")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once and add each of its fields as a column."""
    temp_name = unique_column_name(df, "record")
    with_struct = df.withColumn(temp_name, struct_col)
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)
