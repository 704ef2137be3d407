"""Parse sellers' sales files and validate each line against its file's header."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenish.functions.csv_fields import (
    field_text,
    parse_date,
    parse_units,
    split_fields,
)
from replenish.scaling import can_broadcast, salted_join
from replenish.schemas import SALES_COLUMNS, SKU_DAY_KEY


def infer_file_layouts(lines: DataFrame) -> DataFrame:
    """Return the field count and sales column positions for each file with a valid header."""
    column_names = F.transform(split_fields(F.col("line_text")), field_text)
    headers = lines.filter("line_no = 1").select(
        "file_name", column_names.alias("names")
    )
    known_columns = F.filter("names", lambda name: name.isin(*SALES_COLUMNS))
    return headers.filter(
        F.sort_array(known_columns) == F.lit(sorted(SALES_COLUMNS))
    ).select(
        "file_name",
        F.size("names").alias("n_fields"),
        *(
            F.array_position("names", c).cast("int").alias(f"{c}_at")
            for c in SALES_COLUMNS
        ),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed sales columns, with a rejection ``reason`` if it is invalid.

    ``lines`` has the columns ``file_name``, ``line_no`` and ``line_text``. With few enough files,
    the layouts are broadcast to avoid shuffling the text; otherwise the join salts large files.
    ``line_text`` is retained only for rejected lines.
    """
    data_lines = lines.filter("line_no > 1")
    layouts = infer_file_layouts(lines)
    if can_broadcast(lines.filter("line_no = 1").select("file_name")):
        data_lines = data_lines.join(F.broadcast(layouts), "file_name", "left")
    else:
        data_lines = salted_join(
            data_lines, layouts, ["file_name"], spread_by="line_no", how="left"
        )

    fields = F.col("fields")
    raw_cols = {
        c: field_text(F.try_element_at(fields, f"{c}_at")) for c in SALES_COLUMNS
    }
    typed_cols = {
        "day": parse_date(F.col("date")),
        "units": parse_units(F.col("units_sold")),
    }
    reason = (
        F.when(F.col("n_fields").isNull(), "bad_header")
        .when(~F.size(fields).eqNullSafe(F.col("n_fields")), "bad_shape")
        .when(F.col("sku_id").isNull(), "missing_sku")
        .when(F.col("day").isNull(), "bad_date")
        .when(F.col("units").isNull() & F.col("units_sold").isNotNull(), "bad_units")
    )
    parse_result = F.struct(
        reason.alias("reason"),
        F.col("day").alias("date"),
        "sku_id",
        "category",
        F.col("units").alias("units_sold"),
    )
    split_lines = data_lines.withColumn("fields", split_fields(F.col("line_text")))
    # Emit the result through a generator so downstream filters do not each re-evaluate the split.
    validated = (
        split_lines.withColumns(raw_cols)
        .withColumns(typed_cols)
        .select("file_name", "line_no", "line_text", F.inline(F.array(parse_result)))
    )
    return validated.withColumn(
        "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
    )


def get_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the typed sales rows that passed ``validate_lines``, with source file and line number."""
    return validated.filter("reason IS NULL").select(
        *SALES_COLUMNS, "file_name", "line_no"
    )


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the lines rejected by ``validate_lines``, for sellers to correct."""
    return validated.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def deduplicate_sales(valid_lines: DataFrame) -> DataFrame:
    """Keep the last row per SKU and day, ordered by file name and then line number."""
    latest_record = F.max(F.struct("file_name", "line_no", "category", "units_sold"))
    deduplicated = valid_lines.groupBy(SKU_DAY_KEY).agg(latest_record.alias("last"))
    return deduplicated.select("date", "sku_id", "last.category", "last.units_sold")


def summarize_files(lines: DataFrame, validated: DataFrame) -> DataFrame:
    """Return load statistics for each file in ``lines``, including header-only files.

    A total that overflows BIGINT becomes null, so that one bad file cannot fail the whole batch.
    """
    is_valid = F.col("reason").isNull()
    file_stats = validated.groupBy("file_name").agg(
        F.count_if(is_valid).alias("n_valid"),
        F.count("reason").alias("n_rejected"),
        F.sum(F.when(is_valid, F.col("units_sold")).cast("decimal(18,0)")).alias(
            "total_units"
        ),
        F.max(F.when(is_valid, F.col("date"))).alias("last_date"),
    )
    summary = (
        lines.select("file_name")
        .distinct()
        .join(file_stats, "file_name", "left")
        .fillna(0)
    )
    return summary.withColumn("total_units", F.col("total_units").try_cast("bigint"))
