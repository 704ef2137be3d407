"""Tests for CSV I/O, scratch directories and stored tables."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from replenish import schemas
from replenish.config import BOOSTING, FOREST, NAIVE
from replenish.sources import csv_files
from replenish.sources.folders import (
    materialize,
    temporary_tables,
    new_scratch_path,
    write_parquet,
)
from replenish.sources.stored import AppendTable, KeyedTable, row_changes
from tests.helpers import (
    assert_rows_equal,
    read_csv_lines,
    day,
    collect_sorted,
    make_sales_rows,
    table,
)

KEY_VALUE_SCHEMA = "k INT, v STRING"


def test_sales_csv_is_sorted_and_numbered_across_part_files(spark, configure, folder):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_sales_rows(" a", [None], category='x,"y"') + make_sales_rows(
        "b", range(-1, 99), category=None
    )
    csv_files.write_sales_csv(table(spark, make_sales_rows("replaced", [1])), folder)
    csv_files.write_sales_csv(table(spark, rows[::-1]), folder)

    header, lines = read_csv_lines(folder)
    assert len(list(Path(folder).glob("part-*"))) > 1
    assert header == "date,sku_id,category,units_sold"
    assert lines[:2] == ['2024-01-01, a,"x,""y""",', "2024-01-01,b,,-1"]
    numbered = csv_files.read_sales_csv(spark, folder, row_numbers=True)
    assert collect_sorted(numbered) == [(n, *row) for n, row in enumerate(rows, 1)]


def test_sales_csv_round_trips_special_characters_and_boundary_values(spark, folder):
    rng = random.Random(0)

    def random_text():
        # Generate text from characters that CSV tools often treat specially.
        return "".join(
            rng.choices('a,"\\ \t\r\n#\0\x85\u2028\ufeff', k=rng.randint(1, 4))
        )

    units = [None, 0, 2**63 - 1, -(2**63)]
    rows = [
        (day(i), random_text(), random_text(), rng.choice(units)) for i in range(2000)
    ]
    csv_files.write_sales_csv(table(spark, rows), folder)
    assert_rows_equal(csv_files.read_sales_csv(spark, folder, multiline=True), rows)


def test_metrics_csv_uses_custom_header_and_model_order(spark, folder):
    rows = [
        ("a", model, 1.5, 2.25, None) for model in ("Average", BOOSTING, FOREST, NAIVE)
    ]
    csv_files.write_metrics_csv(table(spark, rows, "saved_metrics"), folder)
    assert read_csv_lines(folder) == (
        "sku_id,model,MAE,RMSE,MAPE_%",
        [f"a,{model},1.5,2.25," for model in (NAIVE, FOREST, BOOSTING, "Average")],
    )
    assert_rows_equal(csv_files.read_metrics_csv(spark, folder), rows)


def test_plan_csv_round_trip(spark, folder):
    rows = [
        ("a", 175.9, 64.7, 238.0, 1117.0, 896.0, 0.95, 5),
        ("b", 1e9, *[None] * 4, 0.5, 0),
    ]
    csv_files.write_plan_csv(table(spark, rows[::-1], schemas.PLAN_SCHEMA), folder)
    assert read_csv_lines(folder)[1][0] == "a,175.9,64.7,238.0,1117.0,896.0,0.95,5"
    assert collect_sorted(csv_files.read_plan_csv(spark, folder)) == rows


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    text = "units_sold,note,sku_id,date,category\n12.0,x,007,2024-01-01,\n"
    (tmp_path / "s.csv").write_text(text)
    assert collect_sorted(csv_files.read_sales_csv(spark, str(tmp_path))) == [
        (day(0), "007", None, 12)
    ]


# Synthetic lines with intentionally malformed values.
@pytest.mark.parametrize("line", ["01/02/2024,a,Toys,1", "2024-01-01,a,Toys,2.5"])
def test_malformed_csv_value_raises(spark, tmp_path, line):
    (tmp_path / "s.csv").write_text(f"date,sku_id,category,units_sold\n{line}\n")
    with pytest.raises(SparkRuntimeException, match="malformed"):
        csv_files.read_sales_csv(spark, str(tmp_path)).collect()


def test_mismatched_csv_headers_raise(spark, tmp_path):
    (tmp_path / "1.csv").write_text(
        "date,sku_id,category,units_sold\n2024-01-01,a,Toys,1\n"
    )
    (tmp_path / "2.csv").write_text(
        "date,category,sku_id,units_sold\n2024-01-01,Toys,b,1\n"
    )
    with pytest.raises(Py4JJavaError, match="header does not conform"):
        csv_files.read_sales_csv(spark, str(tmp_path)).collect()


def test_lines_are_numbered_per_file_across_input_splits(spark, configure, tmp_path):
    configure("spark.sql.files.maxPartitionBytes", "200")
    lines_by_file = {"a.csv": ["", *map(str, range(300)), "", "end"], "b.csv": ["only"]}
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("\r\n".join(lines), encoding="utf-8-sig")
    lines = csv_files.read_lines(spark, str(tmp_path))
    assert collect_sorted(
        lines, F.substring_index("file_name", "/", -1), "line_no", "line_text"
    ) == [
        (name, n, text)
        for name in lines_by_file
        for n, text in enumerate(lines_by_file[name], 1)
    ]


def test_write_parquet_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        write_parquet(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_scratch_path_uses_checkpoint_dir_and_requires_it_on_cluster(spark):
    assert new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_temporary_tables_deletes_only_tables_created_in_context(spark):
    def get_input_paths(df):
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    retained_paths = get_input_paths(materialize(spark.range(1), "kept"))
    with temporary_tables():
        temp_paths = get_input_paths(materialize(spark.range(1), "passing"))
        assert temp_paths[0].exists()
    assert retained_paths[0].exists() and not temp_paths[0].exists()


@pytest.mark.parametrize("compact_every", [2, 32])
def test_keyed_table_applies_row_changes(spark, folder, compact_every):
    keyed_table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["k"], compact_every)
    assert not keyed_table.exists() and keyed_table.read().isEmpty()
    for rows in [
        [(1, "a"), (2, "b")],
        [(1, None), (2, "b"), (3, "c")],
        [(3, "d")],
        [(1, "e")],
    ]:
        keyed_table.apply(
            row_changes(keyed_table.read(), table(spark, rows, KEY_VALUE_SCHEMA), ["k"])
        )
        assert_rows_equal(
            KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["k"]).read(), rows
        )
    assert len(keyed_table.superseded()) == (2 if compact_every == 2 else 0)


def test_append_table_compaction_does_not_drop_or_duplicate_rows(spark, folder):
    append_table = AppendTable(spark, folder, KEY_VALUE_SCHEMA, compact_every=2)
    rows = [(k, "x") for k in range(4)]
    for row in rows:
        append_table.append(table(spark, [row], KEY_VALUE_SCHEMA))
    assert_rows_equal(append_table.read(), rows)
    assert len(append_table.superseded()) == 2


def test_row_changes_labels_inserts_updates_and_deletes(spark):
    before = table(spark, [(1, None), (2, None), (3, "gone")], KEY_VALUE_SCHEMA)
    after = table(spark, [(1, None), (2, "set"), (4, None)], KEY_VALUE_SCHEMA)
    expected = [(2, "update", "set"), (3, "delete", None), (4, "insert", None)]
    assert_rows_equal(row_changes(before, after, ["k"]), expected)


def test_failed_merge_leaves_table_unchanged(spark, folder):
    keyed_table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["k"])
    keyed_table.replace(table(spark, [(1, "old")], KEY_VALUE_SCHEMA))
    value = F.when(F.col("id") < 7, "new").otherwise(F.raise_error("lost executor"))
    with pytest.raises(SparkRuntimeException):
        keyed_table.merge(
            spark.range(8).select(F.col("id").cast("int").alias("k"), value.alias("v"))
        )
    assert_rows_equal(keyed_table.read(), [(1, "old")])


def test_incomplete_commits_are_ignored_and_retries_are_idempotent(spark, folder):
    append_table = AppendTable(spark, folder, KEY_VALUE_SCHEMA)
    append_table.append(table(spark, [(1, "half")], KEY_VALUE_SCHEMA), number=0)
    next(Path(folder).glob("*/_SUCCESS")).unlink()
    assert not append_table.exists()
    for attempt in ("whole", "again"):
        append_table.append(table(spark, [(1, attempt)], KEY_VALUE_SCHEMA), number=0)
    assert_rows_equal(append_table.read(), [(1, "whole")])
