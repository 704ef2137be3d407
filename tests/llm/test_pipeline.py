"""Test that each pipeline stage's output feeds the next. All texts and addresses are synthetic."""

import os

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run_pipeline
from tests.helpers import to_arrow_table, sort_rows, collect_sorted
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
BENCHMARK_ITEM = generate_text("benchmark item", 30)


def add_document_metadata(rows):
    return [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]


@pytest.fixture
def tables(spark, tmp_path):
    benchmark = to_arrow_table([(1, BENCHMARK_ITEM)], "item_id BIGINT, text STRING")
    pq.write_table(benchmark, tmp_path / "benchmark.parquet")
    return str(tmp_path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(
    spark, tables, folder
):
    clean_rows = [(n, generate_text(n, 300)) for n in range(40)]
    dirty_texts = {
        100: generate_text(100).replace(" ", "%%% "),
        101: "Too short.",
        102: clean_rows[3][1].replace(" the ", "  The "),
        103: f"{generate_text(103)} {BENCHMARK_ITEM} {generate_text(104)}",
        104: f"{generate_text(105)} Mail jo@example.com.",
    }
    rows = add_document_metadata([*clean_rows, clean_rows[0], *dirty_texts.items()])
    pq.write_table(to_arrow_table(rows, SCHEMA), f"{tables}/documents.parquet")
    checkpoints_before = os.listdir(spark.conf.get("spark.checkpoint.dir"))
    tokens_df = run_pipeline(spark, tables, folder)

    stage_dfs = [spark.read.parquet(f"{folder}/{name}.parquet") for name, _ in STAGES]
    remaining_ids = [
        sorted(row.doc_id for row in df.collect() if row.doc_id >= 100)
        for df in stage_dfs
    ]
    assert remaining_ids == [[102, 103, 104], [103, 104], [104], [104], [104]]
    expected = add_document_metadata(
        [*clean_rows, (104, f"{generate_text(105)} Mail [EMAIL].")]
    )
    assert collect_sorted(stage_dfs[3]) == expected
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected_tokens = [
        (doc_id, tokenizer.encode(text).ids) for doc_id, text, *_ in expected
    ]
    assert collect_sorted(tokens_df, "doc_id", "token_ids") == expected_tokens
    assert os.listdir(spark.conf.get("spark.checkpoint.dir")) == checkpoints_before


# Edge-case rows retained by each stage: quality_rules keeps those with at least 20 words,
# near_duplicates keeps one per fingerprint, and the other stages keep all of them.
EXPECTED_RETAINED_IDS = {
    "quality_rules": [None, -7, 13, 50, 50, 51, 51],
    "near_duplicates": [None, -7, 0, *range(3, 14), 50, 51, 51],
}


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_stage_handles_edge_cases_conflicting_columns_and_empty_input(
    spark, tables, name, stage
):
    conflicting_columns = [
        "kept",
        "counts",
        "fingerprint",
        "key",
        "rank",
        "spans",
        "original",
        "record",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, add_document_metadata(make_edge_case_rows()), SCHEMA),
        *conflicting_columns,
    )
    result_df = stage(spark, docs_df, tables)
    added_columns = (
        ["token_ids", "n_tokens", "decoded"] if stage is STAGES[-1][1] else []
    )
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    assert result_df.columns == docs_df.columns + added_columns

    rows = collect_sorted(result_df.drop(*added_columns))
    all_ids = [doc_id for doc_id, _ in sort_rows(make_edge_case_rows())]
    assert [row[0] for row in rows] == EXPECTED_RETAINED_IDS.get(name, all_ids)
    assert set(rows) <= set(collect_sorted(docs_df))
    assert stage(spark, make_documents_df(spark, [], SCHEMA), tables).collect() == []
