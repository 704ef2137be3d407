"""Test the named queries on the sample corpus against reference implementations and its labels."""

import hashlib
import re
import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from replenish.llm import queries
from replenish.llm.__main__ import main
from replenish.llm.token_store import read_token_store
from tests.helpers import to_arrow_table, collect_sorted
from tests.llm.corpus import read_sample_rows, get_tokenizer_path
from tests.llm.test_chat import render_chatml
from tests.llm.test_licenses import reference_license_matches
from tests.llm.test_near_duplicates import reference_duplicate_groups
from tests.llm.test_personal_data import PII_PATTERNS, reference_pii_spans
from tests.llm.test_quality_rules import plain_counts

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def write_tables(tables_dir, rows):
    for name, schema in SCHEMAS.items():
        pq.write_table(to_arrow_table(rows, schema), tables_dir / f"{name}.parquet")
    return str(tables_dir)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(shop):
    return dict(sorted(read_sample_rows(shop, "documents", "doc_id", "text")))


@pytest.fixture(scope="module")
def tokenized(texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    token_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts.values()
    ]
    return token_ids, [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in token_ids
    ]


def test_bpe_round_trip(spark, shop, texts, tokenized):
    assert collect_sorted(queries.bpe_round_trip(spark, shop)) == [
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(decoded))
        for doc_id, ids, decoded in zip(texts, *tokenized)
    ]


def test_token_store_round_trip(spark, shop, texts, tokenized):
    ids_with_eos = [np.array([*ids, 1], "<u4") for ids in tokenized[0]]
    offsets = accumulate(map(len, ids_with_eos), initial=0)
    expected = zip(
        texts, offsets, map(len, ids_with_eos), map(zlib.crc32, ids_with_eos)
    )
    assert collect_sorted(queries.token_store_round_trip(spark, shop)) == list(expected)


def test_personal_data_spans(spark, shop, texts):
    rows = collect_sorted(queries.personal_data_spans(spark, shop))
    for (doc_id, *counts, digest, spans), text in zip(
        rows, texts.values(), strict=True
    ):
        expected_spans = reference_pii_spans(text)
        serialized_spans = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == kind for span in expected_spans) for kind in PII_PATTERNS
        ]
        assert digest == sha256(",".join(serialized_spans)) and set(
            serialized_spans
        ) <= set(spans.split(","))
        assert expected_spans or not spans or re.search(r"\b[0-9]{16}\b", text), doc_id


def test_quality_votes_agree_with_held_out_labels(spark, shop, texts):
    report = {row.doc_id: row for row in queries.quality_votes(spark, shop).collect()}
    assert [report[doc_id][1:6] for doc_id in texts] == list(
        map(plain_counts, texts.values())
    )
    labels = read_sample_rows(shop, "labels", "doc_id", "quality")
    confusion = Counter(
        (is_good, report[i].kept) for i, is_good in labels if not report[i].base_failed
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_quality_grades_cover_every_document(spark, shop, texts):
    graded_pdf = queries.quality_grades(spark, shop).toPandas().set_index("doc_id")
    labels = read_sample_rows(shop, "labels", "doc_id", "quality", "toxic")
    assert sorted(graded_pdf.index) == list(texts)
    assert (
        graded_pdf.kept[
            [i for i, is_good, is_toxic in labels if is_good and not is_toxic]
        ].mean()
        > 0.97
    )
    assert graded_pdf.kept[[i for i, is_good, _ in labels if not is_good]].mean() < 0.05
    assert graded_pdf.kept[[i for i, _, is_toxic in labels if is_toxic]].mean() < 0.05


def test_chat_transcripts(spark, shop):
    turns = sorted(
        read_sample_rows(shop, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = [
        (i, render_chatml(turn[2:] for turn in conv))
        for i, conv in groupby(turns, lambda t: t[0])
    ]
    assert (
        collect_sorted(queries.chat_transcripts(spark, shop), "conv_id", "text")
        == expected
    )


def test_benchmark_contamination(spark, shop, texts):
    items = [text.casefold() for (text,) in read_sample_rows(shop, "benchmark", "text")]
    casefolded_texts = {doc_id: text.casefold() for doc_id, text in texts.items()}
    expected = [
        (doc_id, any(item in text for item in items))
        for doc_id, text in casefolded_texts.items()
    ]
    report_df = queries.benchmark_contamination(spark, shop)
    assert collect_sorted(report_df, "doc_id", "contaminated") == expected


def test_shuffled_shards(spark, shop, texts):
    rows = collect_sorted(queries.shuffled_shards(spark, shop))
    expected = [
        (i, len(t.encode()) + 8, zlib.crc32(t.encode()), "rows")
        for i, t in texts.items()
    ]
    assert [row[:4] for row in rows] == expected
    assert sorted(24 * slot + shard for *_, shard, slot, _ in rows) == list(
        range(len(texts))
    )


def test_simhash_groups(spark, shop, texts):
    expected = [
        (i, f"{simhash % 2**64:016x}", group_id)
        for i, simhash, group_id in reference_duplicate_groups(texts.items())
    ]
    assert collect_sorted(queries.simhash_groups(spark, shop)) == expected


def test_license_labels(spark, shop, texts):
    label_by_notice = {
        "All rights reserved": "all-rights-reserved",
        "under CC BY-NC": "cc-by-nc",
    }
    rows = collect_sorted(queries.license_labels(spark, shop))
    for (_, *metrics, base_labels, labels, score), text in zip(
        rows, texts.values(), strict=True
    ):
        *expected_metrics, phrase_labels = reference_license_matches(text)
        notice_labels = [
            label for notice, label in label_by_notice.items() if notice in text
        ]
        assert (metrics, base_labels) == (expected_metrics, ",".join(phrase_labels))
        assert (labels, score) == (
            ",".join(sorted(phrase_labels + notice_labels)),
            bool(labels),
        )


@pytest.mark.parametrize("query", queries.ALL_QUERIES)
def test_query_handles_nulls_in_all_non_id_columns(spark, tmp_path, query):
    result_df = query(spark, write_tables(tmp_path, [(7,), (None,)]))
    expected = [7] if query is queries.chat_transcripts else [None, 7]
    assert [row[0] for row in collect_sorted(result_df)] == expected


def test_cli_writes_token_store_and_result(spark, tmp_path, folder):
    main(
        [
            "token_store_round_trip",
            "--tables",
            write_tables(tmp_path, [(7,)]),
            "--out",
            folder,
        ]
    )
    output_dir = f"{folder}/token_store_round_trip"
    assert collect_sorted(read_token_store(spark, f"{output_dir}/tokens")) == [
        (7, 0, 1, b"\1\0\0\0")
    ]
    assert spark.read.parquet(f"{output_dir}/result.parquet").count() == 1
