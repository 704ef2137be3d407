"""Tests for lossless token ID round trips, compression and corruption detection."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from tokenizers import Tokenizer

from replenish.llm.range_coder import (
    BLOCK_IDS,
    MAX_ID,
    CorruptBlockError,
    decode_blocks,
    encode_blocks,
)
from replenish.llm.token_store import read_token_store, write_token_store
from tests.helpers import sort_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

RNG = np.random.default_rng(0)
BLOCKS = {
    "one id": np.array([7]),
    "constant": np.full(BLOCK_IDS, 3),
    "all distinct": RNG.permutation(50_000)[:BLOCK_IDS],
    "extremes": np.array([0, MAX_ID, 255, 510, 0, MAX_ID]),
    "skewed": RNG.choice(16, BLOCK_IDS, p=[0.85, *[0.01] * 15]),
    "cycle": np.resize(RNG.permutation(64), BLOCK_IDS),
    "cycle of pairs": np.resize(
        [0, 0, 1, 0, 2, 0, 3, 1, 1, 2, 1, 3, 2, 2, 3, 3], BLOCK_IDS
    ),
    "surprise": np.array([*[5] * 3000, *range(1000)]),
}


def test_blocks_round_trip_in_batch_and_individually():
    encoded_blocks = encode_blocks(list(BLOCKS.values()))
    for block, encoded, decoded in zip(
        BLOCKS.values(), encoded_blocks, decode_blocks(encoded_blocks)
    ):
        assert encode_blocks([block]) == [encoded]
        assert list(decoded) == list(decode_blocks([encoded])[0]) == list(block)


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(0, 4) | st.integers(0, 70_000), min_size=1), min_size=1
    )
)
def test_arbitrary_blocks_round_trip(blocks):
    decoded = decode_blocks(encode_blocks([np.array(block * 7) for block in blocks]))
    assert [list(block) for block in decoded] == [block * 7 for block in blocks]


@pytest.mark.parametrize(
    ("name", "bits"), [("skewed", 1.45), ("cycle", 0.8), ("cycle of pairs", 0.4)]
)
def test_each_context_order_improves_compression(name, bits):
    """Without the matching context order, these blocks would need 4, 6 and 2 bits per ID."""
    assert 8 * len(encode_blocks([BLOCKS[name]])[0]) / BLOCK_IDS < bits


def test_corrupted_block_raises_or_decodes_correctly():
    block = RNG.integers(0, 40, 90)
    (encoded,) = encode_blocks([block])
    # Synthetic test data: deliberately corrupt each copy by flipping one bit.
    bit_flipped = [
        encoded[:i] + bytes([encoded[i] ^ 16]) + encoded[i + 1 :]
        for i in range(len(encoded))
    ]
    n_decoded = 0
    for corrupted in [*bit_flipped, b"", encoded[:20], encoded[:-1], encoded[:-9]]:
        try:
            assert list(decode_blocks([corrupted])[0]) == list(block)
            n_decoded += 1
        except CorruptBlockError:
            pass
    assert n_decoded <= 6


@pytest.mark.parametrize("block", [[-1], [MAX_ID + 1], [0] * (BLOCK_IDS + 1)])
def test_rejects_invalid_blocks(block):
    with pytest.raises(ValueError, match="a block holds"):
        encode_blocks([np.array(block)])


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_store_is_contiguous_and_ordered_by_doc_id(
    spark, folder, configure, monkeypatch, name
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr("replenish.llm.token_store._SEGMENT_TEXT_BYTES", 1000)
    monkeypatch.setattr("replenish.llm.token_store._LANES", 8)
    rows = [*make_edge_case_rows(), *((1000 - n, generate_text(n)) for n in range(80))]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), "origin", "tie", "start", "part"
    )
    write_token_store(docs_df, folder, 1, get_tokenizer_path(name))
    stored = sorted(
        read_token_store(spark, folder).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = [
        (i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])
        for i, t in rows
    ]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored]
    assert sort_rows(actual) == sort_rows(expected)
    assert [doc_id for doc_id, _ in actual] == [
        doc_id for doc_id, _ in sort_rows(expected)
    ]
    assert [row.n_tokens for row in stored] == [len(ids) for _, ids in actual]
    assert [row.start for row in stored] == [
        0,
        *(row.start + row.n_tokens for row in stored[:-1]),
    ]
    assert spark.read.parquet(f"{folder}/parts").count() > 3


def test_store_rejects_overwrite_and_detects_corruption(spark, folder, tmp_path):
    docs_df = make_documents_df(spark, [(1, generate_text(1))])
    write_token_store(docs_df, folder, 1)
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(docs_df, folder, 1)

    # Synthetic test data: a deliberately corrupted copy of the store.
    segments = pq.read_table(f"{folder}/segments")
    (row,) = segments.to_pylist()
    row["blocks"] = [block[:-30] + bytes(30) for block in row["blocks"]]
    corrupt_dir = tmp_path / "copy"
    (corrupt_dir / "segments").mkdir(parents=True)
    (corrupt_dir / "parts").symlink_to(Path(folder, "parts"))
    with pytest.raises(ValueError, match="lost files"):
        read_token_store(spark, str(corrupt_dir))
    pq.write_table(
        pa.Table.from_pylist([row], segments.schema),
        corrupt_dir / "segments" / "0.parquet",
    )
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(corrupt_dir)).collect()


def test_empty_input_writes_empty_store(spark, folder):
    write_token_store(make_documents_df(spark, []), folder, 1)
    assert read_token_store(spark, folder).collect() == []
