"""Test that BPE token IDs and decoded text exactly match the reference ``tokenizers`` library."""

import json
import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from replenish.llm import vocabulary
from replenish.llm.bpe import BytePairCodec, decode_documents, encode_documents
from tests.helpers import sort_rows, get_physical_plan, collect_sorted, table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    get_tokenizer_path,
    with_conflicting_columns,
)

TRICKY_CHARACTERS = "aesJS' \n.!#1éÉß×÷\u030c<|>"


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def pair(request):
    path = get_tokenizer_path(request.param)
    return (
        path,
        Tokenizer.from_file(path),
        BytePairCodec(vocabulary.read_tokenizer_definition(path)),
    )


@pytest.fixture(scope="module")
def word_by_word(pair):
    return vocabulary.build_library_encoder(
        vocabulary.read_tokenizer_definition(pair[0])
    )


def reference_round_trip(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, len(ids), tokenizer.decode(ids, skip_special_tokens=False)


def test_edge_case_round_trip_matches_reference(spark, pair):
    path, tokenizer, _ = pair
    rows = [*make_edge_case_rows(), (99, "a" * 50_000 + " " + "!?" * 20_000)]
    encoded = encode_documents(make_documents_df(spark, rows), path, with_decoded=True)
    expected = [
        (doc_id, *reference_round_trip(tokenizer, text)) for doc_id, text in rows
    ]
    assert collect_sorted(
        encoded, "doc_id", "token_ids", "n_tokens", "decoded"
    ) == sort_rows(expected)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.text(TRICKY_CHARACTERS, max_size=80), min_size=1, max_size=4
    )
)
def test_arbitrary_text_round_trip_matches_reference(pair, word_by_word, texts):
    _, tokenizer, codec = pair
    ids = codec.encode_all(pa.array(texts))
    assert word_by_word(pa.array(texts)) == ids
    actual = zip(ids.to_pylist(), codec.decode_all(ids).to_pylist())
    assert list(actual) == [
        reference_round_trip(tokenizer, text)[::2] for text in texts
    ]


def test_pretokenizer_handles_latin_1_combining_marks_and_special_tokens(
    pair, word_by_word
):
    _, tokenizer, codec = pair
    parts = [
        *map(chr, range(256)),
        *TRICKY_CHARACTERS * 6,
        *["<|endoftext|>", "'LL", "</w>"] * 3,
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(3000)]
    expected = [reference_round_trip(tokenizer, text)[0] for text in texts]
    for encode in (codec.encode_all, word_by_word):
        assert encode(pa.array(texts)).to_pylist() == expected


def test_fragments_split_exactly_at_byte_pairs_absent_from_vocabulary(pair):
    _, tokenizer, codec = pair
    piece = "theqÃ©xq7zjthe~qthe"
    tokens = "\n".join(token.removesuffix("</w>") for token in tokenizer.get_vocab())
    fragments = codec.fragments(piece)
    assert "".join(fragments) == piece and len(fragments) > 2
    assert all(left[-1] + right[0] not in tokens for left, right in pairwise(fragments))
    assert all(a + b in tokens for fragment in fragments for a, b in pairwise(fragment))


def test_word_cache_eviction_does_not_change_token_ids(pair, monkeypatch):
    _, tokenizer, codec = pair
    monkeypatch.setattr(vocabulary, "_REMEMBERED_BYTES", 500)
    for text in [generate_text(seed % 3) for seed in range(7)]:
        assert (
            codec.encode_all(pa.array([text]))[0].as_py()
            == reference_round_trip(tokenizer, text)[0]
        )


def test_decoding_skips_null_and_unknown_ids(spark):
    token_id_lists = [None, [], [320, None, -1, 10**6, 49407]]
    encoded = table(
        spark, list(enumerate(token_id_lists)), "doc_id INT, token_ids ARRAY<INT>"
    )
    decoded = collect_sorted(decode_documents(encoded), "doc_id", "decoded")
    assert decoded == [(0, ""), (1, ""), (2, "a</w> <|endoftext|>")]


def test_encoding_overwrites_conflicting_output_columns_without_shuffle(spark):
    docs = table(spark, [(1, "a")], "doc_id INT, text STRING")
    encoded = encode_documents(with_conflicting_columns(docs, "n_tokens", "record"))
    assert collect_sorted(encoded, "n_tokens", "record", "token_ids") == [
        (1, "mine", [320])
    ]
    assert "Exchange" not in get_physical_plan(encoded)


def test_empty_input_returns_no_rows(spark):
    assert (
        encode_documents(make_documents_df(spark, []), with_decoded=True).collect()
        == []
    )


def test_rejects_unsupported_tokenizer(spark, tmp_path):
    spec = json.loads(vocabulary.read_tokenizer_definition(None))
    spec["model"]["dropout"] = 0.1
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="plain byte-level BPE"):
        encode_documents(make_documents_df(spark, []), str(tmp_path / "other.json"))
