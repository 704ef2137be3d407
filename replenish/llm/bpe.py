"""Byte-pair encoding (BPE) and decoding with forced-boundary splitting.

A merge can only join two bytes that are adjacent in some vocabulary token, so any other byte pair
is a guaranteed token boundary. The fragments between these boundaries are encoded independently
and their ids concatenated. This keeps the merge queues short and lets repeated fragments be cached.
"""

import heapq
import json
import re
from functools import lru_cache
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from replenish.llm.batches import apply_batch_udf
from replenish.llm.columns import sanitized_text, with_struct_fields
from replenish.llm.vocabulary import (
    TextEncoder,
    to_arrow_id_lists,
    build_pre_tokenizer,
    read_tokenizer_definition,
)

_REMEMBERED_FRAGMENTS = 2**17
_REMEMBERED_LENGTH = 40


def encode_documents(
    docs: DataFrame, tokenizer_file: str | None = None, with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and optionally the ``decoded`` text in a single pass.

    The ids match the ``tokenizers`` library without added special tokens, truncation or padding.
    No shuffle is needed. Every row is encoded in full, regardless of length, id or duplicates;
    null and empty texts produce no ids. Added columns overwrite input columns of the same name.
    """
    definition = _validate_definition(read_tokenizer_definition(tokenizer_file))

    def build_encoder():
        codec = BytePairCodec(definition)

        def encode(texts: pa.Array) -> list[pa.Array]:
            ids = codec.encode_all(texts)
            columns = [ids, pc.list_value_length(ids)]
            return [*columns, codec.decode_all(ids)] if with_decoded else columns

        return encode

    schema_ddl = "token_ids array<int>, n_tokens long" + (
        ", decoded string" if with_decoded else ""
    )
    return with_struct_fields(
        docs,
        apply_batch_udf(docs.sparkSession, sanitized_text(), build_encoder, schema_ddl),
    )


def decode_documents(
    encoded: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Decode ``token_ids``, including special tokens, into a ``decoded`` column.

    Null and out-of-vocabulary ids are skipped; a null or empty list decodes to an empty string.
    """
    definition = _validate_definition(read_tokenizer_definition(tokenizer_file))
    vocab_size = Tokenizer.from_str(definition).get_vocab_size()

    def build_decoder():
        codec = BytePairCodec(definition)
        return lambda ids: [codec.decode_all(ids)]

    valid_ids = F.filter(
        F.coalesce("token_ids", F.array()), lambda i: (i >= 0) & (i < vocab_size)
    )
    return with_struct_fields(
        encoded,
        apply_batch_udf(
            encoded.sparkSession, valid_ids, build_decoder, "decoded string"
        ),
    )


def _validate_definition(definition: str) -> str:
    spec = json.loads(definition)
    model = spec["model"]
    unsupported_options = [
        model.get(o) for o in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    for token in spec["added_tokens"]:
        unsupported_options += [
            token[o] for o in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    is_byte_level = "ByteLevel" in json.dumps(spec["pre_tokenizer"])
    if model["type"] != "BPE" or not is_byte_level or any(unsupported_options):
        raise ValueError(
            "only plain byte-level BPE, with or without word ends, is supported"
        )
    return definition


class BytePairCodec:
    """BPE encoder and decoder for one vocabulary.

    Each character of a pre-token or token represents one byte.
    """

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]

        self._rank = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}
        self._merged = [vocab[a + b] for a, b in merges]
        self._joinable = {
            pair
            for token in vocab
            for pair in pairwise(token.removesuffix(word_suffix))
        }
        self._inner = {byte: vocab[byte] for byte in ByteLevel.alphabet()}
        self._final = {byte: vocab[byte + word_suffix] for byte in self._inner}
        self._remembered = lru_cache(_REMEMBERED_FRAGMENTS)(self._merge)

        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._specials = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        id_to_token = {i: token for token, i in (vocab | self._special).items()}
        self._tokens = pa.array(
            [id_to_token.get(i, "") for i in range(max(id_to_token) + 1)]
        )

        # A library tokenizer with an empty vocabulary handles Unicode pre- and post-processing.
        tokenizer = Tokenizer.from_str(
            json.dumps(spec | {"model": model | dict(vocab={}, merges=[])})
        )
        self._pieces = build_pre_tokenizer(tokenizer)
        self._decoder = tokenizer.decoder
        self.encode_all = TextEncoder(tokenizer, self._encode_each)

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for segment in self._specials.split(text):
            if segment in self._special:
                ids.append(self._special[segment])
                continue
            for pre_token in self._pieces(segment):
                fragments = self.fragments(pre_token)
                for i, fragment in enumerate(fragments, 1):
                    merge = (
                        self._remembered
                        if len(fragment) <= _REMEMBERED_LENGTH
                        else self._merge
                    )
                    ids += merge(fragment, i == len(fragments))
        return ids

    def fragments(self, pre_token: str) -> list[str]:
        """Split ``pre_token`` at every adjacent byte pair that occurs in no vocabulary token."""
        if self._joinable.issuperset(pairwise(pre_token)):
            return [pre_token]
        boundaries = [
            i
            for i, pair in enumerate(pairwise(pre_token), 1)
            if pair not in self._joinable
        ]
        return [
            pre_token[start:end]
            for start, end in pairwise([0, *boundaries, len(pre_token)])
        ]

    def decode_all(self, ids: pa.ListArray) -> pa.Array:
        offsets = pc.subtract(ids.offsets, ids.offsets[0])
        tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(ids.flatten()))
        if self._decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            [self._decoder.decode(row.as_py()) for row in tokens], pa.string()
        )

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        return to_arrow_id_lists(map(self.encode, texts.to_numpy(zero_copy_only=False)))

    def _merge(self, fragment: str, ends_word: bool) -> tuple[int, ...]:
        """Apply the merges, lowest rank and then leftmost first, in O(n log n)."""
        get_rank, size = self._rank.get, len(fragment)
        # None marks a position removed by a merge. The trailing None is a sentinel for both ends.
        ids = [*map(self._inner.__getitem__, fragment), None]
        if ends_word:
            ids[size - 1] = self._final[fragment[-1]]
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 2))
        queue = [
            (r, pos)
            for pos, r in enumerate(map(get_rank, pairwise(ids)))
            if r is not None
        ]
        heapq.heapify(queue)
        while queue:
            rank, pos = heapq.heappop(queue)
            second_pos = next_pos[pos]
            if get_rank((ids[pos], ids[second_pos])) != rank:
                continue
            ids[pos], ids[second_pos] = self._merged[rank], None
            left, right = prev_pos[pos], next_pos[second_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := get_rank((ids[left], ids[pos]))) is not None:
                heapq.heappush(queue, (rank, left))
            if (rank := get_rank((ids[pos], ids[right]))) is not None:
                heapq.heappush(queue, (rank, pos))
        return tuple([i for i in ids if i is not None])
