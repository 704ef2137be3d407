"""Tokenizer loading, and text encoding with a cache to avoid re-encoding repeated words."""

import os
import re
from array import array
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# Per-worker memory limit for the cache of words and their token ids.
_REMEMBERED_BYTES = 48 * 2**20
_PUNCTUATION = '!"#$%&()*+,-./:;=?'
# The ASCII lowercase bit, and the UTF-8 lead bytes of Latin-1 letters and the first combining marks.
_SMALL = 0x20
_LATIN_1_BYTE = 0xC3
_FIRST_COMBINING_BYTE = 0xCC
# Lowercase Latin-1 letters.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_WORDS_PER_CALL = 32


def read_tokenizer_definition(tokenizer_file: str | None) -> str:
    """Read a ``tokenizers`` JSON file, defaulting to ``DEFAULT_TOKENIZER`` in ``TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    return Path(path).read_text(encoding="utf-8")


def build_pre_tokenizer(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """Return a function that normalises and splits text as ``tokenizer`` does before any merges."""
    normalise = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
    if tokenizer.pre_tokenizer is None:
        return lambda text: [normalise(text)]
    split = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [piece for piece, _ in split(normalise(text))]


def is_word_based(tokenizer: Tokenizer) -> bool:
    """Return whether ``tokenizer`` lowercases, drops whitespace and splits letters from punctuation.

    ``_words`` requires all three. Also checks that ``_words`` would not split or alter any added
    token.
    """
    probe = " A  b\tc\nd\ve\f-\r- " + "".join(f"a{mark}" for mark in _PUNCTUATION)
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    tokens_preserved = all(
        re.fullmatch(rf"[^\w\s][^\s{re.escape(_PUNCTUATION)}]*", t)
        for t in added_tokens
    )
    return tokens_preserved and build_pre_tokenizer(tokenizer)(probe) == list(
        "".join(probe.lower().split())
    )


class TextEncoder:
    """Encodes an Arrow array of texts as token id lists, caching by word if the tokenizer allows."""

    def __init__(
        self, tokenizer: Tokenizer, encode: Callable[[pa.Array], pa.ListArray]
    ):
        self._encode = encode
        self._by_word = is_word_based(tokenizer)
        self._words = pa.array([], pa.string())
        self._ids = to_arrow_id_lists([])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        if not self._by_word:
            return self._encode(texts)
        words = _words(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_per_word = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(words.offsets), ids_per_word.values
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        # Use the batch as the value set so Arrow builds its hash table on the smaller side.
        positions = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[positions.drop_null().to_numpy()] = pc.indices_nonzero(
            positions.is_valid()
        ).to_numpy()
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        ids = self._ids.take(cache_indices)
        # Evict the newest entries first, since frequent words tend to be cached early.
        while self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            n_retained = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:n_retained], self._ids[:n_retained]
        return ids


def build_library_encoder(definition: str) -> TextEncoder:
    """Build an encoder backed by ``tokenizers``, without special tokens, truncation or padding."""
    # Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode_unbatched = partial(_encode_each, tokenizer)
    # Plain words need no normalising or further splitting, so use a minimal pipeline for them.
    plain_tokenizer = Tokenizer(tokenizer.model)
    byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    plain_tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), byte_level]
    )
    is_equivalent = build_pre_tokenizer(plain_tokenizer)(
        _PLAIN_LETTERS
    ) == build_pre_tokenizer(tokenizer)(_PLAIN_LETTERS)
    suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
    if not (suffix and is_equivalent and is_word_based(tokenizer)):
        return TextEncoder(tokenizer, encode_unbatched)
    word_end_ids = [
        i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)
    ]

    def encode_batched(words: pa.Array) -> pa.ListArray:
        """Encode words, batching the plain ones to reduce tokenizer call overhead.

        Each plain word ends in exactly one end-of-word token, which is used to split the output.
        """
        is_plain = pc.match_substring_regex(words, f"^ [{_PLAIN_LETTERS}]+$")
        plain_words = words.filter(is_plain)
        other_words = words.filter(pc.invert(is_plain))
        bounds = [*range(0, len(plain_words), _WORDS_PER_CALL), len(plain_words)]
        ids = _encode_each(
            plain_tokenizer,
            pc.binary_join(pa.ListArray.from_arrays(bounds, plain_words), ""),
        ).values
        ends = np.flatnonzero(np.isin(ids, word_end_ids, kind="table")) + 1
        plain_ids = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids)
        order = np.argsort(~is_plain.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([plain_ids, encode_unbatched(other_words)]).take(
            np.argsort(order, kind="stable")
        )

    return TextEncoder(tokenizer, encode_batched)


def to_arrow_id_lists(id_lists: Iterable[Sequence[int]]) -> pa.ListArray:
    offsets, values = array("i", [0]), array("i")
    for ids in id_lists:
        values.extend(ids)
        offsets.append(len(values))
    return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(values))


def _encode_each(tokenizer: Tokenizer, texts: pa.Array) -> pa.ListArray:
    encode = partial(tokenizer.encode_batch_fast, add_special_tokens=False)
    return to_arrow_id_lists(
        encode([text])[0].ids for text in texts.to_numpy(zero_copy_only=False)
    )


def _words(texts: pa.StringArray) -> pa.ListArray:
    """Split each text before whitespace and before punctuation that follows a letter.

    To reduce the number of distinct words, whitespace is replaced with spaces, and an uppercase
    letter after a space is lowercased unless a combining mark may follow.
    """
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    utf8 = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]].copy()
    bounds = bounds - bounds[0]
    utf8[np.flatnonzero(utf8 - ord("\t") < 5)] = ord(" ")
    is_space = utf8 == ord(" ")
    should_lower = (
        is_space[:-2]
        & (utf8[1:-1] - ord("A") < 26)
        & (utf8[2:] < _FIRST_COMBINING_BYTE)
    )
    utf8[np.flatnonzero(should_lower) + 1] |= _SMALL

    punct_offsets = np.flatnonzero(utf8[2:] - ord("!") <= ord("?") - ord("!")) + 2
    punct_offsets = punct_offsets[
        np.isin(utf8[punct_offsets], list(_PUNCTUATION.encode()))
    ]
    prev_bytes = utf8[punct_offsets - 1] | _SMALL
    follows_accented = (utf8[punct_offsets - 2] == _LATIN_1_BYTE) & (
        prev_bytes != "÷".encode()[1]
    )
    is_boundary = np.append(is_space, True)
    is_boundary[punct_offsets[follows_accented | (prev_bytes - ord("a") < 26)]] = (
        is_boundary[bounds]
    ) = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(utf8)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, bounds).astype(np.int32), words
    )
