"""Vectorised 64-bit hashing of words and word shingles."""

import sys
import unicodedata
from collections.abc import Sequence

import numpy as np

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_CHARS = 2**16
# Kana and common CJK ideographs are written without spaces, so each character counts as a word.
_CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class WordHasher:
    """Hashes runs of letters, marks and digits, ignoring case, spacing and Unicode normal form."""

    def __init__(self):
        self._kinds = np.full(sys.maxunicode + 1, -1, np.int8)
        self._values = mix64(np.arange(1, len(self._kinds) + 1, dtype=np.uint64))

    def __call__(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of word hashes and the offsets that delimit each text in it."""
        hashes = [np.zeros(0, np.uint64)]
        word_counts = [[0]]
        chunk = []
        n_chars = 0
        for i, text in enumerate(texts, 1):
            chunk.append(unicodedata.normalize("NFKC", text).casefold() + " ")
            n_chars += len(chunk[-1])
            if n_chars >= _CHUNK_CHARS or i == len(texts):
                starts, word_hashes = self._words("".join(chunk))
                hashes.append(word_hashes)
                word_counts.append(
                    np.diff(np.searchsorted(starts, np.cumsum([0, *map(len, chunk)])))
                )
                chunk, n_chars = [], 0
        return np.concatenate(hashes), np.cumsum(np.concatenate(word_counts))

    def _words(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.intp)
        kinds = self._kinds.take(code_points)
        if kinds.min() < 0:
            unseen = np.unique(code_points[kinds < 0])
            self._kinds[unseen] = [
                _classify_code_point(code_point) for code_point in unseen.tolist()
            ]
            self._values[unseen[self._kinds[unseen] == 0]] = 0
            kinds = self._kinds.take(code_points)
        is_word_start = kinds > 0
        is_word_start[1:] &= (kinds[1:] & kinds[:-1]) != 1
        starts = np.flatnonzero(is_word_start)
        # Polynomial hash, with exponents given by each character's position within its word.
        positions = np.ones(len(code_points), np.intp)
        positions[starts] = 1 - np.diff(starts, prepend=-1)
        positions = np.cumsum(positions)
        powers = np.cumprod(np.full(positions.max() + 1, _HASH_MULTIPLIER))
        return starts, mix64(
            np.add.reduceat(
                self._values.take(code_points) * powers.take(positions), starts
            )
        )


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every full sliding window of ``width`` words."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + n_shingles]
    return mix64(hashes)


def _classify_code_point(code_point: int) -> int:
    """Return 0 for a separator, 1 for a word character, or 2 for a single-character CJK word."""
    if unicodedata.category(chr(code_point))[0] not in "LMN":
        return 0
    return 2 if any(low <= code_point <= high for low, high in _CJK_RANGES) else 1
