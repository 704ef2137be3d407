"""Exact Hamming-radius search by multi-index hashing (Norouzi, Punjani and Fleet, 2012)."""

from itertools import pairwise

import numpy as np


class HammingIndex:
    """Index for finding all 64-bit fingerprints within ``radius`` bits of a query.

    Fingerprints are split into ``n_blocks`` blocks. Two fingerprints within the radius differ by at
    most ``radius // n_blocks`` bits in at least one block. Each block value is indexed under every
    value within that distance, so a query needs only one exact lookup per block.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int, n_blocks: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._blocks = []
        for shift, mask, flip_masks in _build_block_layout(radius, n_blocks):
            keys = (
                _extract_block(fingerprints, shift, mask)[:, None] ^ flip_masks
            ).ravel()
            order = np.argsort(keys, kind="stable")
            self._blocks.append(
                (shift, mask, keys[order], (order // len(flip_masks)).astype(np.int32))
            )

    @staticmethod
    def bytes_per_fingerprint(radius: int, n_blocks: int) -> int:
        return 6 * sum(
            len(flip_masks)
            for _, _, flip_masks in _build_block_layout(radius, n_blocks)
        )

    def search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query indices and fingerprint indices of all pairs within the radius."""
        encoded_pairs = []
        for shift, mask, keys, fingerprint_indices in self._blocks:
            query_keys = _extract_block(queries, shift, mask)
            starts = np.searchsorted(keys, query_keys)
            counts = np.searchsorted(keys, query_keys, "right") - starts
            query_indices = np.repeat(np.arange(len(queries)), counts)
            candidates = fingerprint_indices[
                np.arange(len(query_indices))
                + (starts - np.cumsum(counts) + counts)[query_indices]
            ]
            within_radius = (
                np.bitwise_count(
                    queries[query_indices] ^ self._fingerprints[candidates]
                )
                <= self._radius
            )
            encoded_pairs.append(
                query_indices[within_radius] * len(self._fingerprints)
                + candidates[within_radius]
            )
        return np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(self._fingerprints)
        )


def _extract_block(fingerprints: np.ndarray, shift: int, mask: int) -> np.ndarray:
    return ((fingerprints >> shift) & mask).astype(np.uint16)


def _build_block_layout(
    radius: int, n_blocks: int
) -> list[tuple[int, int, np.ndarray]]:
    """Return each block's shift and mask, plus the XOR masks of its allowed bit flips."""
    if not 4 <= n_blocks <= 64 or radius < 0:
        raise ValueError("n_blocks lies between 4 and 64, and radius is not negative")
    layout = []
    for start, end in pairwise(64 * block // n_blocks for block in range(n_blocks + 1)):
        values = np.arange(2 ** (end - start)).astype(np.uint16)
        flip_masks = values[np.bitwise_count(values) <= radius // n_blocks]
        layout.append((start, len(values) - 1, flip_masks))
    return layout
