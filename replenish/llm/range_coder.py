"""An adaptive context-mixing range coder for blocks of token ids.

Each id is encoded with a weighted mixture of three predictors: the id frequencies in the block so
far (order 0), the id that last followed the previous id (order 1), and the id that last followed
the previous two (order 2). The weights adapt to each order's hit rate. All state is reset for each
block, so blocks decode independently and corruption cannot propagate. This also lets NumPy
vectorise across blocks, with one lane per block.

A block is laid out as follows, with all numbers little-endian.

    header     id count, alphabet size in bytes, and the CRC-32 of the ids as uint32; 32 bits each
    alphabet   the block's sorted distinct ids, delta-encoded; a byte of 255 adds to the next byte
    code       the arithmetic code in 16-bit words, most significant word first
"""

import struct
import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

BLOCK_IDS = 4096
MAX_ID = 2**24 - 1

_HEADER, _HEADER_BYTES = "<III", 12
# The coder state is three words wide and is renormalised by one word when the range fits in two.
# Floats represent integers of this size exactly, and float division is much faster.
_WORD, _NARROW, _FULL = 2.0**16, 2.0**32, 2.0**48
_PAIR_SLOTS, _PAIR_MULTIPLIER = 512, 317
# Counts and weights are updated at these offsets; predictions are updated after every id.
_PHASE_BOUNDARIES = (0, 64, 192, 512, 1024, 2048, BLOCK_IDS)
# The encoder has all ids up front, so it computes intervals in batches of this many steps.
_STRIDE = 16


class CorruptBlockError(ValueError):
    """Raised when a block is malformed or its decoded ids fail checksum validation."""


class _MixtureModel:
    """The probability model used by both encoder and decoder. A symbol is an alphabet index.

    Methods take one value per lane, or one row of values per step. The weights of the order-1 and
    order-2 predictions (``pred1``, ``pred2``) are in counts and depend on whether the two agree.
    """

    def __init__(self, alphabets: Sequence[np.ndarray]):
        self.sizes = np.array([len(alphabet) for alphabet in alphabets])
        n_lanes = len(alphabets)
        self.base = np.cumsum(self.sizes) - self.sizes
        # Store each symbol's fields contiguously, since memory latency dominates the runtime.
        self.counts, self.below, self.after_one = np.zeros(
            (self.sizes.sum(), 3), np.uint16
        ).T
        self.counts += 1
        self.after_two = np.zeros(n_lanes * _PAIR_SLOTS, np.uint16)
        self._pair_base = np.arange(n_lanes) * _PAIR_SLOTS
        # One row each for order 1 alone, order 2 alone, and both orders in agreement.
        self._hits = np.ones((3, n_lanes), np.int64)
        self._misses = self._hits * [[16], [16], [4]]
        self.learn(*np.zeros((3, 0, n_lanes), np.uint16))

    def learn(self, symbols: np.ndarray, pred1: np.ndarray, pred2: np.ndarray) -> None:
        """Count a phase's symbols and reweight each predictor by its hit odds above chance."""
        for offset in range(0, len(symbols), _STRIDE):
            np.add.at(
                self.counts,
                (symbols[offset : offset + _STRIDE] + self.base).ravel(),
                np.uint16(1),
            )
        cum_counts = np.cumsum(self.counts, dtype=np.uint16) - self.counts
        self.below[:] = cum_counts - np.repeat(cum_counts[self.base], self.sizes)
        self.n_counted = np.add.reduceat(self.counts, self.base, dtype=np.uint16)

        agreed = pred1 == pred2
        hit1 = pred1 == symbols
        hit2 = pred2 == symbols
        masks = agreed, hit1, hit2, hit1 & hit2
        agreed, order1, order2, both = (
            mask.view(np.uint8).sum(axis=0, dtype=np.uint16) for mask in masks
        )
        order1, order2 = order1 - both, order2 - both
        neither = len(symbols) - agreed - order1 - order2
        self._hits += [order1, order2, both]
        self._misses += [neither, neither, agreed - both]
        chance_baseline = (self._hits + self._misses) * np.maximum.reduceat(
            self.counts, self.base
        )
        odds = (self._hits * self.n_counted - chance_baseline) // self._misses
        # Cap the weights so that every total fits in 16 bits.
        order1, order2, both = odds.clip(0, (2**16 - 1 - self.n_counted) // 2).astype(
            np.uint16
        )
        self._weights = order1, order2 - both, both

    def pair_slot(self, prev_symbol: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        return self._pair_base + (
            (prev_symbol * _PAIR_MULTIPLIER + symbol) & (_PAIR_SLOTS - 1)
        )

    def weights(
        self, pred1: np.ndarray, pred2: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        disagree = (pred1 != pred2).astype(np.uint16)
        weight1, weight2_delta, joint_weight = self._weights
        return disagree * weight1, joint_weight + disagree * weight2_delta

    def interval(
        self, symbol, index, pred1, pred2, weight1, weight2
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of the cumulative frequency interval for ``symbol``."""
        start = (
            self.below[index] + weight1 * (pred1 < symbol) + weight2 * (pred2 < symbol)
        )
        return start, self.counts[index] + weight1 * (pred1 == symbol) + weight2 * (
            pred2 == symbol
        )


def encode_blocks(blocks: Sequence[np.ndarray]) -> list[bytes]:
    """Encode blocks of 1 to ``BLOCK_IDS`` ids. Each block's output is independent of the others."""
    lengths = np.array([len(block) for block in blocks])
    n_lanes = len(blocks)
    alphabets, symbols = _as_symbols(blocks)
    # Each step increments the range's lower bound by adding to the state's least significant word.
    word_sums = np.zeros((len(symbols) + 3, n_lanes), np.int64)
    cursor = np.arange(2 * n_lanes, 3 * n_lanes)
    range_size = np.full(n_lanes, _FULL)

    for steps, starts, widths, totals in _iter_symbol_intervals(symbols, alphabets):
        units = totals.astype(float)
        renorm_mask = np.empty(totals.shape, bool)
        for unit, width, needs_renorm in zip(units, widths.astype(float), renorm_mask):
            range_size = np.floor(range_size / unit, out=unit) * width
            range_size += (
                np.less(range_size, _NARROW, out=needs_renorm)
                * (_WORD - 1)
                * range_size
            )
        is_active = steps[:, None] < lengths
        cursor_deltas = (renorm_mask & is_active) * n_lanes
        for increment, cursor_delta in zip(
            (units * (starts * is_active)).astype(np.int64), cursor_deltas
        ):
            np.add.at(word_sums.ravel(), cursor, increment)
            cursor += cursor_delta

    sizes = cursor // n_lanes + 1
    for word_idx in range(sizes.max() - 1, 0, -1):
        word_sums[word_idx - 1] += word_sums[word_idx] >> 16
    codes = _blocked_transpose(word_sums[: sizes.max()].astype("<u2"))
    return list(
        map(
            _pack_block,
            blocks,
            alphabets,
            (code[:size] for code, size in zip(codes, sizes)),
        )
    )


def _iter_symbol_intervals(
    symbols: np.ndarray, alphabets: list[np.ndarray]
) -> Iterator[tuple]:
    """Yield batches of steps with each lane's interval start, width and total frequency."""
    model = _MixtureModel(alphabets)
    preds1, preds2 = np.zeros((2, len(symbols) + 1, len(alphabets)), np.uint16)
    prev_symbol = preds1[:1]
    index = model.base
    slot = model.pair_slot(preds1[0], preds1[0])
    for begin, end in _phase_ranges(len(symbols)):
        for offset in range(begin, end, _STRIDE):
            steps = slice(offset, min(offset + _STRIDE, end))
            batch = symbols[steps]
            indices = model.base + batch
            slots = model.pair_slot(np.vstack([prev_symbol, batch[:-1]]), batch)
            prev_symbol = batch[-1:]
            for step, contexts in enumerate(zip(indices, slots), offset):
                model.after_one[index] = model.after_two[slot] = symbols[step]
                index, slot = contexts
                preds1[step + 1], preds2[step + 1] = (
                    model.after_one[index],
                    model.after_two[slot],
                )
            weight1, weight2 = model.weights(preds1[steps], preds2[steps])
            start, width = model.interval(
                batch, indices, preds1[steps], preds2[steps], weight1, weight2
            )
            yield np.arange(
                offset, steps.stop
            ), start, width, model.n_counted + weight1 + weight2
        if end < len(symbols):
            model.learn(symbols[begin:end], preds1[begin:end], preds2[begin:end])


def decode_blocks(coded: Sequence[bytes]) -> list[np.ndarray]:
    """Decode each block to little-endian uint32 ids. Raise ``CorruptBlockError`` on corruption."""
    lengths, checksums, alphabets, codes = zip(*map(_unpack_block, coded))
    model = _MixtureModel(alphabets)
    n_lanes = len(coded)
    symbols, preds1, preds2 = np.zeros((3, max(lengths), n_lanes), np.uint16)
    words = _pad_and_stack_lanes(codes)
    cursor = np.arange(3 * n_lanes, 4 * n_lanes)
    code = (words[0] * _WORD + words[1]) * _WORD + words[2]
    range_size = np.full(n_lanes, _FULL)
    prev_symbol = np.zeros(n_lanes, np.uint16)
    index = model.base
    slot = model.pair_slot(prev_symbol, prev_symbol)
    all_symbols = model.below.copy()

    for begin, end in _phase_ranges(len(symbols)):
        symbol_lookup = np.repeat(all_symbols, model.counts)
        lookup_offsets = np.cumsum(model.n_counted, dtype=np.intp) - model.n_counted
        max_target = model.n_counted - 1
        for step in range(begin, end):
            pred1 = model.after_one[index]
            pred2 = model.after_two[slot]
            weight1, weight2 = model.weights(pred1, pred2)
            unit = np.floor(range_size / (model.n_counted + weight1 + weight2))
            target = (code / unit).astype(np.int32).astype(np.uint16)

            # Subtract the prediction weights so the target indexes the order-0 cumulative counts.
            pred_start = model.below[model.base + pred1] + weight2 * (pred2 < pred1)
            target -= np.minimum(np.maximum(target, pred_start) - pred_start, weight1)
            pred_start = model.below[model.base + pred2]
            target -= np.minimum(np.maximum(target, pred_start) - pred_start, weight2)
            symbol = symbol_lookup[lookup_offsets + np.minimum(target, max_target)]

            symbols[step], preds1[step], preds2[step] = symbol, pred1, pred2
            model.after_one[index] = model.after_two[slot] = symbol
            index = model.base + symbol
            slot = model.pair_slot(prev_symbol, symbol)
            prev_symbol = symbol
            start, width = model.interval(symbol, index, pred1, pred2, weight1, weight2)
            range_size = unit * width
            # The code can only go out of range for a corrupt block or an exhausted lane.
            code = np.minimum(code - unit * start, range_size)
            needs_renorm = range_size < _NARROW
            scale = needs_renorm * (_WORD - 1) + 1
            code *= scale
            code += words.take(cursor, mode="clip") * needs_renorm
            cursor += needs_renorm * n_lanes
            range_size *= scale
        if end < len(symbols):
            model.learn(symbols[begin:end], preds1[begin:end], preds2[begin:end])

    blocks = [
        a.take(lane[:n])
        for a, lane, n in zip(alphabets, _blocked_transpose(symbols), lengths)
    ]
    if tuple(map(zlib.crc32, blocks)) != checksums:
        raise CorruptBlockError("a block of token ids fails its checksum")
    return blocks


def _phase_ranges(n_steps: int) -> list[tuple[int, int]]:
    return [
        (begin, min(end, n_steps))
        for begin, end in pairwise(_PHASE_BOUNDARIES)
        if begin < n_steps
    ]


def _blocked_transpose(matrix: np.ndarray) -> np.ndarray:
    """Return a transposed copy, built in chunks that fit in the CPU cache."""
    result = np.empty(matrix.shape[::-1], matrix.dtype)
    for start in range(0, len(matrix), 64):
        result[:, start : start + 64] = matrix[start : start + 64].T
    return result


def _pad_and_stack_lanes(lanes: Sequence[np.ndarray]) -> np.ndarray:
    """Stack lanes as zero-padded columns, so that each step reads contiguous memory."""
    padded = np.zeros((len(lanes), max(map(len, lanes))), np.uint16)
    for row, lane in zip(padded, lanes):
        row[: len(lane)] = lane
    return _blocked_transpose(padded)


def _as_symbols(blocks: Sequence[np.ndarray]) -> tuple[list[np.ndarray], np.ndarray]:
    alphabets, symbols = [], []
    id_to_symbol = np.empty(MAX_ID + 1, np.uint16)
    all_symbols = np.arange(BLOCK_IDS, dtype=np.uint16)
    for block in blocks:
        sorted_ids = np.sort(block)
        if len(block) > BLOCK_IDS or sorted_ids[0] < 0 or sorted_ids[-1] > MAX_ID:
            raise ValueError(
                f"a block holds at most {BLOCK_IDS} ids from 0 to {MAX_ID}"
            )
        alphabet = np.concatenate(
            [sorted_ids[:1], sorted_ids[1:].compress(sorted_ids[1:] != sorted_ids[:-1])]
        )
        id_to_symbol.put(alphabet, all_symbols)
        alphabets.append(alphabet)
        symbols.append(id_to_symbol.take(block))
    return alphabets, _pad_and_stack_lanes(symbols)


def _pack_block(block: np.ndarray, alphabet: np.ndarray, code: np.ndarray) -> bytes:
    deltas = alphabet.copy()
    deltas[1:] -= alphabet[:-1]
    end_offsets = (deltas // 255 + 1).cumsum()
    delta_bytes = np.full(end_offsets[-1], 255, np.uint8)
    delta_bytes[end_offsets - 1] = deltas % 255
    header = struct.pack(
        _HEADER, len(block), len(delta_bytes), zlib.crc32(block.astype("<u4"))
    )
    return header + delta_bytes.tobytes() + code.tobytes()


def _unpack_block(block: bytes) -> tuple[int, int, np.ndarray, np.ndarray]:
    length, n_delta_bytes, checksum = struct.unpack_from(
        _HEADER, block.ljust(_HEADER_BYTES)
    )
    body = np.frombuffer(block, np.uint8)[_HEADER_BYTES:]
    delta_bytes = body[:n_delta_bytes]
    code = body[n_delta_bytes:]
    alphabet = delta_bytes.cumsum(dtype="<u4")[delta_bytes != 255]
    if not 0 < len(alphabet) <= length <= BLOCK_IDS or len(code) < 6 or len(code) % 2:
        raise CorruptBlockError("a block of token ids is malformed")
    return length, checksum, alphabet, code.view("<u2")
