"""Directly addressable codes (Brisaboa, Ladra and Navarro): variable-length integer encoding with random access.

A value is split into chunks, least significant bits first. Level i stores chunk i of every value that has one, a
continuation bitmap, and a rank directory for that bitmap. The rank of a value's continuation bit is its index in the
next level, so decoding a value at any position costs a few word accesses per level.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

import numpy as np

WORD = np.dtype("<u8")
WORDS_PER_BLOCK = 1024
# One continuation bit plus its amortized rank directory overhead.
FLAG_BITS = 1.25


class Level(NamedTuple):
    """One encoding level, stored as arrays of 64-bit words. The last level has no bitmap or rank directory.

    Attributes:
        width: Number of bits per chunk, stored in a single word.
        chunks: Bit-packed chunks, followed by one padding word.
        continues: Continuation bitmap with one bit per chunk, set if the value has another chunk.
        block_ranks: Number of set bits before each block of `WORDS_PER_BLOCK` bitmap words.
        word_ranks: Number of set bits before each word within its block, stored as 16-bit integers.
    """

    width: np.ndarray
    chunks: np.ndarray
    continues: np.ndarray
    block_ranks: np.ndarray
    word_ranks: np.ndarray


def encode(values: np.ndarray, widths: Sequence[int] | None = None) -> list[Level]:
    """Encode unsigned 32-bit integers as levels, by default using the chunk widths that minimize the encoded size."""
    widths = widths or find_optimal_widths(values)
    if int(values.max(initial=0)) >> sum(widths):
        raise ValueError(f"Chunks of {widths} bits cannot hold {values.max()}")
    levels = []
    for width in widths[:-1]:
        high_bits = values >> width
        has_more = high_bits > 0
        levels.append(_build_level(values & (2**width - 1), width, has_more))
        values = high_bits[has_more]
    return [*levels, _build_level(values, widths[-1], np.empty(0, bool))]


def decode_at(levels: Sequence[Level], indices: np.ndarray) -> np.ndarray:
    """Decode the values at the given indices, reading only the words that contain them."""
    values = np.zeros(len(indices), "<u4")
    pending, shift = np.arange(len(indices)), 0
    for level in levels:
        width = int(level.width[0])
        bit_offsets = indices * width
        unaligned_words = np.ndarray(
            level.chunks.nbytes - 7, "<i8", level.chunks, strides=(1,)
        )
        values[pending] |= (
            unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (2**width - 1)
        ).astype(np.uint32) << shift
        if len(level.continues):
            # Shift each value's continuation bit to the highest position, leaving only the preceding bits below it.
            prefix_bits = level.continues[indices >> 6] << (63 - (indices & 63)).view(
                np.uint64
            )
            continuing = np.flatnonzero(prefix_bits >= 2**63)
            word_indices = indices[continuing] >> 6
            base_ranks = (
                level.block_ranks.view("<i8")[word_indices // WORDS_PER_BLOCK]
                + level.word_ranks.view("<u2")[word_indices]
            )
            indices = base_ranks + np.bitwise_count(prefix_bits[continuing]) - 1
            pending = pending[continuing]
            shift = shift + width
    return values


def find_optimal_widths(values: np.ndarray) -> tuple[int, ...]:
    """Find the chunk widths that minimize the encoded size, using dynamic programming over bit lengths."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)

    @cache
    def find_min_cost(bit_offset: int) -> tuple[float, tuple[int, ...]]:
        n_values = (
            np.count_nonzero(values >= 2**bit_offset) if bit_offset else len(values)
        )
        candidates = [(n_values * (max_bits - bit_offset), (max_bits - bit_offset,))]
        for width in range(1, max_bits - bit_offset):
            remaining_cost, widths = find_min_cost(bit_offset + width)
            candidates.append(
                (n_values * (width + FLAG_BITS) + remaining_cost, (width, *widths))
            )
        return min(candidates)

    return find_min_cost(0)[1]


def as_words(values: np.ndarray) -> np.ndarray:
    """Return an array's bytes as 64-bit words, zero-padded to a word boundary."""
    return np.pad(values.view(np.uint8), (0, -values.nbytes % WORD.itemsize)).view(WORD)


def _build_level(chunks: np.ndarray, width: int, has_more: np.ndarray) -> Level:
    bitmap = as_words(np.packbits(has_more, bitorder="little"))
    popcounts = np.bitwise_count(bitmap)
    ranks = np.cumsum(popcounts, dtype=WORD) - popcounts
    block_ranks = ranks[::WORDS_PER_BLOCK].copy()
    word_ranks = (ranks - np.repeat(block_ranks, WORDS_PER_BLOCK)[: len(ranks)]).astype(
        "<u2"
    )
    return Level(
        np.array([width], WORD),
        _pack_chunks(chunks, width),
        bitmap,
        block_ranks,
        as_words(word_ranks),
    )


def _pack_chunks(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks. Every 64 chunks fill exactly `width` words, so each of the 64 lanes has a fixed bit offset."""
    lanes = np.pad(chunks, (0, -len(chunks) % 64)).reshape(-1, 64)
    words = np.zeros((width, len(lanes)), WORD)
    for lane in range(64):
        word_index, shift = divmod(lane * width, 64)
        lane_values = lanes[:, lane].astype(WORD)
        words[word_index] |= lane_values << shift
        if shift + width > 64:
            words[word_index + 1] |= lane_values >> (64 - shift)
    return np.pad(words.T.ravel(), (0, 1))
