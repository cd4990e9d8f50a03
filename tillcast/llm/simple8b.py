"""Vectorized Simple-8b integer encoding (Anh and Moffat, 2010).

The top four bits of a 64-bit word select how many equal-width values its other 60 bits hold.
Values are encoded in word-aligned blocks, so any contiguous range of blocks can be decoded
independently. A value too large for a word is encoded as all ones and stored in an escape list.
"""

from typing import NamedTuple

import numpy as np

from tillcast.llm.buffers import lengths_to_offsets

# Values per word and bits per value, indexed by selector. Selectors 0 and 1 encode runs of zeros.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_WIDTHS = 60 // SELECTOR_COUNTS

_ESCAPE = np.uint64(2**60 - 1)
_LAST_SELECTOR = len(SELECTOR_COUNTS) - 1
# Maps the number of values remaining in a block to the densest selector that does not exceed it.
_DENSEST_SELECTOR_BY_COUNT = np.searchsorted(
    -SELECTOR_COUNTS, -np.arange(SELECTOR_COUNTS[0] + 1)
).astype(np.uint8)


class EncodedBlocks(NamedTuple):
    """Output of ``encode``. ``blocks`` has one row of value, word and escape counts per block."""

    words: np.ndarray
    escapes: np.ndarray
    blocks: np.ndarray


def encode(values: np.ndarray, block_size: int) -> EncodedBlocks:
    """Encode unsigned integers of up to 64 bits, greedily packing as many as fit into each word."""
    escape_indices = np.flatnonzero(values >= _ESCAPE)
    escapes = values[escape_indices].astype(np.uint64)
    if len(escape_indices):
        values = np.minimum(values, _ESCAPE)
    block_bounds = np.append(np.arange(0, len(values), block_size), len(values))
    word_starts, selectors = _find_word_starts(_densest_selectors(values), block_bounds)
    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = word_starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(
            SELECTOR_COUNTS[selector] if SELECTOR_WIDTHS[selector] else 0
        ):
            payload |= values[slot:][value_offsets].astype(np.uint64) << int(
                slot * SELECTOR_WIDTHS[selector]
            )
        words[word_indices] |= payload
    cumulative_counts = [
        block_bounds,
        np.searchsorted(word_starts, block_bounds),
        np.searchsorted(escape_indices, block_bounds),
    ]
    return EncodedBlocks(words, escapes, np.diff(cumulative_counts).T)


def decode(words: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """Decode a contiguous range of complete blocks from their words and escapes."""
    selectors = (words >> 60).astype(np.uint8)
    offsets = lengths_to_offsets(SELECTOR_COUNTS[selectors])
    values = np.zeros(offsets[-1], np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = offsets[word_indices]
        payload = words[word_indices]
        width = int(SELECTOR_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            values[slot:][value_offsets] = (payload >> slot * width) & (2**width - 1)
    values[offsets[:-1][words == np.iinfo(np.uint64).max]] = escapes
    return values


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the selector that packs the most values into a word starting there."""
    selectors = np.full(len(values), _LAST_SELECTOR, np.uint8)
    rolling_or, window_size = values, 1
    for count, width in zip(
        SELECTOR_COUNTS[-2::-1], SELECTOR_WIDTHS[-2::-1], strict=True
    ):
        step, window_size = count - window_size, count
        rolling_or = rolling_or[:-step] | rolling_or[step:]
        fits_width = rolling_or < 2 ** int(width)
        if not fits_width.any():
            break
        selectors[: len(fits_width)] -= fits_width
    return selectors


def _find_word_starts(
    densest_selectors: np.ndarray, block_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector. All blocks advance one word per iteration."""
    is_start = np.zeros(len(densest_selectors), bool)
    positions = block_bounds[:-1]
    block_ends = block_bounds[1:]
    while len(positions):
        remaining = np.minimum(block_ends - positions, SELECTOR_COUNTS[0])
        densest_selectors[positions] = selectors = np.maximum(
            densest_selectors[positions], _DENSEST_SELECTOR_BY_COUNT[remaining]
        )
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    word_starts = np.flatnonzero(is_start)
    return word_starts, densest_selectors[word_starts]
