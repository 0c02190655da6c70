"""Simple-8b encoding of token ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top four bits of a 64-bit word select how many values are packed into the other 60. A rare large id would
also widen the neighbouring slots, so it is *escaped*: its slot holds 0, and its offset from the escape
threshold is appended to the block. All other ids are stored as ``id + 1``. Blocks are word-aligned, so each
can be decoded independently. Both encoding and decoding are vectorized across blocks.
"""

import numpy as np

from demandprep.llm.tasks import sizes_to_offsets

# Values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PAYLOAD_BITS = 60
# The densest usable selector, indexed by the number of values remaining in a block.
SELECTOR_BY_REMAINING_COUNT = (
    SELECTOR_COUNTS > np.arange(SELECTOR_COUNTS[0] + 1)[:, None]
).sum(axis=1)


def encode(
    ids: np.ndarray, block_size: int, escape_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned 32-bit ids in blocks of ``block_size``; return the words and each block's word count."""
    escaped_idx = np.flatnonzero(ids >= escape_threshold)
    codes = ids + 1
    codes[escaped_idx] = 0
    block_offsets = np.append(np.arange(0, len(ids), block_size), len(ids))
    values = np.insert(
        codes,
        block_offsets[escaped_idx // block_size + 1],
        ids[escaped_idx] - escape_threshold,
    )
    block_offsets += np.searchsorted(escaped_idx, block_offsets)

    starts, selectors = _compute_word_layout(
        _select_densest_selectors(values), block_offsets
    )
    return _pack(values, starts, selectors), np.diff(
        np.searchsorted(starts, block_offsets)
    )


def decode(
    words: np.ndarray,
    word_counts: np.ndarray,
    id_counts: np.ndarray,
    escape_threshold: int,
) -> np.ndarray:
    """Decode consecutive blocks into ids, given the word count and id count of each block."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    starts = sizes_to_offsets(SELECTOR_COUNTS[selectors])
    values = _unpack(words, starts, selectors)
    escape_counts = np.diff(starts[sizes_to_offsets(word_counts)]) - id_counts
    is_code = np.repeat(
        np.tile([True, False], len(escape_counts)),
        np.column_stack([id_counts, escape_counts]).ravel(),
    )
    codes = values[is_code]
    ids = codes - 1
    ids[codes == 0] = values[~is_code] + escape_threshold
    return ids


def _select_densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest selector for a word starting at each position, ignoring block boundaries.

    Each selector's count is at most twice the next smaller one, so two overlapping windows of the smaller
    count cover a window of the larger.
    """
    max_widths = np.pad(
        np.frexp(values)[1].astype(np.uint8),
        (0, SELECTOR_COUNTS[0]),
        constant_values=255,
    )
    selectors = np.full(len(values), len(SELECTOR_COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        shift = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        max_widths = np.maximum(max_widths[:-shift], max_widths[shift:])
        fits = max_widths[: len(values)] <= int(SELECTOR_BIT_WIDTHS[selector])
        if not fits.any():
            break
        selectors -= fits.view(np.uint8)
    return selectors


def _compute_word_layout(
    densest: np.ndarray, block_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start position and selector, advancing all blocks by one word per iteration."""
    selector_by_position = np.full(len(densest), len(SELECTOR_COUNTS), np.uint8)
    positions = block_offsets[:-1]
    ends = block_offsets[1:]
    while len(positions):
        selectors = np.maximum(
            densest[positions],
            SELECTOR_BY_REMAINING_COUNT.take(ends - positions, mode="clip"),
        )
        selector_by_position[positions] = selectors
        positions = positions + SELECTOR_COUNTS[selectors]
        positions, ends = positions[positions < ends], ends[positions < ends]
    starts = np.flatnonzero(selector_by_position < len(SELECTOR_COUNTS))
    return starts, selector_by_position[starts]


def _pack(values: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    words = np.empty(len(starts), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        word_starts = starts[word_idx]
        width = int(SELECTOR_BIT_WIDTHS[selector])
        packed = np.full(len(word_idx), selector << PAYLOAD_BITS, np.uint64)
        for slot in range(SELECTOR_COUNTS[selector]):
            packed |= values[slot:][word_starts].astype(np.uint64) << (slot * width)
        words[word_idx] = packed
    return words


def _unpack(words: np.ndarray, starts: np.ndarray, selectors: np.ndarray) -> np.ndarray:
    values = np.empty(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        word_idx = np.flatnonzero(selectors == selector)
        word_starts = starts[word_idx]
        packed = words[word_idx]
        width = int(SELECTOR_BIT_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector]):
            values[slot:][word_starts] = (packed >> (slot * width)) & ((1 << width) - 1)
    return values
