"""Compute shingle sets and SuperMinHash signatures for batches of texts.

See Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

import numpy as np
import pyarrow as pa

from fleetvitals.llm.batches import expand_indices, compute_offsets
from fleetvitals.llm.words import WHITE_SPACE, mix64, split_words

_EMPTY_SLOT = np.iinfo(np.uint64).max
_HALF_WIDTH_BITS = np.uint64(32)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def compute_shingle_sets(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct word shingle hashes and the number of hashes per text.

    Hashes are concatenated in text order and sorted ascending within each text. A text with fewer
    than ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    words = split_words(texts, WHITE_SPACE)
    # Zero-pad each text so shingles never span two texts and short texts fill a whole shingle.
    text_offsets = compute_offsets(words.counts + shingle_size)
    padded = np.zeros(text_offsets[-1], np.uint64)
    text_indices, positions = expand_indices(words.counts)
    padded[text_offsets[text_indices] + positions] = words.hashes()

    counts = np.maximum(words.counts - shingle_size + 1, words.counts > 0)
    text_indices, positions = expand_indices(counts)
    shingle_starts = text_offsets[text_indices] + positions
    shingles = padded[shingle_starts]
    for offset in range(1, shingle_size):
        shingles = mix64(shingles) + padded[shingle_starts + offset]

    for text_shingles in np.split(shingles, compute_offsets(counts)[1:-1]):
        text_shingles.sort()
    is_distinct = positions == 0
    is_distinct[1:] |= shingles[1:] != shingles[:-1]
    return shingles[is_distinct], np.bincount(
        text_indices[is_distinct], minlength=len(counts)
    )


def compute_signatures(
    elements: np.ndarray, set_sizes: np.ndarray, slots: int
) -> np.ndarray:
    """Return one SuperMinHash signature of length ``slots`` per set.

    Two signatures match in a slot with probability equal to the sets' Jaccard similarity.

    Each element permutes the slots and generates a candidate value between j and j + 1, in 32-bit
    fixed point, for the j-th one. This keeps one element from supplying the minimum for many slots
    by chance, so variance is lower than with independent hashes. Step j is vectorized across all
    elements. A set stops early once its slots are filled, since later steps only give larger values.
    """
    signatures = np.full((len(set_sizes), slots), _EMPTY_SLOT, np.uint64)
    active_sets = np.flatnonzero(set_sizes)
    row_offsets = np.repeat(active_sets * slots, set_sizes[active_sets])
    swaps = np.empty((0, len(elements)), np.int16)
    for rank, seed in enumerate(mix64(np.arange(1, slots + 1, dtype=np.uint64))):
        if not len(active_sets):
            break
        hashes = mix64(elements + seed)
        swap = rank + (
            (hashes >> _HALF_WIDTH_BITS) * np.uint64(slots - rank) >> _HALF_WIDTH_BITS
        ).astype(np.int16)
        values = (hashes & _LOW_32_BITS_MASK) | (np.uint64(rank) << _HALF_WIDTH_BITS)
        np.minimum.at(
            signatures.reshape(-1),
            row_offsets + _get_permuted_slot(swap, swaps),
            values,
        )
        swaps = np.vstack([swaps, swap])

        has_empty_slots = signatures[active_sets].max(axis=1) == _EMPTY_SLOT
        if not has_empty_slots.all():
            is_active = np.repeat(has_empty_slots, set_sizes[active_sets])
            elements = elements[is_active]
            row_offsets = row_offsets[is_active]
            swaps = swaps.compress(is_active, axis=1)
            active_sets = active_sets[has_empty_slots]
    return signatures


def compute_band_keys(signatures: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each full LSH band of ``band_size`` slots to 64 bits. Different bands never collide."""
    num_rows = len(signatures)
    num_bands = signatures.shape[1] // band_size
    keys = np.tile(np.arange(1, num_bands + 1, dtype=np.uint64), (num_rows, 1))
    for slot in range(band_size):
        keys = mix64(keys) + signatures[:, slot : num_bands * band_size : band_size]
    return keys.view(np.int64)


def _get_permuted_slot(positions: np.ndarray, swaps: np.ndarray) -> np.ndarray:
    """Return the slot at each of ``positions`` by undoing the earlier Fisher-Yates ``swaps``."""
    positions, active_indices = positions.copy(), np.arange(len(positions))
    ranks = np.arange(1, len(swaps) + 1, dtype=np.int16)[:, None]
    while swaps.size:
        last_swap = ((swaps == positions[active_indices]) * ranks).max(axis=0)
        swapped = np.flatnonzero(last_swap)
        active_indices = active_indices[swapped]
        swaps = swaps.take(swapped, axis=1)
        positions[active_indices] = last_swap[swapped] - 1
    return positions
