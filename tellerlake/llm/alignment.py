"""Banded sequence alignment, with a cheap edit distance lower bound that prunes most pairs.

An alignment matches equal symbols in order. Its similarity is the number of matches divided by the
alignment length, which equals the Jaccard similarity when shared symbols appear in the same order.
"""

from __future__ import annotations

from collections.abc import Hashable, Sequence

import numpy as np

BLOCK_ROWS = 1024
NARROW_BAND = 64
MAX_PARITY_BITS = 1 << 16


def allowed_edits(
    total_length: int | np.ndarray, threshold: float
) -> np.int64 | np.ndarray:
    """Return the maximum number of insertions and deletions the similarity threshold allows."""
    return np.int64(total_length * (1 - threshold) / (1 + threshold) + 1e-9)


def banded_lcs_length(
    rows: Sequence[Hashable], columns: Sequence[Hashable], band: int
) -> int:
    """Return a common subsequence length no less than the best within ``band`` of the diagonal.

    Each row of the dynamic programming table is stored as a bit vector, with a 0 bit wherever the
    value increases. Only columns in the band are stored, and the band advances once per row block.
    """
    band_start = width = row_bits = prefix_matches = 0
    for block_start in range(0, len(rows), BLOCK_ROWS):
        block = rows[block_start : block_start + BLOCK_ROWS]
        shift = min(max(block_start - band, 0) - band_start, width)
        prefix_matches += shift - (row_bits & ((1 << shift) - 1)).bit_count()
        band_start = band_start + shift
        overlap = width - shift
        width = min(block_start + len(block) + band, len(columns)) - band_start
        band_mask = (1 << width) - 1
        row_bits = row_bits >> shift | band_mask >> overlap << overlap
        match_masks = dict.fromkeys(block, 0)
        for position, symbol in enumerate(columns[band_start : band_start + width]):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << position
        for symbol in block:
            if matched := row_bits & match_masks[symbol]:
                row_bits = ((row_bits + matched) | (row_bits - matched)) & band_mask
    return prefix_matches + width - row_bits.bit_count()


def meets_similarity(left: np.ndarray, right: np.ndarray, threshold: float) -> bool:
    """Check whether the best alignment meets the similarity threshold.

    A narrow band is tried first because it is sufficient for most similar pairs.
    """
    total_length = len(left) + len(right)
    max_edits = int(allowed_edits(total_length, threshold))
    length_diff = abs(len(left) - len(right))
    if length_diff > max_edits:
        return False
    rows, columns = left.tolist(), right.tolist()
    if len(set(rows).symmetric_difference(columns)) > max_edits:
        return False
    bands = sorted({min(length_diff + NARROW_BAND, max_edits), max_edits})
    return any(
        total_length - 2 * banded_lcs_length(rows, columns, band) <= max_edits
        for band in bands
    )


def parities(hashes: np.ndarray) -> bytes:
    """Bucket the hashes and return a bitmap of the buckets with an odd count.

    Each edit flips one bit, so the Hamming distance between two bitmaps is a lower bound on the
    edit distance between their sequences.
    """
    n_bits = min(max(1 << (4 * len(hashes)).bit_length(), 64), MAX_PARITY_BITS)
    counts = np.bincount(
        (hashes % np.uint64(n_bits)).astype(np.int64), minlength=n_bits
    )
    return np.packbits(counts & 1).tobytes()


def fold_bitmaps(bitmaps: Sequence[bytes], size: int) -> np.ndarray:
    """XOR-fold parity bitmaps of at least ``size`` bytes to that size, one uint64 row each."""
    chunked_bitmaps = [
        np.frombuffer(bitmap, np.uint64).reshape(-1, size // 8) for bitmap in bitmaps
    ]
    return np.stack([np.bitwise_xor.reduce(chunks) for chunks in chunked_bitmaps])
