"""Gap-weighted subsequence kernel between words and a set of landmark words.

Similarity is based on shared three-character subsequences, with word boundaries counted as
characters. A subsequence may skip characters, and its weight decays with each skip. This makes the
kernel more robust to character insertions and deletions than contiguous n-grams.
The normalized kernel is raised to the fourth power, which is still a valid kernel, so that weak
similarities between unrelated words do not accumulate over a sentence.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tellerlake.llm.batches import GOLDEN_RATIO_64, iter_chunks, mix_hashes

GAP_DECAY = 0.8
MAX_GAPS = 3
# Subsequences are hashed into this many bits.
SLOT_BITS = 20
BATCH_BYTES = 1 << 12

_GAPS = [
    (gap1, gap2) for gap1 in range(MAX_GAPS + 1) for gap2 in range(MAX_GAPS + 1 - gap1)
]
_GAP_BITS = MAX_GAPS.bit_length()


def _subsequence_vectors(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized subsequence vectors in sparse COO form: word index, slot and weight."""
    padded_text = " " + "  ".join(words.to_pylist()) + " "
    char_word_ids = np.repeat(
        np.arange(len(words)), pc.utf8_length(words).to_numpy() + 2
    )
    third_hash = mix_hashes(
        np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    )
    second_hash = third_hash * GOLDEN_RATIO_64
    first_hash = second_hash * GOLDEN_RATIO_64
    entries = []
    for gap1, gap2 in _GAPS:
        last_offset = gap1 + gap2 + 2
        pos = np.flatnonzero(
            char_word_ids[:-last_offset] == char_word_ids[last_offset:]
        )
        hashes = (
            first_hash[pos]
            + second_hash[pos + gap1 + 1]
            + third_hash[pos + last_offset]
        )
        slots = (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        entries.append(
            (char_word_ids[pos] << SLOT_BITS | slots) << _GAP_BITS | gap1 + gap2
        )
    sorted_entries = np.sort(np.concatenate(entries))
    keys = sorted_entries >> _GAP_BITS
    gaps = sorted_entries & (1 << _GAP_BITS) - 1
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    weights = np.add.reduceat((GAP_DECAY ** np.arange(MAX_GAPS + 1))[gaps], starts)
    word_ids = keys[starts] >> SLOT_BITS
    slot_ids = keys[starts] & (1 << SLOT_BITS) - 1
    return (
        word_ids,
        slot_ids,
        weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
    )


class Landmarks:
    """Inverted index of landmark words, so only words that share a subsequence are compared."""

    def __init__(self, words: Sequence[str]):
        self.words = list(words)
        word_ids, slot_ids, weights = _subsequence_vectors(
            pa.array(self.words, pa.string())
        )
        order = np.argsort(slot_ids)
        self._landmark = word_ids[order]
        self._slot = slot_ids[order]
        self._weight = weights[order]

    def kernel(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix in row blocks, with one column per landmark and values in [0, 1]."""
        slot_sizes = np.bincount(self._slot, minlength=1 << SLOT_BITS).astype(np.int32)
        slot_ends = np.cumsum(slot_sizes, dtype=np.int32)
        for chunk in iter_chunks(words, BATCH_BYTES):
            word_ids, slot_ids, weights = _subsequence_vectors(words[chunk])
            match_counts = slot_sizes[slot_ids]
            indices = np.arange(match_counts.sum()) + np.repeat(
                slot_ends[slot_ids] - np.cumsum(match_counts), match_counts
            )
            cells = (
                np.repeat(word_ids * len(self.words), match_counts)
                + self._landmark[indices]
            )
            products = np.repeat(weights, match_counts) * self._weight[indices]
            shape = (chunk.stop - chunk.start, len(self.words))
            similarities = np.bincount(cells, products, shape[0] * shape[1]).astype(
                np.float32
            )
            yield np.square(np.square(similarities)).reshape(shape)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        return np.vstack(list(self.kernel(pa.array(words, pa.string()))))
