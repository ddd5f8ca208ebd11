"""Per-task steps of substring deduplication: sample suffixes and build a subtree for each group.

The suffix tree is sparse. Each window's *anchor* is its minimizer: among the suffixes starting in
the first half of the window, the one whose leading n-gram has the smallest hash. Identical windows
select the same anchor and adjacent windows usually share one, so about a tenth of the suffixes
cover all 35-word windows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tellerlake.llm.batches import (
    mix_hashes,
    hash_ngrams,
    split_words,
    make_struct_array,
    hash_words,
)

# A suffix's code is a leading 1 followed by digits hashed from successively longer prefixes.
# Suffixes with a common word prefix therefore have a common code prefix.
CODE_DIGITS = 10
DIGIT_BITS = 6

ANCHORS_TYPE = "array<struct<code: long, start: int, lead: int, length: int>>"


def _encode_prefixes(
    hashes: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    codes = np.ones(len(suffixes), np.uint64)
    state = np.zeros(len(suffixes), np.uint64)
    words_read = 0
    for digit in range(1, CODE_DIGITS + 1):
        while words_read < math.ceil(depth * digit / CODE_DIGITS):
            state = mix_hashes(state + hashes[suffixes + words_read])
            words_read += 1
        state = mix_hashes(state)
        codes = codes << np.uint64(DIGIT_BITS) | state >> np.uint64(64 - DIGIT_BITS)
    return codes.astype(np.int64)


def anchors(window: int, texts: pa.Array) -> pa.ListArray:
    """Return the anchors of each text.

    The windows that share an anchor cover a *fragment* of ``length`` words beginning at ``start``,
    with ``lead`` words before the anchor. ``code`` hashes only words common to all those windows.
    """
    hashes, bounds = hash_words(texts)
    num_candidates = (window + 1) // 2
    depth = window - num_candidates + 1
    num_windows = max(len(hashes) - window + 1, 0)
    ranks = mix_hashes(hash_ngrams(hashes, depth)) << np.uint64(32)
    ranks |= np.arange(len(ranks), dtype=np.uint64)
    min_ranks = reduce(
        np.minimum,
        (ranks[shift : shift + num_windows] for shift in range(num_candidates)),
    )
    text_ends = np.repeat(bounds[1:], np.diff(bounds))[:num_windows]
    window_starts = np.flatnonzero(np.arange(num_windows) + window <= text_ends)
    anchor_positions = min_ranks[window_starts].astype(np.uint32).astype(np.int64)

    run_starts = np.flatnonzero(np.diff(anchor_positions, prepend=-1))
    starts = window_starts[run_starts]
    suffixes = anchor_positions[run_starts]
    offsets = np.searchsorted(starts, bounds)
    anchor_structs = make_struct_array(
        code=pa.array(_encode_prefixes(hashes, suffixes, depth)),
        start=pa.array(starts - np.repeat(bounds[:-1], np.diff(offsets)), pa.int32()),
        lead=pa.array(suffixes - starts, pa.int32()),
        length=pa.array(
            np.diff(run_starts, append=len(window_starts)) + window - 1, pa.int32()
        ),
    )
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), anchor_structs)


class Subtree:
    """Suffix tree over a group of anchors, built on exact words and truncated at the window size.

    It is stored as a suffix array of leaves and a longest common prefix (LCP) array. An internal
    node at a given depth is a run of leaves whose LCP is at least that depth.
    """

    def __init__(self, fragments: pa.Array, leads: np.ndarray, window: int):
        self._window = window
        self._words, bounds = split_words(fragments)
        self._ids = self._words.indices.to_numpy()
        suffixes = bounds[:-1] + leads
        positions = suffixes[:, None] + np.arange(window)
        paths = np.where(
            positions < bounds[1:, None], self._ids.take(positions, mode="clip"), -1
        )
        self.rows = np.argsort(paths.view(f"V{paths.strides[0]}").ravel())
        self._suffixes, self.leads = suffixes[self.rows], leads[self.rows]
        self._depths = bounds[1:][self.rows] - self._suffixes
        paths = paths[self.rows]
        mismatches = (paths[1:] != paths[:-1]) | (paths[1:] < 0)
        self._parting = np.r_[
            0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), window)
        ]

    def nodes(self, depth: int) -> np.ndarray:
        """Return, for each leaf, the ID of its shallowest ancestor at ``depth`` or deeper."""
        return np.cumsum(self._parting < depth)

    def windows(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each lead, the leaves with a duplicate window at it, and one leaf per distinct window.

        Two windows are equal if their leaves share an ancestor deep enough to reach the end of the
        window and the words preceding their anchors also match.
        """
        context_ids = np.zeros(len(self.rows), np.int64)
        for lead in range(self.leads.max() + 1):
            depth = self._window - lead
            leaves = np.flatnonzero((self.leads >= lead) & (self._depths >= depth))
            window_keys = (self.nodes(depth) << 32 | context_ids)[leaves]
            _, first_indices, inverse, counts = np.unique(window_keys, True, True, True)
            yield lead, leaves[counts[inverse] > 1], leaves[first_indices]
            preceding_ids = self._ids.take(self._suffixes - lead - 1, mode="clip")
            context_ids = np.unique(
                context_ids << 32 | preceding_ids, return_inverse=True
            )[1]

    def spelled(self, leaves: np.ndarray, lead: int) -> pa.Array:
        """Return the text of the window starting ``lead`` words before each leaf."""
        positions = (self._suffixes[leaves] - lead)[:, None] + np.arange(self._window)
        words = self._words.take(positions.ravel()).cast(pa.string())
        offsets = np.arange(len(leaves) + 1, dtype=np.int32) * self._window
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")


def find_repeats_in_group(window: int, group: pa.Table) -> pa.Table:
    """Return the longest repeated span around each leaf, if any, as ``key``, ``start`` and ``end``.

    A group holding only one split (``piece``) of its prefix also returns one occurrence of each
    distinct window, with its text in ``fragment``, for comparison across splits.
    """
    tree = Subtree(group["fragment"].combine_chunks(), group["lead"].to_numpy(), window)
    keys = group["key"].take(tree.rows)
    is_split = group["piece"].to_numpy()[tree.rows]
    anchor_positions = group["start"].to_numpy()[tree.rows] + tree.leads
    starts = anchor_positions.copy()
    ends = anchor_positions.copy()
    tables = []

    def build_table(
        leaves: np.ndarray, start: np.ndarray, end: np.ndarray, text: pa.Array
    ) -> pa.Table:
        return pa.table(
            {"key": keys.take(leaves), "start": start, "end": end, "fragment": text}
        )

    for lead, repeated, distinct in tree.windows():
        starts[repeated] = anchor_positions[repeated] - lead
        ends[repeated] = np.maximum(ends[repeated], starts[repeated] + window)
        if len(split_leaves := distinct[is_split[distinct]]):
            start = anchor_positions[split_leaves] - lead
            tables.append(
                build_table(
                    split_leaves,
                    start,
                    start + window,
                    tree.spelled(split_leaves, lead),
                )
            )
    matched = np.flatnonzero(starts < ends)
    tables.append(
        build_table(
            matched, starts[matched], ends[matched], pa.nulls(len(matched), pa.string())
        )
    )
    return pa.concat_tables(tables)
