"""Executor-side near-duplicate detection: sketch texts and compare them within a tile."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tellerlake.llm.alignment import (
    meets_similarity,
    allowed_edits,
    fold_bitmaps,
    parities,
)
from tellerlake.llm.batches import (
    GOLDEN_RATIO_64,
    mix_hashes,
    hash_ngrams,
    make_struct_array,
    hash_words,
)

# Number of ranks held in memory at once when sketching a long text.
RANKS_PER_BATCH = 1 << 21


def _odd_multipliers(count: int) -> np.ndarray:
    return mix_hashes(
        np.arange(1, count + 1, dtype=np.uint64) * GOLDEN_RATIO_64
    ) | np.uint64(1)


def _hash_with_occurrence(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer together with its number of prior occurrences."""
    order = np.argsort(kmers, kind="stable")
    sorted_kmers = kmers[order]
    prior_counts = np.empty_like(kmers)
    prior_counts[order] = np.arange(len(kmers)) - np.searchsorted(
        sorted_kmers, sorted_kmers
    )
    return mix_hashes(kmers + prior_counts * GOLDEN_RATIO_64)


@dataclass(frozen=True)
class OrderMinHash:
    """Matches texts as near duplicates if their k-mer sequences align with at least ``similarity``.

    A k-mer is ``kmer_words`` consecutive lowercased words, or all words of a shorter text. Each of
    the ``sketches`` holds the ``kmers_per_sketch`` smallest k-mers under one random permutation, in
    text order. With the defaults, two texts at the similarity threshold share no sketch 1 time in
    10,000, or 1 time in 100 for texts of a dozen words.
    """

    kmer_words: int = 5
    similarity: float = 0.8
    sketches: int = 24
    kmers_per_sketch: int = 5

    def kmers(self, texts: pa.Array) -> list[np.ndarray]:
        word_hashes, offsets = hash_words(pc.utf8_lower(texts))
        kmer_hashes = mix_hashes(hash_ngrams(word_hashes, self.kmer_words))
        return [
            (
                kmer_hashes[start : end - self.kmer_words + 1]
                if end - start >= self.kmer_words
                else mix_hashes(hash_ngrams(word_hashes[start:end], end - start))
            )
            for start, end in pairwise(offsets)
        ]

    def listed(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(
            [kmers.view(np.int64) for kmers in self.kmers(texts)], pa.list_(pa.int64())
        )

    def sketched(self, texts: pa.Array) -> pa.StructArray:
        """Return a ``digest`` of each text's k-mers, and its sketch hashes as ``buckets``."""
        multipliers = _odd_multipliers(self.sketches)
        weights = _odd_multipliers(self.kmers_per_sketch)

        def hash_sketches(kmers: np.ndarray) -> Iterator[np.ndarray]:
            hashes = _hash_with_occurrence(kmers)
            step = math.ceil(RANKS_PER_BATCH / len(kmers))
            # A near duplicate may be too short to fill a sketch, so also sketch at its size.
            min_size = min(
                self.kmers_per_sketch, math.ceil(self.similarity * len(kmers))
            )
            for size in range(min_size, min(self.kmers_per_sketch, len(kmers)) + 1):
                for batch in (
                    multipliers[i : i + step] for i in range(0, len(multipliers), step)
                ):
                    min_indices = np.argpartition(batch[:, None] * hashes, size - 1)[
                        :, :size
                    ]
                    yield kmers[np.sort(min_indices)] @ weights[:size] + batch

        sequences = self.kmers(texts)
        buckets = [
            np.concatenate(list(hash_sketches(kmers))).view(np.int64)
            for kmers in sequences
        ]
        return make_struct_array(
            digest=pa.array(
                [xxhash.xxh3_128_digest(kmers) for kmers in sequences], pa.binary()
            ),
            buckets=pa.array(buckets, pa.list_(pa.int64())),
        )

    def outlined(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``length`` and ``parities`` bitmap of each text's k-mer sequence."""
        sequences = self.kmers(texts)
        return make_struct_array(
            length=pa.array([len(kmers) for kmers in sequences], pa.int64()),
            parities=pa.array([parities(kmers) for kmers in sequences], pa.binary()),
        )

    def verified(self, left_texts: pa.Array, right_texts: pa.Array) -> pa.BooleanArray:
        pairs = zip(self.kmers(left_texts), self.kmers(right_texts))
        return pa.array(
            [meets_similarity(*pair, self.similarity) for pair in pairs], pa.bool_()
        )

    def _open_pairs(self, tile: pa.StructArray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each member index with the later ones that pass the parity filter, closest first.

        The tile must be sorted by ``length``. Members of the same ``part`` are already connected.
        If the tile has two blocks, members of the same ``block`` are compared in another tile.
        """
        lengths, clusters, blocks = (
            tile.field(name).to_numpy() for name in ("length", "part", "block")
        )
        sides = blocks if np.ptp(blocks) else np.arange(len(tile))
        bitmaps = tile.field("parities").to_pylist()
        ends = np.searchsorted(lengths, lengths / self.similarity + 1e-9, "right")
        for size, group in groupby(
            range(len(tile)), lambda member: len(bitmaps[member])
        ):
            members = list(group)
            first = members[0]
            bits = fold_bitmaps(bitmaps[first : ends[members[-1]]], size)
            for i in members:
                candidates = np.arange(i + 1, ends[i])
                candidates = candidates[
                    (clusters[candidates] != clusters[i])
                    & (sides[candidates] != sides[i])
                ]
                min_edits = np.bitwise_count(
                    bits[candidates - first] ^ bits[i - first]
                ).sum(axis=1)
                within_limit = min_edits <= allowed_edits(
                    lengths[candidates] + lengths[i], self.similarity
                )
                if within_limit.any():
                    yield i, candidates[within_limit][
                        np.argsort(min_edits[within_limit])
                    ]

    def screened(self, tiles: pa.ListArray) -> pa.ListArray:
        """Return the indices of the members that appear in a candidate pair in each tile."""

        def find_candidates(tile: pa.StructArray) -> np.ndarray:
            is_candidate = np.zeros(len(tile), bool)
            for i, candidates in self._open_pairs(tile):
                is_candidate[i] = is_candidate[candidates] = True
            return np.flatnonzero(is_candidate).astype(np.int32)

        return pa.array(
            [find_candidates(tile.values) for tile in tiles], pa.list_(pa.int32())
        )

    def linked(self, tiles: pa.ListArray) -> pa.ListArray:
        """Return a spanning forest of each tile's near-duplicate graph, as index pairs.

        Two members are aligned only if they are not already connected.
        """

        def build_spanning_forest(tile: pa.StructArray) -> Iterator[tuple[int, int]]:
            sequences = self.kmers(tile.field("text"))
            clusters = tile.field("part").to_numpy().copy()
            for i, candidates in self._open_pairs(tile):
                while len(
                    candidates := candidates[clusters[candidates] != clusters[i]]
                ):
                    j, candidates = int(candidates[0]), candidates[1:]
                    if meets_similarity(sequences[i], sequences[j], self.similarity):
                        clusters[clusters == clusters[j]] = clusters[i]
                        yield i, j

        edges = [list(build_spanning_forest(tile.values)) for tile in tiles]
        return pa.array(edges, pa.list_(pa.list_(pa.int32())))
