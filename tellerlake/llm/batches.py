"""Arrow UDF helpers for processing text in size-bounded chunks and hashing words."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 4 << 20

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(values: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices with at most ``max_bytes`` of text, not counting each slice's first string.

    Non-string arrays are not split.
    """
    split_points = []
    if pa.types.is_string(values.type) or pa.types.is_large_string(values.type):
        end_offsets = np.cumsum(
            pc.binary_length(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = (np.flatnonzero(np.diff(end_offsets // max_bytes)) + 1).tolist()
    return (slice(*bounds) for bounds in pairwise([0, *split_points, len(values)]))


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, max_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` per chunk, sizing chunks by the first column."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunks(columns[0], max_bytes):
                yield func(*(column[chunk] for column in columns))

    return F.arrow_udf(apply, return_type)


def make_struct_array(**fields: pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return flattened words and offsets, where text ``i`` spans ``offsets[i]:offsets[i + 1]``."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    offsets -= np.searchsorted(np.flatnonzero(~non_empty), offsets)
    return words.filter(non_empty).dictionary_encode(), offsets


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, along with the offsets from ``split_words``."""
    words, offsets = split_words(texts)
    unique_words = words.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[words.indices.to_numpy()], offsets


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective mix so that every input bit affects both high and low output bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * GOLDEN_RATIO_64
    return hashes ^ (hashes >> np.uint64(29))


def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Return one hash for each word n-gram."""
    ngram_hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for offset in range(n):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= GOLDEN_RATIO_64
    return ngram_hashes
