"""Test near-duplicate clustering against brute-force, unbanded alignment of all pairs."""

from __future__ import annotations

from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlake.llm import alignment, near_duplicates
from tellerlake.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from tellerlake.llm.order_minhash import OrderMinHash
from tests.building import make_df, collect_tuples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    make_text,
    words,
)

SEQUENCES = st.lists(st.integers(0, 3), min_size=1, max_size=40)


def lcs_length(left: list, right: list) -> int:
    row = np.zeros(len(right) + 1, int)
    symbols = np.array([hash(symbol) for symbol in right])
    for symbol in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (symbols == hash(symbol)))
        )
    return row[-1]


def is_similar(left: list, right: list) -> bool:
    return 9 * lcs_length(left, right) >= 4 * (len(left) + len(right))


def brute_force_clusters(texts: list[str | None]) -> list[int]:
    tokenized = [(text or "").lower().encode().split() for text in texts]
    kmers = [
        list(zip(*(tokens[n:] for n in range(5)))) or [tuple(tokens)]
        for tokens in tokenized
    ]
    labels = list(range(len(texts)))
    for i, j in combinations(labels, 2):
        if set(kmers[i]) & set(kmers[j]) and is_similar(kmers[i], kmers[j]):
            low, high = sorted([labels[i], labels[j]])
            labels = [low if label == high else label for label in labels]
    return labels


def apply_random_edits(original: list[str], rng: Random, num_edits: int) -> list[str]:
    edited = list(original)
    for _ in range(num_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(
            rng.random(), rng.randint(0, 1)
        )
    return edited


def count_shared_sketches(left: str, right: str) -> int:
    left_buckets, right_buckets = (
        OrderMinHash().sketched(pa.array([left, right])).field("buckets").to_pylist()
    )
    return len(set(left_buckets) & set(right_buckets))


@settings(deadline=None, database=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(1, 7))
def test_banded_lcs_is_exact_when_band_covers_edit_distance(left, right, block_rows):
    expected_length = lcs_length(left, right)
    edit_distance = len(left) + len(right) - 2 * expected_length
    with patch.object(alignment, "BLOCK_ROWS", block_rows):
        assert (
            alignment.banded_lcs_length(left, right, edit_distance) == expected_length
        )
        assert alignment.banded_lcs_length(left, right, 1) <= expected_length
    bitmaps = [
        alignment.parities(np.array(sequence, np.uint64) * 97)
        for sequence in (left, right)
    ]
    left_bitmap, right_bitmap = alignment.fold_bitmaps(bitmaps, min(map(len, bitmaps)))
    assert np.bitwise_count(left_bitmap ^ right_bitmap).sum() <= edit_distance


def test_sketches_are_sensitive_to_order_and_frequency():
    paragraphs = [make_text(n, 200) for n in range(20)]
    assert count_shared_sketches(" ".join(paragraphs), " ".join(paragraphs[1:])) >= 12
    assert count_shared_sketches(" ".join(paragraphs), " ".join(paragraphs[::-1])) == 0
    assert count_shared_sketches(f"{paragraphs[0]} " * 2, f"{paragraphs[0]} " * 20) == 0


@pytest.mark.parametrize(("length", "recall"), [(4, 0.97), (8, 0.98), (200, 0.998)])
def test_sketch_recall_at_similarity_threshold(length, recall):
    pairs = [
        (make_text(n, length + 4), make_text(n, length * 5 // 4 + 4))
        for n in range(500)
    ]
    assert np.mean([count_shared_sketches(*pair) > 0 for pair in pairs]) >= recall


@pytest.mark.parametrize("many_tiles", [2, 10_000])
def test_clusters_match_brute_force(unhelpful_spark, monkeypatch, many_tiles):
    monkeypatch.setattr(near_duplicates, "MANY_TILES", many_tiles)
    rng, base_tokens = Random(3), words("family", 120)
    variants = [
        apply_random_edits(base_tokens, rng, rng.randint(0, 5)) for _ in range(50)
    ]
    for _ in range(25):
        variants.append(apply_random_edits(variants[-1], rng, 2))
    texts = [" ".join(tokens) for tokens in variants]
    # These pairs differ only in a short non-boilerplate suffix, so they collide only in large buckets.
    texts += [
        f"{make_text('footer', 44)} {make_text(n // 2, 7)} {make_text(-n, 5)}"
        for n in range(2, 60)
    ]
    texts += [
        make_text("edge", 84),
        make_text("edge", 104),
        make_text("under", 84),
        make_text("under", 105),
    ]
    texts += [
        texts[0].replace("k", "K").replace(" ", "\n"),
        "la " * 50,
        "la " * 55,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)

    result_df = near_duplicate_classes(
        make_corpus(unhelpful_spark, texts), block_kmers=3_000
    )
    expected = brute_force_clusters(texts)
    assert collect_by_id(result_df, "class_id") == expected
    assert 30 < len(set(expected)) < len(texts) - 60


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = make_text(1, 100)
    unrelated_text = make_text(2, 100)
    rows = [
        (7, f"{text} more", "c"),
        (3, text, "b"),
        (3, text, "a"),
        (3, unrelated_text, None),
    ]
    docs = make_df(spark, "doc_id long, text string, class_id string", rows)
    assert set(collect_tuples(drop_near_duplicates(docs))) == {
        (3, text, "a"),
        (3, unrelated_text, None),
    }
