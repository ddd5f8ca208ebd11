"""Test repeated passage removal against a brute-force count of every window."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tellerlake.llm.repeats import partition_by_prefix, remove_repeats
from tellerlake.llm.suffix_trees import (
    CODE_DIGITS,
    DIGIT_BITS,
    anchors,
    find_repeats_in_group,
)
from tests.building import make_df, collect_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, make_corpus, make_text


def split(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def find_repeated_positions(texts: list[str | None], window: int) -> list[set[int]]:
    ngrams_by_doc = [
        list(zip(*(split(text)[n:] for n in range(window)))) for text in texts
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    return [
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(window)
        }
        for ngrams in ngrams_by_doc
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", max_size=40).map(" ".join), max_size=5), st.integers(1, 12)
)
def test_single_subtree_repeats_match_brute_force(texts, window):
    leaves = [
        leaf | {"key": key, "piece": False, "fragment": " ".join(fragment)}
        for key, doc_anchors in enumerate(
            anchors(window, pa.array(texts, pa.string())).to_pylist()
        )
        for leaf in doc_anchors
        for fragment in [split(texts[key])[leaf["start"] :][: leaf["length"]]]
    ]
    positions = [set() for _ in texts]
    spans = (
        find_repeats_in_group(window, pa.Table.from_pylist(leaves)).to_pylist()
        if leaves
        else []
    )
    for span in spans:
        positions[span["key"]].update(range(span["start"], span["end"]))
    assert positions == find_repeated_positions(texts, window)


def test_remove_repeats_is_exact_with_skewed_groups(unhelpful_spark):
    rng = Random(1)
    licence = make_text("licence", 60)
    motto = make_text("motto", 30)
    texts = [f"{make_text(n, 20)} {licence}\n{make_text(-n, 20)}" for n in range(1, 40)]
    # A common phrase shorter than the window; only a few texts share the same continuation.
    texts += [
        f"{make_text(n, 9)} {motto} {make_text(n % 55, 5)} end{n}"
        for n in range(100, 160)
    ]
    texts += [
        f"a{n} {make_text(length, length)} z{n}"
        for length in (34, 35)
        for n in range(2)
    ]
    texts += [" ".join(rng.choices("aaaaaaaaaaab", k=200)) for _ in range(3)]
    texts += [
        "la " * 35,
        "lo " * 36,
        f"{make_text('twice', 40)} and " * 2,
        *EDGE_CASE_TEXTS,
    ]

    result_df = remove_repeats(make_corpus(unhelpful_spark, texts), group_suffixes=8)
    rows = collect_by_id(result_df, "text", "n_words", "n_removed")
    for text, positions, (cleaned, n_words, n_removed) in zip(
        texts, find_repeated_positions(texts, 35), rows
    ):
        assert (n_words, n_removed) == (len(split(text)), len(positions))
        assert split(cleaned) == [
            word for n, word in enumerate(split(text)) if n not in positions
        ]
        assert positions or cleaned == text


def test_remove_repeats_preserves_whitespace_in_remaining_text(spark):
    result_df = remove_repeats(
        make_corpus(spark, [" x\n\na b  c\td\ny ", "a b c d"]), window=3
    )
    assert collect_by_id(result_df, "text", "removed_spans") == [
        (" x\n\ny ", [{"start": 1, "end": 5}]),
        ("", [{"start": 0, "end": 4}]),
    ]


def test_prefixes_extend_only_until_partitions_fit_capacity(spark):
    def prefix_code(*digits: int) -> int:
        return int("1" + "".join(f"{digit:0{DIGIT_BITS}b}" for digit in digits), 2)

    def full_code(*digits: int) -> int:
        return prefix_code(*digits, *[0] * (CODE_DIGITS - len(digits)))

    counts = [
        (full_code(1, 1), 4),
        (full_code(1, 2), 6),
        (full_code(2, 1, 1), 6),
        (full_code(2, 1, 2), 6),
    ]
    counts.append((full_code(3), 25))
    groups_df = partition_by_prefix(
        make_df(spark, "code long, count long", counts), capacity=10
    )
    expected = [
        (prefix_code(1), 1),
        (prefix_code(1), 1),
        (prefix_code(2, 1, 1), 1),
        (prefix_code(2, 1, 2), 1),
        (full_code(3), 3),
    ]
    assert [row[1:] for row in collect_tuples(groups_df)] == expected
