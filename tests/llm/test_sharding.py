"""Test sharding against the optimal contiguous partition found by dynamic programming."""

from __future__ import annotations

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest

from tellerlake.llm.sharding import plan_shards, write_shards
from tests.building import collect_tuples
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, make_corpus, make_text


def digest(text: str | None) -> str:
    return hashlib.sha256((text or "").encode()).hexdigest()


def min_shard_capacity(texts: list[str | None], num_shards: int) -> int:
    group_sizes = Counter()
    for text in texts:
        group_sizes[digest(text)] += len((text or "").encode()) + 1
    offsets = [0, *accumulate(size for _, size in sorted(group_sizes.items()))]

    @cache
    def min_capacity(end: int, num_parts: int) -> int:
        if num_parts == 1:
            return offsets[end]
        return min(
            max(min_capacity(n, num_parts - 1), offsets[end] - offsets[n])
            for n in range(end + 1)
        )

    return min_capacity(len(group_sizes), num_shards)


@pytest.mark.parametrize(
    ("shards", "copies", "digits"), [(8, 0, 1), (8, 400, 1), (3, 5, 3), (1, 0, 3)]
)
def test_plan_minimizes_max_shard_size(spark, shards, copies, digits):
    rng = Random(shards)
    texts = [make_text(n % 280, rng.randint(1, 60)) for n in range(300)]
    texts += [*EDGE_CASE_TEXTS[:-1], *[make_text("hot", 12)] * copies]
    manifest_df = plan_shards(make_corpus(spark, texts), shards, digits).manifest
    rows = collect_by_id(manifest_df, "shard", "slot", "size")

    shard_sizes = Counter()
    row_counts = Counter(shard for shard, _, _ in rows)
    for shard, _, size in rows:
        shard_sizes[shard] += size
    assert max(shard_sizes.values()) == min_shard_capacity(texts, shards)
    assert sorted(shard_sizes) == list(range(shards))
    if copies > 100:
        before = [text for text in texts if digest(text) < digest(texts[-1])]
        after = [text for text in texts if digest(text) > digest(texts[-1])]
        splits = [
            (min_shard_capacity(before, n), min_shard_capacity(after, 7 - n))
            for n in range(1, 7)
        ]
        assert sorted(shard_sizes.values())[-2] == min(map(max, splits))
    else:
        assert max(shard_sizes.values()) < 1.25 * min(shard_sizes.values())

    assignments = sorted(
        (shard, slot, digest(text)) for (shard, slot, _), text in zip(rows, texts)
    )
    expected_slots = [
        (shard, slot)
        for shard in sorted(row_counts)
        for slot in range(row_counts[shard])
    ]
    assert [row[:2] for row in assignments] == expected_slots
    assert [row[2] for row in assignments] == sorted(map(digest, texts))
    assert len({(shard, text_hash) for shard, _, text_hash in assignments}) == len(
        set(map(digest, texts))
    )


def test_trailing_shards_are_empty_with_fewer_groups_than_shards(spark):
    manifest_df = plan_shards(make_corpus(spark, ["a", "b", "a"]), 8).manifest
    assert collect_by_id(manifest_df, "shard", "slot") == [(1, 0), (0, 0), (1, 1)]


def test_write_shards_orders_rows_by_slot(spark, tmp_path):
    docs_df = make_corpus(spark, [make_text(n % 150, 9) for n in range(200)])
    plan = plan_shards(docs_df, 3)
    write_shards(docs_df, plan, f"{tmp_path}/shards")
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    written_rows = [
        (int(file.parent.name[-1]), doc_id)
        for file in files
        for doc_id in pq.ParquetFile(file).read()["doc_id"].to_pylist()
    ]
    assert written_rows == [
        row[::2] for row in collect_tuples(plan.manifest, "shard", "slot", "doc_id")
    ]
