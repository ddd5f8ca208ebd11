"""The audit of archives whose pages and damage are made up for the test."""

from __future__ import annotations

import gzip
from itertools import accumulate

import pytest

from tellerlake.llm import fixity
from tellerlake.llm.fixity import MerkleTree, compare_replicas
from tellerlake.llm.warc import (
    pack_archives,
    build_resource_record,
    scan_archives,
    scan_folder,
)
from tests.building import NOON, make_df, collect_tuples
from tests.llm.texts import make_text

URLS = [f"https://example.test/{n}" for n in range(60)]
UNCOMPRESSED_RECORDS = [
    build_resource_record("", url, make_text(url, 1500).encode(), NOON) for url in URLS
]
GZIPPED_RECORDS = [gzip.compress(record) for record in UNCOMPRESSED_RECORDS]


def build_merkle_tree(spark, files: list[tuple]) -> MerkleTree:
    archives_df = make_df(spark, "file string, content binary", files).selectExpr(
        "*", "1 AS offset"
    )
    return MerkleTree.build(scan_archives(archives_df))


def flip_bits(content: bytes, *offsets: int) -> bytes:
    return bytes(byte ^ (offset in offsets) for offset, byte in enumerate(content))


def test_reports_offset_and_replica_for_each_corruption_type(spark):
    uncompressed = b"".join(UNCOMPRESSED_RECORDS)
    gzipped = b"".join(GZIPPED_RECORDS)
    offsets, gzip_offsets = (
        [0, *accumulate(map(len, records))]
        for records in (UNCOMPRESSED_RECORDS, GZIPPED_RECORDS)
    )
    tampered_record = build_resource_record(
        "", URLS[0], make_text(URLS[0], 1500).encode()[::-1], NOON
    )
    replicas = {
        "body": (uncompressed, flip_bits(uncompressed, offsets[3] + 900, offsets[50])),
        "zipped": (flip_bits(gzipped, gzip_offsets[40] + 99), gzipped),
        "cut": (gzipped, gzipped[: gzip_offsets[58] + 10]),
        "forged": (UNCOMPRESSED_RECORDS[0], tampered_record),
        "sound": (uncompressed, uncompressed),
    }
    left_files, right_files = (
        [(name, pair[side]) for name, pair in replicas.items()] for side in (0, 1)
    )
    left_tree = build_merkle_tree(spark, [*left_files, ("lost", GZIPPED_RECORDS[0])])
    right_tree = build_merkle_tree(spark, right_files)
    assert left_tree.root() != right_tree.root()
    assert collect_tuples(compare_replicas(left_tree, right_tree)) == [
        (
            "body",
            offsets[3],
            len(UNCOMPRESSED_RECORDS[3]),
            URLS[3],
            "intact",
            "damaged",
        ),
        (
            "body",
            offsets[50],
            len(UNCOMPRESSED_RECORDS[50]),
            URLS[50],
            "intact",
            "damaged",
        ),
        (
            "cut",
            gzip_offsets[58],
            len(GZIPPED_RECORDS[58]),
            URLS[58],
            "intact",
            "damaged",
        ),
        (
            "cut",
            gzip_offsets[59],
            len(GZIPPED_RECORDS[59]),
            URLS[59],
            "intact",
            "missing",
        ),
        ("forged", 0, len(tampered_record), URLS[0], "intact", "intact"),
        ("lost", 0, len(GZIPPED_RECORDS[0]), URLS[0], "intact", "missing"),
        (
            "zipped",
            gzip_offsets[40],
            len(GZIPPED_RECORDS[40]),
            URLS[40],
            "damaged",
            "intact",
        ),
    ]


def test_single_corruption_traverses_one_tree_branch(spark, monkeypatch):
    uncompressed = b"".join(UNCOMPRESSED_RECORDS)
    node_counts = []
    original_materialize = fixity.materialize

    def materialize_spy(df):
        node_counts.append((materialized_df := original_materialize(df)).count())
        return materialized_df

    trees = [
        build_merkle_tree(spark, [("a", uncompressed), ("b", content)])
        for content in (uncompressed, flip_bits(uncompressed, 400_000))
    ]
    monkeypatch.setattr(fixity, "materialize", materialize_spy)
    compare_replicas(*trees)
    assert node_counts == [1] * (fixity.LEAF_DEPTH + 1)


def test_archives_round_trip_through_dataframes_and_files(spark, tmp_path):
    nested_warc = f"WARC/1.1\r\n\r\n{UNCOMPRESSED_RECORDS[0].decode()}"
    rows = [
        (1, "http://a.test/é b\r\nX: y", nested_warc),
        (None, None, None),
        (2, "u" * 40_000, ""),
    ]
    rows += [(3, "http://long.test", make_text(1, 100_000))] * 2
    pages_df = make_df(spark, "page_id long, url string, html string", rows).selectExpr(
        "*", "1 AS file"
    )
    files = collect_tuples(pack_archives(pages_df, NOON, file_bytes=100_000))
    assert pack_archives(pages_df.limit(0), NOON).isEmpty()
    for name, content in files:
        (tmp_path / name).write_bytes(content)
    assert len(files) > 1 and nested_warc.encode() in gzip.decompress(files[0][1])

    records_df = scan_folder(spark, str(tmp_path))
    assert collect_tuples(records_df, "intact") == [(True,)] * len(rows)
    assert ("http://a.test/%C3%A9%20b%0D%0AX:%20y",) in collect_tuples(
        records_df, "url"
    )
    MerkleTree.build(records_df, f"{tmp_path}/tree")
    persisted_tree = MerkleTree(spark, f"{tmp_path}/tree")
    tree_from_duplicates = build_merkle_tree(spark, files * 2)
    assert (
        persisted_tree.root() == tree_from_duplicates.root()
        and compare_replicas(persisted_tree, tree_from_duplicates).isEmpty()
    )


@pytest.mark.parametrize("content", [None, b"no archive"])
def test_invalid_archive_is_reported_missing_from_empty_replica(spark, content):
    empty_tree = build_merkle_tree(spark, [])
    assert empty_tree.root() is None
    mismatches = collect_tuples(
        compare_replicas(empty_tree, build_merkle_tree(spark, [(None, content)]))
    )
    assert mismatches == [("", 0, len(content or ""), None, "missing", "damaged")]
