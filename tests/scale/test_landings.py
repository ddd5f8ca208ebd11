"""Test that executors restore archived files. All file names and contents are synthetic."""

from __future__ import annotations

from pathlib import Path

import pytest

from tellerlake.sources.extract import MID_YEAR
from tellerlake.sources.files import FileSystem
from tellerlake.sources.replay import LandingReplay

ESCAPED_FILE_NAMES = {
    "plain.csv": "plain.csv",
    "a b+c*~%7E:/é.csv": "a%20b%2Bc%2A~%257E%3A%2F%C3%A9.csv",
    "_a_b.csv.gz": "%5Fa_b%2Ecsv%2Egz",
    ".csv": "%2Ecsv",
    "..": "%2E%2E",
    "a._COPYING_": "a%2E_COPYING%5F",
}
MODIFIED_NS = 1_700_000_000_123_000_000


def check_deliveries(spark) -> None:
    # The first timestamp's wall-clock time falls in a DST gap in the session time zone.
    rows = [
        (name, "2024-03-10 02:30:00.000007Z", "n\r\né\r\n")
        for name in ESCAPED_FILE_NAMES
    ]
    rows += [
        ("empty.csv", "2024-08-01 00:00:00Z", ""),
        ("open.csv", "2024-08-01 00:00:00Z", "n"),
    ]
    archive_df = spark.createDataFrame(
        rows, "file_name string, at string, content string"
    ).selectExpr(
        "*",
        "'accounts' AS feed",
        "timestamp(at) AS landed_at",
        f"timestamp_micros({MODIFIED_NS // 1000}) AS modified_at",
    )
    replay = LandingReplay(archive_df, [MID_YEAR])
    feed_dir = Path(replay.folder.removeprefix("file:"), "accounts")

    def read_landed_files() -> dict[str, bytes]:
        files = [path for path in feed_dir.glob("*/*") if path.suffix != ".crc"]
        assert {path.stat().st_mtime_ns for path in files} == {MODIFIED_NS}
        return {str(path.relative_to(feed_dir)): path.read_bytes() for path in files}

    first_batch = {
        f"20240310T023000000007/{name}": "n\r\né\r\n".encode()
        for name in ESCAPED_FILE_NAMES.values()
    }
    second_batch = {
        "20240801T000000000000/empty.csv": b"\n",
        "20240801T000000000000/open.csv": b"n\n",
    }
    replay.land(0)
    assert read_landed_files() == first_batch
    replay.land(1)
    assert read_landed_files() == first_batch | second_batch


def test_mounted_storage_avoids_per_file_moves(unhelpful_spark, monkeypatch):
    monkeypatch.setattr(
        FileSystem, "move", lambda *_: pytest.fail("A file was moved outside a task")
    )
    check_deliveries(unhelpful_spark)


def test_unmounted_storage_receives_same_files(unhelpful_spark, monkeypatch):
    monkeypatch.setattr(FileSystem, "mounted", lambda *_: None, raising=False)
    check_deliveries(unhelpful_spark)
