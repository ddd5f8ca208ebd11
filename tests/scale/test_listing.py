"""Test that listing landed files uses one task per executor slot rather than per file."""

from __future__ import annotations

from tellerlake.sources.extract import YEAR_END
from tellerlake.sources.landing import LandingFolder
from tellerlake.sources.tables import AppendTable
from tellerlake.streaming.runner import drain
from tests.scale.watching import max_stage_tasks

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def test_ingesting_many_directories_uses_bounded_task_count(spark, tmp_path):
    for index in range(40):
        (tmp_path / f"in/{index}").mkdir(parents=True)
        (tmp_path / f"in/{index}/a.csv").write_text(f"n\n{index}")
    source = LandingFolder(f"{tmp_path}/in", AppendTable(spark, f"{tmp_path}/raw"))
    assert max_stage_tasks(spark, lambda: source.ingest(YEAR_END)) == 4
    assert source.table.read().count() == 40


def test_listing_parallelism_is_capped_until_stream_ends(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    conf_values = []
    table.append(spark.range(1), "1")
    drain(
        table.stream(),
        f"{tmp_path}/at",
        lambda *_: conf_values.append(spark.conf.get(LISTING_PARALLELISM_KEY)),
    )
    assert (
        conf_values == ["4"] and spark.conf.get(LISTING_PARALLELISM_KEY, None) is None
    )
