"""Tests that the library leaves the caller's SparkSession unchanged."""

from __future__ import annotations

from threading import Barrier

import pytest

from tellerlake.session import preferring, run_concurrently

OPEN = "spark.sql.files.maxPartitionBytes"
CHOSEN = "spark.sql.shuffle.partitions"


def test_preferred_configs_respect_explicit_settings_and_are_unset_on_exit(spark):
    barrier = Barrier(3, timeout=60)

    def get_configs_in_context() -> tuple[str, str]:
        with preferring(spark, {OPEN: "1m", CHOSEN: "99"}):
            barrier.wait()
            return spark.conf.get(OPEN), spark.conf.get(CHOSEN)

    assert run_concurrently(spark, [get_configs_in_context] * 3) == [("1m", "4")] * 3
    assert spark.conf.get(OPEN, None) is None


def test_run_concurrently_waits_for_all_calls_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(5).count())]
        )
    assert counts == [5]
