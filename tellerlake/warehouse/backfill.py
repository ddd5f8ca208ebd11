"""Backfill a temporary warehouse from an extract in one or two runs.

Runs share no in-memory state. The second run relies only on what the first one persisted.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.plans.feeds import Feed
from tellerlake.session import run_concurrently
from tellerlake.sources.extract import (
    MID_YEAR,
    YEAR_END,
    read_landing_archive,
    read_raw,
    stream_raw,
)
from tellerlake.sources.replay import DeliveryReplay, LandingReplay
from tellerlake.warehouse.layout import Warehouse
from tellerlake.warehouse.run import Run

# Run timestamps for jobs that replay history in two runs. The first is also the delivery cutoff.
RUN_TIMES = (MID_YEAR, YEAR_END)


def landing_runs(
    warehouse: Warehouse, data_dir: str, feeds: Sequence[Feed]
) -> Iterator[tuple[Run, str]]:
    """Land the files that are due for each run, then yield the run and the landing folder."""
    archive = read_landing_archive(warehouse.spark, data_dir)
    feed_files = archive.filter(F.col("feed").isin([feed.name for feed in feeds]))
    replay = LandingReplay(feed_files, RUN_TIMES[:-1])
    for delivery_index, run_time in enumerate(RUN_TIMES):
        replay.land(delivery_index)
        yield Run(warehouse, run_time), replay.folder


def ingest_archive(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> Warehouse:
    """Ingest the archived files into a new warehouse's bronze tables in two runs."""
    warehouse = Warehouse.temporary(spark)
    for run, landing_dir in landing_runs(warehouse, data_dir, feeds):
        run.ingest(landing_dir, feeds, escaped_names=True)
    warehouse.publish()
    return warehouse


def load_once(
    spark: SparkSession, data_dir: str, feed: Feed, to_gold: Collection[Feed] = ()
) -> Warehouse:
    """Load the raw history of a feed and its ancestors into a new warehouse in a single run."""
    warehouse = Warehouse.temporary(spark)
    raw_streams = open_raw_streams(spark, data_dir, feed.with_ancestors)
    Run(warehouse, YEAR_END).load(raw_streams, to_gold=to_gold)
    warehouse.publish()
    return warehouse


def prepare_deliveries(
    spark: SparkSession, data_dir: str, feed: Feed
) -> tuple[Warehouse, DeliveryReplay]:
    """Load a feed's ancestors into a new warehouse and split the feed into two deliveries."""
    warehouse = Warehouse.temporary(spark)

    def load_ancestors() -> None:
        raw_streams = open_raw_streams(spark, data_dir, feed.with_ancestors[:-1])
        Run(warehouse, YEAR_END).load(raw_streams, to_gold=())

    _, deliveries = run_concurrently(
        spark, [load_ancestors, partial(_split_into_deliveries, spark, data_dir, feed)]
    )
    return warehouse, deliveries


def load_in_deliveries(
    spark: SparkSession, data_dir: str, feed: Feed, to_gold: Collection[Feed] = ()
) -> Warehouse:
    """Load the same rows as ``load_once``, with a restart between two deliveries of the feed."""
    warehouse, deliveries = prepare_deliveries(spark, data_dir, feed)
    for stream in deliveries:
        Run(warehouse, YEAR_END).load({feed: stream}, to_gold=to_gold)
    warehouse.publish()
    return warehouse


def iter_two_runs(
    warehouse: Warehouse, data_dir: str, feed: Feed, to_gold: Collection[Feed] = ()
) -> Iterator[Run]:
    """Execute and yield each run, loading the data that all feeds had delivered by its run time."""
    spark = warehouse.spark
    feeds = feed.with_ancestors
    deliveries = run_concurrently(
        spark, [partial(_split_into_deliveries, spark, data_dir, f) for f in feeds]
    )
    for run_time, *streams in zip(RUN_TIMES, *deliveries):
        run = Run(warehouse, run_time)
        run.load(dict(zip(feeds, streams)), to_gold=to_gold)
        yield run


def load_in_runs(
    spark: SparkSession, data_dir: str, feed: Feed, to_gold: Collection[Feed] = ()
) -> Warehouse:
    """Load a new warehouse with ``iter_two_runs`` and publish it."""
    *_, run = iter_two_runs(Warehouse.temporary(spark), data_dir, feed, to_gold)
    run.warehouse.publish()
    return run.warehouse


def open_raw_streams(
    spark: SparkSession, data_dir: str, feeds: Sequence[Feed]
) -> dict[Feed, DataFrame]:
    tasks = [partial(stream_raw, spark, data_dir, feed.name) for feed in feeds]
    return dict(zip(feeds, run_concurrently(spark, tasks)))


def _split_into_deliveries(
    spark: SparkSession, data_dir: str, feed: Feed
) -> DeliveryReplay:
    return DeliveryReplay(read_raw(spark, data_dir, feed.name), RUN_TIMES[:-1])
