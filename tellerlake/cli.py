"""Command-line interface to load, repair or query a warehouse, or run a built-in job."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tellerlake.jobs import JOBS
from tellerlake.plans.feeds import FEEDS
from tellerlake.session import build_session
from tellerlake.sources.landing import CSV_GLOBS
from tellerlake.streaming import monitors
from tellerlake.warehouse import erasure, repairs
from tellerlake.warehouse.layout import Warehouse
from tellerlake.warehouse.refresh import refresh_kpis
from tellerlake.warehouse.run import Run

MONITORS = {
    "flows": monitors.AccountFlows,
    "channels": monitors.ChannelWindows,
    "sessions": monitors.AccountSessions,
    "streaks": monitors.FailureStreaks,
    "reversals": monitors.ReversalMatches,
}


def _parse_datetime(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=timezone.utc)


def _create_run(spark: SparkSession, args: argparse.Namespace) -> Run:
    warehouse = Warehouse(spark, args.env, args.storage, args.key_buckets)
    now = args.now or datetime.now(timezone.utc)
    return Run(warehouse, now, args.group, args.strict, args.pattern or CSV_GLOBS)


def _cmd_run(spark: SparkSession, args: argparse.Namespace) -> None:
    run = _create_run(spark, args)
    run.from_landing(args.landing)
    for feed in FEEDS:
        for path in run.landing_folder(args.landing, feed).passed_over():
            print(f"Passed over {path}")


def _cmd_malformed(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run = _create_run(spark, args)
    malformed_records = run.set_aside_malformed(args.landing)
    run.warehouse.publish()
    return malformed_records


def _cmd_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    erasure.erase_former_customers(_create_run(spark, args), args.cutoff)


def _cmd_refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    _create_run(spark, args).full_refresh()


def _cmd_release(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run = _create_run(spark, args)
    released = repairs.release_quarantined(run)
    run.warehouse.publish()
    return released


def _cmd_reload(spark: SparkSession, args: argparse.Namespace) -> None:
    run = _create_run(spark, args)
    repairs.reload_fact_dates(run, args.first, args.last)
    refresh_kpis(run.warehouse)
    run.warehouse.publish()


def _cmd_monitor(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = Warehouse(spark, args.env, args.storage)
    monitor = MONITORS[args.name](spark, warehouse.monitor_folder(args.name))
    subscription = warehouse.fact_subscription("monitors")
    subscription.catch_up(
        *dict.fromkeys(
            name for monitor_cls in MONITORS.values() for name in monitor_cls.inputs
        )
    )
    monitor.follow(subscription.stream())
    return monitor.read()


def _cmd_sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    Warehouse(spark, args.env, args.storage).publish()
    return spark.sql(args.statement)


def _cmd_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return JOBS[args.name](spark, args.data)


def _build_parser() -> argparse.ArgumentParser:
    env_options = argparse.ArgumentParser(add_help=False)
    env_options.add_argument(
        "--env", required=True, help="environment name, such as dev"
    )
    env_options.add_argument(
        "--storage", required=True, help="folder that holds the environments"
    )
    load_options = argparse.ArgumentParser(add_help=False)
    load_options.add_argument(
        "--now", type=_parse_datetime, help="the run's clock; by default the time"
    )
    load_options.add_argument(
        "--group", action="append", default=[], help="a group of the caller's"
    )
    load_options.add_argument(
        "--strict", action="store_true", help="fail on unreadable values"
    )
    load_options.add_argument(
        "--key-buckets", type=int, help="least buckets of new tables of seen keys"
    )
    load_options.add_argument(
        "--pattern", action="append", help="landed files to read; by default CSV"
    )
    landing_options = argparse.ArgumentParser(add_help=False)
    landing_options.add_argument(
        "--landing", required=True, help="folder with a subfolder per feed"
    )
    output_options = argparse.ArgumentParser(add_help=False)
    output_options.add_argument(
        "--output", help="new Parquet folder; without it a few rows are shown"
    )

    parser = argparse.ArgumentParser(prog="tellerlake", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, action: Callable, parents: list, summary: str):
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        return subparser

    add_command(
        "run",
        _cmd_run,
        [env_options, load_options, landing_options],
        "carry new CSV files through to the KPIs",
    )
    add_command(
        "malformed",
        _cmd_malformed,
        [env_options, load_options, landing_options, output_options],
        "list misshapen records",
    )
    erase_parser = add_command(
        "erase",
        _cmd_erase,
        [env_options, load_options],
        "erase customers who left before a date",
    )
    erase_parser.add_argument("cutoff", type=date.fromisoformat)
    add_command(
        "refresh",
        _cmd_refresh,
        [env_options, load_options],
        "rebuild silver and gold from bronze",
    )
    add_command(
        "release",
        _cmd_release,
        [env_options, load_options, output_options],
        "free quarantined rows that now pass",
    )
    reload_parser = add_command(
        "reload",
        _cmd_reload,
        [env_options, load_options],
        "rebuild some dates of the fact",
    )
    reload_parser.add_argument("first", type=date.fromisoformat)
    reload_parser.add_argument("last", type=date.fromisoformat)
    monitor_parser = add_command(
        "monitor",
        _cmd_monitor,
        [env_options, output_options],
        "bring a monitor up to date",
    )
    monitor_parser.add_argument("name", choices=MONITORS)
    add_command(
        "sql", _cmd_sql, [env_options, output_options], "query the published tables"
    ).add_argument("statement")
    job_parser = add_command("job", _cmd_job, [output_options], "run a ready-made job")
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument(
        "--data", required=True, help="an extract, or for a report <storage>/<env>"
    )
    subparsers.add_parser("jobs", help="list the ready-made jobs")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        print("".join(f"{name}: {job.__doc__}\n" for name, job in JOBS.items()), end="")
        return
    result = args.action(spark or build_session(), args)
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(truncate=60)
