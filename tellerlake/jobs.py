"""Registry of built-in jobs. Each takes a session and a data directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tellerlake.analytics import jobs as analytics
from tellerlake.models import jobs as models
from tellerlake.plans import jobs as dry_runs
from tellerlake.quality import jobs as quality
from tellerlake.risk import jobs as risk
from tellerlake.streaming import jobs as streaming
from tellerlake.warehouse import jobs as warehouse
from tellerlake.warehouse import steps

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: job
    for module in (
        warehouse,
        streaming,
        quality,
        analytics,
        risk,
        models,
        steps,
        dry_runs,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
