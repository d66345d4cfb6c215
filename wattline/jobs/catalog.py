"""Registry of the jobs by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattline.jobs import analytics, billing_days, models, operations, procedures, stores, streams, views

Job = Callable[[SparkSession, str], DataFrame]


def _jobs_of(module) -> dict[str, Job]:
    return {
        name: getattr(module, name)
        for name in dir(module)
        if not name.startswith("_") and callable(getattr(module, name))
        and getattr(getattr(module, name), "__module__", "") == module.__name__
    }


QUERIES: dict[str, Job] = {**_jobs_of(analytics), **_jobs_of(stores), **_jobs_of(streams), **_jobs_of(models),
                           **_jobs_of(operations), "report_views": views.report_views, "report_procedures": procedures.report_procedures,
                           "daily_billing_run": billing_days.daily_billing_run}
