"""Starting a load from a JSON parameter text, as a scheduler passes it.

The text names a method and its keyword arguments::

    {"method": "snapshot_load",
     "kwargs": {"entity": {...SnapshotEntity fields...}, "snapshot_path": "...",
                "run": {...RunContext fields...}}}

    {"method": "report_load",
     "kwargs": {"pages_path": "...", "routes": [{"route": "sales", "target_path": "...",
                "stage_path": "...", "quarantine_path": "..."}], "run": {...},
                "requested_start": "2025-12-22", "requested_end": "2025-12-31"}}

Unknown methods and arguments are refused before anything runs. The result is
the run's statistics as a DataFrame.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from lakeload.plans.report_load import ReportRoute, load_report
from lakeload.plans.snapshot_load import SnapshotEntity, load_snapshot
from lakeload.plans.stats import report_stats, snapshot_stats
from lakeload.specs import ROUTE_TABLES, RunContext


def _snapshot_load(spark: SparkSession, entity: dict, snapshot_path: str, run: dict) -> DataFrame:
    ent = SnapshotEntity(**{**entity, "keys": tuple(entity["keys"])})
    outcome = load_snapshot(spark, spark.read.parquet(snapshot_path), ent, RunContext(**run))
    return snapshot_stats(spark, [outcome])


def _report_load(
    spark: SparkSession,
    pages_path: str,
    routes: list[dict],
    run: dict,
    requested_start: str | None = None,
    requested_end: str | None = None,
    run_date: str | None = None,
) -> DataFrame:
    rr = [ReportRoute(r["route"], ROUTE_TABLES[r["route"]], r["target_path"], r["stage_path"], r.get("quarantine_path")) for r in routes]
    outcomes = load_report(
        spark, spark.read.parquet(pages_path), rr, RunContext(**run), requested_start, requested_end, run_date
    )
    return report_stats(spark, outcomes)


METHODS = {"snapshot_load": _snapshot_load, "report_load": _report_load}


def run_from_parameters(spark: SparkSession, text: str) -> DataFrame:
    params = json.loads(text)
    method = params.get("method")
    if method not in METHODS:
        raise ValueError(f"unknown method {method!r}; expected one of {sorted(METHODS)}")
    return METHODS[method](spark, **params.get("kwargs", {}))
