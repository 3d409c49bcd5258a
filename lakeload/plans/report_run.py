"""A whole report run: every route read from its API and loaded, in a given order.

The first route that fails ends the run. Its table and those of later routes stay as they
were; routes loaded before keep their new rows. What each route reached is part of the
error, and the statistics of loaded routes are appended to the run log in either case.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeload.plans.report_load import ReportLoad, ReportOutcome, ReportRoute
from lakeload.plans.stats import append_run_log, report_stats, stats_document
from lakeload.sources import tables
from lakeload.sources.api import PageRequest, land_report
from lakeload.specs import RunContext

LOADED, FAILED, NOT_STARTED = "loaded", "failed", "not_started"
RESULTS_DDL = "route string, status string, pages bigint, records bigint, new_rows bigint, target_rows bigint"


@dataclass(frozen=True)
class RouteResult:
    """What a run reached for one route; ``pages`` and ``records`` only where it was loaded."""

    route: str
    status: str
    pages: int | None
    records: int | None
    new_rows: int
    target_rows: int


class ReportRunFailed(RuntimeError):
    """A run that ended early, with the results of all its routes."""

    def __init__(self, route: str, cause: BaseException, results: list[RouteResult]):
        self.results = results
        super().__init__(f"report run ended at route {route}: {cause}")


def run_reports(
    spark: SparkSession, routes: list[ReportRoute], requests: list[PageRequest], landing_path: str, run: RunContext, run_log_path: str | None = None, **api
) -> list[RouteResult]:
    """Load the routes in order, each from the requests that name it.

    Responses are landed under ``landing_path``, a new folder. ``api`` holds the options of
    the page source: ``fetch`` and, as needed, ``renew``, ``fetch_config``, ``attempts`` ...
    Raises :class:`ReportRunFailed` at the first route that cannot be loaded whole.
    """
    outcomes: list[ReportOutcome] = []
    results: list[RouteResult] = []
    failure = None
    for route in routes:
        if failure is None:
            try:
                asked = [r for r in requests if r.route == route.route]
                landed = land_report(spark, asked, f"{landing_path}/{route.route}", run_id=run.partition_id, **api)
                outcome = ReportLoad(spark, route, run).run(landed)
                pages = landed.where("http_status = 200").count()
                outcomes.append(outcome)
                results.append(RouteResult(route.route, LOADED, pages, outcome.records, outcome.valid, outcome.target_rows))
                continue
            except Exception as err:
                failure, status = (route.route, err), FAILED
        else:
            status = NOT_STARTED
        left = tables.read_table(spark, route.target_path, route.spec).count()
        results.append(RouteResult(route.route, status, None, None, 0, left))
    if run_log_path and outcomes:
        append_run_log(spark, stats_document(report_stats(spark, outcomes)), run, run_log_path)
    if failure:
        raise ReportRunFailed(*failure, results) from failure[1]
    return results


def results_table(spark: SparkSession, results: list[RouteResult]) -> DataFrame:
    """One row per route of a run."""
    return spark.createDataFrame([(r.route, r.status, r.pages, r.records, r.new_rows, r.target_rows) for r in results], RESULTS_DDL)
