"""Windowed report loads: landed pages into day-partitioned fact tables.

Per route: choose the request window (a full backfill when the target is empty),
take the route's successful responses, parse and check every record against the
target table, quarantine refused records with their reason, stamp and stage the
valid ones, align the stage to the target's schema and replace only the ``day``
partitions the batch holds. Dimension routes replace their table whole. A dated route
may hold back days that arrived only in part; their records wait in a table of their own.

The parsed records feed three writes (quarantine, stage, statistics), so they are
persisted once; the target is written from the re-read stage, never from a plan
that reads the target itself.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators import audit
from lakeload.operators.held_days import check_days
from lakeload.operators.schema import align
from lakeload.sources import pages as P
from lakeload.sources import tables
from lakeload.specs import BACKFILL_FLOOR, DATED_ROUTES, RunContext, TableSpec


class EmptyReport(RuntimeError):
    """A route delivered no records at all."""


@dataclass(frozen=True)
class ReportRoute:
    """A report route and the tables it feeds."""

    route: str
    spec: TableSpec
    target_path: str
    stage_path: str
    quarantine_path: str | None = None
    #: Where records of days that arrived in part wait, and how each day was judged. Without
    #: it, every day of a batch is replaced.
    waiting_path: str | None = None

    @property
    def day_check_path(self) -> str:
        return f"{self.waiting_path}-days"

    @property
    def dated(self) -> bool:
        return bool(self.spec.partition_by)


@dataclass(frozen=True)
class Window:
    target_empty: bool
    dt_start: str | None
    dt_end: str | None


@dataclass
class ReportOutcome:
    route: str
    records: int
    pages: int
    valid: int
    refused: int
    target_rows: int
    start_utc: datetime
    end_utc: datetime
    target_bytes: int
    window: Window


def choose_window(
    target_empty: bool, route: str, requested_start: str | None, requested_end: str | None, run_date: str | date
) -> Window:
    """The window to request: as asked, or from the backfill floor through the run
    date when the dated route's target has no rows. Without a requested window a
    non-empty target is read whole (bounds NULL)."""
    run_day = run_date.isoformat() if isinstance(run_date, date) else str(run_date)[:10]
    if route in DATED_ROUTES and target_empty:
        return Window(True, BACKFILL_FLOOR, run_day)
    if requested_start and requested_end:
        return Window(target_empty, requested_start, requested_end)
    return Window(target_empty, None, None)


def quarantine_frame(checked: DataFrame, run: RunContext) -> DataFrame:
    return checked.where(F.col("reason").isNotNull()).select(
        "route",
        "page_id",
        "ordinal",
        "reason",
        P.record_json(F.col("rec")).alias("record"),
        F.lit(run.executor_run_id).alias("run_id"),
    )


class ReportLoad:
    """One route's load, as steps; ``run()`` does them all."""

    def __init__(self, spark: SparkSession, route: ReportRoute, run: RunContext):
        self.spark = spark
        self.route = route
        self.run_ctx = run

    def target_is_empty(self) -> bool:
        return tables.is_empty(self.spark, self.route.target_path, self.route.spec)

    def checked_records(self, pages: DataFrame) -> DataFrame:
        """Checked records of all of this route's successful responses, one pass over the
        bodies; pages without records keep one row with ``rec`` NULL. A body that
        cannot be read fails the load before anything is replaced."""
        parsed = P.readable(P.parse_bodies(P.successful_pages(pages, [self.route.route])))
        return P.validate_records(P.explode_records(parsed, outer=True), self.route.spec)

    def stage(self, checked: DataFrame) -> DataFrame:
        """Stamp the valid records, replace the stage with them and read it back."""
        valid = checked.where(F.col("rec").isNotNull() & F.col("reason").isNull()).select(
            *self.route.spec.business_columns
        )
        stamped = audit.stamp(valid, self.run_ctx, first=False)
        tables.overwrite(stamped, self.route.stage_path)
        return self.spark.read.parquet(self.route.stage_path)

    def publish(self, staged: DataFrame) -> None:
        aligned = align(staged, self.route.spec.schema, where=self.route.route)
        if self.route.waiting_path:
            aligned = self.hold_partial_days(aligned)
        if self.route.dated:
            tables.overwrite_partitions(aligned, self.route.target_path, list(self.route.spec.partition_by))
        else:
            tables.replace_by_swap(self.spark, aligned, self.route.target_path)

    def hold_partial_days(self, batch: DataFrame) -> DataFrame:
        """The records of complete days; the others are written to the waiting table.

        Both the waiting records and the check of days are kept by run. The check is
        written before the target changes, and a retry after that finds the same held days.
        """
        loaded = tables.read_table(self.spark, self.route.target_path, self.route.spec)
        run_id = F.lit(self.run_ctx.executor_run_id).alias("run_id")
        tables.overwrite_partitions(check_days(batch, loaded).select("*", run_id), self.route.day_check_path, ["run_id"])
        held = self.spark.read.parquet(self.route.day_check_path).filter((F.col("run_id") == run_id) & F.col("held")).select("day")
        tables.overwrite_partitions(batch.join(held, "day", "left_semi").select("*", run_id), self.route.waiting_path, ["run_id"])
        return batch.join(held, "day", "left_anti").select(batch.columns)

    def run(
        self,
        pages: DataFrame,
        requested_start: str | None = None,
        requested_end: str | None = None,
        run_date: str | date | None = None,
    ) -> ReportOutcome:
        started = datetime.now(timezone.utc)
        run_date = run_date or self.run_ctx.processing_ts().date()
        window = choose_window(self.target_is_empty(), self.route.route, requested_start, requested_end, run_date)
        checked = self.checked_records(pages)
        checked = checked.persist(StorageLevel.MEMORY_AND_DISK)
        is_record = F.col("rec").isNotNull()
        # records, valid records and pages per tenant in one pass; tenants are few
        per_tenant = checked.groupBy("tenant").agg(
            F.count(F.when(is_record, 1)).alias("records"),
            F.count(F.when(is_record & F.col("reason").isNull(), 1)).alias("valid"),
            F.coalesce(F.max("total_pages"), F.countDistinct("page")).alias("pages"),
        ).collect()
        tally = {k: sum(r[k] for r in per_tenant) for k in ("records", "valid", "pages")}
        if tally["records"] == 0:
            checked.unpersist()
            raise EmptyReport(f"route {self.route.route}: the report holds no records")
        if self.route.quarantine_path:
            tables.overwrite_partitions(
                quarantine_frame(checked.where(is_record), self.run_ctx), self.route.quarantine_path, ["route", "run_id"]
            )
        staged = self.stage(checked)
        self.publish(staged)
        checked.unpersist()
        target_rows, target_bytes = tables.rows_and_bytes(self.spark, self.route.target_path, self.route.spec)
        return ReportOutcome(
            self.route.route,
            tally["records"],
            int(tally["pages"] or 0),
            tally["valid"],
            tally["records"] - tally["valid"],
            target_rows,
            started,
            datetime.now(timezone.utc),
            target_bytes,
            window,
        )


def load_report(
    spark: SparkSession,
    pages: DataFrame,
    routes: list[ReportRoute],
    run: RunContext,
    requested_start: str | None = None,
    requested_end: str | None = None,
    run_date: str | date | None = None,
    run_log_path: str | None = None,
) -> list[ReportOutcome]:
    """Load several routes in order; the first failure stops the run. With a run
    log, the run's statistics are appended to it as one document."""
    out = []
    for r in routes:
        out.append(ReportLoad(spark, r, run).run(pages, requested_start, requested_end, run_date))
    if run_log_path:
        from lakeload.plans.stats import append_run_log, report_stats, stats_document

        append_run_log(spark, stats_document(report_stats(spark, out)), run, run_log_path)
    return out

