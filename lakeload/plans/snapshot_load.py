"""Full-snapshot loads with change history.

Per entity: stage the snapshot with run stamps, check its keys, compare it with
the current table, append the old image of every replaced or deleted row to the
history table under this load's id, then publish the new current table.

History is partitioned by ``load_id``. A retry of one load (same load id) adds only the
images of keys that it has not archived yet, so each old row is kept once, as it
first was. The new current table depends on the old one, so it
is written beside it and swapped in (see :mod:`lakeload.sources.tables`); all
reads of the old files finish before the swap.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators import audit
from lakeload.operators.changes import (
    DELETE,
    INSERT,
    QUARANTINED,
    UNCHANGED,
    UPDATE,
    ChangePlan,
    plan_changes,
    prepare_snapshot,
    quarantine_records,
)
from lakeload.operators.schema import convert_text
from lakeload.operators.scope import in_scope, scope_predicate
from lakeload.sources import tables
from lakeload.specs import AUDIT_COLUMNS, OPERATION_COLUMN, ORIGINAL_SUFFIX, RunContext


class SnapshotRefused(RuntimeError):
    """A snapshot the load will not apply, such as an empty one."""


class EntityLoadErrors(RuntimeError):
    """Errors of several entities of one run, raised together at the end."""

    def __init__(self, errors: dict[str, BaseException]):
        self.errors = errors
        super().__init__("; ".join(f"{name}: {err}" for name, err in errors.items()))


@dataclass(frozen=True)
class SnapshotEntity:
    """Where an entity lives and how its snapshots are compared.

    ``target_schema`` gives the business columns' types when the current table
    does not exist yet (or to convert text snapshots); by default the current
    table's own types are used.
    """

    name: str
    current_path: str
    history_path: str
    stage_path: str
    keys: tuple[str, ...]
    compare: str = "all"
    tracking_column: str | None = None
    scope_pattern: str | None = None
    scope_parameters: dict | None = None
    allow_empty: bool = False
    quarantine_path: str | None = None
    target_schema: object = None

    @property
    def scope(self) -> Column | None:
        return scope_predicate(self.scope_pattern, self.scope_parameters)


@dataclass
class FailedEntity:
    """An entity that could not be loaded, for the run's statistics."""

    entity: str
    error: BaseException
    start_utc: datetime
    end_utc: datetime


@dataclass
class SnapshotOutcome:
    entity: str
    records: int
    counts: dict[str, int]
    start_utc: datetime
    end_utc: datetime
    stage_bytes: int
    first_load: bool


class SnapshotLoad:
    """One snapshot load of one entity, as separate steps.

    ``run()`` does them all; the steps are public so that a caller can resume
    from the stage or stop after archiving.
    """

    def __init__(self, spark: SparkSession, entity: SnapshotEntity, run: RunContext):
        self.spark = spark
        self.entity = entity
        self.run_ctx = run
        self.started = datetime.now(timezone.utc)
        self.plan: ChangePlan | None = None
        self.records = 0

    # -- steps -------------------------------------------------------------
    def stage(self, snapshot: DataFrame) -> DataFrame:
        """Write the stamped snapshot to the stage (replacing it) and read it back;
        refuses an empty snapshot unless the entity allows it."""
        staged = audit.stamp(audit.strip(snapshot), self.run_ctx, first=True)
        tables.overwrite(staged, self.entity.stage_path)
        back = self.spark.read.parquet(self.entity.stage_path)
        self.records = back.count()
        if self.records == 0 and not self.entity.allow_empty:
            raise SnapshotRefused(
                f"entity {self.entity.name}: the snapshot is empty; refusing to delete every row in scope"
            )
        return audit.strip(back)

    def current(self) -> DataFrame | None:
        tables.finish_swap(self.spark, self.entity.current_path)
        if not tables.path_exists(self.spark, self.entity.current_path):
            return None
        return self.spark.read.parquet(self.entity.current_path)

    def prepare(self, snapshot: DataFrame, current: DataFrame | None):
        """Convert snapshot text to the target types and reduce it to one row per key."""
        schema = self.entity.target_schema
        if schema is None and current is not None:
            schema = audit.strip(current).schema
        typed = convert_text(snapshot, schema) if schema is not None else snapshot
        return prepare_snapshot(typed, self.entity.keys, self.entity.scope), typed

    def plan_merge(self, prepared, current: DataFrame) -> ChangePlan:
        e = self.entity
        self.plan = plan_changes(
            current, prepared, e.keys, self.run_ctx, compare=e.compare, tracking_column=e.tracking_column, scope=e.scope
        ).persist()
        return self.plan

    def archive(self) -> None:
        """Add this load's old images to the history. On a retry, keys that the load has
        archived already keep their first image."""
        load_id = self.run_ctx.partition_id
        hist = self.plan.history().withColumn("load_id", F.lit(load_id))
        if tables.path_exists(self.spark, self.entity.history_path):
            archived = read_history(self.spark, self.entity.history_path).where(F.col("load_id") == load_id)
            known = archived.select(*[F.col(f"`{k}`").alias(f"_{k}") for k in self.entity.keys])
            same = [F.col(f"`{k}`").eqNullSafe(F.col(f"`_{k}`")) for k in self.entity.keys]
            hist = hist.join(known, same, "left_anti")
        if not hist.isEmpty():
            tables.cluster_for_write(hist, ["load_id"]).write.mode("append").partitionBy("load_id").parquet(self.entity.history_path)

    def publish(self) -> None:
        tables.replace_by_swap(self.spark, self.plan.new_current(), self.entity.current_path)

    def write_quarantine(self, typed: DataFrame, prepared, current: DataFrame | None = None) -> None:
        """Write the refused records of this load with their reasons. ``row_out_of_scope``
        marks a record whose key has a current row that the load does not own."""
        if not self.entity.quarantine_path:
            return
        q = quarantine_records(typed, self.entity.keys, prepared)
        if self.entity.scope is not None:
            scoped = in_scope(self.entity.scope)
            outside = typed.where(~scoped).withColumn("reason", F.lit("out_of_scope"))
            q = q.unionByName(outside.distinct())
            if current is not None:
                foreign = current.where(~scoped).select(*self.entity.keys)
                held = typed.where(scoped).join(foreign, list(self.entity.keys), "left_semi")
                q = q.unionByName(held.distinct().withColumn("reason", F.lit("row_out_of_scope")))
        q = q.withColumn("load_id", F.lit(self.run_ctx.partition_id))
        tables.overwrite_partitions(q, self.entity.quarantine_path, ["load_id"])

    # -- whole load --------------------------------------------------------
    def run(self, snapshot: DataFrame) -> SnapshotOutcome:
        staged = self.stage(snapshot)
        current = self.current()
        prepared, typed = self.prepare(staged, current)
        self.write_quarantine(typed, prepared, current)
        if current is None:
            clean = prepared.clean()
            if self.entity.scope is not None:
                clean = clean.where(in_scope(self.entity.scope))
            first = audit.stamp(clean, self.run_ctx, first=False)
            tables.overwrite(first, self.entity.current_path)
            inserted = self.spark.read.parquet(self.entity.current_path).count()
            quarantined = prepared.keyed.where("_conflict").count() + (1 if prepared.null_key_rows.take(1) else 0)
            counts = {INSERT: inserted, UPDATE: 0, DELETE: 0, UNCHANGED: 0, QUARANTINED: quarantined}
            return self._outcome(counts, first_load=True)
        plan = self.plan_merge(prepared, current)
        counts = {r["change"]: r["count"] for r in plan.joined.groupBy("change").count().collect()}
        if prepared.null_key_rows.take(1):
            counts[QUARANTINED] = counts.get(QUARANTINED, 0) + 1
        self.archive()
        self.publish()
        plan.unpersist()
        return self._outcome(counts, first_load=False)

    def _outcome(self, counts: dict[str, int], first_load: bool) -> SnapshotOutcome:
        for k in (INSERT, UPDATE, DELETE, UNCHANGED, QUARANTINED):
            counts.setdefault(k, 0)
        return SnapshotOutcome(
            self.entity.name,
            self.records,
            counts,
            self.started,
            datetime.now(timezone.utc),
            tables.stored_size_bytes(self.spark, self.entity.stage_path),
            first_load,
        )


def load_snapshot(
    spark: SparkSession, snapshot: DataFrame, entity: SnapshotEntity, run: RunContext, run_log_path: str | None = None
) -> SnapshotOutcome:
    """Run one snapshot load; see :class:`SnapshotLoad`. With a run log, the
    load's statistics are appended to it as one document."""
    outcome = SnapshotLoad(spark, entity, run).run(snapshot)
    if run_log_path:
        from lakeload.plans.stats import append_run_log, snapshot_stats, stats_document

        append_run_log(spark, stats_document(snapshot_stats(spark, [outcome])), run, run_log_path)
    return outcome


def load_entities(
    spark: SparkSession,
    work: list[tuple[SnapshotEntity, DataFrame | Callable[[], DataFrame]]],
    run: RunContext,
    on_outcome=None,
    run_log_path: str | None = None,
) -> dict[str, SnapshotOutcome | BaseException]:
    """Load several entities one after another. A failing entity does not stop
    the others; after all have run, the failures are raised together as
    :class:`EntityLoadErrors`. A snapshot may be given as a function that makes it, so that
    a failure there stays with its entity, too.

    With a run log, the statistics of every entity, failed ones included, are appended
    to it before anything is raised. ``on_outcome(results)`` is called then as well."""
    results: dict[str, SnapshotOutcome | BaseException] = {}
    records: list[SnapshotOutcome | FailedEntity] = []
    for entity, snapshot in work:
        started = datetime.now(timezone.utc)
        try:
            outcome = load_snapshot(spark, snapshot() if callable(snapshot) else snapshot, entity, run)
            records.append(outcome)
            results[entity.name] = outcome
        except Exception as err:  # each entity fails on its own
            warnings.warn(f"snapshot load of {entity.name} failed: {err}", stacklevel=2)
            records.append(FailedEntity(entity.name, err, started, datetime.now(timezone.utc)))
            results[entity.name] = err
    if run_log_path:
        from lakeload.plans.stats import append_run_log, snapshot_stats, stats_document

        append_run_log(spark, stats_document(snapshot_stats(spark, records)), run, run_log_path)
    if on_outcome is not None:
        on_outcome(results)
    errors = {k: v for k, v in results.items() if isinstance(v, BaseException)}
    if errors:
        raise EntityLoadErrors(errors)
    return results


def changed_keys(spark: SparkSession, entity: SnapshotEntity, run: RunContext) -> DataFrame:
    """What a load did to its entity: the key columns and ``operation`` (Insert, Update or
    Delete), from the stamps of the current table and the load's history images."""
    keys = [F.col(f"`{k}`") for k in entity.keys]
    written = spark.read.parquet(entity.current_path).where(F.col(AUDIT_COLUMNS[0]) == run.executor_run_id).select(*keys)
    if not tables.path_exists(spark, entity.history_path):
        return written.withColumn("operation", F.lit(INSERT))
    images = read_history(spark, entity.history_path).where(F.col("load_id") == run.partition_id)
    replaced = images.select(*keys, F.col(OPERATION_COLUMN).alias("operation"))
    return written.join(replaced, list(entity.keys), "left_anti").withColumn("operation", F.lit(INSERT)).unionByName(replaced)


def version_timeline(current: DataFrame, history: DataFrame) -> DataFrame:
    """Every stored version of every row with the time it was valid.

    Adds ``valid_from`` (when the load that wrote the version ran), ``valid_to`` (when it was
    replaced or deleted; NULL while it is current) and ``ended_by`` (Update, Delete or NULL).
    Versions that loads left unchanged go on as one row. A key that was deleted and came
    back has a gap. Needs no shuffle: each history image already carries both times.
    """
    processed = AUDIT_COLUMNS[2]
    business = [F.col(f"`{c}`") for c in audit.business_columns(current)]
    kept = [c if name in history.columns else F.lit(None).cast(current.schema[name].dataType).alias(name) for c, name in zip(business, audit.business_columns(current))]
    ended = history.select(
        *kept, F.col(processed + ORIGINAL_SUFFIX).alias("valid_from"), F.col(processed).alias("valid_to"), F.col(OPERATION_COLUMN).alias("ended_by")
    )
    return current.select(
        *business, F.col(processed).alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), F.lit(None).cast("string").alias("ended_by")
    ).unionByName(ended)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All history rows, old partitions read with the merged (widened) schema."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def state_before(current: DataFrame, history: DataFrame, run_id: str, keys: list[str]) -> DataFrame:
    """Rebuild a table as it stood before the load stamped ``run_id``.

    Current rows not written by that load are kept; keys the load inserted are
    dropped; the load's history images come back with their original stamps.
    """
    biz = audit.business_columns(current)
    untouched = current.where(~F.col("tech_executor_run_id").eqNullSafe(F.lit(run_id)))
    images = history.where(F.col("tech_executor_run_id") == run_id).select(
        *[F.col(f"`{c}`") for c in biz],
        *[F.col(f"{s}_original").alias(s) for s in AUDIT_COLUMNS],
    )
    return untouched.select(*biz, *AUDIT_COLUMNS).unionByName(images)
