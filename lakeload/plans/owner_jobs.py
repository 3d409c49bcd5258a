"""Snapshot-load jobs for the CRM owner entity, each taking (spark, tables_dir).

``tables_dir`` holds ``owner_current.parquet`` (the loaded current table) and
``owner_snapshot.parquet`` (a new full snapshot, all text). Jobs that write copy
the current table into a fresh folder under the session's checkpoint root first,
so the given tables are never modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeload.functions.fingerprint import fingerprint
from lakeload.operators import audit
from lakeload.operators.changes import change_set, plan_changes, prepare_snapshot, quarantine_records
from lakeload.operators.quality import key_quality
from lakeload.operators.schema import convert_text, not_null_violations
from lakeload.operators.scope import scope_filter as apply_scope
from lakeload.plans.bucketed_load import BucketedSnapshotLoad, current_rows
from lakeload.plans.snapshot_load import (
    SnapshotEntity,
    SnapshotLoad,
    load_snapshot,
    read_history,
    state_before,
    version_timeline,
)
from lakeload.plans.stats import snapshot_stats
from lakeload.session import scratch_path
from lakeload.sources import tables
from lakeload.specs import AUDIT_COLUMNS, OPERATION_COLUMN, ORIGINAL_SUFFIX, OWNER, RunContext, ddl_fields

OWNER_KEYS = ("id",)
TRACKING_COLUMN = "last_modified_date"
HOME_COUNTRY = "Україна"


def history_columns() -> list[str]:
    """History rows: business columns, new stamps, original stamps, operation."""
    return (
        OWNER.business_columns
        + list(AUDIT_COLUMNS)
        + [c + ORIGINAL_SUFFIX for c in AUDIT_COLUMNS]
        + [OPERATION_COLUMN]
    )


def run_context(k: int) -> RunContext:
    """Run k of a sequence of daily loads: stamps 'run-000k', 'act-000k',
    processing at 06:00 UTC on 2026-01-0k, business date that day."""
    return RunContext(
        f"run-{k:04d}", f"act-{k:04d}", f"2026-01-{k:02d}T06:00:00Z", f"2026-01-{k:02d}T00:00:00Z", load_id=f"run-{k:04d}"
    )


def read_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/owner_current.parquet")


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/owner_snapshot.parquet")


def typed_snapshot(snapshot: DataFrame) -> DataFrame:
    """Snapshot text converted to the owner table's types."""
    return convert_text(snapshot, OWNER.business_schema)


def owner_entity(spark: SparkSession, name: str = "owner", **options) -> SnapshotEntity:
    root = scratch_path(spark, name)
    return SnapshotEntity(
        name=name,
        current_path=f"{root}/current",
        history_path=f"{root}/history",
        stage_path=f"{root}/stage",
        quarantine_path=f"{root}/quarantine",
        keys=OWNER_KEYS,
        target_schema=options.pop("target_schema", OWNER.business_schema),
        **options,
    )


def entity_with_current(spark: SparkSession, current: DataFrame, name: str = "owner", **options) -> SnapshotEntity:
    """An entity whose current table is a fresh copy of ``current``."""
    entity = owner_entity(spark, name, **options)
    tables.copy_table(spark, current, entity.current_path)
    return entity


def current_table(spark: SparkSession, entity: SnapshotEntity) -> DataFrame:
    return spark.read.parquet(entity.current_path)


def history_table(spark: SparkSession, entity: SnapshotEntity) -> DataFrame:
    if not tables.path_exists(spark, entity.history_path):
        return spark.createDataFrame([], tables_history_schema(spark))
    hist = read_history(spark, entity.history_path)
    return hist.select(*[F.col(c) if c in hist.columns else F.lit(None).alias(c) for c in history_columns()])


def tables_history_schema(spark: SparkSession):
    return StructType.fromDDL(
        OWNER.ddl
        + ", tech_executor_run_id string, tech_processor_run_id string, tech_processing_datetime timestamp, "
        "tech_business_datetime timestamp, tech_executor_run_id_original string, "
        "tech_processor_run_id_original string, tech_processing_datetime_original timestamp, "
        "tech_business_datetime_original timestamp, tech_operation_type string"
    )


# -- fingerprints and change sets ----------------------------------------------


def row_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Framed SHA-256 of each owner row's business columns."""
    cur = audit.strip(read_current(spark, tables_dir))
    return cur.select("id", fingerprint(cur, cur.columns, "framed").alias("fingerprint"))


def row_fingerprint_concat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The separator-free digest of non-NULL business values, for compatibility."""
    cur = audit.strip(read_current(spark, tables_dir))
    return cur.select("id", fingerprint(cur, cur.columns, "concat").alias("fingerprint"))


def _plan(spark: SparkSession, tables_dir: str, compare: str = "all", current: DataFrame | None = None):
    cur = current if current is not None else read_current(spark, tables_dir)
    prepared = prepare_snapshot(typed_snapshot(read_snapshot(spark, tables_dir)), OWNER_KEYS)
    return plan_changes(cur, prepared, OWNER_KEYS, run_context(2), compare=compare, tracking_column=TRACKING_COLUMN)


def change_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert, Update, Delete, Unchanged or Quarantined for every non-NULL id."""
    return _plan(spark, tables_dir).classification()


def changes_by_hash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that left the snapshot or whose row fingerprint differs."""
    prepared = prepare_snapshot(typed_snapshot(read_snapshot(spark, tables_dir)), OWNER_KEYS)
    return change_set(read_current(spark, tables_dir), prepared, OWNER_KEYS, mode="hash")


def changes_by_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids that left the snapshot or whose last_modified_date differs."""
    prepared = prepare_snapshot(typed_snapshot(read_snapshot(spark, tables_dir)), OWNER_KEYS)
    return change_set(
        read_current(spark, tables_dir), prepared, OWNER_KEYS, mode="tracking", tracking_column=TRACKING_COLUMN
    )


def history_images_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old images the tracking-column load would archive."""
    return _plan(spark, tables_dir, compare="tracking").history()


def snapshot_key_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return key_quality(read_snapshot(spark, tables_dir), OWNER_KEYS)


def snapshot_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct refused snapshot records, as received, with the reason."""
    return quarantine_records(read_snapshot(spark, tables_dir), OWNER_KEYS)


def declared_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot records converted to the declared owner schema; records breaking
    the not-null rule on id are written to a violations table and left out."""
    typed = typed_snapshot(read_snapshot(spark, tables_dir))
    bad = not_null_violations(typed, list(OWNER.not_null))
    violations = scratch_path(spark, "owner-not-null-violations")
    typed.where(bad).withColumn("violation", F.lit("not_null:id")).write.mode("overwrite").parquet(violations)
    return typed.where(~bad)


def audit_strip(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.strip(read_current(spark, tables_dir))


def scope_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    return apply_scope(
        read_current(spark, tables_dir), "country = {c} AND is_deleted = {d}", {"c": HOME_COUNTRY, "d": False}
    )


# -- loads ---------------------------------------------------------------------------


def _load_owners(spark: SparkSession, tables_dir: str, k: int = 2, **options):
    """Load the snapshot into a copy of the owner table; statistics go to a run log
    beside the entity's tables."""
    entity = entity_with_current(spark, read_current(spark, tables_dir), **options)
    log = entity.current_path.rsplit("/", 1)[0] + "/run-log"
    outcome = load_snapshot(spark, read_snapshot(spark, tables_dir), entity, run_context(k), run_log_path=log)
    return entity, outcome


def snapshot_load_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    entity, _ = _load_owners(spark, tables_dir)
    return current_table(spark, entity)


def snapshot_load_bucketed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same load into a table partitioned by key bucket, of which only changed buckets are rewritten."""
    entity = entity_with_current(spark, read_current(spark, tables_dir))
    BucketedSnapshotLoad(spark, entity, run_context(2)).run(read_snapshot(spark, tables_dir))
    return current_rows(spark, entity)


def snapshot_history_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    entity, _ = _load_owners(spark, tables_dir)
    return history_table(spark, entity)


def snapshot_load_tracking(spark: SparkSession, tables_dir: str) -> DataFrame:
    entity, _ = _load_owners(spark, tables_dir, compare="tracking", tracking_column=TRACKING_COLUMN)
    return current_table(spark, entity)


def snapshot_load_scoped(spark: SparkSession, tables_dir: str) -> DataFrame:
    entity, _ = _load_owners(spark, tables_dir, scope_pattern="country = {c}", scope_parameters={"c": HOME_COUNTRY})
    return current_table(spark, entity)


def scoped_merge_protected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    cur = snapshot_load_scoped(spark, tables_dir)
    return cur.where(~F.coalesce(F.col("country") == HOME_COUNTRY, F.lit(False)))


def snapshot_first_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First load of an entity with no current table: create it, write no history."""
    entity = owner_entity(spark)
    load_snapshot(spark, read_snapshot(spark, tables_dir), entity, run_context(2))
    return current_table(spark, entity)


def snapshot_load_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    entity, _ = _load_owners(spark, tables_dir)
    load_snapshot(spark, read_snapshot(spark, tables_dir), entity, run_context(3))
    return current_table(spark, entity)


def snapshot_load_retry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A load stopped after archiving and before publishing, then run again."""
    entity = entity_with_current(spark, read_current(spark, tables_dir))
    snapshot = read_snapshot(spark, tables_dir)
    first = SnapshotLoad(spark, entity, run_context(2))
    staged = first.stage(snapshot)
    current = first.current()
    prepared, _ = first.prepare(staged, current)
    first.plan_merge(prepared, current)
    first.archive()
    first.plan.unpersist()
    load_snapshot(spark, snapshot, entity, run_context(2))
    return history_table(spark, entity)


def history_append_two_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History after loading the snapshot, then the original rows back."""
    original = read_current(spark, tables_dir)
    entity, _ = _load_owners(spark, tables_dir)
    load_snapshot(spark, audit.strip(original), entity, run_context(3))
    return history_table(spark, entity)


def history_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner table before run-0002, rebuilt from current table and history."""
    entity, _ = _load_owners(spark, tables_dir)
    return state_before(current_table(spark, entity), history_table(spark, entity), "run-0002", list(OWNER_KEYS))


def _replayed(spark: SparkSession, tables_dir: str) -> SnapshotEntity:
    """Load the snapshot, roll back to the original rows, load the snapshot again."""
    original = read_current(spark, tables_dir)
    entity, _ = _load_owners(spark, tables_dir, k=2)
    load_snapshot(spark, audit.strip(original), entity, run_context(3))
    load_snapshot(spark, read_snapshot(spark, tables_dir), entity, run_context(4))
    return entity


def snapshot_sequence_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The owner table after three successive loads."""
    return current_table(spark, _replayed(spark, tables_dir))


def owner_version_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version that an owner has had over three successive loads, and when it was valid."""
    entity = _replayed(spark, tables_dir)
    return version_timeline(current_table(spark, entity), history_table(spark, entity))


def snapshot_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics row of one owner load (the load also appends it to its run log)."""
    _, outcome = _load_owners(spark, tables_dir)
    stats = snapshot_stats(spark, [outcome])
    return stats.select(
        "step",
        "entity_name",
        "records_count",
        "inserted",
        "updated",
        "deleted",
        "unchanged",
        "quarantined",
        "start_utc",
        "end_utc",
        "stage_volume_mb",
    )



def run_from_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start the owner snapshot load from a scheduler's JSON parameter text."""
    import json

    from lakeload.plans.params import run_from_parameters as start

    entity = entity_with_current(spark, read_current(spark, tables_dir))
    run = run_context(2)
    text = json.dumps(
        {
            "method": "snapshot_load",
            "kwargs": {
                "entity": {
                    "name": entity.name,
                    "current_path": entity.current_path,
                    "history_path": entity.history_path,
                    "stage_path": entity.stage_path,
                    "quarantine_path": entity.quarantine_path,
                    "keys": list(entity.keys),
                },
                "snapshot_path": f"{tables_dir}/owner_snapshot.parquet",
                "run": {
                    "executor_run_id": run.executor_run_id,
                    "processor_run_id": run.processor_run_id,
                    "processing_datetime": run.processing_datetime,
                    "business_datetime": run.business_datetime,
                    "load_id": run.load_id,
                },
            },
        }
    )
    return start(spark, text)


# -- reference SQL (DuckDB), over views named like the tables ------------------------

_OWNER_BUSINESS = (
    "id, marker, is_deleted, name, created_date, created_by_id, last_modified_date, last_modified_by_id, "
    "system_modstamp, last_activity_date, product_ref, country, owner_ref, direction, current_marketing_cycle, division"
)

# The snapshot in the owner table's types, exact repeats once, NULL and
# conflicting ids marked; shared by the change-capture statements below.
_TYPED_SQL = """
WITH typed AS (
  SELECT id, marker, CAST(is_deleted AS BOOLEAN) AS is_deleted, name,
         strptime(created_date, '%Y-%m-%dT%H:%M:%S.%g%z') AS created_date, created_by_id,
         strptime(last_modified_date, '%Y-%m-%dT%H:%M:%S.%g%z') AS last_modified_date, last_modified_by_id,
         strptime(system_modstamp, '%Y-%m-%dT%H:%M:%S.%g%z') AS system_modstamp, last_activity_date, product_ref,
         country, owner_ref, direction, CAST(current_marketing_cycle AS BOOLEAN) AS current_marketing_cycle, division
  FROM owner_snapshot
)"""

_TYPED_SNAPSHOT_SQL = _TYPED_SQL + """, dist AS (SELECT DISTINCT * FROM typed WHERE id IS NOT NULL),
variants AS (SELECT id, count(*) AS n FROM dist GROUP BY id),
clean AS (SELECT d.* FROM dist d JOIN variants v USING (id) WHERE v.n = 1),
conflicted AS (SELECT id FROM variants WHERE n > 1)
"""

CHANGE_CLASSIFICATION_SQL = _TYPED_SNAPSHOT_SQL + """
SELECT coalesce(c.id, s.id, q.id) AS id,
       CASE WHEN q.id IS NOT NULL THEN 'Quarantined'
            WHEN c.id IS NULL THEN 'Insert'
            WHEN s.id IS NULL THEN 'Delete'
            WHEN (c.marker, c.is_deleted, c.name, c.created_date, c.created_by_id, c.last_modified_date,
                  c.last_modified_by_id, c.system_modstamp, c.last_activity_date, c.product_ref, c.country,
                  c.owner_ref, c.direction, c.current_marketing_cycle, c.division)
                 IS NOT DISTINCT FROM
                 (s.marker, s.is_deleted, s.name, s.created_date, s.created_by_id, s.last_modified_date,
                  s.last_modified_by_id, s.system_modstamp, s.last_activity_date, s.product_ref, s.country,
                  s.owner_ref, s.direction, s.current_marketing_cycle, s.division) THEN 'Unchanged'
            ELSE 'Update' END AS change
FROM owner_current c
FULL JOIN clean s ON c.id = s.id
FULL JOIN conflicted q ON coalesce(c.id, s.id) = q.id
"""

CHANGES_BY_HASH_SQL = (
    "SELECT id, change FROM (" + CHANGE_CLASSIFICATION_SQL + ") t "
    "WHERE change IN ('Update', 'Delete') AND id IN (SELECT id FROM owner_current)"
)

CHANGES_BY_TRACKING_SQL = _TYPED_SNAPSHOT_SQL + """
SELECT c.id, CASE WHEN s.id IS NULL THEN 'Delete' ELSE 'Update' END AS change
FROM owner_current c
LEFT JOIN clean s ON c.id = s.id
WHERE c.id NOT IN (SELECT id FROM conflicted)
  AND (s.id IS NULL OR c.last_modified_date IS DISTINCT FROM s.last_modified_date)
"""

SNAPSHOT_KEY_QUALITY_SQL = """
WITH d AS (SELECT DISTINCT * FROM owner_snapshot)
SELECT (SELECT count(*) FROM owner_snapshot) AS records,
       (SELECT count(*) FROM owner_snapshot) - (SELECT count(*) FROM d) AS exact_repeats,
       (SELECT count(*) FROM owner_snapshot WHERE id IS NULL) AS null_keys,
       (SELECT count(*) FROM (SELECT id FROM d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)) AS conflicting_keys,
       (SELECT count(DISTINCT id) FROM owner_snapshot) AS distinct_keys
"""

AUDIT_STRIP_SQL = f"SELECT {_OWNER_BUSINESS} FROM owner_current"

SCOPE_FILTER_SQL = "SELECT * FROM owner_current WHERE country = 'Україна' AND is_deleted = false"

ROW_FINGERPRINT_CONCAT_SQL = """
SELECT id, sha256(concat_ws('', id, marker, CAST(is_deleted AS VARCHAR), name,
       strftime(created_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), created_by_id,
       strftime(last_modified_date AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), last_modified_by_id,
       strftime(system_modstamp AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'), last_activity_date, product_ref, country,
       owner_ref, direction, CAST(current_marketing_cycle AS VARCHAR), division)) AS fingerprint
FROM owner_current
"""

_OWN = [n for n, _ in ddl_fields(OWNER.ddl)]
_STAMPS_SQL = (
    "'run-0002' AS tech_executor_run_id, 'act-0002' AS tech_processor_run_id, "
    "TIMESTAMPTZ '2026-01-02 06:00:00+00' AS tech_processing_datetime, "
    "TIMESTAMPTZ '2026-01-02 00:00:00+00' AS tech_business_datetime"
)


def _joined_sql(compare: str) -> str:
    """Current and clean snapshot side by side with the change of each id."""
    if compare == "tracking":
        same = "c.last_modified_date IS NOT DISTINCT FROM s.last_modified_date"
    else:
        cols = [n for n in _OWN if n != "id"]
        same = (
            "(" + ", ".join(f"c.{n}" for n in cols) + ") IS NOT DISTINCT FROM (" + ", ".join(f"s.{n}" for n in cols) + ")"
        )
    sides = ", ".join([f"c.{n} AS c_{n}" for n in _OWN + list(AUDIT_COLUMNS)] + [f"s.{n} AS s_{n}" for n in _OWN])
    return _TYPED_SNAPSHOT_SQL + f""", j AS (
  SELECT {sides},
         CASE WHEN q.id IS NOT NULL THEN 'Quarantined' WHEN c.id IS NULL THEN 'Insert'
              WHEN s.id IS NULL THEN 'Delete' WHEN {same} THEN 'Unchanged' ELSE 'Update' END AS change
  FROM owner_current c
  FULL JOIN clean s ON c.id = s.id
  FULL JOIN conflicted q ON coalesce(c.id, s.id) = q.id)
"""


def _current_after_sql(compare: str, k: int = 2) -> str:
    take = "change IN ('Insert', 'Update')"
    biz = ", ".join(f"CASE WHEN {take} THEN s_{n} ELSE c_{n} END AS {n}" for n in _OWN)
    new = [
        f"'run-{k:04d}'",
        f"'act-{k:04d}'",
        f"TIMESTAMPTZ '2026-01-{k:02d} 06:00:00+00'",
        f"TIMESTAMPTZ '2026-01-{k:02d} 00:00:00+00'",
    ]
    stamps = ", ".join(f"CASE WHEN {take} THEN {v} ELSE c_{a} END AS {a}" for v, a in zip(new, AUDIT_COLUMNS))
    return _joined_sql(compare) + f"SELECT {biz}, {stamps} FROM j WHERE {take} OR (c_id IS NOT NULL AND change <> 'Delete')"


def _history_sql(compare: str) -> str:
    biz = ", ".join(f"c_{n} AS {n}" for n in _OWN)
    orig = ", ".join(f"c_{a} AS {a}_original" for a in AUDIT_COLUMNS)
    return _joined_sql(compare) + (
        f"SELECT {biz}, {_STAMPS_SQL}, {orig}, change AS tech_operation_type FROM j WHERE change IN ('Update', 'Delete')"
    )


SNAPSHOT_LOAD_OWNERS_SQL = _current_after_sql("all")
SNAPSHOT_HISTORY_OWNERS_SQL = _history_sql("all")
SNAPSHOT_LOAD_TRACKING_SQL = _current_after_sql("tracking")
HISTORY_IMAGES_TRACKING_SQL = _history_sql("tracking")
SNAPSHOT_LOAD_RERUN_SQL = SNAPSHOT_LOAD_OWNERS_SQL
# After loading the snapshot, rolling back and loading it again, rows that differ
# from the original table carry the last run's stamps.
SNAPSHOT_SEQUENCE_REPLAY_SQL = _current_after_sql("all", k=4)
SNAPSHOT_LOAD_RETRY_SQL = SNAPSHOT_HISTORY_OWNERS_SQL

SNAPSHOT_QUARANTINE_SQL = """
WITH d AS (SELECT DISTINCT * FROM owner_snapshot)
SELECT *, 'null_key' AS reason FROM d WHERE id IS NULL
UNION ALL
SELECT *, 'conflicting_key' FROM d
WHERE id IN (SELECT id FROM d WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
"""


def _text_sql(name: str, dtype: str) -> str:
    if dtype == "timestamp":
        return (
            f"strftime({name} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') || CASE WHEN epoch_us({name}) % 1000000 = 0 "
            f"THEN '' ELSE '.' || lpad(CAST(epoch_us({name}) % 1000000 AS VARCHAR), 6, '0') END"
        )
    return f"CAST({name} AS VARCHAR)"


ROW_FINGERPRINT_SQL = (
    "SELECT id, sha256("
    + " || ".join(
        f"CASE WHEN {n} IS NULL THEN 'N' ELSE CAST(length({_text_sql(n, t)}) AS VARCHAR) || ':' || {_text_sql(n, t)} END"
        for n, t in sorted(ddl_fields(OWNER.ddl))
    )
    + ") AS fingerprint FROM owner_current"
)

HISTORY_AS_OF_SQL = "SELECT * FROM owner_current"

SCOPED_MERGE_PROTECTED_ROWS_SQL = "SELECT * FROM owner_current WHERE country IS DISTINCT FROM 'Україна'"

SNAPSHOT_FIRST_LOAD_SQL = _TYPED_SNAPSHOT_SQL + f"SELECT *, {_STAMPS_SQL} FROM clean"

DECLARED_SCHEMA_LOAD_SQL = _TYPED_SQL + " SELECT * FROM typed WHERE id IS NOT NULL"


def _scoped_sql() -> str:
    """The scoped merge: snapshot records outside the scope, and ids whose current
    row is outside it, are quarantined; current rows outside are kept."""
    cols = [n for n in _OWN if n != "id"]
    same = "(" + ", ".join(f"c.{n}" for n in cols) + ") IS NOT DISTINCT FROM (" + ", ".join(f"s.{n}" for n in cols) + ")"
    sides = ", ".join([f"c.{n} AS c_{n}" for n in _OWN + list(AUDIT_COLUMNS)] + [f"s.{n} AS s_{n}" for n in _OWN])
    scope_c = "coalesce(c.country = 'Україна', false)"
    scope_s = "coalesce(s.country = 'Україна', false)"
    return _TYPED_SNAPSHOT_SQL + f""", j AS (
  SELECT {sides},
         CASE WHEN q.id IS NOT NULL OR (s.id IS NOT NULL AND NOT {scope_s})
                   OR (s.id IS NOT NULL AND c.id IS NOT NULL AND NOT {scope_c}) THEN 'Quarantined'
              WHEN c.id IS NOT NULL AND NOT {scope_c} THEN 'OutOfScope'
              WHEN c.id IS NULL THEN 'Insert' WHEN s.id IS NULL THEN 'Delete'
              WHEN {same} THEN 'Unchanged' ELSE 'Update' END AS change
  FROM owner_current c
  FULL JOIN clean s ON c.id = s.id
  FULL JOIN conflicted q ON coalesce(c.id, s.id) = q.id)
"""


def _scoped_current_sql() -> str:
    take = "change IN ('Insert', 'Update')"
    biz = ", ".join(f"CASE WHEN {take} THEN s_{n} ELSE c_{n} END AS {n}" for n in _OWN)
    new = ["'run-0002'", "'act-0002'", "TIMESTAMPTZ '2026-01-02 06:00:00+00'", "TIMESTAMPTZ '2026-01-02 00:00:00+00'"]
    stamps = ", ".join(f"CASE WHEN {take} THEN {v} ELSE c_{a} END AS {a}" for v, a in zip(new, AUDIT_COLUMNS))
    return _scoped_sql() + f"SELECT {biz}, {stamps} FROM j WHERE {take} OR (c_id IS NOT NULL AND change <> 'Delete')"


SNAPSHOT_LOAD_SCOPED_SQL = _scoped_current_sql()


def _second_run_history_sql() -> str:
    """History of loading the original rows back into the table the first load left."""
    cols = [n for n in _OWN if n != "id"]
    same = "(" + ", ".join(f"c.{n}" for n in cols) + ") IS NOT DISTINCT FROM (" + ", ".join(f"s.{n}" for n in cols) + ")"
    biz = ", ".join(f"c.{n}" for n in _OWN)
    stamps = (
        "'run-0003' AS tech_executor_run_id, 'act-0003' AS tech_processor_run_id, "
        "TIMESTAMPTZ '2026-01-03 06:00:00+00' AS tech_processing_datetime, "
        "TIMESTAMPTZ '2026-01-03 00:00:00+00' AS tech_business_datetime"
    )
    orig = ", ".join(f"c.{a} AS {a}_original" for a in AUDIT_COLUMNS)
    return f"""
WITH after_first AS ({SNAPSHOT_LOAD_OWNERS_SQL}),
j AS (
  SELECT c.*, CASE WHEN s.id IS NULL THEN 'Delete' WHEN {same} THEN 'Unchanged' ELSE 'Update' END AS change
  FROM after_first c LEFT JOIN owner_current s ON c.id = s.id)
SELECT {biz}, {stamps}, {orig}, c.change AS tech_operation_type FROM j c WHERE c.change IN ('Update', 'Delete')
"""


HISTORY_APPEND_TWO_RUNS_SQL = (
    "SELECT * FROM (" + SNAPSHOT_HISTORY_OWNERS_SQL + ") first_run\nUNION ALL\nSELECT * FROM (" + _second_run_history_sql() + ") second_run"
)

# The fixed part of a snapshot load's statistics: records received and outcomes by id.
SNAPSHOT_RUN_COUNTS_SQL = f"""
WITH c AS ({CHANGE_CLASSIFICATION_SQL})
SELECT 'bronzeStg' AS step, 'owner' AS entity_name, (SELECT count(*) FROM owner_snapshot) AS records_count,
       count(*) FILTER (WHERE change = 'Insert') AS inserted, count(*) FILTER (WHERE change = 'Update') AS updated,
       count(*) FILTER (WHERE change = 'Delete') AS deleted, count(*) FILTER (WHERE change = 'Unchanged') AS unchanged,
       count(*) FILTER (WHERE change = 'Quarantined')
         + (SELECT CAST(count(*) > 0 AS INTEGER) FROM owner_snapshot WHERE id IS NULL) AS quarantined
FROM c
"""

_BUSINESS = ", ".join(OWNER.business_columns)
OWNER_VERSION_TIMELINE_SQL = _TYPED_SNAPSHOT_SQL + f""",
c AS (SELECT * FROM ({CHANGE_CLASSIFICATION_SQL}) x),
run(k, ran) AS (VALUES (2, TIMESTAMPTZ '2026-01-02 06:00:00+00'), (3, TIMESTAMPTZ '2026-01-03 06:00:00+00'), (4, TIMESTAMPTZ '2026-01-04 06:00:00+00')),
old AS (SELECT o.*, c.change FROM owner_current o LEFT JOIN c ON o.id = c.id),
new AS (SELECT s.*, c.change FROM clean s JOIN c ON s.id = c.id WHERE c.change IN ('Insert', 'Update'))
SELECT {_BUSINESS}, tech_processing_datetime AS valid_from,
       CASE WHEN change IN ('Update', 'Delete') THEN (SELECT ran FROM run WHERE k = 2) END AS valid_to,
       CASE WHEN change IN ('Update', 'Delete') THEN change END AS ended_by
FROM old
UNION ALL
SELECT {_BUSINESS}, (SELECT ran FROM run WHERE k = 2), (SELECT ran FROM run WHERE k = 3), CASE change WHEN 'Insert' THEN 'Delete' ELSE change END FROM new
UNION ALL
SELECT {_BUSINESS}, (SELECT ran FROM run WHERE k = 3), (SELECT ran FROM run WHERE k = 4), change FROM old WHERE change IN ('Update', 'Delete')
UNION ALL
SELECT {_BUSINESS}, (SELECT ran FROM run WHERE k = 4), NULL, NULL FROM new
"""
