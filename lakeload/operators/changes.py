"""Change capture between a current table and a new full snapshot, and the merge.

A snapshot load compares every key of the current table with the snapshot:

=========  ===========  =========================  ===========  ===============
current    snapshot     differs                    new current  history row
=========  ===========  =========================  ===========  ===============
no         yes          n/a                        inserted     none
yes        yes          no                         kept         none
yes        yes          yes, or schema widened     replaced     old image, Update
yes        no           n/a                        deleted      old image, Delete
=========  ===========  =========================  ===========  ===============

Keys are checked before any comparison. Exactly repeated snapshot records count
once; a record with a NULL key, and every record of a key sent with differing
values, is quarantined, and such a key keeps its current row untouched. With a
scope, current rows outside it are never touched, and snapshot records outside
it (or colliding with an out-of-scope current row) are quarantined.

The comparison is one full outer join on the key. The snapshot side is reduced
to one row per key by a grouped aggregation (combined map-side, so a key sent
many times costs one row per partition), and its output partitioning is reused
by the join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeload.functions.fingerprint import fingerprint
from lakeload.operators.audit import business_columns
from lakeload.operators.scope import in_scope
from lakeload.specs import AUDIT_COLUMNS, OPERATION_COLUMN, ORIGINAL_SUFFIX, RunContext

INSERT, UPDATE, DELETE, UNCHANGED, QUARANTINED, OUT_OF_SCOPE = (
    "Insert",
    "Update",
    "Delete",
    "Unchanged",
    "Quarantined",
    "OutOfScope",
)


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


@dataclass
class PreparedSnapshot:
    """A snapshot reduced to one row per key.

    ``keyed`` holds one row per non-NULL key: the key columns, ``_conflict`` (the
    key came with differing records) and ``_row`` (the record when it is unique).
    ``null_key_rows`` holds the distinct records whose key is NULL, ``records`` the
    snapshot as it came.
    """

    keyed: DataFrame
    null_key_rows: DataFrame
    records: DataFrame
    columns: list[str]
    keys: list[str]
    scoped: bool = False

    def clean(self) -> DataFrame:
        """One row per non-quarantined key, all snapshot columns."""
        return self.keyed.where(~F.col("_conflict")).select("_row.*")

    def quarantined_keys(self) -> DataFrame:
        return self.keyed.where(F.col("_conflict")).select(*self.keys)


def prepare_snapshot(snapshot: DataFrame, keys: Sequence[str], scope: Column | None = None) -> PreparedSnapshot:
    """Deduplicate a snapshot and find NULL and conflicting keys.

    Records are compared on all their columns by a framed fingerprint; a key whose
    smallest and largest fingerprints differ was sent with differing records.
    With a scope, ``keyed`` also carries ``_in_scope`` for the key's record.
    """
    keys = list(keys)
    cols = list(snapshot.columns)
    fp = fingerprint(snapshot, cols)
    with_fp = snapshot.withColumn("_fp", fp).withColumn("_in_scope", in_scope(scope))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | _q(k).isNull()
    keyed = (
        with_fp.where(~null_key)
        .groupBy(*[_q(k) for k in keys])
        .agg(
            (F.min("_fp") != F.max("_fp")).alias("_conflict"),
            F.any_value(F.struct(*[_q(c) for c in cols])).alias("_row"),
            F.min("_in_scope").alias("_in_scope"),
        )
    )
    null_rows = with_fp.where(null_key).dropDuplicates(["_fp"]).drop("_fp", "_in_scope")
    return PreparedSnapshot(keyed, null_rows, snapshot, cols, keys, scope is not None)


def quarantine_records(
    snapshot: DataFrame, keys: Sequence[str], prepared: PreparedSnapshot | None = None
) -> DataFrame:
    """Distinct refused records with ``reason``: ``null_key`` or ``conflicting_key``
    (every differing variant of a conflicting key is listed). Conflicting keys are
    found from keys and fingerprints alone; only refused records are deduplicated."""
    keys = list(keys)
    cols = list(snapshot.columns)
    with_fp = snapshot.withColumn("_fp", fingerprint(snapshot, cols))
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | _q(k).isNull()
    if prepared is not None:
        conflicting = prepared.quarantined_keys()
    else:
        prints = with_fp.where(~null_key).groupBy(*[_q(k) for k in keys]).agg(F.min("_fp").alias("_least"), F.max("_fp").alias("_most"))
        conflicting = prints.where(F.col("_least") != F.col("_most")).select(*keys)
    conflicts = with_fp.join(conflicting, on=keys, how="left_semi").withColumn("reason", F.lit("conflicting_key"))
    nulls = with_fp.where(null_key).withColumn("reason", F.lit("null_key"))
    return nulls.unionByName(conflicts).dropDuplicates(["_fp"]).select(*[_q(c) for c in cols], "reason")


@dataclass
class ChangePlan:
    """The outcome of comparing a current table with a prepared snapshot.

    ``joined`` has one row per key on either side with ``change`` set and the
    current (``c_*``) and snapshot (``s_*``) values side by side; the current
    table, history rows and classification are all projections of it.
    """

    joined: DataFrame
    keys: list[str]
    business: list[str]
    widened: bool
    added: list[str]
    run: RunContext

    def classification(self) -> DataFrame:
        return self.joined.select(*[F.coalesce(_q("c_" + k), _q("s_" + k)).alias(k) for k in self.keys], "change")

    def new_current(self) -> DataFrame:
        """The current table after the merge: business columns, then audit columns."""
        take_snapshot = F.col("change").isin(INSERT, UPDATE)
        cols = []
        for c in self.business:
            cols.append(F.when(take_snapshot, _q("s_" + c)).otherwise(_q("c_" + c)).alias(c))
        for stamp_col, lit in zip(AUDIT_COLUMNS, self.run.stamp_columns()):
            cols.append(F.when(take_snapshot, lit).otherwise(_q("c_" + stamp_col)).alias(stamp_col))
        keep = take_snapshot | (F.col("c__present") & (F.col("change") != DELETE))
        return self.joined.where(keep).select(*cols)

    def history(self) -> DataFrame:
        """Old images of replaced and deleted rows, stamped with this run."""
        cols = [_q("c_" + c).alias(c) for c in self.business]
        cols += self.run.stamp_columns()
        cols += [_q("c_" + s).alias(s + ORIGINAL_SUFFIX) for s in AUDIT_COLUMNS]
        cols.append(F.col("change").alias(OPERATION_COLUMN))
        return self.joined.where(F.col("change").isin(UPDATE, DELETE)).select(*cols)

    def persist(self) -> ChangePlan:
        self.joined = self.joined.persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        self.joined.unpersist()


def plan_changes(
    current: DataFrame,
    snapshot: PreparedSnapshot | DataFrame,
    keys: Sequence[str],
    run: RunContext,
    compare: str = "all",
    tracking_column: str | None = None,
    scope: Column | None = None,
) -> ChangePlan:
    """Compare ``current`` (business and audit columns) with a snapshot by key.

    ``compare='all'`` counts a key as changed when any business column differs
    NULL-safely; ``compare='tracking'`` looks only at ``tracking_column`` (any
    difference, an older value or NULL included). When the snapshot has a column
    the current table lacks (by name) the schema widens: the column is added and
    every key on both sides counts as changed. A column missing from the snapshot
    stays in the table and is NULL in snapshot rows.
    """
    keys = list(keys)
    prepared = snapshot if isinstance(snapshot, PreparedSnapshot) else prepare_snapshot(snapshot, keys, scope)
    if scope is not None and not prepared.scoped:
        raise ValueError("a scoped comparison needs a snapshot prepared with the same scope")
    cur_biz = business_columns(current)
    snap_cols = prepared.columns
    added = [c for c in snap_cols if c not in cur_biz and c not in AUDIT_COLUMNS]
    widened = bool(added)
    business = cur_biz + added
    cur_types = {f.name: f.dataType for f in current.schema.fields}
    snap_types = {f.name: f.dataType for f in prepared.keyed.schema["_row"].dataType.fields}

    c_side = current.select(
        *[_q(c).alias("c_" + c) for c in cur_biz],
        *[F.lit(None).cast(snap_types[c]).alias("c_" + c) for c in added],
        *[_q(s).alias("c_" + s) for s in AUDIT_COLUMNS],
        F.lit(True).alias("c__present"),
        in_scope(scope).alias("c__in_scope"),
    )
    s_side = prepared.keyed.select(
        *[_q(k).alias("s_" + k) for k in keys],
        *[
            (F.col("_row")[c] if c in snap_types else F.lit(None).cast(cur_types[c])).alias("s_" + c)
            for c in business
            if c not in keys
        ],
        F.col("_conflict").alias("s__conflict"),
        F.lit(True).alias("s__present"),
        F.col("_in_scope").alias("s__in_scope"),
    )
    cond = [c_side["c_" + k] == s_side["s_" + k] for k in keys]
    joined = c_side.join(s_side, on=cond, how="full_outer")

    cp = F.coalesce(F.col("c__present"), F.lit(False))
    sp = F.coalesce(F.col("s__present"), F.lit(False))
    conflict = F.coalesce(F.col("s__conflict"), F.lit(False))
    c_scope = F.coalesce(F.col("c__in_scope"), F.lit(True))
    s_scope = F.coalesce(F.col("s__in_scope"), F.lit(True))
    quarantined = sp & (conflict | ~s_scope | (cp & ~c_scope))

    if widened:
        differs = F.lit(True)
    elif compare == "tracking":
        if not tracking_column:
            raise ValueError("compare='tracking' needs a tracking_column")
        differs = ~_q("c_" + tracking_column).eqNullSafe(_q("s_" + tracking_column))
    elif compare == "all":
        same = F.lit(True)
        for c in business:
            if c in keys:
                continue
            same = same & _q("c_" + c).eqNullSafe(_q("s_" + c))
        differs = ~same
    else:
        raise ValueError("compare must be 'all' or 'tracking'")

    change = (
        F.when(quarantined, F.lit(QUARANTINED))
        .when(cp & ~c_scope, F.lit(OUT_OF_SCOPE))
        .when(sp & ~cp, F.lit(INSERT))
        .when(cp & ~sp, F.lit(DELETE))
        .when(differs, F.lit(UPDATE))
        .otherwise(F.lit(UNCHANGED))
    )
    joined = joined.withColumn("change", change).withColumn("c__present", cp)
    # key columns are taken from whichever side holds the key
    for k in keys:
        joined = joined.withColumn("s_" + k, F.coalesce(_q("s_" + k), _q("c_" + k)))
    return ChangePlan(joined, keys, business, widened, added, run)



def change_set(
    current: DataFrame,
    prepared: PreparedSnapshot,
    keys: Sequence[str],
    mode: str = "hash",
    tracking_column: str | None = None,
) -> DataFrame:
    """Keys of ``current`` that a load would replace or delete: (keys..., change).

    Only narrow columns cross the shuffle: the key, the row fingerprint (it tells
    conflicting keys, and changes with ``mode='hash'``) and the tracking column
    (``mode='tracking'``). When the snapshot brings a column the current table
    lacks, every key on both sides is an update. Keys only in the snapshot and
    quarantined keys give no row.
    """
    keys = list(keys)
    cur_biz = business_columns(current)
    records = prepared.records
    added = [c for c in records.columns if c not in cur_biz]
    for c in cur_biz:
        if c not in records.columns:
            records = records.withColumn(c, F.lit(None).cast(current.schema[c].dataType))
    row = fingerprint(records, records.columns)
    if added:
        c_val, s_val = F.lit(1), F.lit(1)
    elif mode == "hash":
        c_val, s_val = fingerprint(current, cur_biz), row
    elif mode == "tracking":
        c_val, s_val = _q(tracking_column), _q(tracking_column)
    else:
        raise ValueError("mode must be 'hash' or 'tracking'")
    c = current.select(*[_q(k) for k in keys], c_val.alias("_cv"))
    s = (
        records.select(*[_q(k) for k in keys], row.alias("_fp"), s_val.alias("_sv"))
        .groupBy(*[_q(k) for k in keys])
        .agg((F.min("_fp") != F.max("_fp")).alias("_conflict"), F.min("_sv").alias("_sv"))
    )
    j = c.join(s, on=keys, how="left")
    change = (
        F.when(F.col("_conflict").isNull(), F.lit(DELETE))
        .when(F.col("_conflict"), F.lit(None))
        .when(F.lit(bool(added)) | ~F.col("_cv").eqNullSafe(F.col("_sv")), F.lit(UPDATE))
    )
    return j.select(*keys, change.alias("change")).where(F.col("change").isNotNull())
