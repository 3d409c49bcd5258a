"""Change capture and merge on small built rows.

Rows are keyed by id; columns a and b are text. Run 1 wrote the current table,
run 2 loads the new snapshot.
"""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakeload.operators.changes import change_set, plan_changes, prepare_snapshot, quarantine_records
from lakeload.operators.scope import scope_predicate
from lakeload.plans.snapshot_load import SnapshotEntity, SnapshotRefused, load_snapshot, read_history, state_before
from lakeload.session import scratch_path
from lakeload.specs import RunContext

RUN1 = RunContext("r1", "p1", "2026-01-01T06:00:00Z", "2026-01-01T00:00:00Z")
RUN2 = RunContext("r2", "p2", "2026-01-02T06:00:00Z", "2026-01-02T00:00:00Z")
T1 = datetime(2026, 1, 1, 6, tzinfo=timezone.utc)

OLD = [(1, "x", "y"), (2, "x", "y"), (3, "x", "y"), (5, "ab", "c"), (6, None, "x")]
NEW = [(1, "x", "y"), (2, "x", "z"), (4, "x", "y"), (5, "a", "bc"), (6, "x", None)]
EXPECTED = {1: "Unchanged", 2: "Update", 3: "Delete", 4: "Insert", 5: "Update", 6: "Update"}


def current_df(spark, rows=OLD):
    return spark.createDataFrame(
        [(*r, "r1", "p1", T1, T1) for r in rows],
        "id int, a string, b string, tech_executor_run_id string, tech_processor_run_id string, "
        "tech_processing_datetime timestamp, tech_business_datetime timestamp",
    )


def snapshot_df(spark, rows=NEW):
    return spark.createDataFrame(rows, "id int, a string, b string")


def test_outcome_per_key(spark):
    plan = plan_changes(current_df(spark), snapshot_df(spark), ["id"], RUN2)
    got = {r["id"]: r["change"] for r in plan.classification().collect()}
    assert got == EXPECTED


def test_separator_free_digest_would_miss_shifted_values(spark):
    from lakeload.functions.fingerprint import fingerprint

    df = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "x"), ("x", None)], "a string, b string")
    framed = [r[0] for r in df.select(fingerprint(df, ["a", "b"], "framed")).collect()]
    concat = [r[0] for r in df.select(fingerprint(df, ["a", "b"], "concat")).collect()]
    assert len(set(framed)) == 4
    assert concat[0] == concat[1] and concat[2] == concat[3]


def test_new_current_and_history(spark):
    plan = plan_changes(current_df(spark), snapshot_df(spark), ["id"], RUN2)
    cur = {r["id"]: (r["a"], r["b"], r["tech_executor_run_id"]) for r in plan.new_current().collect()}
    assert cur == {1: ("x", "y", "r1"), 2: ("x", "z", "r2"), 4: ("x", "y", "r2"), 5: ("a", "bc", "r2"), 6: ("x", None, "r2")}
    hist = {r["id"]: (r["a"], r["b"], r["tech_operation_type"], r["tech_executor_run_id_original"]) for r in plan.history().collect()}
    assert hist == {2: ("x", "y", "Update", "r1"), 3: ("x", "y", "Delete", "r1"), 5: ("ab", "c", "Update", "r1"), 6: (None, "x", "Update", "r1")}
    assert "Insert" not in {r["tech_operation_type"] for r in plan.history().collect()}


def test_change_set_by_hash_matches_plan(spark):
    prepared = prepare_snapshot(snapshot_df(spark), ["id"])
    got = {r["id"]: r["change"] for r in change_set(current_df(spark), prepared, ["id"]).collect()}
    assert got == {k: v for k, v in EXPECTED.items() if v in ("Update", "Delete")}


def test_tracking_column_null_counts_as_change(spark):
    cur = current_df(spark, [(1, "x", "y"), (2, "x", None), (3, "x", "y")])
    snap = snapshot_df(spark, [(1, "q", "y"), (2, "x", "w"), (3, "x", None)])
    plan = plan_changes(cur, snap, ["id"], RUN2, compare="tracking", tracking_column="b")
    got = {r["id"]: r["change"] for r in plan.classification().collect()}
    assert got == {1: "Unchanged", 2: "Update", 3: "Update"}
    kept = {r["id"]: r["a"] for r in plan.new_current().collect()}
    assert kept[1] == "x"  # untracked change keeps the old row whole


def test_duplicate_and_null_keys_are_quarantined(spark):
    # made-up snapshot with an exact repeat, a conflicting key and a NULL key
    snap = snapshot_df(spark, [(1, "x", "y"), (1, "x", "y"), (2, "x", "q"), (2, "x", "r"), (None, "n", "n")])
    plan = plan_changes(current_df(spark), snap, ["id"], RUN2)
    got = {r["id"]: r["change"] for r in plan.classification().collect()}
    assert got[1] == "Unchanged" and got[2] == "Quarantined" and None not in got
    assert {r["id"]: r["b"] for r in plan.new_current().collect()}[2] == "y"
    reasons = Counter((r["id"], r["reason"]) for r in quarantine_records(snap, ["id"]).collect())
    assert reasons == Counter({(None, "null_key"): 1, (2, "conflicting_key"): 2})


def test_composite_key(spark):
    cur = spark.createDataFrame(
        [(1, "a", "v", "r1", "p1", T1, T1), (1, "b", "v", "r1", "p1", T1, T1)],
        "k1 int, k2 string, v string, tech_executor_run_id string, tech_processor_run_id string, "
        "tech_processing_datetime timestamp, tech_business_datetime timestamp",
    )
    snap = spark.createDataFrame([(1, "a", "w"), (2, "a", "v")], "k1 int, k2 string, v string")
    got = {(r["k1"], r["k2"]): r["change"] for r in plan_changes(cur, snap, ["k1", "k2"], RUN2).classification().collect()}
    assert got == {(1, "a"): "Update", (1, "b"): "Delete", (2, "a"): "Insert"}


def test_widening_updates_every_surviving_key(spark):
    snap = spark.createDataFrame([(1, "x", "y", "n"), (4, "x", "y", "n")], "id int, a string, b string, c string")
    plan = plan_changes(current_df(spark), snap, ["id"], RUN2)
    got = {r["id"]: r["change"] for r in plan.classification().collect()}
    assert got == {1: "Update", 2: "Delete", 3: "Delete", 4: "Insert", 5: "Delete", 6: "Delete"}
    assert "c" in plan.new_current().columns and "c" in plan.history().columns


def test_scope_protects_rows_outside(spark):
    cur = current_df(spark, [(1, "in", "y"), (2, "out", "y"), (3, None, "y")])
    snap = snapshot_df(spark, [(1, "in", "z"), (2, "in", "z"), (7, "out", "z")])
    scope = scope_predicate("a = {v}", {"v": "in"})
    plan = plan_changes(cur, snap, ["id"], RUN2, scope=scope)
    got = {r["id"]: r["change"] for r in plan.classification().collect()}
    assert got == {1: "Update", 2: "Quarantined", 3: "OutOfScope", 7: "Quarantined"}
    cur_after = {r["id"]: (r["a"], r["b"]) for r in plan.new_current().collect()}
    assert cur_after == {1: ("in", "z"), 2: ("out", "y"), 3: (None, "y")}


def test_scope_parameters_are_literals():
    from lakeload.operators.scope import sql_literal

    assert sql_literal("O'Brien") == "'O\\'Brien'"
    assert sql_literal(False) == "FALSE" and sql_literal(None) == "NULL"
    assert scope_predicate("a = {v}", None) is None


def _entity(spark, name="e"):
    root = scratch_path(spark, name)
    return SnapshotEntity(name, f"{root}/current", f"{root}/history", f"{root}/stage", keys=("id",))


def test_load_rerun_and_retry_archive_once(spark):
    e = _entity(spark)
    current_df(spark).write.parquet(e.current_path)
    load_snapshot(spark, snapshot_df(spark), e, RUN2)
    load_snapshot(spark, snapshot_df(spark), e, RUN2)  # a retry with the same load id
    hist = read_history(spark, e.history_path)
    assert hist.count() == 4
    r3 = RunContext("r3", "p3", "2026-01-03T06:00:00Z", "2026-01-03T00:00:00Z")
    load_snapshot(spark, snapshot_df(spark), e, r3)
    assert read_history(spark, e.history_path).count() == 4
    cur = spark.read.parquet(e.current_path)
    assert cur.where(F.col("tech_executor_run_id") == "r3").count() == 0


def test_state_before_a_load_equals_the_old_table(spark):
    e = _entity(spark)
    old = current_df(spark)
    old.write.parquet(e.current_path)
    load_snapshot(spark, snapshot_df(spark), e, RUN2)
    rebuilt = state_before(spark.read.parquet(e.current_path), read_history(spark, e.history_path), "r2", ["id"])
    assert sorted(map(tuple, rebuilt.collect())) == sorted(map(tuple, old.collect()))


def test_empty_snapshot_is_refused(spark):
    e = _entity(spark)
    current_df(spark).write.parquet(e.current_path)
    with pytest.raises(SnapshotRefused, match="entity e"):
        load_snapshot(spark, snapshot_df(spark, []), e, RUN2)
    assert spark.read.parquet(e.current_path).count() == len(OLD)


def test_first_load_creates_the_table_without_history(spark):
    e = _entity(spark)
    load_snapshot(spark, snapshot_df(spark), e, RUN2)
    assert spark.read.parquet(e.current_path).count() == len(NEW)
    from lakeload.sources.tables import path_exists

    assert not path_exists(spark, e.history_path)


def test_fingerprint_text_is_utc_in_any_session_zone(spark):
    from lakeload.functions.fingerprint import fingerprint

    df = spark.createDataFrame([(datetime(2025, 11, 3, 0, 19, 56, tzinfo=timezone.utc),)], "t timestamp")
    utc = df.select(fingerprint(df, ["t"])).first()[0]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Kyiv")
        kyiv = df.select(fingerprint(df, ["t"])).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert utc == kyiv
