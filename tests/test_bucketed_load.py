"""Loads into a table partitioned by key bucket give what plain loads give, and rewrite less."""

import glob
import os
import random

import pytest

from lakeload.plans.bucketed_load import BUCKET, BucketedSnapshotLoad, current_rows
from lakeload.plans.snapshot_load import SnapshotEntity, SnapshotLoad, read_history
from lakeload.session import scratch_path
from lakeload.sources import tables
from lakeload.specs import RunContext


def run(k):
    return RunContext(f"run-{k}", f"act-{k}", f"2026-01-0{k}T06:00:00Z", None)


def entity(spark, **options):
    root = scratch_path(spark, "bucketed")
    return SnapshotEntity("e", f"{root}/current", f"{root}/history", f"{root}/stage", keys=("id",), **options)


def files(e):
    return {bucket: sorted(os.listdir(bucket)) for bucket in glob.glob(f"{e.current_path.removeprefix('file:')}/{BUCKET}=*")}


def snapshots(rng):
    rows = {str(k): (str(k), rng.choice(["x", "y", None]), k % 3) for k in range(60)}
    for step in range(4):
        yield [*rows.values(), (None, "no key", 1), ("7", "conflict", 0)][: 60 + 2 * (step % 2)]
        for k in rng.sample(sorted(rows), 5):
            del rows[k]
        for k in rng.sample(sorted(rows), 6):
            rows[k] = (k, rng.choice(["x", "y", None, "z"]), rows[k][2])
        rows[f"new{step}"] = (f"new{step}", "n", 1)


@pytest.mark.parametrize("options", [{}, {"compare": "tracking", "tracking_column": "v"}, {"scope_pattern": "part = {p}", "scope_parameters": {"p": 1}}])
def test_equals_a_plain_load(spark, options):
    plain, bucketed = entity(spark, **options), entity(spark, **options)
    if "scope_pattern" in options:
        first = spark.createDataFrame([("0", "theirs", 0, "old", "old", None, None), ("1", "ours", 1, "old", "old", None, None)], "id string, v string, part int, tech_executor_run_id string, tech_processor_run_id string, tech_processing_datetime timestamp, tech_business_datetime timestamp")
        for e in (plain, bucketed):
            tables.copy_table(spark, first, e.current_path)
    for k, rows in enumerate(snapshots(random.Random(4)), 1):
        frame = spark.createDataFrame(rows, "id string, v string, part int")
        expected = SnapshotLoad(spark, plain, run(k)).run(frame)
        found = BucketedSnapshotLoad(spark, bucketed, run(k), buckets=40).run(frame)
        assert {c: n for c, n in found.counts.items() if n} == {c: n for c, n in expected.counts.items() if n}
        table = spark.read.parquet(plain.current_path)
        assert sorted(map(str, current_rows(spark, bucketed).select(table.columns).collect())) == sorted(map(str, table.collect()))
    images = [sorted(map(str, read_history(spark, e.history_path).collect())) for e in (plain, bucketed)]
    assert images[0] == images[1] and images[0]


def test_one_changed_row_rewrites_one_bucket(spark):
    e = entity(spark)
    rows = [(str(k), "v") for k in range(200)]
    BucketedSnapshotLoad(spark, e, run(1), buckets=16).run(spark.createDataFrame(rows, "id string, v string"))
    before = files(e)
    rows[5] = ("5", "changed")
    load = BucketedSnapshotLoad(spark, e, run(2), buckets=16)
    assert load.run(spark.createDataFrame(rows, "id string, v string")).counts["Unchanged"] == 199
    after = files(e)
    assert len(load.rewritten) == 1 and len(before) == len(after) == 16
    assert [b for b in before if before[b] != after[b]] == [b for b in before if b.endswith(f"={load.rewritten[0]}")]
    # The same snapshot again changes nothing.
    again = BucketedSnapshotLoad(spark, e, run(3), buckets=16)
    again.run(spark.createDataFrame(rows, "id string, v string"))
    assert again.rewritten == [] and files(e) == after


def test_emptied_buckets_and_new_columns(spark):
    e = entity(spark)
    BucketedSnapshotLoad(spark, e, run(1), buckets=8).run(spark.createDataFrame([(str(k), "v") for k in range(20)], "id string, v string"))
    BucketedSnapshotLoad(spark, e, run(2), buckets=8).run(spark.createDataFrame([("3", "v")], "id string, v string"))
    assert [r["id"] for r in current_rows(spark, e).collect()] == ["3"]
    outcome = BucketedSnapshotLoad(spark, e, run(3), buckets=8).run(spark.createDataFrame([("3", "v", 1), ("4", "v", 2)], "id string, v string, more int"))
    assert (outcome.counts["Update"], outcome.counts["Insert"]) == (1, 1)
    assert sorted((r["id"], r["more"]) for r in current_rows(spark, e).collect()) == [("3", 1), ("4", 2)]
