"""Paging, references, reconciliation and change sets on small hand-made rows."""

import json
import re

import pytest

from lakeload.operators import quality
from lakeload.operators.quality import dangling_references
from lakeload.plans import owner_jobs
from lakeload.sources import pages as P
from tests.test_pages import env, page_rows


def test_a_bad_body_only_matters_on_a_page_that_is_read(spark):
    first = (1, "r", 1, 200, 0, env([{"a": 1}], 1, 2))
    last = (2, "r", 2, 200, 0, env([{"a": 2}], 2, 2))
    bad = json.dumps({"error": "made up for the test"})
    read = P.pages_in_sequence(P.parse_bodies(page_rows(spark, [first, last, (3, "r", 3, 200, 0, bad)])), "total")
    assert sorted(r["page"] for r in read.collect()) == [1, 2]
    with pytest.raises(Exception, match="page_id=2"):
        P.pages_in_sequence(P.parse_bodies(page_rows(spark, [first, (2, "r", 2, 200, 0, bad)])), "total").collect()


def test_every_reference_has_a_row_without_lines(spark):
    lines = spark.createDataFrame([], "a string, b int")
    keys = spark.createDataFrame([("x",)], "k string")
    found = dangling_references(lines, {"a": keys, "b": keys})
    assert sorted(map(tuple, found.collect())) == [("a", 0, 0), ("b", 0, 0)]


@pytest.mark.parametrize("job", [owner_jobs.changes_by_hash, owner_jobs.changes_by_tracking])
def test_change_sets_shuffle_narrow_columns_only(spark, sf_dir, job):
    plan = spark._jvm.PythonSQLUtils.explainString(job(spark, sf_dir)._jdf.queryExecution(), "formatted")
    inputs = re.findall(r"Exchange\s*\nInput \[\d+\]: \[(.*?)\]", plan)
    columns = {name.split("#")[0].strip() for found in inputs for name in found.split(",")}
    assert inputs and columns <= {"id", "_cv", "_sv", "_conflict", "min", "max"}


@pytest.mark.parametrize("broadcast", [quality.BROADCAST_HASHES, 0])
def test_only_lines_with_a_repeated_hash_are_grouped_whole(spark, monkeypatch, broadcast):
    monkeypatch.setattr(quality, "BROADCAST_HASHES", broadcast)
    # A null leaves a hash as it is, so the first two lines share one.
    rows = [("x", None, 1), (None, "x", 1), ("y", "z", 2), ("y", "z", 2), (None, None, 3), (None, None, 3), (None, None, 3)]
    rows += [(f"line {k}", "once", k) for k in range(200)]
    found = quality.repeated_lines(spark.createDataFrame(rows, "a string, `b.c` string, n int"), ["a", "b.c", "n"], ["a", "b.c"])
    assert sorted(map(tuple, found.collect()), key=str) == [("y", "z", 2), (None, None, 3)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [_hash") < plan.index("Join LeftSemi") < plan.index("xxhash64")
