"""Landed pages: choosing responses, following paging, checking records."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from lakeload.sources import pages as P
from lakeload.specs import TableSpec

SPEC = TableSpec("t", "day string, n bigint, amount decimal(38,3), note string", not_null=("day",))


def page_rows(spark, rows):
    t = datetime(2026, 1, 1, tzinfo=timezone.utc)
    data = [
        (pid, "tn", route, "2025-12-22", "2025-12-31", page, status, t.replace(second=sec), body)
        for pid, route, page, status, sec, body in rows
    ]
    return spark.createDataFrame(data, P.PAGES_DDL)


def env(records, cur, total):
    return json.dumps({"data": records, "currentPage": cur, "totalPages": total})


def test_record_checks_and_reasons(spark):
    recs = [
        {"day": "2025-12-22", "n": 1, "amount": 1.5, "note": "a"},
        {"day": "2025-12-22", "n": "2", "amount": "2.125", "note": None},
        {"day": "2025-12-22", "n": "-", "amount": 1, "note": "x"},
        {"day": "2025-12-22", "n": 1, "amount": 1.2345, "note": "x"},
        {"day": "2025-12-22", "n": 1, "amount": 1},
        {"day": "2025-12-22", "n": 1, "amount": 1, "note": "x", "comment": "extra"},
        {"day": None, "n": 1, "amount": 1, "note": "x"},
        {"day": "2025-12-22", "n": 1.5, "amount": 12345678901234567890.125, "note": "x"},
    ]
    pages = page_rows(spark, [(1, "r", 1, 200, 0, env(recs, 1, 1))])
    checked = P.validate_records(P.explode_records(P.parse_bodies(pages)), SPEC).orderBy("ordinal").collect()
    reasons = [r["reason"] for r in checked]
    assert reasons == [None, None, "bad_value", "bad_value", "missing_key", "extra_key", "bad_value", "bad_value"]
    assert str(checked[1]["amount"]) == "2.125" and checked[1]["n"] == 2


def test_failed_attempts_and_repeated_landings(spark):
    pages = page_rows(
        spark,
        [
            (1, "r", 1, 503, 0, '{"error": "busy"}'),
            (2, "r", 1, 200, 5, env([{"a": 1}], 1, 2)),
            (2, "r", 1, 200, 5, env([{"a": 1}], 1, 2)),
            (3, "r", 2, 200, 9, env([], 2, 2)),
        ],
    )
    chosen = {r["page"]: (r["page_id"], r["attempts"]) for r in P.chosen_responses(pages).collect()}
    assert chosen == {1: (2, 2), 2: (3, 1)}
    assert P.successful_pages(pages).count() == 2


def test_paging_stops_at_total_gap_or_empty(spark):
    pages = page_rows(
        spark,
        [
            (1, "r", 1, 200, 0, env([{"a": 1}], 1, 2)),
            (2, "r", 2, 200, 1, env([{"a": 2}], 2, 2)),
            (3, "r", 3, 200, 2, env([], 3, 2)),
            (4, "d", 1, 200, 0, json.dumps([{"a": 1}])),
            (5, "d", 2, 200, 1, json.dumps([])),
            (6, "d", 3, 200, 2, json.dumps([{"a": 3}])),
            (7, "g", 1, 200, 0, json.dumps([{"a": 1}])),
            (8, "g", 3, 200, 1, json.dumps([{"a": 3}])),
        ],
    )
    parsed = P.parse_bodies(pages)
    by_total = P.pages_in_sequence(parsed.where(F.col("route") == "r"), "total")
    assert sorted(r["page"] for r in by_total.collect()) == [1, 2]
    by_empty = P.pages_in_sequence(parsed.where(F.col("route") != "r"), "empty")
    assert sorted((r["route"], r["page"]) for r in by_empty.collect()) == [("d", 1), ("g", 1)]


def test_window_is_inclusive_on_dates(spark):
    df = spark.createDataFrame([("2025-12-24T23:00:00.000Z",), ("2025-12-25T00:00:00.000Z",), ("2025-12-28T00:00:00.000Z",)], "day string")
    kept = [r[0] for r in df.where(P.in_window(F.col("day"), F.lit("2025-12-22"), F.lit("2025-12-27"))).collect()]
    assert len(kept) == 2


def test_records_that_are_no_objects_miss_their_keys(spark):
    pages = page_rows(spark, [(1, "r", 1, 200, 0, env([5, None, {"day": "2025-12-22", "n": 1, "amount": 1, "note": "x"}], 1, 1))])
    checked = P.validate_records(P.explode_records(P.parse_bodies(pages)), SPEC).orderBy("ordinal").collect()
    assert [r["reason"] for r in checked] == ["missing_key", "missing_key", None]


def test_a_truncated_body_fails_the_load(spark):
    # The second body is cut off on purpose.
    pages = page_rows(spark, [(1, "r", 1, 200, 0, env([{"a": 1}], 1, 2)), (2, "r", 2, 200, 0, '{"data": [{"a": 1}')])
    with pytest.raises(Exception, match="page_id=2"):
        P.readable(P.parse_bodies(pages)).collect()
