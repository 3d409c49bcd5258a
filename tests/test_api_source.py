"""The paged report data source, over a made-up file-backed API."""

import json
import os

import pytest
from pyspark.sql import functions as F

from lakeload.sources import api
from lakeload.sources import pages as P


def _write(folder, name, content):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(content)


def test_pages_split_over_partitions_with_retries(spark, tmp_path):
    folder = str(tmp_path)
    _write(folder, "sales.envelope", "")
    for p in range(1, 6):
        _write(folder, f"sales-{p}.json", json.dumps([{"day": "2025-12-22", "n": p * 10 + i} for i in range(3)]))
    _write(folder, "docs-1.json", json.dumps([{"d": 1}]))
    _write(folder, "docs-2.json", json.dumps([{"d": 2}]))
    _write(folder, "sales-3.fail", "")
    options = {
        "routes": "sales,docs",
        "fetch": "tests.fake_report_api:fetch",
        "fetch_config": folder,
        "tenant": "tn",
        "dt_start": "2025-12-22",
        "dt_end": "2025-12-31",
        "pages_per_partition": "2",
        "pause_seconds": "0",
    }
    parts = api.PagedReportReader(options).partitions()
    assert [(p.route, p.first, p.last) for p in parts] == [("sales", 1, 2), ("sales", 3, 4), ("sales", 5, 5), ("docs", 1, None)]
    api.register(spark)
    # land the responses once: reading the live source again would fetch again
    landed = os.path.join(folder, "landed")
    spark.read.format("paged_report").options(**options).load().write.parquet(landed)
    df = spark.read.parquet(landed)
    rows = df.collect()
    assert sorted((r["route"], r["page"], r["http_status"]) for r in rows) == sorted(
        [("sales", p, 200) for p in range(1, 6)] + [("sales", 3, 503), ("docs", 1, 200), ("docs", 2, 200), ("docs", 3, 200)]
    )
    assert len({r["page_id"] for r in rows}) == len(rows)
    recs = P.explode_records(P.parse_bodies(P.successful_pages(df, ["sales"])))
    assert recs.count() == 15
    assert P.chosen_responses(df).where((F.col("route") == "sales") & (F.col("page") == 3)).first()["attempts"] == 2


def test_a_page_that_keeps_failing_fails_the_read(tmp_path):
    options = {"routes": "sales", "fetch": "tests.fake_report_api:fetch", "fetch_config": str(tmp_path), "attempts": "1", "pause_seconds": "0"}
    _write(str(tmp_path), "sales.envelope", "")
    for page in (1, 2):
        _write(str(tmp_path), f"sales-{page}.json", json.dumps([{"n": page}]))
    _write(str(tmp_path), "sales-2.fail", "")
    reader = api.PagedReportReader(options)
    (part,) = reader.partitions()
    with pytest.raises(RuntimeError, match="page 2"):
        list(reader.read(part))


def test_page_ids_differ_between_tenants_and_runs():
    options = {"routes": "sales", "fetch": "tests.fake_report_api:fetch"}
    readers = [api.PagedReportReader(options | {"tenant": t, "run_id": r}) for t in ("a", "b") for r in ("1", "2")]
    assert len({reader._page_id("sales", None, None, 1, attempt) for reader in readers for attempt in range(20)}) == 80
