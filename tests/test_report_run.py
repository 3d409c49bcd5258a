"""Report runs that read from an API; its answers and tokens are made up for the tests."""

import json
import os

import pytest

from lakeload.plans.report_load import ReportRoute
from lakeload.plans.report_run import ReportRunFailed, run_reports
from lakeload.sources import tables
from lakeload.sources.api import PageFailed, PageRequest, land_report
from lakeload.specs import DOC_HEADERS, SALES_REPS, STOCK_LEVELS, RunContext

RUN = RunContext("run-0009", "act-0009", "2026-01-09T06:00:00Z", "2026-01-09T00:00:00Z")
CLIENT = {"fetch": "tests.fake_report_api:fetch", "pause_seconds": "0", "pages_per_partition": "2"}


def stock(day, product):
    return {"day": f"2026-01-{day:02d}T00:00:00.000Z", "buyerid": 1, "productid": product, "qty": 2, "sum": 1.5, "liters": None, "promoid": 0}


def doc(name):
    return {"docref": name, "buyerid": 1, "day": "2026-01-01T00:00:00.000Z", "docno": "1", "doctypeid": 1, "doctypename": "sale"}


def rep(name):
    return {"empref": name, "buyerid": 1, "salerepname": "A, B", "supervisorname": None, "salereptype": "x"}


@pytest.fixture
def api(tmp_path):
    """Writes pages of records; returns the folder and a function that makes attempts fail."""
    folder = tmp_path / "api"
    folder.mkdir()

    def serve(route, *pages, envelope=True):
        for number, records in enumerate(pages, 1):
            (folder / f"{route}-{number}.json").write_text(json.dumps(records))
        if envelope:
            (folder / f"{route}.envelope").write_text("")

    return str(folder), serve


@pytest.fixture
def targets(spark, tmp_path):
    found = []
    for route, spec, rows in (("docs", DOC_HEADERS, 0), ("stocks", STOCK_LEVELS, 1), ("emp", SALES_REPS, 0)):
        old = [(*[stock(1, 77)[c] if rows and c != "sum" else None for c in spec.business_columns], "old", "old", None, None)] * rows
        target = ReportRoute(route, spec, f"{tmp_path}/{route}/target", f"{tmp_path}/{route}/stage", f"{tmp_path}/{route}/refused")
        tables.copy_table(spark, spark.createDataFrame(old, spec.schema), target.target_path, spec.partition_by)
        found.append(target)
    return found


def test_whole_report_is_read_with_a_new_token_for_every_request(spark, api, tmp_path):
    folder, serve = api
    serve("stocks", *[[stock(1, 10 * page + k) for k in range(3)] for page in range(7)])
    client = CLIENT | {"fetch": "tests.fake_report_api:fetch_with_token", "renew": "tests.fake_report_api:renew", "attempts": "1"}
    landed = land_report(spark, [PageRequest("t1", "stocks", None, None), PageRequest("t2", "stocks", None, None)], f"{tmp_path}/landed", fetch_config=folder, **client)
    rows = landed.collect()
    assert sorted((r["tenant"], r["page"], r["http_status"]) for r in rows) == [(t, p, 200) for t in ("t1", "t2") for p in range(1, 8)]
    assert len({r["page_id"] for r in rows}) == 14
    assert not any("made-up-token" in str(r) for r in rows)


def test_first_failing_route_ends_the_run(spark, api, targets, tmp_path):
    folder, serve = api
    serve("docs", [doc("a"), doc("b")], [doc("c"), {"docref": "no other key"}])
    serve("stocks", [stock(1, 1)], [stock(2, 2)], [stock(3, 3)])
    serve("emp", [rep("1")])
    open(f"{folder}/stocks-3.fail", "w").close()
    requests = [PageRequest("t1", target.route, None, None) for target in targets]
    with pytest.raises(ReportRunFailed, match="route stocks, page 3.*status 503 after 1 attempts") as failed:
        run_reports(spark, targets, requests, f"{tmp_path}/landed", RUN, f"{tmp_path}/log", fetch_config=folder, attempts="1", **CLIENT)
    assert [(r.route, r.status, r.pages, r.records, r.new_rows, r.target_rows) for r in failed.value.results] == [
        ("docs", "loaded", 2, 4, 3, 3),
        ("stocks", "failed", None, None, 0, 1),
        ("emp", "not_started", None, None, 0, 0),
    ]
    assert [r["productid"] for r in tables.read_table(spark, targets[1].target_path, STOCK_LEVELS).collect()] == [77]
    assert spark.read.parquet(f"{tmp_path}/log").count() == 1
    # The page answers now, so a second run gets through.
    results = run_reports(spark, targets, requests, f"{tmp_path}/again", RUN, fetch_config=folder, **CLIENT)
    assert [(r.status, r.target_rows) for r in results] == [("loaded", 3), ("loaded", 3), ("loaded", 1)]


def test_a_bare_array_is_no_page_of_a_report(spark, api, tmp_path):
    folder, serve = api
    serve("docs", [doc("a")], envelope=False)
    with pytest.raises(PageFailed, match="route docs, page 1"):
        land_report(spark, [PageRequest(None, "docs", None, None)], f"{tmp_path}/landed", fetch_config=folder, **CLIENT)
    assert os.path.isdir(f"{tmp_path}/landed")
