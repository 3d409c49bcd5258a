"""Paged scans against SQL, records compared as JSON values."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from lakeload.plans import report_jobs
from tests.compare import duck_rows


def _frozen(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _frozen(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_frozen(x) for x in v)
    return v


def _norm(row, record_at):
    row = list(row)
    row[record_at] = _frozen(json.loads(row[record_at], parse_float=Decimal))
    return tuple(row)


@pytest.mark.parametrize(
    "job,sql",
    [
        (report_jobs.paged_scan, report_jobs.PAGED_SCAN_SQL),
        (report_jobs.paged_scan_until_empty, report_jobs.PAGED_SCAN_UNTIL_EMPTY_SQL),
        (report_jobs.windowed_scan, report_jobs.WINDOWED_SCAN_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scan_records_match_sql(spark, data_root, scale, job, sql):
    tables_dir = f"{data_root}/{scale}"
    df = job(spark, tables_dir)
    at = df.columns.index("record")
    got = Counter(_norm(tuple(r), at) for r in df.collect())
    cols, expected_rows = duck_rows(sql, tables_dir)
    expected = Counter()
    for row, n in expected_rows.items():
        expected[_norm(row, at)] += n
    assert got == expected
