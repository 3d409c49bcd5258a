"""Physical plans: no nested-loop joins, no Python evaluation, filters at the scan."""

import pytest

from lakeload.plans import owner_jobs, quality_jobs, recon_jobs, report_jobs
from lakeload.sources import pages as P
from lakeload.specs import SELL_OUT

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "build",
    [
        lambda s, d: owner_jobs._plan(s, d).new_current(),
        lambda s, d: owner_jobs._plan(s, d).history(),
        lambda s, d: owner_jobs.changes_by_hash(s, d),
        lambda s, d: recon_jobs.recon_cell_diff(s, d),
        lambda s, d: recon_jobs.recon_summary(s, d),
        lambda s, d: report_jobs.reconcile_sell_out(s, d),
        lambda s, d: quality_jobs.dimension_ref_check(s, d),
        lambda s, d: P.valid_records(report_jobs.read_pages(s, d), "sales", SELL_OUT),
        lambda s, d: report_jobs.paged_scan(s, d),
    ],
)
def test_no_nested_loops_or_python(spark, sf_dir, build):
    plan = _plan(build(spark, sf_dir))
    for op in FORBIDDEN:
        assert op not in plan


def test_scope_and_route_filters_reach_the_scan(spark, sf_dir):
    scoped = _plan(owner_jobs.scope_filter(spark, sf_dir))
    assert "PushedFilters: [IsNotNull(country), IsNotNull(is_deleted), EqualTo(country," in scoped
    pages = _plan(P.successful_pages(report_jobs.read_pages(spark, sf_dir), ["sales"]))
    assert "EqualTo(http_status,200)" in pages and "route" in pages.split("PushedFilters")[1]


def test_reconciliation_reads_each_normalised_side_a_few_times(spark, sf_dir):
    recon = recon_jobs._recon(spark, sf_dir)
    for result, scans in ((recon.cell_diff(), 6), (recon.summary(spark), 10)):
        plan = _plan(result)
        assert plan.count("FileScan parquet") <= scans
        # Values were normalised when the sides were written.
        assert "regexp" not in plan
