"""Approximate counts stay within their stated error of the exact counts."""

from pyspark.sql import functions as F

from lakeload.functions.fingerprint import framed
from lakeload.plans import quality_jobs, report_jobs
from lakeload.sources import pages as P
from lakeload.specs import SELL_OUT


def test_distinct_per_day_within_error(spark, sf_dir):
    est = quality_jobs.approx_distinct_per_day(spark, sf_dir)
    so = report_jobs.read_loaded(spark, sf_dir, "sell_out")
    exact = so.groupBy("day").agg(
        F.count("*").alias("lines_x"),
        F.count_distinct("docref").alias("docs_x"),
        F.count_distinct("buyerid").alias("buyers_x"),
    )
    rows = est.join(exact, "day").collect()
    assert len(rows) == exact.count() == est.count()
    for col in ("docs", "buyers"):
        errs = [abs(r[f"{col}_est"] - r[f"{col}_x"]) / max(r[f"{col}_x"], 1) for r in rows]
        assert max(errs) <= 0.15
        assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(r["lines"] == r["lines_x"] for r in rows)


def test_key_overlap_within_error(spark, sf_dir):
    est = quality_jobs.approx_key_overlap(spark, sf_dir).first()
    checked = P.valid_records(report_jobs.read_pages(spark, sf_dir), "sales", SELL_OUT).where(F.col("reason").isNull())
    so = report_jobs.read_loaded(spark, sf_dir, "sell_out")
    keys = list(SELL_OUT.key)
    s = checked.select(framed(checked, keys).alias("k")).distinct()
    t = so.select(framed(so, keys).alias("k")).distinct()
    exact = {"source_keys_est": s.count(), "target_keys_est": t.count(), "shared_keys_est": s.join(t, "k").count()}
    for name, x in exact.items():
        tol = 50 if x < 1000 else 0.05 * x
        assert abs(est[name] - x) <= tol, (name, est[name], x)


def test_few_shared_keys_among_many(spark):
    source, target = spark.range(0, 1_000_000), spark.range(999_100, 3_000_000)
    found = quality_jobs.key_overlap(source, target, ["id"]).first()
    assert abs(found["shared_keys_est"] - 900) <= 50


def test_sampled_share_brackets_the_full_reconciliation(spark, sf_dir):
    out = quality_jobs.approx_recon_sample(spark, sf_dir, fraction=1.0).first()
    from lakeload.plans.recon_jobs import recon_summary

    full = recon_summary(spark, sf_dir).first()
    shared = full["source_rows"] and (out["sampled_shared_keys"])
    assert out["differing_sampled_keys"] == full["differing_keys"]
    assert shared > 0 and out["share_low"] <= out["differing_share_est"] <= out["share_high"]
