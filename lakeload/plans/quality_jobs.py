"""Data-quality and estimation jobs over the loaded tables, each taking
(spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.fingerprint import framed
from lakeload.operators import audit
from lakeload.operators.combine import side_by_side
from lakeload.operators.quality import dangling_references, distinct_per_group, repeated_lines
from lakeload.plans.report_jobs import read_loaded, read_pages
from lakeload.sources import pages as P
from lakeload.sources import tables
from lakeload.specs import AUDIT_COLUMNS, LOADED_TABLES, SELL_OUT


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines delivered more than once verbatim (audit columns included)."""
    so = read_loaded(spark, tables_dir, "sell_out")
    return repeated_lines(so, SELL_OUT.business_columns + list(AUDIT_COLUMNS), SELL_OUT.business_columns)


def dimension_ref_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines whose references find no row in their dimension."""
    so = read_loaded(spark, tables_dir, "sell_out")

    def keys(table: str, col: str) -> DataFrame:
        return read_loaded(spark, tables_dir, table).select(col)

    return dangling_references(
        so,
        {
            "docref": keys("doc_headers", "docref"),
            "productid": keys("products", "productid"),
            "buyerid": keys("distributors", "buyerid"),
            "empref": keys("sales_reps", "empref"),
            "outletref": keys("outlets", "outletref"),
        },
    )


def table_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each loaded table: row count and emptiness (NULL for a missing table)."""
    rows = []
    for name, spec in LOADED_TABLES.items():
        exists, n = tables.table_status(spark, f"{tables_dir}/{name}.parquet", spec)
        rows.append((name, n, None if n is None else n == 0))
    return spark.createDataFrame(rows, "table string, row_count bigint, is_empty boolean")


def audit_stamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sell_out lines restamped with the run's four audit columns, placed first."""
    from lakeload.plans.report_jobs import RUN

    return audit.stamp(audit.strip(read_loaded(spark, tables_dir, "sell_out")), RUN, first=True)


def approx_distinct_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: exact lines and estimated distinct documents and distributors."""
    so = read_loaded(spark, tables_dir, "sell_out")
    return distinct_per_group(so, "day", {"docs_est": "docref", "buyers_est": "buyerid"}, rsd=0.01)


def approx_key_overlap(spark: SparkSession, tables_dir: str, lg_entries: int = 26) -> DataFrame:
    """Estimated distinct line keys of the new sales batch, of sell_out, and of both."""
    checked = P.valid_records(read_pages(spark, tables_dir), "sales", SELL_OUT).where(F.col("reason").isNull())
    return key_overlap(checked, read_loaded(spark, tables_dir, "sell_out"), list(SELL_OUT.key), lg_entries)


def key_overlap(source: DataFrame, target: DataFrame, keys: list[str], lg_entries: int = 26) -> DataFrame:
    """Estimated distinct keys of two tables, and of both.

    Each side is summarised as a theta sketch of its NULL-safe encoded keys; the
    shared count is the estimate of the sketches' intersection, so no key-level
    join is needed and each side is scanned once. A sketch grows with its keys
    and counts exactly up to 2**lg_entries of them, by default 67 million. Beyond, it
    samples: few shared keys among many more are then estimated poorly.
    """
    s = source.select(F.theta_sketch_agg(framed(source, keys), lg_entries).alias("s"))
    t = target.select(F.theta_sketch_agg(framed(target, keys), lg_entries).alias("t"))
    return side_by_side(s, t).select(
        F.theta_sketch_estimate("s").cast("bigint").alias("source_keys_est"),
        F.theta_sketch_estimate("t").cast("bigint").alias("target_keys_est"),
        F.theta_sketch_estimate(F.theta_intersection("s", "t")).cast("bigint").alias("shared_keys_est"),
    )


def approx_recon_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.5, seed: int = 42) -> DataFrame:
    """Reconcile a hash sample of distributor keys cell by cell and estimate the
    share of differing keys; both sides sample the same keys."""
    from lakeload.operators.sampling import sampled_key_share
    from lakeload.plans.recon_jobs import distributor_recon, read_distributors, read_extract

    rec = distributor_recon(read_extract(spark, tables_dir), read_distributors(spark, tables_dir))
    return sampled_key_share(rec, fraction, seed)



# -- reference SQL (DuckDB), over views named like the tables ------------------------

_SELL_OUT_BUSINESS = "day, buyerid, outletref, docref, productid, doctypeid, empref, qty, sum"

DUPLICATE_LINE_REPORT_SQL = f"""
SELECT {_SELL_OUT_BUSINESS}, count(*) AS copies
FROM sell_out
GROUP BY {_SELL_OUT_BUSINESS}, tech_executor_run_id, tech_processor_run_id, tech_processing_datetime,
         tech_business_datetime
HAVING count(*) > 1
"""

DIMENSION_REF_CHECK_SQL = """
SELECT 'docref' AS reference, count(*) FILTER (WHERE s.docref IS NULL) AS null_lines,
       count(*) FILTER (WHERE s.docref IS NOT NULL AND s.docref NOT IN (SELECT docref FROM doc_headers)) AS missing_lines
FROM sell_out s
UNION ALL
SELECT 'productid', count(*) FILTER (WHERE productid IS NULL),
       count(*) FILTER (WHERE productid IS NOT NULL AND productid NOT IN (SELECT productid FROM products)) FROM sell_out
UNION ALL
SELECT 'buyerid', count(*) FILTER (WHERE buyerid IS NULL),
       count(*) FILTER (WHERE buyerid IS NOT NULL AND buyerid NOT IN (SELECT buyerid FROM distributors)) FROM sell_out
UNION ALL
SELECT 'empref', count(*) FILTER (WHERE empref IS NULL),
       count(*) FILTER (WHERE empref IS NOT NULL AND empref NOT IN (SELECT empref FROM sales_reps)) FROM sell_out
UNION ALL
SELECT 'outletref', count(*) FILTER (WHERE outletref IS NULL),
       count(*) FILTER (WHERE outletref IS NOT NULL AND outletref NOT IN (SELECT outletref FROM outlets)) FROM sell_out
"""

TABLE_SCAN_SQL = """
SELECT 'sell_out' AS "table", count(*) AS row_count, count(*) = 0 AS is_empty FROM sell_out
UNION ALL SELECT 'stock_levels', count(*), count(*) = 0 FROM stock_levels
UNION ALL SELECT 'doc_headers', count(*), count(*) = 0 FROM doc_headers
UNION ALL SELECT 'sales_reps', count(*), count(*) = 0 FROM sales_reps
UNION ALL SELECT 'distributors', count(*), count(*) = 0 FROM distributors
UNION ALL SELECT 'outlets', count(*), count(*) = 0 FROM outlets
UNION ALL SELECT 'products', count(*), count(*) = 0 FROM products
UNION ALL SELECT 'owner_current', count(*), count(*) = 0 FROM owner_current
"""

AUDIT_STAMP_SQL = f"""
SELECT 'run-0001' AS tech_executor_run_id, 'act-0001' AS tech_processor_run_id,
       TIMESTAMPTZ '2026-01-01 06:00:00+00' AS tech_processing_datetime,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS tech_business_datetime, {_SELL_OUT_BUSINESS}
FROM sell_out
"""
