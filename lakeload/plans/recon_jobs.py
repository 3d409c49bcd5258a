"""Reconciliation and dimension jobs for distributors and sales reps, each
taking (spark, tables_dir).

The distributor source export (``distributor_extract``, all text, in source
column order) is compared with the loaded ``distributors`` table by
``buyerid``; integers compare as numbers, everything else as stripped text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.functions.text import whole_number
from lakeload.operators import audit
from lakeload.operators.reconcile import CellReconciliation
from lakeload.operators.schema import checked
from lakeload.plans.report_jobs import RUN, read_pages
from lakeload.plans.stats import append_run_log, report_stats, stats_document
from lakeload.session import scratch_path
from lakeload.sources import pages as P
from lakeload.sources import tables
from lakeload.sources.csv import read_csv_text, write_csv
from lakeload.specs import DISTRIBUTORS, SALES_REPS

DISTRIBUTOR_NUMBERS = ("buyerid", "tmid", "dmid", "svid")


def read_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/distributor_extract.parquet")


def read_distributors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.read_table(spark, f"{tables_dir}/distributors.parquet", DISTRIBUTORS)


def distributor_recon(source: DataFrame, target: DataFrame) -> CellReconciliation:
    return CellReconciliation.of(source, target, ["buyerid"], DISTRIBUTOR_NUMBERS)


def _recon(spark: SparkSession, tables_dir: str) -> CellReconciliation:
    return distributor_recon(read_extract(spark, tables_dir), read_distributors(spark, tables_dir))


def recon_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recon(spark, tables_dir).columns(spark)


def recon_missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    mk = _recon(spark, tables_dir).missing_keys()
    return mk.select(F.col("buyerid").cast("bigint").alias("buyerid"), "side")


def recon_missing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recon(spark, tables_dir).missing_rows(DISTRIBUTORS.business_columns)


def recon_cell_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _recon(spark, tables_dir).cell_diff()
    return d.select(F.col("buyerid").cast("bigint").alias("buyerid"), "column", "source_value", "target_value")


def recon_column_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recon(spark, tables_dir).column_counts(spark)


def recon_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _recon(spark, tables_dir).summary(spark)


def reps_source(pages: DataFrame) -> DataFrame:
    """Employee records of the emp route as text columns."""
    recs = P.route_records(pages, "emp")
    return recs.select(
        *[F.try_variant_get(F.col("rec"), f"$.{c}", "string").alias(c) for c in SALES_REPS.business_columns]
    )


def reconcile_reps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee report records against the loaded sales_reps, by empref."""
    target = tables.read_table(spark, f"{tables_dir}/sales_reps.parquet", SALES_REPS)
    r = CellReconciliation.of(reps_source(read_pages(spark, tables_dir)), target, ["empref"], ["buyerid"])
    diff = r.cell_diff()
    # A repeated key can differ in several values of one column; that is one cell.
    cells = diff.select("empref", "column").distinct().count()
    s = r.summary(spark, diff).withColumn("differing_cells", F.lit(cells).cast("bigint"))
    match = (
        (F.col("source_only_keys") == 0)
        & (F.col("target_only_keys") == 0)
        & (F.col("duplicate_keys") == 0)
        & (F.col("differing_cells") == 0)
    )
    return s.select(
        "source_rows", "target_rows", "source_only_keys", "target_only_keys", "duplicate_keys", "differing_cells",
        match.alias("match"),
    )


def convert_distributors(extract: DataFrame) -> DataFrame:
    """The text export in declared types and order: integer columns from integer
    text (a zero fraction allowed, empty text NULL, anything else fails the job);
    other columns keep their text as received."""
    cols = []
    for f in DISTRIBUTORS.business_schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in DISTRIBUTOR_NUMBERS:
            value, ok = whole_number(c, f.dataType)
            msg = F.concat(F.lit(f"not an integer in column {f.name}: "), c)
            cols.append(checked(value, ok, msg, f.dataType).alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return extract.select(*cols)


def replace_dimension(spark: SparkSession, extract: DataFrame, target_path: str, stage_path: str, run_log: str):
    """Full replacement of a dimension table from its source export: convert,
    stamp, stage, replace the target whole, append the run statistics."""
    from datetime import datetime, timezone

    from lakeload.plans.report_load import ReportOutcome, Window

    started = datetime.now(timezone.utc)
    staged = audit.stamp(convert_distributors(extract), RUN, first=False)
    tables.overwrite(staged, stage_path)
    back = tables.read_table(spark, stage_path, DISTRIBUTORS)
    tables.replace_by_swap(spark, back, target_path)
    rows = tables.read_table(spark, target_path, DISTRIBUTORS).count()
    outcome = ReportOutcome(
        "buyers", rows, 0, rows, 0, rows, started, datetime.now(timezone.utc),
        tables.stored_size_bytes(spark, target_path), Window(False, None, None),
    )
    append_run_log(spark, stats_document(report_stats(spark, [outcome])), RUN, run_log)


def dimension_full_replace(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "distributors")
    target = f"{root}/target"
    tables.copy_table(spark, read_distributors(spark, tables_dir), target)
    replace_dimension(spark, read_extract(spark, tables_dir), target, f"{root}/stage", f"{root}/run-log")
    return tables.read_table(spark, target, DISTRIBUTORS)


def table_evolve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distributors under a newer spec that appends ``pricelist``."""
    from pyspark.sql.types import StringType, StructField, StructType

    newer = StructType(DISTRIBUTORS.schema.fields + [StructField("pricelist", StringType())])
    root = scratch_path(spark, "distributors-evolve")
    tables.copy_table(spark, read_distributors(spark, tables_dir), root)
    return tables.evolve_table(spark, root, newer)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """sales_reps written as a headed CSV extract and read back as text."""
    folder = scratch_path(spark, "sales-reps-csv")
    reps = audit.strip(tables.read_table(spark, f"{tables_dir}/sales_reps.parquet", SALES_REPS))
    write_csv(reps, folder)
    return read_csv_text(spark, folder)


# -- reference SQL (DuckDB), over views named like the tables ------------------------

# Strip white space at both ends, empty text as NULL; numbers as plain decimals.
_SRC_KEY = "CAST(CAST(nullif(regexp_replace(buyerid, '^\\s+|\\s+$', '', 'g'), '') AS DECIMAL(38, 10)) AS BIGINT)"

RECON_MISSING_KEYS_SQL = f"""
WITH s AS (SELECT DISTINCT {_SRC_KEY} AS buyerid FROM distributor_extract),
t AS (SELECT DISTINCT buyerid FROM distributors)
SELECT buyerid, 'source' AS side FROM s WHERE buyerid IS NOT NULL AND buyerid NOT IN (SELECT buyerid FROM t)
UNION ALL
SELECT buyerid, 'target' FROM t WHERE buyerid NOT IN (SELECT buyerid FROM s WHERE buyerid IS NOT NULL)
"""

TABLE_EVOLVE_SQL = "SELECT *, CAST(NULL AS VARCHAR) AS pricelist FROM distributors"

CSV_EXPORT_SQL = """
SELECT empref, CAST(buyerid AS VARCHAR) AS buyerid, salerepname, supervisorname, salereptype FROM sales_reps
"""


def _strip_sql(expr: str) -> str:
    return f"nullif(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g'), '')"


def _canon_sql(shown: str) -> str:
    dec = f"CAST(TRY_CAST({shown} AS DECIMAL(38, 10)) AS VARCHAR)"
    return f"coalesce(rtrim(rtrim({dec}, '0'), '.'), {shown})"


def _cells_sql(table: str, key: str) -> str:
    """(buyerid, column, cmp, shown) of every shared non-key column of a side."""
    parts = []
    for n in DISTRIBUTORS.business_columns:
        if n == "buyerid":
            continue
        shown = _strip_sql(f"CAST({n} AS VARCHAR)")
        cmp = _canon_sql(shown) if n in DISTRIBUTOR_NUMBERS else shown
        parts.append(f"SELECT {key} AS buyerid, '{n}' AS \"column\", {cmp} AS cmp, {shown} AS shown FROM {table}")
    return "\nUNION ALL\n".join(parts)


_SOURCE_KEY_SQL = f"CAST(TRY_CAST({_strip_sql('buyerid')} AS DECIMAL(38, 10)) AS BIGINT)"
_CELL_DIFF_CTE = f"""
WITH s AS ({_cells_sql("distributor_extract", _SOURCE_KEY_SQL)}),
t AS ({_cells_sql("distributors", "buyerid")}),
diff AS (
  SELECT DISTINCT s.buyerid, s."column", s.shown AS source_value, t.shown AS target_value
  FROM s JOIN t ON s.buyerid = t.buyerid AND s."column" = t."column"
  WHERE s.buyerid IS NOT NULL AND s.cmp IS DISTINCT FROM t.cmp)
"""

RECON_CELL_DIFF_SQL = _CELL_DIFF_CTE + "SELECT buyerid, \"column\", source_value, target_value FROM diff"

RECON_COLUMN_COUNTS_SQL = _CELL_DIFF_CTE + """
, cols AS (SELECT DISTINCT "column" FROM t)
SELECT cols."column", count(DISTINCT diff.buyerid) AS differing_keys
FROM cols LEFT JOIN diff USING ("column") GROUP BY cols."column"
"""

RECON_SUMMARY_SQL = _CELL_DIFF_CTE + f"""
, sk AS (SELECT {_SOURCE_KEY_SQL} AS k, count(*) AS n FROM distributor_extract WHERE {_SOURCE_KEY_SQL} IS NOT NULL GROUP BY 1),
tk AS (SELECT buyerid AS k, count(*) AS n FROM distributors GROUP BY 1),
keys AS (SELECT coalesce(sk.k, tk.k) AS k, coalesce(sk.n, 0) AS sn, coalesce(tk.n, 0) AS tn FROM sk FULL JOIN tk ON sk.k = tk.k),
agg AS (
  SELECT (SELECT count(*) FROM distributor_extract) AS source_rows, (SELECT count(*) FROM distributors) AS target_rows,
         count(*) FILTER (WHERE sn > 0 AND tn = 0) AS source_only_keys,
         count(*) FILTER (WHERE tn > 0 AND sn = 0) AS target_only_keys,
         count(*) FILTER (WHERE sn > 1 OR tn > 1) AS duplicate_keys,
         CAST(0 AS BIGINT) AS one_sided_columns,
         (SELECT count(*) FROM diff) AS differing_cells,
         (SELECT count(DISTINCT buyerid) FROM diff) AS differing_keys
  FROM keys)
SELECT *, source_only_keys = 0 AND target_only_keys = 0 AND duplicate_keys = 0 AND one_sided_columns = 0
          AND differing_cells = 0 AS "match"
FROM agg
"""


def _missing_rows_sql() -> str:
    src_cols = ", ".join(
        "CAST(curname AS VARCHAR) AS curname" if n == "curname" else n for n in DISTRIBUTORS.business_columns
    )
    tgt_cols = ", ".join(f"CAST({n} AS VARCHAR) AS {n}" for n in DISTRIBUTORS.business_columns)
    return f"""
WITH sk AS (SELECT DISTINCT {_SOURCE_KEY_SQL} AS k FROM distributor_extract WHERE {_SOURCE_KEY_SQL} IS NOT NULL),
tk AS (SELECT DISTINCT buyerid AS k FROM distributors)
SELECT 'source' AS side, {src_cols} FROM distributor_extract
WHERE {_SOURCE_KEY_SQL} IS NULL OR {_SOURCE_KEY_SQL} NOT IN (SELECT k FROM tk)
UNION ALL
SELECT 'target', {tgt_cols} FROM distributors WHERE buyerid NOT IN (SELECT k FROM sk)
"""


RECON_MISSING_ROWS_SQL = _missing_rows_sql()


def _reps_cells_sql(table: str, key: str) -> str:
    parts = []
    for n in SALES_REPS.business_columns:
        if n == "empref":
            continue
        shown = _strip_sql(f"CAST({n} AS VARCHAR)")
        cmp = _canon_sql(shown) if n == "buyerid" else shown
        parts.append(f"SELECT {key} AS empref, '{n}' AS \"column\", {cmp} AS cmp FROM {table}")
    return "\nUNION ALL\n".join(parts)


_EMP_RECORDS_SQL = """
WITH p AS (SELECT DISTINCT page_id, body FROM report_pages WHERE http_status = 200 AND route = 'emp'),
a AS (SELECT CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON ELSE body::JSON -> 'data' END AS arr FROM p),
recs AS (SELECT arr -> CAST(o AS INTEGER) AS rec FROM a, unnest(range(CAST(json_array_length(arr) AS BIGINT))) t(o)),
src AS (SELECT rec ->> 'empref' AS empref, rec ->> 'buyerid' AS buyerid, rec ->> 'salerepname' AS salerepname,
               rec ->> 'supervisorname' AS supervisorname, rec ->> 'salereptype' AS salereptype FROM recs)
"""

RECONCILE_REPS_SQL = _EMP_RECORDS_SQL + f""", s AS ({_reps_cells_sql("src", _strip_sql("empref"))}),
t AS ({_reps_cells_sql("sales_reps", _strip_sql("empref"))}),
diff AS (SELECT DISTINCT s.empref, s."column" FROM s JOIN t USING (empref, "column")
         WHERE s.empref IS NOT NULL AND s.cmp IS DISTINCT FROM t.cmp),
sk AS (SELECT {_strip_sql("empref")} AS k, count(*) AS n FROM src WHERE {_strip_sql("empref")} IS NOT NULL GROUP BY 1),
tk AS (SELECT {_strip_sql("empref")} AS k, count(*) AS n FROM sales_reps GROUP BY 1),
keys AS (SELECT coalesce(sk.n, 0) AS sn, coalesce(tk.n, 0) AS tn FROM sk FULL JOIN tk ON sk.k = tk.k),
agg AS (
  SELECT (SELECT count(*) FROM src) AS source_rows, (SELECT count(*) FROM sales_reps) AS target_rows,
         count(*) FILTER (WHERE sn > 0 AND tn = 0) AS source_only_keys,
         count(*) FILTER (WHERE tn > 0 AND sn = 0) AS target_only_keys,
         count(*) FILTER (WHERE sn > 1 OR tn > 1) AS duplicate_keys,
         (SELECT count(*) FROM diff) AS differing_cells
  FROM keys)
SELECT *, source_only_keys = 0 AND target_only_keys = 0 AND duplicate_keys = 0 AND differing_cells = 0 AS "match" FROM agg
"""


def _whole_number_sql(col: str, sql_type: str) -> str:
    return f"CAST(TRY_CAST({_strip_sql(col)} AS DECIMAL(38, 10)) AS {sql_type})"


DIMENSION_FULL_REPLACE_SQL = (
    "SELECT "
    + ", ".join(
        _whole_number_sql(n, "BIGINT" if n == "buyerid" else "INTEGER") + f" AS {n}" if n in DISTRIBUTOR_NUMBERS else n
        for n in DISTRIBUTORS.business_columns
    )
    + """, 'run-0001' AS tech_executor_run_id, 'act-0001' AS tech_processor_run_id,
       TIMESTAMPTZ '2026-01-01 06:00:00+00' AS tech_processing_datetime,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS tech_business_datetime
FROM distributor_extract"""
)

RECON_COLUMNS_SQL = """
WITH s AS (SELECT column_name AS c FROM information_schema.columns
           WHERE table_name = 'distributor_extract' AND column_name <> '_'),
t AS (SELECT column_name AS c FROM information_schema.columns
      WHERE table_name = 'distributors' AND column_name NOT IN
            ('tech_executor_run_id', 'tech_processor_run_id', 'tech_processing_datetime', 'tech_business_datetime', '_'))
SELECT c AS "column", 'source' AS side FROM s WHERE c NOT IN (SELECT c FROM t)
UNION ALL
SELECT c, 'target' FROM t WHERE c NOT IN (SELECT c FROM s)
"""
