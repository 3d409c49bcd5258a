"""Report jobs over landed pages and the loaded fact tables, each taking
(spark, tables_dir).

``tables_dir`` holds ``report_pages.parquet`` (the raw responses of the latest
run, requested for 2025-12-22 through 2025-12-31 on 2026-01-01) and the loaded
tables. Loads work on fresh copies of their targets under the session's
checkpoint root, partitioned by ``day`` like the lakehouse tables.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators import audit
from lakeload.operators.reconcile import multiset_summary
from lakeload.plans.report_load import ReportLoad, ReportRoute, choose_window, load_report
from lakeload.plans.stats import append_run_log, report_stats, stats_document
from lakeload.session import scratch_path
from lakeload.sources import pages as P
from lakeload.sources import tables
from lakeload.specs import DATED_ROUTES, LOADED_TABLES, ROUTE_TABLES, SELL_OUT, STOCK_LEVELS, RunContext, ddl_fields

# The run these pages came from: requested window and run date.
REQUESTED_START, REQUESTED_END, RUN_DATE = "2025-12-22", "2025-12-31", "2026-01-01"
RUN = RunContext("run-0001", "act-0001", "2026-01-01T06:00:00Z", "2026-01-01T00:00:00Z")


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/report_pages.parquet")


def read_loaded(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, f"{tables_dir}/{name}.parquet", LOADED_TABLES[name])


def route_target(spark: SparkSession, tables_dir: str, route: str, empty: bool = False) -> ReportRoute:
    """A route whose target is a fresh, day-partitioned copy of the loaded table
    (or an empty table with its schema)."""
    spec = ROUTE_TABLES[route]
    root = scratch_path(spark, f"report-{route}")
    target = f"{root}/target"
    src = read_loaded(spark, tables_dir, spec.name)
    if empty:
        src = src.limit(0)
    tables.copy_table(spark, src, target, spec.partition_by)
    return ReportRoute(route, spec, target, f"{root}/stage", f"{root}/quarantine")


def run_route(spark: SparkSession, pages: DataFrame, route: ReportRoute, run: RunContext = RUN):
    return ReportLoad(spark, route, run).run(pages, REQUESTED_START, REQUESTED_END, RUN_DATE)


def target_rows(spark: SparkSession, route: ReportRoute) -> DataFrame:
    return tables.read_table(spark, route.target_path, route.spec)


def _load(spark: SparkSession, tables_dir: str, route: str) -> DataFrame:
    """One route's load into a copy of its table, statistics appended to a run log."""
    r = route_target(spark, tables_dir, route)
    log = scratch_path(spark, "run-log")
    load_report(spark, read_pages(spark, tables_dir), [r], RUN, REQUESTED_START, REQUESTED_END, RUN_DATE, log)
    return target_rows(spark, r)


def report_load_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "sales")


def report_load_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "stocks")


def report_load_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "docs")


def report_load_reps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load(spark, tables_dir, "emp")


def load_complete_days(spark: SparkSession, tables_dir: str) -> ReportRoute:
    """The sales load with partial days held back; the route names the tables it wrote."""
    r = route_target(spark, tables_dir, "sales")
    r = replace(r, waiting_path=r.stage_path.removesuffix("stage") + "waiting")
    log = scratch_path(spark, "run-log")
    load_report(spark, read_pages(spark, tables_dir), [r], RUN, REQUESTED_START, REQUESTED_END, RUN_DATE, log)
    return r


def report_load_held_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sales load judged each day of its batch: replaced, or held because a distributor is missing."""
    return spark.read.parquet(load_complete_days(spark, tables_dir).day_check_path).drop("run_id")


def report_load_rerun(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales load run twice on the same pages, as after a restart."""
    r = route_target(spark, tables_dir, "sales")
    pages = read_pages(spark, tables_dir)
    log = scratch_path(spark, "run-log")
    for _ in range(2):
        load_report(spark, pages, [r], RUN, REQUESTED_START, REQUESTED_END, RUN_DATE, log)
    return target_rows(spark, r)


def report_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales records the load refuses, with the reason."""
    checked = P.valid_records(read_pages(spark, tables_dir), "sales", SELL_OUT)
    return checked.where(F.col("reason").isNotNull()).select("page_id", "ordinal", "reason")


def report_run_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of a run over all four routes; the document goes to a run log."""
    stats, _ = _run_all_routes(spark, tables_dir)
    return stats.select(
        "step",
        "entity_name",
        "records_count",
        "pages_count",
        "target_rows",
        "start_utc",
        "end_utc",
        "duration_seconds",
        "target_volume_mb",
    )


def _run_all_routes(spark: SparkSession, tables_dir: str):
    from concurrent.futures import ThreadPoolExecutor

    pages = read_pages(spark, tables_dir)
    names = ("sales", "stocks", "docs", "emp")
    # the working copies of the four targets are independent Spark jobs; submit them together
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        targets = list(pool.map(lambda r: route_target(spark, tables_dir, r), names))
    outcomes = [run_route(spark, pages, t) for t in targets]
    stats = report_stats(spark, outcomes)
    log = scratch_path(spark, "run-log")
    append_run_log(spark, stats_document(stats), RUN, log)
    return stats, log


def stats_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run log after one report run appended its statistics document."""
    _, log = _run_all_routes(spark, tables_dir)
    return spark.read.parquet(log)


def stage_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the sales batch to a stage, then the stocks batch over it."""
    pages = read_pages(spark, tables_dir)
    stage = scratch_path(spark, "stage")
    for route in ("sales", "stocks"):
        spec = ROUTE_TABLES[route]
        checked = P.valid_records(pages, route, spec)
        batch = audit.stamp(checked.where(F.col("reason").isNull()).select(*spec.business_columns), RUN, first=False)
        tables.overwrite(batch, stage)
    return spark.read.parquet(stage)


def backfill_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per dated route, the window to request given its target's emptiness."""
    rows = []
    for route in DATED_ROUTES:
        spec = ROUTE_TABLES[route]
        empty = tables.is_empty(spark, f"{tables_dir}/{spec.name}.parquet", spec)
        w = choose_window(empty, route, REQUESTED_START, REQUESTED_END, RUN_DATE)
        rows.append((route, w.target_empty, w.dt_start, w.dt_end))
    return spark.createDataFrame(rows, "route string, target_empty boolean, dt_start string, dt_end string")


# -- scans --------------------------------------------------------------------------


def page_retry_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.chosen_responses(read_pages(spark, tables_dir))


def _sequence(spark: SparkSession, tables_dir: str, route: str, stop: str) -> DataFrame:
    parsed = P.parse_bodies(P.successful_pages(read_pages(spark, tables_dir), [route]))
    kept = P.pages_in_sequence(parsed, stop=stop)
    recs = P.explode_records(kept)
    return recs.select("tenant", "page", "ordinal", P.record_json(F.col("rec")).alias("record"), "rec")


def paged_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales records of the pages a reader following totalPages would read."""
    return _sequence(spark, tables_dir, "sales", "total").drop("rec")


def paged_scan_until_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Docs records of the pages up to the first empty page."""
    return _sequence(spark, tables_dir, "docs", "empty").drop("rec")


def windowed_scan(spark: SparkSession, tables_dir: str, dt_start: str | None = "2025-12-25", dt_end: str | None = "2025-12-27") -> DataFrame:
    """Paged sales records whose day lies in [dt_start, dt_end], when both are given."""
    recs = _sequence(spark, tables_dir, "sales", "total")
    day = F.try_variant_get(F.col("rec"), "$.day", "string")
    out = recs.select("tenant", "page", "ordinal", day.alias("day"), "record")
    if dt_start and dt_end:
        out = out.where(P.in_window(F.col("day"), F.lit(dt_start), F.lit(dt_end)))
    return out


def multi_route_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read all routes in one scan into one records table per route, then count."""
    parsed = P.parse_bodies(P.successful_pages(read_pages(spark, tables_dir), ["sales", "stocks", "docs", "emp"]))
    landing = scratch_path(spark, "route-records")
    recs = P.explode_records(parsed).select("route", "tenant", "page", "page_id", "ordinal", P.record_json(F.col("rec")).alias("record"))
    tables.overwrite(recs, landing, ["route"])
    per_route = spark.read.parquet(landing).groupBy("route").agg(F.count("*").alias("records"))
    pages = parsed.groupBy("route").agg(F.count_distinct("tenant", "page").alias("pages"))
    return pages.join(per_route, on="route", how="left").select(
        "route", "pages", F.coalesce("records", F.lit(0)).cast("bigint").alias("records")
    )


def record_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, column and kind, the records missing a declared key or carrying
    an undeclared one. A record that is not an object misses every key."""
    parsed = P.parse_bodies(P.successful_pages(read_pages(spark, tables_dir), list(ROUTE_TABLES)))
    by_route = [(F.lit(route), F.array(*[F.lit(c) for c in spec.business_columns])) for route, spec in ROUTE_TABLES.items()]
    declared = F.create_map(*[part for pair in by_route for part in pair])[F.col("route")]
    keys = F.coalesce(P.record_keys(F.col("rec")), F.array().cast("array<string>"))
    checked = P.explode_records(parsed, keep=["route"]).select("route", declared.alias("declared"), keys.alias("keys"))

    def violations(names, kind: str):
        return F.transform(names, lambda c: F.struct(c.alias("column"), F.lit(kind).alias("kind")))

    found = F.concat(violations(F.array_except("declared", "keys"), "missing"), violations(F.array_except("keys", "declared"), "extra"))
    return checked.select("route", F.inline(found)).groupBy("route", "column", "kind").agg(F.count("*").alias("records"))


def late_record_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid dated records whose day falls outside their page's requested window."""
    pages = read_pages(spark, tables_dir)
    out = None
    for route in DATED_ROUTES:
        checked = P.valid_records(pages, route, ROUTE_TABLES[route]).where(F.col("reason").isNull())
        late = checked.where(~P.in_window(F.col("day"), F.col("dt_start"), F.col("dt_end"))).select(
            "route", "page_id", "ordinal", "day", "dt_start", "dt_end"
        )
        out = late if out is None else out.unionByName(late)
    return out


def day_count_recon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route and day of the batch: records received against rows loaded."""
    pages = read_pages(spark, tables_dir)
    out = None
    for route in DATED_ROUTES:
        spec = ROUTE_TABLES[route]
        src = (
            P.valid_records(pages, route, spec)
            .where(F.col("reason").isNull())
            .groupBy("day")
            .agg(F.count("*").alias("source_records"))
        )
        tgt = read_loaded(spark, tables_dir, spec.name).groupBy("day").agg(F.count("*").alias("target_rows"))
        j = src.join(tgt, on="day", how="left").select(
            F.lit(route).alias("route"),
            "day",
            "source_records",
            F.coalesce("target_rows", F.lit(0)).cast("bigint").alias("target_rows"),
        )
        out = j if out is None else out.unionByName(j)
    return out.withColumn("difference", F.col("source_records") - F.col("target_rows"))


def partition_diff_after_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, whether the sales load changed the day's rows (as multisets)."""
    from lakeload.functions.fingerprint import framed

    before = read_loaded(spark, tables_dir, "sell_out")
    after = report_load_sales(spark, tables_dir)
    biz = SELL_OUT.business_columns

    def counted(df: DataFrame, side: str) -> DataFrame:
        return df.select("day", framed(df, biz).alias("_r")).groupBy("day", "_r").agg(F.count("*").alias(side))

    both = counted(before, "b").join(counted(after, "a"), on=["day", "_r"], how="full_outer")
    return both.groupBy("day").agg(
        F.coalesce(F.sum("b"), F.lit(0)).cast("bigint").alias("before_rows"),
        F.coalesce(F.sum("a"), F.lit(0)).cast("bigint").alias("after_rows"),
        F.min(F.coalesce("b", F.lit(0)) == F.coalesce("a", F.lit(0))).alias("same"),
    )


def _in_run_window(df: DataFrame) -> DataFrame:
    return df.where(P.in_window(F.col("day"), F.lit(REQUESTED_START), F.lit(REQUESTED_END)))


def _window_source(pages: DataFrame, route: str) -> DataFrame:
    spec = ROUTE_TABLES[route]
    checked = P.valid_records(pages, route, spec).where(F.col("reason").isNull())
    return checked.where(P.in_window(F.col("day"), F.col("dt_start"), F.col("dt_end"))).select(*spec.business_columns)


def reconcile_sell_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales records of the window against sell_out days of the window, per line key."""
    src = _window_source(read_pages(spark, tables_dir), "sales")
    tgt = _in_run_window(read_loaded(spark, tables_dir, "sell_out"))
    return multiset_summary(src, tgt, SELL_OUT.key, ["day", "qty", "sum"])


def reconcile_stocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock records of the window against stock_levels days of the window."""
    src = _window_source(read_pages(spark, tables_dir), "stocks")
    tgt = _in_run_window(read_loaded(spark, tables_dir, "stock_levels"))
    return multiset_summary(src, tgt, STOCK_LEVELS.key, ["qty", "sum", "liters", "promoid"])


def raw_page_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every page row as UTF-8 JSON lines and read them back."""
    from lakeload.sources.landing import land_pages_json, read_landed_pages

    folder = scratch_path(spark, "landing")
    land_pages_json(read_pages(spark, tables_dir), folder)
    return read_landed_pages(spark, folder)


def inferred_schema_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales records as a table whose column types are inferred from the values."""
    from lakeload.sources.landing import infer_records

    recs = P.route_records(read_pages(spark, tables_dir), "sales")
    return infer_records(spark, recs, scratch_path(spark, "inferred"))


# -- reference SQL (DuckDB), over views named like the tables ------------------------

PAGE_RETRY_DEDUP_SQL = """
WITH ids AS (SELECT DISTINCT page_id, tenant, route, dt_start, dt_end, page, http_status, fetched_at FROM report_pages)
SELECT tenant, route, dt_start, dt_end, page,
       arg_max(page_id, (fetched_at, page_id)) FILTER (WHERE http_status = 200) AS page_id,
       count(*) AS attempts
FROM ids
GROUP BY tenant, route, dt_start, dt_end, page
HAVING count(*) FILTER (WHERE http_status = 200) > 0
"""

MULTI_ROUTE_SCAN_SQL = """
WITH p AS (SELECT DISTINCT page_id, tenant, route, page, body FROM report_pages WHERE http_status = 200),
r AS (SELECT route, tenant, page,
             CASE WHEN json_type(body::JSON) = 'ARRAY' THEN json_array_length(body::JSON)
                  ELSE coalesce(json_array_length(body::JSON -> 'data'), 0) END AS n
      FROM p WHERE route IN ('sales', 'stocks', 'docs', 'emp'))
SELECT route, count(DISTINCT (tenant, page)) AS pages, sum(n)::BIGINT AS records FROM r GROUP BY route
"""

BACKFILL_WINDOW_SQL = """
SELECT 'sales' AS route, count(*) = 0 AS target_empty,
       CASE WHEN count(*) = 0 THEN '2020-01-01' ELSE '2025-12-22' END AS dt_start,
       CASE WHEN count(*) = 0 THEN '2026-01-01' ELSE '2025-12-31' END AS dt_end FROM sell_out
UNION ALL
SELECT 'stocks', count(*) = 0, CASE WHEN count(*) = 0 THEN '2020-01-01' ELSE '2025-12-22' END,
       CASE WHEN count(*) = 0 THEN '2026-01-01' ELSE '2025-12-31' END FROM stock_levels
UNION ALL
SELECT 'docs', count(*) = 0, CASE WHEN count(*) = 0 THEN '2020-01-01' ELSE '2025-12-22' END,
       CASE WHEN count(*) = 0 THEN '2026-01-01' ELSE '2025-12-31' END FROM doc_headers
"""

RAW_PAGE_LANDING_SQL = "SELECT page_id, tenant, route, dt_start, dt_end, page, http_status, fetched_at, body FROM report_pages"


def _value_check_sql(name: str, ddl_type: str) -> str:
    """DuckDB test that a record's value converts exactly to the column type."""
    v, t = f"rec->'{name}'", f"json_type(rec->'{name}')"
    if ddl_type in ("int", "bigint"):
        sql_type = "INTEGER" if ddl_type == "int" else "BIGINT"
        return (
            f"({t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT', 'VARCHAR') "
            f"AND regexp_full_match({v}->>'$', '[+-]?[0-9]+') AND TRY_CAST({v}->>'$' AS {sql_type}) IS NOT NULL))"
        )
    if ddl_type.startswith("decimal"):
        scale = int(ddl_type.split(",")[1].rstrip(")"))
        return (
            f"({t} = 'NULL' OR ({t} IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') "
            f"AND regexp_full_match({v}->>'$', '[+-]?[0-9]+(\\.[0-9]*)?') "
            f"AND length(rtrim(regexp_extract({v}->>'$', '\\.([0-9]*)$', 1), '0')) <= {scale}))"
        )
    return f"({t} NOT IN ('OBJECT', 'ARRAY'))"


def _route_records_sql(route: str) -> str:
    """DuckDB CTEs ``recs`` (every record of the route's 200 responses, page_ids
    once) and ``checked`` (with ``reason``) for a route's declared table."""
    spec = ROUTE_TABLES[route]
    cols = ddl_fields(spec.ddl)
    names = [n for n, _ in cols]
    keys = "[" + ", ".join(f"'{n}'" for n in names) + "]"
    checks = " AND ".join(_value_check_sql(n, t) for n, t in cols)
    not_null = " AND ".join(f"json_type(rec->'{n}') NOT IN ('NULL')" for n in spec.not_null) or "TRUE"
    return f"""
WITH pages AS (
  SELECT DISTINCT page_id, tenant, route, dt_start, dt_end, page, body FROM report_pages
  WHERE http_status = 200 AND route = '{route}'),
arrays AS (
  SELECT page_id, tenant, dt_start, dt_end, page,
         CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON ELSE body::JSON -> 'data' END AS arr
  FROM pages),
recs AS (
  SELECT page_id, tenant, dt_start, dt_end, page, CAST(o AS INTEGER) AS ordinal, arr -> CAST(o AS INTEGER) AS rec
  FROM arrays, unnest(range(CAST(json_array_length(arr) AS BIGINT))) t(o)),
checked AS (
  SELECT *, CASE WHEN NOT list_has_all(json_keys(rec), {keys}) THEN 'missing_key'
                 WHEN NOT list_has_all({keys}, json_keys(rec)) THEN 'extra_key'
                 WHEN NOT ({checks} AND {not_null}) THEN 'bad_value' END AS reason
  FROM recs)
"""


def _converted_sql(route: str) -> str:
    spec = ROUTE_TABLES[route]
    out = []
    for n, t in ddl_fields(spec.ddl):
        out.append(f"CAST(rec->>'{n}' AS {t.upper().replace('INT', 'INTEGER') if t == 'int' else t.upper()}) AS {n}")
    return ", ".join(out)


def _load_sql(route: str) -> str:
    spec = ROUTE_TABLES[route]
    biz = ", ".join(spec.business_columns)
    stamps = (
        "'run-0001' AS tech_executor_run_id, 'act-0001' AS tech_processor_run_id, "
        "TIMESTAMPTZ '2026-01-01 06:00:00+00' AS tech_processing_datetime, "
        "TIMESTAMPTZ '2026-01-01 00:00:00+00' AS tech_business_datetime"
    )
    audit_cols = "tech_executor_run_id, tech_processor_run_id, tech_processing_datetime, tech_business_datetime"
    return _route_records_sql(route) + f""", valid AS (SELECT {_converted_sql(route)} FROM checked WHERE reason IS NULL)
SELECT {biz}, {audit_cols} FROM {spec.name} WHERE day NOT IN (SELECT day FROM valid)
UNION ALL
SELECT {biz}, {stamps} FROM valid
"""


REPORT_QUARANTINE_SQL = _route_records_sql("sales") + "SELECT page_id, ordinal, reason FROM checked WHERE reason IS NOT NULL"
REPORT_LOAD_SALES_SQL = _load_sql("sales")
REPORT_LOAD_STOCKS_SQL = _load_sql("stocks")
REPORT_LOAD_DOCS_SQL = _load_sql("docs")
REPORT_LOAD_RERUN_SQL = REPORT_LOAD_SALES_SQL


def _valid_sql(route: str) -> str:
    return _route_records_sql(route) + f", valid AS (SELECT page_id, ordinal, dt_start, dt_end, {_converted_sql(route)} FROM checked WHERE reason IS NULL)\n"


REPORT_LOAD_HELD_DAYS_SQL = _valid_sql("sales") + """, b AS (SELECT day, count(*) AS batch_rows FROM valid GROUP BY day),
l AS (SELECT day, count(*) AS loaded_rows FROM sell_out GROUP BY day),
m AS (
  SELECT day, count(DISTINCT buyerid) AS missing_buyers
  FROM sell_out s WHERE buyerid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM valid v WHERE v.day = s.day AND v.buyerid = s.buyerid)
  GROUP BY day)
SELECT day, batch_rows, coalesce(loaded_rows, 0) AS loaded_rows, coalesce(missing_buyers, 0) AS missing_buyers, coalesce(missing_buyers, 0) > 0 AS held
FROM b LEFT JOIN l USING (day) LEFT JOIN m USING (day)
"""


_DAY_DATE = "TRY_CAST(substr(day, 1, 10) AS DATE)"

LATE_RECORD_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_valid_sql(r)} SELECT '{r}' AS route, page_id, ordinal, day, dt_start, dt_end FROM valid "
    f"WHERE {_DAY_DATE} < CAST(dt_start AS DATE) OR {_DAY_DATE} > CAST(dt_end AS DATE))"
    for r in DATED_ROUTES
)

DAY_COUNT_RECON_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_valid_sql(r)}, src AS (SELECT day, count(*) AS source_records FROM valid GROUP BY day), "
    f"tgt AS (SELECT day, count(*) AS target_rows FROM {ROUTE_TABLES[r].name} GROUP BY day) "
    f"SELECT '{r}' AS route, src.day, source_records, coalesce(target_rows, 0) AS target_rows, "
    f"source_records - coalesce(target_rows, 0) AS difference FROM src LEFT JOIN tgt USING (day))"
    for r in DATED_ROUTES
)

REPORT_LOAD_REPS_SQL = _route_records_sql("emp") + f""", valid AS (SELECT {_converted_sql("emp")} FROM checked WHERE reason IS NULL)
SELECT *, 'run-0001' AS tech_executor_run_id, 'act-0001' AS tech_processor_run_id,
       TIMESTAMPTZ '2026-01-01 06:00:00+00' AS tech_processing_datetime,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS tech_business_datetime
FROM valid
"""

STAGE_OVERWRITE_SQL = _route_records_sql("stocks") + f""", valid AS (SELECT {_converted_sql("stocks")} FROM checked WHERE reason IS NULL)
SELECT *, 'run-0001' AS tech_executor_run_id, 'act-0001' AS tech_processor_run_id,
       TIMESTAMPTZ '2026-01-01 06:00:00+00' AS tech_processing_datetime,
       TIMESTAMPTZ '2026-01-01 00:00:00+00' AS tech_business_datetime
FROM valid
"""


def _multiset_sql(route: str, keys: list[str], values: list[str]) -> str:
    """One-row multiset comparison of a route's in-window records with the table's
    rows of the run's window, keys matched NULL-safely."""
    table = ROUTE_TABLES[route].name
    cols = ", ".join(keys + values)
    key_t = ", ".join(keys)
    return _valid_sql(route) + f""", src AS (
  SELECT {cols} FROM valid
  WHERE TRY_CAST(substr(day, 1, 10) AS DATE) BETWEEN CAST(dt_start AS DATE) AND CAST(dt_end AS DATE)),
tgt AS (
  SELECT {cols} FROM {table}
  WHERE TRY_CAST(substr(day, 1, 10) AS DATE) BETWEEN DATE '2025-12-22' AND DATE '2025-12-31'),
sg AS (SELECT {cols}, count(*) AS n FROM src GROUP BY ALL),
tg AS (SELECT {cols}, count(*) AS n FROM tgt GROUP BY ALL),
rows_ AS (
  SELECT {", ".join(f"coalesce(sg.{c}, tg.{c}) AS {c}" for c in keys)},
         coalesce(sg.n, 0) AS s, coalesce(tg.n, 0) AS t
  FROM sg FULL JOIN tg ON {" AND ".join(f"sg.{c} IS NOT DISTINCT FROM tg.{c}" for c in keys + values)}),
per_key AS (SELECT {key_t}, sum(s) AS s_rows, sum(t) AS t_rows, bool_or(s <> t) AS mismatch FROM rows_ GROUP BY ALL),
agg AS (
  SELECT CAST(coalesce(sum(s_rows), 0) AS BIGINT) AS source_rows, CAST(coalesce(sum(t_rows), 0) AS BIGINT) AS target_rows,
         count(*) FILTER (WHERE s_rows > 0 AND t_rows = 0) AS source_only_keys,
         count(*) FILTER (WHERE t_rows > 0 AND s_rows = 0) AS target_only_keys,
         count(*) FILTER (WHERE s_rows > 1 OR t_rows > 1) AS duplicate_keys,
         count(*) FILTER (WHERE s_rows > 0 AND t_rows > 0 AND mismatch) AS differing_keys
  FROM per_key)
SELECT *, source_only_keys = 0 AND target_only_keys = 0 AND duplicate_keys = 0 AND differing_keys = 0 AS "match" FROM agg
"""


RECONCILE_SELL_OUT_SQL = _multiset_sql("sales", list(SELL_OUT.key), ["day", "qty", "sum"])
RECONCILE_STOCKS_SQL = _multiset_sql("stocks", list(STOCK_LEVELS.key), ["qty", "sum", "liters", "promoid"])

PARTITION_DIFF_AFTER_LOAD_SQL = (
    "WITH after AS ("
    + REPORT_LOAD_SALES_SQL
    + """),
b AS (SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, sum, count(*) AS n FROM sell_out GROUP BY ALL),
a AS (SELECT day, buyerid, outletref, docref, productid, doctypeid, empref, qty, sum, count(*) AS n FROM after GROUP BY ALL),
j AS (
  SELECT coalesce(b.day, a.day) AS day, coalesce(b.n, 0) AS bn, coalesce(a.n, 0) AS an
  FROM b FULL JOIN a ON b.day = a.day AND b.buyerid IS NOT DISTINCT FROM a.buyerid
   AND b.outletref IS NOT DISTINCT FROM a.outletref AND b.docref IS NOT DISTINCT FROM a.docref
   AND b.productid IS NOT DISTINCT FROM a.productid AND b.doctypeid IS NOT DISTINCT FROM a.doctypeid
   AND b.empref IS NOT DISTINCT FROM a.empref AND b.qty IS NOT DISTINCT FROM a.qty AND b.sum IS NOT DISTINCT FROM a.sum)
SELECT day, CAST(sum(bn) AS BIGINT) AS before_rows, CAST(sum(an) AS BIGINT) AS after_rows, bool_and(bn = an) AS same
FROM j GROUP BY day
"""
)

# The fixed part of the run statistics: records and pages each route delivered.
REPORT_RUN_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT page_id, tenant, route, page, body FROM report_pages WHERE http_status = 200),
q AS (
  SELECT route, tenant, page,
         CASE WHEN json_type(body::JSON) = 'ARRAY' THEN json_array_length(body::JSON)
              ELSE json_array_length(body::JSON -> 'data') END AS n,
         CASE WHEN json_type(body::JSON) = 'OBJECT' THEN CAST(body::JSON ->> 'totalPages' AS INTEGER) END AS total
  FROM p),
t AS (SELECT route, tenant, sum(n) AS n, coalesce(max(total), count(DISTINCT page)) AS pages FROM q GROUP BY ALL)
SELECT 'bronze' AS step, route AS entity_name, CAST(sum(n) AS BIGINT) AS records_count,
       CAST(sum(pages) AS BIGINT) AS pages_count
FROM t GROUP BY route
"""


def _contract_sql(route: str) -> str:
    keys = "[" + ", ".join(f"'{n}'" for n, _ in ddl_fields(ROUTE_TABLES[route].ddl)) + "]"
    return (
        _route_records_sql(route)
        + f""", v AS (
  SELECT unnest(list_filter({keys}, lambda k: NOT list_contains(json_keys(rec), k))) AS "column", 'missing' AS kind FROM recs
  UNION ALL
  SELECT unnest(list_filter(json_keys(rec), lambda k: NOT list_contains({keys}, k))), 'extra' FROM recs)
SELECT '{route}' AS route, "column", kind, count(*) AS records FROM v GROUP BY ALL"""
    )


RECORD_CONTRACT_SQL = "\nUNION ALL\n".join(f"SELECT * FROM ({_contract_sql(r)})" for r in ROUTE_TABLES)

# Records of the pages a sequential reader takes. Record text is the page's JSON
# for the record, so it matches the job's output as JSON values, not as text.
_SEQUENCE_PAGES_SQL = """
WITH p AS (SELECT DISTINCT page_id, tenant, page, body FROM report_pages WHERE http_status = 200 AND route = '{route}'),
e AS (
  SELECT tenant, page, body::JSON AS j,
         CASE WHEN json_type(body::JSON) = 'ARRAY' THEN body::JSON ELSE body::JSON -> 'data' END AS arr,
         TRY_CAST(body::JSON ->> 'currentPage' AS INTEGER) AS cur, TRY_CAST(body::JSON ->> 'totalPages' AS INTEGER) AS tot
  FROM p),
r AS (
  SELECT e.*,
         (SELECT count(*) FROM e b WHERE b.tenant = e.tenant AND b.page < e.page AND {stop}) AS stops_before,
         (SELECT count(DISTINCT page) FROM e b WHERE b.tenant = e.tenant AND b.page < e.page) AS pages_before
  FROM e)
SELECT tenant, page, CAST(o AS INTEGER) AS ordinal, json(arr -> CAST(o AS INTEGER)) AS record
FROM r, unnest(range(CAST(json_array_length(arr) AS BIGINT))) t(o)
WHERE stops_before = 0 AND pages_before = page - 1
"""

PAGED_SCAN_SQL = _SEQUENCE_PAGES_SQL.format(route="sales", stop="b.cur >= b.tot")
PAGED_SCAN_UNTIL_EMPTY_SQL = _SEQUENCE_PAGES_SQL.format(route="docs", stop="json_array_length(b.arr) = 0")
WINDOWED_SCAN_SQL = (
    "SELECT tenant, page, ordinal, json_extract_string(record, '$.day') AS day, record FROM ("
    + PAGED_SCAN_SQL
    + ") s WHERE TRY_CAST(substr(json_extract_string(record, '$.day'), 1, 10) AS DATE) "
    "BETWEEN DATE '2025-12-25' AND DATE '2025-12-27'"
)
