"""Reporting tables made from the loaded facts, each job taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.plans.report_jobs import read_loaded
from lakeload.sources.pages import day_date
from lakeload.specs import DATED_ROUTES, ROUTE_TABLES

#: Document types that count towards the rate of sale, and the days it is taken over.
SALE, RETURN, COVER_DAYS = 1, 2, 28


def sales_monthly_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales lines and totals by month, distributor channel, brand and document type.

    Lines are added up by distributor and product before the dimensions are joined, so
    the joins and the second grouping see few rows. A line without a matching
    distributor or product stays in, with that attribute NULL.
    """
    totals = [F.sum("lines").alias("lines"), F.sum("qty").alias("qty"), F.sum("sum").cast("decimal(38,3)").alias("sum")]
    lines = read_loaded(spark, tables_dir, "sell_out").select(
        F.substring("day", 1, 7).alias("month"), "buyerid", "productid", "doctypeid", F.lit(1).alias("lines"), "qty", "sum"
    )
    channels = read_loaded(spark, tables_dir, "distributors").select("buyerid", "channel")
    brands = read_loaded(spark, tables_dir, "products").select("productid", "brand")
    return (
        lines.groupBy("month", "buyerid", "productid", "doctypeid")
        .agg(*totals)
        .join(channels, "buyerid", "left")
        .join(brands, "productid", "left")
        .groupBy("month", "channel", "brand", "doctypeid")
        .agg(*totals)
    )


def distributor_missing_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken stretches of days that a distributor did not report, by route.

    Days are expected from a distributor's first report to the latest one of anybody on
    that route. Each (route, distributor) has at most one row per calendar day by the
    time its days are put in order.
    """
    reported = None
    for route in DATED_ROUTES:
        days = read_loaded(spark, tables_dir, ROUTE_TABLES[route].name).select(
            F.lit(route).alias("route"), "buyerid", day_date(F.col("day")).alias("date")
        )
        reported = days if reported is None else reported.unionByName(days)
    reported = reported.dropna().distinct()
    latest = reported.groupBy("route").agg(F.max("date").alias("latest"))
    following = F.lead("date").over(Window.partitionBy("route", "buyerid").orderBy("date"))
    gaps = reported.withColumn("next", following).join(latest, "route")
    start = F.date_add("date", 1)
    end = F.coalesce(F.date_sub("next", 1), "latest")
    return gaps.where(start <= end).select(
        "route",
        "buyerid",
        start.cast("string").alias("dt_start"),
        end.cast("string").alias("dt_end"),
        (F.datediff(end, start) + 1).cast("bigint").alias("days"),
    )


def stock_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stock last reported for each distributor and product, and the days it lasts.

    The rate of sale is that of the ``COVER_DAYS`` days that end with the report, returns
    taken off. Both tables are added up by day first, so the join sees at most one row for
    each pair and day.
    """

    def by_day(table: str, *doctypes: int) -> DataFrame:
        rows = read_loaded(spark, tables_dir, table)
        if doctypes:
            rows = rows.filter(F.col("doctypeid").isin(*doctypes))
        rows = rows.select("buyerid", "productid", day_date(F.col("day")).alias("date"), "qty").dropna(subset=["buyerid", "productid", "date"])
        return rows.groupBy("buyerid", "productid", "date").agg(F.sum("qty").alias("qty"))

    pair = ["buyerid", "productid"]
    latest = by_day("stock_levels").groupBy(*pair).agg(F.max(F.struct("date", "qty")).alias("stock"))
    sold = by_day("sell_out", SALE, RETURN).withColumnRenamed("qty", "sold")
    recent = F.col("date").between(F.date_sub("stock.date", COVER_DAYS - 1), F.col("stock.date"))
    covered = latest.join(sold, pair, "left").groupBy(*pair).agg(
        F.first("stock").alias("stock"), F.coalesce(F.sum(F.when(recent, F.col("sold"))), F.lit(0)).alias("sold_qty")
    )
    return covered.select(
        *pair,
        F.col("stock.date").cast("string").alias("stock_date"),
        F.col("stock.qty").alias("stock_qty"),
        "sold_qty",
        F.when(F.col("sold_qty") > 0, F.col("stock.qty") * COVER_DAYS / F.col("sold_qty")).alias("cover_days"),
    )


# -- reference SQL (DuckDB), over views named like the tables ------------------------

SALES_MONTHLY_MART_SQL = """
SELECT substr(s.day, 1, 7) AS month, d.channel, p.brand, s.doctypeid, count(*) AS lines,
       CAST(sum(s.qty) AS BIGINT) AS qty, CAST(sum(s.sum) AS DECIMAL(38, 3)) AS sum
FROM sell_out s LEFT JOIN distributors d ON s.buyerid = d.buyerid LEFT JOIN products p ON s.productid = p.productid
GROUP BY ALL
"""

DISTRIBUTOR_MISSING_DAYS_SQL = """
WITH r AS (
  SELECT 'sales' AS route, buyerid, TRY_CAST(substr(day, 1, 10) AS DATE) AS d FROM sell_out
  UNION SELECT 'stocks', buyerid, TRY_CAST(substr(day, 1, 10) AS DATE) FROM stock_levels
  UNION SELECT 'docs', buyerid, TRY_CAST(substr(day, 1, 10) AS DATE) FROM doc_headers),
v AS (SELECT * FROM r WHERE buyerid IS NOT NULL AND d IS NOT NULL),
f AS (SELECT route, buyerid, min(d) AS earliest FROM v GROUP BY ALL),
l AS (SELECT route, max(d) AS latest FROM v GROUP BY ALL),
e AS (
  SELECT route, buyerid, CAST(unnest(generate_series(earliest, latest, INTERVAL 1 DAY)) AS DATE) AS d
  FROM f JOIN l USING (route)),
m AS (
  SELECT *, d - CAST(row_number() OVER (PARTITION BY route, buyerid ORDER BY d) AS INTEGER) AS stretch
  FROM e ANTI JOIN v USING (route, buyerid, d))
SELECT route, buyerid, CAST(min(d) AS VARCHAR) AS dt_start, CAST(max(d) AS VARCHAR) AS dt_end, count(*) AS days
FROM m GROUP BY route, buyerid, stretch
"""

STOCK_COVER_SQL = """
WITH k AS (
  SELECT buyerid, productid, TRY_CAST(substr(day, 1, 10) AS DATE) AS d, qty FROM stock_levels
  WHERE buyerid IS NOT NULL AND productid IS NOT NULL AND TRY_CAST(substr(day, 1, 10) AS DATE) IS NOT NULL),
l AS (SELECT buyerid, productid, max(d) AS d FROM k GROUP BY ALL),
q AS (SELECT buyerid, productid, d, CAST(sum(qty) AS BIGINT) AS stock_qty FROM k JOIN l USING (buyerid, productid, d) GROUP BY ALL),
r AS (
  SELECT q.*, coalesce((
    SELECT CAST(sum(s.qty) AS BIGINT) FROM sell_out s
    WHERE s.buyerid = q.buyerid AND s.productid = q.productid AND s.doctypeid IN (1, 2)
      AND TRY_CAST(substr(s.day, 1, 10) AS DATE) > q.d - 28 AND TRY_CAST(substr(s.day, 1, 10) AS DATE) <= q.d), 0) AS sold_qty
  FROM q)
SELECT buyerid, productid, CAST(d AS VARCHAR) AS stock_date, stock_qty, sold_qty,
       CASE WHEN sold_qty > 0 THEN CAST(stock_qty * 28 AS DOUBLE) / sold_qty END AS cover_days
FROM r
"""
