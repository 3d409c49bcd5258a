"""Jobs about shops, each taking (spark, tables_dir): which of them are listed twice, and
which of them a distributor wins and loses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeload.functions.text import strip_ws
from lakeload.operators.components import connected_components
from lakeload.plans.mart_jobs import SALE
from lakeload.plans.report_jobs import read_loaded
from lakeload.sources.pages import day_date


def _stated(column: str) -> Column:
    """Stripped text; NULL where it is empty or ``-``, which stand for no value."""
    text = strip_ws(F.col(column))
    return F.when(~text.isin("", "-"), text)


def same_shop_groups(outlets: DataFrame) -> DataFrame:
    """``outletref``, ``shop`` and ``outlets`` for every reference whose shop has several.

    Outlets are one shop when they share a reference, or address, city and tax number, or
    are joined by a chain of such outlets. Each outlet is linked with the values it holds
    instead of with other outlets, so a value that many of them share costs one link each.
    """
    own, other = _stated("outletref"), _stated("outletuniqueref")
    place = [F.lower(_stated(c)) for c in ("outletaddress", "city", "edrpou")]
    # A missing part makes the whole place NULL. References and places never look alike.
    place = F.when(place[0].isNotNull() & place[1].isNotNull() & place[2].isNotNull(), F.concat(F.lit("place "), F.to_json(F.array(*place))))

    def reference(text: Column) -> Column:
        return F.concat(F.lit("ref "), text)

    held = outlets.select(own.alias("ref"), F.explode(F.array(reference(other), place)).alias("b")).dropna()
    nodes = connected_components(held.select(reference(F.col("ref")).alias("a"), "b"))
    refs = outlets.select(own.alias("outletref")).dropna().distinct()
    named = refs.join(nodes, reference(F.col("outletref")) == F.col("node")).select("outletref", "component")
    shops = named.groupBy("component").agg(F.min("outletref").alias("shop"), F.count("*").alias("outlets")).filter("outlets > 1")
    return named.join(shops, "component").select("outletref", "shop", "outlets")


def outlet_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlet references of the export that name a shop listed under others, too."""
    return same_shop_groups(spark.read.parquet(f"{tables_dir}/outlet_extract.parquet"))


def monthly_churn(lines: DataFrame) -> DataFrame:
    """Active, new, returned and lost outlets of every distributor and month.

    ``lines`` are sales with ``buyerid``, ``outletref`` and ``day``. Each outlet has one row
    a month by the time its months are put in order, and says itself in which month it is lost.
    """
    date = day_date(F.col("day"))
    active = lines.select("buyerid", "outletref", (F.year(date) * 12 + F.month(date) - 1).alias("month")).dropna().distinct()
    months = Window.partitionBy("buyerid", "outletref").orderBy("month")
    active = active.withColumns({"before": F.lag("month").over(months), "after": F.lead("month").over(months)})
    back = F.col("before") < F.col("month") - 1
    bought = F.struct(
        F.col("month"),
        F.lit(1).alias("active"),
        F.col("before").isNull().cast("int").alias("new"),
        F.coalesce(back, F.lit(False)).cast("int").alias("returned"),
        F.lit(0).alias("lost"),
    )
    missed = F.struct((F.col("month") + 1).alias("month"), F.lit(0).alias("active"), F.lit(0).alias("new"), F.lit(0).alias("returned"), F.lit(1).alias("lost"))
    stays = F.coalesce(F.col("after") == F.col("month") + 1, F.lit(False))
    events = active.select("buyerid", F.inline(F.when(stays, F.array(bought)).otherwise(F.array(bought, missed))))
    totals = events.groupBy("buyerid", "month").agg(*[F.sum(c).alias(f"{c}_outlets") for c in ("active", "new", "returned", "lost")])
    # Whoever bought in the latest month of all is not lost yet.
    latest = active.agg(F.max("month")).scalar()
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return totals.filter(F.col("month") <= latest).withColumn("month", name)


def outlet_churn_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many outlets bought from each distributor in each month, were new, came back or were lost."""
    return monthly_churn(read_loaded(spark, tables_dir, "sell_out").filter(F.col("doctypeid") == SALE))


# -- reference SQL (DuckDB), over views named like the tables ------------------------


def _stated_sql(column: str) -> str:
    space = r"[\s\v\p{Z}\x{85}\x{FEFF}]+"
    return f"nullif(nullif(regexp_replace({column}, '^{space}|{space}$', '', 'g'), ''), '-')"


OUTLET_DUPLICATES_SQL = f"""
WITH RECURSIVE o AS (
  SELECT {_stated_sql("outletref")} AS ref, {_stated_sql("outletuniqueref")} AS other, lower({_stated_sql("outletaddress")}) AS address,
         lower({_stated_sql("city")}) AS city, lower({_stated_sql("edrpou")}) AS edrpou
  FROM outlet_extract),
v AS (SELECT DISTINCT ref, unnest([ref, other]) AS held FROM o WHERE ref IS NOT NULL),
pairs AS (
  SELECT a.ref AS a, b.ref AS b FROM v a JOIN v b USING (held)
  UNION SELECT a.ref, b.ref FROM o a JOIN o b USING (address, city, edrpou) WHERE a.ref IS NOT NULL AND b.ref IS NOT NULL),
reached AS (SELECT a, b FROM pairs UNION SELECT r.a, p.b FROM reached r JOIN pairs p ON r.b = p.a)
SELECT a AS outletref, min(b) AS shop, count(*) AS outlets FROM reached GROUP BY a HAVING count(*) > 1
"""

OUTLET_CHURN_MONTHLY_SQL = """
WITH a AS (
  SELECT DISTINCT buyerid, outletref, CAST(date_trunc('month', TRY_CAST(substr(day, 1, 10) AS DATE)) AS DATE) AS m FROM sell_out
  WHERE doctypeid = 1 AND buyerid IS NOT NULL AND outletref IS NOT NULL AND TRY_CAST(substr(day, 1, 10) AS DATE) IS NOT NULL),
f AS (SELECT buyerid, outletref, min(m) AS first FROM a GROUP BY ALL),
b AS (SELECT buyerid, outletref, CAST(m + INTERVAL 1 MONTH AS DATE) AS m FROM a),
e AS (
  SELECT buyerid, m, 1 AS active, CAST(m = first AS INTEGER) AS new, CAST(m > first AND b.m IS NULL AS INTEGER) AS returned, 0 AS lost
  FROM a JOIN f USING (buyerid, outletref) LEFT JOIN b USING (buyerid, outletref, m)
  UNION ALL SELECT buyerid, m, 0, 0, 0, 1 FROM b ANTI JOIN a USING (buyerid, outletref, m) WHERE m <= (SELECT max(m) FROM a))
SELECT buyerid, strftime(m, '%Y-%m') AS month, CAST(sum(active) AS BIGINT) AS active_outlets, CAST(sum(new) AS BIGINT) AS new_outlets,
       CAST(sum(returned) AS BIGINT) AS returned_outlets, CAST(sum(lost) AS BIGINT) AS lost_outlets
FROM e GROUP BY ALL
"""
