"""Jobs about the pages of shops on the web, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def url_template(url: Column) -> Column:
    """Host and path of a web address with every number as ``#``; NULL without a host."""
    parts = r"(?i)^https?://([^/?#]+)([^?#]*)"
    path = F.regexp_replace(F.regexp_extract(url, parts, 2), "[0-9]+", "#")
    host = F.lower(F.regexp_extract(url, parts, 1))
    return F.when(host != "", F.concat(host, F.when(path == "", F.lit("/")).otherwise(path)))


def url_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A label for every page: its own, or that of most judged pages of its template.

    Judgements are counted by template before they are joined back, so that a template
    with a large share of all pages has one row on that side.
    """
    own = F.when(F.col("allowed").isin(0, 1), F.col("allowed"))
    pages = spark.read.parquet(f"{tables_dir}/page_labels.parquet")
    pages = pages.select("page_id", url_template(F.col("url")).alias("template"), own.alias("own"))
    judged = pages.dropna(subset=["template", "own"]).groupBy("template")
    judged = judged.agg(F.count_if(F.col("own") == 1).alias("allowed"), F.count_if(F.col("own") == 0).alias("rejected"))
    counts = [F.coalesce(c, F.lit(0)).alias(f"{c}_pages") for c in ("allowed", "rejected")]
    labelled = pages.join(judged, "template", "left").select("page_id", "template", "own", *counts)
    most = F.when(F.col("allowed_pages") > F.col("rejected_pages"), 1).when(F.col("allowed_pages") < F.col("rejected_pages"), 0)
    return labelled.select("page_id", "template", "allowed_pages", "rejected_pages", F.coalesce("own", most).alias("label"))


# -- reference SQL (DuckDB), over views named like the tables ------------------------

URL_LABELS_SQL = """
WITH p AS (
  SELECT page_id, CASE WHEN allowed IN (0, 1) THEN allowed END AS own,
         CASE WHEN regexp_matches(url, '^(?i:https?)://[^/?#]') THEN split_part(split_part(substr(url, strpos(url, '://') + 3), '?', 1), '#', 1) END AS rest
  FROM page_labels),
t AS (
  SELECT page_id, own, lower(split_part(rest, '/', 1)) || CASE WHEN strpos(rest, '/') = 0 THEN '/'
         ELSE regexp_replace(substr(rest, strpos(rest, '/')), '[0-9]+', '#', 'g') END AS template
  FROM p),
c AS (
  SELECT page_id, template, own,
         CASE WHEN template IS NULL THEN 0 ELSE count(*) FILTER (own = 1) OVER (PARTITION BY template) END AS allowed_pages,
         CASE WHEN template IS NULL THEN 0 ELSE count(*) FILTER (own = 0) OVER (PARTITION BY template) END AS rejected_pages
  FROM t)
SELECT page_id, template, allowed_pages, rejected_pages,
       coalesce(own, CASE WHEN allowed_pages > rejected_pages THEN 1 WHEN allowed_pages < rejected_pages THEN 0 END) AS label
FROM c
"""
