"""From raw documents to packed training sequences.

Each stage works on what the one before it kept, which is written as a table first.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import host_rules, jobs, line_dedup, packing, similarity_join
from lakeload.llm.tables import BATCH_ROWS as BATCH_ROWS
from lakeload.llm.tables import BATCH_SETTING as BATCH_SETTING
from lakeload.llm.tables import small_batches
from lakeload.sources.scratch import materialize


def whole_row(docs: DataFrame) -> Column:
    """All columns as one, which keeps them apart from those that an operator adds."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    with small_batches(spark):
        model = jobs.fitted_quality_model(spark, docs, sf_dir)
        return materialize(docs.filter(model.score(F.col("text")) >= jobs.MIN_QUALITY), "good-quality")


def keep_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    measured = docs.select(whole_row(docs), "source", host_rules.measures(F.col("text")).alias("measures"))
    with small_batches(spark):
        kept = host_rules.judge(measured, host_rules.host_rates(measured)).filter("kept")
        return materialize(kept.select("_row.*"), "kept-by-rules")


def keep_first_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; those left empty go."""
    kept = line_dedup.drop_repeated_lines(docs.select(whole_row(docs.drop("text")), "doc_id", "text")).filter("n_dropped = 0 or trim(text) <> ''")
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return kept.select(*[changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])


def row_key(doc_id: Column, text: Column) -> Column:
    """Text that tells rows apart by id and text, and sorts like the ids, null ids last."""
    number = F.lpad(F.hex(doc_id.cast("long").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(F.coalesce(number, F.lit("null")), F.lit("-"), F.lpad(F.hex(F.xxhash64(text)), 16, "0"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near copies.

    Of several texts with that id one stays, and of repeated rows the first that is found.
    """
    keyed = docs.withColumn("_key", row_key(F.col("doc_id"), F.col("text")))
    groups = materialize(similarity_join.similar_groups(keyed, "_key").withColumnRenamed("doc_id", "_key"), "similar-groups")
    kept = keyed.join(groups.filter("_key <> component_id").select("_key"), "_key", "left_anti")
    repeated = groups.filter("n_shingles > 0 and _key = component_id").groupBy("_key").count().filter("count > 1").select("_key")
    once = kept.join(repeated, "_key", "left_anti").unionByName(kept.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return once.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's place in a training sequence."""
    return packing.pack_documents(jobs.with_token_counts(docs))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("line dedup", keep_first_lines),
    ("near duplicates", keep_one_of_similar),
    ("packing", pack),
]

#: Stages that return a written table.
WRITTEN = (keep_good_quality, keep_by_rules)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stage(spark, docs, sf_dir)
        if stage not in WRITTEN:
            docs = materialize(docs, name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
