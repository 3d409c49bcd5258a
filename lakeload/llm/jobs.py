"""Jobs that apply the corpus operators to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.llm import (
    bpe,
    fill_in_middle,
    host_rules,
    html_text,
    line_dedup,
    packing,
    quality_classifier,
    similarity_join,
    substring_dedup,
    url_templates,
)
from lakeload.sources.scratch import materialize

#: Documents with a lower quality score are rejected.
MIN_QUALITY = 0.3
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
VOCABULARY = "word_bpe_49k.json"


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fitted_quality_model(spark: SparkSession, docs: DataFrame, sf_dir: str) -> quality_classifier.QualityModel:
    """A quality model fitted on ``docs`` and on the labels that are not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    return quality_classifier.fit_quality_model(docs, labels.select("doc_id", F.col("quality").alias("label")))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    model = fitted_quality_model(spark, docs, sf_dir)
    scored = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return similarity_join.similar_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def unrepeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's lines before and after removing those that earlier documents hold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = line_dedup.drop_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in a training sequence, by its number of tokens."""
    return packing.pack_documents(with_token_counts(spark.read.parquet(f"{sf_dir}/documents.parquet")))


def with_token_counts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the number of tokens of each text."""
    vocabulary = bpe.Vocabulary.read(bpe.vocabulary_file(VOCABULARY))
    return bpe.count_tokens(docs.select("doc_id", "text"), vocabulary)


def rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's measures and the verdict of the quality rules on it and its host."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    measured = materialize(docs.select("doc_id", "source", host_rules.measures(F.col("text")).alias("measures")), "measures")
    judged = host_rules.judge(measured, host_rules.host_rates(measured))
    return judged.select("doc_id", "measures.*", "base_failed", "kept")


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every text's tokens, and the digest of what they decode to."""
    vocabulary = bpe.Vocabulary.read(bpe.vocabulary_file(VOCABULARY))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return bpe.encode_texts(docs, vocabulary, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed, by rule or by the template of its path."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return url_templates.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "template")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet")
    found = pages.select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def fill_in_middle_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's rearranged text for learning to fill in a middle, as a digest, and
    that of the text restored from it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle.rearrange(docs).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restored("output", "form"), 256).alias("restored_sha256"),
    )


def unrepeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's words before and after removing passages that begin earlier elsewhere."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    kept = substring_dedup.drop_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
