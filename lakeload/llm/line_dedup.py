"""Removal of lines that an earlier document already holds.

A line's key is the line without ASCII white space at its ends and with A-Z in lower
case. A key of at least ``MIN_CHARS`` characters keeps its lines only in the document
with the smallest id; every other document loses them. A document's own repeats of a
line that it may keep stay.

Keys travel as hashes. They are range-partitioned, sorted by document and position,
and a window streams over each key to find its first document. Documents are dealt
into stripes, and each stripe finds its own first document before stripes are
compared, so a key that fills a third of the corpus is spread over many tasks. The
result is a bitmap for each document that loses lines, not text.

A null text counts as empty: one empty line. Rows without an id come after all
others and count as one document. Rows that share an id count as one document too,
but each distinct text has its own bitmap.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_CHARS = 10
STRIPES = 256
WHITE_SPACE = " \t\n\v\f\r"
_LAST = (1 << 63) - 1


def line_key(line: Column) -> Column:
    return F.translate(F.btrim(line, F.lit(WHITE_SPACE)), string.ascii_uppercase, string.ascii_lowercase)


def _identified(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Add the document's place in the order and a hash telling its texts apart."""
    return docs.withColumns({"_doc": F.coalesce(F.col(doc_id).cast("long"), F.lit(_LAST)), "_copy": F.xxhash64(text)})


def keep_bitmaps(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document text that loses lines.

    ``keep`` lists words of 64 lines in order, each with its number and a bit for
    every line, set if the line stays. Words that lose nothing are left out.
    """
    lines = _identified(docs, doc_id, text).select("_doc", "_copy", F.posexplode(F.split(text, "\n")).alias("line", "value"))
    keys = (
        lines.withColumn("key", line_key(F.col("value")))
        .filter(F.char_length("key") >= MIN_CHARS)
        .select(
            F.xxhash64("key").alias("high"),
            F.xxhash64(F.lit(1), "key").alias("low"),
            F.pmod(F.xxhash64("_doc"), F.lit(STRIPES)).alias("stripe"),
            "_doc",
            "_copy",
            "line",
        )
    )
    in_stripe = Window.partitionBy("high", "low", "stripe").orderBy("_doc", "line")
    firsts = keys.repartitionByRange("high", "low", "stripe").withColumn("first", F.first("_doc").over(in_stripe))
    # Only a stripe's first document can be the first of all; the others stay spread by stripe.
    leads = F.when(F.col("_doc") == F.col("first"), -1).otherwise(F.col("stripe"))
    across = Window.partitionBy("high", "low", "leads")
    dropped = firsts.withColumn("leads", leads).withColumn("first", F.min("first").over(across))
    return (
        dropped.filter((F.col("leads") >= 0) | (F.col("_doc") > F.col("first")))
        .groupBy("_doc", "_copy", F.expr("line div 64").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, line % 64)")).alias("lost"))
        .groupBy("_doc", "_copy")
        .agg(
            F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("lost").alias("bits")))).alias("keep"),
            F.sum(F.bit_count("lost")).cast("long").alias("n_dropped"),
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with ``text`` reduced to the kept lines, and with ``n_lines`` (before)
    and ``n_dropped``; columns of these two names are replaced, others stay."""
    whole = F.coalesce(F.col(text), F.lit(""))
    joined = (
        _identified(docs, doc_id, text)
        .join(bitmaps.select("_doc", "_copy", F.col("keep").alias("_keep"), F.col("n_dropped").alias("_lost")), ["_doc", "_copy"], "left")
        .withColumn("_lines", F.split(whole, "\n"))
    )
    lost = F.flatten(
        F.transform(
            "_keep",
            lambda word: F.filter(
                F.sequence(word["word"] * 64, word["word"] * 64 + 63), lambda line: F.getbit(word["bits"], (line % 64).cast("int")) == 0
            ),
        )
    )
    count = F.size("_lines")
    kept = F.array_except(F.sequence(F.lit(0).cast("long"), (count - 1).cast("long")), lost)
    rest = F.array_join(F.transform(kept, lambda line: F.get("_lines", line.cast("int"))), "\n")
    return joined.withColumns(
        {
            "n_lines": count.cast("long"),
            "n_dropped": F.coalesce("_lost", F.lit(0)).cast("long"),
            text: F.when(F.col("_keep").isNull(), whole).otherwise(rest),
        }
    ).drop("_doc", "_copy", "_keep", "_lost", "_lines")


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the lines that an earlier document holds."""
    return apply_bitmaps(docs, keep_bitmaps(docs, doc_id, text), doc_id, text)
