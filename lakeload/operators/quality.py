"""Data-quality reports: key problems, repeated lines, dangling references and
approximate counts. All are grouped aggregations that combine map-side."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeload.functions.fingerprint import fingerprint, framed
from lakeload.sources.scratch import materialize

#: Hashes of repeated lines are broadcast up to this many; beyond, the lines are shuffled to them.
BROADCAST_HASHES = 1_000_000
#: Lines that one task counts, on average.
TASK_LINES = 500_000


def key_quality(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: records, exact_repeats (rows minus distinct rows), null_keys,
    conflicting_keys (non-NULL keys seen with two or more distinct rows) and
    distinct_keys (distinct non-NULL keys)."""
    keys = list(keys)
    null_key = F.lit(False)
    for k in keys:
        null_key = null_key | F.col(f"`{k}`").isNull()
    rows = df.select(framed(df, keys).alias("_k"), fingerprint(df, df.columns).alias("_fp"), null_key.alias("_nk"))
    distinct_rows = rows.groupBy("_k", "_fp", "_nk").agg(F.count("*").alias("n"))
    per_key = distinct_rows.groupBy("_k", "_nk").agg(F.count("*").alias("variants"), F.sum("n").alias("rows"))
    return per_key.agg(
        F.sum("rows").cast("bigint").alias("records"),
        (F.sum("rows") - F.sum("variants")).cast("bigint").alias("exact_repeats"),
        F.coalesce(F.sum(F.when(F.col("_nk"), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(~F.col("_nk") & (F.col("variants") > 1), 1)).cast("bigint").alias("conflicting_keys"),
        F.count(F.when(~F.col("_nk"), 1)).cast("bigint").alias("distinct_keys"),
    ).select(
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("exact_repeats", F.lit(0)).cast("bigint").alias("exact_repeats"),
        "null_keys",
        "conflicting_keys",
        "distinct_keys",
    )


def repeated_lines(df: DataFrame, compare: Sequence[str], show: Sequence[str]) -> DataFrame:
    """Distinct lines (compared on ``compare``, NULL equal to NULL) occurring more
    than once: the ``show`` columns and ``copies``.

    Lines are counted by a hash first, and only those whose hash repeats are grouped on all
    their values. Tasks grow in number with the lines, so that what one holds does not grow.
    """
    hashed = df.withColumn("_hash", F.xxhash64(*[F.col(f"`{c}`") for c in compare]))
    tasks = df.count() // TASK_LINES + 1
    counted = hashed.select("_hash").repartition(tasks, "_hash").groupBy("_hash").agg(F.count("*").alias("n"))
    repeated = materialize(counted.where("n > 1").select("_hash"), "repeated-hashes")
    if repeated.limit(BROADCAST_HASHES + 1).count() <= BROADCAST_HASHES:
        found = hashed.join(F.broadcast(repeated), "_hash", "left_semi")
    else:
        found = hashed.repartition(tasks, "_hash").join(repeated.hint("shuffle_hash"), "_hash", "left_semi")
    grouped = found.groupBy("_hash", *[F.col(f"`{c}`") for c in compare]).agg(F.count("*").alias("copies"))
    return grouped.where(F.col("copies") > 1).select(*[F.col(f"`{c}`") for c in show], "copies")


def dangling_references(lines: DataFrame, references: dict[str, DataFrame]) -> DataFrame:
    """Per reference column of ``lines``: lines where it is NULL and lines whose
    non-NULL value has no row in the referenced table; 0 for both without lines.

    ``references`` maps a column of ``lines`` to a one-column frame of the
    referenced keys. The lines are scanned once: each referencing value is
    counted per column (combined map-side), and only those distinct values are
    joined with the referenced keys, never the lines themselves.
    """
    names = list(references)
    pairs = F.array(*[F.struct(F.lit(n).alias("reference"), F.col(f"`{n}`").cast("string").alias("value")) for n in names])
    counted = lines.select(F.inline(pairs)).groupBy("reference", "value").agg(F.count("*").alias("lines"))
    keys = None
    for n, ref in references.items():
        k = ref.select(F.lit(n).alias("reference"), F.col(ref.columns[0]).cast("string").alias("value")).distinct()
        keys = k if keys is None else keys.unionByName(k)
    found = counted.join(keys.withColumn("_found", F.lit(True)), on=["reference", "value"], how="left")
    counts = found.groupBy("reference").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("lines"))).alias("null_lines"),
        F.sum(F.when(F.col("value").isNotNull() & F.col("_found").isNull(), F.col("lines"))).alias("missing_lines"),
    )
    every = lines.sparkSession.createDataFrame([(n,) for n in names], "reference string")
    return every.join(counts, "reference", "left").fillna(0, ["null_lines", "missing_lines"])


def distinct_per_group(df: DataFrame, group: str, counted: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """Per value of ``group``: exact line count and HyperLogLog++ estimates of the
    distinct non-NULL values of each column in ``counted`` (output name -> column)."""
    return df.groupBy(group).agg(
        F.count("*").alias("lines"),
        *[F.approx_count_distinct(F.col(c), rsd).cast("bigint").alias(name) for name, c in counted.items()],
    )
