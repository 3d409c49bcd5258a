"""Snapshot loads that rewrite only the parts of a large table that changed.

The current table is partitioned by ``tech_bucket``, a hash of the key. Each side first
gives a digest per bucket: the number of rows and sums of row hashes, which do not depend on
order. Where both agree, nothing changed, and the bucket is neither shuffled nor written.
Only the rows of the other buckets are compared, archived and replaced. So the cost of a
load follows the number of changed buckets, plus one pass over the table.

Buckets are replaced one by one. When a load stops on the way, a retry finds the finished
ones equal to the snapshot and goes on with the rest; old images were archived before.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeload.operators import audit
from lakeload.operators.changes import DELETE, INSERT, OUT_OF_SCOPE, QUARANTINED, UNCHANGED, UPDATE, PreparedSnapshot, plan_changes
from lakeload.operators.scope import in_scope
from lakeload.plans.snapshot_load import SnapshotEntity, SnapshotLoad, SnapshotOutcome
from lakeload.sources import tables
from lakeload.specs import RunContext

BUCKET = "tech_bucket"
BUCKETS = 256


def bucket_of(keys: list[str] | tuple[str, ...], buckets: int) -> Column:
    """The bucket of a row: a hash of its key's text."""
    return F.pmod(F.xxhash64(*[F.col(f"`{k}`").cast("string") for k in keys]), F.lit(buckets)).cast("int")


def _digest(values: list[Column]) -> list[Column]:
    """Aggregates that are equal for equal sets of rows: two sums of independent row hashes."""
    told_apart = [part for value in values for part in (value, value.isNull())]
    return [F.sum(F.xxhash64(F.lit(seed), *told_apart).cast("decimal(20,0)")).alias(f"digest{seed}") for seed in (1, 2)]


class BucketedSnapshotLoad(SnapshotLoad):
    """A snapshot load into a table partitioned by key bucket; see the module docstring.

    The number of buckets is fixed when the table is first written.
    """

    def __init__(self, spark: SparkSession, entity: SnapshotEntity, run: RunContext, buckets: int = BUCKETS):
        super().__init__(spark, entity, run)
        self.buckets = buckets
        self.rewritten: list[int] = []

    def current(self) -> DataFrame | None:
        found = super().current()
        return found.withColumn(BUCKET, F.col(BUCKET).cast("int")) if found is not None and BUCKET in found.columns else found

    def compared_columns(self, current: DataFrame) -> list[str]:
        if self.entity.compare == "tracking":
            return [*self.entity.keys, self.entity.tracking_column]
        return audit.business_columns(current)

    def bucket_differences(self, prepared: PreparedSnapshot, current: DataFrame) -> tuple[list[int], dict[str, int]]:
        """Buckets to compare row by row, and the number of rows by kind in all others.

        At most one row per bucket reaches Spark's driver.
        """
        columns = self.compared_columns(current.drop(BUCKET))
        scoped = in_scope(self.entity.scope)
        row = F.col("_row")
        sent = prepared.keyed.withColumn(BUCKET, bucket_of(self.entity.keys, self.buckets))
        refused = F.col("_conflict") | ~F.col("_in_scope")
        theirs = sent.groupBy(BUCKET).agg(F.count("*").alias("sent"), F.max(refused).alias("refused"), *_digest([row[c] for c in columns]))
        held = current.groupBy(BUCKET).agg(F.count("*").alias("rows"), F.count(F.when(~scoped, 1)).alias("outside"))
        ours = current.where(scoped).groupBy(BUCKET).agg(F.count("*").alias("kept"), *[c.alias(f"own{k}") for k, c in enumerate(_digest([F.col(f"`{c}`") for c in columns]), 1)])
        changed, totals = [], {UNCHANGED: 0, OUT_OF_SCOPE: 0}
        for r in theirs.join(held, BUCKET, "full_outer").join(ours, BUCKET, "left").collect():
            if r["refused"] or r["sent"] != r["kept"] or (r["digest1"], r["digest2"]) != (r["own1"], r["own2"]):
                if r["sent"] or r["kept"]:
                    changed.append(r[BUCKET])
                    continue
            totals[UNCHANGED] += r["kept"] or 0
            totals[OUT_OF_SCOPE] += r["outside"] or 0
        return sorted(changed), totals

    def replace_buckets(self, rows: DataFrame, changed: list[int]) -> None:
        """Replace the changed buckets; one that has become empty gets a file without rows."""
        placed = rows.withColumn(BUCKET, bucket_of(self.entity.keys, self.buckets))
        filled = {r[BUCKET] for r in placed.select(BUCKET).distinct().collect()}
        if filled:
            tables.overwrite_partitions(placed, self.entity.current_path, [BUCKET])
        for bucket in sorted(set(changed) - filled):
            rows.limit(0).coalesce(1).write.mode("overwrite").parquet(f"{self.entity.current_path}/{BUCKET}={bucket}")

    def create(self, rows: DataFrame) -> None:
        """Write the first version of the table, or bring an unpartitioned one into this form."""
        placed = rows.withColumn(BUCKET, bucket_of(self.entity.keys, self.buckets))
        tables.replace_by_swap(self.spark, placed, self.entity.current_path, [BUCKET])

    def run(self, snapshot: DataFrame) -> SnapshotOutcome:
        current = self.current()
        if current is None:
            outcome = super().run(snapshot)
            self.create(self.spark.read.parquet(self.entity.current_path))
            return outcome
        if BUCKET not in current.columns:
            self.create(current)
            current = self.current()
        plain = current.drop(BUCKET)
        prepared, typed = self.prepare(self.stage(snapshot), plain)
        self.write_quarantine(typed, prepared, plain)
        added = set(prepared.columns) - set(plain.columns)
        if added:
            # Every surviving row gains a column, so every bucket is rewritten.
            changed, counts = list(range(self.buckets)), {}
        else:
            prepared = replace(prepared, keyed=prepared.keyed.persist())
            changed, counts = self.bucket_differences(prepared, current)
        self.rewritten = changed
        if changed:
            chosen = bucket_of(self.entity.keys, self.buckets).isin(changed)
            part = replace(prepared, keyed=prepared.keyed.where(chosen))
            rows = current.where(F.col(BUCKET).isin(changed)).drop(BUCKET)
            e = self.entity
            self.plan = plan_changes(rows, part, e.keys, self.run_ctx, compare=e.compare, tracking_column=e.tracking_column, scope=e.scope).persist()
            for r in self.plan.joined.groupBy("change").count().collect():
                counts[r["change"]] = counts.get(r["change"], 0) + r["count"]
            self.archive()
            if any(counts.get(kind) for kind in (INSERT, UPDATE, DELETE)):
                self.replace_buckets(self.plan.new_current(), changed)
            self.plan.unpersist()
        if not added:
            prepared.keyed.unpersist()
        if prepared.null_key_rows.take(1):
            counts[QUARANTINED] = counts.get(QUARANTINED, 0) + 1
        return self._outcome(counts, first_load=False)


def current_rows(spark: SparkSession, entity: SnapshotEntity) -> DataFrame:
    """The table without its bucket column; files from before a widening read NULL."""
    return spark.read.option("mergeSchema", "true").parquet(entity.current_path).drop(BUCKET)
