"""Intermediate tables, and fixed-size numeric tables summed over a whole corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from lakeload.sources.scratch import written

BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole texts that Spark and Python hold at once per task, at most.
BATCH_ROWS = 1000


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Passes rows to Python in small batches, for tables written in the block."""
    before = spark.conf.get(BATCH_SETTING)
    if not 0 < int(before) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, str(BATCH_ROWS))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def _removed(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that this module has written."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def temporary(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Like ``materialize``, for a large table that is removed when the block ends."""
    path = written(df, name)
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        _removed(df.sparkSession, path)


class Versions:
    """Successive versions of one intermediate table, of which only the newest is kept."""

    def __init__(self, name: str):
        self.name, self.path = name, None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write a new version, which may read the one before, and remove that."""
        path = written(df, self.name)
        if self.path:
            _removed(df.sparkSession, self.path)
        self.path = path
        return df.sparkSession.read.schema(df.schema).parquet(path)


def summed_table(
    rows: DataFrame, tabulate: Callable[[Iterator[pd.DataFrame]], np.ndarray | None], size: int, chunks: int = 32, most: int | None = None
) -> np.ndarray:
    """Sum one integer table of ``size`` cells over all partitions.

    ``tabulate`` turns the rows of a partition into its table (None when it has no
    rows). Tables travel in chunks, and each chunk is added up as a stream, so a
    task holds at most one table whatever the number of partitions. The result is
    the only thing that reaches Spark's driver, and its size is fixed. With ``most`` (255
    at most), larger values count as that, and a cell takes one byte on every way.
    """
    kind = "<i8" if most is None else "u1"

    def packed(values: np.ndarray) -> bytes:
        return (values if most is None else np.minimum(values, most)).astype(kind).tobytes()


    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = tabulate(frames)
        if table is not None:
            for chunk, part in enumerate(np.array_split(table, chunks)):
                yield pd.DataFrame({"chunk": [chunk], "part": [packed(part)]})

    def total(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for frame in frames:
            for chunk, part in zip(frame["chunk"], frame["part"]):
                values = np.frombuffer(part, kind).astype(np.int64)
                sums[chunk] = sums[chunk] + values if chunk in sums else values
        yield pd.DataFrame({"chunk": list(sums), "part": [packed(x) for x in sums.values()]})

    schema = "chunk int, part binary"
    # Written first, as the shuffle files of all the partitions' tables go only then.
    with temporary(rows.mapInPandas(partial, schema).repartition(chunks, "chunk").mapInPandas(total, schema), "summed") as sums:
        parts = sums.collect()
    if not parts:
        return np.zeros(size, kind)
    return np.concatenate([np.frombuffer(p["part"], kind) for p in sorted(parts, key=lambda p: p["chunk"])])
