"""Session construction and the shared scratch folder.

Jobs that must cut lineage or stage intermediate tables write under the folder
named by ``spark.checkpoint.dir``. On a cluster that setting names a shared
filesystem; only when it is unset (a local session, as in tests) is a fresh local
folder created and registered.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "lakeload", shuffle_partitions: int = 8) -> SparkSession:
    """A session configured the way the loaders expect: UTC clock, AQE on, no UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.sources.partitionColumnTypeInference.enabled", "false")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(shuffle_partitions))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, registered once and then reused.

    Spark registers ``spark.checkpoint.dir`` itself when the context starts. A local
    session without that setting gets a fresh temporary folder on first use.
    """
    context = spark.sparkContext
    root = context.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
            root = tempfile.mkdtemp(prefix="lakeload-")
        context.setCheckpointDir(root)
        root = context.getCheckpointDir() or root
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
