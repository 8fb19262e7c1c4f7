"""Session settings and the shared scratch area used to cut lineage.

Intermediate tables are written as Parquet under the folder the cluster names
in ``spark.checkpoint.dir``, so a lost executor never forces a recompute of the
whole lineage and later scans can prune columns.  Only a local session without
that setting gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "encore", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution and UTC time; extra settings as keywords."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set locally when missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="encore-checkpoint-")
    spark.sparkContext.setCheckpointDir(root)
    return root


class Scratch:
    """A run-unique folder under the checkpoint root for materialised tables."""

    def __init__(self, spark: SparkSession, label: str = "run"):
        self.spark = spark
        self.path = f"{checkpoint_root(spark)}/encore-{label}-{uuid.uuid4().hex[:12]}"
        if self.path.startswith("/") or self.path.startswith("file:"):
            os.makedirs(self.path.removeprefix("file:"), exist_ok=True)

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def materialise(self, df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
        """Write ``df`` once as Parquet and return a DataFrame reading it back."""
        path = self.table_path(name)
        df.write.mode("overwrite").parquet(path, compression=compression)
        return self.spark.read.parquet(path)


def by_shuffle(df: DataFrame) -> DataFrame:
    """Mark a table that grows with the sources, so that a join with it never sends a side through the driver.

    Spark judges a side by its compressed files, which can be ten times smaller than the rows it would broadcast.
    """
    return df.hint("merge")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a DataFrame over all cores when it arrives in fewer splits.

    Small source files are one split each; row-wise parsing after them would
    otherwise run in a single task.  Inputs that already have enough splits
    are returned unchanged, so large scans gain no extra shuffle.  Checking the
    split count plans the scan but runs no job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def run_concurrently(tasks: dict[str, Callable[[], Any]], workers: int = 8) -> dict[str, Any]:
    """Run independent Spark actions from a thread pool; results by name.

    Spark schedules jobs from several threads at once, so small independent
    jobs share the cores instead of running one after another.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tasks)))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
