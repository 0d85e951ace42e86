"""Session settings and shared storage locations used by the jobs."""

from __future__ import annotations

import os
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Event times on the wire carry no zone and are read as UTC; typed results are
    instants.  Pinning the session zone makes displayed and collected values UTC
    wall-clock times, whatever zone the caller's session started with.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written tables.

    This is ``spark.checkpoint.dir`` (or the context's own checkpoint folder).
    Where neither is set it is a folder under ``spark.sql.warehouse.dir``, which
    the cluster shares as well.  The folder is registered as the context's
    checkpoint folder when it has none, so ``DataFrame.checkpoint`` can cut
    lineage.
    """
    sc = spark.sparkContext
    root = (spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
            or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/trendlens-scratch")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return root


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared checkpoint folder and cut its lineage.

    Used for small derived tables (pane counts, histograms, per-trigger
    tables) that several later steps read, so the raw input is scanned and
    parsed once.  The rows are cached while the checkpoint is written, so they
    are computed once rather than once for the action and again for the
    checkpoint file; the cache is dropped afterwards, and the checkpoint files
    on shared storage survive lost executors.
    """
    shared_root(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def run_folder(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return os.path.join(shared_root(spark), "trendlens-runs", f"{label}-{uuid.uuid4().hex[:12]}")
