"""Idempotent sinks keyed by micro-batch id.

A restarted query replays the batch whose offsets were not committed.  Writing
each batch to its own ``batch_id=N`` partition with overwrite makes the replay
replace what the failed attempt wrote instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_batch_partition(rows: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write rows (with a ``batch_id`` column) so each batch id replaces its own partition only."""
    (rows.write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").format(fmt).save(path))


def read_latest_per_key(spark: SparkSession, path: str, keys: list[str], value_col: str,
                        fmt: str = "parquet") -> DataFrame:
    """Per key, the row of the greatest batch id in an update log: the current value."""
    log = spark.read.format(fmt).load(path)
    latest = F.max(F.struct("batch_id", value_col)).alias("_l")
    return (log.groupBy(*keys).agg(latest)
               .select(*keys, F.col("_l.batch_id").alias("batch_id"), F.col(f"_l.{value_col}").alias(value_col)))


def console_sink(n: int = 10, order_by: list[str] | None = None):
    """A ``foreachBatch`` sink printing up to ``n`` rows of each batch untruncated."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.orderBy(*order_by) if order_by else batch
        print(f"batch {batch_id}")
        rows.show(n, truncate=False)
    return sink
