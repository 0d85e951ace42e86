"""Reading the service's tables from a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trendlens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table with its declared schema (no inference, columns pruned lazily)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, asked of the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A file source watches a folder; a table stored as a single file is watched
    through its folder with a filter on its name.
    """
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(TABLES[name])
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
