"""Keyed, replace-not-append logs and tolerant readers of published output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType
from pyspark.sql.utils import AnalysisException

from trendlens.session import materialize

#: Partitions of a keyed log, and the column that numbers them.
LOG_GROUPS = 64
GROUP_COL = "log_group"


def _missing(err: AnalysisException) -> bool:
    text = str(err)
    return "PATH_NOT_FOUND" in text or "Path does not exist" in text


def read_published(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read published results with a declared schema; a missing location reads as no rows."""
    try:
        return spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as err:
        if _missing(err):
            return spark.createDataFrame([], schema)
        raise


def _has_folder_per_value(spark: SparkSession, path: str, column: str) -> bool:
    """Whether the log at ``path`` was begun with a folder for every value of ``column``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{column}=*")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


def upsert_partitioned(spark: SparkSession, updates: DataFrame, path: str, partition_col: str,
                       merge, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Merge ``updates`` into the log at ``path`` and rewrite only the touched partitions.

    ``merge(existing_and_new) -> merged`` keeps one row per key (the latest
    write).  The values of ``partition_col`` are dealt out to ``LOG_GROUPS``
    partitions by their hash, so the log has no more folders and files to write
    and list when it holds thousands of runs.  (A log begun with a folder for
    every value is continued that way.)  Only partitions named by the updates are
    read back and replaced (dynamic partition overwrite), so the rest of the log is
    never rewritten; a log takes one writer at a time.
    The merged rows are checkpointed before the write, so the job does not read
    the files it is replacing.  Each task writes a range of them in the order of
    the partitions.  So small partitions get one file or two, however many tasks
    write, and one that holds a third of the log is still written by many tasks.
    """
    names = schema.fieldNames()
    if _has_folder_per_value(spark, path, partition_col):
        folder, value, stored = partition_col, F.col(partition_col), schema
    else:
        key = F.col(partition_col).cast(schema[partition_col].dataType)
        folder, value = GROUP_COL, F.pmod(F.xxhash64(key), F.lit(LOG_GROUPS)).cast("int")
        stored = StructType([*schema.fields, StructField(GROUP_COL, IntegerType())])
    touched = updates.select(value.alias(folder)).distinct()
    existing = read_published(spark, path, stored, fmt).join(touched, on=folder, how="left_semi").select(*names)
    merged = materialize(merge(existing.unionByName(updates.select(*names))).withColumn(folder, value))
    others = [name for name in merged.columns if name != folder]
    (merged.repartitionByRange(folder, F.xxhash64(*others)).write.mode("overwrite")
           .option("partitionOverwriteMode", "dynamic")
           .partitionBy(folder)
           .format(fmt).save(path))
    return read_published(spark, path, stored, fmt).select(*names)
