"""The tagged event archive: both event kinds in one dataset, told apart by ``topic``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.schemas import ARCHIVE, ARCHIVE_FIELDS, BROWSE_FIELDS, SEARCH_FIELDS


def read_archive(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Scan an archive in Parquet or JSON-lines form with the declared 10-column schema.

    A folder partitioned by ``topic`` is read with the topic as a partition
    column, so a topic filter prunes whole folders.
    """
    reader = spark.read.schema(ARCHIVE)
    if fmt == "json":
        df = reader.option("mode", "PERMISSIVE").json(path)
    else:
        df = reader.format(fmt).load(path)
    return df.select(*ARCHIVE_FIELDS)


def tag_events(browse: DataFrame, search: DataFrame, browse_topic: str, search_topic: str) -> DataFrame:
    """Union decoded browse and search events into archive rows, each carrying its topic.

    Fields of the other event kind are null.
    """
    b = browse.select(F.lit(browse_topic).alias("topic"), *[F.col(f) for f in BROWSE_FIELDS])
    s = search.select(F.lit(search_topic).alias("topic"), *[F.col(f) for f in SEARCH_FIELDS])
    return b.unionByName(s, allowMissingColumns=True).select(*ARCHIVE_FIELDS)


def write_archive(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write archive rows partitioned by topic, so a scan of one kind prunes the other.

    Rows are not shuffled by topic first: with two topics that would leave the
    whole archive to two tasks.  Each task writes one file per topic it holds.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("topic")
       .format(fmt)
       .save(path))
