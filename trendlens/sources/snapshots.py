"""Published snapshots and logs: JSON files replaced whole, read back with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException


#: Times are published to the microsecond.
TIME_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def write_snapshot(df: DataFrame, path: str) -> None:
    """Replace the snapshot at ``path`` with one JSON-lines file.

    Meant for bounded results (a top-N board): the rows are gathered into a
    single task only for this last, small write.
    """
    df.coalesce(1).write.mode("overwrite").options(**TIME_FORMAT).json(path)


def read_json_output(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read published JSON output with a declared schema; a missing location gives no rows."""
    try:
        return spark.read.schema(schema).options(**TIME_FORMAT).json(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
