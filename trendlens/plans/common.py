"""Loading helpers shared by the jobs, and SQL fragments shared by their reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.session import use_utc
from trendlens.sources.tables import read_table


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for a job, with the session pinned to UTC."""
    use_utc(spark)
    return read_table(spark, data_dir, name)


# DuckDB: wire time text -> timestamp, null unless it has the exact shape and a real date.
def wire_time_sql(col: str) -> str:
    return (f"CASE WHEN regexp_full_match({col}, "
            r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{1,3}') "
            f"THEN try_strptime({col}, '%Y-%m-%dT%H:%M:%S.%f') END")


# DuckDB: archive rows of one topic with typed event and send times.
def timed_rows_sql(topic: str) -> str:
    return (f"SELECT *, {wire_time_sql('\"timestamp\"')} AS event_time, "
            f"{wire_time_sql('producer_timestamp')} AS producer_ts "
            f"FROM event_archive WHERE topic = '{topic}'")


# DuckDB: one row per (timed row, 5-minute window sliding by 1 minute that holds it).
def sliding_pairs_sql(topic: str) -> str:
    return (f"SELECT e.*, make_timestamp((epoch_us(e.event_time) // 60000000 - r.i) * 60000000) AS window_start, "
            f"make_timestamp((epoch_us(e.event_time) // 60000000 - r.i) * 60000000 + 300000000) AS window_end "
            f"FROM ({timed_rows_sql(topic)}) e, range(5) r(i) WHERE e.event_time IS NOT NULL")
