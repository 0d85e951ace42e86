"""Stand-in traffic drawn from the dictionaries, for trying out streams and batch jobs without a shop."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from trendlens.functions.times import format_wire_time
from trendlens.operators.sampling import weighted_sample
from trendlens.plans.archive_io import publish_messages
from trendlens.plans.common import load
from trendlens.schemas import ARCHIVE, BROWSE_TOPIC, SEARCH_TOPIC
from trendlens.session import run_folder, use_utc

COLUMNS = ["event_no", "topic", "user_id", "product_id", "product_name", "category", "event_type", "keyword",
           "platform", "timestamp", "producer_timestamp"]
START = dt.datetime(2024, 6, 15, 18, 0, tzinfo=dt.timezone.utc)
#: Of every ten events, the first seven are browse events.
BROWSE_TENTHS = 7
DRAW_STEPS = 1 << 40


def draw_traffic(spark: SparkSession, products: DataFrame, terms: DataFrame, n: int, rate: int = 100,
                 late_ratio: float = 0.1, start: dt.datetime = START, seed: int = 0) -> DataFrame:
    """``n`` browse and search events, ``rate`` a second from ``start`` on.

    Products and keywords come up in proportion to their weights.  A share of
    ``late_ratio`` of the events happened 10 to 60 seconds before they were sent.
    Every draw hashes the event's number, so the same parameters give the same
    events however they are partitioned.  A dictionary without positive weights
    gives no events of its kind.
    """
    use_utc(spark)

    def draw(what: str, choices: int) -> Column:
        return F.pmod(F.xxhash64(F.lit(seed), F.lit(what), "event_no"), F.lit(choices))

    browse = (weighted_sample(spark, products, n, seed, "product_id").withColumnRenamed("row_id", "event_no")
              .where(F.col("event_no") % 10 < BROWSE_TENTHS))
    kind = draw("event_type", 100)
    browse = browse.select(
        "event_no", F.lit(BROWSE_TOPIC).alias("topic"), "product_id", "product_name", "category",
        F.when(kind < 50, "view").when(kind < 80, "click").when(kind < 95, "add_cart").otherwise("purchase")
        .alias("event_type"))
    search = (weighted_sample(spark, terms, n, seed, "keyword").withColumnRenamed("row_id", "event_no")
              .where(F.col("event_no") % 10 >= BROWSE_TENTHS))
    platforms = F.array(*map(F.lit, ("mobile", "pc", "tablet")))
    search = search.select("event_no", F.lit(SEARCH_TOPIC).alias("topic"), "keyword",
                           F.get(platforms, draw("platform", 3).cast("int")).alias("platform"))

    sent = F.lit(int(start.timestamp()) * 1_000_000 + start.microsecond) + F.expr(f"event_no * 1000000 div {int(rate)}")
    is_late = draw("late", DRAW_STEPS) < int(late_ratio * DRAW_STEPS)
    delay = F.when(is_late, (draw("delay", 51) + 10) * 1_000_000).otherwise(0)
    return (browse.unionByName(search, allowMissingColumns=True)
            .withColumn("user_id", F.concat(F.lit("u_"), (draw("user", 90_000) + 10_000).cast("string")))
            .withColumn("timestamp", format_wire_time(F.timestamp_micros(sent - delay)))
            .withColumn("producer_timestamp", format_wire_time(F.timestamp_micros(sent)))
            .select(*COLUMNS))


def generate_traffic(spark: SparkSession, data_dir: str, n: int | None = None, rate: int = 100,
                     late_ratio: float = 0.1, start: dt.datetime = START, seed: int = 0,
                     output_dir: str | None = None) -> DataFrame:
    """Draw traffic from the shop's dictionaries and write it for batch jobs and for the topics.

    ``output_dir`` gets the events as a JSON-lines ``archive`` with a topic field,
    and under ``messages/topic=<name>`` as the JSON messages a producer would send.
    Returns the archive's rows.  ``n`` is 200 events for every dictionary row
    unless given.
    """
    products, terms = load(spark, data_dir, "product_catalog"), load(spark, data_dir, "search_terms")
    if n is None:
        n = 200 * (products.count() + terms.count())
    out = output_dir or run_folder(spark, "traffic")
    draw_traffic(spark, products, terms, n, rate, late_ratio, start, seed).write.json(f"{out}/archive")
    schema = StructType([StructField("event_no", LongType()), *ARCHIVE.fields])
    events = spark.read.schema(schema).json(f"{out}/archive").select(*COLUMNS)
    publish_messages(events).write.partitionBy("topic").text(f"{out}/messages")
    return events
