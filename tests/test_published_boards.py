"""Streams, wire formats and small sources on rows made up here, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from trendlens.functions.codec import decode_payload
from trendlens.functions.times import format_wire_time, parse_wire_time
from trendlens.plans import streams, windowed
from trendlens.schemas import ARCHIVE, BROWSE_PAYLOAD, TOPIC_MESSAGE
from trendlens.sources.dictionaries import read_product_catalog
from trendlens.sources.snapshots import read_json_output, write_snapshot

UTC = dt.timezone.utc
START = dt.datetime(2024, 6, 15, 18, tzinfo=UTC)


def _topic(spark, folder, events):
    """Messages, each (seconds after the start, product, seconds it was late), written as the recorded topic."""
    rows = []
    for offset, (second, product, late) in enumerate(events):
        sent = START + dt.timedelta(seconds=second)
        wire = [(t.strftime("%Y-%m-%dT%H:%M:%S.") + "000") for t in (sent - dt.timedelta(seconds=late), sent)]
        value = {"user_id": "u_1", "product_id": product, "product_name": product.upper(), "category": "c",
                 "event_type": "view", "timestamp": wire[0], "producer_timestamp": wire[1]}
        rows.append(("user_browse", 0, offset, sent + dt.timedelta(seconds=1), 0, None,
                     bytearray(json.dumps(value).encode())))
    names = ["topic", "partition", "offset", "timestamp", "timestampType", "key", "value"]
    rows = [tuple(dict(zip(names, row, strict=True))[f] for f in TOPIC_MESSAGE.fieldNames()) for row in rows]
    spark.createDataFrame(rows, TOPIC_MESSAGE).write.parquet(os.path.join(folder, "topic_messages.parquet"))


# The newest event is at 600 s, so the newest window starts then and the trailing one at 360 s.
EVENTS = [(0, "a", 0), (100, "a", 0), (400, "b", 0), (430, "b", 0), (450, "a", 0), (590, "c", 0), (600, "c", 0),
          (610, "b", 200)]


def test_the_stream_publishes_the_newest_and_the_trailing_window(spark, scratch_dir):
    _topic(spark, scratch_dir, EVENTS)
    newest = streams.trending_products_stream(spark, scratch_dir).collect()
    assert [(r.product_id, r.view_count, r.window_start.replace(tzinfo=UTC)) for r in newest] == [
        ("c", 1, START + dt.timedelta(seconds=600))]
    trailing = streams.trailing_products_stream(spark, scratch_dir).collect()
    assert sorted((r.product_id, r.view_count) for r in trailing) == [("a", 1), ("b", 3), ("c", 2)]


def test_every_trigger_keeps_the_groups_it_changed(spark, scratch_dir):
    _topic(spark, scratch_dir, EVENTS)
    rows = streams.changed_top_products_stream(spark, scratch_dir).collect()
    triggers = {r.batch_id for r in rows}
    assert len(triggers) > 1
    assert max(r.view_count for r in rows if r.product_id == "b") == 3
    for trigger in triggers:
        assert [r.rank for r in sorted(rows, key=lambda r: r.rank) if r.batch_id == trigger] == list(
            range(1, 1 + sum(r.batch_id == trigger for r in rows)))


def test_the_latency_monitor_logs_every_record_once(spark, scratch_dir):
    _topic(spark, scratch_dir, EVENTS)
    lines = streams.latency_monitor_stream(spark, scratch_dir).collect()
    assert len(lines) > 1 and sum(r.record_count for r in lines) == len(EVENTS)
    assert [r.batch_num for r in sorted(lines, key=lambda r: r.batch_id)] == list(range(1, len(lines) + 1))


def test_malformed_payloads_give_null_fields(spark):
    # deliberately broken payloads, made up for this test
    payloads = ['{"user_id":"u1"}', '{"user_id":"u1"} trailing', "{'user_id':'u1'}", '{"user_id":"u1"},{"user_id":"u2"}',
                '{"user_id":"u1"}{"user_id":"u2"}', '{"user_id":"u1', "", None]
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, p string")
    found = (rows.select("i", decode_payload(F.col("p").cast("binary"), BROWSE_PAYLOAD).alias("e"))
             .select("i", "e.user_id").orderBy("i").collect())
    assert [r.user_id for r in found] == ["u1"] + [None] * 7


def test_a_time_survives_the_wire(spark):
    one = spark.sql("SELECT TIMESTAMP'2024-06-15 18:00:00.123Z' AS t").select("t", format_wire_time("t").alias("w"))
    row = one.select("w", (parse_wire_time("w") == F.col("t")).alias("same")).first()
    assert (row.w, row.same) == ("2024-06-15T18:00:00.123", True)


def test_snapshots_keep_microseconds(spark, scratch_dir):
    one = spark.sql("SELECT TIMESTAMP'2024-06-15 18:00:00.123456Z' AS t")
    write_snapshot(one, scratch_dir + "/s")
    assert read_json_output(spark, scratch_dir + "/s", one.schema).first() == one.first()


def test_product_files_may_say_id_and_name(spark, scratch_dir):
    with open(scratch_dir + "/p.json", "w") as file:
        json.dump([{"id": "p1", "name": "Lamp", "category": "home", "weight": 3}], file)
    assert tuple(read_product_catalog(spark, scratch_dir + "/p.json").first()) == ("p1", "Lamp", "home", 3)


def _archive(spark, folder, times):
    rows = [{"topic": "user_browse", "product_id": p, "product_name": p, "category": "c", "event_type": "view",
             "timestamp": t, "producer_timestamp": t} for p, t in times]
    rows = [tuple(row.get(name) for name in ARCHIVE.fieldNames()) for row in rows]
    spark.createDataFrame(rows, ARCHIVE).write.parquet(os.path.join(folder, "event_archive.parquet"))


def test_the_last_minute_of_the_calendar_has_a_newest_window(spark, scratch_dir):
    _archive(spark, scratch_dir, [("a", "9999-12-31T23:59:59.999"), ("b", "2024-06-15T18:00:00.000")])
    found = windowed.latest_top_products(spark, scratch_dir).select("product_id", "view_count").collect()
    assert [tuple(r) for r in found] == [("a", 1)]


def test_only_products_that_grew_are_rising(spark, scratch_dir):
    _archive(spark, scratch_dir, [("a", "2024-06-15T18:00:10.000"), ("a", "2024-06-15T18:01:10.000"),
                                  ("b", "2024-06-15T18:00:20.000")])
    found = windowed.rising_products(spark, scratch_dir).select(
        F.date_format("window_start", "HH:mm").alias("at"), "product_id", "growth").collect()
    assert sorted(map(tuple, found)) == [("17:56", "a", 1), ("17:56", "b", 1), ("17:57", "a", 1)]
