"""Structured Streaming jobs replayed over small recorded topics built here.

Each test lays the messages down one file per 10-second bucket, so every
micro-batch of the live query sees exactly one bucket, and compares what the
query emitted with the batch evaluation of the same semantics.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from trendlens.plans.messages import latency_by_batch
from trendlens.schemas import TOPIC_MESSAGE
from trendlens.streaming import jobs
from trendlens.streaming.replay import DEFAULT_ORIGIN

KEYS = ["product_id", "product_name", "category"]


def at(minutes: int, seconds: int) -> str:
    """Event time ``mm:ss`` after 2024-01-01 00:00 as wire text."""
    t = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=minutes, seconds=seconds)
    return t.strftime("%Y-%m-%dT%H:%M:%S.000")


def messages(batches: list[list[tuple[str, str]]], sent: str | None = None):
    """Browse messages made up for the test: batch ``i`` holds ``(product, event time)`` pairs,
    sent in bucket ``i``."""
    rows, offset = [], 0
    for i, events in enumerate(batches):
        broker = DEFAULT_ORIGIN + dt.timedelta(seconds=10 * i + 1)
        for product, when in events:
            payload = {"user_id": "u_1", "product_id": product, "product_name": f"name {product}",
                       "category": "c", "event_type": "view", "timestamp": when,
                       "producer_timestamp": sent or when}
            rows.append(("user_browse", 0, offset, broker, 0, None,
                         json.dumps(payload, ensure_ascii=False).encode("utf-8")))
            offset += 1
    return rows


def log_rows(spark, path):
    return spark.read.parquet(path)


def test_archive_stream_restart_appends_each_message_once(spark, scratch_dir):
    rows = messages([[("a", at(1, 0))], [("b", at(1, 5))]])
    src = os.path.join(scratch_dir, "src")
    spark.createDataFrame(rows[:1], TOPIC_MESSAGE).write.mode("append").parquet(src)
    path, ckpt = os.path.join(scratch_dir, "archive"), os.path.join(scratch_dir, "ckpt")
    read = spark.readStream.schema(TOPIC_MESSAGE).parquet
    jobs.archive_stream(read(src), path, ckpt, available_now=True, timeout=300)
    spark.createDataFrame(rows[1:], TOPIC_MESSAGE).write.mode("append").parquet(src)
    jobs.archive_stream(read(src), path, ckpt, available_now=True, timeout=300)
    jobs.archive_stream(read(src), path, ckpt, available_now=True, timeout=300)
    got = sorted((r.topic, r.offset, r.product_id) for r in spark.read.parquet(path).collect())
    assert got == [("user_browse", 0, "a"), ("user_browse", 1, "b")]


def test_dictionary_arrays_and_console_sink(spark, scratch_dir, capsys):
    from trendlens.sources.dictionaries import read_product_catalog
    from trendlens.streaming.sinks import console_sink
    path = os.path.join(scratch_dir, "products.json")
    # A two-item dictionary made up for the test.
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"product_id": "p_001", "product_name": "茶壶", "category": "厨房", "weight": 3},
                   {"product_id": "p_002", "product_name": "lamp", "category": None, "weight": 10}], f,
                  ensure_ascii=False, indent=2)
    got = sorted(tuple(r) for r in read_product_catalog(spark, path).collect())
    assert got == [("p_001", "茶壶", "厨房", 3), ("p_002", "lamp", None, 10)]
    console_sink(1)(read_product_catalog(spark, path), 4)
    assert "batch 4" in capsys.readouterr().out
