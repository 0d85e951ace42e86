"""Delivery audit, end-to-end latency and search credit: against reference SQL and hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import scale_dir
from tests.oracle import check
from trendlens.plans import deliveries as dl
from trendlens.plans import journeys as jn
from trendlens.schemas import TABLES

CASES = [
    (dl.stream_delivery_audit, dl.STREAM_DELIVERY_AUDIT_SQL),
    (dl.stream_end_to_end_latency, dl.STREAM_END_TO_END_LATENCY_SQL),
    (jn.search_to_purchase, jn.SEARCH_TO_PURCHASE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = scale_dir(data_root, scale)
    check(job(spark, data_dir), sql, data_dir)


def _table(spark, folder, name, rows):
    spark.createDataFrame(rows, TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))


def _at(seconds):
    return dt.datetime(2024, 6, 15, 18, 0, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


@pytest.fixture()
def delivered(spark, scratch_dir):
    """Offsets 1, 2, 4, 5, 6 of one partition; run 1 misses 4, repeats 2 and writes an unknown 3."""
    sent = b'{"producer_timestamp": "2024-06-15T18:00:00.000"}'
    _table(spark, scratch_dir, "topic_messages",
           [("user_browse", 0, o, _at(0), 0, None, None if o == 6 else sent) for o in (1, 2, 4, 5, 6)])
    _table(spark, scratch_dir, "run_deliveries", [
        (1, 0, "user_browse", 0, 2, _at(9)), (1, 0, "user_browse", 0, 2, _at(1)), (1, 1, "user_browse", 0, 3, _at(1)),
        (1, 1, "user_browse", 0, 5, _at(2)), (2, 0, "user_browse", 0, 6, _at(3)), (3, 0, "user_browse", 0, 9, _at(3))])
    return scratch_dir


def test_delivery_audit(spark, delivered):
    got = {r.run_id: tuple(r)[3:] for r in dl.stream_delivery_audit(spark, delivered).collect()}
    assert got == {1: (2, 5, 3, 1, 1, 1, False), 2: (6, 6, 1, 0, 0, 0, True), 3: (9, 9, 0, 0, 0, 1, False)}


def test_end_to_end_latency_takes_the_first_write(spark, delivered):
    got = {r.run_id: tuple(r)[2:] for r in dl.stream_end_to_end_latency(spark, delivered).collect()}
    assert got == {1: (2, 1500.0, 2000.0, 2000.0, 2000.0), 2: (1, None, None, None, None)}


def test_browsing_counts_for_the_latest_search(spark, scratch_dir):
    def event(topic, user, time, event_type=None, keyword=None):
        return topic, user, None, None, None, event_type, f"2024-06-15T{time}", None, keyword, None

    _table(spark, scratch_dir, "event_archive", [
        event("user_browse", "a", "18:00:00.000", "purchase"),
        event("user_search", "a", "18:00:01.000", keyword="tea"),
        event("user_search", "a", "18:00:01.000", keyword="cup"),
        event("user_browse", "a", "18:00:01.000", "view"),
        event("user_browse", "a", "19:30:00.000", "purchase"),
        event("user_search", "b", "18:00:00.000"),
        event("user_browse", "b", "18:00:02.5", "Purchase"),
        event("user_browse", None, "18:00:02.500", "purchase"),
        event("user_browse", "b", "junk", "purchase")])
    got = {r.keyword: tuple(r)[1:] for r in jn.search_to_purchase(spark, scratch_dir).collect()}
    assert got == {"cup": (1, 2, 1, 1.0), "tea": (1, 0, 0, 0.0), None: (1, 1, 0, 0.0)}
