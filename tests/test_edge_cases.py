"""Edge cases on small rows built here: parsing, window boundaries, ties, rounding, latency figures."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendlens.functions.codec import decode_payload, encode_payload
from trendlens.functions.numbers import div_round_half_even
from trendlens.functions.times import parse_wire_time
from trendlens.operators.latency import batch_figures, exact_percentiles
from trendlens.operators.ranking import leaderboard_order, top_n, top_n_per_group
from trendlens.operators.windows import sliding_counts, tumbling_counts
from trendlens.schemas import BROWSE_FIELDS, BROWSE_PAYLOAD


def test_wire_time_shapes(spark):
    cases = {
        "2024-01-01T00:00:01.123": dt.datetime(2024, 1, 1, 0, 0, 1, 123000),
        "2024-01-01T00:00:01.1": dt.datetime(2024, 1, 1, 0, 0, 1, 100000),
        "2024-01-01T00:00:01": None,
        "2024-01-01T00:00:01.123456": None,
        "2024-01-01T00:00:01.123Z": None,
        "2024-01-01 00:00:01.123": None,
        "2024-02-30T00:00:01.123": None,
        "junk": None,
        "": None,
        None: None,
        " 2024-01-01T00:00:01.123": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.t for r in df.select("s", parse_wire_time("s").alias("t")).collect()}
    assert got == cases


def test_wire_time_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-06-15T18:00:00.000",)], "s string")
        us = df.select(F.unix_micros(parse_wire_time("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert us == int(dt.datetime(2024, 6, 15, 18, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000


def test_payload_decoding_of_odd_messages(spark):
    # Payloads made up for the test: cut-off JSON, empty and null values, a number, an extra field.
    rows = [(b'{"user_id": "u_1", "product_id": 42, "extra": "x"}',), (b'{oops',), (b'',), (None,),
            ('{"product_name": "\\u7f8a\\u6bdb é"}'.encode("utf-8"),)]
    df = spark.createDataFrame(rows, "value binary").select(decode_payload("value", BROWSE_PAYLOAD).alias("e"))
    got = [r.e for r in df.collect()]
    assert got[0]["user_id"] == "u_1" and got[0]["product_id"] == "42" and got[0]["category"] is None
    assert all(e is None or all(v is None for v in e) for e in got[1:4])
    assert got[4]["product_name"] == "羊毛 é"


def test_encoding_round_trip_keeps_non_ascii(spark):
    row = ("u_1", "p_1", "Ærø 羊毛毯 ✏️", None, "view", "2024-01-01T00:00:00.000", "2024-01-01T00:00:00.000")
    df = spark.createDataFrame([row], ", ".join(f"{f} string" for f in BROWSE_FIELDS))
    text = df.select(encode_payload(BROWSE_FIELDS).alias("v")).first().v
    assert "Ærø 羊毛毯 ✏️" in text and "\\u" not in text
    assert json.loads(text) == {k: v for k, v in zip(BROWSE_FIELDS, row) if v is not None}


def test_window_boundaries(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 0, 5),), (None,)], "t timestamp")
    starts = sorted(r.window_start for r in sliding_counts(df, "t", [], count_col="n").collect())
    assert starts == [dt.datetime(2024, 1, 1, 0, m) for m in range(1, 6)]
    tumbling = tumbling_counts(df, "t", []).collect()
    assert [(r.window_start, r["count"]) for r in tumbling] == [(dt.datetime(2024, 1, 1, 0, 5), 1)]


def _brute_windows(times, keys, size_min=5, slide_min=1):
    out = {}
    for t, k in zip(times, keys):
        if t is None:
            continue
        m = int(t.replace(tzinfo=dt.timezone.utc).timestamp()) // 60
        for i in range(size_min // slide_min):
            s = (m - i) * 60
            out[(s, k)] = out.get((s, k), 0) + 1
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3 * 3600 * 1000)),
                          st.one_of(st.none(), st.sampled_from(["a", "A", "a ", "", "é"]))),
                min_size=0, max_size=60),
       st.integers(1, 7))
def test_sliding_counts_equal_brute_force_and_ignore_partitioning(spark, rows, parts):
    base = dt.datetime(2024, 1, 1)
    times = [None if ms is None else base + dt.timedelta(milliseconds=ms) for ms, _ in rows]
    keys = [k for _, k in rows]
    df = spark.createDataFrame(list(zip(times, keys)), "t timestamp, k string").repartition(parts)
    got = {(int(r.window_start.replace(tzinfo=dt.timezone.utc).timestamp()), r.k): r.n
           for r in sliding_counts(df, "t", ["k"], count_col="n").collect()}
    assert got == _brute_windows(times, keys)
    assert sum(got.values()) == 5 * sum(t is not None for t in times)


def test_ties_go_to_the_smaller_key(spark):
    df = spark.createDataFrame([(chr(ord("a") + i), 5) for i in range(11)] + [(None, 5)], "k string, n long")
    board = top_n(df, leaderboard_order("n", ["k"]), 10).collect()
    assert [r.k for r in board] == [chr(ord("a") + i) for i in range(10)]
    per_group = top_n_per_group(df.withColumn("g", F.lit(1)), ["g"], leaderboard_order("n", ["k"]), 11).collect()
    assert sorted(r["rank"] for r in per_group) == list(range(1, 12))
    assert [r.k for r in sorted(per_group, key=lambda r: r["rank"])][-1] == "k"


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(25, 10), (35, 10), (26, 10), (-1, 3), (1, 0), (2675, 1000)], "a long, b long")
    got = [r.x for r in df.select(div_round_half_even(F.col("a"), F.col("b"), 0).alias("x")).collect()]
    assert got[:3] == [2.0, 4.0, 3.0] and got[4] is None
    two = df.select(div_round_half_even(F.col("a"), F.col("b"), 2).alias("x")).collect()[5].x
    assert two == 2.68


def test_latency_figures(spark):
    lat = spark.createDataFrame([(1, v) for v in range(1, 21)] + [(2, -5), (2, 0), (2, None), (2, 10)] + [(3, 0)],
                                "g long, latency_ms long")
    pct = {r.g: (r.p95, r.p99) for r in exact_percentiles(lat, ["g"], "latency_ms").collect()}
    assert pct[1] == (19, 20) and pct[2] == (10, 10) and 3 not in pct
    fig = {r.g: r for r in batch_figures(lat, ["g"]).collect()}
    assert (fig[2].record_count, fig[2].positive_count, fig[2].avg_latency_ms) == (4, 1, 10.0)
    assert fig[3].positive_count == 0 and fig[3].avg_latency_ms is None


def test_wire_time_in_a_source_zone(spark):
    df = spark.createDataFrame([("2024-06-15T18:00:00.000",), ("2024-03-10T02:30:00.000",)], "s string")
    got = [r[0] for r in df.select(F.unix_micros(parse_wire_time("s", "America/New_York"))).collect()]
    assert got[0] == int(dt.datetime(2024, 6, 15, 22, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert got[1] is not None
