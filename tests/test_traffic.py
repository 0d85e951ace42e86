"""Generated traffic: complete, drawn by weight, on time but for a share, and the same on any layout."""

from __future__ import annotations

import json
import math
import os

from pyspark.sql import functions as F

from tests.conftest import scale_dir
from trendlens.functions.times import parse_wire_time
from trendlens.plans.traffic import COLUMNS, draw_traffic, generate_traffic
from trendlens.sources.dictionaries import read_product_catalog, read_search_terms


def near(count, expected):
    return abs(count - expected) <= 5 * math.sqrt(expected)


def test_traffic_from_json_dictionaries(spark, scratch_dir):
    # Dictionaries made up for the test.
    for name, rows in {"products": [{"id": "p_1", "name": "茶 ", "category": "食品", "weight": 3},
                                    {"id": "p_2", "name": "cup", "category": "home", "weight": 1},
                                    {"id": "p_3", "name": "none", "category": "home", "weight": 0}],
                       "terms": [{"keyword": " tea", "weight": 1}, {"keyword": "tea", "weight": 4}]}.items():
        with open(os.path.join(scratch_dir, f"{name}.json"), "w", encoding="utf-8") as file:
            json.dump(rows, file, ensure_ascii=False)
    products = read_product_catalog(spark, f"{scratch_dir}/products.json")
    terms = read_search_terms(spark, f"{scratch_dir}/terms.json")
    n = 20_000
    events = draw_traffic(spark, products, terms, n, rate=300, seed=5)
    rows = sorted(events.collect())
    assert rows == sorted(draw_traffic(spark, products.repartition(5), terms.repartition(3), n, rate=300, seed=5)
                          .collect())
    assert rows != sorted(draw_traffic(spark, products, terms, n, rate=300, seed=6).collect())
    assert [r.event_no for r in rows] == list(range(n))
    assert all(r.topic == ("user_browse" if r.event_no % 10 < 7 else "user_search") for r in rows)
    assert rows[1].producer_timestamp == "2024-06-15T18:00:00.003"
    assert rows[599].producer_timestamp == "2024-06-15T18:00:01.996"

    def counts(column):
        return {r[0]: r[1] for r in events.where(F.col(column).isNotNull()).groupBy(column).count().collect()}

    for column, kind, shares in (
            ("product_name", 0.7, {"茶 ": 0.75, "cup": 0.25}), ("keyword", 0.3, {" tea": 0.2, "tea": 0.8}),
            ("event_type", 0.7, {"view": 0.5, "click": 0.3, "add_cart": 0.15, "purchase": 0.05}),
            ("platform", 0.3, dict.fromkeys(("mobile", "pc", "tablet"), 1 / 3))):
        got = counts(column)
        assert got.keys() == shares.keys()
        assert all(near(got[value], n * kind * share) for value, share in shares.items()), (column, got)
    delays = {r[0]: r[1] for r in events.groupBy(
        F.unix_millis(parse_wire_time("producer_timestamp")) - F.unix_millis(parse_wire_time("timestamp")))
        .count().collect()}
    assert near(delays.pop(0), 0.9 * n)
    assert set(delays) == {1000 * s for s in range(10, 61)}


def test_traffic_is_written_for_batch_jobs_and_topics(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "traffic")
    events = generate_traffic(spark, scale_dir(data_root, "odd"), n=1000, output_dir=out)
    assert events.columns == COLUMNS
    assert events.agg(F.count("*"), F.count_distinct("event_no")).first() == (1000, 1000)
    messages = spark.read.text(f"{out}/messages")
    assert messages.groupBy("topic").count().orderBy("topic").collect() == [("user_browse", 700), ("user_search", 300)]
    sent = messages.where("topic = 'user_search'").select(F.get_json_object("value", "$.keyword")).collect()
    assert sorted(sent) == sorted(events.where("topic = 'user_search'").select("keyword").collect())


def test_no_keywords_give_no_searches(spark):
    products = spark.createDataFrame([("p_1", "tea", "food", 1)],
                                     "product_id string, product_name string, category string, weight long")
    terms = spark.createDataFrame([], "keyword string, weight long")
    assert {r.topic for r in draw_traffic(spark, products, terms, 20).collect()} == {"user_browse"}
