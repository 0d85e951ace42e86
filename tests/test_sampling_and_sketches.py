"""Weighted sampling and sketched answers, checked against exact computations."""

from __future__ import annotations

import math
import os

from pyspark.sql import functions as F

from tests.conftest import scale_dir
from trendlens.operators.sampling import weighted_sample
from trendlens.plans import archive_io as io
from trendlens.plans import messages as ms


def test_product_sample_follows_catalog_weights(spark, data_root):
    data_dir = scale_dir(data_root, "sf0.01")
    n = 400_000
    sample = io.weighted_product_sample(spark, data_dir, n=n, seed=11)
    assert sample.count() == n
    assert sample.agg(F.min("row_id"), F.max("row_id"), F.count_distinct("row_id")).first() == (0, n - 1, n)
    counts = {r.product_id: r.c for r in sample.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    catalog = {r.product_id: r for r in spark.read.parquet(os.path.join(data_dir, "product_catalog.parquet")).collect()}
    total = sum(max(r.weight, 0) for r in catalog.values())
    checked = 0
    for pid, row in catalog.items():
        e = n * row.weight / total
        if row.weight <= 0:
            assert pid not in counts
        elif e >= 100:
            assert abs(counts.get(pid, 0) - e) <= 5 * math.sqrt(e), (pid, counts.get(pid), e)
            checked += 1
    assert checked > 0
    names = {(r.product_id, r.product_name, r.category) for r in sample.distinct().limit(1000).collect()}
    assert all((p, catalog[p].product_name, catalog[p].category) == (p, nm, c) for p, nm, c in names)


def test_keyword_sample_is_repeatable_and_layout_free(spark, data_root):
    data_dir = scale_dir(data_root, "sf0.01")
    a = io.weighted_keyword_sample(spark, data_dir, n=5000, seed=3)
    terms = spark.read.parquet(os.path.join(data_dir, "search_terms.parquet")).repartition(7)
    b = weighted_sample(spark, terms, 5000, 3, "keyword").select("row_id", "keyword")
    assert sorted(a.collect()) == sorted(b.collect())
    c = io.weighted_keyword_sample(spark, data_dir, n=5000, seed=4)
    assert sorted(a.collect()) != sorted(c.collect())


def test_sample_with_odd_weights(spark):
    items = spark.createDataFrame([("a", 0), ("b", 5), ("c", -2), ("d", 1)], "keyword string, weight long")
    got = weighted_sample(spark, items, 20_000, 1, "keyword").groupBy("keyword").count().collect()
    counts = {r.keyword: r["count"] for r in got}
    assert set(counts) == {"b", "d"}
    assert abs(counts["b"] - 20_000 * 5 / 6) <= 5 * math.sqrt(20_000 * 5 / 6)


def test_sketched_percentiles_within_rank_error(spark, data_root):
    data_dir = scale_dir(data_root, "sf0.01")
    approx = {r.batch_id: r for r in ms.approx_latency_percentiles(spark, data_dir).collect()}
    exact = {r.batch_id: r for r in ms.latency_by_batch(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    lat = ms.browse_latencies(spark.read.parquet(os.path.join(data_dir, "topic_messages.parquet")))
    values = {}
    for r in lat.where("latency_ms > 0").collect():
        values.setdefault(r.bucket, []).append(r.latency_ms)
    buckets = sorted({r.bucket for r in lat.select("bucket").distinct().collect()})
    for batch_id, bucket in enumerate(buckets):
        if batch_id not in approx:
            continue
        vals = sorted(values[bucket])
        allowed = max(1, int(0.001 * len(vals)))
        for p, col in ((95, "p95_latency_ms"), (99, "p99_latency_ms")):
            want = exact[batch_id][col]
            got = approx[batch_id][col]
            assert got in vals
            assert abs(vals.index(got) - vals.index(want)) <= allowed or got == want
