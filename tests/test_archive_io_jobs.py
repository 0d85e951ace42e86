"""Archive scan, validation, publishing, snapshot, lateness, rates, report and archiving jobs."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import scale_dir
from tests.oracle import check, duck
from trendlens.plans import archive_io as io
from trendlens.plans import batch_report as br
from trendlens.schemas import BROWSE_PAYLOAD, SEARCH_PAYLOAD

CASES = [
    (io.parse_archive_events, io.PARSE_ARCHIVE_EVENTS_SQL),
    (io.validate_events, io.VALIDATE_EVENTS_SQL),
    (io.snapshot_roundtrip, io.SNAPSHOT_ROUNDTRIP_SQL),
    (io.lateness_profile, io.LATENESS_PROFILE_SQL),
    (io.minute_event_rates, io.MINUTE_EVENT_RATES_SQL),
    (io.archive_topic_events, io.ARCHIVE_TOPIC_EVENTS_SQL),
    (br.batch_trend_report, br.BATCH_TREND_REPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = scale_dir(data_root, scale)
    check(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_messages_decode_to_the_archived_rows(spark, data_root, scale):
    data_dir = scale_dir(data_root, scale)
    published = io.publish_events(spark, data_dir)
    decoded = []
    for topic, schema in (("user_browse", BROWSE_PAYLOAD), ("user_search", SEARCH_PAYLOAD)):
        part = published.where(F.col("topic") == topic)
        assert part.where(F.col("value").contains("\\u")).count() == part.where(
            F.col("value").contains("\\\\u")).count()
        decoded.append((topic, schema, part.select(F.from_json("value", schema).alias("e")).select("e.*")))
    con = duck(data_dir)
    for topic, schema, df in decoded:
        fields = ", ".join(f'"{f}"' for f in schema.fieldNames())
        want = sorted(con.execute(f"SELECT {fields} FROM event_archive WHERE topic = '{topic}'").fetchall(),
                      key=repr)
        got = sorted((tuple(r) for r in df.collect()), key=repr)
        assert got == want


def test_batch_report_writes_one_file_per_report_and_a_run_report(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "report")
    archive = spark.read.parquet(os.path.join(scale_dir(data_root, "sf0.001"), "event_archive.parquet"))
    rows, run = br.run_batch_report(spark, archive, out)
    for stage, _ in br.STAGES:
        files = [f for f in os.listdir(os.path.join(out, stage)) if f.endswith(".json")]
        assert len(files) == 1
    report = json.loads(open([os.path.join(out, "run_report", f) for f in os.listdir(os.path.join(out, "run_report"))
                              if f.startswith("part-")][0]).read())
    assert report["total_records"] == run["total_records"] > 0
    assert set(report) >= {"load_time_sec", "hot_products_time_sec", "windowed_products_time_sec",
                           "hot_keywords_time_sec", "category_stats_time_sec", "total_time_sec",
                           "throughput_per_sec"}


def test_snapshot_of_missing_path_reads_as_no_rows(spark, scratch_dir):
    from trendlens.schemas import PRODUCT_SNAPSHOT
    from trendlens.sources.snapshots import read_json_output
    empty = read_json_output(spark, os.path.join(scratch_dir, "absent"), PRODUCT_SNAPSHOT)
    assert empty.count() == 0 and empty.schema == PRODUCT_SNAPSHOT


def test_snapshot_replaces_the_previous_one(spark, data_root, scratch_dir):
    path = os.path.join(scratch_dir, "snap")
    io.snapshot_roundtrip(spark, scale_dir(data_root, "sf0.01"), batch_id=1, snapshot_path=path)
    again = io.snapshot_roundtrip(spark, scale_dir(data_root, "sf0.001"), batch_id=2, snapshot_path=path)
    assert {r.batch_id for r in again.collect()} == {2}
    assert len([f for f in os.listdir(path) if f.endswith(".json")]) == 1


def test_validation_routes_rows_to_clean_and_quarantine(spark, data_root, scratch_dir):
    out = os.path.join(scratch_dir, "validated")
    rows = io.validate_events(spark, scale_dir(data_root, "odd"), output_dir=out)
    assert sorted(os.path.basename(p) for p in os.listdir(out) if p.startswith("valid=")) == ["valid=false",
                                                                                                  "valid=true"]
    clean = spark.read.parquet(os.path.join(out, "valid=true"))
    quarantine = spark.read.parquet(os.path.join(out, "valid=false"))
    assert clean.where(F.size("reasons") > 0).count() == 0
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    assert clean.count() + quarantine.count() == rows.count()
