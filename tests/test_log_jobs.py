"""Run-log and board jobs against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.conftest import scale_dir
from tests.oracle import check
from trendlens.plans import boards as bd
from trendlens.plans import run_logs as rl

CASES = [
    (rl.metrics_log_dedup, rl.METRICS_LOG_DEDUP_SQL),
    (rl.stream_run_summary, rl.STREAM_RUN_SUMMARY_SQL),
    (rl.latency_trend, rl.LATENCY_TREND_SQL),
    (rl.batch_run_report, rl.BATCH_RUN_REPORT_SQL),
    (rl.stage_time_share, rl.STAGE_TIME_SHARE_SQL),
    (rl.mode_comparison, rl.MODE_COMPARISON_SQL),
    (bd.dashboard_leaderboard, bd.DASHBOARD_LEADERBOARD_SQL),
    (bd.board_current_counts, bd.BOARD_CURRENT_COUNTS_SQL),
    (bd.rank_movement, bd.RANK_MOVEMENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    data_dir = scale_dir(data_root, scale)
    check(job(spark, data_dir), sql, data_dir)


def test_missing_board_location_reads_as_no_rows(spark, scratch_dir):
    out = bd.dashboard_leaderboard(spark, os.path.join(scratch_dir, "nowhere"))
    assert out.count() == 0
    assert "item_count" in out.columns


def test_batch_order_spans_blocks(spark):
    from trendlens.operators.sequence import ordinal_within
    rows = [(1, b) for b in range(0, 50, 3)] + [(2, 7), (2, 1)]
    df = spark.createDataFrame(rows, "run_id long, batch_id long")
    got = {(r.run_id, r.batch_id): r.n for r in ordinal_within(df, ["run_id"], "batch_id", "n", 4).collect()}
    for run in (1, 2):
        ids = sorted(b for (r, b) in got if r == run)
        assert [got[(run, b)] for b in ids] == list(range(1, len(ids) + 1))


def test_metrics_upsert_replaces_replayed_lines(spark, scratch_dir):
    from trendlens.operators.runlogs import latest_metric_lines
    from trendlens.schemas import BATCH_METRICS
    from trendlens.sources.logs import upsert_partitioned
    # Metrics lines made up for the test: run 1 replays batch 1 after a restart.
    first = [(1, 0, 1, 10, 1.0, 2.0, 3.0, 1, 100.0), (1, 1, 2, 20, 1.0, 2.0, 3.0, 2, 110.0),
             (2, 0, 1, 5, 1.0, 1.0, 1.0, 0, 100.0)]
    replay = [(1, 1, 1, 25, 9.0, 9.0, 9.0, 2, 130.0), (1, 2, 2, 30, 1.0, 2.0, 3.0, 3, 140.0)]
    path = os.path.join(scratch_dir, "log")
    upsert_partitioned(spark, spark.createDataFrame(first, BATCH_METRICS), path, "run_id", latest_metric_lines,
                       BATCH_METRICS)
    log = upsert_partitioned(spark, spark.createDataFrame(replay, BATCH_METRICS), path, "run_id",
                             latest_metric_lines, BATCH_METRICS)
    got = sorted((r.run_id, r.batch_id, r.record_count) for r in log.collect())
    assert got == [(1, 0, 10), (1, 1, 25), (1, 2, 30), (2, 0, 5)]


def data_files(path: str) -> int:
    return sum(name.endswith(".parquet") for _, _, names in os.walk(path) for name in names)


def test_metrics_log_has_few_files_a_run(spark, scratch_dir):
    from trendlens.schemas import BATCH_METRICS
    # Metrics lines made up for the test: 30 runs of 40 batches.
    lines = [(run, batch, batch + 1, 10, 1.0, 2.0, 3.0, 1, 100.0 + batch) for run in range(30) for batch in range(40)]
    spark.createDataFrame(lines, BATCH_METRICS).write.parquet(f"{scratch_dir}/batch_metrics.parquet")
    log = rl.metrics_log_dedup(spark, scratch_dir, f"{scratch_dir}/log")
    assert sorted(map(tuple, log.collect())) == lines
    assert data_files(f"{scratch_dir}/log") <= 30 + 8  # one a run, and one more wherever a task's range ends


def test_board_state_merge_replaces_older_counts(spark, scratch_dir):
    import datetime as dt
    from trendlens.operators.boards import board_items, latest_updates
    from trendlens.schemas import BOARD_ROWS
    from trendlens.sources.logs import upsert_partitioned
    from pyspark.sql.types import StructType
    w = (dt.datetime(2024, 6, 15, 18, 0), dt.datetime(2024, 6, 15, 18, 5))
    t = dt.datetime(2024, 6, 15, 18, 1)
    # Published rows made up for the test: keyword "k" grows from 2 to 5 across batches.
    first = [(1, "keywords", 3, t, w, None, None, None, None, "k", 2),
             (1, "keywords", 3, t, w, None, None, None, None, "j", 1)]
    later = [(1, "keywords", 4, t + dt.timedelta(seconds=10), w, None, None, None, None, "k", 5),
             (1, "keywords", 2, t - dt.timedelta(seconds=10), w, None, None, None, None, "j", 9)]
    path = os.path.join(scratch_dir, "state")
    items = board_items(spark.createDataFrame(first, BOARD_ROWS))
    schema = StructType(items.schema.fields)
    upsert_partitioned(spark, items, path, "run_id", latest_updates, schema)
    state = upsert_partitioned(spark, board_items(spark.createDataFrame(later, BOARD_ROWS)), path, "run_id",
                               latest_updates, schema)
    got = sorted((r.keyword, r.item_count, r.batch_id) for r in state.collect())
    assert got == [("j", 1, 3), ("k", 5, 4)]


def test_board_state_has_few_files_a_run(spark, scratch_dir):
    import datetime as dt
    from trendlens.schemas import BOARD_ROWS
    start = dt.datetime(2024, 6, 15, 18, 0)
    window = (start, start + dt.timedelta(minutes=5))
    # Published rows made up for the test: 30 runs count 20 keywords twice.
    rows = [(run, "keywords", batch, start + dt.timedelta(minutes=batch), window, None, None, None, None, f"k{k}", batch + k)
            for run in range(30) for batch in (1, 2) for k in range(20)]
    spark.createDataFrame(rows, BOARD_ROWS).write.parquet(f"{scratch_dir}/board_rows.parquet")
    state = bd.board_current_counts(spark, scratch_dir, f"{scratch_dir}/state")
    found = sorted((row.run_id, row.current_count, row.keyword, row.last_batch_id) for row in state.collect())
    assert found == [(run, 2 + k, f"k{k}", 2) for run in range(30) for k in range(20)]
    assert data_files(f"{scratch_dir}/state") <= 30 + 8


def test_logs_of_many_runs_have_few_folders(spark, scratch_dir):
    import datetime as dt
    from trendlens.schemas import BATCH_METRICS, BOARD_ROWS
    from trendlens.sources.logs import LOG_GROUPS
    start = dt.datetime(2024, 6, 15, 18, 0)
    window = (start, start + dt.timedelta(minutes=5))
    # Published rows and metrics lines made up for the test: 400 runs.
    boards = [(run, "keywords", batch, start, window, None, None, None, None, "k", batch + run)
              for run in range(400) for batch in (1, 2)]
    lines = [(run, batch, batch + 1, 10, 1.0, 2.0, 3.0, 1, 100.0 + batch) for run in range(400) for batch in (1, 2)]
    spark.createDataFrame(boards, BOARD_ROWS).write.parquet(f"{scratch_dir}/board_rows.parquet")
    spark.createDataFrame(lines, BATCH_METRICS).write.parquet(f"{scratch_dir}/batch_metrics.parquet")
    state = bd.board_current_counts(spark, scratch_dir, f"{scratch_dir}/state")
    log = rl.metrics_log_dedup(spark, scratch_dir, f"{scratch_dir}/log")
    assert sorted((row.run_id, row.current_count) for row in state.collect()) == [(run, run + 2) for run in range(400)]
    assert sorted(map(tuple, log.collect())) == lines
    for path in (f"{scratch_dir}/state", f"{scratch_dir}/log"):
        assert sum("=" in name for name in os.listdir(path)) <= LOG_GROUPS <= 100
        assert data_files(path) <= LOG_GROUPS + 8


@pytest.mark.parametrize("folder_per_run", [False, True])
def test_upsert_keeps_all_other_runs(spark, scratch_dir, folder_per_run):
    from trendlens.operators.runlogs import latest_metric_lines
    from trendlens.schemas import BATCH_METRICS
    from trendlens.sources.logs import upsert_partitioned

    def lines(runs, count, written):
        # Metrics lines made up for the test.
        return spark.createDataFrame([(run, 0, 1, count, 1.0, 2.0, 3.0, 1, written) for run in runs], BATCH_METRICS)

    path = f"{scratch_dir}/log"
    if folder_per_run:
        lines(range(100), 10, 100.0).write.partitionBy("run_id").parquet(path)
    else:
        upsert_partitioned(spark, lines(range(100), 10, 100.0), path, "run_id", latest_metric_lines, BATCH_METRICS)
    log = upsert_partitioned(spark, lines([7, 200], 25, 130.0), path, "run_id", latest_metric_lines, BATCH_METRICS)
    assert log.columns == BATCH_METRICS.fieldNames()
    assert sorted((row.run_id, row.record_count) for row in log.collect()) == [
        (run, 25 if run in (7, 200) else 10) for run in [*range(100), 200]]
