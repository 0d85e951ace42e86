"""Compare a Spark job's rows with reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("event_archive", "topic_messages", "product_catalog", "search_terms", "batch_metrics",
          "board_rows", "run_stages", "run_deliveries")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) if not isinstance(x, float)
                 else (False, "float", round(x, 6)) for x in row)


def rows_equal(got: list, want: list, rel: float = 1e-9) -> tuple[bool, str]:
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=_key)
    w = sorted((tuple(_norm(x) for x in r) for r in want), key=_key)
    if len(g) != len(w):
        return False, f"row count {len(g)} != {len(w)}"
    for a, b in zip(g, w):
        if len(a) != len(b):
            return False, f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    if x is not y:
                        return False, f"{a} != {b}"
                elif not math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9):
                    return False, f"{a} != {b}"
            elif x != y:
                return False, f"{a} != {b}"
    return True, ""


def check(spark_df, sql: str, data_dir: str) -> None:
    con = duck(data_dir)
    want = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    assert list(spark_df.columns) == cols, f"columns {spark_df.columns} != {cols}"
    got = [tuple(r) for r in spark_df.collect()]
    ok, why = rows_equal(got, want)
    assert ok, why
