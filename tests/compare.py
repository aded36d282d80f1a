"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = [
    "wine_samples",
    "sample_uploads",
    "score_requests",
    "label_revisions",
    "panel_followups",
    "wineries",
    "model_weights",
    "embeddings",
]


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(v):
    # Sort key that is stable under tiny floating differences.
    if isinstance(v, float):
        return ("f", float(f"{v:.6g}"))
    if isinstance(v, tuple):
        return ("t", tuple(_key(x) for x in v))
    if v is None:
        return ("0", "")
    return (type(v).__name__, v)


def _close(a, b, rel, abs_tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, int) and isinstance(b, int):
        return a == b
    return a == b


def compare(spark_names, spark_rows, duck_names, duck_rows, rel=1e-9, abs_tol=1e-9):
    """Return a list of problems (empty when the results agree)."""
    problems = []
    if list(spark_names) != list(duck_names):
        problems.append(f"columns differ: {spark_names} vs {duck_names}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}")
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=lambda r: tuple(_key(x) for x in r))
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=lambda r: tuple(_key(x) for x in r))
    bad = 0
    for x, y in zip(a, b):
        if not _close(x, y, rel, abs_tol):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs:\n  spark  {x}\n  duckdb {y}")
    if bad > 3:
        problems.append(f"... {bad} rows differ in total")
    return problems
