"""Comparison helpers: DuckDB reference results against Spark results."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb

TABLES = ("customers", "products", "digital_activity", "train_labels", "eval_customers", "adoption_answers",
          "fraud_answers", "cashflow_answers", "loan_answers", "submission_files", "submission_rows")


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(root) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/**/*.parquet', union_by_name=true)"
                        if path.is_dir() else f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(root)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(_norm(v))) for v in row)


def _close(a, b, rel=1e-6, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return math.isclose(fa, fb, rel_tol=rel, abs_tol=abs_tol)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a.isoformat()[:19] == b.isoformat()[:19]
    return a == b


def assert_same_rows(spark_df, root: str, sql: str, key: list[str] | None = None, rel: float = 1e-6):
    """Spark rows equal DuckDB rows (as multisets), columns matched by name, doubles within tolerance."""
    cols, expected = duck_rows(root, sql)
    got_cols = spark_df.columns
    assert sorted(got_cols) == sorted(cols), (got_cols, cols)
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    assert len(got) == len(expected), (len(got), len(expected))
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    got.sort(key=lambda r: _key([r[i] for i in idx]) + _key(r))
    expected.sort(key=lambda r: _key([r[i] for i in idx]) + _key(r))
    for g, e in zip(got, expected):
        for c, a, b in zip(cols, g, e):
            assert _close(a, b, rel=rel), (c, g, e)
