"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ["ad_impressions", "ad_requests", "late_outcomes", "csv_lines", "column_roles", "search_grid", "events"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of_sql(con, sql: str):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def rows_of_spark(df):
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same(df, con, sql: str, digits: int = 6, float_tol: float = 1e-6):
    """Same column names (in order), same number of rows and the same multiset of rows."""
    s_cols, s_rows = rows_of_spark(df)
    d_cols, d_rows = rows_of_sql(con, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))

    def key(r):
        return tuple((x is None, str(type(x).__name__), _norm(x, 4) if not isinstance(x, float) else round(x, 4))
                     for x in r)

    a = sorted(s_rows, key=lambda r: tuple("" if x is None else str(_norm(x, 4)) for x in r))
    b = sorted(d_rows, key=lambda r: tuple("" if x is None else str(_norm(x, 4)) for x in r))
    bad = 0
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    ok = u is None and v is None
                else:
                    ok = abs(float(u) - float(v)) <= float_tol * max(1.0, abs(float(v)))
            else:
                ok = _norm(u, digits) == _norm(v, digits)
            if not ok:
                bad += 1
                if bad < 5:
                    print("mismatch", x, y)
                break
    assert bad == 0, f"{bad} rows differ"
    del key
