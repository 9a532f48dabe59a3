"""Compare a Spark result with a DuckDB reference result, row multiset against row multiset."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

BRONZE_TABLES = ("readmission_raw", "provider_raw", "geovar_raw", "landing_lines")


def duck(data_dir: str, tables=BRONZE_TABLES) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "isoformat"):
        if isinstance(v, pd.Timestamp):
            v = v.to_pydatetime()
        try:
            return v.replace(tzinfo=None).isoformat()
        except TypeError:
            return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns=None):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    data = res.fetchall()
    cols = columns or names
    idx = [names.index(c) for c in cols]
    return cols, [tuple(_norm(r[i]) for i in idx) for r in data]


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, tol):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_df, con, sql, columns=None, tol=1e-6, key_columns=None):
    """Assert both sides hold the same rows on the reference SQL's columns."""
    cols, expected = rows_of_duck(con, sql, columns)
    got = rows_of_spark(spark_df, cols)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    if key_columns:
        ki = [cols.index(k) for k in key_columns]
        sort = lambda r: tuple(_key([r[i] for i in ki]))
    else:
        sort = _key
    got.sort(key=sort)
    expected.sort(key=sort)
    for g, e in zip(got, expected):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), f"row differs:\n spark {g}\n duck  {e}"
