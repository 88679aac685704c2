"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = ["activity_landed", "activity_payloads", "weather_landed", "weather_payloads", "body_log",
          "body_log_legacy", "body_entries", "athletes", "targets"]


def duckdb_rows(sql: str, folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, (int, float)):
        f = float(v)
        return ("num", None if math.isnan(f) else f)
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("x", v)


def _key(row):
    return tuple((k, round(x, 6) if isinstance(x, float) else ("" if x is None else str(x))) for k, x in row)


def assert_same_rows(spark_rows, spark_cols, duck_rows, duck_cols, rel_tol=1e-9, abs_tol=1e-9):
    assert list(spark_cols) == list(duck_cols), (spark_cols, duck_cols)
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in duck_rows), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for col, (ka, va), (kb, vb) in zip(spark_cols, ra, rb):
            if ka == "num" and kb == "num" and va is not None and vb is not None:
                assert math.isclose(va, vb, rel_tol=rel_tol, abs_tol=abs_tol), (col, ra, rb)
            else:
                assert (ka, va) == (kb, vb), (col, ra, rb)
