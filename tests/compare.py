"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def data_dir(scale: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(value):
    """A hashable, engine-independent form of one value."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6) if value != value.to_integral_value() else int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, canon(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return canon(value.asDict(recursive=False))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return value


def spark_rows(df, columns):
    return [tuple(canon(r[c]) for c in columns) for r in df.collect()]


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    idx = [names.index(c) for c in columns]
    return [tuple(canon(row[i]) for i in idx) for row in cur.fetchall()]


def json_canon(text):
    return canon(json.loads(text)) if text is not None else None


def assert_same(actual, expected, label=""):
    key = lambda r: repr(r)
    a, e = sorted(actual, key=key), sorted(expected, key=key)
    if a != e:
        missing = [r for r in e if r not in a][:5]
        extra = [r for r in a if r not in e][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(e)} expected\n"
                             f"missing: {missing}\nextra: {extra}")
