"""Read a Parquet table into plain Python rows (UTC-naive datetimes)."""

import datetime as dt

import duckdb


def read_rows(folder: str, table: str) -> list[dict]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(f"SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    names = [d[0] for d in cur.description]
    out = []
    for values in cur.fetchall():
        row = dict(zip(names, values))
        for k, v in row.items():
            if isinstance(v, dt.datetime) and v.tzinfo is not None:
                row[k] = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        out.append(row)
    return out
