"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import math
import os

import duckdb

from pricewatch.schemas import TABLES


def duck_rows(tables: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "", x if x is not None else 0)
                 for x in row)


def same_rows(left, right) -> str | None:
    """None when the multisets agree (doubles to 1e-12 relative), else a message."""
    a = sorted((tuple(_norm(v) for v in r) for r in left), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in right), key=_key)
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-12, abs_tol=1e-12):
                    return f"rows differ: {x} vs {y}"
            elif u != v:
                return f"rows differ: {x} vs {y}"
    return None


def check_against_sql(spark_df, tables: str, sql: str):
    cols, expected = duck_rows(tables, sql)
    got = [tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()]
    return same_rows(got, expected)
