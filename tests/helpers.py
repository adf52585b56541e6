"""Comparison helpers: Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from wikimaint.sources.tables import TABLES, table_path


def duckdb_rows(location: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(location, name)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def assert_same_rows(df, location: str, sql: str, ordered: bool = False):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(location, sql)
    assert s_cols == d_cols
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in s_rows] == \
               [tuple(_norm(v) for v in r) for r in d_rows]
    else:
        assert normalized(s_rows) == normalized(d_rows)


def shuffled_bytes(df) -> int:
    """Runs ``df`` and returns the bytes that its own plan shuffled (adaptive execution has to be off)."""
    df = df.select("*")  # a plan of its own, since one run before skips its shuffles
    df.collect()

    def total(node) -> int:
        own = node.metrics().apply("dataSize").value() if node.nodeName() == "Exchange" else 0
        return own + sum(total(node.children().apply(i)) for i in range(node.children().size()))

    return total(df._jdf.queryExecution().executedPlan())
