"""Small hand-built wiki snapshots for tests."""

from __future__ import annotations

import datetime as dt

from wikimaint.sources.tables import SCHEMAS, Wiki

T0 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def wiki_of(spark, **tables) -> Wiki:
    """A snapshot from rows given in schema order; tables not named are empty."""
    frames = {name: spark.createDataFrame(rows, SCHEMAS[name]) for name, rows in tables.items()}
    return Wiki.from_frames(spark, frames)


def page(pid, ns, title, redirect=0, latest=None):
    return (pid, ns, title, redirect, latest if latest is not None else pid * 10, 100, T0)


def rev(rid, page_id, content, actor=1, ts=None, parent=0):
    return (rid, page_id, parent, actor, ts or T0, 0, len(content or ""), None, content)
