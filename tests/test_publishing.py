"""Published tables and report lines."""

from __future__ import annotations

import pytest

from wikimaint import load_wiki
from wikimaint.plans import  pending, publishing


def test_publishing_twice_gives_the_same(spark, data_root, scratch):
    w = load_wiki(spark, f"{data_root}/odd")
    first = {r.table_name: (r.published, r.quarantined) for r in publishing.publish_wiki_tables(w, scratch).collect()}
    again = {r.table_name: (r.published, r.quarantined) for r in publishing.publish_wiki_tables(w, scratch).collect()}
    assert first == again and len(first) == 9
    queue = pending.load_pending_queue(w)
    assert first["pending"] == (queue.filter("valid").count(), queue.filter("not valid").count())
    assert first["page_link"] == (w.page_link.distinct().count(), 0)
