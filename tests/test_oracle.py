"""Relational jobs against their reference SQL on the generated dumps."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows
from wikimaint.streaming import jobs as stream_jobs

ORDERED = {"draft_polluted_categories", "container_categories_with_pages",
           "disambiguation_categories_with_pages", "linked_orphans"}


def test_activity_stream_matches_reference_sql(spark, data_root, scratch):
    location = f"{data_root}/sf0.01"
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    stream_jobs.start_activity_stream(spark, location, out, ck, files_per_batch=1).awaitTermination()
    assert_same_rows(stream_jobs.read_activity(spark, out), location,
                     stream_jobs.REVISION_ACTIVITY_WINDOWS_SQL)
