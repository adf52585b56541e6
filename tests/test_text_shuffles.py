"""Jobs on some pages move the texts of these pages only."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.builders import page
from wikimaint.operators.revisions import MARK_WORDS, near_revisions

TEXT = "{{Asbox|name=Old}}" + "x" * 1000


@pytest.fixture()
def large_pages(spark):
    """Joins as for page tables too large to be sent to all tasks."""
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    for k, v in changed.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_near_revisions_keep_all_wanted_and_few_others(spark):
    revs = spark.range(-50_000, 50_000).select(F.col("id").alias("rev_id"), F.lit("t").alias("content"))
    wanted = spark.range(-50_000, 50_000, 10).union(spark.range(10))
    kept = near_revisions(revs, wanted)
    assert kept.columns == revs.columns
    assert kept.join(wanted, kept.rev_id == wanted.id, "left_semi").count() == 10_009
    assert kept.count() < 10_200 and kept.distinct().count() == kept.count()
    assert near_revisions(revs, wanted.limit(0)).count() == 0
    assert MARK_WORDS * 64 > 100 * 100_000
