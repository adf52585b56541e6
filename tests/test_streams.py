"""Streams over split input: same result as the batch job, across restarts."""

from __future__ import annotations

import os
import random

import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from wikimaint import load_wiki
from wikimaint.plans import latest_text
from wikimaint.sources.parts import PartTable
from wikimaint.streaming import jobs as stream_jobs
from wikimaint.streaming import link_counts


def _split_copy(src: str, dst: str, tables: dict[str, int]) -> None:
    """Copy a dump, writing the named tables as several files (in file order)."""
    os.makedirs(dst, exist_ok=True)
    for name in os.listdir(src):
        table = name.removesuffix(".parquet")
        data = pq.read_table(os.path.join(src, name))
        if table in tables:
            os.makedirs(os.path.join(dst, name))
            parts = tables[table]
            step = -(-data.num_rows // parts)
            for i in range(parts):
                pq.write_table(data.slice(i * step, step), os.path.join(dst, name, f"part-{i:03d}.parquet"))
        else:
            pq.write_table(data, os.path.join(dst, name))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_latest_text_stream_and_merge_order(spark, data_root, scratch):
    src = f"{data_root}/odd"
    loc = f"{scratch}/dump"
    _split_copy(src, loc, {"page_revision": 5})
    wiki = load_wiki(spark, loc)
    expected = _rows(latest_text.latest_per_page(wiki.page_revision))
    table, ck = f"{scratch}/latest", f"{scratch}/latest_ck"
    stream_jobs.start_latest_text_stream(spark, loc, table, ck, files_per_batch=1).awaitTermination()
    stream_jobs.start_latest_text_stream(spark, loc, table, ck, files_per_batch=1).awaitTermination()
    assert _rows(latest_text.read_latest_table(spark, table)) == expected
    # Merging the same batches in another order, one of them twice, gives the same table.
    parts = sorted(os.listdir(f"{loc}/page_revision.parquet"))
    random.Random(7).shuffle(parts)
    target = f"{scratch}/merged"
    for name in parts + parts[:1]:
        batch = spark.read.parquet(f"{loc}/page_revision.parquet/{name}")
        latest_text.upsert_batch(spark, target, batch)
        if name == parts[2]:
            latest_text.compact_latest_table(spark, target)
    assert _rows(latest_text.read_latest_table(spark, target)) == expected


def test_new_stream_adds_to_an_existing_text_table(spark, data_root, scratch):
    src = f"{data_root}/sf0.001"
    _split_copy(src, f"{scratch}/dump", {"page_revision": 2})
    table = f"{scratch}/latest"
    for i, name in enumerate(sorted(os.listdir(f"{scratch}/dump/page_revision.parquet"))):
        half = f"{scratch}/half{i}/page_revision.parquet"
        spark.read.parquet(f"{scratch}/dump/page_revision.parquet/{name}").write.parquet(half)
        stream_jobs.start_latest_text_stream(
            spark, f"{scratch}/half{i}", table, f"{scratch}/checkpoint{i}").awaitTermination()
    assert _rows(latest_text.read_latest_table(spark, table)) == \
        _rows(latest_text.latest_per_page(load_wiki(spark, src).page_revision))


def test_activity_windows(spark, data_root, scratch):
    src = f"{data_root}/odd"
    loc = f"{scratch}/dump"
    _split_copy(src, loc, {"page_revision": 3})
    out, ck = f"{scratch}/act", f"{scratch}/act_ck"
    stream_jobs.start_activity_stream(spark, loc, out, ck, files_per_batch=1).awaitTermination()
    got = _rows(stream_jobs.read_activity(spark, out))
    revs = spark.read.parquet(f"{src}/page_revision.parquet").dropDuplicates(["rev_id"])
    pages = spark.read.parquet(f"{src}/wiki_page.parquet")
    revs.createOrReplaceTempView("r")
    pages.createOrReplaceTempView("p")
    expected = _rows(spark.sql(
        "SELECT date_trunc('hour', r.rev_timestamp) AS window_start, p.page_namespace AS namespace,"
        " count(DISTINCT r.rev_id) AS revisions, count(DISTINCT r.rev_actor) AS editors"
        " FROM r LEFT JOIN p ON p.page_id = r.rev_page GROUP BY 1, 2"))
    assert got == expected


def test_parts_hold_only_their_own_rows(spark, scratch):
    table = PartTable(spark, f"{scratch}/table")
    assert table.read() is None
    table.compact(lambda df: df)
    for i in range(3):
        table.append(spark.range(i, i + 2))
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 1, 2, 2, 3]
    assert table.superseded() == []
    table.compact(lambda df: df.distinct().coalesce(1))
    assert len(table.read().inputFiles()) == 1 and len(table.superseded()) == 3
    table.append(spark.range(9, 10))
    spark.range(5).write.parquet(f"{scratch}/table/merged-unfinished/rows")  # a compaction that died
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 9]
    table.compact(lambda df: df.distinct())
    assert sorted(r.id for r in table.read().collect()) == [0, 1, 2, 3, 9]


def test_link_counts_survive_restarts_and_late_revisions(spark, data_root, scratch):
    src = f"{data_root}/odd"
    loc = f"{scratch}/dump"
    _split_copy(src, loc, {"page_revision": 4})
    changes, counts = f"{scratch}/changes", f"{scratch}/counts"
    q = link_counts.start_link_change_stream(spark, loc, changes, f"{scratch}/ck1", files_per_batch=1, available_now=False)
    while not q.recentProgress:
        q.awaitTermination(1)
    q.stop()
    for _ in range(2):
        link_counts.start_link_change_stream(spark, loc, changes, f"{scratch}/ck1", files_per_batch=1).awaitTermination()
        link_counts.start_link_count_stream(spark, changes, counts, f"{scratch}/ck2").awaitTermination()
    assert_same_rows(link_counts.read_link_counts(spark, counts), src, link_counts.LINK_COUNTS_SQL)


@pytest.mark.parametrize("start, table", [
    (stream_jobs.start_activity_stream, "page_revision"),
    (stream_jobs.start_patrol_stream, "triage_page"),
    (stream_jobs.start_null_pending_stream, "pending_review"),
    (link_counts.start_link_change_stream, "page_revision"),
])
def test_a_backlog_of_small_files_is_one_batch(spark, data_root, scratch, start, table):
    loc = f"{scratch}/dump"
    _split_copy(f"{data_root}/sf0.001", loc, {table: 3})
    query = start(spark, loc, f"{scratch}/out", f"{scratch}/checkpoint")
    query.awaitTermination()
    assert len([p for p in query.recentProgress if p["numInputRows"]]) == 1
