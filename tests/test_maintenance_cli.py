"""Scheduled run: failures are isolated and a rerun finishes only what is left.
Command line: prints, or writes and replaces."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from wikimaint import jobs, load_wiki
from wikimaint.__main__ import main


def _broken(df, col=None):
    """The same rows, but reading ``col`` (default: the first column) fails."""
    col = col or df.columns[0]
    return df.withColumn(col, F.raise_error(F.lit("unreadable")).cast(df.schema[col].dataType))


def test_command_line(spark, data_root, scratch, capsys):
    location = f"{data_root}/sf0.001"
    main(["reminder_opt_ins", location, "--out", scratch, "--dry"])
    assert "user" in capsys.readouterr().out
    assert not os.path.exists(f"{scratch}/reminder_opt_ins")
    main(["reminder_opt_ins", location, "--out", scratch])
    main(["reminder_opt_ins", location, "--out", scratch])
    written = spark.read.parquet(f"{scratch}/reminder_opt_ins")
    assert written.count() == load_wiki(spark, location).template_link.filter(
        "tl_title = 'PleaseRemindMe' AND tl_namespace = 10 AND tl_from_namespace IN (2, 3)"
    ).select("tl_from").distinct().join(
        load_wiki(spark, location).wiki_page, F.col("tl_from") == F.col("page_id")).count()


@pytest.mark.parametrize("mode", ["static", "dynamic"])
def test_outbox_rerun_replaces_the_day(spark, scratch, mode):
    from wikimaint.sources.sinks import write_outbox

    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)

    rows = spark.createDataFrame([(1, 0, "m")], "optin_page_id long, pos int, text string")
    other = spark.createDataFrame([(2, 0, "n")], "optin_page_id long, pos int, text string")
    path = f"{scratch}/outbox"
    write_outbox(rows, path, "2026-03-15")
    write_outbox(other, path, "2026-03-16")
    write_outbox(rows, path, "2026-03-15")
    got = sorted((r.day, r.optin_page_id) for r in spark.read.parquet(path).collect())
    assert [(str(d), p) for d, p in got] == [("2026-03-15", 1), ("2026-03-16", 2)]
    write_outbox(rows.limit(0), path, "2026-03-15")  # nothing is due any more
    assert [r.optin_page_id for r in spark.read.parquet(path).collect()] == [2]


@pytest.mark.parametrize("job", ["publish_wiki_tables", "scheduled_maintenance_run", "report_lines", "merge_edit_conflicts",
                                 "roll_back_user_edits", "catch_up_reminders", "store_revision_texts", "patrol_backtest"])
def test_dry_runs_write_nothing_and_give_the_same_rows(spark, data_root, monkeypatch, job):
    location = f"{data_root}/odd"
    want = sorted(map(tuple, getattr(jobs, job)(spark, location).collect()), key=repr)

    def no_folder(*_):
        raise AssertionError("a dry run asked for a folder")

    monkeypatch.setattr(jobs, "run_folder", no_folder)
    assert sorted(map(tuple, getattr(jobs, job)(spark, location, dry=True).collect()), key=repr) == want
