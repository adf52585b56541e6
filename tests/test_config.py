"""The shared folder for checkpoints and job output."""

from __future__ import annotations

from wikimaint.config import RECOMMENDED_CONF, run_folder, shared_dir


def test_run_folders_are_unique_below_the_shared_folder(spark):
    base = shared_dir(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(base.rstrip("/") + "/wikimaint/job-")


def test_recommended_settings_are_applied(spark):
    for key in ("spark.sql.adaptive.enabled", "spark.sql.session.timeZone"):
        assert spark.conf.get(key) == RECOMMENDED_CONF[key]
