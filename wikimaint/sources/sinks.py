"""Writers for job outputs.

Every writer overwrites its target, so re-running a job replaces its
previous output instead of adding a second copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a result table as Parquet, replacing what was there.

    All earlier partitions go, whatever the session's overwrite mode. With
    ``partition_by`` rows are brought together by partition first, large
    partitions being split, so that few tasks write to each folder.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stored(df: DataFrame, out: str | None, name: str) -> DataFrame:
    """``df`` written to ``out/name`` and read again; in a dry run (``out`` is
    None) ``df`` itself, and nothing is written."""
    if out is None:
        return df
    write_table(df, f"{out}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{out}/{name}")


def write_report(report: DataFrame, path: str) -> None:
    """Write a one-row ``content`` report as a text file folder."""
    report.select("content").coalesce(1).write.mode("overwrite").text(path)


def write_with_quarantine(clean: DataFrame, rejected: DataFrame, path: str,
                          partition_by: list[str] | None = None) -> None:
    """Write accepted rows to ``path/clean`` and rejected rows (with their
    reason) to ``path/quarantine``."""
    write_table(clean, f"{path}/clean", partition_by)
    write_table(rejected, f"{path}/quarantine")


def write_outbox(outbox: DataFrame, path: str, day: str) -> None:
    """Write one day's reminder messages; re-running the day replaces that
    day's partition and no other, also when no message is due any more."""
    write_table(outbox, f"{path.rstrip('/')}/day={day}")


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
