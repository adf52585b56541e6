"""Streaming reads of the wiki tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wikimaint.sources.tables import SCHEMAS


# Table bytes that a batch takes at most. Every batch meets the static tables anew and
# commits all state, so a backlog in many small batches would cost its square.
BATCH_BYTES = 8 << 30


def stream_glob(location: str, table: str) -> str:
    """A path pattern matching ``<location>/<table>.parquet`` whether it is
    one file or a folder of files (file streams need a pattern or folder)."""
    return f"{location.rstrip('/')}/{table}.parq[u]et"


def read_stream(spark: SparkSession, location: str, table: str,
                files_per_batch: int | None = None) -> DataFrame:
    """Stream one table's files in arrival order. A batch takes all that have
    arrived, up to :data:`BATCH_BYTES`, or ``files_per_batch`` of them if given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    return spark.readStream.schema(SCHEMAS[table]).option(*limit).parquet(stream_glob(location, table))
