"""A Parquet table that grows by small parts and is put together when read.

Each write adds a part with its own rows only. Readers see all parts, so the
rows must be of a kind whose versions can be merged in any order and more than
once. From time to time the parts are compacted into one, apart from the
writers: a compacted part lists the parts that it stands for, and readers leave
those out. A part counts once it is complete, so a writer that dies midway, a
batch written twice or two compactions at once do no harm.

Superseded parts are left in place, since a reader may still be on them;
:meth:`PartTable.superseded` names the folders that can go.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wikimaint.sources.sinks import is_complete


class PartTable:
    """The parts below ``path``: ``<part>/rows`` and, if compacted, ``<part>/stands_for``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _names(self) -> list[str]:
        context = self.spark.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(self.path)
        files = folder.getFileSystem(context._jsc.hadoopConfiguration())
        return [s.getPath().getName() for s in files.listStatus(folder)] if files.exists(folder) else []

    def _parts(self) -> tuple[list[str], set[str]]:
        """Names of the current parts, and of those that they stand for."""
        plain = [n for n in self._names() if n.startswith("part-") and is_complete(self.spark, f"{self.path}/{n}/rows")]
        merged = [n for n in self._names()
                  if n.startswith("merged-") and is_complete(self.spark, f"{self.path}/{n}/stands_for")]
        lists = [f"{self.path}/{n}/stands_for" for n in merged]
        old = {r.value for r in self.spark.read.text(lists).collect()} if lists else set()
        return sorted(set(plain + merged) - old), old

    def append(self, rows: DataFrame) -> None:
        """Add ``rows`` as a part of their own."""
        rows.write.parquet(f"{self.path}/part-{uuid.uuid4().hex}/rows")

    def read(self) -> DataFrame | None:
        """The rows of all current parts; None before the first write."""
        names, _ = self._parts()
        return self._rows(names) if names else None

    def _rows(self, names: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{n}/rows" for n in names])

    def compact(self, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Replace the current parts by one that holds their merged rows.

        Parts written meanwhile stay current.
        """
        names, _ = self._parts()
        if len(names) < 2:
            return
        target = f"{self.path}/merged-{uuid.uuid4().hex}"
        merge(self._rows(names)).write.parquet(f"{target}/rows")
        self.spark.createDataFrame([(n,) for n in names], "name string").coalesce(1).write.text(f"{target}/stands_for")

    def superseded(self) -> list[str]:
        """Folders that no new reader needs any more."""
        return [f"{self.path}/{n}" for n in sorted(self._parts()[1])]
