"""Declared schemas and lazy loading of the wiki tables.

Tables are read with an explicit schema (no inference), so a scan reads
only the columns a job selects and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L, _I, _S, _TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "wiki_page": _schema(
        ("page_id", _L), ("page_namespace", _I), ("page_title", _S),
        ("page_is_redirect", _I), ("page_latest", _L), ("page_len", _L),
        ("page_touched", _TS)),
    "page_revision": _schema(
        ("rev_id", _L), ("rev_page", _L), ("rev_parent_id", _L), ("rev_actor", _L),
        ("rev_timestamp", _TS), ("rev_minor", _I), ("rev_len", _L),
        ("rev_comment", _S), ("content", _S)),
    "link_target": _schema(("lt_id", _L), ("lt_namespace", _I), ("lt_title", _S)),
    "page_link": _schema(("pl_from", _L), ("pl_from_namespace", _I), ("pl_target_id", _L)),
    "category_link": _schema(
        ("cl_from", _L), ("cl_to", _S), ("cl_type", _S), ("cl_timestamp", _TS)),
    "template_link": _schema(
        ("tl_from", _L), ("tl_from_namespace", _I), ("tl_namespace", _I), ("tl_title", _S)),
    "wiki_actor": _schema(("actor_id", _L), ("actor_user", _L), ("actor_name", _S)),
    "triage_page": _schema(
        ("ptrp_page_id", _L), ("ptrp_reviewed", _I), ("ptrp_last_reviewed_by", _L),
        ("ptrp_created", _TS), ("ptrp_reviewed_updated", _TS)),
    "triage_tag": _schema(("ptrpt_page_id", _L), ("ptrpt_tag_id", _I), ("ptrpt_value", _S)),
    "local_user_group": _schema(("ug_user", _L), ("ug_group", _S), ("ug_expiry", _TS)),
    "global_account": _schema(
        ("gu_id", _L), ("gu_name", _S), ("gu_registration", _TS),
        ("gu_groups", T.ArrayType(_S, True))),
    "pending_review": _schema(
        ("pr_page_id", _L), ("pr_stable_revid", _L), ("pr_revid", _L),
        ("pr_pending_since", _TS), ("pr_size_diff", _I)),
    "accepted_draft": _schema(
        ("ad_id", _L), ("ad_title", _S), ("ad_accepted", _TS), ("ad_text", _S),
        ("ad_categories", T.ArrayType(_S, True))),
    "redirect_review": _schema(
        ("rr_id", _L), ("rr_title", _S), ("rr_target", _S), ("rr_actor", _L),
        ("rr_decided", _TS), ("rr_accepted", _I)),
    "allowlist_change": _schema(("al_id", _L), ("al_user", _S), ("al_changed", _TS), ("al_listed", _I)),
    "edit_conflict": _schema(
        ("ec_id", _L), ("ec_page_id", _L), ("ec_refused", _TS), ("ec_base", _S),
        ("ec_edited", _S), ("ec_current", _S)),
}

TABLES = tuple(SCHEMAS)


def table_path(location: str, name: str) -> str:
    """Path of one table below a dump folder: ``<location>/<name>.parquet``."""
    return f"{location.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Scan one wiki table from Parquet with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


class Wiki:
    """The wiki tables of one snapshot, loaded on first use.

    Build it from a dump folder with :func:`load_wiki`, or from DataFrames
    already in hand (tests, other formats, JDBC) with :meth:`from_frames`.
    Attribute names are the table names, e.g. ``wiki.category_link``.
    """

    def __init__(self, spark: SparkSession, location: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.location = location
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Wiki":
        """Wrap DataFrames; missing tables are read as empty tables."""
        return cls(spark, None, frames)

    def table(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise KeyError(f"unknown wiki table {name!r}")
        if name not in self._frames:
            if self.location is None:
                self._frames[name] = self.spark.createDataFrame([], SCHEMAS[name])
            else:
                self._frames[name] = read_table(self.spark, self.location, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Wiki":
        """A copy of this snapshot with one table replaced."""
        frames = dict(self._frames)
        frames[name] = df
        return Wiki(self.spark, self.location, frames)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


def load_wiki(spark: SparkSession, location: str,
              overrides: dict[str, DataFrame] | None = None) -> Wiki:
    """Open the wiki tables stored as ``<location>/<table>.parquet``.

    ``overrides`` supplies some tables from elsewhere, for example global
    accounts read over JDBC from a second database; they are cast to the
    declared schema so the jobs see the same types.
    """
    frames = {name: df.select(*[df[f.name].cast(f.dataType).alias(f.name)
                                for f in SCHEMAS[name].fields])
              for name, df in (overrides or {}).items()}
    return Wiki(spark, location, frames)
