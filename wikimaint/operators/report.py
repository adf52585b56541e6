"""Rendering of result tables as one page of text.

A report page is one string, so its last step is one group. Everything
before it stays distributed: rows are range-partitioned on the sort key,
each partition concatenates its own sorted lines, and the final group only
joins one chunk per partition, in partition order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wikimaint.config import ensure_checkpoint_dir
from wikimaint.functions.titles import display_title


def ordered_text(df: DataFrame, line: Column, order: list[Column], sep: str) -> DataFrame:
    """One row ``(text, lines)``: ``line`` of every row joined by ``sep``.

    ``order`` lists ascending sort keys (negate a count for descending
    order). With no input rows ``text`` is empty and ``lines`` is 0.
    """
    keys = [k.alias(f"_k{i}") for i, k in enumerate(order)]
    key_names = [f"_k{i}" for i in range(len(order))]
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(*keys, line.alias("_line"))
    ranged = rows.repartitionByRange(parts, *[F.col(k) for k in key_names])
    chunks = (ranged.withColumn("_chunk", F.spark_partition_id())
              .groupBy("_chunk")
              .agg(F.array_join(
                  F.transform(F.array_sort(F.collect_list(F.struct(*key_names, "_line"))),
                              lambda x: x["_line"]), sep).alias("_text"),
                   F.count(F.lit(1)).alias("_n")))
    return chunks.agg(
        F.coalesce(F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "_text"))),
                        lambda x: x["_text"]), sep), F.lit("")).alias("text"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("lines"))


def wikitable_report(df: DataFrame, key: str, headers: tuple[str, str], intro: str,
                     link_prefix: str = "", count: str = "count") -> DataFrame:
    """Ranked counts as a sortable wiki table below an intro paragraph.

    Rows are ordered by ``count`` descending, then ``key`` ascending on the
    stored (underscore) form; links show the key in display form. The
    result is one row with column ``content`` and has no final newline.
    """
    line = F.concat(F.lit("|-\n| [["), F.lit(link_prefix), display_title(key),
                    F.lit("]] || "), F.col(count).cast("string"))
    body = ordered_text(df, line, [-F.col(count), F.col(key)], "\n")
    head = f'{intro}\n\n{{| class="wikitable sortable" \n! {headers[0]} !! {headers[1]}'
    return body.select(
        F.concat(F.lit(head),
                 F.when(F.col("lines") > 0, F.concat(F.lit("\n"), F.col("text")))
                 .otherwise(F.lit("")),
                 F.lit("\n|}")).alias("content"))


def json_array_report(df: DataFrame, fields: list[str], order: list[str]) -> DataFrame:
    """Rows as one compact JSON array of objects, ``[]`` when empty.

    Keys follow ``fields``; strings keep non-ASCII characters as they are.
    """
    line = F.to_json(F.struct(*[F.col(f) for f in fields]))
    body = ordered_text(df, line, [F.col(o) for o in order], ",")
    return body.select(F.concat(F.lit("["), F.col("text"), F.lit("]")).alias("content"))


def numbered(df: DataFrame, line: Column, order: list[Column]) -> DataFrame:
    """``pos, line`` of every row, ``pos`` counting from 0 by ``order``.

    Rows are sorted by ranges; only the row counts of the ranges meet in one task.
    The ranges are checkpointed, so that numbers stay the same when tasks are repeated.
    """
    ensure_checkpoint_dir(df.sparkSession)
    keys = [k.alias(f"_k{i}") for i, k in enumerate(order)]
    names = [f"_k{i}" for i in range(len(order))]
    rows = (df.select(*keys, line.alias("line")).repartitionByRange(*names).sortWithinPartitions(*names)
            .select("line", F.monotonically_increasing_id().alias("_at")).checkpoint())
    # The id holds the partition above bit 33 and the row within it below.
    rows = rows.select("line", F.shiftright("_at", 33).alias("_range"),
                       F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_n")).select(
        "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    return rows.join(starts, "_range").select((F.col("_start") + F.col("_row")).alias("pos"), "line")


def wikitable_lines(df: DataFrame, key: str, headers: tuple[str, str], intro: str,
                    link_prefix: str = "", count: str = "count") -> DataFrame:
    """The lines of :func:`wikitable_report` as rows ``line_no, line``."""
    cells = F.concat(F.lit(f"| [[{link_prefix}"), display_title(key), F.lit("]] || "), F.col(count).cast("string"))
    rows = numbered(df, cells, [-F.col(count), F.col(key)])
    head = f'{intro}\n\n{{| class="wikitable sortable" \n! {headers[0]} !! {headers[1]}'.split("\n")
    first = len(head) + 2 * F.col("pos")
    body = rows.select(F.explode(F.array(
        F.struct(first.alias("line_no"), F.lit("|-").alias("line")),
        F.struct((first + 1).alias("line_no"), F.col("line").alias("line")))).alias("_l")).select("_l.*")
    top = df.sparkSession.createDataFrame(list(enumerate(head)), "line_no long, line string")
    end = rows.agg((len(head) + 2 * F.count(F.lit(1))).alias("line_no"), F.lit("|}").alias("line"))
    return top.unionByName(body).unionByName(end)


def json_lines(df: DataFrame, fields: list[str], order: list[str]) -> DataFrame:
    """The objects of :func:`json_array_report` as rows ``line_no, line``."""
    rows = numbered(df, F.to_json(F.struct(*[F.col(f) for f in fields])), [F.col(o) for o in order])
    return rows.select(F.col("pos").alias("line_no"), "line")


def wikitable_report_sql(rows_sql: str, key: str, headers: tuple[str, str], intro: str,
                         link_prefix: str = "") -> str:
    """Reference SQL (DuckDB) rendering the rows of ``rows_sql`` as
    :func:`wikitable_report` does."""
    head = f'{intro}\n\n{{| class="wikitable sortable" \n! {headers[0]} !! {headers[1]}'
    head_sql = head.replace("'", "''").replace("\n", "' || chr(10) || '")
    return f"""
SELECT '{head_sql}' || coalesce((
  SELECT string_agg(chr(10) || '|-' || chr(10) || '| [[{link_prefix}'
                    || replace({key}, '_', ' ') || ']] || ' || CAST(count AS VARCHAR), ''
                    ORDER BY count DESC, {key})
  FROM ({rows_sql})), '') || chr(10) || '|}}' AS content
"""


def json_array_report_sql(rows_sql: str, fields: list[str], order: str) -> str:
    """Reference SQL (DuckDB) rendering rows as :func:`json_array_report` does."""
    struct = ", ".join(f"'{f}': {f}" for f in fields)
    return f"""
SELECT '[' || coalesce(string_agg(CAST(to_json({{{struct}}}) AS VARCHAR), ',' ORDER BY {order}),
                       '') || ']' AS content
FROM ({rows_sql})
"""
