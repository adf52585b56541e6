"""Web archives: pages written as WARC records and read back.

Payloads of equal content are stored once; later records refer to it. Records
beyond a size limit are cut into segments, which the reader gathers by their
origin, puts in order, checks against the total length and joins before it
decodes the chunked transfer framing. Archives are gzipped text files of Spark's
own reader and writer, so they may lie in any store that Spark reads.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from wikimaint.config import run_folder
from wikimaint.llm.text import load, spread_lookup

# Shortest payload that is stored once for all pages that have it.
SHARED_BYTES = 1000
SEGMENT_BYTES = 32 * 1024
CHUNK_BYTES = 8 * 1024

_VERSION = "WARC/1."
# The line before a chunk: its size in hexadecimal, and extensions that don't matter.
_CHUNK_SIZE = re.compile(rb"[ \t]*([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n")
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
_FIELDS = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "origin_id"]
_SCHEMA = (", ".join(f"{f} string" for f in _FIELDS)
           + ", segment long, total_length long, entity_length long, block binary")


def _header(*lines: tuple[str, Column]) -> Column:
    """Header lines, without those whose value is null."""
    return F.concat_ws("", *[F.concat(F.lit(name + ": "), value.cast("string"), F.lit("\r\n")) for name, value in lines])


def _pieces(data: Column, size: int) -> Column:
    """The parts of a binary column of ``size`` bytes each, as strings of raw bytes."""
    count = F.greatest(F.ceil(F.octet_length(data) / size), F.lit(1)).cast("int")
    return F.transform(F.sequence(F.lit(0), count - 1),
                       lambda i: F.substring(data, i * size + 1, F.lit(size)).cast("string"))


def _record_name(page: str, digest: str, copy: Column) -> Column:
    """Start of a record id: the page, its content, and the number among equal rows."""
    return F.concat(F.lit("<urn:page:"), F.col(page).cast("string"), F.lit(":"), digest, F.lit(":"), copy.cast("string"))


def write_archives(pages: DataFrame, path: str) -> None:
    """Write a record for each row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``.

    Null pages have an empty payload. Of equal payloads of :data:`SHARED_BYTES`
    or more, the page with the largest id is a ``response`` and the others are
    ``revisit`` records that refer to it. Rows need a ``page_id``; others are left out.
    Repeated rows are written each, under ids of their own.
    """
    rows = pages.filter("page_id is not null").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).withColumn(
        "digest", F.sha1("payload"))
    shared = (rows.filter(F.octet_length("payload") >= SHARED_BYTES).groupBy("digest")
              .agg(F.max("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).filter("copies > 1"))
    rows = spread_lookup(rows, shared.select("digest", "first"), "digest", F.col("page_id"), keep_copy=True)
    # Rows of one page and content lie together after the lookup.
    equal = Window.partitionBy("digest", "_copy", "page_id").orderBy("url")
    rows = rows.withColumn("copy", F.row_number().over(equal))
    revisit = F.coalesce(F.col("first") != F.col("page_id"), F.lit(False))
    chunks = F.array_join(F.transform(_pieces(F.col("payload"), CHUNK_BYTES), lambda c: F.when(
        F.octet_length(c) > 0, F.concat(F.lower(F.hex(F.octet_length(c))), F.lit("\r\n"), c, F.lit("\r\n")))
        .otherwise("")), "")
    http = F.when(revisit, F.concat(F.lit(_HTTP_HEAD + "Content-Length: "), F.octet_length("payload").cast("string"),
                                    F.lit("\r\n\r\n"))).otherwise(
        F.concat(F.lit(_HTTP_HEAD + "Transfer-Encoding: chunked\r\n\r\n"), chunks, F.lit("0\r\n\r\n")))
    rows = rows.select("page_id", "url", "digest", "first", "copy", revisit.alias("revisit"), http.cast("binary").alias("http"))
    total = F.octet_length("http")
    rows = rows.select("*", total.alias("total"), F.posexplode(_pieces(F.col("http"), SEGMENT_BYTES)).alias("at", "block"))
    own = _record_name("page_id", "digest", F.col("copy"))
    name = F.concat(own, F.lit(">"))
    cut, last = F.col("total") > SEGMENT_BYTES, (F.col("at") + 1) * SEGMENT_BYTES >= F.col("total")
    head = _header(
        ("WARC-Type", F.when(F.col("at") > 0, "continuation").when(F.col("revisit"), "revisit").otherwise("response")),
        ("WARC-Record-ID", F.when(F.col("at") == 0, name).otherwise(
            F.concat(own, F.lit(":"), (F.col("at") + 1).cast("string"), F.lit(">")))),
        ("WARC-Target-URI", F.regexp_replace("url", "[\r\n]", "")),
        ("WARC-Payload-Digest", F.when(F.col("at") == 0, F.concat(F.lit("sha1:"), "digest"))),
        ("WARC-Refers-To", F.when(F.col("revisit"), F.concat(_record_name("first", "digest", F.lit(1)), F.lit(">")))),
        ("WARC-Segment-Number", F.when(cut, F.col("at") + 1)),
        ("WARC-Segment-Origin-ID", F.when(F.col("at") > 0, name)),
        ("WARC-Segment-Total-Length", F.when(cut & last, F.col("total"))),
        ("Content-Length", F.octet_length("block")))
    # A record ends with two line ends, which the text writer puts after each row.
    rows.select(F.concat(F.lit(_VERSION + "1\r\n"), head, F.lit("\r\n"), "block").alias("value")).write.option(
        "lineSep", "\r\n\r\n").option("compression", "gzip").text(path)


def _parse(fragment: bytes) -> tuple[dict[str, str], int, int]:
    """Header fields of a record, where its block starts and how long it is."""
    end = fragment.find(b"\r\n\r\n")
    fields = {}
    for line in fragment[:max(end, 0)].decode("utf-8", "replace").split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields, end + 4, int(fields.get("content-length") or 0)


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Records of archives read as the texts between version marks. A block that
    holds such a mark itself comes in parts, which its length tells to join."""
    held, file, need = b"", None, 0
    fields, start = {}, 0
    for batch in batches:
        for text, own in zip(batch.column("value"), batch.column("file").to_pylist()):
            text = text.as_py() or b""
            if own == file and len(held) < need:
                held += _VERSION.encode() + text
            else:
                held, file = text, own
                fields, start, size = _parse(text)
                need = start + size if fields else 0
            if fields and len(held) >= need:
                yield fields, held[start:need]
                held, need = b"", 0


def decode_body(message: bytes) -> bytes:
    """The body of an HTTP message, freed from chunked framing if it has one.

    A body that is announced as chunked but isn't comes back as it is.
    """
    head, _, body = message.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value for name, _, value in (line.partition(b":") for line in head.split(b"\r\n"))}
    if b"chunked" not in fields.get(b"transfer-encoding", b"").lower():
        return body
    out, at = [], 0
    while size_line := _CHUNK_SIZE.match(body, at):
        start = size_line.end()
        size = int(size_line[1], 16)
        if size == 0:
            return b"".join(out)
        at = start + size
        if body[at:at + 2] != b"\r\n":
            break
        out.append(body[start:at])
        at += 2
    return body


@F.arrow_udf(BinaryType())
def _bodies(messages: pa.Array) -> pa.Array:
    return pa.array([None if m is None else decode_body(m) for m in messages.to_pylist()], pa.binary())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of the gzipped archives in ``path``, segments put together.

    Returns ``record_id, record_type, target_uri, refers_to, payload_digest,
    entity_length`` (as the HTTP header of a revisit gives it) and ``payload``:
    null for revisits, and for records of which segments are missing or whose
    segments do not add up to the stated total length.
    """
    texts = (spark.read.option("lineSep", _VERSION).text(path)
             .select(F.col("value").cast("binary").alias("value"), F.xxhash64("_metadata.file_path").alias("file")))

    def parse(segments: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows: list[tuple] = []
            size = 0
            for f, block in _records(batches):
                if ("warc-segment-number" in f) != segments:
                    continue
                kind, entity = f.get("warc-type"), None
                if kind == "revisit":
                    head = block.lower().partition(b"content-length:")[2].split(b"\r\n")[0].strip()
                    entity, block = int(head) if head.isdigit() else None, None
                elif not segments:
                    block = decode_body(block)
                number, total = f.get("warc-segment-number"), f.get("warc-segment-total-length")
                own = f.get("warc-record-id")
                rows.append((own, kind, f.get("warc-target-uri"), f.get("warc-refers-to"), f.get("warc-payload-digest"),
                             f.get("warc-segment-origin-id", own), int(number) if number else None,
                             int(total) if total else None, entity, block))
                size += len(block or b"")
                if size > 1 << 22:
                    yield _batch(rows)
                    rows, size = [], 0
            if rows:
                yield _batch(rows)
        return run

    kept = ["record_id", "record_type", "target_uri", "refers_to", "payload_digest", "entity_length"]
    whole = texts.mapInArrow(parse(False), _SCHEMA).select(*kept, F.col("block").alias("payload"))
    parts = texts.mapInArrow(parse(True), _SCHEMA)
    joined = parts.groupBy("origin_id").agg(
        F.array_sort(F.collect_list(F.struct("segment", F.col("block").cast("string").alias("block")))).alias("parts"),
        F.max("total_length").alias("total"),
        *[F.max(F.when(F.col("segment") == 1, F.col(c))).alias(c) for c in kept])
    message = F.array_join(F.transform("parts", lambda p: p["block"]), "").cast("binary")
    complete = (F.octet_length(message) == F.col("total")) & (F.element_at("parts", -1)["segment"] == F.size("parts"))
    joined = joined.select(*kept, F.when(complete, message).alias("message"))
    return whole.unionByName(joined.select(*kept, _bodies("message").alias("payload")))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * len(_FIELDS) + [pa.int64()] * 3 + [pa.binary()]
    names = _FIELDS + ["segment", "total_length", "entity_length", "block"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def page_records(records: DataFrame) -> DataFrame:
    """``page_id, payload_bytes, payload_digest, record_type, refers_to`` of the
    records that :func:`write_archives` made."""
    number = "<urn:page:([0-9-]+):"
    return records.select(
        F.regexp_extract("record_id", number, 1).cast("long").alias("page_id"),
        F.when(F.col("record_type") == "revisit", F.col("entity_length"))
        .otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(F.col("record_type") == "revisit", F.substring_index("payload_digest", ":", -1))
        .otherwise(F.sha1("payload")).alias("payload_digest"),
        "record_type",
        F.expr(f"try_cast(regexp_extract(refers_to, '{number}', 1) as long)").alias("refers_to"))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Write every page to new archives in the shared folder and list what they hold."""
    path = run_folder(spark, "archives")
    write_archives(load(spark, location, "pages"), path)
    return page_records(read_archives(spark, path))
