"""Write captures of web pages as WARC records, and put archives together again.

A capture has three records: the request, the response (or, where another
capture has the same payload, a revisit that refers to it) and metadata.  The
request and the metadata name the response in WARC-Concurrent-To; reading joins
the records of a capture through such links, whichever record holds them, and
returns one nested row for each.

Archives are written and read by Spark's text files, so any store will do.  They
are compressed, and so read from beginning to end by one task each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.components import connected_components
from claimscope.operators.joins import join_checked
from claimscope.sources.store import RunFolder

# Payloads of fewer bytes are written in full each time.
LEAST_REVISIT_BYTES = 1000

VERSION = "WARC/1.1"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE = "\r\n"

_RECORD = "record_id string, record_type string, concurrent_to array<string>, headers map<string,string>, http string, payload binary"


def _record_id(name: Column, role: str) -> Column:
    return F.concat(F.lit("<urn:capture:"), name.cast("string"), F.lit(f":{role}>"))


def capture_id(record_id: Column) -> Column:
    """The page id in a record id of ``write_captures``; null for a page without one."""
    return F.regexp_extract(record_id, r"^<urn:capture:(-?\d+)[:.]", 1).try_cast("long")


def _record(fields: list[tuple[str, Column]], block: Column) -> Column:
    """A record but for its last line feed; fields that are null are left out."""
    lines = [F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_LINE)) for name, value in fields]
    length = F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(_LINE))
    header = F.concat_ws("", F.lit(VERSION + _LINE), *lines, length)
    return F.concat(header, F.lit(_LINE), block, F.lit("\r\n\r"))


def write_captures(
    pages: DataFrame,
    path: str,
    date: str = "1970-01-01T00:00:00Z",
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    least_revisit_bytes: int = LEAST_REVISIT_BYTES,
) -> None:
    """Write three records for every page to ``path``.

    Of pages with equal payloads of at least ``least_revisit_bytes`` bytes, that
    with the largest id is a response and the others are revisits without
    payload.  Null html is an empty payload, a null url leaves out the record's
    WARC-Target-URI.  ``date`` is the time of capture of all pages.  Page ids
    must be integers.  Rows with a null or repeated id are captures of their own
    too; nothing can refer to them by id, so their payloads are always written
    in full.  Other columns are ignored.
    """
    run = RunFolder(pages.sparkSession)
    page = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.regexp_replace(F.col(url_col), r"[\x00-\x20]", "%20").alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
    ).withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    shared_ids = page.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1 AND id IS NOT NULL")
    shared_ids = run.materialize(shared_ids.select("id", F.lit(True).alias("ambiguous")), "shared_ids")
    page = join_checked(page, shared_ids, "id", "left").withColumn("ambiguous", F.coalesce("ambiguous", F.col("id").isNull()))
    # Digests alone travel to find repeats, counted within each task first.
    repeated = (
        page.filter((F.col("bytes") >= least_revisit_bytes) & ~F.col("ambiguous"))
        .groupBy("digest", "bytes")
        .agg(F.max("id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    repeated = run.materialize(repeated, "repeated_payloads")
    page = join_checked(page, repeated, ["digest", "bytes"], "left")
    # A row number tells apart the records of rows that their id does not.
    number = F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("."), F.monotonically_increasing_id().cast("string"))
    page = page.withColumn("name", F.when(F.col("ambiguous"), number).otherwise(F.col("id").cast("string")))
    revisit = F.col("first_id").isNotNull() & (F.col("first_id") != F.col("id")) & ~F.col("ambiguous")
    response_id = _record_id(F.col("name"), "response")
    shared = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url"))]
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    response = _record(
        [
            ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
            ("WARC-Record-ID", response_id),
            *shared,
            ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
            ("WARC-Profile", F.when(revisit, _REVISIT_PROFILE)),
            ("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id"), "response"))),
            ("Content-Type", F.lit("application/http; msgtype=response")),
        ],
        F.concat(http, F.when(revisit, "").otherwise(F.col("html"))),
    )
    target = F.regexp_extract(F.coalesce("url", F.lit("")), "^[a-z]+://([^/?#]*)([^#]*)", 0)
    host, resource = (F.regexp_extract(target, "^[a-z]+://([^/?#]*)(.*)", i) for i in (1, 2))
    request = _record(
        [
            ("WARC-Type", F.lit("request")),
            ("WARC-Record-ID", _record_id(F.col("name"), "request")),
            *shared,
            ("WARC-Concurrent-To", response_id),
            ("Content-Type", F.lit("application/http; msgtype=request")),
        ],
        F.concat(F.lit("GET "), F.when(resource.startswith("/"), resource).otherwise(F.concat(F.lit("/"), resource)),
                 F.lit(" HTTP/1.1\r\nHost: "), host, F.lit("\r\n\r\n")),
    )
    metadata = _record(
        [
            ("WARC-Type", F.lit("metadata")),
            ("WARC-Record-ID", _record_id(F.col("name"), "metadata")),
            *shared,
            ("WARC-Concurrent-To", response_id),
            ("Content-Type", F.lit("application/warc-fields")),
        ],
        F.concat(F.lit("payload-characters: "), F.length("html").cast("string"), F.lit(_LINE)),
    )
    records = page.select(F.explode(F.array(request, response, metadata)).alias("value"))
    records.write.option("compression", "gzip").option("lineSep", "\n").text(path)


def _parse(record: bytes, length: int, header: list[bytes]) -> tuple:
    fields, concurrent = {}, []
    for line in header:
        name, _, value = line.partition(b":")
        name, value = name.strip().lower().decode("latin-1"), value.strip().decode("utf-8", "replace")
        fields[name] = value
        if name == "warc-concurrent-to":
            concurrent.append(value)
    block = record[:length]
    http = None
    if fields.get("content-type", "").startswith("application/http"):
        head, found, body = block.partition(b"\r\n\r\n")
        http, block = head.decode("latin-1"), body if found else b""
    return (
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        concurrent,
        list(fields.items()),
        http,
        block,
    )


_ARROW = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("concurrent_to", pa.list_(pa.string())),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("http", pa.string()),
        ("payload", pa.binary()),
    ]
)

# Rows and bytes of records passed on at once.
_BATCH_ROWS, _BATCH_BYTES = 2000, 1 << 23


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Task function: lines (file number, value) in file order to records; holds one record at a time."""
    rows, held = [], 0
    file, header, block, have, length = None, None, [], 0, -1

    def batch_of() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _ARROW, strict=True)], schema=_ARROW)

    for batch in batches:
        for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if name != file:
                file, header, block, have, length = name, None, [], 0, -1
            if length >= 0:
                block.append(line)
                have += len(line) + 1
                # A record ends with two line ends after its block.
                if have >= length + 4:
                    rows.append(_parse(b"\n".join(block), length, header))
                    held += length
                    header, block, have, length = None, [], 0, -1
                    if len(rows) >= _BATCH_ROWS or held >= _BATCH_BYTES:
                        yield batch_of()
                        rows, held = [], 0
            elif header is None:
                if line.startswith(b"WARC/"):
                    header = []
            elif line.strip():
                header.append(line)
            else:
                sizes = [re.fullmatch(rb"(?i)content-length:\s*(\d+)\s*", x) for x in header]
                length = next((int(m[1]) for m in sizes if m), 0)
    if rows:
        yield batch_of()


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """One row per WARC record: its id, type, the records it is concurrent to, headers, HTTP head and payload.

    Header names are in lower case; of a repeated one, ``headers`` has the last value.  The payload is the block without its HTTP
    head.  A record that its file cuts off is left out.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    # A number tells each line's file: paths are longer than most lines.
    return lines.select(F.xxhash64("_metadata.file_path").alias("file"), F.col("value").cast("binary")).mapInArrow(_records, _RECORD)


def _joined_stars(records: DataFrame, run: RunFolder) -> DataFrame:
    """(star, capture) of the stars that belong to a larger capture.

    A star is named after the least record that its records name.  Most captures
    are one star, whose centre names no record; only the links between stars are
    searched for chains.
    """
    links = records.filter(F.size("concurrent_to") > 0).select("record_id", "concurrent_to", F.array_min("concurrent_to").alias("b"))
    several = links.select(F.explode("concurrent_to").alias("a"), "b").filter("a <> b")
    named = links.select(F.explode("concurrent_to").alias("a")).distinct()
    onward = join_checked(links.select(F.col("record_id").alias("a"), "b"), named, "a", "left_semi").filter("a <> b")
    joined = run.materialize(several.unionByName(onward), "joined_stars")
    return connected_components(joined).select(F.col("node").alias("star"), F.col("component").alias("capture"))


def assemble_captures(records: DataFrame) -> DataFrame:
    """Join the records of each capture: one row (capture, response, request, metadata).

    Records belong together if one names the other in WARC-Concurrent-To, also
    over several steps and whichever of them does; a record without links is a
    capture of its own.  ``capture`` is the id of one of the records named.
    ``response`` is a response or revisit record.  A capture without one of the
    records has null there; of several in one role, the first by payload digest
    and id is taken.  Records without an id are left out.
    """
    spark = records.sparkSession
    run = RunFolder(spark)
    # Archives are parsed once; the links are then read without the payloads.
    known = records.filter(F.col("record_id").isNotNull())
    known.write.option("compression", "zstd").parquet(run.stage_path("records"))
    records = spark.read.schema(known.schema).parquet(run.stage_path("records"))
    stars = records.withColumn("star", F.coalesce(F.array_min("concurrent_to"), "record_id"))
    joined = join_checked(stars, _joined_stars(records, run), "star", "left")
    part = F.struct("record_id", "record_type", "headers", "http", "payload")
    order = F.struct(F.element_at("headers", F.lit("warc-payload-digest")), "record_id")
    roles = {"response": ("response", "revisit"), "request": ("request",), "metadata": ("metadata",)}
    return joined.groupBy(F.coalesce("capture", "star").alias("capture")).agg(
        *[F.min_by(part, F.when(F.col("record_type").isin(*types), order)).alias(role) for role, types in roles.items()]
    )
