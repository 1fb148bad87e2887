"""WARC archives written and read as tables of record chunks.

A page becomes one WARC record, or several when its payload is long: the
format's own segments carry record identifier and chunk number, so neither the
writer nor the reader needs an output buffer for a whole long record. Archives
are plain Spark text output whose row separator is the blank line that ends a
WARC record; they can be written to and split over any file system Spark knows.

Pages with equal payloads are stored once: the page with the largest identifier
holds the payload, the others are ``revisit`` records that point to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkwise.llm.store import written

END = "\r\n\r\n"
VERSION = "WARC/1.1\r\n"
CHUNK_BYTES = 64 * 1024


def base32_sha1(hex_digest: Column) -> Column:
    """A hexadecimal SHA-1 as base32: every ten digits are 40 bits, which are eight letters."""
    part = lambda i: F.lpad(F.conv(F.substring(hex_digest, 10 * i + 1, 10), 16, 32), 8, "0")
    return F.translate(F.concat(*[part(i) for i in range(4)]),
                       "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def plan_records(pages: DataFrame, min_revisit_bytes: int = 0, id_col: str = "page_id", url_col: str = "url",
                 payload_col: str = "html") -> DataFrame:
    """(page_id, url, payload, payload_bytes, payload_digest, refers_to) for every page.

    ``refers_to`` is null for pages that hold their payload. The largest
    identifier per digest comes from a partial aggregation over identifiers
    and digests alone, so a payload shared by a third of all pages costs one
    row per task. Rows that repeat the largest identifier all hold the payload.
    """
    p = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                     F.encode(F.coalesce(F.col(payload_col), F.lit("")), "utf-8").alias("payload"))
    p = p.withColumns({"payload_bytes": F.octet_length("payload").cast("long"),
                       "payload_digest": base32_sha1(F.sha1("payload"))})
    shared = (p.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
              .agg(F.max("page_id").alias("holder"), F.min("page_id").alias("_first"))
              .where("holder > _first").drop("_first"))
    shared = written(shared, "warc-shared")
    return (p.join(shared, "payload_digest", "left")
            .withColumn("refers_to", F.when(F.col("page_id").isNull() | (F.col("page_id") < F.col("holder")),
                                            F.col("holder")))
            .drop("holder"))


def _field(name: str, value: Column) -> Column:
    """A header line; empty when the value is null. Line breaks in values are escaped."""
    text = F.regexp_replace(F.regexp_replace(value.cast("string"), "\r", "%0D"), "\n", "%0A")
    return F.coalesce(F.concat(F.lit(f"{name}: "), text, F.lit("\r\n")), F.lit(""))


def write_warc(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES, **columns) -> None:
    """Write ``pages`` as WARC files below ``path`` (which must be new); see :func:`plan_records`.

    Null pages identifiers and addresses leave their header lines out. A
    payload that holds the text between two records is cut inside it, so the
    archive stays splittable at record borders whatever pages contain.
    """
    p = plan_records(pages, **columns)
    revisit = F.col("refers_to").isNotNull()
    # Cut positions: multiples of the chunk size, and the middle of any record border inside the payload.
    text = F.col("payload").cast("string")
    pieces = F.when(revisit, F.array(F.lit("").cast("binary"))).when(
        F.contains(text, F.lit(END + VERSION)),
        F.transform(F.split(text, r"(?<=\r\n\r\nWA)(?=RC/1\.1\r\n)"), lambda x: F.encode(x, "utf-8"))).otherwise(
        F.array("payload"))
    cut = lambda b: F.transform(
        F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length(b) - 1, F.lit(0)) / chunk_bytes).cast("int")),
        lambda i: F.substring(b, i * chunk_bytes + 1, F.lit(chunk_bytes)))
    d = p.select("page_id", "url", "payload_bytes", "payload_digest", "refers_to",
                 F.md5(F.concat_ws("|", "page_id", "payload_digest", F.monotonically_increasing_id()))
                 .alias("record_id"), F.flatten(F.transform(pieces, cut)).alias("chunks"))
    d = d.select("*", F.size("chunks").alias("n"), F.posexplode("chunks").alias("k", "chunk"))
    first, many = F.col("k") == 0, F.col("n") > 1
    kind = F.when(~first, "continuation").when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    uuid = lambda c: F.concat(F.lit("<urn:uuid:"), F.regexp_replace(c, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"),
                              F.lit(">"))
    head = F.concat(
        F.lit(VERSION), _field("WARC-Type", kind),
        _field("WARC-Record-ID", uuid(F.when(first, F.col("record_id")).otherwise(
            F.md5(F.concat_ws("|", "record_id", "k"))))),
        _field("WARC-Segment-Origin-ID", F.when(~first, uuid(F.col("record_id")))),
        _field("WARC-Segment-Number", F.when(many, F.col("k") + 1)),
        _field("WARC-Segment-Total-Length", F.when(many & (F.col("k") == F.col("n") - 1), F.col("payload_bytes"))),
        _field("WARC-Date", F.lit("1970-01-01T00:00:00Z")),
        _field("WARC-Target-URI", F.col("url")), _field("WARC-Page-ID", F.col("page_id")),
        _field("WARC-Refers-To-Page-ID", F.col("refers_to")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _field("WARC-Payload-Length", F.col("payload_bytes")),
        _field("Content-Type", F.lit("text/html")), _field("Content-Length", F.octet_length("chunk")))
    row = F.concat(F.encode(head, "utf-8"), F.lit(b"\r\n"), "chunk").cast("string")
    d.select(row.alias("value")).write.option("lineSep", END).text(path)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """(record_id, chunk_no, page_id, url, record_type, refers_to, payload_bytes, digest, n_chunks_open, chunk).

    One row per stored record or segment; ``whole`` marks records without further segments.
    """
    raw = spark.read.option("lineSep", END + VERSION).text(path).where(F.length("value") > 0)
    head = F.substring_index("value", END, 1)
    get = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r]*)", 1), F.lit(""))
    body = F.col("value").cast("binary")
    d = raw.select(head.alias("head"), body.alias("body"))
    size = get("Content-Length").cast("int")
    return d.select(
        F.coalesce(get("WARC-Segment-Origin-ID"), get("WARC-Record-ID")).alias("record_id"),
        F.coalesce(get("WARC-Segment-Number").cast("int"), F.lit(1)).alias("chunk_no"),
        get("WARC-Segment-Number").isNull().alias("whole"),
        get("WARC-Page-ID").cast("long").alias("page_id"), get("WARC-Target-URI").alias("url"),
        get("WARC-Type").alias("record_type"), get("WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
        get("WARC-Payload-Length").cast("long").alias("stated_bytes"),
        F.substring_index(get("WARC-Payload-Digest"), ":", -1).alias("stated_digest"),
        F.substring("body", F.octet_length("head") + len(END) + 1, size).alias("chunk"))


_JOINED = "page_id long, record_type string, refers_to long, payload_bytes long, hex string"


def _running_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of every segmented record; its chunks arrive in order, perhaps over several batches."""
    state, out = None, []
    for batch in batches:
        for r in zip(*[batch.column(c) for c in ("record_id", "page_id", "record_type", "refers_to", "chunk")]):
            key, page, kind, refers, chunk = (x.as_py() for x in r)
            if state is None or state[0] != key:
                if state:
                    out.append(state)
                state = [key, page, kind, refers, 0, hashlib.sha1()]
            state[4] += len(chunk)
            state[5].update(chunk)
    out += [state] if state else []
    cols = list(zip(*[(p, k, r, n, h.hexdigest()) for _, p, k, r, n, h in out])) or [[]] * 5
    yield pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(cols, (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()))],
        names=["page_id", "record_type", "refers_to", "payload_bytes", "hex"])


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to) from the archives below ``path``.

    Sizes and digests of stored payloads are taken from the payload bytes
    themselves: whole records in one expression, segmented ones by a digest
    carried from chunk to chunk. Revisit records state those of the payload
    they refer to.
    """
    c = read_chunks(spark, path)
    own = F.col("record_type") == "response"
    whole = c.where("whole").select(
        "page_id", F.when(own, F.octet_length("chunk")).otherwise(F.col("stated_bytes")).cast("long")
        .alias("payload_bytes"),
        F.when(own, base32_sha1(F.sha1("chunk"))).otherwise(F.col("stated_digest")).alias("payload_digest"),
        "record_type", "refers_to")
    parts = (c.where("not whole").select("record_id", "chunk_no", "page_id", "record_type", "refers_to", "chunk")
             .repartition("record_id").sortWithinPartitions("record_id", "chunk_no")
             .mapInArrow(_running_digests, _JOINED))
    return whole.unionByName(parts.select("page_id", "payload_bytes", base32_sha1(F.col("hex")).alias("payload_digest"),
                                          "record_type", "refers_to"))
