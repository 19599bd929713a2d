"""WARC archives: writing, reading, and assembling the records of each capture.

A crawler stores one exchange as several records: the response (or a revisit
record where the payload was seen before), the request and metadata. They name
each other in WARC-Concurrent-To headers. :func:`assemble_captures` follows
those names and returns one nested row per capture.
"""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAIN_TYPES = ("response", "revisit", "resource")
# Up to so many repeated payloads, their originals are sent to every task instead of shuffling the payloads.
_BROADCAST_REPEATS = 100_000

RECORD_SCHEMA = ("record_id string, type string, uri string, date string, concurrent_to array<string>, "
                 "refers_to string, payload_digest string, payload_bytes long, block binary")


def payload_digest(payload: Column) -> Column:
    """Upper-case base-32 SHA-1 of a string or binary column, as WARC headers carry it."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def first_with_payload(pages: DataFrame, key: str, payload: str, min_bytes: int = 0) -> DataFrame:
    """Add ``first_key``: the smallest ``key`` with the same payload, where that is another row.

    NULL for the first row of each payload and for payloads shorter than
    ``min_bytes``. A NULL payload equals an empty one.
    """
    content = F.coalesce(F.col(payload), F.lit(""))
    digests = (pages.filter(F.octet_length(content) >= min_bytes)
               .select(F.col(key).alias("_key"), F.sha1(content).alias("_digest")))
    firsts = digests.groupBy("_digest").agg(F.min("_key").alias("first_key"), F.count(F.lit(1)).alias("_n"))
    repeats = (digests.join(firsts.filter("_n > 1"), "_digest").filter("_key != first_key")
               .select("_key", "first_key").distinct().checkpoint())
    if repeats.count() <= _BROADCAST_REPEATS:
        repeats = F.broadcast(repeats)
    return pages.join(repeats, pages[key] == F.col("_key"), "left").drop("_key")


def record_text(type_: str, record_id: Column, uri: Column, date: Column, content_type: str, block: Column,
                **headers: Column) -> Column:
    """One WARC/1.1 record without its closing line breaks.

    ``headers`` add fields such as ``concurrent_to`` (WARC-Concurrent-To);
    those that are NULL are left out.
    """
    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))

    extra = [F.coalesce(line("WARC-" + name.replace("_", "-").title(), value), F.lit(""))
             for name, value in headers.items()]
    return F.concat(
        F.lit(f"WARC/1.1\r\nWARC-Type: {type_}\r\n"), line("WARC-Record-ID", F.concat(F.lit("<"), record_id, F.lit(">"))),
        F.coalesce(line("WARC-Target-URI", F.regexp_replace(uri, r"\s", "%20")), F.lit("")), line("WARC-Date", date), *extra,
        F.lit(f"Content-Type: {content_type}\r\n"), line("Content-Length", F.octet_length(block).cast("string")),
        F.lit("\r\n"), block)


def write_warc(records: DataFrame, column: str, folder: str, records_per_file: int = 50_000) -> None:
    """Write record texts as gzip-compressed archives into a new folder, in parallel."""
    (records.select(column).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(folder))


def _records(data: bytes):
    """(headers, block) of every record; lengths come from the headers, so payloads may hold anything."""
    at = data.find(b"WARC/")
    while at >= 0:
        end = data.index(b"\r\n\r\n", at)
        headers: dict[str, list[str]] = {}
        for line in data[at:end].split(b"\r\n")[1:]:
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers.setdefault(name.strip().lower(), []).append(value.strip())
        begin = end + 4
        end = begin + int(headers["content-length"][0])
        yield headers, data[begin:end]
        at = data.find(b"WARC/", end)


def _row(headers: dict[str, list[str]], block: bytes, with_blocks: bool) -> tuple:
    first = lambda name: headers.get(name, [None])[0]
    bare = lambda value: value and value.strip("<>")
    head, payload = b"", block
    if (first("content-type") or "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
    digest, size = base64.b32encode(hashlib.sha1(payload).digest()).decode(), len(payload)
    if first("warc-type") == "revisit":
        # The payload is in the record it refers to; this one keeps its digest and its HTTP headers.
        digest = (first("warc-payload-digest") or "").rpartition(":")[2] or None
        sizes = [v for k, _, v in (h.partition(b":") for h in head.split(b"\r\n")) if k.lower() == b"content-length"]
        size = int(sizes[0]) if sizes else None
    return (bare(first("warc-record-id")), first("warc-type"), first("warc-target-uri"), first("warc-date"),
            [bare(v) for v in headers.get("warc-concurrent-to", [])], bare(first("warc-refers-to")),
            digest, size, block if with_blocks else None)


def read_warc(spark: SparkSession, folder: str, blocks_of: tuple[str, ...] = (*MAIN_TYPES, "request", "metadata")) -> DataFrame:
    """Read all archives of a folder, plain or gzip-compressed, one row per record.

    ``blocks_of`` names the record types whose content is returned in
    ``block``; digest and size of the payload are always computed. One archive
    is one row of work, so archives should stay below a gigabyte or so.
    """
    schema = pa.schema([("record_id", pa.string()), ("type", pa.string()), ("uri", pa.string()), ("date", pa.string()),
                        ("concurrent_to", pa.list_(pa.string())), ("refers_to", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("block", pa.binary())])

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    def parse(batches):
        for files in batches:
            for content in files["content"]:
                data, rows, held = content.as_py(), [], 0
                data = gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data
                for headers, block in _records(data):
                    rows.append(_row(headers, block, headers["warc-type"][0] in blocks_of))
                    held += len(rows[-1][-1] or b"") + 200
                    if held > 4 << 20:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,gz,txt}").load(folder)
            .select("content").mapInArrow(parse, RECORD_SCHEMA))


def assemble_captures(records: DataFrame) -> DataFrame:
    """One nested row per capture: (capture_id, capture, requests, metadata).

    Records belong together if one names the other in WARC-Concurrent-To, in
    either direction, also through one record between them (metadata that
    names the request). ``capture`` is the response, revisit or resource
    record; a request or metadata record that leads to none forms a row of its
    own with a NULL ``capture``. Records that are repeated exactly count once.
    """
    is_main = F.col("type").isin(*MAIN_TYPES)
    named = records.select("record_id", "type", F.explode("concurrent_to").alias("other")).checkpoint()
    links = (named.select("record_id", "other")
             .unionByName(named.select(F.col("other").alias("record_id"), F.col("record_id").alias("other"))).distinct())
    mains = records.filter(is_main).select(F.col("record_id").alias("other"), F.col("record_id").alias("capture_id"))
    near = links.join(mains, "other").select("record_id", "capture_id", F.lit(1).alias("steps"))
    far = (links.join(near.select(F.col("record_id").alias("other"), "capture_id"), "other")
           .select("record_id", "capture_id", F.lit(2).alias("steps")))
    owners = (near.unionByName(far).groupBy("record_id").agg(F.min(F.struct("steps", "capture_id")).alias("_owner"))
              .select("record_id", F.col("_owner.capture_id").alias("_owner")))
    content = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    owned = (records.join(owners, "record_id", "left")
             .select(F.when(is_main, F.col("record_id")).otherwise(F.coalesce("_owner", "record_id")).alias("capture_id"),
                     "type", content.alias("_record")))
    of_type = lambda kind: F.array_distinct(F.collect_list(F.when(F.col("type") == kind, F.col("_record"))))
    return owned.groupBy("capture_id").agg(
        F.first(F.when(is_main, F.col("_record")), ignorenulls=True).alias("capture"),
        of_type("request").alias("requests"), of_type("metadata").alias("metadata"))
