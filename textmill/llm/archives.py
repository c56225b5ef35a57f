"""Write web pages as WARC archives, and read them back as one index in order of url and time.

Records with equal payloads are stored once: one is the response, the others
revisit it.  Each archive's captures are sorted when it is read; these runs are
then merged, range by range, into capture histories in global order.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

HEX32, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
#: Records in one archive file, so that a reader holds few of them.
RECORDS_PER_FILE = 5000
INDEX = "url_key string, captured string, page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, archive string, offset long, length long"
_FIELDS = [x.split()[0] for x in INDEX.split(", ")]


def sha1_base32(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of bytes: five hex digits at a time make four letters."""
    digest = F.sha1(payload)
    return F.translate(F.concat(*(F.lpad(F.conv(F.substring(digest, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5))), HEX32, BASE32)


def write_archives(pages: DataFrame, path: str, captured: str, least_bytes: int = 0) -> None:
    """Write one record per row of `pages` (page_id, url, html) to gzip-compressed archives in `path`.

    A null html is an empty payload.  Of rows with equal payloads of at least
    `least_bytes`, the one with the largest page_id is the response and the
    others revisit it, without the payload; rows that repeat that id are
    responses too.  White space and control characters in urls are escaped.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", payload.alias("html"), F.octet_length(payload).alias("size"), sha1_base32(payload.cast("binary")).alias("digest"))
    largest = rows.filter(F.col("size") >= least_bytes).groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("copies")).filter("copies > 1 and original is not null")
    rows = rows.join(largest, "digest", "left").withColumn("revisits", F.col("original").isNotNull() & (F.col("size") >= least_bytes) & ~F.col("original").eqNullSafe(F.col("page_id")))
    line = lambda name, value: F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))
    url = F.regexp_replace(F.regexp_replace("url", r"[\x00-\x1f\x7f]", "%0A"), " ", "%20")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit("\r\n\r\n"))
    body = F.when(F.col("revisits"), http).otherwise(F.concat(http, "html"))
    head = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(F.col("revisits"), "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(">"))), line("WARC-Date", F.lit(captured)), line("WARC-Target-URI", url),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Refers-To", F.when(F.col("revisits"), F.concat(F.lit("<urn:page:"), F.col("original").cast("string"), F.lit(">")))),
        F.when(F.col("revisits"), "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest\r\n").otherwise(""),
        F.lit("Content-Type: application/http; msgtype=response\r\n"), line("Content-Length", F.octet_length(body).cast("string")), F.lit("\r\n"))
    records = rows.select(F.concat(head, body).alias("value"))
    records.write.options(lineSep="\r\n\r\n", compression="gzip", maxRecordsPerFile=RECORDS_PER_FILE).text(path)


def url_key(url: str) -> str:
    """A url's sort key: the host's parts from the top domain down, then path and query, in lower case."""
    rest = url.partition("://")[2] or url
    host = re.match(r"[^/?#]*", rest)[0]
    return ",".join(reversed(host.lower().split("."))) + ")" + rest[len(host) :].partition("#")[0].lower()


def read_records(stream: BinaryIO) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Each record's offset, length, header fields and block."""
    offset = 0
    while version := stream.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"no WARC record at byte {offset}")
        size, fields = len(version), {}
        while (line := stream.readline()) not in (b"\r\n", b""):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
            size += len(line)
        block = stream.read(int(fields["content-length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"the record at byte {offset} doesn't end where it says")
        size += 2 + len(block) + 4
        yield offset, size, fields, block
        offset += size


def _number(urn: str) -> int | None:
    digits = urn.rpartition(":")[2].rstrip(">")
    return int(digits) if digits else None


def _captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each archive's captures in order of url key, time and page."""
    for batch in batches:
        for name, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            run = []
            for offset, size, fields, block in read_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_buffer()))):
                head, _, payload = block.partition(b"\r\n\r\n")
                digest, length = fields["warc-payload-digest"].removeprefix("sha1:"), int(re.search(rb"Content-Length: (\d+)", head)[1])
                if fields["warc-type"] == "response" and (len(payload) != length or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
                    raise ValueError(f"the payload at byte {offset} of {name} differs from its digest")
                run.append((url_key(fields.get("warc-target-uri", "")), fields["warc-date"], _number(fields["warc-record-id"]), length, digest, fields["warc-type"], _number(fields.get("warc-refers-to", "")), name, offset, size))
            run.sort(key=_order)
            if run:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*run, strict=True), _TYPES, strict=True)], _FIELDS)


_TYPES = [pa.int64() if x.endswith("long") else pa.string() for x in INDEX.split(", ")]


def _order(capture: tuple) -> tuple:
    return capture[0], capture[1], capture[2] is not None, capture[2] or 0, capture[7], capture[8]


def merge_runs(runs: list[list[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a tree of losers: each step replays one path from a leaf to the root."""
    count = len(runs)
    streams = [iter(x) for x in runs]
    heads = [next(x, None) for x in streams]
    keys = [None if x is None else _order(x) for x in heads]
    before = lambda a, b: keys[b] is None or (keys[a] is not None and keys[a] <= keys[b])
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if before(a, b) else (b, a)
    best = winners[1] if count > 1 else 0
    while count and heads[best] is not None:
        yield heads[best]
        heads[best] = next(streams[best], None)
        keys[best] = None if heads[best] is None else _order(heads[best])
        node = (best + count) // 2
        while node:
            if not before(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of one range; each archive's captures are a run."""
    runs: dict[str, list[tuple]] = {}
    for batch in batches:
        for capture in zip(*(x.to_pylist() for x in batch.columns), strict=True):
            runs.setdefault(capture[7], []).append(capture)
    for run in runs.values():
        if any(_order(a) > _order(b) for a, b in zip(run, run[1:])):
            run.sort(key=_order)  # fetched in several parts
    merged = merge_runs(list(runs.values()))
    while part := [x for _, x in zip(range(10_000), merged)]:
        yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*part, strict=True), _TYPES, strict=True)], _FIELDS)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The INDEX of all captures in a folder of archives, in order of url key, time and page.

    Payloads are checked against their digests.  Ranges split within a url too,
    so one with very many captures is no burden to a single task.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    runs = files.mapInArrow(_captures, INDEX)
    return runs.repartitionByRange("url_key", "captured", "page_id").mapInArrow(_merge, INDEX)


def archived_pages(spark: SparkSession, tables_dir: str, captured: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages in the shared checkpoint folder, and return what the archives hold for each."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    path = f"{folder.rstrip('/')}/archives-{uuid.uuid4().hex}"
    write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), path, captured)
    return read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured")
