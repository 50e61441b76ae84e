"""Web archives (WARC 1.1): writing pages and reading them back.

Payloads may hold anything, also text that looks like the start of a record.
A reader that trusts such marks finds records that don't exist. Here every mark
is only a candidate: it names its successor through its own length. Starting
from the first byte of the archive, pointer jumping marks in a logarithmic
number of steps what can be reached through successors; only that is a record.

Archives are written by Spark's text writer with the record end as line
separator, so an archive appears only when its task has succeeded. Each one
holds a bounded number of records, fewer where payloads are large, and one task
reads one archive. They are written with gzip; both compressed and plain
archives can be read.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kiln.llm.tables import read_table
from kiln.session import new_work_dir

MARK = b"WARC/1.1\r\n"
END = "\r\n\r\n"
LENGTH = b"\r\nContent-Length: "
GZIP = b"\x1f\x8b"

#: Most records in an archive file, by the payload bytes from which the number holds; only a page of over 16 MB makes an archive of over 256 MB.
RECORDS_PER_FILE = {0: 1_000, 256 << 10: 16, 16 << 20: 1}

#: Payload bytes after which a reader starts a new batch.
BATCH_BYTES = 32 << 20

#: Payloads from this size on are stored once.
SHARED_FROM = 1_000

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
FIELDS = {"id": b"WARC-Record-ID", "uri": b"WARC-Target-URI", "type": b"WARC-Type", "refers_to": b"WARC-Refers-To", "digest": b"WARC-Payload-Digest", "full_length": b"X-Payload-Length"}


def with_revisits(pages: DataFrame) -> DataFrame:
    """Add ``digest``, ``bytes`` and ``original``: the largest id among equal payloads of SHARED_FROM bytes or more."""
    sized = pages.withColumns({"digest": F.sha1("payload"), "bytes": F.octet_length("payload").cast("long")})
    shared = (
        sized.filter(F.col("bytes") >= SHARED_FROM).groupBy("digest", "bytes")
        .agg(F.max("id").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    return sized.join(shared, ["digest", "bytes"], "left")


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record for each row of ``pages`` (``id``, ``url``, ``payload`` as text) to a new folder.

    Of equal large payloads, the page with the largest id is a response and
    the others revisit it without a payload. If rows share that id, each is a
    response. NULL payloads are empty; line breaks in an address are escaped.
    Equal payloads are equally large, so each size is written by itself.
    """
    filled = pages.withColumn("payload", F.coalesce("payload", F.lit("")))
    size, bounds = F.octet_length("payload"), [*RECORDS_PER_FILE, 1 << 31]
    for least, below in zip(bounds, bounds[1:]):
        records = archive_records(filled.filter((size >= least) & (size < F.lit(below))))
        mode = "append" if least else "error"
        records.write.mode(mode).option("lineSep", END).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE[least]).text(path)


def archive_records(pages: DataFrame) -> DataFrame:
    """The record of each page as text, without its end."""
    rows = with_revisits(pages)
    revisit = F.col("original").isNotNull() & ~F.col("original").eqNullSafe(F.col("id"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    uri = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    line = lambda field, value: F.concat(F.lit(f"{field}: "), value, F.lit("\r\n"))
    record = F.concat(
        F.lit(MARK.decode()),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", name("id")),
        line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", uri),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        line("X-Payload-Length", F.col("bytes").cast("string")),
        F.when(revisit, F.concat(line("WARC-Refers-To", name("original")), line("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        F.lit("Content-Type: text/html; charset=utf-8\r\n"),
        line("Content-Length", F.when(revisit, "0").otherwise(F.col("bytes").cast("string"))),
        F.lit("\r\n"),
        F.when(revisit, "").otherwise(F.col("payload")),
    )
    return rows.select(record.alias("value"))


def candidates(archive: bytes) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int, int]]]:
    """Start and successor of everything that looks like a record, with the places of its header, payload and end.

    Marks before the same blank line share the last length given there, so
    headers of any size are searched once, however many marks they hold.
    """
    starts, after, found = [], [], []
    at, head_end = archive.find(MARK), -1
    while at >= 0:
        if head_end < at:
            head_end = archive.find(b"\r\n\r\n", at)
            if head_end < 0:
                break
            length_at = archive.rfind(LENGTH, at, head_end)
            length = archive[length_at + len(LENGTH) : archive.find(b"\r\n", length_at + len(LENGTH))]
        if length_at >= at and length.isdigit() and len(length) < 16:
            body = head_end + 4
            starts.append(at)
            after.append(body + int(length) + 4)
            found.append((at + len(MARK), body, body + int(length)))
        at = archive.find(MARK, at + 1)
    return np.array(starts, np.int64), np.array(after, np.int64), found


def header_fields(head: bytes) -> dict[bytes, bytes]:
    return dict(line.split(b": ", 1) for line in head.split(b"\r\n") if b": " in line)


def reachable(starts: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Places of the candidates that a chain of successors from byte 0 leads to, by pointer jumping."""
    n = len(starts)
    jump = np.append(np.searchsorted(starts, after), n)
    jump[:n][np.append(starts, -1)[jump[:n]] != after] = n
    reached = np.zeros(n + 1, bool)
    reached[0] = n > 0 and starts[0] == 0
    while (jump[:n] != n).any():
        reached[jump[reached]] = True
        jump = jump[jump]
    return np.flatnonzero(reached[:n])


def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content in batch["content"]:
            archive = content.as_py()
            archive = gzip.decompress(archive) if archive.startswith(GZIP) else archive
            starts, after, found = candidates(archive)
            places = [found[i] for i in reachable(starts, after)]
            for _, part in groupby(zip(places, accumulate(b - a for _, a, b in places)), lambda p: p[1] // BATCH_BYTES):
                records = [(header_fields(archive[head:a]), archive[a:b]) for (head, a, b), _ in part]
                columns = [pa.array([(f.get(field) or b"").decode("utf-8", "replace") or None for f, _ in records], pa.string()) for field in FIELDS.values()]
                yield pa.RecordBatch.from_arrays([*columns, pa.array([payload for _, payload in records], pa.binary())], names=[*FIELDS, "payload"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in a folder: header fields and ``payload`` as bytes."""
    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(read_records, ", ".join(f"{f} string" for f in FIELDS) + ", payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every row of ``pages`` to web archives and report what reading them back gives.

    One row per page: page_id, payload_bytes and payload_digest (SHA-1) of the
    full payload, record_type (response or revisit), refers_to.
    """
    pages = read_table(spark, folder, "pages")
    path = new_work_dir(spark, "warc") + "/archives"
    write_archives(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), path)
    number = lambda c: F.regexp_extract(c, "<urn:page:(-?[0-9]+)>", 1).try_cast("long")
    revisit = F.col("type") == "revisit"
    return read_archives(spark, path).select(
        number("id").alias("page_id"),
        F.when(revisit, F.col("full_length").cast("long")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.replace(F.col("digest"), F.lit("sha1:"), F.lit(""))).otherwise(F.sha1("payload")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        number("refers_to").alias("refers_to"),
    )
