"""Writing web pages to WARC archives and reading archives back, segments included.

A record longer than the segment size is stored as a first record and ``continuation``
records that name it. Reading groups those by their origin, orders them by segment number,
checks the total length, and only then undoes the chunked transfer framing, since a chunk
may cross two segments. Records that are whole never leave the task that read them.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.tables import stored, text_table
from spokeflow.session import fresh_dir

END = b"\r\n\r\n"
CHUNK = 8192


def chunked(payload: bytes, size: int = CHUNK) -> bytes:
    """``payload`` in chunked transfer framing: hexadecimal length, data, final zero."""
    parts = [b"%x\r\n%s\r\n" % (len(payload[i:i + size]), payload[i:i + size]) for i in range(0, len(payload), size)]
    return b"".join(parts) + b"0\r\n\r\n"


def unchunked(framed: bytes) -> bytes:
    """The payload of a chunked body. Extensions after a length and trailers are skipped; a
    framing error raises ValueError."""
    parts, at = [], 0
    while True:
        line_end = framed.find(b"\r\n", at)
        if line_end < 0:
            raise ValueError("a chunk has no length line")
        size = int(framed[at:line_end].split(b";")[0], 16)
        at = line_end + 2
        if size == 0:
            return b"".join(parts)
        if framed[at + size:at + size + 2] != b"\r\n":
            raise ValueError("a chunk does not end where its length says")
        parts.append(framed[at:at + size])
        at += size + 2


def record_id() -> str:
    return f"<urn:uuid:{uuid.uuid4()}>"


def warc_records(key: str | None, url: str | None, payload: bytes, refers_to: str | None, segment: int) -> Iterator[bytes]:
    """The records of one page, each without its final two line ends. A page that repeats
    another becomes a revisit with only the HTTP header."""
    digest = b"sha256:" + hashlib.sha256(payload).hexdigest().encode()
    revisit = refers_to is not None
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
    block = head if revisit else head + chunked(payload)
    parts = [block[i:i + segment] for i in range(0, len(block), segment)]
    origin = record_id()
    for number, part in enumerate(parts, 1):
        kind = "continuation" if number > 1 else "revisit" if revisit else "response"
        fields = {"WARC-Type": kind, "WARC-Record-ID": origin if number == 1 else record_id(),
                  "WARC-Date": "2024-01-01T00:00:00Z", "Content-Length": len(part)}
        if number == 1:
            fields |= {"WARC-Target-URI": "".join((url or "").split()), "Content-Type": "application/http; msgtype=response",
                       "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}", "X-Payload-Length": len(payload)}
            fields |= {} if key is None else {"X-Page-Key": key}
        if revisit:
            fields |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                       "X-Refers-To-Key": refers_to}
        if len(parts) > 1:
            fields["WARC-Segment-Number"] = number
        if number > 1:
            fields["WARC-Segment-Origin-ID"] = origin
            if number == len(parts):
                fields["WARC-Segment-Total-Length"] = len(block)
        yield b"WARC/1.1\r\n" + b"\r\n".join(f"{k}: {v}".encode() for k, v in fields.items()) + END + part


def in_batches(rows: Iterable, size: int = 256) -> Iterator[list]:
    """``rows`` in lists of ``size``, so that a task holds few of them at a time."""
    rows = iter(rows)
    while batch := list(islice(rows, size)):
        yield batch


def write_archives(pages: DataFrame, path: str, segment: int = 1 << 18, min_revisit: int = 100,
                   archive_records: int = 5_000) -> None:
    """Write ``pages`` (key, url, payload) as gzip-compressed WARC files under ``path``.

    Of equal payloads of ``min_revisit`` bytes or more, the one with the smallest key is
    stored and the others refer to it. Records end in two line ends, which Spark's text
    writer puts after each row, so archives can lie on any file system Spark writes to.
    """
    hashed = pages.withColumn("digest", F.sha2("payload", 256))
    groups = stored(hashed.where(F.length("payload") >= min_revisit).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first"), "warc_copies")
    marked = hashed.join(groups, "digest", "left").select(
        F.col("key").cast("string"), "url", F.coalesce("payload", F.lit(b"")).alias("payload"),
        F.when(F.col("first") != F.col("key"), F.col("first")).cast("string").alias("refers_to"))

    def records(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for rows in in_batches(r for row in batch.itertuples(index=False)
                                   for r in warc_records(row.key, row.url, bytes(row.payload), row.refers_to, segment)):
                yield pd.DataFrame({"record": rows})

    (marked.mapInPandas(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip")
     .option("maxRecordsPerFile", archive_records).text(path))


class DamagedArchive(ValueError):
    """Raised where an archive can't be read on."""


def archive_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields (names in lower case) and block of each record of one archive, plain
    or gzip-compressed as a whole or record by record. Where an archive is cut off or
    damaged, the records before are followed by DamagedArchive, which says what is wrong."""
    file = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        file = gzip.GzipFile(fileobj=file)
    try:
        while version := file.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise DamagedArchive(f"a record begins with {version[:20]!r}")
            fields = {}
            while (line := file.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.strip().lower()] = value.strip()
            if not fields.get("content-length", "").isdecimal():
                raise DamagedArchive("a record has no length")
            size = int(fields["content-length"])
            block = file.read(size)
            if len(block) < size:
                raise DamagedArchive(f"a record ends after {len(block)} of {size} bytes")
            yield fields, block
    except (EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise DamagedArchive(f"compressed data is damaged: {error}") from error


CODINGS = {"gzip": 31, "x-gzip": 31, "deflate": 47}  # how zlib is told to read each


def http_payload(block: bytes) -> bytes:
    """The payload of an HTTP response, without its transfer codings: those the header names are
    undone from the last to the first. An unknown or broken one raises ValueError."""
    head, _, body = block.partition(END)
    lines = [line.decode("latin-1").partition(":") for line in head.split(b"\r\n")]
    named = ",".join(value for name, _, value in lines if name.strip().lower() == "transfer-encoding")
    for coding in reversed([c.strip().lower() for c in named.split(",") if c.strip()]):
        if coding == "chunked":
            body = unchunked(body)
        elif coding in CODINGS:
            try:
                body = zlib.decompress(body, CODINGS[coding])
            except zlib.error as error:
                raise ValueError(f"the {coding} coding is broken: {error}") from error
        elif coding != "identity":
            raise ValueError(f"unknown transfer coding {coding}")
    return body


FIELDS = ("warc-type", "warc-record-id", "warc-target-uri", "warc-payload-digest", "x-payload-length", "x-page-key", "x-refers-to-key")
RECORD = "type string, record string, url string, payload_digest string, payload_bytes bigint, key string, refers_to string"
SEGMENT = "origin string, number int, total bigint, block binary, " + RECORD


def described(fields: dict[str, str], block: bytes) -> dict:
    """One output row of a whole record. ``payload`` is null for a revisit, which stores
    none, and for a broken body, which ``problem`` explains."""
    row = dict(zip(("type", "record", "url", "payload_digest", "payload_bytes", "key", "refers_to"), map(fields.get, FIELDS)))
    row |= {"payload": None, "problem": None}
    row["payload_digest"] = (row["payload_digest"] or "").removeprefix("sha256:") or None
    row["payload_bytes"] = int(row["payload_bytes"]) if row["payload_bytes"] is not None else None
    if row["type"] == "response":
        try:
            payload = http_payload(block)
            row |= {"payload": payload, "payload_bytes": len(payload), "payload_digest": hashlib.sha256(payload).hexdigest()}
        except ValueError as error:
            row["problem"] = str(error)
    return row


def segment(fields: dict[str, str], block: bytes) -> dict:
    """One row of a record that is part of a longer one."""
    row = dict(zip(("type", "record", "url", "payload_digest", "payload_bytes", "key", "refers_to"), map(fields.get, FIELDS)))
    row |= {"origin": fields.get("warc-segment-origin-id", row["record"]), "block": block,
            "number": fields["warc-segment-number"], "total": fields.get("warc-segment-total-length")}
    return row | {k: int(row[k]) for k in ("number", "total", "payload_bytes") if row[k] is not None}


def _frame(rows: list[dict], schema: str) -> pd.DataFrame:
    names = [part.split()[0] for part in schema.split(", ")]
    frame = pd.DataFrame(rows, columns=names, dtype=object)
    return frame.astype({n: "Int64" for n in names if n in ("number", "total", "payload_bytes")})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per page record of the WARC files under ``path``, segments joined.

    Returns ``type``, ``record`` (its id), ``url``, ``payload``, ``payload_bytes`` and
    ``payload_digest`` (hexadecimal SHA-256), ``key``, ``refers_to`` and ``problem``: why a
    payload is null, such as missing segments or a broken chunk. Continuations without
    their first record are dropped. A damaged archive has one more row, of type ``damage``, with
    its path as ``record`` and what is wrong as ``problem``; its records before that count. An
    archive is one row of its reader, so archives must stay below 2 GB; records are handled
    one at a time.
    """
    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    result = RECORD + ", payload binary, problem string"
    both = f"{result}, {SEGMENT.removesuffix(', ' + RECORD)}"

    def records(batches: Iterable[pd.DataFrame]) -> Iterator[dict]:
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                try:
                    for fields, block in archive_records(content):
                        if "warc-segment-number" in fields:
                            yield segment(fields, block)
                        elif fields.get("warc-type") in ("response", "revisit"):
                            yield described(fields, block)
                except DamagedArchive as damage:
                    yield {"type": "damage", "record": archive, "problem": str(damage)}

    def found(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_frame(rows, both) for rows in in_batches(records(batches), 64))

    def reassembled(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                fields = {k: v for k, v in zip(FIELDS, row.head) if v is not None}
                block = b"".join(part["block"] for part in row.parts)
                numbers = [part["number"] for part in row.parts]
                out = described(fields, block)
                if numbers != list(range(1, len(numbers) + 1)) or row.total != len(block):
                    out |= {"payload": None, "problem": f"segments {numbers} hold {len(block)} of {row.total} bytes"}
                yield _frame([out], result)

    head = F.array("type", "record", "url", "payload_digest", F.col("payload_bytes").cast("string"), "key", "refers_to")
    # Written once, so that archives are read and unpacked once for whole records and segments.
    read = stored(archives.mapInPandas(found, both), "warc_records")
    joined = read.where("number IS NOT NULL").groupBy("origin").agg(
        F.sort_array(F.collect_list(F.struct("number", "block"))).alias("parts"), F.max("total").alias("total"),
        F.max(F.when(F.col("number") == 1, head)).alias("head")).where("head IS NOT NULL")
    whole = read.where("number IS NULL").select(*[part.split()[0] for part in result.split(", ")])
    return whole.unionByName(joined.mapInPandas(reassembled, result))


def archived_pages(pages: DataFrame, path: str, id_col: str = "page_id", html_col: str = "html", url_col: str = "url",
                   **options) -> DataFrame:
    """Archive ``pages`` under ``path``, then read back one row per page: ``payload_bytes``,
    ``payload_digest``, ``record_type`` (response or revisit) and ``refers_to``. A null page
    is an empty payload."""
    write_archives(pages.select(F.col(id_col).alias("key"), F.col(url_col).alias("url"),
                                F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload")), path, **options)
    key_type = pages.schema[id_col].dataType
    return read_archives(pages.sparkSession, path).select(
        F.col("key").cast(key_type).alias(id_col), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), F.col("refers_to").cast(key_type).alias("refers_to"), "problem")


def archived_pages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all stored pages and read the archives back."""
    return archived_pages(text_table(spark, tables_dir, "pages"), fresh_dir(spark, "llm", "archives"))
