"""Operations whose results are checked by a round trip, by totals or on held-out labels."""

import gzip
import hashlib
import os
import zlib

from pyspark.sql import functions as F
from spokeflow.llm.toxicity import toxicity
from spokeflow.llm.web_archives import archived_pages, chunked, read_archives
from spokeflow.session import fresh_dir


def test_pages_survive_archives_in_small_segments(spark):
    # Invented pages, one of which imitates the end of a record and a chunk.
    long = "<p>é</p>" * 60
    pages = [(1, "u", long), (2, "u v", "short"), (3, None, "short"), (4, "u", long), (5, "u", None), (6, "u", "0\r\n\r\nWARC/1.1\r\n\r\n" * 9)]
    df = spark.createDataFrame(pages, "page_id bigint, url string, html string")
    found = {r.page_id: r for r in archived_pages(df, fresh_dir(spark, "test-archives"), segment=97).collect()}
    for key, _, html in pages:
        data = (html or "").encode()
        assert (found[key].payload_bytes, found[key].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (found[key].record_type, found[key].refers_to) == (("revisit", 1) if key == 4 else ("response", None))
        assert found[key].problem is None


def test_toxicity_on_held_out_labels(spark, data_root):
    read = lambda name: spark.read.parquet(os.path.join(data_root, "sf0.1", f"{name}.parquet"))
    labels = read("labels")
    scored = toxicity(read("documents"), labels).where("held_out").join(labels.where("toxic IS NOT NULL"), "doc_id")
    right = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")).alias("share"))
    shares = {r.toxic: r.share for r in right.collect()}
    assert shares[0] > 0.95 and shares[1] > 0.8, shares


def archive(*records):
    """A WARC archive made up for the test."""
    return b"".join(b"WARC/1.1\r\nWARC-Type: response\r\nX-Page-Key: %d\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (i, len(block), block)
                    for i, block in enumerate(records))


def test_damaged_archives_are_reported(spark, tmp_path):
    page = b"HTTP/1.1 200 OK\r\n\r\n" + b"<p>text</p>" * 50
    whole = archive(*[page + b"%d" % i for i in range(40)])
    packed = b"".join(gzip.compress(archive(page)) for _ in range(3))  # one member for each record
    files = {"whole": whole, "cut": whole[:9000], "packed": packed, "packed_cut": gzip.compress(whole)[:-200], "noise": b"no archive\n" * 9,
             "flipped": packed[:40] + bytes([packed[40] ^ 255]) + packed[41:], "empty": b""}
    for name, data in files.items():
        (tmp_path / f"{name}.warc").write_bytes(data)
    rows = read_archives(spark, str(tmp_path)).collect()
    damaged = {os.path.basename(r.record): r.problem for r in rows if r.type == "damage"}
    assert damaged.keys() == {"cut.warc", "packed_cut.warc", "noise.warc", "flipped.warc"} and all(damaged.values())
    assert sum(r.type == "response" for r in rows) >= 40 + 9000 // len(archive(page + b"00")) + 3


def test_transfer_codings_are_undone_in_turn(spark, tmp_path):
    text = b"<p>twice</p>" * 99
    blocks = {
        "gzip, chunked": chunked(gzip.compress(text), 50), "Deflate,chunked": chunked(zlib.compress(text)), "identity": text,
        "chunked, brotli": b"?", "gzip , Chunked": chunked(b"no gzip"),
    }
    records = [b"HTTP/1.1 200 OK\r\ntransfer-encoding: %s\r\n\r\n%s" % (name.encode(), body) for name, body in blocks.items()]
    (tmp_path / "a.warc").write_bytes(archive(*records))
    found = {int(r.key): r for r in read_archives(spark, str(tmp_path)).collect()}
    assert [bytes(found[i].payload) for i in range(3)] == [text] * 3
    assert "brotli" in found[3].problem and "gzip" in found[4].problem and found[3].payload is found[4].payload is None


def test_exceptions_end_with_a_word_and_short_words_count(spark):
    """Made-up insults of three letters and more, and a phrase that excuses one of them."""
    rows = [(i, f"you {'zob' if i % 4 else 'trash'} number {i}" if i % 2 else f"a calm note {i}") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, toxic int")
    asked = [(1001, "you trash cannot write"), (1002, "put it in the trash can"), (1003, "what a z0b"), (1004, "zobel is a sable")]
    docs = spark.createDataFrame(rows + asked, "doc_id bigint, text string")
    found = {r.doc_id: r.predicted for r in toxicity(docs, labels, exceptions=("trash can",)).where("doc_id > 1000").collect()}
    assert found == {1001: 1, 1002: 0, 1003: 1, 1004: 0}
