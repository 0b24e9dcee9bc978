"""Removing every long string that occurs more than once, by suffix arrays of small shards.

Content-defined segments bring equal strings together. Segments that occur twice in full
need no closer look. Those shared in part are dealt to shards, and each shard finds its
repeats on a Burrows-Wheeler transform: backward extension of suffix intervals, breadth
first, gives the lengths of common prefixes in increasing order. It stops at the wanted
length, and whatever is not yet told apart by then is a repeat.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.anchors import segments
from spokeflow.llm.repeats import finished, marked, scanned
from spokeflow.llm.tables import stored, text_table

GRAM = 32
PLACE_BITS = np.uint64(21)
PLACE = np.uint64((1 << 21) - 1)
SHARD_BYTES = (1 << 21) - 2  # text in one suffix array
HEAD = 5  # bytes that fit beside a place in one number
SHARD_AIM = 1 << 18  # text after which a shard ends with its anchor; small shards stay in the cache
GROUP_BYTES = SHARD_BYTES // 2  # text of one anchor in one shard


def eights(data: bytes) -> np.ndarray:
    """The eight bytes from each place on as one number, the first byte highest."""
    padded = data + bytes(8)
    return np.ndarray(len(data), dtype=">u8", buffer=padded, strides=(1,)).astype(np.uint64)


def cut(text: str, length: int) -> tuple[int, str, Iterable[tuple]]:
    data = text.encode()

    def parts() -> Iterator[tuple]:
        for anchor, start, runs, grams in segments(eights(data)[:-7], length, GRAM, 8):
            # A segment that holds its anchor's gram twice may repeat itself.
            at, span = int(start[0]), length - GRAM
            held = [np.count_nonzero(grams[s - at:s - at + n + span] == a) for a, s, n in zip(anchor, start.tolist(), runs.tolist())]
            digests = [xxhash.xxh3_64_intdigest(data[s:s + n + length - 1]) for s, n in zip(start.tolist(), runs.tolist())]
            yield anchor.view(np.int64), start, runs, np.array(digests, dtype=np.uint64).view(np.int64), np.array(held)

    return len(data), hashlib.sha256(data).hexdigest(), parts()


def suffix_order(data: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``data`` in the order of the ``depth`` bytes (or more) that follow, zeros
    beyond the end, and the first ``HEAD`` of those bytes as a number. ``data`` has at most
    ``SHARD_BYTES`` bytes: ranks and places then share one number, which sorts fastest."""
    size = len(data)
    places = np.arange(size, dtype=np.uint64)
    heads = eights(data) >> np.uint64(64 - 8 * HEAD)
    keys, width = heads << PLACE_BITS | places, HEAD
    rank = np.zeros(size + 2 * depth, np.uint64)
    while True:
        keys = np.sort(keys)
        order = (keys & PLACE).astype(np.int64)
        parts = keys >> PLACE_BITS
        ranks = np.cumsum(np.concatenate(([0], parts[1:] != parts[:-1])), dtype=np.uint64)
        if width >= depth or int(ranks[-1]) == size - 1:
            return order, heads[order]
        rank[order] = ranks + np.uint64(1)
        keys = (rank[:size] << PLACE_BITS | rank[width:width + size]) << PLACE_BITS | places
        width *= 2


def told_apart(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order of ``data``, and for each place in it whether the suffix shares fewer
    than ``length`` bytes with the one before.

    An interval of the order holds all suffixes that begin with one string. Extending it
    backward by each byte that stands before them gives the intervals of strings one byte
    longer. Breadth first, their ends mark where neighbours differ after 1, 2, 3, ... bytes;
    an interval whose end is marked already has nothing new and is dropped.
    """
    order, heads = suffix_order(data, length)
    size = len(data)
    by_byte = np.argsort(np.frombuffer(data, np.uint8)[order - 1], kind="stable")
    byte = np.frombuffer(data, np.uint8)[order - 1][by_byte]
    step = np.empty(size, np.int64)  # where a suffix goes when the byte before it is added
    step[by_byte] = np.arange(size)
    same = byte[1:] == byte[:-1]
    later, earlier = np.full(size, size), np.full(size, -1)  # next and last place with that byte
    later[by_byte[:-1][same]] = by_byte[1:][same]
    earlier[by_byte[1:][same]] = by_byte[:-1][same]
    # The sort key tells the first HEAD bytes apart; the search goes on from there.
    apart = np.concatenate(([True], heads[1:] != heads[:-1]))
    start = np.flatnonzero(apart)
    end = np.append(start[1:], size)
    inner = end < size
    inner[inner] = heads[end[inner]] >> np.uint64(8) == heads[end[inner] - 1] >> np.uint64(8)
    start, end = start[inner], end[inner]
    for _ in range(HEAD, length):
        if not len(start):
            break
        width = end - start
        place = np.arange(width.sum()) + np.repeat(start - np.cumsum(width) + width, width)
        first = earlier[place] < np.repeat(start, width)
        last = later[place] >= np.repeat(end, width)
        start, end = np.sort(step[place[first]]), np.sort(step[place[last]]) + 1
        new = end < size
        new[new] = ~apart[end[new]]
        start, end = start[new], end[new]
        apart[end] = True
    return order, apart


def repeats_in(texts: list[bytes], length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, the starts of its strings of ``length`` bytes that also start elsewhere
    in ``texts``, and the starts of one string of each kind, repeated or not."""
    data = b"\0".join(texts) + b"\0"
    order, apart = told_apart(data, length)
    borders = np.cumsum([len(t) + 1 for t in texts])
    owner = np.searchsorted(borders, order, side="right")
    fits = order + length < borders[owner]  # the string ends inside its text
    kind = (np.cumsum(apart) - 1)[fits]
    starts = order[fits]
    repeated = np.sort(starts[np.bincount(kind)[kind] > 1])
    single = np.sort(starts[np.concatenate(([True], kind[1:] != kind[:-1]))] if len(kind) else starts)
    begins = np.concatenate(([0], borders))
    for begin, end in zip(begins, begins[1:]):
        yield tuple(found[np.searchsorted(found, begin):np.searchsorted(found, end)] - begin for found in (repeated, single))


def as_ranges(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted ``starts`` as first members and lengths of runs without gaps."""
    first = np.flatnonzero(np.concatenate(([True], np.diff(starts) > 1))) if len(starts) else starts
    return starts[first], np.diff(np.append(first, len(starts)))


def repeated_strings(docs: DataFrame, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: what is left of its text when repeated strings are removed.

    A byte of the UTF-8 text goes if it stands in a string of ``length`` bytes that also
    starts anywhere else, in this document or another. Returns the key, ``n_bytes``,
    ``n_removed``, ``n_spans`` (removed runs) and ``kept_sha256`` of the bytes left. A null
    text is empty. Null keys are keys like others; equal rows repeat each other.
    """
    rows = marked(docs, id_col, text_col)
    scan = scanned(rows, lambda text: cut(text, length), "string_segments")
    parts = scan.where("anchor IS NOT NULL").select("mark", "anchor", "start", "runs", "digest", F.col("size").alias("held"))
    shared = stored(parts.groupBy("anchor").agg(
        F.sum("held").alias("n"), F.max("held").alias("most"), F.min("digest").alias("a"), F.max("digest").alias("b")
    ).where("n > 1").select("anchor", F.expr("a != b OR most > 1").alias("mixed")), "string_anchors")
    recurring = stored(parts.drop("held").join(shared, "anchor"), "string_recurring")
    copies = recurring.groupBy("anchor", "digest", "mixed").agg(
        F.count("*").alias("copies"), F.min(F.struct("mark", "start")).alias("one"), F.max("runs").alias("size"))
    copies = stored(copies.where("copies > 1 OR mixed").drop("mixed"), "string_copies")
    # Of an anchor with very many different segments, each shard gets a part.
    large = copies.groupBy("anchor").agg(F.sum(F.col("size") + length).alias("bytes")).where(F.col("bytes") > GROUP_BYTES)
    large = stored(large.select("anchor", F.ceil(F.col("bytes") / GROUP_BYTES).alias("shards")), "string_large")
    known = recurring.join(copies.drop("size"), ["anchor", "digest"]).withColumn("repeated", F.col("copies") > 1) \
        .withColumn("look", F.col("mixed") & (F.struct("mark", "start") == F.col("one"))).where("repeated OR look") \
        .join(large, "anchor", "left")
    ranges = known.groupBy("mark").agg(F.collect_set(F.struct("start", "runs", "repeated", "look", "anchor", "shards")).alias("ranges"))
    suspects = stored(rows.join(ranges, "mark").dropDuplicates(["mark"]), "string_suspects")
    looked_at = suspects.select("mark", F.col("body").cast("binary").alias("data"), F.explode(F.filter("ranges", lambda r: r["look"])).alias("r")) \
        .select("mark", "r.start", "r.anchor", F.pmod(F.hash("mark", "r.start"), F.coalesce("r.shards", F.lit(1))).alias("shard"),
                F.coalesce("r.shards", F.lit(1)).alias("shards"),
                F.substring("data", F.col("r.start").cast("int") + 1, (F.col("r.runs") + length - 1).cast("int")).alias("text"))
    found = stored(looked_at.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard")
                   .mapInPandas(lambda batches: _searched(batches, length), FOUND), "string_repeats")
    # Strings met once in their shard may have a twin in another shard of the same anchor.
    across = found.where("strings IS NOT NULL").select("anchor", "bucket", "strings").repartition("anchor", "bucket") \
        .sortWithinPartitions("anchor", "bucket").mapInPandas(_met_again, "mark binary, start bigint, runs bigint")
    more = found.where("strings IS NULL").select("mark", "start", "runs").unionByName(across)
    more = more.groupBy("mark").agg(F.collect_list(F.struct("start", "runs")).alias("more"))
    changed = suspects.join(more, "mark", "left").select(
        "mark", "body", F.concat(F.transform(F.filter("ranges", lambda r: r["repeated"]), lambda r: F.struct(r["start"], r["runs"])),
                                 F.coalesce("more", F.array().cast("array<struct<start:bigint,runs:bigint>>"))).alias("ranges"))
    results = changed.where(F.size("ranges") > 0).mapInPandas(
        lambda batches: _removed(batches, length), "mark binary, n_removed bigint, n_spans bigint, kept_sha256 string")
    return finished(scan, results, {"n_removed": 0, "n_spans": 0}, id_col).withColumnRenamed("size", "n_bytes")


FOUND = "mark binary, start bigint, runs bigint, anchor bigint, bucket bigint, strings binary"
STRING = np.dtype([("digest", "S16"), ("mark", "V16"), ("start", "<i8")])


def _searched(batches: Iterable[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    """Search segments in shards of bounded size. Those of one anchor, neighbours here, stay
    together unless they are more than a shard's part, which is dealt to several ``shards``."""
    waiting, size, last = [], 0, None
    for batch in batches:
        for row in batch.itertuples(index=False):
            group = (row.anchor, row.shard)
            if waiting and group != last and size > SHARD_AIM or size + len(row.text) + 1 > SHARD_BYTES:
                yield from _shard(waiting, length)
                waiting, size = [], 0
            waiting.append(row)
            size, last = size + len(row.text) + 1, group
    if waiting:
        yield from _shard(waiting, length)


def _shard(rows: list, length: int) -> Iterator[pd.DataFrame]:
    """The repeated ranges of each segment. Of anchors dealt to several shards also one string
    of each kind, by digest; they leave in blocks, one for each of as many buckets."""
    marks, starts, runs, split = [], [], [], defaultdict(list)
    for row, (repeated, single) in zip(rows, repeats_in([r.text for r in rows], length)):
        first, count = as_ranges(repeated)
        marks += [row.mark] * len(first)
        starts.append(first + row.start)
        runs.append(count)
        for at in single.tolist() if row.shards > 1 else ():
            # Ended by a one, as numpy cuts off zero bytes at the end.
            digest = xxhash.xxh3_128_digest(row.text[at:at + length])[:15] + b"\1"
            split[row.anchor, int.from_bytes(digest[:4]) % row.shards].append((digest, row.mark, at + row.start))
    yield pd.DataFrame({"mark": marks, "start": np.concatenate(starts), "runs": np.concatenate(runs),
                        "anchor": None, "bucket": None, "strings": None})
    if split:
        blocks = [(anchor, bucket, np.array(strings, STRING).tobytes()) for (anchor, bucket), strings in split.items()]
        yield pd.DataFrame(blocks, columns=["anchor", "bucket", "strings"]).assign(mark=None, start=None, runs=None)


def _met_again(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Strings that several shards of one anchor hold. Blocks of a bucket are neighbours."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    for _, blocks in groupby(rows, key=lambda row: (row.anchor, row.bucket)):
        strings = np.frombuffer(b"".join(b.strings for b in blocks), STRING)
        _, kind, count = np.unique(strings["digest"], return_inverse=True, return_counts=True)
        twice = strings[count[kind] > 1]
        yield pd.DataFrame({"mark": twice["mark"].tolist(), "start": twice["start"], "runs": 1})


def _removed(batches: Iterable[pd.DataFrame], length: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        out = []
        for mark, body, ranges in zip(batch["mark"], batch["body"], batch["ranges"]):
            data = np.frombuffer(body.encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            np.add.at(edges, [r["start"] for r in ranges], 1)
            np.add.at(edges, [r["start"] + r["runs"] + length - 1 for r in ranges], -1)
            gone = np.cumsum(edges[:-1]) > 0
            spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
            out.append((mark, int(gone.sum()), spans, hashlib.sha256(data[~gone].tobytes()).hexdigest()))
        yield pd.DataFrame(out, columns=["mark", "n_removed", "n_spans", "kept_sha256"])


def repeated_strings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that occur elsewhere."""
    return repeated_strings(text_table(spark, tables_dir, "documents"))
