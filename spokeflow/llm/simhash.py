"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Two fingerprints that differ in at most ``max_bits`` bits agree on at least one of
``max_bits + 1`` bands of bits, so fingerprints are dealt to shards by the value of each
band. A shard's sorted fingerprints form a binary trie in which a node is a range. Pairs of
nodes are followed down together, adding up the bits in which they differ, and dropped as
soon as the budget is exceeded. Only one link per fingerprint leaves a shard, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.tables import id_and_text, identified, only, stored, text_table
from spokeflow.operators.components import connected_components

SEED = 42
# How often each of the 64 bits is set in a byte of each value, by place of the byte.
BYTE_BITS = np.zeros((8, 256, 64), dtype=np.int64)
for _place in range(8):
    for _bit in range(8):
        BYTE_BITS[_place, :, 8 * _place + _bit] = (np.arange(256) >> _bit) & 1
BYTE_BITS = BYTE_BITS.reshape(2048, 64)


def fingerprint(text: str, shingle: int) -> int:
    """The SimHash of the shingles of ``text``, each counted as often as it stands: a bit is
    set if it is set in over half of their hashes. A shorter text is one shingle."""
    words = text.encode().lower().split()  # on bytes, both touch ASCII characters only
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        return xxhash.xxh64_intdigest(joined, SEED)
    ends, starts, at = [], [], 0
    for word in words:
        starts.append(at)
        at += len(word)
        ends.append(at)
        at += 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle - 1:])], dtype="<u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + (np.arange(8, dtype=np.intp) << 8)
    counts = np.bincount(places.ravel(), minlength=2048) @ BYTE_BITS
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(hashes)))


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed 64-bit number) of ``docs`` (id, body)."""
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(np.array([fingerprint(t, shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return docs.select("id", F.pandas_udf(hashed, "bigint")("body").alias("fingerprint"))


class Groups:
    """Labels of a shard's fingerprints; linked ones come to share the smallest label."""

    def __init__(self, size: int):
        self.label = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            low = np.minimum(self.label[a], self.label[b])
            before = self.label.copy()
            np.minimum.at(self.label, before[a], low)
            np.minimum.at(self.label, before[b], low)
            while (jumped := self.label[self.label]).tobytes() != self.label.tobytes():
                self.label = jumped
            if (self.label[a] == self.label[b]).all():
                return


def trie_join(values: np.ndarray, shared: int, budget: int, most_pairs: int = 1 << 18) -> np.ndarray:
    """Labels that link all ``values`` (64-bit, sorted, distinct) that agree on their first
    ``shared`` bits and differ in at most ``budget`` others.

    The join runs with budget 1, 2, ... in turn. A pair of nodes whose leaves all have one
    label has nothing to add and is dropped, so a dense cluster costs little more than the
    links that hold it together. Node pairs wait on a stack in blocks of bounded size.
    """
    groups = Groups(len(values))
    heads = values >> np.uint64(64 - shared) if shared else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], heads[1:] != heads[:-1])))
    ends = np.append(starts[1:], len(values))
    for allowed in range(1, budget + 1):
        stack = [(63 - shared, starts, ends, starts, ends, np.zeros(len(starts), np.int64))]
        while stack:
            bit, a0, a1, b0, b1, errors = stack.pop()
            # Runs of equal labels: a node is of one label if no change lies inside it.
            changes = np.concatenate(([0], np.cumsum(groups.label[1:] != groups.label[:-1])))
            done = (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0]) & (groups.label[a0] == groups.label[b0])
            a0, a1, b0, b1, errors = (x[~done] for x in (a0, a1, b0, b1, errors))
            if not len(a0):
                continue
            if bit < 0:
                groups.link(a0, b0)
                continue
            mid_a, mid_b = _middle(values, bit, a0, a1), _middle(values, bit, b0, b1)
            apart = a0 != b0  # a node paired with itself has each mixed pair only once
            pairs = [(a0, mid_a, b0, mid_b, errors), (mid_a, a1, mid_b, b1, errors), (a0, mid_a, mid_b, b1, errors + 1),
                     tuple(x[apart] for x in (mid_a, a1, b0, mid_b, errors + 1))]
            a0, a1, b0, b1, errors = (np.concatenate(x) for x in zip(*pairs))
            live = (a1 > a0) & (b1 > b0) & (errors <= allowed)
            rows = [x[live] for x in (a0, a1, b0, b1, errors)]
            for i in range(0, len(rows[0]), most_pairs):
                stack.append((bit - 1, *[x[i:i + most_pairs] for x in rows]))
    return groups.label


def _middle(values: np.ndarray, bit: int, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Where the values with ``bit`` set begin in each node, all of whose higher bits agree."""
    first = (values[start] >> np.uint64(bit) << np.uint64(bit)) | np.uint64(1 << bit)
    return np.clip(np.searchsorted(values, first), start, end)


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_bits: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per document: its ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest key that links of at most ``max_bits`` bits lead to.

    Null and empty texts have fingerprint zero and are linked like any other. Rows that
    repeat a key or text are kept. A null key never names a component unless it is alone.
    """
    prints = stored(fingerprints(id_and_text(docs, id_col, text_col), shingle), "simhash")
    firsts = stored(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "simhash_values")
    parts = connected_components(fingerprint_links(firsts, max_bits))
    named = parts.join(firsts, parts["vertex"] == firsts["fingerprint"]).select("fingerprint", "first", "component")
    names = named.groupBy("component").agg(F.min("first").alias("name"))
    linked = stored(named.join(names, "component").select("fingerprint", "name"), "simhash_components")
    found = prints.join(firsts, "fingerprint").join(linked, "fingerprint", "left")
    return found.select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("name", "first").alias("component_id"))


def fingerprint_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of each other,
    directly or through others. ``values`` holds each fingerprint once."""
    edges = [64 * k // (max_bits + 1) for k in range(max_bits + 2)]
    bands = F.array(*[
        F.struct(F.lit(high).alias("high"), F.lit(high - low).alias("width"),
                 F.shiftrightunsigned("fingerprint", low).bitwiseAND(F.lit((1 << high - low) - 1 if high - low < 63 else -1)).alias("value"))
        for low, high in zip(edges, edges[1:])])

    def links(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = pd.concat([*batches, pd.DataFrame({"high": [], "width": [], "fingerprint": []}, dtype=np.int64)])
        for (high, width), band in shard.groupby(["high", "width"]):
            values = band["fingerprint"].to_numpy(np.int64).view(np.uint64)
            # Turned so that the band comes first.
            turned = np.sort(values if high == 64 else values << np.uint64(64 - high) | values >> np.uint64(high))
            label = trie_join(turned, int(width), max_bits)
            linked = np.flatnonzero(label != np.arange(len(label)))
            back = turned if high == 64 else turned >> np.uint64(64 - high) | turned << np.uint64(high)
            yield pd.DataFrame({"a": back[linked].view(np.int64), "b": back[label[linked]].view(np.int64)})

    if not max_bits:
        return values.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b"))
    banded = values.select("fingerprint", F.explode(bands).alias("band")).select("fingerprint", "band.*")
    return banded.repartition("high", "value").select("high", "width", "fingerprint").mapInPandas(links, "a bigint, b bigint")


def one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The document with the smallest key of each component, with all its columns. Of rows
    that repeat key and text, one stays; a null key stays if its component has no other."""
    rows = identified(docs, id_col, text_col)
    return only(rows, near_duplicates(rows, id_col="key", text_col="body", **options).select("component_id"))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint and group of near-duplicates."""
    return near_duplicates(text_table(spark, tables_dir, "documents"))
