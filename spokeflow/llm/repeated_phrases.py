"""Removing passages that repeat an earlier document, found by repeated-phrase automata.

Passages of ``window`` words that recur in a later document are confirmed first, by their
digests alone. Their text, taken from the first document that has them, is compiled into
sharded Aho-Corasick automata. All parts of documents that may hold a passage stream through
the automaton of their shard, which locates every occurrence, and the words inside are
removed. Equal passages share an anchor (see ``anchors``), so anchors name the shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import ahocorasick
import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.anchors import segments
from spokeflow.llm.repeats import finished, marked, scanned
from spokeflow.llm.tables import stored, text_table

GRAM = 16
# Words of passages in one automaton, about 60 bytes of memory each.
AUTOMATON_WORDS = 1 << 20
# Characters of text that stream through the automata of one shard of an anchor.
SHARD_TEXT = 1 << 23


class Words:
    """The words of a text, set apart by ASCII white space, and where they stand when joined."""

    def __init__(self, text: str):
        self.words = text.encode().split()
        self.joined = b" ".join(self.words)
        self.starts = np.concatenate(([0], np.cumsum([len(w) + 1 for w in self.words], dtype=np.int64)))

    def passage(self, start: int, count: int) -> bytes:
        return self.joined[self.starts[start]:self.starts[start + count] - 1]


class WordHashes(dict):
    """Hashes of words, remembered while a text is read."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def cut(text: str, window: int) -> tuple[int, str, Iterable[tuple]]:
    text = Words(text)
    hashes = WordHashes()
    units = np.array([hashes[w] for w in text.words], dtype=np.uint64)

    def parts() -> Iterator[tuple]:
        for anchor, start, runs, _ in segments(units, window, GRAM):
            digests = [xxhash.xxh3_64_intdigest(text.passage(s, n + window - 1)) for s, n in zip(start.tolist(), runs.tolist())]
            yield anchor.view(np.int64), start, runs, np.array(digests, dtype=np.uint64).view(np.int64), runs

    return len(text.words), hashlib.sha256(text.joined).hexdigest(), parts()


class Phrases:
    """An automaton of passages. It reads one character for each word, so words are numbered
    first, and all that no passage holds are number zero."""

    def __init__(self, window: int):
        self.window, self.automaton, self.numbers, self.size = window, ahocorasick.Automaton(), {}, 0

    def letters(self, text: str, new: bool) -> str:
        words = text.split(" ")
        if new:
            for word in words:
                self.numbers.setdefault(word, len(self.numbers) + 1)
        # Characters from D800 to DFFF stand for no letter by themselves.
        return "".join([chr(n if n < 0xD800 else n + 0x800) for n in (self.numbers.get(word, 0) for word in words)])

    def add(self, text: str, starts: Iterable[int], owner: object) -> None:
        """Add the passages of ``text`` that begin at these words. ``owner`` has them first."""
        letters = self.letters(text, new=True)
        for start in starts:
            self.automaton.add_word(letters[start:start + self.window], owner)
            self.size += self.window

    def found(self, text: str, reader: object) -> list[int]:
        """Where passages begin in ``text`` that a document before ``reader`` has."""
        if not self.size:
            return []
        if self.automaton.kind != ahocorasick.AHOCORASICK:
            self.automaton.make_automaton()
        return [end - self.window + 1 for end, owner in self.automaton.iter(self.letters(text, new=False)) if owner < reader]


def located(batches: Iterable[pd.DataFrame], window: int, most_words: int, most_text: int) -> Iterator[pd.DataFrame]:
    """The occurrences of passages in the texts of each shard. Rows come shard by shard, texts
    (``starts`` null) before passages. Small shards share an automaton; it has at most about
    ``most_words``, and the texts held for it ``most_text`` characters and those of one shard."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    texts, held, phrases = [], 0, Phrases(window)

    def search() -> pd.DataFrame:
        places = [(row.mark, row.segment, phrases.found(row.text, row.id)) for row in texts]
        return pd.DataFrame([(mark, segment + start) for mark, segment, starts in places for start in starts], columns=["mark", "start"])

    for _, shard in groupby(rows, key=lambda row: (row.anchor, row.shard)):
        if phrases.size > most_words // 2 or held > most_text:
            yield search()
            texts, held, phrases = [], 0, Phrases(window)
        for row in shard:
            if row.starts is None:
                texts.append(row)
                held += len(row.text)
                continue
            phrases.add(row.text, row.starts, row.id)
            if phrases.size > most_words:
                yield search()
                phrases = Phrases(window)
    if phrases.size:
        yield search()


def without_passages(text: Words, starts: np.ndarray, window: int) -> tuple[int, str]:
    """How many words of ``text`` stand in passages at ``starts``, and the digest of the others."""
    edges = np.zeros(len(text.words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    gone = np.cumsum(edges[:-1]) > 0
    kept = b" ".join(w for w, g in zip(text.words, gone) if not g)
    return int(gone.sum()), hashlib.sha256(kept).hexdigest()


def repeated_phrases(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: what is left of its text when repeated passages are removed.

    A word goes if it stands in ``window`` consecutive words that also stand in a document
    with a smaller key. Returns the key, ``n_words``, ``n_removed`` and ``kept_sha256`` of the
    words left, joined by one space. Null and empty texts have no words. A document with a
    null key loses nothing and makes no other lose anything. Rows that repeat a key and
    text get the same result.
    """
    rows = marked(docs, id_col, text_col)
    scan = scanned(rows, lambda text: cut(text, window), "phrase_segments")
    segments_found = scan.where("anchor IS NOT NULL AND id IS NOT NULL").select("mark", "id", "anchor", "start", "runs", "digest")
    shared = stored(segments_found.groupBy("anchor").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.min("digest").alias("a"), F.max("digest").alias("b")
    ).where("low < high").select("anchor", (F.col("a") != F.col("b")).alias("mixed")), "phrase_anchors")
    recurring = stored(segments_found.join(shared, "anchor"), "phrase_recurring")
    first = stored(recurring.groupBy("anchor", "digest").agg(F.min("id").alias("first")), "phrase_firsts")
    # A segment that an earlier document holds in full is repeated; one whose anchor has other
    # segments too may be repeated in part.
    known = recurring.join(first, ["anchor", "digest"]).withColumn("repeated", F.col("id") > F.col("first")).where("repeated OR mixed")
    ranges = known.groupBy("mark").agg(F.collect_set(F.struct("start", "runs", "repeated", "anchor")).alias("ranges"))
    suspects = stored(rows.join(ranges, "mark").dropDuplicates(["mark"]), "phrase_suspects")
    id_type = rows.schema["id"].dataType.simpleString()

    def parts_of(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The parts of documents that may repeat others, with the digest of each passage."""
        for batch in batches:
            for at in range(0, len(batch), 64):
                found = []
                for row in batch.iloc[at:at + 64].itertuples(index=False):
                    text = Words(row.body)
                    for r in row.ranges:
                        if not r["repeated"]:
                            digests = [xxhash.xxh3_128_digest(text.passage(r["start"] + i, window)) for i in range(r["runs"])]
                            part = text.passage(r["start"], r["runs"] + window - 1).decode()
                            found.append((row.mark, row.id, r["anchor"], r["start"], part, digests))
                yield pd.DataFrame(found, columns=["mark", "id", "anchor", "segment", "text", "digests"])

    unsure = suspects.where(F.exists("ranges", lambda r: ~r["repeated"]))
    parts = stored(unsure.mapInPandas(
        parts_of, f"mark binary, id {id_type}, anchor bigint, segment bigint, text string, digests array<binary>"), "phrase_parts")
    # A passage is confirmed if a later document has it too; its text is that of the first part.
    passages = parts.select("id", "mark", "segment", F.posexplode("digests").alias("start", "passage")).groupBy("passage").agg(
        F.min(F.struct("id", "mark", "segment", "start")).alias("one"), F.max("id").alias("last")).where("one.id < last")
    confirmed = passages.groupBy(F.col("one.mark").alias("of"), F.col("one.segment").alias("at")).agg(F.collect_list("one.start").alias("starts"))
    texts = parts.drop("digests")
    phrases = stored(texts.join(confirmed, (F.col("mark") == F.col("of")) & (F.col("segment") == F.col("at"))).drop("of", "at"), "phrase_texts")
    # Of an anchor with very much text, each shard reads a part and has all passages.
    shards = stored(texts.join(phrases.select("anchor").distinct(), "anchor").groupBy("anchor").agg(
        F.ceil(F.sum(F.length("text")) / SHARD_TEXT).cast("int").alias("shards")), "phrase_shards")
    read = texts.join(shards, "anchor").withColumn("shard", F.pmod(F.hash("mark", "segment"), "shards")).withColumn("starts", F.lit(None).cast("array<int>"))
    held = phrases.join(shards, "anchor").withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    hits = read.unionByName(held).drop("shards").repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", F.col("starts").isNotNull()) \
        .mapInPandas(lambda batches: located(batches, window, AUTOMATON_WORDS, SHARD_TEXT), "mark binary, start bigint")
    later = hits.groupBy("mark").agg(F.collect_set("start").alias("starts"))

    def removed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                runs = [np.arange(r["start"], r["start"] + r["runs"]) for r in row.ranges if r["repeated"]]
                starts = np.unique(np.concatenate([*runs, [] if row.starts is None else row.starts]).astype(np.int64))
                if len(starts):
                    out.append((row.mark, *without_passages(Words(row.body), starts, window)))
            yield pd.DataFrame(out, columns=["mark", "n_removed", "kept_sha256"])

    changed = suspects.join(later, "mark", "left").mapInPandas(removed, "mark binary, n_removed bigint, kept_sha256 string")
    return finished(scan, changed, {"n_removed": 0}, id_col).withColumnRenamed("size", "n_words")


def repeated_phrases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages that stand in an earlier one."""
    return repeated_phrases(text_table(spark, tables_dir, "documents"))
