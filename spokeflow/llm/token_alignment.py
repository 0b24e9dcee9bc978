"""Aligning the tokens that two tokenizers cut the same texts into.

Both tokenizers encode a text as a whole. Where a token marked by a leading space begins and
both have a token's end just before it, the text is cut into windows. A window's alignment
follows from its two lists of token ids alone, so it is worked out once and remembered.
Counting in how many documents two tokens overlap then tells which token of the one
tokenizer usually stands for which of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from spokeflow.llm.tables import stored, text_table
from spokeflow.session import small_side

BYTE_LEVEL_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BATCH = 64  # documents encoded at a time
REMEMBERED = 1 << 18  # windows remembered at a time, each of at most WINDOW tokens
WINDOW = 64
BETWEEN = array("i", [-1]).tobytes()
# How byte-level vocabularies cut a text before merging: contractions, words, numbers, signs, white space.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LONG_GAP = re.compile(r"\s{1000}")
FIRST_ID = np.int64(1 << 32)  # a pair of ids is one number: the first times this, plus the second


@dataclass
class Encoder:
    """A tokenizer: ``encode`` gives the token ids of each text, ``tokens`` each id's bytes."""

    encode: Callable[[list[str]], list[list[int]]]
    tokens: list[bytes]

    def __post_init__(self):
        self.sizes = np.array([len(t) for t in self.tokens])
        self.marked = np.array([t.startswith(b" ") for t in self.tokens])


def byte_level_encoder(file: bytes) -> Encoder:
    """An encoder from a byte-level vocabulary in JSON, whose ids follow the order of its merges.
    It puts a space before each text.

    Such vocabularies write printable Latin-1 characters for their own bytes, and characters
    from 256 on, in order, for all other bytes. Texts go to the faster of two libraries that
    give the same ids, but for those with very long white space, on which it fails."""
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    content = json.loads(file)
    special = {t["content"] for t in content["added_tokens"]}
    ids = {bytes(byte_of[c] for c in word): number for word, number in content["model"]["vocab"].items() if word not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
    tokens = [b""] * (max(ids.values()) + 1)
    for token, number in ids.items():
        tokens[number] = token

    def encode(text: str) -> list[int]:
        if LONG_GAP.search(text):
            return tokenizer.encode(f" {text}", add_special_tokens=False).ids
        return fast.encode_ordinary(f" {text}")

    return Encoder(lambda texts: [encode(text) for text in texts], tokens)


def piece_encoder(file: bytes) -> Encoder:
    """An encoder from a model of pieces, which itself puts a space before each text."""
    model = SentencePieceProcessor(model_proto=file)
    tokens = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in ((i, model.id_to_piece(i)) for i in range(len(model)))]
    return Encoder(lambda texts: model.encode(texts, num_threads=1), tokens)


class Windows(dict):
    """The alignments of windows met before. A key has the ids of both tokenizers, ``BETWEEN`` them;
    its value lists the groups between shared token ends."""

    def __init__(self, first: Encoder, second: Encoder):
        super().__init__()
        self.sizes = first.sizes.tolist(), second.sizes.tolist()

    def __missing__(self, ids: bytes) -> str:
        both = array("i", ids)
        middle = both.index(-1)
        groups = self.groups(both[:middle], both[middle + 1:])
        if len(both) <= WINDOW:
            if len(self) >= REMEMBERED:
                self.clear()
            self[ids] = groups
        return groups

    def groups(self, a: Sequence[int], b: Sequence[int]) -> str:
        sizes_a, sizes_b = self.sizes
        if [sizes_a[x] for x in a] == [sizes_b[y] for y in b]:  # each token has one of its own size
            return ";".join([f"{x}|{y}" for x, y in zip(a, b)])
        text, i, j = f"{a[0]}", 0, 0
        right = f"|{b[0]}"
        ahead = sizes_a[a[0]] - sizes_b[b[0]]  # by how many bytes token i ends after token j
        while True:
            if ahead < 0:
                i += 1
                text += f",{a[i]}"
                ahead += sizes_a[a[i]]
            elif ahead > 0:
                j += 1
                right += f",{b[j]}"
                ahead -= sizes_b[b[j]]
            else:
                i, j, text = i + 1, j + 1, text + right
                if i == len(a):
                    return text
                text, right = f"{text};{a[i]}", f"|{b[j]}"
                ahead = sizes_a[a[i]] - sizes_b[b[j]]


class Aligner:
    """Aligns texts encoded by two encoders."""

    def __init__(self, first: Encoder, second: Encoder):
        self.first, self.second, self.known = first, second, Windows(first, second)

    def align(self, text: str, a: list[int], b: list[int]) -> tuple[int, int, int, str, np.ndarray]:
        """Numbers of tokens of each kind and of groups, a digest of the groups, and all
        overlapping pairs. A text that either tokenizer does not give back has none of these."""
        data = f" {text}".encode()
        if not text or b"".join(map(self.first.tokens.__getitem__, a)) != data or \
                b"".join(map(self.second.tokens.__getitem__, b)) != data:
            return 0, 0, 0, "", np.zeros(0, np.int64)
        ids_a, ids_b = np.array(a, np.int32), np.array(b, np.int32)
        ends_a, ends_b = np.cumsum(self.first.sizes[ids_a]), np.cumsum(self.second.sizes[ids_b])
        place = np.searchsorted(ends_b, ends_a)
        shared = ends_b[place] == ends_a
        before_mark = np.flatnonzero(shared[:-1] & self.first.marked[ids_a[1:]])
        # Where the windows begin and end in the ids' own bytes, four for each.
        cuts_a = [0, *(before_mark * 4 + 4).tolist(), 4 * len(a)]
        cuts_b = [0, *(place[before_mark] * 4 + 4).tolist(), 4 * len(b)]
        bytes_a, bytes_b, known = ids_a.tobytes(), ids_b.tobytes(), self.known
        groups = ";".join([known[bytes_a[i:j] + BETWEEN + bytes_b[k:m]] for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])])
        # Up to each end of any token reaches one overlap, of the two tokens there.
        ends = np.sort(np.concatenate((ends_a[~shared], ends_b)))
        pairs = ids_a[np.searchsorted(ends_a, ends)] * FIRST_ID + ids_b[np.searchsorted(ends_b, ends)]
        return len(a), len(b), int(shared.sum()), hashlib.sha256(groups.encode()).hexdigest(), pairs


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """One aligner for all tasks that run in this process."""
    return Aligner(byte_level_encoder(byte_level), piece_encoder(pieces))


def token_alignments(
    docs: DataFrame, byte_level_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``row`` (a number for it), the key, ``n_a``, ``n_b`` and
    ``n_groups``, ``n_links`` (overlapping pairs of tokens), ``groups_sha256``, and ``pairs``: each
    different pair with how often it is linked.

    The files, of a byte-level tokenizer (A) and of a piece tokenizer (B), are read here and
    sent along with the tasks. Texts count as one space and the text. Null and empty texts,
    and those that a tokenizer does not reproduce byte by byte, have no tokens.
    """
    with open(byte_level_path, "rb") as a, open(piece_path, "rb") as b:
        files = a.read(), b.read()
    id_type = docs.schema[id_col].dataType.simpleString()

    def aligned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool = aligner(*files)
        for batch in (b.slice(at, BATCH) for b in batches for at in range(0, b.num_rows, BATCH)):
            texts = [t or "" for t in batch.column("body").to_pylist()]
            found = [tool.align(*row) for row in zip(texts, tool.first.encode(texts), tool.second.encode(texts))]
            kinds = [np.unique(f[4], return_counts=True) for f in found]
            ends = pa.array(np.cumsum([0, *[len(k[0]) for k in kinds]]), pa.int32())
            pairs = pa.StructArray.from_arrays(
                [np.concatenate([k[0] for k in kinds]), np.concatenate([k[1] for k in kinds]).astype(np.int32)], ["pair", "times"])
            numbers = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("id"), *numbers, pa.array([len(f[4]) for f in found], pa.int64()),
                 pa.array([f[3] for f in found], pa.string()), pa.ListArray.from_arrays(ends, pairs)],
                ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    schema = (f"row bigint, id {id_type}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
              "pairs array<struct<pair: bigint, times: int>>")
    return rows.mapInArrow(aligned, schema).withColumnRenamed("id", id_col)


def pair_counts(alignments: DataFrame) -> DataFrame:
    """For each linked pair of ids, ``a`` and ``b``: ``documents`` that hold it linked, and
    whether no other pair of the same ``a`` has more (``best``)."""
    counts = alignments.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("documents"))
    ids = counts.select("pair", F.expr(f"pair div {int(FIRST_ID)}").alias("a"), F.expr(f"pair % {int(FIRST_ID)}").alias("b"), "documents")
    return ids.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def alignment_quality(alignments: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Each row of ``token_alignments`` without its pairs, but with ``n_best``, the links whose
    pair is the most frequent of its A token in all documents, ties included, and
    ``count_sum``, the sum over its links of how many documents hold the pair linked."""
    kept = stored(alignments, "token_alignments")
    # Pairs are bounded by the vocabularies, not by the documents; their number is checked too.
    counts = small_side(stored(pair_counts(kept).select(F.col("pair").alias("of"), "documents", "best"), "token_pairs"))
    columns = ["row", id_col, "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    links = kept.select(*columns, F.explode_outer("pairs").alias("link")).join(counts, F.col("link.pair") == F.col("of"), "left")
    times = F.col("link.times")
    return links.groupBy(*columns).agg(
        F.coalesce(F.sum(F.when(F.col("best"), times)), F.lit(0)).alias("n_best"),
        F.coalesce(F.sum(times * F.col("documents")), F.lit(0)).alias("count_sum"),
    ).drop("row")


def token_alignment_job(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer align in every document. The folder
    ``tokenizers`` holds both files; by default it is the one that TOKENIZER_DIR names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = text_table(spark, tables_dir, "documents")
    return alignment_quality(token_alignments(docs, os.path.join(folder, BYTE_LEVEL_FILE), os.path.join(folder, PIECE_FILE)))
