"""Telling the language of a text by how well labelled text of each language covers it.

For each language a suffix automaton of sample text accepts exactly the strings that occur in
the sample. A text is parsed into phrases, each the longest string that the automaton accepts
from where the last one ended. The number of phrases, times the bits that point to a place in
the sample, estimates how many bits the text takes for someone who knows that language. The
language that needs the fewest wins.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.tables import stored, text_table

UNKNOWN = "und"
NO_LETTERS = re.compile(r"[\W\d_]+")


def letters_of(text: str) -> bytes:
    """The words of a text in lower case, each between spaces, in UTF-8."""
    return f" {NO_LETTERS.sub(' ', text.lower()).strip()} ".encode()


def suffix_automaton(text: bytes, width: int) -> array:
    """The automaton of all strings in ``text``, whose bytes are below ``width``.

    State s has its row at s * width; entry c of it is where the next state's row starts, or 0 if
    no string goes on with c. State 0 is the start, to which nothing leads back. From there,
    bytes that the text lacks lead to a state that nothing follows."""
    empty = array("i", bytes(4 * width))
    table, length, link = array("i", empty), [0], [-1]
    last = 0
    for c in text:
        new = len(length)
        table.extend(empty)
        length.append(length[last] + 1)
        state = last
        while state >= 0 and not table[state * width + c]:
            table[state * width + c] = new * width
            state = link[state]
        if state < 0:
            link.append(0)
        else:
            target = table[state * width + c] // width
            if length[target] == length[state] + 1:
                link.append(target)
            else:  # the longer strings of the target part from those that may end here
                copy = new + 1
                table.extend(table[target * width:(target + 1) * width])
                length.append(length[state] + 1)
                link += [copy, link[target]]
                link[target] = copy
                while state >= 0 and table[state * width + c] == target * width:
                    table[state * width + c] = copy * width
                    state = link[state]
        last = new
    for c in range(width):
        table[c] = table[c] or len(table)
    table.extend(empty)
    return table


def count_phrases(text: bytes, table: array) -> int:
    """How many phrases ``text`` falls into. A byte that the sample lacks is one of its own."""
    phrases, row = 1, 0
    for c in text:
        row = table[row + c]
        if not row:
            phrases += 1
            row = table[c]
    return phrases


class Languages:
    """The automata of several languages, over the bytes that their samples use."""

    def __init__(self, samples: tuple[tuple[str, bytes], ...]):
        used = sorted(set(b"".join(sample for _, sample in samples)))
        self.classes = bytes(used.index(b) + 1 if b in used else 0 for b in range(256))  # 0: in no sample
        self.known = [(name, math.log2(len(sample)), suffix_automaton(sample.translate(self.classes), len(used) + 1))
                      for name, sample in samples]

    def best(self, text: str | None) -> tuple[str, float]:
        """The language of ``text`` and by what share it needs fewer bits than the next one."""
        if not self.known or not text or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        data = letters_of(text).translate(self.classes)
        bits = sorted((count_phrases(data, table) * each, name) for name, each, table in self.known)
        return bits[0][1], 1 - bits[0][0] / bits[1][0] if len(bits) > 1 else 1.0


@lru_cache(maxsize=1)
def languages(samples: tuple[tuple[str, bytes], ...]) -> Languages:
    """Built once for all tasks that run in this process."""
    return Languages(samples)


def held_out(key: Column) -> Column:
    """Whether the language of this document is kept from learning, to measure accuracy."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def language_samples(known: DataFrame, excerpts: int, excerpt: int) -> tuple[tuple[str, bytes], ...]:
    """Sample text of each language: about ``excerpts`` different texts chosen by their hash, and
    of each at most ``excerpt`` characters from a place given by that hash. ``known`` has
    ``body`` and ``lang``. A line feed, which no parsed text has, stands between excerpts."""
    hashed = known.where(F.col("body").rlike(r"\p{L}")).withColumn("hash", F.xxhash64("body"))
    counts = stored(hashed.groupBy(F.col("lang").alias("name")).agg(F.approx_count_distinct("hash").alias("texts")), "language_counts")
    chosen = hashed.join(counts, F.col("lang") == F.col("name")).where(F.pmod("hash", "texts") < excerpts)
    start = F.pmod("hash", F.greatest(F.lit(1), F.length("body") - excerpt)).cast("int") + 1
    rows = chosen.select("lang", F.substring("body", start, F.lit(excerpt)).alias("part")).distinct().collect()
    texts: dict[str, list[bytes]] = {}
    for name, part in sorted(map(tuple, rows)):
        texts.setdefault(name, []).append(letters_of(part))
    return tuple((name, b"\n".join(parts)) for name, parts in texts.items())


def text_languages(
    docs: DataFrame, excerpts: int = 100, excerpt: int = 600,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """One row per input row: ``lang_pred``, the language of its whole text, ``score`` (0 to 1,
    by what share it needs fewer bits than the next language) and ``held_out``.

    Languages are learnt from rows that name one, without those whose ``held_out`` is true
    (CRC-32 of the key as text divisible by 5). About ``excerpts`` times ``excerpt`` characters of
    each bound what is learnt; each process builds the automata itself, which take about 250
    bytes for each of them. Null texts, and texts without a letter, are ``und`` with score 0, and
    so is every text if no row names a language. Ties go to the first name.
    """
    known = docs.where(F.col(lang_col).isNotNull() & ~held_out(F.col(id_col))).select(
        F.col(text_col).alias("body"), F.col(lang_col).alias("lang"))
    samples = language_samples(known, excerpts, excerpt)

    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tool = languages(samples)
        for texts in batches:
            yield pd.DataFrame([tool.best(text) for text in texts], columns=["lang_pred", "score"])

    judge = F.pandas_udf(judged, "lang_pred string, score double")
    rows = docs.select(F.col(id_col).alias("id"), judge(F.col(text_col)).alias("found"))
    return rows.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "found.lang_pred", "found.score")


def text_languages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the languages that documents name."""
    return text_languages(text_table(spark, tables_dir, "documents"))
