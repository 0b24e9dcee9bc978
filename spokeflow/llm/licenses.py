"""Finding licence wording with templates compiled to token automata.

A template (see ``license_texts``) has words that may be missing and places for any words, such
as names and years. All other words are mandatory: a text is accepted only where they follow
each other exactly as written.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.license_texts import TEMPLATES
from spokeflow.llm.tables import text_table

# In UTF-8: A to Z become a to z; digits, letters and every byte beyond ASCII are parts of
# words; all else separates words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class Automaton:
    """The automaton of one template. State i waits for part i of the template."""

    def __init__(self, template: str):
        self.steps: list[tuple[bytes | None, int]] = []  # the word wanted (None: any) and the next state
        self.skips: dict[int, set[int]] = {}  # states also reached without reading a word
        opened = []
        self.mandatory: list[bytes] = []
        for part in re.findall(r"\[\[|\]\]|<<\d+>>|[^\s\[\]<>]+", template):
            at = len(self.steps)
            if part == "[[":
                opened.append(at)
            elif part == "]]":
                self.skips.setdefault(opened.pop(), set()).add(at)
            elif part.startswith("<<"):
                for k in range(int(part[2:-2])):
                    self.skips.setdefault(at + k, set()).add(at + int(part[2:-2]))
                    self.steps.append((None, at + k + 1))
            else:
                for word in words_of(part):
                    self.steps.append((word, len(self.steps) + 1))
                    if not opened:
                        self.mandatory.append(word)
        self.end = len(self.steps)

    @cached_property
    def anchor(self) -> bytes:
        """A mandatory word, the longest, which a text must hold to match at all."""
        return max(self.mandatory, key=len)

    def reached(self, states: Iterable[int]) -> set[int]:
        found, waiting = set(), list(states)
        while waiting:
            state = waiting.pop()
            if state not in found:
                found.add(state)
                waiting.extend(self.skips.get(state, ()))
        return found

    @cached_property
    def first_words(self) -> set[bytes | None]:
        return {self.steps[s][0] for s in self.reached([0]) if s < self.end}

    def longest(self, words: list[bytes], start: int) -> int:
        """Where the longest accepted wording from ``start`` ends; -1 if there is none."""
        states, best = self.reached([0]), -1
        for at in range(start, len(words) + 1):
            if self.end in states:
                best = at
            if at == len(words):
                break
            word = words[at]
            states = self.reached(self.steps[s][1] for s in states if s < self.end and self.steps[s][0] in (None, word))
            if not states:
                break
        return best

    def places(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """Accepted wordings from left to right, each the longest, without overlaps."""
        free = 0
        for start, word in enumerate(words):
            if start >= free and (word in self.first_words or None in self.first_words):
                if (end := self.longest(words, start)) > start:
                    yield start, end
                    free = end


def license_wording(
    docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """One row per input row with the licence wording of its whole text.

    Returns the key, ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often the
    ``phrases`` stand in the text and the first words of the first and last; ``base_labels``
    and ``labels`` (templates included), sorted and comma-joined; and ``score``, the share of
    words inside any accepted wording. Null and empty texts have no words and score 0.
    """
    fixed = [(Automaton(phrase), label) for phrase, label in phrases.items()]
    marked = [(Automaton(template), label) for label, template in templates.items()]
    key_type = docs.schema[id_col].dataType.simpleString()

    def scan(text: str | None) -> tuple:
        plain = (text or "").encode().translate(WORD_BYTES)
        words = plain.split()
        starts, base, labels, covered = [], set(), set(), set()
        for automata, found in ((fixed, base), (marked, labels)):
            for automaton, label in automata:
                if automaton.anchor in plain:
                    for start, end in automaton.places(words):
                        found.add(label)
                        covered.update(range(start, end))
                        if found is base:
                            starts.append(start)
        return (len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                ",".join(sorted(base | labels)), len(covered) / len(words) if words else 0.0)

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scanned(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = pd.DataFrame([scan(text) for text in batch["body"]], columns=names)
            out.insert(0, "id", batch["id"].to_numpy())
            yield out.astype({"first_word": "Int64", "last_word": "Int64"})

    schema = (f"id {key_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
              "base_labels string, labels string, score double")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    return rows.mapInPandas(scanned, schema).withColumnRenamed("id", id_col)


def license_wording_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence wording of every document."""
    return license_wording(text_table(spark, tables_dir, "documents"))
