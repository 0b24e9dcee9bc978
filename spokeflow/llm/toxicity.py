"""Scoring toxicity with a weighted lexicon learnt from labelled documents.

Texts are folded first: lower case, look-alike letters of other scripts as Latin ones, and
digits and signs that stand for letters as those letters. The lexicon holds words and word
beginnings that are much more frequent in toxic documents, weighted by how much. An Aho-Corasick
automaton finds them all in one pass; hits inside an exception phrase do not count. Their
weights, in total and by length of the text, become a probability by logistic regression.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import ahocorasick
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.tables import stored, text_table

# Cyrillic and Greek letters that look like Latin ones, then digits and signs used as letters.
LOOK_ALIKES = str.maketrans(
    "аеорсухіјѕвкмнтіԁɡһ" + "αεοριυκντχβ" + "01345789@$!",
    "aeopcyxijsbkmhtidgh" + "aeopiukvtxb" + "oieastbgasi",
)
# Harmless phrases that hold words often used as insults.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "clownfish", "worthless check", "sore loser rule", "pathetic fallacy")
STEMS = (4, 5, 6, 8)


def folded(text: str | None) -> str:
    """``text`` folded, its words (letters of any script) each between single spaces."""
    return f" {' '.join(re.findall(r'[^\W\d_]+', (text or '').lower().translate(LOOK_ALIKES)))} "


def terms_of(word: str) -> set[str]:
    """What the lexicon may hold of a word: its beginnings, and itself up to the space after it."""
    return {f"{word} "} | {word[:n] for n in STEMS if len(word) >= n}


def learn_lexicon(labelled: DataFrame, min_docs: int, min_ratio: float) -> list[tuple[str, float]]:
    """Words and word beginnings that tell toxic documents: at least ``min_docs`` of them hold
    it, and ``min_ratio`` times the share of other documents. Of a beginning and what it begins,
    the shortest stays. ``labelled`` has ``body`` and ``toxic``; all its rows and terms count."""
    def counted(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["body"], batch["toxic"]):
                words = set(folded(text).split())
                seen[int(toxic)].update(set().union(*map(terms_of, words)))
            terms = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame({"term": terms, "yes": [seen[1][t] for t in terms], "no": [seen[0][t] for t in terms]})

    totals = labelled.agg(F.sum("toxic"), F.count("*")).first()
    toxic, clean = totals[0] or 0, totals[1] - (totals[0] or 0)
    if not toxic or not clean:
        return []
    terms = labelled.select("body", "toxic").mapInPandas(counted, "term string, yes bigint, no bigint") \
        .groupBy("term").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")) \
        .withColumn("weight", F.log((F.col("yes") + 0.5) / (toxic + 1)) - F.log((F.col("no") + 0.5) / (clean + 1)))
    best = terms.where((F.col("yes") >= min_docs) & (F.col("weight") >= math.log(min_ratio))).collect()
    weights = {r["term"]: r["weight"] for r in best}
    return sorted((t, w) for t, w in weights.items() if not any(t[:n] in weights for n in STEMS if n < len(t)))


def with_hits(docs: DataFrame, lexicon: list[tuple[str, float]], exceptions: tuple[str, ...]) -> DataFrame:
    """``docs`` with ``total`` and ``density`` of the lexicon weight in ``body``."""
    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term, weight in lexicon:
            automaton.add_word(f" {term}", (len(term) + 1, weight))
        for phrase in exceptions:
            automaton.add_word(folded(phrase), (len(folded(phrase)), None))
        automaton.make_automaton()
        for texts in batches:
            totals, densities = [], []
            for text in texts:
                plain = folded(text)
                hits = [(end - length + 1, end, weight) for end, (length, weight) in automaton.iter(plain)]
                safe = [(a, b) for a, b, weight in hits if weight is None]
                total = sum(w for a, b, w in hits if w is not None and not any(s <= a and b <= e for s, e in safe))
                totals.append(math.log1p(total))
                densities.append(math.log1p(100 * total / (plain.count(" ") + 19)))
            yield pd.DataFrame({"total": totals, "density": densities}, dtype=float)

    hits = F.pandas_udf(weighed, "total double, density double")
    return docs.withColumn("hits", hits("body")).select(*docs.columns, "hits.total", "hits.density")


def held_out(key: Column) -> Column:
    """Whether the labels of this document are kept from learning, to measure accuracy."""
    return F.coalesce(F.crc32(key.cast("string")) % 5 == 0, F.lit(False))


def learnt_score(
    docs: DataFrame, labels: DataFrame, min_docs: int = 5, min_ratio: float = 10.0,
    exceptions: tuple[str, ...] = EXCEPTIONS, max_labels: int = 500_000,
    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> Callable[[DataFrame], DataFrame]:
    """Learn from the labelled ``docs`` that are not held out. Returns a function that puts
    ``score`` and ``predicted`` in place of the ``body`` of any texts.

    Of more than ``max_labels`` labels about that many are used, chosen by a hash of the key.
    They are few enough to be sent to every executor, so texts need not be shuffled, and they
    bound the lexicon, which has no limit of its own."""
    given = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).where(
        F.col("toxic").isNotNull() & ~held_out(F.col("id")))
    chosen = given.where(F.pmod(F.xxhash64("id"), F.lit(max(1, given.count()))) < max_labels)
    known = chosen.groupBy("id").agg(F.max("toxic").alias("toxic"))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    taught = stored(rows.join(F.broadcast(known), "id"), "toxicity_labelled")
    lexicon = learn_lexicon(taught, min_docs, min_ratio)
    if not lexicon:
        return lambda texts: texts.drop("body").withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    vectors = VectorAssembler(inputCols=["total", "density"], outputCol="features")
    teacher = stored(with_hits(taught, lexicon, exceptions), "toxicity_hits")
    model = LogisticRegression(labelCol="toxic", regParam=1e-4, maxIter=50).fit(vectors.transform(teacher))
    score = vector_to_array("probability")[1]

    def scored(texts: DataFrame) -> DataFrame:
        rest = [c for c in texts.columns if c != "body"]
        found = model.transform(vectors.transform(with_hits(texts, lexicon, exceptions)))
        return found.select(*rest, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))

    return scored


def toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row per input row: ``score``, the probability that its whole text is toxic,
    ``predicted`` (1 from a score of 0.5) and ``held_out``.

    The lexicon and the regression learn from labelled rows only, without those whose
    ``held_out`` is true (CRC-32 of the key as text divisible by 5), so accuracy can be
    measured there; ``max_labels`` bounds how many. Null and empty texts hold no hits and get the lowest score. Without
    labels of both kinds all scores are 0. Null labels are left out.
    """
    scored = learnt_score(docs, labels, id_col=id_col, text_col=text_col, **options)
    found = scored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")))
    return found.select(F.col("id").alias(id_col), held_out(F.col("id")).alias("held_out"), "score", "predicted")


def without_toxic(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents not predicted toxic, with all their columns. Each row is judged by its
    own text alone, so nothing is shuffled."""
    scored = learnt_score(docs, labels, id_col=id_col, text_col=text_col, **options)
    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("body"))
    return scored(rows).where("predicted = 0").select("row.*")


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learnt from the stored labels."""
    return toxicity(text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "labels"))
