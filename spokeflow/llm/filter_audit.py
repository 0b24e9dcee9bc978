"""Auditing how filters interact: what each removes in every order of applying them.

The filters already applied form a subset, and applying one more follows an edge of the
subset lattice. What an edge removes depends on the subset alone, not on its order, so
documents are counted once, by the filters they fail, and each edge is summed from these
counts. Counting the orders that reach an edge's start and leave its end gives the weight of
its removals in the Shapley value; the steps of each order are read from the same edges.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.llm.tables import stored, text_table

WORD = r"[^\x20\x09-\x0D]+"


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """Every edge of the subset lattice: the filters applied before (as bits), the number of
    the next one, and how many of all orders take this edge."""
    everything = (1 << filters) - 1
    members = [[i for i in range(filters) if state >> i & 1] for state in range(everything + 1)]
    reaching, leaving = [1] * (everything + 1), [1] * (everything + 1)
    for state in range(1, everything + 1):
        reaching[state] = sum(reaching[state ^ 1 << i] for i in members[state])
        rest = everything ^ state  # runs from the last subset but one down to the empty one
        leaving[rest] = sum(leaving[rest | 1 << i] for i in members[state])
    return [(state, i, reaching[state] * leaving[state | 1 << i])
            for state in range(everything) for i in members[everything ^ state]]


def order_steps(filters: Sequence[str]) -> list[tuple[str, int, int, int]]:
    """Every order of the filters, step by step: its name, the step from 1, and the edge."""
    steps = []
    for order in permutations(range(len(filters))):
        before = 0
        for step, i in enumerate(order, 1):
            steps.append(("".join(filters[j] for j in order), step, before, i))
            before |= 1 << i
    return steps


def order_effects(judged: DataFrame, filters: Sequence[str], flags: Sequence[str] = ()) -> DataFrame:
    """What every step of every order of ``filters`` does, in each part of the documents.

    ``judged`` has one row per document: ``part``, ``failed`` (bit i is set if it fails filter
    i) and boolean ``flags``. Returns ``part``, ``filter_order``, ``step`` and the number of
    documents ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter but
    gone before), ``unique_fails`` (failing no other filter), ``<flag>_lost`` (removed ones with
    that flag) and ``shapley``, its filter's removals summed over all orders. The result has
    n * n! rows per part for n filters, so it suits a handful of them. No documents, no parts.
    """
    spark = judged.sparkSession
    counts = judged.groupBy("part", "failed").agg(
        F.count("*").alias("n"), *[F.count_if(F.col(flag)).alias(flag) for flag in flags])
    edges = F.array(*[F.struct(F.lit(before).alias("before"), F.lit(i).alias("next"), F.lit(orders).alias("orders"))
                      for before, i, orders in lattice_edges(len(filters))])
    failed, bit = F.col("failed"), F.expr("shiftleft(1, edge.next)")
    fails, gone = failed.bitwiseAND(bit) != 0, failed.bitwiseAND(F.col("edge.before")) != 0

    def total(condition: Column, count: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(count)).otherwise(0))

    effects = counts.withColumn("edge", F.explode(edges)).groupBy("part", "edge").agg(
        total(~fails & ~gone).alias("kept"), total(fails & ~gone).alias("removed"), total(fails & gone).alias("redundant"),
        total(failed == bit).alias("unique_fails"), *[total(fails & ~gone, flag).alias(f"{flag}_lost") for flag in flags],
    ).select("*", "edge.*")
    weighed = effects.withColumn("shapley", F.sum(F.col("removed") * F.col("orders")).over(Window.partitionBy("part", "next")))
    steps = spark.createDataFrame(order_steps(filters), "filter_order string, step int, before int, next int")
    return weighed.join(F.broadcast(steps), ["before", "next"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{flag}_lost" for flag in flags], "shapley")


def quality_failures(text: Column) -> list[Column]:
    """Whether a text fails each of four filters: fewer than 200 words; fewer than half of the
    words different; over 3 % capitals; any of the signs ``#$%&*|``."""
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return [
        F.size(words) < 200,
        F.size(F.array_distinct(words)) * 100 < F.size(words) * 50,
        F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * 3,
        text.rlike("[#$%&*|]"),
    ]


def judged_documents(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang",
) -> DataFrame:
    """Each document with the filters it fails: the four of ``quality_failures`` and, as the
    fifth, being equal to the text of a document with a smaller key.

    Returns ``part`` (null as empty), ``failed`` and whether ``labels`` mark the document
    ``good`` or ``toxic``. A null text is empty. A row without a key is a copy if any row with
    a key has its text. Labels of one key count together; those without a document are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    bits = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(quality_failures(text))), F.lit(0))
    facts = stored(docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), bits.alias("bits"),
        F.unhex(F.sha2(text, 256)).alias("digest")), "audit_facts")
    # Joined by key, not by text, so that no group of copies meets in one task.
    firsts = facts.groupBy("digest").agg(F.min("id").alias("first")).withColumnRenamed("digest", "text")
    marks = labels.groupBy(F.col(id_col).alias("marked")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found = facts.join(firsts, F.col("id").eqNullSafe(F.col("first")) & (F.col("digest") == F.col("text")), "left") \
        .join(marks, F.col("id") == F.col("marked"), "left")
    copied = F.when(F.col("text").isNull(), 16).otherwise(0)
    return found.select("part", (F.col("bits") + copied).alias("failed"), "good", "toxic")


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five quality filters remove from the documents of each language, in all 120 orders."""
    docs, labels = text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "labels")
    return order_effects(judged_documents(docs, labels), "ABCDE", ["good", "toxic"])
