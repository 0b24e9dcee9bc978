"""Exact deduplication of whole texts, safe for groups of any size.

Copies are merged three times, each time by full content: inside every task, then per
salt of a group, then across the salts. A group holding a third of all documents thus
reaches the last merge as at most ``salts`` rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.llm.tables import id_and_text, identified, only, stored, text_table

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """Every run of white space as one space; nothing is trimmed."""
    return F.regexp_replace(text, WHITE_SPACE, " ")


def sha256(text: Column) -> Column:
    return F.sha2(text, 256)


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 16,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """One row per input row: the group of equal texts it belongs to and whether it stays.

    Returns the key, ``keep_id`` (smallest key of the group), ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. A null text counts as empty. Null keys sort
    last: such a row stays only in a group without any other key. Rows that repeat a key
    are the same document stored twice and share its fate. Other columns are ignored.
    """
    texts = id_and_text(docs, id_col, text_col).select("id", normalised(F.col("body")).alias("body"))
    rows = texts.withColumn("digest", digest(F.col("body")))
    # The first aggregation also merges inside each task, before anything is shuffled.
    salted = rows.groupBy(
        "digest", "body", F.pmod(F.xxhash64("id"), F.lit(salts)).alias("salt")
    ).agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    winners = salted.groupBy("digest", "body").agg(
        F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )
    groups = stored(winners.drop("body"), "exact_groups")
    members = rows.select("id", "digest", sha256(F.col("body")).alias("text_sha256"))
    clashes = groups.groupBy("digest").count().where("count > 1").select("digest")
    if clashes.isEmpty():
        found = members.join(groups, "digest")
    else:
        found = _told_apart(rows, members, groups, clashes)
    return found.select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def _told_apart(rows: DataFrame, members: DataFrame, groups: DataFrame, clashes: DataFrame) -> DataFrame:
    """Members joined to their groups where different texts share a digest: those rows are
    matched by the text of the group's first document."""
    sure = members.join(clashes, "digest", "left_anti").join(groups, "digest")
    unsure = rows.join(clashes, "digest", "left_semi")
    first_texts = unsure.select(F.col("id").alias("keep_id"), "digest", "body").distinct()
    firsts = groups.join(first_texts.withColumnRenamed("digest", "first_digest"), (
        groups["keep_id"].eqNullSafe(first_texts["keep_id"])
    ) & (groups["digest"] == F.col("first_digest"))).select(groups["*"], "body")
    told = unsure.withColumn("text_sha256", sha256(F.col("body"))).join(firsts, ["digest", "body"])
    return sure.unionByName(told.drop("body"), allowMissingColumns=True)


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of equal texts, the one with the smallest key, with all its
    columns. Of rows that repeat key and text, one stays; a null key stays if no other does."""
    rows = identified(docs, id_col, text_col)
    return only(rows, exact_duplicates(rows, "key", "body").where("kept").select("key"))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to."""
    return exact_duplicates(text_table(spark, tables_dir, "documents"))
