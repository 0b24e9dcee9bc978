"""From raw documents to a training mix: screen, deduplicate, decontaminate, mix.

Each stage takes the documents its predecessor kept and returns the same columns; the last
returns the mix, with the output shard and position of every copy drawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spokeflow.llm.decontamination import without_benchmark_passages
from spokeflow.llm.exact_dedup import without_exact_copies
from spokeflow.llm.mixing import mixed_documents
from spokeflow.llm.simhash import one_of_each
from spokeflow.llm.tables import stored, text_table
from spokeflow.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    return without_toxic(docs, text_table(spark, tables_dir, "labels"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group linked by fingerprints of three-word shingles within 3 bits."""
    return one_of_each(docs, shingle=3, max_bits=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark passages."""
    return without_benchmark_passages(docs, text_table(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All sources mixed to their target weights."""
    return mixed_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; each result is written and read again."""
    docs = text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "_"))
    return docs
