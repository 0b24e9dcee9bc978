"""Reading the text tables and keeping intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokeflow.session import fresh_dir


def text_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one stored table; only the columns a job selects are read."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    The copy survives lost executors and cuts lineage. It also forgets how the rows were
    partitioned, so a later join shuffles both sides and can split a hot key.
    """
    path = fresh_dir(df.sparkSession, "llm", label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the key and the text (null as empty), under names no other column shares."""
    return docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body")
    )


def identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` with all columns in ``row``, beside ``key`` and ``body`` (null as empty).

    The key tells rows apart by id and text, so rows without an id, or with the id of
    another text, are documents of their own. It is never null, and null ids sort last.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.xxhash64(text).alias("text"))
    return docs.select(F.struct("*").alias("row"), key.alias("key"), text.alias("body"))


def only(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents of ``identified`` rows whose key is in the one column of ``keys``, each
    once. Repeated rows are merged inside each task before they are shuffled."""
    wanted = keys.toDF("wanted").distinct()
    # With one type on both sides, the join needs no second shuffle of the documents.
    once = rows.select(F.col("key").cast(wanted.schema["wanted"].dataType).alias("key"), "row").dropDuplicates(["key"])
    return once.join(wanted, F.col("key") == F.col("wanted"), "left_semi").select("row.*")
