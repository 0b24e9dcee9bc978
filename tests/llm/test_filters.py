"""The filtering operations keep each document that should stay, whatever its other columns hold."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokeflow.llm.decontamination import without_benchmark_passages
from spokeflow.llm.exact_dedup import without_exact_copies
from spokeflow.llm.mixing import mixed_documents
from spokeflow.llm.simhash import one_of_each
from spokeflow.llm.toxicity import without_toxic

SCHEMA = "doc_id bigint, text string, source string, key int, row string, body string, bad int, wanted int"
PASSAGE = "seven quiet otters carried the painted lantern across a frozen lake before sunrise today"


def table(spark, rows):
    """``rows`` of (doc_id, text, source) with columns whose names the operations use too."""
    return spark.createDataFrame([(*row, 1, "r", "b", 2, 3) for row in rows], SCHEMA)


def kept(df):
    assert df.columns[:8] == [part.split()[0] for part in SCHEMA.split(", ")]
    return sorted((r.doc_id is None, r.doc_id or 0, r.text or "") for r in df.collect())


# Invented texts; several rows have no key, one key has two texts, and one row is stored twice.
ROWS = [(None, "alpha beta gamma", "a"), (None, "delta epsilon zeta eta", "a"), (1, "alpha  beta gamma", None), (2, None, "b"),
        (3, "", "b"), (4, "theta iota kappa", "b"), (4, "lambda mu nu xi", "b"), (5, "omicron pi rho", "a"), (5, "omicron pi rho", "a")]


def test_one_of_each_group_of_equal_texts(spark):
    expected = [(False, 1, "alpha  beta gamma"), (False, 2, ""), (False, 4, "lambda mu nu xi"), (False, 4, "theta iota kappa"),
                (False, 5, "omicron pi rho"), (True, 0, "delta epsilon zeta eta")]
    assert kept(without_exact_copies(table(spark, ROWS))) == expected
    assert kept(one_of_each(table(spark, ROWS), shingle=3, max_bits=3)) == expected


def test_only_rows_with_benchmark_passages_go(spark):
    rows = [*ROWS, (None, f"Intro: {PASSAGE}!", "a"), (4, PASSAGE.upper(), "b")]
    bench = spark.createDataFrame([(1, PASSAGE), (2, None)], "item_id bigint, text string")
    assert kept(without_benchmark_passages(table(spark, rows), bench)) == kept(table(spark, ROWS))


def test_only_toxic_rows_go(spark):
    # Invented insults: every toxic text holds one of two made-up words.
    rows = [(i, f"you {'blorgface' if i % 4 else 'snarkwit'} number {i}" if i % 2 else f"a calm note on topic {i}", "a") for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id bigint, toxic int")
    odd = [(None, "some calm note", "a"), (None, None, "a"), (1, "another calm note", "a"), (None, "what a bl0rgface", "a")]
    found = kept(without_toxic(table(spark, rows + odd), labels))
    assert found == kept(table(spark, [r for r in rows if r[0] % 2 == 0] + odd[:3]))


def test_mix_takes_every_row_by_itself(spark):
    rows = [r for r in ROWS if r[1]][:-1]
    mix = mixed_documents(table(spark, rows), weights=(1,), share=2.0, repeats=2)
    assert kept(mix) == sorted(kept(table(spark, rows)) * 2)
    assert mix.where(F.col("shard").isNull()).count() == 0


@pytest.mark.parametrize("tables", ["sf0.001", "none"])
def test_stages_keep_the_columns_and_most_documents(spark, data_root, tmp_path, tables):
    folder = f"{data_root}/sf0.001"
    if tables == "none":
        for name in ("documents", "labels", "benchmark"):
            spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
        folder = str(tmp_path)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == columns, name
        assert docs.count() >= before // 2, name
    assert corpus_pipeline.run(spark, folder).columns == [*columns, "shard", "position"]
