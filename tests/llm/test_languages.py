"""Language prediction: phrases against plain search, accuracy on held-out documents, odd rows."""

import os
import random

from pyspark.sql import functions as F

from spokeflow.llm.languages import count_phrases, suffix_automaton, text_languages
from tests.llm import plain


def test_phrases_are_the_longest_strings_of_the_sample():
    pick = random.Random(11)
    for letters in (1, 2, 3, 6):
        make = lambda size: bytes(pick.randint(1, letters) for _ in range(size))
        for size in (1, 2, 30, 300):
            sample = make(size)
            table = suffix_automaton(sample, letters + 2)
            for text in (make(1), make(70), sample, sample[size // 2:] + sample, bytes([letters + 1]) * 3 + sample):
                assert count_phrases(text, table) == plain.phrases(text, sample), (sample, text)


def test_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet"))
    found = text_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    shares = {r.lang: r.share for r in found.groupBy("lang").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")).alias("share")).collect()}
    assert len(shares) == 4 and min(shares.values()) > 0.98, shares


def test_odd_rows(spark):
    # Two invented languages; rows without key, text, letters or name of the language.
    rows = [(i, "bana nabo lomo " * 5 if i % 2 else "kirik tittik pirr " * 5, "ba" if i % 2 else "ki", 1, "x") for i in range(40)]
    odd = [(None, "lomo bana", None), (50, None, "ba"), (51, "", "ki"), (52, "12 + 34 = 46!", None), (None, "tittik " * 50_000, None)]
    schema = "doc_id bigint, text string, lang string, score int, name string"
    docs = spark.createDataFrame(rows + [(*r, None, None) for r in odd], schema)
    found = text_languages(docs).collect()
    assert len(found) == len(docs.collect()) and all(0 <= r.score <= 1 for r in found)
    told = {r.doc_id: r.lang_pred for r in found if r.doc_id is not None}
    assert all(told[i] == ("ba" if i % 2 else "ki") for i in range(40))
    assert [told[i] for i in (50, 51, 52)] == ["und"] * 3
    assert sorted(r.lang_pred for r in found if r.doc_id is None) == ["ba", "ki"]
    assert text_languages(docs.limit(0)).count() == 0
    assert {r.lang_pred for r in text_languages(docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {"und"}
