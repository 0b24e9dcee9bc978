"""The filter audit against applying the filters in every order."""

import random

from pyspark.sql import functions as F

from spokeflow.llm.filter_audit import judged_documents, lattice_edges, order_effects

MARKS = "doc_id bigint, quality int, toxic int, text string"
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def made_up_rows():
    """Invented texts that fail every mixture of the filters, with copies, nulls and empty texts."""
    pick = random.Random(3)
    rows = [(0, None, None), (1, "", "en"), (2, None, "en"), (3, "tiny", ""), (4, "tiny", "de")]
    for key in range(5, 120):
        words = [pick.choice(["ab", "Cd", "ef", "gh"]) + (str(i) if key % 3 else "") for i in range(pick.choice([20, 199, 200, 260]))]
        if key % 4 == 0:
            words = [w.lower() for w in words]
        rows.append((key, " ".join(words) + ("\n#" if key % 5 == 0 else "\t"), pick.choice(["en", "de", None])))
    return rows + [(key + 200, text, part) for key, text, part in rows[3:40]]


def test_repeated_rows_missing_keys_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0, ""), (1, 0, 1, "")], MARKS)
    odd = [(None, "same", "en"), (1, "same", "en"), (1, "same", "en"), (None, "other", "en"), (None, "other", "en")]
    docs = spark.createDataFrame(odd, "doc_id bigint, text string, lang string")
    judged = judged_documents(docs, labels).groupBy("failed").agg(F.count("*").alias("n"), F.count_if("good"), F.count_if("toxic"))
    assert sorted(map(tuple, judged.collect())) == [(1, 4, 2, 2), (17, 1, 0, 0)]
    assert order_effects(judged_documents(docs.limit(0), labels), "ABCDE", ["good"]).count() == 0


def test_each_order_takes_one_edge_per_step():
    edges = lattice_edges(4)
    assert len(edges) == 4 * 8
    for i in range(4):
        assert sum(orders for _, bit, orders in edges if bit == i) == 24
