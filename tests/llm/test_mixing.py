"""Targets against plain water-filling, and the splitting tree against its distribution."""

import math
import random

import pytest
from pyspark.sql import functions as F

from spokeflow.llm.mixing import hypergeometric, laid_end_to_end, mixture, shard_quotas, source_targets


def plain_targets(sizes, weights, share, repeats):
    """Share out by weight; whoever is above the limit stops there, and the rest is shared again."""
    names = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, target, still = share * sum(sizes.values()), {}, set(names)
    while still:
        each = left / sum(weight[s] for s in still)
        full = {s for s in still if repeats * sizes[s] < weight[s] * each}
        for s in full or still:
            target[s] = repeats * sizes[s] if full else weight[s] * each
            left -= target[s] if full else 0
        still = still - full if full else set()
    return target


def test_targets(spark):
    pick = random.Random(8)
    cases = [{"a": 300, "b": 100, "c": 200}, {"a": 300, "b": 100, None: 200}, {"a": 0}, {"a": 0, "b": 0}, {None: 7}]
    cases += [{s: pick.choice([0, 1, 100, 200, 300, 5000]) for s in pick.sample(["", "a", "b", "Z", "é", "x y", None], pick.randint(1, 7))}
              for _ in range(6)]
    for sizes in cases:
        for share, repeats in ((1.5, 2), (2.0, 2), (0.4, 1)):
            df = spark.createDataFrame(list(sizes.items()), "source string, source_size bigint")
            found = {r.source: r.target for r in source_targets(df, (3, 1, 2), share, repeats).collect()}
            assert found == pytest.approx(plain_targets(sizes, (3, 1, 2), share, repeats)), sizes


def test_draws_follow_the_distribution(spark):
    for marked, others, taken in ((7, 5, 6), (1, 9, 3), (30, 2, 20), (0, 4, 2), (4, 0, 2), (3, 3, 0), (3, 3, 6)):
        chance = (F.col("id") + 0.5) / 20_000
        draws = spark.range(20_000).select(hypergeometric(*map(F.lit, (marked, others, taken)), chance).alias("k")).groupBy("k").count().collect()
        for r in draws:
            exact = math.comb(marked, r.k) * math.comb(others, taken - r.k) / math.comb(marked + others, taken)
            assert r["count"] / 20_000 == pytest.approx(exact, abs=2e-4)
    large = spark.range(2000).select(hypergeometric(F.lit(10**9), F.lit(2 * 10**9), F.lit(10**6), (F.col("id") + 0.5) / 2000).alias("k"))
    mean, spread = large.agg(F.avg("k"), F.stddev("k")).first()
    assert mean == pytest.approx(10**6 / 3, abs=2) and spread == pytest.approx(math.sqrt(10**6 * 2 / 9), rel=0.01)


def test_every_draw_is_dealt_once(spark):
    quotas = {1: 1000, 2: 0, 3: 37, 4: 5}
    df = spark.createDataFrame(list(quotas.items()), "place int, quota bigint")
    rows = shard_quotas(df, 13, 5).collect()
    for place, quota in quotas.items():
        parts = sorted((r.shard, r.before, r.part) for r in rows if r.place == place)
        assert [p[0] for p in parts] == list(range(13))
        assert all(a[1] + a[2] == b[1] for a, b in zip(parts, parts[1:])) and parts[0][1] == 0 and sum(p[2] for p in parts) == quota
    sizes = [sum(r.part for r in rows if r.shard == shard) for shard in range(13)]
    assert max(sizes) - min(sizes) <= 4


def test_blocks_in_stretches(spark):
    rows = [(s, b, (b * 7) % 5) for s in ("a", None) for b in range(50)]
    found = laid_end_to_end(spark.createDataFrame(rows, "source string, bucket bigint, words bigint"), stretch=8).collect()
    for r in found:
        before = [w for s, b, w in rows if s == r.source and b < r.bucket]
        assert (r.offset, r.number) == (sum(before), sum(w > 0 for w in before))


def test_sources_of_equal_room(spark):
    """Made-up documents of ten words each; the sources tie in size per weight."""
    rows = [(i, "w " * 10, "a" if i < 30 else "b" if i < 40 else "c") for i in range(60)]
    found = mixture(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), block_words=50, blocks_per_shard=3)
    taken = {r.source: (r.target, r.taken) for r in found.join(spark.createDataFrame(rows, "doc_id bigint, text string, source string"), "doc_id")
             .groupBy("source").agg(F.max("target").alias("target"), F.sum("taken").alias("taken")).collect()}
    assert taken == {"a": (450, 450), "b": (150, 150), "c": (300, 300)}
