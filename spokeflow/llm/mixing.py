"""Mixing document sources to target weights, in shuffled output shards.

Each source's documents are put in a random order and cut into blocks. A source with a
target of 1.4 times its size gives all its blocks once and the first 40 % a second time.
A splitting tree deals these draws to the output shards: the root holds every source's
exact quota of draws, and each node splits its quotas between its halves as a multivariate
hypergeometric draw, so that every shard is a fair sample of the whole mix and no draw is
lost or given twice. Inside a shard, documents are ordered at random.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.llm.tables import identified, stored, text_table

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, repeats: int) -> DataFrame:
    """How many words each source gives: ``share`` of all words, split by weight.

    ``sizes`` has ``source`` and ``source_size``. Weights repeat over the sources in code
    point order, null last. No source gives more than ``repeats`` times its size; what it
    cannot give is shared out again by weight. Sorted by size per weight, the sources that
    reach their limit come first, so running sums give the final shares at once.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1).cast("int"))
    limited = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(repeats))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1))
    weights_left = F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(before, F.lit(0.0))) / weights_left
    levels = limited.withColumn("level", level).withColumn("place", F.row_number().over(by_room)) \
        .withColumn("full", F.col("most") <= F.col("weight") * F.col("level"))
    # The level of the first source below its limit holds for all sources after it.
    first_open = F.min_by("level", F.when(~F.col("full"), F.col("place"))).over(everything)
    return levels.select(
        "source", "source_size",
        F.when(F.col("full"), F.col("most")).otherwise(F.col("weight") * first_open).alias("target"),
    )


def given(values: dict[str, Column], result: Callable[[Column], Column]) -> Column:
    """``result`` of a struct of ``values``, each worked out once however often it is used."""
    return F.element_at(F.transform(F.array(F.struct(*[v.alias(k) for k, v in values.items()])), result), 1)


def hypergeometric(marked: Column, others: Column, taken: Column, chance: Column) -> Column:
    """How many of ``marked`` items are among ``taken`` ones drawn from both kinds, for a ``chance``
    between 0 and 1: the first number at which the summed probabilities exceed it.

    Sums run over numbers within twelve standard deviations of the mean, so a draw takes steps in
    proportion to the square root of its size. What lies beyond has a probability below 1e-30.
    Probabilities are relative to that of the lowest number, each following from the last."""
    def within(n: Column) -> Column:
        total = F.greatest(n["m"] + n["o"], F.lit(1)).cast("double")
        mean = n["t"] * n["m"] / total
        reach = 12 * F.sqrt(mean * n["o"] / total * (total - n["t"]) / F.greatest(F.lit(1.0), total - 1)) + 12
        return given({"mean": mean, "reach": reach}, lambda r: F.sequence(
            F.greatest(F.lit(0), n["t"] - n["o"], F.floor(r["mean"] - r["reach"])).cast("long"),
            F.least(n["m"], n["t"], F.ceil(r["mean"] + r["reach"])).cast("long")))

    def draw(n: Column) -> Column:
        def following(p: Column, k: Column) -> Column:
            return p * (n["m"] - k) / (k + 1) * (n["t"] - k) / (n["o"] - n["t"] + k + 1)

        def add(s: Column, k: Column) -> Column:
            return F.struct((s["sum"] + s["p"]).alias("sum"), following(s["p"], k).alias("p"))

        def count(s: Column, k: Column) -> Column:
            return F.struct((s["left"] - s["p"]).alias("left"), following(s["p"], k).alias("p"),
                            (s["passed"] + F.when(s["left"] >= s["p"], 1).otherwise(0)).alias("passed"))

        whole = F.aggregate(n["range"], F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("p")), add)["sum"]
        start = F.struct((whole * chance).alias("left"), F.lit(1.0).alias("p"), F.lit(0).alias("passed"))
        passed = F.aggregate(n["range"], start, count)["passed"]
        return F.element_at(n["range"], F.least(passed + 1, F.size(n["range"])))

    numbers = {"m": marked.cast("long"), "o": others.cast("long"), "t": taken.cast("long")}
    return given(numbers, lambda n: given({**{k: n[k] for k in numbers}, "range": within(n)}, draw))


def _split(quotas: Column, shards: Column, node: Column, seed: int) -> Column:
    """The left half's quotas: a multivariate hypergeometric draw from ``quotas``, source by
    source: each gets its part of the places that are still free on the left."""
    total = F.aggregate(quotas, F.lit(0).cast("long"), lambda a, q: a + q)
    left_size = F.floor(total * F.floor(shards / 2) / shards).cast("long")
    start = F.struct(total.alias("rest"), left_size.alias("free"), F.array().cast("array<bigint>").alias("left"))

    def one_source(state: Column, quota: Column) -> Column:
        chance = F.pmod(F.xxhash64(F.lit(seed), node, F.size(state["left"])), F.lit(1 << 53)) / float(1 << 53)
        return given({"left": hypergeometric(quota, state["rest"] - quota, state["free"], chance)}, lambda drawn: F.struct(
            (state["rest"] - quota).alias("rest"), (state["free"] - drawn["left"]).alias("free"),
            F.concat(state["left"], F.array(drawn["left"])).alias("left")))

    return F.aggregate(quotas, start, one_source)["left"]


def shard_quotas(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Deal each source's ``quota`` of draws to ``shards`` shards down the splitting tree.

    Returns ``place`` (the source's number), ``shard``, ``part``, the draws it gets, and ``before``, the
    draws that earlier shards get. Halfway down, the nodes are spread over tasks."""
    nodes = quotas.groupBy().agg(F.sort_array(F.collect_list(F.struct("place", "quota"))).alias("all")).select(
        F.col("all.place").alias("places"), F.col("all.quota").alias("quotas"),
        F.transform("all.quota", lambda q: F.lit(0).cast("long")).alias("before"),
        F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("shards"),
    )
    depth = math.ceil(math.log2(shards)) if shards > 1 else 0
    for level in range(depth):
        if level == depth // 2 and level:
            nodes = nodes.repartition("first")
        left = _split(F.col("quotas"), F.col("shards"), F.col("first") * 2 * shards + F.col("shards"), seed)
        half = F.floor(F.col("shards") / 2).cast("long")
        split = nodes.withColumn("left", left)
        children = F.array(
            F.struct(F.col("left").alias("quotas"), F.col("before"), F.col("first"), half.alias("shards")),
            F.struct(F.zip_with("quotas", "left", lambda q, p: q - p).alias("quotas"),
                     F.zip_with("before", "left", lambda b, p: b + p).alias("before"),
                     (F.col("first") + half).alias("first"), (F.col("shards") - half).alias("shards")),
        )
        nodes = split.select("places", F.explode(children).alias("node")).select("places", "node.*").where("shards > 0")
    return nodes.select(F.col("first").alias("shard"), F.explode(F.arrays_zip("places", "quotas", "before")).alias("q")).select(
        F.col("q.places").alias("place"), "shard", F.col("q.quotas").alias("part"), F.col("q.before").alias("before"))


def laid_end_to_end(blocks: DataFrame, stretch: int = 4096) -> DataFrame:
    """``blocks`` of each source in order of ``bucket``, with ``offset``, the words of those before, and
    ``number``, how many of those before have words.

    Sums run within stretches of blocks and over whole stretches, so that no source, however
    large, has all its blocks in one task."""
    cut = blocks.withColumn("stretch", F.expr(f"bucket div {stretch}"))
    sums = {"words": F.sum("words"), "filled": F.count_if(F.col("words") > 0)}
    earlier = Window.unboundedPreceding, -1
    of_source = Window.partitionBy("source").orderBy("stretch").rowsBetween(*earlier)
    in_stretch = Window.partitionBy("source", "stretch").orderBy("bucket").rowsBetween(*earlier)
    starts = cut.groupBy("source", "stretch").agg(*[total.alias(name) for name, total in sums.items()]).select(
        F.col("source").alias("s"), F.col("stretch").alias("t"),
        *[F.coalesce(F.sum(name).over(of_source), F.lit(0)).alias(f"{name}_start") for name in sums])
    inside = cut.select("*", *[F.coalesce(total.over(in_stretch), F.lit(0)).alias(f"{name}_inside") for name, total in sums.items()])
    return inside.join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("t"))).select(
        *blocks.columns, (F.col("words_start") + F.col("words_inside")).alias("offset"),
        (F.col("filled_start") + F.col("filled_inside")).alias("number"))


def mixture(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    repeats: int = 2,
    block_words: int = 50_000,
    blocks_per_shard: int = 64,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: what the mix takes of it and where that goes.

    Returns the key, ``size`` in words, ``source_size``, ``target`` (words wanted of the
    source), ``taken`` (words the mix takes, repeats counted) and ``draws``, an array of
    (shard, position, words) with one entry per copy taken; positions order a shard. The
    last document within a target is cut there, so sources meet their targets to the word.
    Null and empty texts have no words and are never drawn. A null source is a source of
    its own. Reruns with one seed agree; rows that repeat a key are drawn side by side.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    ), "mix_sizes")
    words = sized.agg(F.sum("size")).first()[0] or 0
    buckets = max(1, words // block_words)
    placed = sized.withColumn("order", F.xxhash64(F.lit(seed), "id")).withColumn("bucket", F.pmod("order", F.lit(buckets)))
    blocks = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    targets = source_targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, repeats)
    sources = blocks.groupBy(F.col("source").alias("of")).agg(F.count_if(F.col("words") > 0).alias("filled"))
    goals = targets.withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))) \
        .withColumn("goal", F.round("target").cast("long")).join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("source")
    laid = stored(laid_end_to_end(blocks).join(goals, F.col("source").eqNullSafe(F.col("of"))).drop("of"), "mix_blocks")
    rounds = F.sequence(F.lit(0), F.lit(repeats - 1))
    drawn = laid.withColumn("round", F.explode(rounds)).where(
        (F.col("words") > 0) & (F.col("offset") + F.col("source_size") * F.col("round") < F.col("goal")))
    drawn = stored(drawn.select("source", "bucket", "place", "round", (F.col("number") + F.col("filled") * F.col("round")).alias("draw")), "mix_draws")
    shards = max(1, math.ceil(drawn.count() / blocks_per_shard))
    parts = shard_quotas(drawn.groupBy("place").agg(F.count("*").alias("quota")), shards, seed)
    dealt = parts.where("part > 0").select(
        "place", "shard", F.explode(F.sequence(F.col("before"), F.col("before") + F.col("part") - 1)).alias("draw"))
    shards_of = drawn.join(dealt, ["place", "draw"]).groupBy(F.col("source").alias("s"), F.col("bucket").alias("b")).agg(
        F.map_from_entries(F.collect_list(F.struct("round", "shard"))).alias("shard_of"))
    plan = stored(laid.join(shards_of, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")), "left")
                  .select("source", "bucket", "offset", "source_size", "target", "goal", "shard_of"), "mix_plan")
    plan = plan.withColumnRenamed("source", "s").withColumnRenamed("bucket", "b")
    in_block = Window.partitionBy("source", "bucket").orderBy("order", "id").rowsBetween(Window.unboundedPreceding, 0)
    laid_out = placed.withColumn("before", F.sum("size").over(in_block) - F.col("size")) \
        .join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("bucket") == F.col("b")))

    def draw(r: int) -> Column:
        begin = F.col("offset") + F.col("before") + F.col("source_size") * r
        return F.struct(
            F.col("shard_of")[F.lit(r)].alias("shard"),
            F.xxhash64(F.lit(seed + 1 + r), "id").alias("position"),
            F.greatest(F.lit(0), F.least("size", F.col("goal") - begin)).cast("long").alias("words"),
        )

    draws = F.filter(F.array(*[draw(r) for r in range(repeats)]), lambda d: d["words"] > 0)
    return laid_out.withColumn("draws", draws).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        F.aggregate("draws", F.lit(0).cast("long"), lambda a, d: a + d["words"]).alias("taken"), "draws",
    )


def mixed_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", **options,
) -> DataFrame:
    """The mix itself: a row per copy taken, with all columns of ``docs``, its ``shard`` and
    ``position``, which replace columns of these names. A shard lies in one task's output, in
    order of position. Text cut at the end of a target keeps its leading words, joined by one
    space. Rows with null or repeated keys are documents of their own."""
    rows = identified(docs, id_col, text_col).withColumn("source", F.col("row")[source_col])
    draws = mixture(rows, id_col="key", text_col="body", source_col="source", **options).select(
        F.col("key").alias("drawn"), "size", F.explode("draws").alias("draw"))
    found = rows.join(draws.distinct(), F.col("key") == F.col("drawn"))
    words = F.slice(F.regexp_extract_all("body", F.lit(WORD), F.lit(0)), F.lit(1), F.col("draw.words").cast("int"))
    cut = F.when(F.col("draw.words") < F.col("size"), F.array_join(words, " ")).otherwise(F.col("body"))
    columns = [(cut if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c not in ("shard", "position")]
    out = found.select(*columns, F.col("draw.shard").alias("shard"), F.col("draw.position").alias("position"))
    return out.repartition("shard").sortWithinPartitions("shard", "position")


def mixture_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all sources takes of every document."""
    return mixture(text_table(spark, tables_dir, "documents"))
