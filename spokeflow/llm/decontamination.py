"""Finding benchmark passages in training documents by winnowed fingerprints.

A fingerprint is the hash of ``gram`` consecutive words. Of every run of neighbouring
fingerprints within ``window`` words only the smallest is kept, so any shared passage of
``window`` words has a kept fingerprint inside it, the same one in both texts. Fingerprints
of the benchmark found in a document are extended word by word to the full shared passage,
which also proves the match on the words themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.llm.tables import identified, stored, text_table

# Anything but letters, digits and characters beyond ASCII, in lower-cased text.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Benchmark fingerprints sent to every executor at a time (about 300 bytes each).
BLOCK_ROWS = 100_000
PLACE_BITS = 31


def words_of(text: Column) -> Column:
    """The words of a text in lower case (A to Z only); null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def fingerprints(texts: DataFrame, gram: int, window: int, edge: str) -> DataFrame:
    """The kept fingerprints of ``texts`` (id, words): ``id``, ``print``, ``place`` of its first
    word, and ``around``, the words of every window that could hold it. Beyond the ends of
    a text stands ``edge``, which must be no word."""
    reach = window - gram
    n = F.size("words")
    # Hash and place share one number: the smallest number of a run has the smallest hash,
    # and of equal hashes the first.
    numbers = F.transform(
        F.sequence(F.lit(0), n - gram),
        lambda i: F.shiftleft(F.xxhash64(*[F.get("words", i + j) for j in range(gram)]), PLACE_BITS).bitwiseOR(i.cast("long")),
    )
    fences = F.array_repeat(F.lit(edge), reach)
    hashed = texts.where(n >= window).select("id", F.concat(fences, "words", fences).alias("fenced"), numbers.alias("numbers"))
    kept = F.col("numbers") if reach == 0 else F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size("numbers") - reach), lambda i: F.array_min(F.slice("numbers", i, reach + 1))))
    rows = hashed.select("id", "fenced", F.explode(kept).alias("number"))
    place = F.col("number").bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
    return rows.select("id", F.shiftright("number", PLACE_BITS).alias("print"), place.alias("place"),
                       F.slice("fenced", place + 1, 2 * reach + gram).alias("around"))


def _passages(texts: DataFrame, items: DataFrame, gram: int, window: int) -> DataFrame:
    """Shared passages of ``window`` words and more: ``id``, ``item``, ``start``, ``end``."""
    asked = stored(fingerprints(items, gram, window, " ").select(
        F.col("id").alias("item"), "print", F.col("around").alias("item_words")).distinct(), "benchmark_prints")
    blocks = -(-asked.count() // BLOCK_ROWS)
    reach = window - gram
    found = None
    for block in range(blocks):
        part = asked.where(F.pmod(F.hash("print", "item"), F.lit(blocks)) == block)
        hits = fingerprints(texts, gram, window, "").join(F.broadcast(part), "print")
        same = F.filter(F.sequence(F.lit(0), F.lit(reach)), lambda o: F.slice("around", o + 1, window) == F.slice("item_words", o + 1, window))
        spans = hits.select("id", "item", "place", same.alias("same")).where(F.size("same") > 0).select(
            "id", "item",
            (F.col("place") - reach + F.array_min("same")).alias("start"),
            (F.col("place") - reach + F.array_max("same") + window).alias("end"))
        found = spans if found is None else found.unionByName(spans)
    return found


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 5,
    min_share: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: how much of it also stands in the benchmark.

    A passage is ``window`` consecutive words of an item; an item with fewer words is one
    passage as a whole. Returns the key, ``n_words``, ``n_hit`` (words inside any passage),
    ``n_items``, ``items_sha256`` (of the items' keys, sorted as text, comma-joined) and
    ``contaminated``: at least one hit, and hits make up ``min_share`` of the words. Null
    and empty texts have no words, on either side. Rows that repeat a key share their hits.
    """
    texts = docs.select(F.col(id_col).alias("id"), words_of(F.col(text_col)).alias("words"))
    items = stored(benchmark.select(F.col(item_col).alias("id"), words_of(F.col(item_text_col)).alias("words"))
                   .where(F.size("words") > 0), "benchmark_words")
    sizes = [r[0] for r in items.select(F.least(F.size("words"), F.lit(window))).distinct().collect()]
    found = None
    for size in sorted(sizes):
        of_size = items.where(F.least(F.size("words"), F.lit(window)) == size)
        part = _passages(texts, of_size, gram if size == window else size, size)
        found = part if found is None else found.unionByName(part)
    counts = docs.select(F.col(id_col).alias("id"), F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long").alias("n_words"))
    if found is None:
        nothing = F.lit(None)
        found = counts.where("false").select(
            F.col("id").alias("hit_id"), nothing.cast("bigint").alias("n_hit"), nothing.cast("array<string>").alias("items"))
    else:
        found = _per_document(stored(found.distinct(), "benchmark_passages"))
    joined = counts.join(found, F.col("id").eqNullSafe(F.col("hit_id")), "left")
    n_hit, names = F.coalesce("n_hit", F.lit(0)).cast("long"), F.coalesce("items", F.array().cast("array<string>"))
    return joined.select(
        F.col("id").alias(id_col), "n_words", n_hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.sort_array(names), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * min_share)).alias("contaminated"),
    )


def _per_document(passages: DataFrame) -> DataFrame:
    """Words covered by overlapping passages, counted once, and the items met."""
    spans = passages.select("id", "start", "end").distinct()
    before = Window.partitionBy("id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("end") - F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0)))
    covered = spans.select("id", F.greatest(fresh, F.lit(0)).alias("fresh")).groupBy("id").agg(F.sum("fresh").alias("n_hit"))
    items = passages.groupBy("id").agg(F.collect_set(F.col("item").cast("string")).alias("items"))
    return covered.join(items.withColumnRenamed("id", "item_of"), F.col("id").eqNullSafe(F.col("item_of"))) \
        .select(F.col("id").alias("hit_id"), "n_hit", "items")


def without_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options,
) -> DataFrame:
    """The documents that are not contaminated, with all their columns. Each row is judged by
    its own text, also where keys are null or repeat."""
    rows = identified(docs, id_col, text_col)
    found = benchmark_hits(rows, benchmark, id_col="key", text_col="body", **options)
    bad = found.where("contaminated").select(F.col("key").alias("bad")).distinct()
    return rows.join(bad, F.col("key") == F.col("bad"), "left_anti").select("row.*")


def benchmark_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document also stands in the benchmark."""
    return benchmark_hits(text_table(spark, tables_dir, "documents"), text_table(spark, tables_dir, "benchmark"))
