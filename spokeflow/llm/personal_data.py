"""Finding personal data by letting weak labelers vote.

Loose patterns propose spans. Labelers look at each span (its strict form, a gazetteer, the
words before it, what it touches) and vote for, against, or not at all. Expectation
maximisation estimates from their agreement how reliable each labeler is, which gives every
span a probability. A naive Bayes classifier trained on those probabilities then judges
each span by its shape and surroundings. Spans of the strict forms always stay.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.llm.tables import stored, text_table

# Possessive repeats and look-behinds keep the search linear on long runs of one character
# class; they match the same spans as the plain patterns.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "secret": r"(?<![A-Za-z0-9])(?=[0-9]*+[A-Za-z])(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+",
}
KINDS = tuple(PATTERNS)
CONTEXT = 32

# Gazetteers: top-level domains, calling codes, card issuers' first digits, key prefixes.
DOMAINS = r"\.(com|org|net|edu|gov|int|info|io|de|fr|es|it|nl|uk|eu|ch|at|be|us|ca|br|jp|cn|in|au)$"
CALLING = r"^\+(1|7|20|27|3[0-4]|36|39|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])"
ISSUERS = r"^(4|5[1-5]|2[2-7]|3[47]|6011|65|35)"
KEYS = r"^(AKIA|ASIA|ghp|gho|sk|pk|xox|AIza|eyJ)"
PUBLIC_IP = r"^(?!0|127\.|255\.)"
CUES = r"(?i)(mail|contact|write|phone|call|tel|mobile|fax|card|pay|account|visa|ip|host|server|address|password|passwd|secret|token|key)\W*$"


def matches(docs: DataFrame) -> DataFrame:
    """The matches of every pattern in ``docs`` (id, body), leftmost and non-overlapping per
    kind: ``row`` and ``id`` of the document, ``kind``, ``start`` and ``end`` in code points,
    ``found``, and the text just ``before`` and ``after``. A document without any match has
    one row without a kind."""
    # All patterns need a digit or an @.
    searched = F.when(F.col("body").rlike("[0-9@]"), F.col("body"))
    cut = docs.select(F.monotonically_increasing_id().alias("row"), "id", searched.alias("body")).select(
        "row", "id",
        *[F.split("body", PATTERNS[k], -1).alias(f"{k}_gaps") for k in KINDS],
        *[F.regexp_extract_all("body", F.lit(PATTERNS[k]), F.lit(0)).alias(f"{k}_found") for k in KINDS])

    def of_kind(kind: str) -> Column:
        gaps = f"{kind}_gaps"
        return F.transform(f"{kind}_found", lambda text, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("n"), F.length(F.get(gaps, i)).alias("gap"), text.alias("found"),
            F.right(F.get(gaps, i), F.lit(CONTEXT)).alias("before"), F.left(F.get(gaps, i + 1), F.lit(1)).alias("after")))

    rows = stored(cut.select("row", "id", F.explode_outer(F.concat(*[of_kind(k) for k in KINDS])).alias("m"))
                  .select("row", "id", "m.*"), "pii_matches")
    so_far = Window.partitionBy("row", "kind").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("found")).over(so_far)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("found"))


def passes_luhn(digits: Column) -> Column:
    """The Luhn check: from the right, every second digit is doubled and its digits added."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, d).when(d > 4, 2 * d - 9).otherwise(2 * d)

    return F.aggregate(F.sequence(F.lit(1), F.greatest(F.lit(1), F.length(digits))), F.lit(0), add) % 10 == 0


def strict(kind: Column, found: Column) -> Column:
    """Whether a match meets its kind's strict form."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    n = F.length(digits)
    return (
        F.when(kind == "email", F.lit(True))
        .when(kind == "ip", found.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$"))
        .when(kind == "card", F.when(n.between(12, 19), passes_luhn(digits)).otherwise(False))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(False)
    )


def _vote(test: Column, if_true: int, otherwise: int) -> Column:
    return F.when(test, F.lit(if_true)).otherwise(F.lit(otherwise))


def votes(found: DataFrame) -> DataFrame:
    """Each labeler's vote on each match: 1 for personal data, -1 against, 0 none."""
    text, kind = F.col("found"), F.col("kind")
    known = (
        F.when(kind == "email", F.lower(text).rlike(DOMAINS)).when(kind == "ip", text.rlike(PUBLIC_IP))
        .when(kind == "card", text.rlike(ISSUERS)).when(kind == "phone", text.rlike(CALLING)).otherwise(text.rlike(KEYS)))
    shaped = (
        F.when(kind == "email", F.length(text) <= 64).when(kind == "ip", F.length(text) >= 7)
        .when(kind == "card", F.length(text).between(13, 23)).when(kind == "phone", F.length(text) <= 20)
        .otherwise((F.length(text) <= 64) & ~text.rlike("[aeiou]{3}")))
    touching = F.col("before").rlike("[A-Za-z0-9._-]$") | F.col("after").rlike("^[A-Za-z0-9_-]")
    return found.withColumns({
        "by_form": _vote(F.col("base"), 1, -1),
        "by_gazetteer": _vote(known, 1, -1),
        "by_context": _vote(F.col("before").rlike(CUES), 1, 0),
        "by_shape": _vote(shaped, 1, -1),
        "by_edges": _vote(touching, -1, 1),
    })


LABELERS = ("by_form", "by_gazetteer", "by_context", "by_shape", "by_edges")


def reliabilities(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 30) -> tuple[float, list[dict], list[dict]]:
    """Expectation maximisation over vote patterns with their counts.

    Returns the share of true spans and, per labeler, the chance of each vote on a true and
    on a false span. It starts from the majority of votes; one pseudo-count per vote keeps
    every chance above zero."""
    total = sum(n for _, n in patterns) or 1
    belief = [0.9 if sum(v) > 0 else 0.1 for v, _ in patterns]
    prior, true, false = 0.5, [], []
    for _ in range(rounds):
        weight = sum(b * n for b, (_, n) in zip(belief, patterns))
        prior = min(max(weight / total, 0.01), 0.99)
        true = [{x: (1 + sum(b * n for b, (v, n) in zip(belief, patterns) if v[k] == x)) / (weight + 3) for x in (-1, 0, 1)}
                for k in range(len(LABELERS))]
        false = [{x: (1 + sum((1 - b) * n for b, (v, n) in zip(belief, patterns) if v[k] == x)) / (total - weight + 3)
                  for x in (-1, 0, 1)} for k in range(len(LABELERS))]
        belief = [1 / (1 + math.exp(-log_odds(prior, true, false, v))) for v, _ in patterns]
    return prior, true, false


def log_odds(prior: float, true: list[dict], false: list[dict], vote: tuple[int, ...]) -> float:
    odds = math.log(prior / (1 - prior)) + sum(math.log(t[x] / f[x]) for t, f, x in zip(true, false, vote))
    return max(-30.0, min(30.0, odds))


def features() -> dict[str, Column]:
    """What the span classifier sees: coarse values, so that their number is bounded."""
    text = F.col("found")
    digits = F.length(F.regexp_replace(text, "[^0-9]", ""))
    return {
        "kind": F.concat_ws("/", "kind", F.col("base").cast("string")),
        "length": F.concat_ws("/", "kind", F.least(F.lit(12), F.floor(F.length(text) / 4)).cast("string")),
        "digits": F.concat_ws("/", "kind", F.round(4 * digits / F.length(text)).cast("string")),
        "left": F.when(F.col("before") == "", "start").when(F.col("before").rlike(r"[=:\"'(]\s*$"), "sign")
        .when(F.col("before").rlike(r"\s$"), "space").otherwise("other"),
        "cue": F.col("by_context").cast("string"),
    }


def judged(voted: DataFrame) -> DataFrame:
    """``voted`` with ``chance``: the classifier's probability that a span is personal data."""
    counts = voted.groupBy(*LABELERS).count().collect()  # at most 3 ** 5 rows
    patterns = [(tuple(r[k] for k in LABELERS), r["count"]) for r in counts]
    prior, true, false = reliabilities(patterns)

    def of_vote(k: int, name: str) -> Column:
        value = {x: F.lit(math.log(true[k][x] / false[k][x])) for x in (-1, 0, 1)}
        return F.when(F.col(name) == 1, value[1]).when(F.col(name) == 0, value[0]).otherwise(value[-1])

    odds = F.lit(math.log(prior / (1 - prior))) + reduce(Column.__add__, [of_vote(k, n) for k, n in enumerate(LABELERS)])
    seen = features()
    soft = voted.select((1 / (1 + F.exp(-odds))).alias("p"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("feature"), value.alias("value")) for name, value in seen.items()])).alias("f"))
    rows = soft.groupBy("f.feature", "f.value").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    yes = sum(r["yes"] for r in rows if r["feature"] == "kind")
    no = sum(r["no"] for r in rows if r["feature"] == "kind")
    score = F.lit(math.log((yes + 1) / (no + 1)))
    for name, value in seen.items():
        table = {r["value"]: math.log((r["yes"] + 1) / (yes + 2) * (no + 2) / (r["no"] + 1)) for r in rows if r["feature"] == name}
        if table:
            lookup = F.create_map(*[F.lit(x) for pair in sorted(table.items()) for x in pair])
            score = score + F.coalesce(F.element_at(lookup, value), F.lit(0.0))
    return voted.withColumn("chance", 1 / (1 + F.exp(-score)))


def personal_data(docs: DataFrame, min_chance: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row with the personal data found in its whole text.

    ``found`` is an array of (start, order, kind, end, base, chance), sorted by start, then
    kind; offsets count code points and exclude the end. ``base`` marks spans of a strict
    form, which always stay; others need ``min_chance``. Null and empty texts have none.
    Repeated rows and null keys give a row each.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
    rows = matches(texts)
    some = rows.where("kind IS NOT NULL").withColumn("base", F.coalesce(strict(F.col("kind"), F.col("found")), F.lit(False)))
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind")).cast("int")
    span = F.struct(F.col("start").cast("long").alias("start"), order.alias("order"), F.col("kind"),
                    F.col("end").cast("long").alias("end"), F.col("base"), F.col("chance"))
    judgements = judged(stored(votes(some), "pii_votes")).select(
        "row", "id", F.when(F.col("base") | (F.col("chance") >= min_chance), span).alias("span"))
    every = judgements.unionByName(rows.where("kind IS NULL").select("row", "id"), allowMissingColumns=True)
    return every.groupBy("row", "id").agg(F.sort_array(F.collect_list("span")).alias("found")).select(
        F.col("id").alias(id_col), "found")


def personal_data_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of strict spans per kind, their digest, and all spans as text."""
    found = personal_data(docs, id_col=id_col, text_col=text_col)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s["base"])
    return found.select(
        id_col,
        *[counted(kind) for kind in KINDS[:4]],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in every document."""
    return personal_data_report(text_table(spark, tables_dir, "documents"))
