"""Matching the people of two registers that share no reliable number.

Each field of a pair is compared on a few levels, and each level has a weight: how much
more often it occurs between records of one person than between strangers. How often
strangers agree follows from how common the values are. How often one person's records
agree is not known beforehand; expectation maximisation finds it from the registers
themselves, without known pairs (the Fellegi-Sunter model).
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions.text import digits_only_ascii, normalize_text
from sieve.session import cut_lineage

FIELDS = ["name", "phone", "email", "address"]

#: Levels on which a field of two records can agree, the closest first. ``phone_head`` is a phone
#: without its last four digits, which is what stays when a line is renumbered.
LEVELS = {"name": ["name"], "phone": ["phone", "phone_head"], "email": ["email"], "address": ["address"]}
VALUES = [value for levels in LEVELS.values() for value in levels]

#: Two records are compared if two of these values agree: one person's records nearly always do.
BLOCKS = [pair for pair in itertools.combinations(["name", "phone_head", "email", "address"], 2)]

ROUNDS = 50


def _values() -> list[Column]:
    """The comparable values of a record; empty ones are null."""
    def text(field: str) -> Column:
        return F.nullif(F.lower(normalize_text(F.col(field))), F.lit(""))

    digits = F.regexp_replace(digits_only_ascii(F.col("phone")), "^(0082|82)", "0")
    phone = F.when(F.length(digits) >= 8, F.regexp_replace(digits, "^00", "0"))
    return [text("name").alias("name"), phone.alias("phone"), F.left(phone, F.length(phone) - 4).alias("phone_head"),
            text("email").alias("email"), text("address").alias("address")]


def profiles(register: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """The distinct records of a register with their number ``n``, and each row's ``key`` with the profile it has.

    Rows with equal fields cannot be told apart, so they are compared once, however many there are.
    """
    rows = register.select(F.struct(*key).alias("key"), *_values())
    rows = cut_lineage(register.sparkSession, rows.withColumn("profile", F.xxhash64(F.to_json(F.struct(*VALUES)))), "register")
    return rows.groupBy("profile").agg(F.count("*").alias("n"), *[F.any_value(v).alias(v) for v in VALUES]), rows.select("profile", "key")


def candidates(a: DataFrame, b: DataFrame) -> DataFrame:
    """Pairs of profiles that agree in two values, with the level on which each field agrees.

    A level is the place in ``LEVELS``, their number if the field differs, and null if a side lacks it.
    """
    def filed(side: DataFrame, name: str) -> DataFrame:
        blocks = F.array(*[F.when(F.col(x).isNotNull() & F.col(y).isNotNull(), F.xxhash64(F.lit(f"{x}+{y}"), x, y)) for x, y in BLOCKS])
        return side.select(F.explode(F.array_compact(blocks)).alias("block"), F.struct("profile", *VALUES).alias(name))

    def level(field: str) -> Column:
        levels = LEVELS[field]
        found = F.when(F.col(f"a.{field}").isNull() | F.col(f"b.{field}").isNull(), None)
        for i, value in enumerate(levels):
            found = found.when(F.col(f"a.{value}") == F.col(f"b.{value}"), i)
        return found.otherwise(len(levels)).alias(field)

    met = filed(a, "a").join(filed(b, "b"), "block")
    return met.select(F.col("a.profile").alias("a"), F.col("b.profile").alias("b"), *map(level, FIELDS)).distinct()


def chance_agreement(a: DataFrame, b: DataFrame) -> dict[str, list[float]]:
    """How often two strangers agree on each level of each field, from how common the values are in both registers."""
    shares = {}
    for value in VALUES:
        counts = [side.where(F.col(value).isNotNull()).groupBy(value).agg(F.sum("n").cast("double").alias(n)) for side, n in ((a, "na"), (b, "nb"))]
        total_a, total_b = (c.agg(F.sum(n)).first()[0] or 1.0 for c, n in zip(counts, ("na", "nb"), strict=True))
        both = counts[0].join(counts[1], value).agg(F.sum(F.col("na") * F.col("nb"))).first()[0] or 0.0
        shares[value] = max(both, 0.5) / (total_a * total_b)
    result = {}
    for field, levels in LEVELS.items():
        exact = [shares[v] for v in levels]
        own = [p - (exact[i - 1] if i else 0) for i, p in enumerate(exact)]
        result[field] = [max(p, 1e-12) for p in own] + [1 - exact[-1]]
    return result


def learn_weights(patterns: list, chance: dict[str, list[float]], pairs: float) -> dict[tuple, float]:
    """The probability that each pattern of levels belongs to one person.

    ``patterns`` are rows of levels and their number of pairs ``n``: at most a few hundred,
    whatever the size of the registers. ``pairs`` is the number of all possible pairs.
    """
    same = {f: [0.8] + [0.2 / len(LEVELS[f])] * len(LEVELS[f]) for f in FIELDS}
    counts = {tuple(row[f] for f in FIELDS): row["n"] for row in patterns}
    prior, posterior = sum(counts.values()) / 2 / pairs, {}
    for _ in range(ROUNDS):
        for pattern in counts:
            odds = math.log(prior) - math.log1p(-min(prior, 0.5)) + sum(
                math.log(same[f][level] / chance[f][level]) for f, level in zip(FIELDS, pattern, strict=True) if level is not None)
            posterior[pattern] = 1 / (1 + math.exp(-max(min(odds, 500), -500)))
        prior = max(sum(posterior[p] * n for p, n in counts.items()), 0.5) / pairs
        for i, field in enumerate(FIELDS):
            totals = [0.01] * len(same[field])
            for pattern, n in counts.items():
                if pattern[i] is not None:
                    totals[pattern[i]] += posterior[pattern] * n
            same[field] = [t / sum(totals) for t in totals]
    return posterior


def best_pairs(scored: DataFrame) -> DataFrame:
    """Pairs in which nobody appears twice: again and again those who are each other's most probable match."""
    spark = scored.sparkSession
    left, found = cut_lineage(spark, scored, "scored-pairs"), []
    while not left.isEmpty():
        order = F.struct("probability", F.xxhash64("a", "b"))
        best = {side: left.groupBy(side).agg(F.max_by(other, order).alias(other)) for side, other in (("a", "b"), ("b", "a"))}
        chosen = cut_lineage(spark, left.join(best["a"], ["a", "b"], "left_semi").join(best["b"], ["a", "b"], "left_semi"), "matched-pairs")
        found.append(chosen)
        left = cut_lineage(spark, left.join(chosen.select("a"), "a", "left_anti").join(chosen.select("b"), "b", "left_anti"), "scored-pairs")
    if not found:
        return left
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    return pairs


def match_people(a: DataFrame, b: DataFrame, key: list[str]) -> DataFrame:
    """Pairs of rows from two registers that are probably one person.

    Both have the columns ``key`` and ``name``, ``phone``, ``email`` and ``address``, any of
    them null; only these four decide. Returns ``a_<key>``, ``b_<key>`` and ``probability``,
    above 0.5. Nobody is in two pairs. Of rows with equal fields, as many are paired as both sides have.
    """
    spark = a.sparkSession
    (people_a, rows_a), (people_b, rows_b) = profiles(a, key), profiles(b, key)
    pairs = cut_lineage(spark, candidates(people_a, people_b), "candidate-pairs")
    patterns = pairs.groupBy(*FIELDS).agg(F.count("*").alias("n")).collect()
    schema = ", ".join(f"{f} int" for f in FIELDS) + ", probability double"
    weights = learn_weights(patterns, chance_agreement(people_a, people_b), float(rows_a.count() * rows_b.count())) if patterns else {}
    known = spark.createDataFrame([(*p, w) for p, w in weights.items()], schema).withColumnsRenamed({f: f"_{f}" for f in FIELDS})
    same = F.lit(True)
    for f in FIELDS:
        same = same & F.col(f).eqNullSafe(F.col(f"_{f}"))
    scored = pairs.join(F.broadcast(known), same).where("probability > 0.5").select("a", "b", "probability")
    matched = best_pairs(scored)

    def numbered(rows: DataFrame, side: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy("profile").orderBy("key"))
        return rows.select(F.col("profile").alias(side), place.alias("place"), *[F.col(f"key.{k}").alias(f"{side}_{k}") for k in key])

    return matched.join(numbered(rows_a, "a"), "a").join(numbered(rows_b, "b"), ["b", "place"]).select(
        *[f"{side}_{k}" for side in "ab" for k in key], "probability")
