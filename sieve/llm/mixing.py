"""Mixing a corpus to target weights.

Iterative proportional fitting rakes sampling probabilities until the expected tokens of
every source, language and topic match their targets at once. It works on the table of
token counts by combination, never on documents; each document is then kept or left by the
hash of its id and text against the probability of its combination.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.session import cut_lineage

#: Raking ends when no margin is further from its target than this, relative to it.
TOLERANCE, MAX_ROUNDS = 0.001, 12


def token_count(text: Column) -> Column:
    """Words between white space; null counts as empty."""
    return F.regexp_count(F.coalesce(text.cast("string"), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def text_topic(text: Column) -> Column:
    """What a text is mostly about, as far as its wording shows it."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return (F.when(text.rlike(r"[Ll]icen[sc]ed? |LICEN[SC]E|[Cc]opyright|rights reserved"), "legal")
            .when(text.rlike(r"[\w.]@[\w-]+\.\w|\d{3}[ .-]\d{3,4}"), "contact").otherwise("general"))


#: What a key's values should weigh: an exponent on their present shares, or a weight for each value.
Target = float | Mapping[str | None, float]


def key_text(key: Column) -> Column:
    """A key as text; the leading sign keeps a null apart from every value."""
    return F.coalesce(F.concat(F.lit("="), key.cast("string")), F.lit("null"))


def wanted_weight(key: Column, own: Column, target: Target) -> Column:
    """The weight of a value that has ``own`` tokens, relative to the key's other values."""
    if isinstance(target, Mapping):
        weights = [x for value, weight in target.items() for x in (key_text(F.lit(value)), F.lit(float(weight)))]
        return F.coalesce(F.try_element_at(F.create_map(*weights), key), F.lit(0.0))
    return F.pow(own, F.lit(target))


def rake(cells: DataFrame, wanted: dict[str, Target], keep: float) -> DataFrame:
    """Add ``probability`` to token counts by combination.

    ``cells`` has the key columns of ``wanted``, as ``key_text`` writes them, and ``tokens``.
    With an exponent, a value's target is its share of all tokens raised to it, then scaled to
    sum to one: 1 keeps the shares, 0 makes them equal. With weights, it is the value's weight
    over those of all values that occur; values without a weight are left out. ``keep`` is the
    share of all tokens to expect. No probability exceeds one, so a value without enough tokens
    is kept whole; a warning says how far the shares then stay from their targets.
    """
    spark = cells.sparkSession
    targets = {}
    for column, target in wanted.items():
        share = cells.groupBy(column).agg((F.sum("tokens") + 1).alias("own")).withColumn(
            "weight", wanted_weight(F.col(column), F.col("own"), target))
        total = share.agg(F.sum("own").alias("all"), F.sum("weight").alias("weights"))
        targets[column] = cut_lineage(spark, share.crossJoin(F.broadcast(total)).select(
            column, F.coalesce(F.try_divide("weight", "weights") * F.col("all") * keep, F.lit(0.0)).alias("target")), "targets")
    current = cells.withColumn("probability", F.lit(float(keep)))
    for _ in range(MAX_ROUNDS):
        off = []
        for column, target in targets.items():
            sums = current.groupBy(column).agg(F.sum(F.col("tokens") * F.col("probability")).alias("expected"))
            factor = sums.join(target, column).select(column, (F.col("target") / F.greatest("expected", F.lit(1e-9))).alias("f"))
            off.append(f"off_{column}")
            current = current.join(factor, column).withColumn(off[-1], F.when(
                (F.col("probability") < 1) | (F.col("f") < 1), F.abs(F.col("f") - 1)).otherwise(0.0)).withColumn(
                "probability", F.least(F.lit(1.0), F.col("probability") * F.col("f"))).drop("f")
        current = cut_lineage(spark, current, "raked")
        worst = current.agg(F.max(F.greatest(*off) if len(off) > 1 else F.col(off[0]))).first()[0]
        current = current.drop(*off)
        if (worst or 0) < TOLERANCE:
            break
    short = max(missed_share(current, column, target) for column, target in targets.items())
    if short > 0.01:
        warnings.warn(f"some shares stay {short:.1%} of all tokens from their targets; a smaller keep may meet them", stacklevel=3)
    return current


def missed_share(raked: DataFrame, column: str, target: DataFrame) -> float:
    """The largest difference between a value's expected share of the sample and its target."""
    got = raked.groupBy(column).agg(F.sum(F.col("tokens") * F.col("probability")).alias("expected")).join(target, column)
    total = got.agg(F.sum("expected").alias("all"), F.sum("target").alias("wanted"))
    shares = F.abs(F.try_divide("expected", "all") - F.try_divide("target", "wanted"))
    return got.crossJoin(F.broadcast(total)).agg(F.max(shares)).first()[0] or 0.0


def mix(docs: DataFrame, wanted: dict[str, Target], topic: Callable[[Column], Column] | None = None, keep: float = 0.7, seed: int = 11,
        id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sample documents so that tokens meet the target shares of every key.

    The keys of ``wanted`` are columns of ``docs``, or ``topic`` for what the function of that
    name makes of the text. Each has an exponent, or target weights by value such as
    ``{"wiki": 30, "web": 70}``; see ``rake``. Null keys count as a value of their own. Returns the sampled rows as ``row``, a struct of all their columns, with
    ``tokens`` and ``probability``. Texts without words follow their combination; rows
    repeated with id and text stay or go together; the same input gives the same sample.
    """
    rows = docs.select(F.struct("*").alias("row"))
    text = F.col("row")[text_col]
    names = {f"k{i}": target for i, target in enumerate(wanted.values())}
    keys = {k: topic(text) if column == "topic" and topic else F.col("row")[column]
            for k, column in zip(names, wanted, strict=True)}
    keyed = rows.select("row", token_count(text).alias("tokens"),
                        *(key_text(key).alias(k) for k, key in keys.items()))
    cells = cut_lineage(docs.sparkSession, keyed.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "token-counts")
    raked = rake(cells, names, keep).drop("tokens")
    chance = F.shiftrightunsigned(F.xxhash64(F.col("row")[id_col], text, F.lit(seed)), 11) / F.lit(float(2 ** 53))
    match = reduce(lambda a, b: a & b, [F.col(f"d.{k}") == F.col(f"c.{k}") for k in names])
    return keyed.alias("d").join(raked.alias("c"), match).where(chance < F.col("probability")).select(
        "row", "d.tokens", "probability")

