"""Hosts one typing error apart, found without comparing all pairs.

Two names that differ by one edit (a character put in, left out or replaced, or two
neighbours swapped) become equal once at most one character is taken out of each. So
every name is filed under itself and under each of its forms with one character less,
and only names that share such a form are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def without(name: Column, place: Column) -> Column:
    """The name without its character at ``place`` (from 1); the whole name for place 0."""
    rest = F.substring(name, place + 1, F.length(name))
    return F.when(place == 0, name).otherwise(F.concat(F.substring(name, F.lit(1), place - 1), rest))


def shortened(names: DataFrame, name: str, place: str) -> DataFrame:
    """Each name once for itself and once for each character it can lose, with the hash of what is left as ``form``."""
    places = names.select("*", F.explode(F.sequence(F.lit(0), F.length(name))).alias(place))
    return places.withColumn("form", F.xxhash64(without(F.col(name), F.col(place))))


def one_edit_apart(a: Column, at: Column, b: Column, bt: Column) -> Column:
    """Whether ``a`` without the character ``at`` and ``b`` without ``bt`` are equal, and one edit makes the names equal too."""
    swapped = (F.abs(at - bt) == 1) & (F.substring(a, at, F.lit(1)) == F.substring(b, bt, F.lit(1)))
    return (without(a, at) == without(b, bt)) & ((at == 0) | (bt == 0) | (at == bt) | swapped)


def lookalike_hosts(checked: DataFrame, known: DataFrame) -> DataFrame:
    """Checked hosts one edit away from a known one, with that one as ``benign_host``.

    ``checked`` has one row per ``host`` and more columns, which are kept; ``known`` has
    ``host``. Known hosts imitate nobody. Null and empty hosts and those of only digits
    and dots have no lookalikes. Characters are code points.
    """
    named = ~F.coalesce(F.col("host"), F.lit("")).rlike("^[0-9.]*$")
    benign = known.where(named).select(F.col("host").alias("benign_host")).distinct()
    strange = checked.where(named).join(benign, F.col("host") == F.col("benign_host"), "left_anti")
    met = shortened(strange, "host", "_at").join(shortened(benign, "benign_host", "_bt"), "form")
    near = met.where(one_edit_apart(F.col("host"), F.col("_at"), F.col("benign_host"), F.col("_bt")))
    # A pair can share several forms.
    return near.drop("form", "_at", "_bt").dropDuplicates(["host", "benign_host"])
