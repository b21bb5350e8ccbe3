"""Counts and tokens that can leave the house: noisy totals of exposed people, and keyed tokens in place of values."""

from __future__ import annotations

import hashlib
import hmac
import secrets
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.functions.detect import PII_TYPES
from sieve.functions.text import digits_only_ascii, normalize_text
from sieve.operators.people import PERSON_KEY
from sieve.session import cut_lineage


# ---- noisy counts --------------------------------------------------------

def people_by_type(findings: DataFrame) -> DataFrame:
    """One row: for each type of personal data, how many people have at least one finding of it.

    Records with the same resident number are one person, a record without one is a
    person of its own. Each person adds at most 1 to each count, however many findings
    and records they have: that bound is what the noise is measured by.
    """
    number = F.when(F.col("pii_type") == "rrn", F.struct("col", digits_only_ascii(F.col("text")).alias("digits")))
    has = [F.max((F.col("pii_type") == t).cast("int")).alias(t) for t in PII_TYPES]
    records = findings.groupBy(*PERSON_KEY).agg(F.min(number)["digits"].alias("number"), *has)
    person = F.coalesce(F.concat(F.lit("n"), F.nullif("number", F.lit(""))), F.concat(F.lit("r"), F.to_json(F.struct(*PERSON_KEY))))
    people = records.groupBy(person.alias("person")).agg(*[F.max(t).alias(t) for t in PII_TYPES])
    return people.agg(*[F.coalesce(F.sum(t), F.lit(0)).cast("double").alias(t) for t in PII_TYPES])


def laplace(scale: float) -> float:
    """One draw from the Laplace distribution around 0, from the system's unpredictable source."""
    def exponential() -> float:
        return -np.log((secrets.randbits(53) + 1) / 2 ** 53)

    return scale * (exponential() - exponential())


def noisy_counts(findings: DataFrame, epsilon: float = 1.0) -> DataFrame:
    """The people with each ``pii_type`` exposed, with noise that hides whether any one person is among them (``n``).

    The table as a whole is epsilon-differentially private: one person changes the eight
    counts by at most 8 together, so each gets Laplace noise of scale 8 / epsilon. Noise is
    drawn in the task that holds the counts, once, and only noisy numbers are written;
    reading the result again shows the same ones.
    """
    scale = len(PII_TYPES) / epsilon

    def add_noise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(t, n + laplace(scale)) for row in batch.itertuples(index=False)
                                for t, n in zip(PII_TYPES, row, strict=True)], columns=["pii_type", "n"])

    return cut_lineage(findings.sparkSession, people_by_type(findings).mapInPandas(add_noise, "pii_type string, n double"), "noisy-counts")


# ---- keyed tokens --------------------------------------------------------

def comparable(pii_type: Column, text: Column) -> Column:
    """A value as it is compared: normalised, lower case, without spaces and hyphens, a phone with 0 for its country code."""
    plain = F.regexp_replace(F.lower(normalize_text(text)), "[ -]", "")
    return F.when(pii_type == "phone", F.regexp_replace(plain, r"^(\+82|0082)", "0")).otherwise(plain)


def tokens(key: bytes, kinds: pd.Series, values: pd.Series) -> pd.Series:
    """The token of each value: HMAC-SHA256 over its type and text."""
    return pd.Series([None if v is None else hmac.digest(key, f"{k}:{v}".encode(), hashlib.sha256).hex()
                      for k, v in zip(kinds, values, strict=True)], dtype=object)


def pseudonymise(findings: DataFrame, key: bytes, previous_key: bytes) -> DataFrame:
    """Findings with ``token`` and ``old_token``, made with the two keys, in place of ``id`` and ``text``.

    Equal values of one type have equal tokens in all files, so tables still join on them.
    Without the key nobody can test a guess. ``old_token`` joins exports from before the
    key was changed. Keys reach the tasks inside the function and appear in no query plan.
    """
    if min(len(key), len(previous_key)) < 16:
        raise ValueError("a key needs at least 16 bytes")

    @F.pandas_udf("struct<token: string, old_token: string>")
    def both(kinds: pd.Series, values: pd.Series) -> pd.DataFrame:
        return pd.DataFrame({"token": tokens(key, kinds, values), "old_token": tokens(previous_key, kinds, values)})

    kept = [c for c in findings.columns if c not in ("id", "text")]
    made = findings.select(*kept, both(F.col("pii_type"), comparable(F.col("pii_type"), F.col("text"))).alias("_made"))
    return made.select(*kept, "_made.token", "_made.old_token")
