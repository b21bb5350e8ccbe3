"""Row selection on computed columns without duplicated work.

Spark pushes a filter below the projections it refers to by substituting
each computed column with its expression. For the detectors and masks that
means the whole regular-expression chain is copied into the filter and
evaluated twice, and the generated code can outgrow the JVM's method limit
and fall back to interpretation. Selecting through a generator keeps the
condition above the projection that computes it, so each expression runs
once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_where(df: DataFrame, cond: Column) -> DataFrame:
    """Rows of ``df`` meeting ``cond`` (null counts as false), all columns kept."""
    row = F.struct(*[F.col(f"`{c}`") for c in df.columns])
    return df.select(F.explode(F.when(cond, F.array(row))).alias("_row")).select("_row.*")


def explode_rows(df: DataFrame, candidates: list[Column]) -> DataFrame:
    """Zero or more output rows per input row: each non-null struct of ``candidates`` becomes a row."""
    picked = F.flatten(F.array(*[F.when(c.isNotNull(), F.array(c)).otherwise(F.array()) for c in candidates]))
    return df.select(F.explode(picked).alias("_row")).select("_row.*")
