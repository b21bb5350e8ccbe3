"""Row filters given as (column, op, value) triples, ANDed together.

Two flavours exist because the analytics accept filters from two places:

``strict``   ops eq, contains, startswith, in, between. A filter on a column
             the table lacks gives no rows.
``lenient``  ops eq, contains, startswith, endswith; the op is lower-cased, and
             a filter on an unknown column or with an empty value is skipped.

In both, an unknown op is skipped, ``eq`` compares text forms (integers print
without decimals), ``contains`` is a case-sensitive regular-expression search
and null never matches.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.operators.rows import keep_where

STRICT_OPS = ("eq", "contains", "startswith", "in", "between")
LENIENT_OPS = ("eq", "contains", "startswith", "endswith")


def _text(v) -> str:
    if isinstance(v, float) and v.is_integer():
        return str(int(v))
    return str(v)


def _predicate(c: Column, op: str, value) -> Column | None:
    s = c.cast("string")
    if op == "eq":
        return s == F.lit(_text(value))
    if op == "contains":
        return s.rlike(str(value))
    if op == "startswith":
        return s.startswith(str(value))
    if op == "endswith":
        return s.endswith(str(value))
    if op == "in":
        values = value if isinstance(value, (list, tuple, set)) else [value]
        return s.isin([_text(v) for v in values])
    if op == "between":
        try:
            lo, hi = float(value[0]), float(value[1])
        except (TypeError, ValueError, IndexError):
            return F.lit(False)
        return c.cast("string").try_cast("double").between(lo, hi)
    return None


def apply_filters(df: DataFrame, filters, mode: str = "strict") -> DataFrame:
    """Keep rows that meet every filter.

    Made for computed columns, which are not computed again to filter them.
    Select the columns you need first: all of them are carried along.
    """
    preds = []
    for f in filters or []:
        column, op, value = f[0], f[1], f[2]
        if mode == "lenient":
            op = str(op or "").lower()
            if op not in LENIENT_OPS or column not in df.columns or value is None or str(value) == "":
                continue
        else:
            if op not in STRICT_OPS:
                continue
            if column not in df.columns:
                return df.where(F.lit(False))
        p = _predicate(F.col(column), op, value)
        if p is not None:
            preds.append(F.coalesce(p, F.lit(False)))
    if not preds:
        return df
    return keep_where(df, reduce(lambda a, b: a & b, preds))
