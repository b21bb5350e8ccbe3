"""Model replies → JSON payloads → chart data points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions.payload import CHART_KEYS, JSON_OPTIONS, has_any_key, json_candidate, json_object


def extract_json_payloads(replies: DataFrame) -> DataFrame:
    """Per reply: the JSON object it carries (or null), whether it parsed, whether it can feed a chart."""
    payload = json_object(json_candidate(F.col("text")))
    return replies.select("reply_id", "prompt_kind", payload.alias("payload")).select(
        "reply_id", "prompt_kind", "payload", F.col("payload").isNotNull().alias("valid"),
        has_any_key(F.col("payload"), CHART_KEYS).alias("chart_ok"))


def chart_points(payloads: DataFrame) -> DataFrame:
    """One row per element of ``chart_data`` in chart-ready payloads: pos, x, category, value.

    ``x`` and ``category`` are the values' JSON text (strings unquoted),
    ``value`` a number (a numeric string counts). A ``chart_data`` that is
    not an array gives no rows.
    """
    doc = F.from_json(F.col("payload"), "struct<chart_data: array<string>>", JSON_OPTIONS)
    points = payloads.where(F.col("chart_ok")).select("reply_id", F.posexplode(doc["chart_data"]).alias("i", "p"))
    point = F.from_json(F.col("p"), "struct<x: string, category: string, value: string>", JSON_OPTIONS)
    return points.select(
        "reply_id",
        (F.col("i") + 1).cast("int").alias("pos"),
        point["x"].alias("x"),
        point["category"].alias("category"),
        point["value"].try_cast("double").alias("value"),
    )
