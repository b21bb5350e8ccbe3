"""Jobs over stored language-model replies (chart payloads and query plans)."""

from __future__ import annotations

from pyspark.sql import functions as F

from sieve.operators import payloads as PL
from sieve.operators import people as PP
from sieve.operators import questions as Q
from sieve.session import load


def extract_json_payloads(spark, data_dir):
    """Per reply: the JSON object it carries and whether a chart can use it."""
    return PL.extract_json_payloads(load(spark, data_dir, "model_replies"))


def reply_chart_points(spark, data_dir):
    """One row per chart data point in the replies' payloads."""
    return PL.chart_points(extract_json_payloads(spark, data_dir))


def answer_planned_questions(spark, data_dir):
    """Every question plan in the replies, answered by counting the person table."""
    plans = extract_json_payloads(spark, data_dir).where(F.col("prompt_kind") == "plan")
    return Q.answer_questions(plans, PP.prepare_people(load(spark, data_dir, "person_rows")))
