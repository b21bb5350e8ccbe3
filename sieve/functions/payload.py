"""Pulling a JSON object out of a language model's reply, as Column expressions.

A reply may hold the JSON bare, in a fenced block, or inside prose. If it
starts with a fence, that line is dropped; a fence further on means nothing.
The candidate is the span from the first ``{`` to the last ``}`` of what is
left. It counts only if it parses as a JSON object; truncated or prose-only
replies give null.

Validity follows a strict JSON parser: the candidate, wrapped in ``[`` and
``]``, must parse as an array of exactly one element. Text after the object,
a second object or a truncated one make the array invalid or longer, while
duplicate keys and NaN or Infinity literals are accepted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sieve.functions.text import strip_ws

FENCE_LINE_RE = r"\A```[^\n]*\n"
BRACES_RE = r"(?s)(\{.*\})"
CHART_KEYS = ["chart_data", "analysis_text"]
# NaN and Infinity literals are valid, as a strict Python JSON parser accepts them.
JSON_OPTIONS = {"allowNonNumericNumbers": "true"}


def json_candidate(text: Column) -> Column:
    """The span from the first '{' to the last '}', without a fence line at the start; '' when there is none."""
    return F.regexp_extract(F.regexp_replace(strip_ws(text), FENCE_LINE_RE, ""), BRACES_RE, 1)


def json_object(candidate: Column) -> Column:
    """The candidate when it parses, in full, as one JSON object; else null."""
    wrapped = F.from_json(F.concat(F.lit("["), candidate, F.lit("]")), "array<string>", JSON_OPTIONS)
    return F.when(candidate.startswith("{") & (F.coalesce(F.size(wrapped), F.lit(-1)) == 1), candidate)


def has_any_key(payload: Column, keys: list[str]) -> Column:
    """True when the JSON object has one of ``keys`` at the top level; false for null.

    The key listing reads standard JSON; for an object it cannot read (NaN or
    Infinity literals) the keys are looked up by name instead, where a key
    holding JSON null counts as absent.
    """
    listed = F.json_object_keys(payload)
    by_name = F.from_json(payload, "struct<" + ", ".join(f"`{k}`: string" for k in keys) + ">", JSON_OPTIONS)
    hit_listed = None
    hit_named = None
    for key in keys:
        a, b = F.array_contains(listed, key), by_name[key].isNotNull()
        hit_listed = a if hit_listed is None else hit_listed | a
        hit_named = b if hit_named is None else hit_named | b
    return F.coalesce(F.when(listed.isNotNull(), hit_listed), hit_named, F.lit(False))
