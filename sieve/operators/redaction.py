"""Masking personal data inside a text while the rest stays readable.

Whole-cell masks suit cells that hold one value. In notes and document lines they would
star the date beside a phone number, or leave the second of two phone numbers readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.functions import detect as D
from sieve.functions.mask import MASKS, mask_address, mask_by_type
from sieve.functions.text import normalize_text

#: What finds each type without a label beside it; where matches overlap, the earlier type counts.
PATTERNS = {
    "email": D.EMAIL_RE,
    "phone": f"{D.KR_PHONE_RE}|{D.INTL_PHONE_RE}",
    "rrn": D.RRN_RE,
    "card": f"{D.CARD16_RE}|{D.CARD465_RE}",
    "passport": D.PASSPORT_RE,
    "driver_license": D.DL_HYPHEN_RE,
}
SPAN = "array<struct<start:int,end:int,mask:string>>"


def _span(start: Column, end: Column, mask: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"), mask.alias("mask"))


def pattern_spans(text: Column, pii_type: str) -> Column:
    """Start, end and mask of all matches of a type's pattern, in code points from 0.

    Matches come without positions, but the pieces between them tell where each one starts.
    """
    pattern = PATTERNS[pii_type]
    steps = F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                       lambda before, match: F.struct(F.length(before).alias("gap"), match.alias("match")))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + step["gap"]
        end = start + F.length(step["match"])
        found = F.array(_span(start, end, MASKS[pii_type](step["match"]))).cast(SPAN)
        return F.struct(end.alias("at"), F.when(step["match"].isNull(), state["spans"]).otherwise(
            F.concat(state["spans"], found)).alias("spans"))

    first = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(steps, first, add, lambda state: state["spans"])


def inline_name_span(text: Column) -> Column:
    """The name after the first '성명:' or '이름:' of a text, as a list of one span or none."""
    name = F.regexp_extract(text, D.INLINE_NAME_RE, 2)
    end = F.length(F.split(text, D.INLINE_NAME_RE, 2)[0]) + F.length(F.regexp_extract(text, D.INLINE_NAME_RE, 0))
    return F.when(name != "", F.array(_span(end - F.length(name), end, MASKS["name"](name))).cast(SPAN)).otherwise(
        F.array().cast(SPAN))


def without_overlaps(spans: Column) -> Column:
    """The spans that overlap none before them in the list, sorted by start."""
    def add(taken: Column, span: Column) -> Column:
        free = ~F.exists(taken, lambda t: (span["start"] < t["end"]) & (t["start"] < span["end"]))
        return F.when(free, F.concat(taken, F.array(span))).otherwise(taken)

    return F.array_sort(F.aggregate(spans, F.array().cast(SPAN), add))


def with_masks(text: Column, spans: Column) -> Column:
    """The text with each span, given in order, replaced by its mask."""
    def add(state: Column, span: Column) -> Column:
        before = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(span["end"].alias("at"), F.concat(state["out"], before, span["mask"]).alias("out"))

    return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), add,
                       lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))


def redact_in_place(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``redacted``, its normalised form with only the personal data masked, and ``n_matches``.

    ``texts`` has ``text``, ``header`` and ``is_line``; other columns are kept. Every match
    of a pattern gets the mask of its type, in lines also a name written after its label.
    A text without any match is masked whole if a detector or its header still gives it a
    type. Texts that read as an address also lose all that follows the district. A null
    text counts as empty.
    """
    kept = [c for c in texts.columns if c not in ("text", "header", "is_line")]
    norm = F.col("_text")
    possible = {"email": norm.contains("@")}  # most texts hold too few digits for any other pattern
    none = F.array().cast(SPAN)
    # Taking a text apart costs far more than seeing that it has no match.
    spans = [F.when(possible.get(t, F.col("_digits") >= 7) & norm.rlike(pattern), pattern_spans(norm, t)).otherwise(none)
             for t, pattern in PATTERNS.items()]
    spans.append(F.when(F.col("is_line"), inline_name_span(norm)).otherwise(none))
    # Each step is a projection of its own, so that Spark computes what several columns use only once.
    counted = texts.withColumn("_text", F.coalesce(normalize_text(F.col("text")), F.lit(""))).withColumn(
        "_digits", D.digit_count(norm))
    found = counted.withColumn("_spans", without_overlaps(F.concat(*spans))).withColumn(
        "_type", F.when(F.size("_spans") == 0, D.pii_type(norm, F.col("header"), F.col("_digits")))).withColumn(
        "_address", D.detector_flags(norm, F.col("header"), F.col("_digits"))["address"])
    masked = found.withColumn("_masked", F.when(F.size("_spans") > 0, with_masks(norm, F.col("_spans"))).otherwise(
        mask_by_type(F.col("_type"), norm)))
    return masked.select(*kept, F.when(F.col("_address"), mask_address(F.col("_masked"))).otherwise(F.col("_masked")).alias("redacted"),
                         F.size("_spans").alias("n_matches"))
