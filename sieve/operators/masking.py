"""Masking findings and applying the masks back to the source cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sieve.functions.detect import digit_count, lower_header, pii_type
from sieve.functions.mask import mask_by_type, parse_types
from sieve.functions.text import normalize_text, strip_ws
from sieve.operators.rows import keep_where

OUTPUT_MODES = ("both", "masked_only", "replace")


def mask_findings(findings: DataFrame, enabled="all", output_mode: str = "replace",
                  masks: dict | None = None) -> DataFrame:
    """Mask the text of the chosen types; every row and id is kept.

    ``both`` adds ``masked_text``; ``masked_only`` keeps only ``masked_text``;
    ``replace`` writes the mask into ``text``. Unchosen types keep their text.
    """
    types = parse_types(enabled)
    masked = F.when(F.lower(F.col("pii_type")).isin(types),
                    mask_by_type(F.col("pii_type"), F.col("text"), masks)).otherwise(F.col("text"))
    others = [c for c in findings.columns if c != "text"]
    if output_mode == "replace":
        return findings.select(*[masked.alias("text") if c == "text" else F.col(c) for c in findings.columns])
    if output_mode == "both":
        return findings.withColumn("masked_text", masked)
    if output_mode == "masked_only":
        return findings.select(*others, masked.alias("masked_text"))
    raise ValueError(f"unknown output mode {output_mode!r}")


def mask_person_table(people: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Mask every personal field of a wide person table by the field's type."""
    fields = fields or ["address", "driver_license", "email", "name", "phone", "rrn", "passport", "card"]
    return people.withColumns({f: mask_by_type(F.lit(f), F.col(f)) for f in fields if f in people.columns})


def apply_masks(cells: DataFrame, masked: DataFrame, verify: bool = True) -> DataFrame:
    """Replace spreadsheet cells by their masks where the cell still holds the detected value.

    ``cells`` are the distinct cell locations; ``masked`` carries, per finding,
    the location, the detected (normalised) text as ``text`` and the mask as
    ``masked_text``. A checked cell whose normalised text differs is 'skipped'.
    Without ``verify`` every edit is applied. Cells without an edit are
    'unchanged'. The join is an equi-join on the location.
    """
    loc = ["source_path", "container", "row", "col"]
    edits = (
        masked.where((F.col("source_type") == "xlsx") & F.col("row").isNotNull() & F.col("col").isNotNull())
        .groupBy(*loc)
        .agg(F.min_by(F.struct(F.col("text").alias("found"), "masked_text"), "pii_type").alias("e"))
        .select(*loc, "e.found", "e.masked_text", F.lit(True).alias("e_found"))
    )
    joined = cells.join(edits, loc, "left")
    matches = F.coalesce(normalize_text(F.col("text")) == F.col("found"), F.lit(False))
    applied = F.lit(True) if not verify else matches
    status = (F.when(F.col("e_found").isNull(), F.lit("unchanged"))
              .when(applied, F.lit("applied"))
              .otherwise(F.lit("skipped")))
    return joined.select(
        *loc, "text",
        F.when(status == "applied", F.col("masked_text")).otherwise(F.col("text")).alias("new_text"),
        status.alias("status"),
    )


def mask_apply_report(masked: DataFrame, applied: DataFrame) -> DataFrame:
    """Per file: edits counted (sheet, row and col of at least 1, non-blank mask), applied, skipped."""
    valid = (
        (F.col("source_type") == "xlsx") & F.col("container").isNotNull() & (F.col("container") != "")
        & (F.col("row") >= 1) & (F.col("col") >= 1) & (strip_ws(F.coalesce("masked_text", F.lit(""))) != "")
    )
    totals = masked.groupBy("source_path").agg(F.count_if(valid).alias("total"))
    outcome = applied.groupBy("source_path").agg(
        F.count_if(F.col("status") == "applied").alias("applied"),
        F.count_if(F.col("status") == "skipped").alias("skipped"),
    )
    return totals.join(outcome, "source_path", "left").select(
        "source_path", "total",
        F.coalesce("applied", F.lit(0)).alias("applied"),
        F.coalesce("skipped", F.lit(0)).alias("skipped"),
    )


def reconcile_ids(before: DataFrame, after: DataFrame) -> DataFrame:
    """One row: both row counts, ids missing after masking, extra ids, and ok.

    Both sides are counted per id and full-outer-joined once, so the check is a
    single shuffle on id whatever the size.
    """
    b = before.groupBy("id").agg(F.count("*").alias("nb"))
    a = after.groupBy("id").agg(F.count("*").alias("na"))
    out = b.join(a, "id", "full").agg(
        F.coalesce(F.sum("nb"), F.lit(0)).cast("bigint").alias("n_before"),
        F.coalesce(F.sum("na"), F.lit(0)).cast("bigint").alias("n_after"),
        F.count_if(F.col("na").isNull()).alias("n_missing"),
        F.count_if(F.col("nb").isNull()).alias("n_extra"),
    )
    return out.withColumn(
        "ok", (F.col("n_before") == F.col("n_after")) & (F.col("n_missing") == 0) & (F.col("n_extra") == 0))


def residual_pii(masked: DataFrame) -> DataFrame:
    """Masked findings whose masked text is still typed as personal data."""
    # Each step is a projection of its own, so that Spark computes what the detectors share only once.
    read = masked.withColumn("_n", normalize_text(F.col("masked_text"))).withColumn("_nd", digit_count(F.col("_n"))).withColumn(
        "_h", lower_header(F.col("header")))
    typed = read.withColumn("residual_type", pii_type(F.col("_n"), F.col("header"), F.col("_nd"), F.col("_h")))
    return keep_where(typed, F.col("residual_type").isNotNull()).select(
        "id", "source_path", "pii_type", "masked_text", "residual_type")


__all__ = ["mask_findings", "mask_person_table", "apply_masks", "mask_apply_report", "reconcile_ids",
           "residual_pii", "OUTPUT_MODES"]
