"""Findings: cells typed as personal data, normalised and deduplicated.

``detect_pii`` is the heart of the intake scan. It types every cell (detector
first, exact header second), replaces the text by its normalised form, adds
the inline names found in assembled PDF lines and keeps one finding per
dedupe key. Every grouping and dedupe key carries ``source_path``, so cells
of different files never merge.

Dedupe is an aggregation with a map-side partial step (``min_by`` over a total
order), not a window, so repeated rows collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.functions.detect import digit_count, inline_name, lower_header, pii_type
from sieve.functions.text import normalize_text
from sieve.operators.cells import CELL_COLUMNS
from sieve.operators.rows import explode_rows, keep_where
from sieve.session import cut_lineage

FINDING_COLUMNS = ["id", "pii_type", "source_path", "source_type", "container", "row", "col", "header", "bbox",
                   "text"]
COPIES_PER_BLOCK = 10_000
DEDUPE_MODES = ("by_location", "by_id", "by_text", "none")


def type_cells(cells: DataFrame) -> DataFrame:
    """Add ``norm_text`` and ``pii_type`` (detector, else header fallback) to every cell."""
    norm = normalize_text(F.col("text"))
    typed = cells.withColumn("norm_text", norm).withColumn("_nd", digit_count(F.col("norm_text"))).withColumn(
        "_h", lower_header(F.col("header")))
    return typed.withColumn("pii_type", pii_type(F.col("norm_text"), F.col("header"), F.col("_nd"), F.col("_h"))).drop("_nd", "_h")


def typed_findings(cells: DataFrame, inline: bool = True, keep_raw: bool = False) -> DataFrame:
    """Typed cells with text normalised, plus inline names of typed lines; not deduplicated.

    Each cell yields up to two findings in one pass: the cell itself when it
    has a type, and, for a typed PDF line, the name written inline in it.
    ``_pass`` is 0 for cell findings and 1 for inline names, which sort last.
    With ``keep_raw`` each finding also carries ``_raw``, the cell's text as
    extracted (the name itself for an inline name).
    """
    return _findings_of(type_cells(cells), inline, keep_raw)


def _findings_of(typed: DataFrame, inline: bool, keep_raw: bool) -> DataFrame:
    if inline:
        typed = typed.withColumn(
            "_name", F.when(F.col("source_type") == "pdf_line", inline_name(F.col("norm_text"))))
    extra = [c for c in ("_top", "_x0") if c in typed.columns]

    def finding(pii_type: Column, text: Column, raw: Column, pass_no: int) -> Column:
        return F.struct(
            F.col("id"), pii_type.alias("pii_type"), F.col("source_path"), F.col("source_type"),
            F.col("container"), F.col("row"), F.col("col"), F.col("header"), F.col("bbox"), text.alias("text"),
            *[F.col(c) for c in extra], F.lit(pass_no).alias("_pass"), *([raw.alias("_raw")] if keep_raw else []))

    has_type = F.col("pii_type").isNotNull()
    candidates = [F.when(has_type, finding(F.col("pii_type"), F.col("norm_text"), F.col("text"), 0))]
    if inline:
        candidates.append(F.when(has_type & F.col("_name").isNotNull(),
                                 finding(F.lit("name"), F.col("_name"), F.col("_name"), 1)))
    return explode_rows(typed, candidates)


def dedupe_key(mode: str = "by_location") -> Column:
    """One struct key per mode; the location and id keys fall back to the text key."""
    text_key = F.struct(
        F.lit("text").alias("k"), F.col("pii_type"), F.col("source_path"), F.col("container"),
        F.lit(None).cast("bigint").alias("row"), F.lit(None).cast("int").alias("col"),
        F.col("header"), F.col("text"), F.col("bbox"), F.lit(None).cast("string").alias("id"),
    )
    if mode == "by_text":
        return text_key
    if mode == "by_location":
        loc_key = F.struct(
            F.lit("loc").alias("k"), F.col("pii_type"), F.col("source_path"), F.col("container"),
            F.col("row"), F.col("col"), F.lit(None).cast("string").alias("header"),
            F.lit(None).cast("string").alias("text"), F.lit(None).cast("array<double>").alias("bbox"),
            F.lit(None).cast("string").alias("id"),
        )
        return F.when(F.col("row").isNotNull() & F.col("col").isNotNull(), loc_key).otherwise(text_key)
    if mode == "by_id":
        id_key = F.struct(
            F.lit("id").alias("k"), F.lit(None).cast("string").alias("pii_type"),
            F.lit(None).cast("string").alias("source_path"), F.lit(None).cast("string").alias("container"),
            F.lit(None).cast("bigint").alias("row"), F.lit(None).cast("int").alias("col"),
            F.lit(None).cast("string").alias("header"), F.lit(None).cast("string").alias("text"),
            F.lit(None).cast("array<double>").alias("bbox"), F.col("id"),
        )
        return F.when(F.col("id").isNotNull() & (F.col("id") != ""), id_key).otherwise(text_key)
    raise ValueError(f"unknown dedupe mode {mode!r}")


def first_order(df: DataFrame) -> Column:
    """Total order for 'first': (pass, source type, row, col, top, x0, id), nulls last."""
    parts = []
    cols = [F.col("_pass") if "_pass" in df.columns else F.lit(0),
            F.col("source_type"), F.col("row"), F.col("col"),
            F.col("_top") if "_top" in df.columns else F.try_element_at(F.col("bbox"), F.lit(2)),
            F.col("_x0") if "_x0" in df.columns else F.try_element_at(F.col("bbox"), F.lit(1)),
            F.col("id")]
    for i, c in enumerate(cols):
        parts.append(c.isNull().alias(f"z{i}"))
        parts.append(c.alias(f"v{i}"))
    return F.struct(*parts)


def dedupe_findings(findings: DataFrame, mode: str = "by_location") -> DataFrame:
    """Keep the first finding per dedupe key; ``none`` keeps every row."""
    if mode == "none":
        return findings.select(*FINDING_COLUMNS)
    # Every value is sorted once: what the key or the order already holds is taken from there afterwards.
    held = {"source_type": "f._ord.v1", "row": "f._ord.v2", "col": "f._ord.v3", "id": "f._ord.v6"}
    if mode != "by_id":
        held |= {c: f"_key.{c}" for c in ("pii_type", "source_path", "container")}
    rest = [c for c in FINDING_COLUMNS if c not in held]
    first = F.min(F.struct(first_order(findings).alias("_ord"), *rest))
    # Rows are sorted by their key; its hash in front spares nearly all comparisons of whole keys.
    keyed = findings.withColumn("_key", dedupe_key(mode))
    kept = keyed.groupBy(F.xxhash64("_key").alias("_hash"), "_key").agg(first.alias("f"))
    return kept.select(*[F.col(held.get(c, f"f.{c}")).alias(c) for c in FINDING_COLUMNS])


def detect_pii(cells: DataFrame, dedupe_mode: str = "by_location", inline: bool = True) -> DataFrame:
    """Typed, normalised, deduplicated findings of a cell table."""
    return dedupe_findings(typed_findings(cells, inline=inline), dedupe_mode)


def drop_audit(cells: DataFrame, dedupe_mode: str = "by_location", inline: bool = True) -> DataFrame:
    """Cells rejected by detection ('classify:None') or by dedupe ('dedupe:<mode>').

    Rows are listed as extracted (raw text). Findings plus audit rows
    account for every input cell. Identical copies
    are first collapsed into counts (a partial aggregation, so a key holding
    millions of copies shrinks before any shuffle); the kept row per key is
    the first of those distinct rows, and each distinct row is listed as many
    times as it was dropped: all its copies, or all but one for the kept row.
    The typed cells are written once, as both kinds of drops start from them.
    """
    typed = cut_lineage(cells.sparkSession, type_cells(cells), "typed-cells")
    unclassified = keep_where(typed, F.col("pii_type").isNull()).select(
        *CELL_COLUMNS, F.lit(None).cast("string").alias("pii_type"),
        F.lit("classify:None").alias("drop_reason"), "norm_text",
    )
    if dedupe_mode == "none":
        return unclassified
    found = _findings_of(typed, inline, keep_raw=True)
    # The audit lists rows as extracted, so a dropped copy shows its raw text.
    row = F.struct(*[F.col("_raw").alias("text") if c == "text" else F.col(c) for c in CELL_COLUMNS], "pii_type")
    keyed = found.select(dedupe_key(dedupe_mode).alias("_key"), first_order(found).alias("_ord"), row.alias("_row"))
    copies = keyed.groupBy("_key", "_ord", "_row").agg(F.count("*").alias("_n"))
    # The smallest (order, row) pair: rows tied in order are told apart by their content.
    kept = copies.groupBy("_key").agg(F.min(F.struct("_ord", "_row")).alias("_kept"))
    n_dropped = F.col("_n") - F.when(F.struct("_ord", "_row").eqNullSafe(F.col("_kept")), 1).otherwise(0)
    dropped = (
        copies.join(kept, "_key")
        .select("_row", n_dropped.alias("_left"))
        .where(F.col("_left") > 0)
        # In blocks, so that no array is as long as a hot row has copies.
        .select("_row", F.explode(F.sequence(F.col("_left"), F.lit(1), F.lit(-COPIES_PER_BLOCK))).alias("_left"))
        .select("_row", F.explode(F.sequence(F.lit(1), F.least("_left", F.lit(COPIES_PER_BLOCK)))))
        .select("_row.*")
        .select(*CELL_COLUMNS, "pii_type", F.lit(f"dedupe:{dedupe_mode}").alias("drop_reason"),
                F.lit(None).cast("string").alias("norm_text"))
    )
    return unclassified.unionByName(dropped)


def inline_names(lines: DataFrame) -> DataFrame:
    """Names written inline as '성명: 홍길동' in assembled lines, one per line."""
    return lines.select(
        "source_path", "page", "line_id", inline_name(F.col("text")).alias("name")
    ).where(F.col("name").isNotNull())


def duplicate_locations(cells: DataFrame) -> DataFrame:
    """Spreadsheet locations with more than one typed row, before dedupe."""
    typed = typed_findings(cells.where(F.col("source_type") == "xlsx"), inline=False)
    return (
        typed.groupBy("source_path", "container", "row", "col")
        .agg(F.count("*").alias("n"),
             F.sort_array(F.collect_list("pii_type")).alias("types"),
             F.sort_array(F.collect_list("text")).alias("texts"))
        .where(F.col("n") > 1)
    )
