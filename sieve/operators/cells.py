"""Cells: the one long table every document is flattened into.

A cell is one spreadsheet cell, one PDF word, one PDF table cell or one
assembled PDF line, with a fixed schema (see ``CELL_COLUMNS``). Everything
downstream (detection, masking, pivots, reports) reads cells only, so a new
document format needs nothing but a function that produces this schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.functions.text import hash16, normalize_text, py_str_double, strip_ws

CELL_SCHEMA = (
    "id string, source_path string, source_type string, container string, row bigint, col int, "
    "header string, bbox array<double>, text string"
)
CELL_COLUMNS = ["id", "source_path", "source_type", "container", "row", "col", "header", "bbox", "text"]

# Person-table fields in cell order (col 1..8) for melting a wide person table.
PERSON_FIELDS = ["address", "driver_license", "email", "name", "phone", "rrn", "passport", "card"]


def as_cells(df: DataFrame) -> DataFrame:
    """Project to the cell schema with its exact types."""
    return df.select(
        F.col("id").cast("string"),
        F.col("source_path").cast("string"),
        F.col("source_type").cast("string"),
        F.col("container").cast("string"),
        F.col("row").cast("bigint"),
        F.col("col").cast("int"),
        F.col("header").cast("string"),
        F.col("bbox").cast("array<double>"),
        F.col("text").cast("string"),
    )


def xlsx_cell_id(source_path: Column, container: Column, row: Column, col: Column, text: Column) -> Column:
    """Id of a spreadsheet cell: path, 'xlsx', sheet, row, col and the first 50 characters."""
    return hash16(source_path, F.lit("xlsx"), container, row.cast("string"), col.cast("string"),
                  F.substring(text, 1, 50))


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One row per id; rows sharing an id are copies of one cell."""
    return cells.dropDuplicates(["id"])


def table_to_cells(people: DataFrame, fields: list[str] | None = None,
                   source_type: str = "xlsx") -> DataFrame:
    """Melt a wide table into one cell per non-null field value.

    ``fields`` gives the columns in cell order; col is the 1-based position and
    header the field name. The row key is (source_path, container, row).
    """
    fields = fields or PERSON_FIELDS
    pairs = F.array(*[
        F.struct(F.lit(i + 1).alias("col"), F.lit(f).alias("header"), F.col(f).cast("string").alias("text"))
        for i, f in enumerate(fields)
    ])
    melted = (
        people.select("source_path", "container", "row", F.inline(pairs))
        .where(F.col("text").isNotNull())
    )
    return as_cells(melted.select(
        xlsx_cell_id(F.col("source_path"), F.col("container"), F.col("row"), F.col("col"), F.col("text")).alias("id"),
        "source_path",
        F.lit(source_type).alias("source_type"),
        "container",
        "row",
        "col",
        "header",
        F.lit(None).cast("array<double>").alias("bbox"),
        "text",
    ))


def pdf_word_cells(words: DataFrame) -> DataFrame:
    """PDF words with boxes → cells; the word is trimmed and blank words are dropped."""
    t = strip_ws(F.col("text"))
    page = F.col("page").cast("string")
    has_box = F.col("x0").isNotNull() & F.col("top").isNotNull()
    return as_cells(
        words.select("source_path", "page", "x0", "top", "x1", "bottom", t.alias("text"))
        .where(F.col("text") != "")
        .select(
            hash16(F.col("source_path"), F.lit("pdf_text"), page, py_str_double(F.col("x0")),
                   py_str_double(F.col("top")), F.col("text")).alias("id"),
            "source_path",
            F.lit("pdf_text").alias("source_type"),
            F.concat(F.lit("page="), page).alias("container"),
            F.lit(None).alias("row"),
            F.lit(None).alias("col"),
            F.lit("").alias("header"),
            F.when(has_box, F.array("x0", "top", "x1", "bottom")).alias("bbox"),
            "text",
        )
    )


def pdf_table_cells(grids: DataFrame) -> DataFrame:
    """Table grids → cells. The first grid row is the header row and is not counted."""
    rows = grids.select(
        "source_path", "page", "table_no",
        F.col("grid")[0].alias("header_row"),
        F.posexplode("grid").alias("r", "cells"),
    ).where(F.col("r") >= 1)
    vals = rows.select(
        "source_path", "page", "table_no", "header_row", "r",
        F.posexplode("cells").alias("c", "value"),
    )
    text = strip_ws(F.col("value"))
    header = F.coalesce(strip_ws(F.try_element_at(F.col("header_row"), F.col("c") + 1)), F.lit(""))
    page = F.col("page").cast("string")
    out = (
        vals.select("source_path", "page", "table_no", F.col("r").cast("bigint").alias("row"),
                    (F.col("c") + 1).alias("col"), header.alias("header"), text.alias("text"))
        .where(F.col("text").isNotNull() & (F.col("text") != ""))
        .select(
            hash16(F.col("source_path"), F.lit("pdf_table"), page, F.col("table_no").cast("string"),
                   F.col("row").cast("string"), F.col("col").cast("string"),
                   F.substring("text", 1, 50)).alias("id"),
            "source_path",
            F.lit("pdf_table").alias("source_type"),
            F.concat(F.lit("page="), page, F.lit(",table_"), F.col("table_no").cast("string")).alias("container"),
            "row", "col", "header",
            F.lit(None).cast("array<double>").alias("bbox"),
            "text",
        )
    )
    return as_cells(out)


def line_anchors(words: DataFrame, y_tol: float = 2.5) -> DataFrame:
    """The top of each line's first word, per (source_path, page).

    Lines are anchored, not chained: walking the page's distinct tops in
    order, a top more than ``y_tol`` below the current anchor starts a new
    line. That walk is sequential, so it is a fold; it runs over the sorted
    distinct tops of one page only (one double per top), and the anchor list
    grows only when a line starts.
    """
    tops = (words.where(F.col("x0").isNotNull() & F.col("top").isNotNull())
            .groupBy("source_path", "page").agg(F.sort_array(F.collect_set("top")).alias("tops")))
    tol = F.lit(float(y_tol))
    init = F.struct(F.lit(None).cast("double").alias("last"), F.array().cast("array<double>").alias("anchors"))

    def step(acc, t):
        new = acc["last"].isNull() | (t - acc["last"] > tol)
        return F.struct(F.when(new, t).otherwise(acc["last"]).alias("last"),
                        F.when(new, F.concat(acc["anchors"], F.array(t))).otherwise(acc["anchors"]).alias("anchors"))

    return tops.select("source_path", "page", F.explode(F.aggregate("tops", init, step)["anchors"]).alias("anchor_top"))


def assemble_lines(words: DataFrame, y_tol: float = 2.5) -> DataFrame:
    """Group a page's words into lines.

    Words with a box are sorted by (top, x0). A word joins the current line when
    its top is within ``y_tol`` (inclusive) of the line's first word; otherwise
    it starts a new line. Lines are anchored, not chained: tops 0, 2, 4, 6, 9
    with tolerance 2.5 give lines at 0, 4 and 9. Each line's words are ordered
    by x0, normalised and joined by one space; empty lines are dropped.

    A word belongs to the line of the largest anchor at or above it, found
    with a running "last anchor" over the page's rows (sorted and spillable,
    no page-sized array of words). Words are gathered per line only to build
    the line's text.
    """
    boxed = words.where(F.col("x0").isNotNull() & F.col("top").isNotNull())
    marks = line_anchors(words, y_tol).select(
        "source_path", "page", F.col("anchor_top").alias("top"), F.lit(0).alias("_kind"), "anchor_top",
        F.lit(None).cast("double").alias("x0"), F.lit(None).cast("string").alias("text"))
    placed = boxed.select("source_path", "page", "top", F.lit(1).alias("_kind"),
                          F.lit(None).cast("double").alias("anchor_top"), "x0", normalize_text(F.col("text")).alias("text"))
    w = (Window.partitionBy("source_path", "page").orderBy("top", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    assigned = (marks.unionByName(placed)
                .withColumn("anchor_top", F.last("anchor_top", ignorenulls=True).over(w))
                .where(F.col("_kind") == 1))
    lines = assigned.groupBy("source_path", "page", "anchor_top").agg(
        F.sort_array(F.collect_list(F.when(F.col("text") != "", F.struct("x0", "text")))).alias("w"))
    text = F.array_join("w.text", " ")
    return lines.select(
        "source_path",
        "page",
        "anchor_top",
        F.concat(F.lit("line::page="), F.col("page").cast("string"), F.lit("::"),
                 F.bround(F.col("anchor_top"), 0).cast("bigint").cast("string")).alias("line_id"),
        text.alias("text"),
    ).where(F.col("text") != "")


def line_cells(lines: DataFrame) -> DataFrame:
    """Assembled lines as cells (source_type 'pdf_line'), keeping the anchor as ``_top``."""
    return lines.select(
        F.col("line_id").alias("id"),
        "source_path",
        F.lit("pdf_line").alias("source_type"),
        F.concat(F.lit("page="), F.col("page").cast("string")).alias("container"),
        F.lit(None).cast("bigint").alias("row"),
        F.lit(None).cast("int").alias("col"),
        F.lit("").alias("header"),
        F.lit(None).cast("array<double>").alias("bbox"),
        "text",
        F.col("anchor_top").alias("_top"),
    )


def union_cells(*parts: DataFrame) -> DataFrame:
    """Append cell tables, duplicates kept."""
    out = None
    for p in parts:
        p = as_cells(p)
        out = p if out is None else out.unionByName(p)
    return out


def all_cells(sheet_cells: DataFrame, words: DataFrame, grids: DataFrame,
              y_tol: float = 2.5, pdf_mode: str = "both", with_lines: bool = True) -> DataFrame:
    """Sheet, word, table and (optionally) line cells, with ``_top`` and ``_x0`` order keys.

    ``pdf_mode`` is 'text', 'table' or 'both' and decides which PDF extractions
    are part of the plan.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return as_cells(df).withColumns({
            "_top": F.try_element_at(F.col("bbox"), F.lit(2)),
            "_x0": F.try_element_at(F.col("bbox"), F.lit(1)),
        })

    parts = [keyed(sheet_cells)]
    if pdf_mode in ("text", "both"):
        parts.append(keyed(pdf_word_cells(words)))
    if pdf_mode in ("table", "both"):
        parts.append(keyed(pdf_table_cells(grids)))
    if with_lines and pdf_mode in ("text", "both"):
        parts.append(line_cells(assemble_lines(words, y_tol)).withColumn("_x0", F.lit(None).cast("double")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
