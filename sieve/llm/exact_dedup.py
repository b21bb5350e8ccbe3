"""Exact duplicates by two passes of Bloom filtering.

The first pass hashes every normalised text to one cell of a filter and keeps, as
bitmap pages, the cells that more than one row fell into. The second pass tests each
row against the pages: a row whose cell holds nothing else has no copy and passes
straight through; only the others are shuffled and compared by SHA-256. A false
positive of the filter costs a shuffled row, never a wrong result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sieve.session import cut_lineage

#: Filter cells for each row: about one row in 64 shuffles without having a copy.
CELLS_PER_ROW = 64
#: Largest filter, in cells (bits): the pages that are broadcast stay under 256 MB. It has 64
#: cells a row up to 33 million rows; beyond, more rows are compared by SHA-256 (a fifth of
#: 500 million rows without a copy); the result is the same.
MAX_CELLS = 2 ** 31


def bare_text(text: Column) -> Column:
    """The text without its white space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", "")


def repeated_cells(hashes: DataFrame, cells: int) -> DataFrame:
    """Bitmap pages of the filter cells that more than one of the rows' ``sha`` fell into."""
    cell = cell_of(F.col("sha"), cells)
    return (hashes.groupBy(cell.alias("cell")).count().where("count > 1")
            .groupBy(F.call_function("bitmap_bucket_number", F.col("cell")).alias("page"))
            .agg(F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", F.col("cell")))
                 .alias("bits")))


def cell_of(sha: Column, cells: int) -> Column:
    return F.pmod(F.xxhash64(sha), F.lit(cells)) + 1


def maybe_repeated(rows: DataFrame, pages: DataFrame, cells: int) -> DataFrame:
    """Add ``repeated``: whether the row's filter cell was hit more than once."""
    cell = cell_of(F.col("sha"), cells)
    bit = F.call_function("bitmap_bit_position", cell)
    octet = F.conv(F.hex(F.substring(F.col("bits"), (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    hit = F.call_function("getbit", octet, (bit % 8).cast("int")) == 1
    return (rows.withColumn("page", F.call_function("bitmap_bucket_number", cell))
            .join(F.broadcast(pages), "page", "left")
            .withColumn("repeated", F.coalesce(hit, F.lit(False))).drop("page", "bits"))


def filter_cells(rows: int) -> int:
    """The filter's size for so many rows, a power of two."""
    return min(MAX_CELLS, 1 << max(15, (rows * CELLS_PER_ROW).bit_length()))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Say for every row which row of its group of equal texts stays.

    Texts are equal when they agree without white space. The longest original (in code
    points) stays, of those the smallest id; a null id comes last. Returns one row per
    input row: the id column, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.
    Null texts count as empty and equal each other. Rows repeated with their id are
    copies that name their own id as the one that stays. Other columns are left out.
    """
    text = F.col(text_col)
    rows = cut_lineage(docs.sparkSession, docs.select(
        F.col(id_col).alias("id"), F.length(F.coalesce(text.cast("string"), F.lit(""))).alias("chars"),
        F.sha2(bare_text(text), 256).alias("sha")), "text-hashes")
    cells = filter_cells(rows.count())
    tested = maybe_repeated(rows, repeated_cells(rows, cells), cells)
    alone = tested.where(~F.col("repeated")).select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "sha")
    candidates = tested.where("repeated").select("id", "chars", "sha")
    # Written first: a join straight from the aggregation could not split a text with very many copies.
    groups = cut_lineage(docs.sparkSession, candidates.groupBy("sha").agg(
        F.min(F.struct(-F.col("chars"), F.col("id").isNull(), F.col("id").alias("id"))).alias("first"),
        F.count("*").alias("group_size")), "copy-groups")
    grouped = candidates.select("id", "sha").join(groups, "sha").select("id", F.col("first.id").alias("keep_id"),
                                                                        "group_size", "sha")
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input rows without copies: one whole row of each group of equal texts.

    The rules are those of ``copy_groups``, but of rows repeated with their id only one
    stays. Rows without a possible copy are never shuffled. All columns are kept.
    """
    text = F.col(text_col)
    rows = docs.select(F.struct("*").alias("row"), F.sha2(bare_text(text), 256).alias("sha"))
    hashes = cut_lineage(docs.sparkSession, rows.select("sha"), "text-hashes")
    cells = filter_cells(hashes.count())
    tested = maybe_repeated(rows, repeated_cells(hashes, cells), cells)
    own = F.col("row")
    order = F.struct(-F.length(F.coalesce(own[text_col].cast("string"), F.lit(""))), own[id_col].isNull(), own[id_col])
    first = tested.where("repeated").groupBy("sha").agg(F.min_by("row", order).alias("row"))
    return tested.where(~F.col("repeated")).select("row").unionByName(first.select("row")).select("row.*")
