"""Merkle manifest of a dataset: one root digest that commits to every row, and a proof for each row.

Rows are the leaves of one binary tree for each group (such as a language); the groups'
roots are the leaves of a last tree, whose root stands for the dataset. Whoever holds the
root can check a single row with its proof, without the other rows.

Digests move by time-forward processing. Nodes are labelled so that children come before
their parent. A node sends its digest to its parent's label, where it waits in a priority
queue until the sweep arrives there. Spark's sorted shuffle, which spills to disk, is the
outer part of that queue: it delivers the digests of a block of leaves to one task in
order. Inside the task a heap holds the block's own messages. Blocks have a fixed size,
so a tree of any size takes a few passes. A sweep in reversed order then sends each child
what is left of its proof.

A digest is the lowercase hex SHA-256 of its children's digests, as text, one after the other.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sieve.session import cut_lineage

#: Levels of a tree that one pass settles; a block has two to that power leaves.
LEVELS = 10

#: In a proof, between two levels, and where in a level the node itself stands.
LEVEL_END, SELF = ";", "*"


def digest(*parts: Column) -> Column:
    """SHA-256, in hex, of texts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """A row's leaf: each value as its size in bytes, a colon and the value as text; null is a dash."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def siblings(proof: Column) -> Column:
    """All digests of a proof, level by level, left to right, as one text."""
    return F.regexp_replace(proof, f"[{LEVEL_END}{SELF}]", "")


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    levels = F.filter(F.split(proof, LEVEL_END), lambda level: level != "")
    return F.aggregate(levels, leaf, lambda node, level: F.sha2(F.replace(level, F.lit(SELF), node), 256))


def settle(leaves: list[str], height: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The top of a tree of so many levels, and its inner nodes (level, place, children) in time order."""
    queue = [(1, i // 2, i, leaf) for i, leaf in enumerate(leaves)] if height else []
    settled, top = [], leaves[0]
    while queue:
        level, place, *_ = queue[0]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heapq.heappop(queue)[3])
        settled.append((level, place, children))
        top = hashlib.sha256("".join(children).encode()).hexdigest()
        if level < height:
            heapq.heappush(queue, (level + 1, place // 2, place, top))
    return top, settled


def proofs(leaves: list[str], height: int, above: str) -> list[str]:
    """Each leaf's proof, given the proof of the top."""
    waiting = {(height, 0): above}
    for level, place, children in reversed(settle(leaves, height)[1]):
        rest = waiting.pop((level, place))
        for i in range(len(children)):
            step = "".join(SELF if i == j else child for j, child in enumerate(children))
            waiting[level - 1, 2 * place + i] = f"{step}{LEVEL_END}{rest}"
    return [waiting[0, i] for i in range(len(leaves))]


def height(size: int, levels: int) -> int:
    """Levels above the leaves that a pass of at most ``levels`` settles in a tree with so many leaves."""
    return min(levels, (size - 1).bit_length())


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole blocks, one or more at a time, from rows sorted by tree and block."""
    held = None
    for batch in batches:
        held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        starts = block_starts(held)
        if len(starts) > 1:
            yield held.slice(0, starts[-1])
            held = held.slice(starts[-1])
    if held is not None and held.num_rows:
        yield held


def block_starts(table: pa.Table) -> list[int]:
    """Where in sorted rows each block begins."""
    keys = list(zip(table["tree"].to_pylist(), table["block"].to_pylist(), strict=True))
    return [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]


def rise(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One node for each block: the top of its levels, a leaf of the next pass."""
    for table in blocks(batches):
        starts = block_starts(table)
        nodes = table["node"].to_pylist()
        sizes = table["size"].to_pylist()
        tops = [settle(nodes[a:b], height(sizes[a], levels))[0] for a, b in zip(starts, [*starts[1:], len(nodes)], strict=True)]
        firsts = table.take(starts)
        yield pa.RecordBatch.from_arrays(
            [firsts["tree"].combine_chunks(), firsts["block"].combine_chunks(),
             pa.array([-(-sizes[a] >> levels) for a in starts], pa.int64()), pa.array(tops, pa.string())],
            names=["tree", "place", "size", "node"])


def fall(levels: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proofs of all leaves; each block starts with the message that brings the proof of its top."""
    for table in blocks(batches):
        starts = block_starts(table)
        nodes, sizes, above = (table[c].to_pylist() for c in ("node", "size", "proof"))
        found = []
        for a, b in zip(starts, [*starts[1:], len(nodes)], strict=True):
            found += ["", *proofs(nodes[a + 1:b], height(sizes[a + 1], levels), above[a])]
        kept = [c for c in table.column_names if c not in ("block", "proof")]
        messages = set(starts)
        own = table.select(kept).append_column("proof", pa.array(found, pa.string())).take(
            [i for i in range(len(nodes)) if i not in messages])
        yield from own.combine_chunks().to_batches()


def placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Leaves (``tree``, ``node`` and more) with their ``place`` in the order of their tree, and its ``size``.

    Rows are sorted over all partitions and numbered there; a tree's rows may fill many.
    """
    spark = leaves.sparkSession
    by = ["tree", *order, "node"]
    ranged = cut_lineage(spark, leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn(
        "at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("at", 33)
    runs = ranged.groupBy("tree", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(F.col("tree").alias("run_tree"), "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ranged.join(runs, part.eqNullSafe(F.col("part")) & F.col("tree").eqNullSafe(F.col("run_tree"))).withColumn(
        "place", F.col("at") + F.col("shift")).drop("at", "shift", "part", "run_tree")


def _by_block(rows: DataFrame) -> DataFrame:
    """Rows delivered block by block, each in the order of places."""
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def climb(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The passes from placed leaves up to one node for each tree; each pass's tops are the next one's leaves."""
    block = F.shiftright("place", levels)
    passes = [leaves.withColumn("block", block)]
    fields = {f.name: f.dataType for f in passes[0].schema}
    schema = StructType([StructField(c, fields[c]) for c in ("tree", "place", "size", "node")])
    while not passes[-1].where("size > 1").isEmpty():
        tops = _by_block(passes[-1].select("tree", "block", "place", "size", "node")).mapInArrow(partial(rise, levels), schema)
        passes.append(cut_lineage(leaves.sparkSession, tops, "tree-nodes").withColumn("block", block))
    return passes


def descend(passes: list[DataFrame], above: DataFrame, levels: int) -> DataFrame:
    """The leaves of all trees with their ``proof``, given that of each tree's top (``tree``, ``proof``)."""
    messages, found = above.select("tree", F.lit(0).cast("long").alias("block"), "proof"), None
    for rows in reversed(passes[:-1] or passes):
        sent = messages.withColumn("place", F.lit(-1).cast("long"))
        both = rows.withColumn("proof", F.lit(None).cast("string")).unionByName(sent, allowMissingColumns=True)
        schema = StructType([*(f for f in rows.schema if f.name != "block"), StructField("proof", StringType())])
        found = _by_block(both).mapInArrow(partial(fall, levels), schema)
        messages = found.select("tree", F.col("place").alias("block"), "proof")
    return found


def manifest(rows: DataFrame, tree_col: str, id_col: str, leaf_col: str = "leaf",
             levels: int = LEVELS) -> DataFrame:
    """All ``rows`` with ``subroot``, the root of their tree, ``root``, that of the dataset, and their ``proof``.

    ``leaf_col`` holds each row's digest (see ``row_digest``). Rows with equal ``tree_col``
    form a tree, in the order of ``id_col``, then of the leaf. On every level two nodes
    that follow each other have one parent, and a last single one has its own; a tree with
    one leaf is that leaf. Trees are leaves of the dataset's tree, ordered by ``tree_col``.
    Null comes first and counts as a value. Repeated rows are leaves of their own. Existing
    columns with the names of the new ones are replaced.

    ``levels`` are settled in one pass. ``fold`` computes the root from a leaf and its proof.
    """
    kept = [c for c in rows.columns if c not in (tree_col, leaf_col, "subroot", "root", "proof")]
    leaves = rows.select(F.col(tree_col).alias("tree"), F.col(leaf_col).alias("node"), F.col(id_col).alias("id"),
                         F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    passes = climb(placed(leaves, ["id"]), levels)
    tops = passes[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    upper = climb(placed(tops, ["group"]), levels)
    groups = descend(upper, upper[-1].select("tree", F.lit("").alias("proof")), levels).select(
        F.col("group").alias("tree"), F.col("node").alias("subroot"), fold(F.col("node"), F.col("proof")).alias("root"), "proof")
    groups = cut_lineage(rows.sparkSession, groups, "tree-roots")
    found = descend(passes, groups.select("tree", "proof"), levels)
    roots = groups.select(F.col("tree").alias("of"), "subroot", "root")
    return found.join(roots, F.col("tree").eqNullSafe(F.col("of"))).select(
        "row.*", F.col("tree").alias(tree_col), F.col("node").alias(leaf_col), "subroot", "root", "proof")
