"""A prefix trie of conversations, to see how much of their text they share.

Conversations that start with the same turns share the nodes of those turns, so a
trainer or a cache has to process each node's text once. The trie is a burst trie spread
over Spark partitions. Every conversation starts in one container under the root. A
container that holds too many turns bursts: the turns that all its conversations share
become trie heads, and the rest moves to new containers by its next turn. Containers
that are small enough are sorted and swept once from first to last, which gives their
nodes. The heads then add up what lies below them.

A conversation travels as its *path*: 24 bytes for each turn, 16 that identify role and
text and 8 with the size of the text. Paths compare bytewise, and a prefix of turns is a
prefix of bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from sieve.session import cut_lineage

#: Bytes of a path for each turn, and those of them that identify it.
TURN, TURN_ID = 24, 16

#: A container bursts beyond so many turns, which bounds what a task holds at a time.
CONTAINER_TURNS = 50_000

#: Shared turns that one burst can set apart; longer shared beginnings take several bursts.
AHEAD = 32

#: Ids that agree but for so many low bits are joined into one text before they are hashed.
ID_BLOCK = 12

#: Nodes that a task puts out in one batch.
BATCH_NODES = 20_000

#: Digest of a node at which no conversation ends.
NO_ENDS = hashlib.sha256(b"").hexdigest()

NODE = StructType([*(StructField(c, LongType()) for c in (
    "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")),
    StructField("ends_sha256", StringType())])


def conversation_paths(turns: DataFrame) -> DataFrame:
    """``conv_id`` and ``path`` of each conversation in a table of ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by number, null first; turns with equal numbers by their identity.
    Null roles and texts are empty. Rows without a ``conv_id`` belong to no conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    identity = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 2 * TURN_ID)
    packed = F.concat(identity, F.lpad(F.hex(F.octet_length(text)), 2 * (TURN - TURN_ID), "0"))
    rows = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), F.struct(F.col("turn"), packed.alias("packed")).alias("own"))
    ordered = F.sort_array(F.collect_list("own"))
    return rows.groupBy("conv_id").agg(F.unhex(F.array_join(ordered["packed"], "")).alias("path"))


def first_turns(path: Column, turns: Column) -> Column:
    """The beginning of a path, so many turns long."""
    return F.substring(path, F.lit(1), (turns * TURN).cast("int"))


def after_turns(path: Column, turns: Column) -> Column:
    """What follows the first so many turns of a path."""
    return F.substring(path, (turns * TURN + 1).cast("int"), F.length(path))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + TURN] == b[at:at + TURN]:
        at += TURN
    return at // TURN


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 over the comma-joined texts of each run of equal keys; only the running digest is kept."""
    key, digest, done = None, None, []
    for batch in batches:
        for own, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if own == key:
                digest.update(f",{ids}".encode())
                continue
            if digest:
                done.append((key, digest.hexdigest()))
            key, digest = own, hashlib.sha256(ids.encode())
        yield _batch(done, ["key", "ends"], [pa.binary(), pa.string()])
        done = []
    if digest:
        yield _batch([(key, digest.hexdigest())], ["key", "ends"], [pa.binary(), pa.string()])


def _batch(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Each distinct ``path`` with its number of conversations ``n``, the smallest (``low``) and their digest ``ends``.

    Equal conversations are counted before they are shuffled. For the digest their ids are
    sorted and joined in blocks of neighbouring ids, many tasks to a group; then one task
    runs over the blocks in order and holds one at a time.
    """
    rows = cut_lineage(paths.sparkSession, paths.select(F.unhex(F.md5("path")).alias("key"), "conv_id", "path"), "paths")
    groups = rows.groupBy("key").agg(F.any_value("path").alias("path"), F.count("*").alias("n"), F.min("conv_id").alias("low"))
    blocks = rows.groupBy("key", F.shiftright("conv_id", ID_BLOCK).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    ends = blocks.repartition("key").sortWithinPartitions("key", "block").select("key", "ids").mapInArrow(
        digest_ends, "key binary, ends string")
    return groups.join(ends, "key").drop("key")


class Container:
    """Nodes of one container, found in one sweep over its sorted paths."""

    def __init__(self, start: int, parent: int | None):
        self.start, self.parent = start, parent
        self.nodes, self.open, self.path = [], [], b""

    def add(self, path: bytes, n: int, low: int, ends: str) -> None:
        shared = shared_turns(self.path, path) if self.nodes else self.start - 1
        while self.open and self.nodes[self.open[-1]]["depth"] > shared:
            self._close()
        for depth in range(shared + 1, len(path) // TURN + 1):
            size = int.from_bytes(path[depth * TURN - TURN + TURN_ID:depth * TURN]) if depth else 0
            self.nodes.append({"depth": depth, "above": self.open[-1] if self.open else None, "size": size, "low": low,
                               "n": 0, "children": 0, "leaves": 0, "saved": 0, "ends": NO_ENDS})
            self.open.append(len(self.nodes) - 1)
        last = self.nodes[self.open[-1]]
        last["n"], last["ends"], last["low"] = last["n"] + n, ends, min(last["low"], low)
        self.path = path

    def _close(self) -> None:
        """Finish the deepest open node and add it to the one above."""
        node = self.nodes[self.open.pop()]
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["n"] - 1) * node["size"]
        if node["above"] is not None:
            above = self.nodes[node["above"]]
            above["children"] += 1
            above["low"] = min(above["low"], node["low"])
            for total in ("n", "leaves", "saved"):
                above[total] += node[total]

    def rows(self, trail: list[bytes]) -> Iterator[tuple]:
        """All nodes; the first, which the trie heads add up, carries the heads above it."""
        while self.open:
            self._close()
        for node in self.nodes:
            top = node["above"] is None
            yield (node["low"], node["depth"], self.parent if top else self.nodes[node["above"]]["low"], node["n"],
                   node["children"], node["leaves"], node["saved"], node["ends"], trail if top else None)


def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all containers of a partition, which come one after the other, each with its paths sorted."""
    names = [*NODE.names, "trail"]
    types = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.binary())]
    head, container, trail, done = None, None, None, []
    for batch in batches:
        for row in batch.to_pylist():
            if container is None or row["head"] != head:
                if container:
                    done.extend(container.rows(trail))
                head, trail, container = row["head"], row["trail"], Container(row["start"], row["up"])
            container.add(row["path"], row["n"], row["low"], row["ends"])
            if len(done) >= BATCH_NODES:
                yield _batch(done, names, types)
                done = []
    if container:
        done.extend(container.rows(trail))
    yield _batch(done, names, types)


def burst(rows: DataFrame) -> DataFrame:
    """The containers among ``rows`` that are too large, one row each, with the depth ``split`` that all their paths reach together.

    All paths of a container share what the smallest and the largest of them share.
    """
    beginning = first_turns(F.col("path"), F.col("start") + AHEAD)
    held = rows.groupBy("head").agg(
        F.any_value("start").alias("start"), F.any_value("up").alias("up"), F.any_value("trail").alias("trail"),
        F.min(beginning).alias("first"), F.max(beginning).alias("last"), F.count("*").alias("paths"),
        F.sum(F.length("path") / TURN - F.col("start")).alias("turns"), F.sum("n").alias("n"), F.min("low").alias("low"))
    large = held.where((F.col("turns") > CONTAINER_TURNS) & (F.col("paths") > 1))
    both = F.filter(F.sequence(F.lit(1), F.lit(AHEAD)), lambda i: (
        F.length("first") >= (F.col("start") + i) * TURN) & (
        first_turns(F.col("first"), F.col("start") + i) == first_turns(F.col("last"), F.col("start") + i)))
    return large.withColumn("split", F.col("start") + F.size(both)).drop("last", "paths", "turns")


def saved_below(chain: Column, n: Column, depth: Column) -> Column:
    """What the nodes of a chain save from ``depth`` on: each its text, for all conversations but one."""
    return (n - 1) * F.aggregate(F.filter(chain, lambda x: x["depth"] >= depth), F.lit(0).cast("long"),
                                 lambda total, x: total + x["size"])


def chains(large: DataFrame) -> DataFrame:
    """Burst containers with ``chain``: depth and text size of the nodes that all their paths share."""
    def node(depth: Column) -> Column:
        size = F.hex(F.substring(F.col("first"), depth * TURN - TURN + TURN_ID + 1, F.lit(TURN - TURN_ID)))
        return F.struct(depth.alias("depth"), F.when(depth > 0, F.conv(size, 16, 10).cast("long")).otherwise(0).alias("size"))

    return large.withColumn("chain", F.transform(F.sequence("start", "split"), node)).drop("first")


def totals_below(swept: DataFrame, heads: DataFrame) -> DataFrame:
    """Sums over all that lies below each head: ``leaves`` and ``saved``, and ``children``, the containers right below."""
    tops = swept.where(F.col("trail").isNotNull()).select("trail", F.col("n_leaves").alias("leaves"), F.col("saved_tokens").alias("saved"))
    inner = heads.select("trail", F.lit(0).cast("long").alias("leaves"), saved_below(F.col("chain"), F.col("n"), F.col("start")).alias("saved"))
    each = tops.unionByName(inner).select(F.explode("trail").alias("head"), F.element_at("trail", -1).alias("nearest"), "leaves", "saved")
    return each.groupBy("head").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"),
                                    F.count_if(F.col("head") == F.col("nearest")).alias("children"))


def head_nodes(swept: DataFrame, heads: DataFrame) -> DataFrame:
    """The nodes of the trie heads, one for each turn that a burst container's paths shared."""
    each = heads.join(totals_below(swept, heads), "head").select("*", F.explode("chain.depth").alias("depth"))
    last = F.col("depth") == F.col("split")
    return each.select(
        F.col("low").alias("conv_id"), F.col("depth").cast("long").alias("depth"),
        F.when(F.col("depth") == F.col("start"), F.col("up")).otherwise(F.col("low")).alias("parent_conv_id"),
        F.col("n").alias("n_convs"), F.when(last, F.col("children")).otherwise(1).alias("n_children"),
        F.col("leaves").alias("n_leaves"),
        (F.col("saved") + saved_below(F.col("chain"), F.col("n"), F.col("depth"))).alias("saved_tokens"),
        F.when(last, F.coalesce("ends", F.lit(NO_ENDS))).otherwise(NO_ENDS).alias("ends_sha256"))


def prefix_trie(paths: DataFrame) -> DataFrame:
    """One row per node of the trie of all ``paths`` (``conv_id``, ``path``), the root included.

    A node stands for the first ``depth`` turns of the conversations that start with them.
    ``conv_id`` is the smallest of these, ``n_convs`` their number, ``parent_conv_id`` the
    parent's ``conv_id``. ``n_children`` counts the nodes right below, ``n_leaves`` the
    childless ones in the subtree, the node itself included. ``saved_tokens`` are the bytes
    of text that the subtree saves by sharing: for each node the text of its last turn,
    once for every conversation but one. ``ends_sha256`` is the digest of the ids, ascending
    and comma-joined, of the conversations that end here.

    Conversations without turns end at the root. An empty table gives no node. Conversation
    ids are unique; other columns are left out.
    """
    spark = paths.sparkSession
    rows = cut_lineage(spark, distinct_paths(paths).select(
        F.lit(b"").alias("head"), F.lit(0).alias("start"), F.lit(None).cast("long").alias("up"),
        F.array().cast("array<binary>").alias("trail"), "path", "n", "low", "ends"), "containers")
    closed, heads = [], []
    while True:
        large = cut_lineage(spark, burst(rows), "burst")
        if large.isEmpty():
            closed.append(rows)
            break
        closed.append(rows.join(large.select("head"), "head", "left_anti"))
        inner = rows.join(large.select("head", "split", F.col("low").alias("head_low")), "head")
        ended = inner.where(F.length("path") == F.col("split") * TURN).select("head", "ends")
        heads.append(chains(large).join(ended, "head", "left"))
        start = F.col("split") + 1
        rows = cut_lineage(spark, inner.where(F.length("path") > F.col("split") * TURN).select(
            F.unhex(F.md5(first_turns(F.col("path"), start))).alias("head"), start.cast("int").alias("start"),
            F.col("head_low").alias("up"), F.concat("trail", F.array("head")).alias("trail"), "path", "n", "low", "ends"),
            "containers")
    swept = reduce(DataFrame.unionByName, closed).repartition("head").sortWithinPartitions("head", "path").mapInArrow(
        sweep, StructType([*NODE, StructField("trail", ArrayType(BinaryType()))]))
    if not heads:
        return swept.drop("trail")
    swept = cut_lineage(spark, swept, "nodes")
    return swept.drop("trail").unionByName(head_nodes(swept, reduce(DataFrame.unionByName, heads)))
