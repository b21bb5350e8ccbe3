"""Approximate nearest neighbours by stable random projections and a kd-tree.

Vectors are projected to a few dimensions with Gaussian weights. Over the true distance of
two vectors, their squared projected distance follows a chi-square distribution, so
projected neighbours can be verified in order of projected distance until a chi-square test
says that no closer vector is likely to come. A kd-tree over the projections, fitted on a
bounded sample, cuts all rows into leaves; the test also rules out whole leaves.

The search takes two steps: every query first searches its own leaf, which bounds the
distance of its neighbours, then the leaves that the test leaves open. Leaves are dealt out
in blocks of bounded size, however many rows share a place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sieve.session import cut_lineage

#: Projected dimensions, and the chance that the test lets each true neighbour pass.
DIMENSIONS, CONFIDENCE = 8, 0.98
#: Rows that the tree is fitted on, and the number of times that it halves them.
FIT_ROWS, DEPTH = 16_384, 5
#: Vectors and queries that meet in one group, and neighbours verified at a time.
BLOCK, STEP = 4096, 512


def chi_square_quantile(p: float, freedom: int) -> float:
    """By the Wilson-Hilferty approximation."""
    spread = 2 / (9 * freedom)
    return freedom * (1 - spread + NormalDist().inv_cdf(p) * spread ** 0.5) ** 3


@dataclass(frozen=True)
class Tree:
    """Projection weights, and the lower and upper corner of every leaf in projected space."""

    weights: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.weights

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point lies in."""
        found = np.zeros(len(points), np.int32)
        for i, (low, high) in enumerate(zip(self.low, self.high, strict=True)):
            found[((points >= low) & (points < high)).all(1)] = i
        return found

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Squared distance from each point to each leaf."""
        out = np.maximum(np.maximum(self.low[None] - points[:, None], points[:, None] - self.high[None]), 0)
        return (out ** 2).sum(2)


def fit_tree(sample: np.ndarray, size: int, seed: int = 5) -> Tree:
    """Halve the sample at the median of its widest dimension, again and again."""
    weights = np.random.default_rng(seed).normal(size=(size, DIMENSIONS))
    leaves = [(sample @ weights if len(sample) else np.zeros((1, DIMENSIONS)),
               np.full(DIMENSIONS, -np.inf), np.full(DIMENSIONS, np.inf))]
    for _ in range(DEPTH):
        halves = []
        for points, low, high in leaves:
            axis = int(np.argmax(np.ptp(points, axis=0))) if len(points) else 0
            cut = float(np.median(points[:, axis])) if len(points) else 0.0
            below = points[:, axis] < cut
            if not below.any():  # all in one place
                halves.append((points, low, high))
                continue
            top, bottom = high.copy(), low.copy()
            top[axis] = bottom[axis] = cut
            halves += [(points[below], low, top), (points[~below], bottom, high)]
        leaves = halves
    return Tree(weights, np.array([x[1] for x in leaves]), np.array([x[2] for x in leaves]))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def nearest_in_block(tree: Tree, k: int, size: int, queries: pa.Table, rows: pa.Table) -> pa.Table:
    """The k nearest rows of a block to each query, verified in order of projected distance."""
    out: tuple[list, list, list] = ([], [], [])
    if queries.num_rows and rows.num_rows:
        quantile = chi_square_quantile(CONFIDENCE, DIMENSIONS)
        wanted, vectors = (matrix(t["vector"].combine_chunks(), size) for t in (queries, rows))
        ids, own = rows["id"].to_numpy(), queries["id"].to_numpy()
        near = tree.project(vectors)
        for query, point, me, bound in zip(wanted, tree.project(wanted), own, queries["bound"].to_numpy(), strict=True):
            gap = ((near - point) ** 2).sum(1)
            order = np.flatnonzero((gap <= quantile * bound ** 2) & (ids != me))
            order = order[np.argsort(gap[order], kind="stable")]
            best_id, best = np.empty(0, ids.dtype), np.empty(0)
            for at in range(0, len(order), STEP):
                if len(best) == k and gap[order[at]] > quantile * min(bound, best[-1]) ** 2:
                    break
                part = order[at:at + STEP]
                best = np.append(best, np.sqrt(((vectors[part] - query) ** 2).sum(1)))
                best_id = np.append(best_id, ids[part])
                first = np.lexsort((best_id, best))[:k]
                best, best_id = best[first], best_id[first]
            out[0].append(np.full(len(best), me))
            out[1].append(best_id)
            out[2].append(best)
    columns = [np.concatenate(x) if x else np.empty(0) for x in out]
    return pa.table([pa.array(columns[0].astype(np.int64)), pa.array(columns[1].astype(np.int64)), pa.array(columns[2])],
                    names=["query_id", "id", "distance"])


def usable(vector: Column) -> Column:
    """Whether a vector is there, has only finite components, and not only zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The k nearest vectors to each query, among all rows but its own.

    Returns ``query_id``, ``rank`` from 1, ``id`` and ``distance``, the Euclidean distance in
    double precision; ties go to the smaller id. Ids are whole numbers. Rows without an id
    take no part, nor do vectors that are null, all zero, hold null or non-finite components
    or have another length than most. A query with fewer candidates gets all of them; rows
    that share an id are no neighbours of each other.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("is_query")).where(
        F.col("id").isNotNull() & usable(F.col("vector")))
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size, total = (sizes["size"], sizes["count"]) if sizes else (1, 0)
    rows = rows.where(F.size("vector") == size)
    part = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(1e6 * min(1.0, FIT_ROWS / max(total, 1)))
    sample = np.array([r[0] for r in rows.where(part).select("vector").toLocalIterator()], float).reshape(-1, size)
    tree = fit_tree(sample, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.leaves(tree.project(matrix(batch.column(1), size)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=[*batch.schema.names, "leaf"])

    placed = cut_lineage(spark, rows.mapInArrow(place, "id long, vector array<double>, is_query boolean, leaf int"), "placed")
    counts = {r["leaf"]: r["count"] for r in placed.groupBy("leaf").count().collect()}  # at most 2 ** DEPTH rows
    blocks = F.array(*(F.lit(counts.get(i, 0) // BLOCK + 1) for i in range(len(tree.low))))
    parts = placed.where("is_query").count() // BLOCK + 1
    of_leaf = F.element_at(blocks, F.col("leaf") + 1)
    searched = placed.select("id", "vector", "leaf", F.pmod(F.xxhash64("id"), of_leaf).alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def search(queries: DataFrame) -> DataFrame:
        """Search the leaf that each row of ``queries`` names."""
        all_blocks = F.sequence(F.lit(0).cast("long"), (of_leaf - 1).cast("long"))
        asked = queries.select("id", "vector", "bound", "leaf", F.explode(all_blocks).alias("block"),
                               F.pmod(F.xxhash64("id", F.lit(1)), F.lit(parts)).cast("int").alias("part"))
        keys = ["leaf", "block", "part"]
        return asked.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInArrow(
            lambda q, r: nearest_in_block(tree, k, size, q, r), "query_id long, id long, distance double")

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy("distance", "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    queries = placed.where("is_query").dropDuplicates(["id"]).select("id", "vector", "leaf")
    first = cut_lineage(spark, best(search(queries.withColumn("bound", F.lit(float("inf"))))), "own-leaf").drop("rank")
    bounds = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("bound"))

    def open_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        quantile = chi_square_quantile(CONFIDENCE, DIMENSIONS)
        for batch in batches:
            bound = batch.column(3).to_numpy(zero_copy_only=False)
            near = tree.gaps(tree.project(matrix(batch.column(1), size))) <= quantile * bound[:, None] ** 2
            near[np.arange(len(near)), batch.column(2).to_numpy()] = False
            row, leaf = np.nonzero(near)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([taken.column(0), taken.column(1), pa.array(leaf.astype(np.int32)), taken.column(3)],
                                             names=batch.schema.names)

    bounded = queries.join(bounds, queries["id"] == bounds["query_id"], "left").select(
        "id", "vector", "leaf", F.coalesce("bound", F.lit(float("inf"))).alias("bound"))
    others = search(bounded.mapInArrow(open_leaves, "id long, vector array<double>, leaf int, bound double"))
    return best(first.unionByName(others)).select("query_id", "rank", "id", "distance")
