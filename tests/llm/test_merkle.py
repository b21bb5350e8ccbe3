"""The Merkle manifest against a plain one, on rows made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from sieve.llm import merkle

SCHEMA = "id long, lang string, text string, root string, block int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root, and for each leaf the digests beside its way up as (before, after) pairs."""
    ways, places, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for way, place in zip(ways, places, strict=True):
            run = nodes[place // 2 * 2:place // 2 * 2 + 2]
            way.append(("".join(run[:place % 2]), "".join(run[place % 2 + 1:])))
        places = [p // 2 for p in places]
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], ways


def plain_leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]))


# Made-up rows: one large group, groups of one, two and three, no language, empty and missing values.
ROWS = [(i, "en", f"text {i}", "x", 1) for i in range(37)] + [
    (50, "de", "é", None, 1), (51, None, None, None, 1), (None, None, "", None, 1), (60, "fr", "a", None, 1),
    (60, "fr", "b", None, 1), (61, "fr", "c", None, 1), (70, "es", "x", None, 1), (70, "es", "x", None, 1)]


@pytest.mark.parametrize("levels", [10, 2, 1])
def test_same_as_a_plain_tree(spark, levels):
    groups = {}
    for row in ROWS:
        groups.setdefault(row[1], []).append(row)
    trees = {}
    for lang in sorted(groups, key=lambda x: (x is not None, x or "")):
        own = sorted(groups[lang], key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees[lang] = own, *plain_tree([plain_leaf(r) for r in own])
    root, upper = plain_tree([tree[1] for tree in trees.values()])
    expected = []
    for (own, subroot, ways), above in zip(trees.values(), upper, strict=True):
        for row, way in zip(own, ways, strict=True):
            expected.append((row[0], plain_leaf(row), subroot, root, "".join(a + b for a, b in way + above)))
    docs = spark.createDataFrame(ROWS, SCHEMA).repartition(4)
    rows = docs.withColumn("leaf", merkle.row_digest(F.col("id"), F.col("lang"), F.col("text")))
    found = merkle.manifest(rows, "lang", "id", levels=levels).withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).withColumn(
        "beside", merkle.siblings(F.col("proof"))).withColumn("other", merkle.fold(F.sha2("leaf", 256), F.col("proof"))).collect()
    assert sorted((str(r.id), r.leaf, r.subroot, r.root, r.beside) for r in found) == sorted((str(e[0]), *e[1:]) for e in expected)
    assert all(r.folded == root != r.other for r in found)


@pytest.mark.parametrize("rows", [[], ROWS[:1]])
def test_no_rows_and_one_row(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", F.sha2("text", 256))
    found = merkle.manifest(docs, "lang", "id").collect()
    assert [(r.root, r.proof) for r in found] == [(sha(r[2]), "") for r in rows]
