"""Near-duplicate documents by SimHash fingerprints.

Candidates come from an inverted index over the fingerprint's byte positions. Two
fingerprints that differ in at most ``d`` bits share at least ``8 - d`` positional
bytes, so they share a posting whenever the postings are keyed by enough positions at
once. Shared positional bytes are tallied for each candidate pair, pairs below the
guaranteed minimum go, and the rest are verified bit by bit.

Long postings would give a number of pairs that grows with their square. Their
fingerprints are linked through variants instead: two fingerprints differ in at most two
bits exactly if some value lies within one bit of both, so everything near one value is
linked to the smallest fingerprint there. No link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sieve.operators.components import connected_components
from sieve.session import cut_lineage

#: Postings up to this length are compared pair by pair, longer ones through variants.
PAIRED_POSTING = 64
SEED = 42


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed integer.

    A-Z are lower-cased; words are runs without white space. Each bit is set if it is
    set in over half the XXH64 hashes of the word shingles, repeats included. A text
    with fewer words than a shingle has one shingle, an empty text the fingerprint 0.
    """
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    k = min(shingle_words, len(words))
    digests = b"".join([xxh64_digest(joined[a:b - 1], SEED) for a, b in zip(starts, starts[k:], strict=False)])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
    return int(np.packbits(2 * bits.sum(0, dtype=np.int64) > len(bits)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The id column and ``bits``, the fingerprint of each whole text; null counts as empty."""
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("bits", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_buffer().to_pybytes() if text.is_valid else b"", shingle_words)
                     for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[id_col, "bits"])

    return docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)


def posting_keys(bits: Column, max_bits: int) -> Column:
    """Keys of the postings a fingerprint is in.

    The eight bytes form four pairs. At most ``max_bits`` pairs can differ, so a key for
    each choice of the other pairs brings every linked pair together at least once.
    """
    pairs = [F.shiftrightunsigned(bits, 16 * i).bitwiseAND(0xFFFF) for i in range(4)]
    keys = [F.struct(F.lit(n).alias("positions"), sum((pairs[i] * (1 << 16 * k) for k, i in enumerate(chosen)),
                                                      F.lit(0).cast("long")).alias("value"))
            for n, chosen in enumerate(combinations(range(4), 4 - max_bits))]
    return F.array(*keys)


def shared_bytes(a: Column, b: Column) -> Column:
    """How many of the eight positional bytes two fingerprints share."""
    differing = a.bitwiseXOR(b)
    return sum((F.when(F.shiftrightunsigned(differing, 8 * i).bitwiseAND(0xFF) == 0, 1).otherwise(0)
                for i in range(8)), F.lit(0))


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a``, ``b`` between fingerprints (column ``bits``) up to ``max_bits`` apart.

    Fingerprints in long postings get an edge to one representative of each
    neighbourhood, which keeps the components.
    """
    postings = distinct.select("bits", F.explode(posting_keys(F.col("bits"), max_bits)).alias("key"))
    sizes = postings.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    shared = cut_lineage(distinct.sparkSession, postings.join(sizes, "key"), "postings")
    short = shared.where(F.col("size") <= PAIRED_POSTING)
    a, b = F.col("x.bits"), F.col("y.bits")
    pairs = (short.alias("x").join(short.alias("y"), (F.col("x.key") == F.col("y.key")) & (a < b))
             .where(shared_bytes(a, b) >= 8 - max_bits)
             .where(F.bit_count(a.bitwiseXOR(b)) <= max_bits).select(a.alias("a"), b.alias("b")))
    crowded = shared.where(F.col("size") > PAIRED_POSTING).select("bits").distinct()
    bits = F.col("bits")
    if max_bits == 2:
        near = F.array(bits, *(bits.bitwiseXOR(F.lit(_signed(1 << i))) for i in range(64)))
        variants = crowded.select("bits", F.explode(near).alias("value"), F.lit(0).alias("cleared"))
    else:
        near = F.array(*(F.struct(bits.bitwiseAND(F.lit(_signed(~(1 << i)))).alias("value"), F.lit(i).alias("cleared"))
                         for i in range(64)))
        variants = crowded.select("bits", F.explode(near).alias("near")).select("bits", "near.*")
    first = variants.groupBy("value", "cleared").agg(F.min("bits").alias("low"), F.count("*").alias("size"))
    stars = variants.join(first.where("size > 1"), ["value", "cleared"]).where("bits <> low")
    return pairs.unionByName(stars.select(F.col("bits").alias("a"), F.col("low").alias("b"))).distinct()


def _signed(value: int) -> int:
    return (value + 2 ** 63) % 2 ** 64 - 2 ** 63


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``max_bits`` is 1 or 2. Returns one row per input row: the id column, ``bits`` and
    ``component_id``, the smallest id in the group (null only if no row of the group has
    an id). Empty and null texts have the fingerprint 0 and are linked like any other.
    Other columns are left out.
    """
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2")
    spark = docs.sparkSession
    rows = cut_lineage(spark, fingerprints(docs, shingle_words, id_col, text_col).toDF("id", "bits"), "fingerprints")
    distinct = rows.groupBy("bits").agg(F.min("id").alias("first"))
    nodes = connected_components(links(distinct.select("bits"), max_bits))
    rooted = distinct.join(nodes, distinct["bits"] == nodes["node"], "left").select(
        "bits", "first", F.coalesce("root", "bits").alias("root"))
    # Written, so that the join can split a very large component.
    smallest = cut_lineage(spark, rooted.groupBy("root").agg(F.min("first").alias("component_id")), "components")
    classes = rooted.join(smallest, "root").select("bits", "component_id")
    return rows.join(classes, "bits").select(F.col("id").alias(id_col), "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """Keep, of each group of near duplicates, the rows with the smallest id.

    Ids are expected to be unique; rows that share an id stay or go together, and rows
    without an id stay. All columns are kept.
    """
    groups = near_duplicates(docs, shingle_words, max_bits, id_col, text_col)
    dropped = groups.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(id_col) == F.col("component_id")).alias("stays")).where("not stays").select("id")
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(dropped, F.col("row")[id_col] == F.col("id"), "left_anti").select("row.*")
