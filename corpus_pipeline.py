"""Prepares a table of documents for training: filtered, deduplicated, mixed and tokenized.

``run(spark, data_dir)`` reads ``documents`` and ``labels`` from the folder and applies the
stages one after the other. Each stage's result is written to the shared folder, so a lost
executor never sends the work back to the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sieve.llm import bpe, exact_dedup, mixing, queries, simhash, toxicity
from sieve.session import cut_lineage, load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out the documents that the classifier, fitted on ``labels``, calls toxic."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, data_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents towards the target shares of sources and languages."""
    return mixing.mix(docs, queries.MIX, topic=mixing.text_topic).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    path = queries.tokenizer_file(queries.BYTE_TOKENIZER)
    return bpe.decode(bpe.encode(docs, path), path)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_duplicates),
    ("mixing sources", mix_sources),
    ("BPE tokens", tokenize),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
