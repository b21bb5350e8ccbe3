"""Jobs over the corpus tables: each takes ``(spark, data_dir)`` and returns a DataFrame.

Each one runs an operator of this package over a whole table and reduces its output to
columns that are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.llm import (bpe, credentials, exact_dedup, hmm, html_text, licenses, mixing, neighbours, simhash,
                       token_files, toxicity)
from sieve.session import load, new_path

BYTE_TOKENIZER, WORD_TOKENIZER = "byte_bpe_50k.json", "word_bpe_49k.json"

#: Sources and languages move a fifth of the way towards equal shares; topics keep theirs.
MIX = {"source": 0.8, "lang": 0.8, "topic": 1.0}


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of its group of equal texts stays."""
    return exact_dedup.copy_groups(load(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as seekable token-id files, read them back and locate every document."""
    manifest = token_files.write_token_files(load(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENIZER),
                                             new_path(spark, "token-ids"))
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near duplicates it is in."""
    groups = simhash.near_duplicates(load(spark, data_dir, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode it again, and return digests of the ids and of the text."""
    path = tokenizer_file(BYTE_TOKENIZER)
    decoded = bpe.decode(bpe.encode(load(spark, data_dir, "documents"), path), path)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Fit on the labelled documents outside the held-out fifth."""
    labels = load(spark, data_dir, "labels").select(F.col("doc_id").alias("labelled"), "toxic")
    docs = load(spark, data_dir, "documents").select("doc_id", "text").where(~held_out(5, 0))
    return toxicity.fit(docs.join(labels, F.col("doc_id") == F.col("labelled")))


def held_out(parts: int, remainder: int) -> Column:
    """Whether a document is held out of training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == remainder, F.lit(False))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of them is held out of training."""
    scores = toxicity.score(load(spark, data_dir, "documents"), toxicity_model(spark, data_dir))
    return scores.select("doc_id", held_out(5, 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log probability by a hidden Markov model and by word frequencies."""
    scores = hmm.score(load(spark, data_dir, "documents"), ~held_out(7, 2))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings to every hundredth one."""
    found = neighbours.nearest(load(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return html_text.extract_text(load(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that carries a known licence notice, with the licence."""
    return licenses.find_licenses(load(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents sampled so that sources, languages and topics meet their target shares."""
    mixed = mixing.mix(load(spark, data_dir, "documents"), MIX, topic=mixing.text_topic)
    return mixed.select("row.doc_id", "row.source", "row.lang", "tokens", "probability")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: how many of each form there are, and where all of them stand."""
    found = credentials.find_secrets(load(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, credentials.KINDS))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: names[s["kind"]] == kind)).cast("long").alias(f"n_{kind}")

    by_form = F.filter("spans", lambda s: names[s["kind"]] != "credential")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(by_form), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count("credential"))
