"""Screening URL requests: blocklist first, then the model, and a growing blocklist.

The blocklist is a table made of a read-only base (the curated list) and an
additions folder that this engine appends to. Each append is its own set of
Parquet files, so a reader sees either all of an append or none of it, and
an addition is never written twice for the same batch.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.operators import model as ML
from sieve.operators import urls as UR
from sieve.session import exists


class BlocklistStore:
    """A blocklist made of base tables and an append-only additions folder.

    ``additions`` holds a folder for each writer and in it one for each append
    (``writer=<name>/part=<name>``), so an append can be redone (same names,
    overwrite) without duplicating rows, and no writer replaces another's.
    ``merge`` gathers a writer's appends in one table beside that folder, which
    readers then use in their place.
    """

    def __init__(self, spark: SparkSession, base: list[str], additions: str):
        self.spark = spark
        self.base = list(base)
        self.additions = additions
        self.merged = additions.rstrip("/") + "-merged"

    def read(self, before: str | None = None, writer: str = "batch") -> DataFrame:
        """All listed rows; with ``before``, of ``writer``'s own additions only the parts that sort before it."""
        base = UR.read_blocklist(self.spark, *self.base)
        if not exists(self.spark, self.additions):
            return base
        adds = self._parts()
        if before is not None:
            adds = adds.where((F.col("writer") != F.lit(writer)) | (F.col("part") < F.lit(before)))
        for own, upto in self._merges(before, writer).items():
            base = base.unionByName(self._gathered(own, upto))
            adds = adds.where((F.col("writer") != F.lit(own)) | (F.col("part") > F.lit(upto)))
        return base.unionByName(adds.select("url", "listed_at"))

    def _parts(self) -> DataFrame:
        """All appends. Part names are text (batch numbers zero-padded, ISO days), compared as text."""
        return self.spark.read.schema("url string, listed_at timestamp, writer string, part string").parquet(self.additions)

    def _gathered(self, writer: str, upto: str) -> DataFrame:
        """One merge of a writer's appends."""
        return self.spark.read.schema("url string, listed_at timestamp").parquet(
            os.path.join(self.merged, f"writer={writer}", f"upto={upto}"))

    def _merges(self, before: str | None, writer: str) -> dict[str, str]:
        """For each writer, the last part of the latest merge that a reader may use."""
        if not exists(self.spark, self.merged):
            return {}
        found = self.spark.read.schema("url string, writer string, upto string").parquet(self.merged)
        if before is not None:
            found = found.where((F.col("writer") != F.lit(writer)) | (F.col("upto") < F.lit(before)))
        return {r["writer"]: r["upto"] for r in found.groupBy("writer").agg(F.max("upto").alias("upto")).collect()}

    def merge(self, upto: str, writer: str = "batch") -> None:
        """Gather all that ``writer`` has added up to the part ``upto`` in one table, each url once."""
        own = self._parts().where((F.col("writer") == F.lit(writer)) & (F.col("part") <= F.lit(upto)))
        earlier = self._merges(upto, writer).get(writer)
        rows = own.select("url", "listed_at")
        if earlier:
            rows = own.where(F.col("part") > F.lit(earlier)).select("url", "listed_at").unionByName(self._gathered(writer, earlier))
        rows.groupBy("url").agg(F.min("listed_at").alias("listed_at")).write.mode("overwrite").parquet(
            os.path.join(self.merged, f"writer={writer}", f"upto={upto}"))

    def added(self, writer: str) -> DataFrame:
        """What one writer has added: url, listed_at and part."""
        return self.spark.read.schema("url string, listed_at timestamp, part string").parquet(
            os.path.join(self.additions, f"writer={writer}"))

    def append(self, urls: DataFrame, part: str, listed_at=None, writer: str = "batch") -> None:
        """Write ``urls`` (column url) as the addition named ``part``, replacing any earlier try of it."""
        stamp = F.current_timestamp() if listed_at is None else F.lit(listed_at).cast("timestamp")
        out = urls.select(F.col("url").cast("string"), stamp.alias("listed_at"))
        out.write.mode("overwrite").parquet(os.path.join(self.additions, f"writer={writer}", f"part={part}"))


def screen(checks: DataFrame, blocklist: DataFrame, model: PipelineModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Verdict per check: listed → malicious from the blocklist; unparsable → invalid; else the model.

    Output: check_id, url, verdict, source, probability and the columns ``keep`` of
    ``checks``. The model sees the URL as written (serving form).
    """
    marked = UR.mark_listed(checks, blocklist)
    scored = ML.score(model, marked, normalize=False)
    verdict = (
        F.when(F.col("listed"), F.lit("malicious"))
        .when(F.col("probability").isNull(), F.lit("invalid"))
        .when(F.col("prediction") == 1, F.lit("malicious"))
        .otherwise(F.lit("benign"))
    )
    source = (
        F.when(F.col("listed"), F.lit("blocklist"))
        .when(F.col("probability").isNull(), F.lit(None).cast("string"))
        .otherwise(F.lit("model"))
    )
    return scored.select(
        "check_id", "url", verdict.alias("verdict"), source.alias("source"),
        F.when(~F.col("listed"), F.col("probability")).alias("probability"), *keep,
    )


def new_positives(screened: DataFrame, blocklist: DataFrame | None = None) -> DataFrame:
    """Distinct model-positive URLs that are not on the blocklist.

    The model judges only URLs that are not on the list they were screened against, so that list
    is not read again; ``blocklist`` is for comparing with another one.
    """
    pos = screened.where((F.col("verdict") == "malicious") & (F.col("source") == "model")).select("url").distinct()
    return pos if blocklist is None else pos.join(UR.listed_urls(blocklist).select("url"), "url", "left_anti")

