"""Bursts of URL checks for one host, kept up to date while the checks stream in.

A burst is a run of one host's checks without a pause longer than ``GAP``. A phishing
campaign shows as a burst for a host that was quiet before.

Checks are filed in slots as long as the gap: all checks of a host in one slot belong to
one burst, however many they are. Bursts are then chained from one row per slot, at most
48 a day for a host, so a host with very many checks costs no more than others.

The state is a table in the shared folder, partitioned by the day of the checks. Each
micro-batch adds its checks to their days and renews the slots of just these days. So a
check counts however late it comes, and a batch reads only the days it touches. Both
writes replace what an earlier try of the same batch wrote, so nothing is lost or counted
twice after a restart.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sieve.functions import url as U
from sieve.operators.rows import keep_where
from sieve.operators.urls import utc_day
from sieve.streaming.screen import CHECK_SCHEMA, batch_name

#: Longest pause within a burst, in microseconds: 30 minutes.
GAP = 30 * 60 * 1_000_000

HOSTED_SCHEMA = "check_id bigint, checked_at timestamp, url string, host string, day date, batch string"
SLOT_SCHEMA = "host string, slot bigint, url string, first timestamp, last timestamp, n bigint, day date"


def hosted_checks(checks: DataFrame) -> DataFrame:
    """The checks whose URL has a host, with ``host`` and the UTC ``day`` they were asked on."""
    rows = U.with_host(checks.select("check_id", "checked_at", "url"), "url")
    return keep_where(rows, F.col("host") != "").withColumn("day", utc_day(F.col("checked_at")))


def slots(checks: DataFrame) -> DataFrame:
    """Per host, slot and URL: the first and last check and their number; repeated checks count once."""
    slot = F.floor(F.unix_micros("checked_at") / F.lit(GAP))
    return checks.dropDuplicates(["check_id"]).groupBy("host", slot.alias("slot"), "url", "day").agg(
        F.min("checked_at").alias("first"), F.max("checked_at").alias("last"), F.count("*").alias("n"))


def chain(visits: DataFrame) -> DataFrame:
    """The bursts that follow from all slots: ``host``, ``started_at``, ``ended_at``, ``n_checks`` and ``n_urls``."""
    by_slot = visits.groupBy("host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("host").orderBy("slot")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begins = F.when(pause.isNull() | (pause > GAP), F.col("first"))
    started = by_slot.withColumn("_begins", begins).select(
        "host", "slot", F.last("_begins", ignorenulls=True).over(order).alias("started_at"))
    per_url = visits.join(started, ["host", "slot"]).groupBy("host", "started_at", "url").agg(
        F.max("last").alias("last"), F.sum("n").alias("n"))
    return per_url.groupBy("host", "started_at").agg(
        F.max("last").alias("ended_at"), F.sum("n").alias("n_checks"), F.count("*").alias("n_urls"))


def start_burst_watch(spark: SparkSession, source: str, state_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int = 1, available_now: bool = True,
                      interval: str = "1 minute") -> StreamingQuery:
    """Follow the Parquet files in ``source`` and keep the state in ``state_dir`` current; see ``read_bursts``.

    With ``available_now`` the query takes in what has landed and stops; otherwise it
    keeps running, with a micro-batch every ``interval``.
    """
    seen, filed = os.path.join(state_dir, "checks"), os.path.join(state_dir, "slots")

    def process(batch: DataFrame, batch_id: int) -> None:
        session, name = batch.sparkSession, batch_name(batch_id)
        own = hosted_checks(batch).withColumn("batch", F.lit(name))
        _replace(own, seen, "day", "batch")
        stored = session.read.schema(HOSTED_SCHEMA).parquet(seen)
        days = [r["day"] for r in own.select("day").distinct().collect()]
        if days:
            _replace(slots(stored.where(F.col("day").isin(days))), filed, "day")

    checks = spark.readStream.schema(CHECK_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source)
    writer = checks.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def _replace(rows: DataFrame, folder: str, *by: str) -> None:
    """Write the partitions that ``rows`` has, in place of what they held; others stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(folder)


def read_bursts(spark: SparkSession, state_dir: str, since: str | None = None) -> DataFrame:
    """The bursts of all checks taken in so far; with ``since`` (a date), only of checks asked from that day on."""
    visits = spark.read.schema(SLOT_SCHEMA).parquet(os.path.join(state_dir, "slots"))
    return chain(visits if since is None else visits.where(F.col("day") >= F.lit(since).cast("date")))
