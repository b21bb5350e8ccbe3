"""Screening URL checks as they arrive, with a blocklist that learns between micro-batches.

Checks land as Parquet files in a folder. Each micro-batch is screened like
the batch job: a URL on the list (the base list plus everything the model
flagged in *earlier* micro-batches) is malicious from the blocklist, other
URLs are scored by the model, and the batch's new positives are appended to
the list under the batch's own name.

Fault tolerance: progress lives in the checkpoint folder; each batch writes
its verdicts and its additions with overwrite to folders named by batch id,
so a batch replayed after a failure replaces its own output instead of
adding to it, and reads only additions of batches before it.

Redelivered checks (same ``check_id``) are answered once, however late they
come. A redelivery carries the ``received_at`` of its first delivery, so
verdicts are kept by the day of arrival and a batch looks for earlier answers
only on the days that it holds checks of. What it reads does not grow with
the age of the stream. Every ``MERGE_EVERY`` batches the additions to the list
are merged into one table, so their number of files stays small too.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sieve.operators import screening as S
from sieve.operators.urls import entries_asked_for, utc_day
from sieve.session import exists

CHECK_SCHEMA = "check_id bigint, checked_at timestamp, received_at timestamp, url string"
VERDICT_SCHEMA = ("check_id bigint, url string, verdict string, source string, probability double, "
                  "arrived date, batch string")
#: Batches after which the additions to the blocklist are merged.
MERGE_EVERY = 50


def batch_name(batch_id: int) -> str:
    """Zero-padded batch id, so names sort as the batches ran."""
    return f"{batch_id:012d}"


def start_url_screen(spark: SparkSession, source_dir: str, store: S.BlocklistStore, model: PipelineModel,
                     output_dir: str, checkpoint_dir: str, max_files_per_trigger: int = 1,
                     available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Start the screening stream over the Parquet files in ``source_dir``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running, starting a micro-batch every ``interval``.
    Verdicts go to ``output_dir/arrived=<day>/batch=<id>``. A check that is delivered again, in the same
    batch or any later one, is answered once, however late its first delivery was.
    """
    checks = (
        spark.readStream.schema(CHECK_SCHEMA)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(source_dir)
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        name = batch_name(batch_id)
        listed = entries_asked_for(store.read(before=name, writer="stream"), batch)
        batch = batch.where("check_id IS NOT NULL").withColumn("arrived", utc_day(F.col("received_at")))
        days = [r["arrived"] for r in batch.select("arrived").distinct().collect()]
        batch = batch.dropDuplicates(["check_id"])
        if exists(session, output_dir):
            answered = read_verdicts(session, output_dir, days).where(F.col("batch") < name).select("check_id")
            batch = batch.join(answered, "check_id", "left_anti")
        (S.screen(batch, listed, model, keep=("arrived",)).withColumn("batch", F.lit(name))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrived", "batch").parquet(output_dir))
        own = read_verdicts(session, output_dir, days).where(F.col("batch") == name)
        store.append(S.new_positives(own), part=name, writer="stream")
        if batch_id % MERGE_EVERY == MERGE_EVERY - 1:
            store.merge(name, writer="stream")

    writer = checks.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def read_verdicts(spark: SparkSession, output_dir: str, days: list | None = None) -> DataFrame:
    """The verdicts written so far (one row per check), or only those of checks that arrived on ``days``."""
    verdicts = spark.read.schema(VERDICT_SCHEMA).parquet(output_dir)
    return verdicts if days is None else verdicts.where(F.col("arrived").isin(days))
