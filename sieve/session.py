"""Session helpers: the shared work folder and table loading.

Jobs that write intermediate tables, models or exports put them under the
folder the cluster names in ``spark.checkpoint.dir``. That folder is shared by
all executors, so anything written there survives the loss of an executor.
Only when no such folder is configured (a local run) does the library make
one of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, set up locally when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf_dir = sc.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return sc.getCheckpointDir() or conf_dir
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="sieve-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def new_path(spark: SparkSession, name: str) -> str:
    """A fresh, never reused path under the shared folder for one output."""
    base = shared_dir(spark)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "sieve", f"{name}-{uuid.uuid4().hex[:12]}")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``name`` from the folder ``data_dir``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the file system Spark reads it from."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(jpath))


def cut_lineage(spark: SparkSession, df: DataFrame, name: str,
                partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used where one intermediate result feeds several outputs, so it is
    computed once and a lost executor does not recompute the whole plan.
    The table is read back with the schema it was written with.
    """
    path = new_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
