"""Where a job keeps the files it writes: tables, checkpoints, schemas, models.

Everything lives below the cluster's shared checkpoint folder, read from the
session (``spark.checkpoint.dir``), so that a lost executor or a restarted
driver finds it again. A folder is set up only when none is configured and
Spark runs in local mode, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="churnwise-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder for one run of one job."""
    return f"{shared_root(spark)}/churnwise/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once to shared storage for whatever reads them many times."""
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give ``DataFrame.checkpoint`` and iterative ML a folder to cut lineage in."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/churnwise/rdd-checkpoints")


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds anything that a reader would see; errors of the storage are raised."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return storage.exists(folder) and any(
        not entry.getPath().getName().startswith(("_", ".")) for entry in storage.listStatus(folder))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a folder holds a write that Spark has finished."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def local_path(uri: str) -> str:
    """A ``file:`` URI as a plain path; other schemes are returned unchanged."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    return uri
