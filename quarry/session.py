"""Session helpers: where jobs may put intermediate and scratch output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate output: ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. A
    session without it uses a folder inside the SQL warehouse, which is
    shared storage as well; a machine-local temporary folder is never used.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            configured = f"{warehouse}/_checkpoints"
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, label: str) -> str:
    """A new, unused location under the checkpoint root for one job's output."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex}"


def fresh_name(label: str) -> str:
    """A new catalog table name that no earlier run has taken."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Have the file system remove ``path``, a folder that this run has just
    made, when the application ends."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(location)


def remove_now(spark: SparkSession, path: str) -> None:
    """Remove ``path``, a folder that this run has made and no longer needs."""
    location = spark._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    For a compact intermediate that several branches of one plan read: the
    source is scanned once instead of once per branch, and the lineage is
    cut, so a lost executor only costs re-reading files in shared storage.
    The files are removed when the application ends.
    """
    spark = df.sparkSession
    path = fresh_path(spark, label)
    df.write.parquet(path)
    remove_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
