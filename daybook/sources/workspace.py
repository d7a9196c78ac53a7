"""Where jobs keep the tables they write.

Landed tables, histories and streaming checkpoints go under the shared folder
that the cluster names in ``spark.checkpoint.dir``; executors on any node can
reach it, so a lost executor never takes a table with it. Each call of
:func:`new_workspace` takes a fresh sub-folder, so runs never clash.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder that every executor shares"
        )
    return root.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of ``purpose``."""
    return f"{shared_root(spark)}/daybook/{purpose}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the cluster's file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def stage(df: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Writes ``df`` once as a table in a fresh shared folder and reads it back.

    Used for intermediates that several branches of one plan read: each
    branch then scans the staged copy instead of recomputing it, and the
    lineage stops here, so a lost executor recomputes from the copy. The
    folder is taken under ``root`` when given, else under the shared root.
    """
    spark = df.sparkSession
    base = f"{root.rstrip('/')}/{uuid.uuid4().hex}" if root else new_workspace(spark, "staged")
    path = f"{base}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
