"""Where jobs write: the cluster's shared checkpoint folder.

Jobs that write tables, checkpoints or commit logs put them under the
folder named by ``spark.checkpoint.dir``, which on a cluster is shared
storage visible to every executor. Where that isn't set they go to the
session's warehouse folder, which is shared as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir``, or else the warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (configured or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name`` under the shared folder."""
    return f"{shared_dir(spark)}/marketlens/{name}-{uuid.uuid4().hex[:12]}"


def write_table(df, path: str):
    """Write ``df`` as parquet at a new ``path`` and return the table read back.

    The write fails if ``path`` exists: nothing already there is replaced.
    Reading the written files cuts the lineage, so later steps neither
    recompute the plan nor depend on executors that produced it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(spark: SparkSession, df, name: str):
    """Write a small derived table once under a fresh run folder and read it back.

    For results that a job uses several times (a daily series, a monthly
    report): later steps read the files instead of recomputing the plan
    behind them, and the lineage ends at the shared folder.
    """
    return write_table(df, f"{new_run_dir(spark, name)}/{name}")
