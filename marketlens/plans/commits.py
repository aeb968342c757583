"""A small durable commit log for jobs that write in batches.

A batch is written to a new attempt folder of its own (never over earlier
files), then a one-row marker naming that folder is written under the log.
Readers and restarts trust only batches with a marker, and read only the
attempt folder the marker names. A stop before the marker leaves an
orphan attempt folder that nothing reads; the retry writes a new one.
Nothing is ever deleted or overwritten, and everything lives under the
job's target folder on shared storage, so a restarted driver or a lost
executor sees the same log.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

_MARKER = T.StructType(
    [
        T.StructField("batch", T.StringType()),
        T.StructField("detail", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("committed_at", T.StringType()),
    ]
)


def attempt_path(base: str) -> str:
    """A new, unique folder under ``base`` for one attempt at writing a batch."""
    return f"{base}/attempt-{uuid.uuid4().hex}"


def _markers(spark: SparkSession, log: str):
    try:
        return (
            spark.read.schema(_MARKER)
            .option("recursiveFileLookup", "true")
            .parquet(log)
            .orderBy("committed_at")
            .collect()
        )
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def committed(spark: SparkSession, log: str) -> dict[str, str]:
    """Batch id -> detail of every committed batch (empty when nothing is committed)."""
    out: dict[str, str] = {}
    for r in _markers(spark, log):
        out.setdefault(r["batch"], r["detail"])
    return out


def committed_locations(spark: SparkSession, log: str) -> dict[str, str]:
    """Batch id -> folder holding its data; the first commit of a batch wins."""
    out: dict[str, str] = {}
    for r in _markers(spark, log):
        out.setdefault(r["batch"], r["location"])
    return out


def commit(spark: SparkSession, log: str, batch: str, detail: str = "", location: str = "") -> None:
    """Record ``batch`` (its data in ``location``) as committed, in a marker file of its own."""
    values = zip(_MARKER.names, (batch, detail, location, datetime.now(timezone.utc).isoformat()))
    marker = spark.range(0, 1, 1, 1).select(*[F.lit(value).alias(name) for name, value in values])
    marker.write.mode("errorifexists").parquet(attempt_path(f"{log}/{batch}"))


def commit_all(spark: SparkSession, log: str, details: dict[str, str], location: str) -> None:
    """Record several batches, written together to ``location``, in one marker file: all of them or none."""
    stamp = datetime.now(timezone.utc).isoformat()
    rows = [(batch, detail, location, stamp) for batch, detail in details.items()]
    spark.createDataFrame(rows, _MARKER).coalesce(1).write.mode("errorifexists").parquet(attempt_path(f"{log}/together"))


def commits(spark: SparkSession, log: str) -> list:
    """Every marker (batch, detail, location, committed_at), oldest first."""
    return _markers(spark, log)
