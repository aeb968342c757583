"""Running counts over tables that arrive as a stream of files.

A source table is read with Structured Streaming's file source, a bounded
number of files per micro-batch. Counts are kept in Spark's state store
with no watermark, so a row arriving months after its day still updates
that day: late rows are never dropped, and the state holds one row per key
(one per status, day or word), not per input row.

Each micro-batch emits the keys it changed with their new totals
(``update`` mode). ``foreachBatch`` writes them, tagged with the epoch, to a
new attempt folder under ``updates/<epoch>`` and then records the attempt
in ``_epochs``. A micro-batch re-run after a failure has the same epoch,
input offsets and state, so any committed attempt of an epoch holds the
same rows; readers take the first. With the checkpoint's offset log this
makes the job exactly-once across restarts without overwriting anything.
The current table is, per key, the total from the latest epoch that
touched it (:func:`current_counts`). :func:`compact` folds many epochs into
one snapshot so that reading the table does not grow with the stream's age.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.plans.commits import attempt_path, commit, committed_locations
from marketlens.sources.tables import table_path


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, files_per_batch: int | None = None, name_filter: str | None = None
) -> DataFrame:
    """A streaming DataFrame over the parquet files landing in folder ``path``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    return reader.parquet(path)


def stream_table(
    spark: SparkSession, root: str, name: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the table ``name`` under ``root``, whether it is a folder of part files or one file."""
    path = table_path(root, name)
    files = spark.read.parquet(path).inputFiles()
    single_file = len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet")
    if single_file:
        return read_stream(spark, root, schema, files_per_batch, name_filter=f"{name}.parquet")
    return read_stream(spark, path, schema, files_per_batch)


def running_counts(stream: DataFrame, keys: Sequence, measure: str) -> DataFrame:
    """Streaming count of rows per key (columns or named expressions)."""
    return stream.groupBy(*keys).agg(F.count(F.lit(1)).alias(measure))


def _epoch_writer(target: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        folder = attempt_path(f"{target}/updates/{epoch_id}")
        batch.withColumn("epoch", F.lit(epoch_id).cast("long")).write.parquet(folder)
        commit(batch.sparkSession, f"{target}/_epochs", str(epoch_id), location=folder)

    return write


def run_available(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, timeout_seconds: int | None = None) -> None:
    """Hand everything available now to ``write``, in micro-batches, then stop.

    Re-running with the same ``checkpoint`` resumes after the last committed
    micro-batch and only reads files that arrived since.
    """
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination(timeout_seconds)
    if query.isActive:
        query.stop()
        raise TimeoutError(f"stream with checkpoint {checkpoint} did not finish in {timeout_seconds} s")


def run_to_table(counts: DataFrame, target: str, checkpoint: str, timeout_seconds: int | None = None) -> T.StructType:
    """Write the changed counts of everything available now; returns the schema of the counts."""
    run_available(counts, _epoch_writer(target), checkpoint, timeout_seconds)
    return counts.schema


def current_counts(
    spark: SparkSession, target: str, keys: Sequence[str], measure: str, schema: T.StructType | None = None
) -> DataFrame:
    """The running table: per key, the total written by the latest epoch.

    Reads the latest committed snapshot (see :func:`compact`) and only the
    epochs committed after it. ``schema`` (keys and measure) gives the empty
    table's columns when nothing has been committed yet.
    """
    rows = _latest_rows(spark, target)
    if rows is None:
        if schema is None:
            raise ValueError(f"no committed epochs under {target}")
        return spark.createDataFrame([], schema)
    return rows.groupBy(*keys).agg(F.max_by(measure, "epoch").alias(measure))


def _latest_rows(spark: SparkSession, target: str) -> DataFrame | None:
    snapshots = {int(e): f for e, f in committed_locations(spark, f"{target}/_snapshots").items()}
    since = max(snapshots) if snapshots else -1
    epochs = committed_locations(spark, f"{target}/_epochs")
    folders = [f for e, f in sorted(epochs.items(), key=lambda kv: int(kv[0])) if int(e) > since]
    if snapshots:
        folders.insert(0, snapshots[since])
    return spark.read.parquet(*folders) if folders else None


def pending_epochs(spark: SparkSession, target: str) -> int:
    """Committed epochs not yet folded into a snapshot."""
    snapshots = [int(e) for e in committed_locations(spark, f"{target}/_snapshots")]
    since = max(snapshots) if snapshots else -1
    return sum(1 for e in committed_locations(spark, f"{target}/_epochs") if int(e) > since)


def compact(spark: SparkSession, target: str, keys: Sequence[str], measure: str, min_epochs: int = 50) -> bool:
    """Fold the committed epochs into a snapshot once ``min_epochs`` have piled up.

    The snapshot is the current table, tagged with the last epoch it covers,
    written to a new folder and committed; earlier epoch folders are no
    longer read (and are left in place). Returns whether it compacted.
    """
    if pending_epochs(spark, target) < min_epochs:
        return False
    last = max(int(e) for e in committed_locations(spark, f"{target}/_epochs"))
    current = current_counts(spark, target, keys, measure).withColumn("epoch", F.lit(last).cast("long"))
    folder = attempt_path(f"{target}/snapshots/{last}")
    current.write.parquet(folder)
    commit(spark, f"{target}/_snapshots", str(last), location=folder)
    return True
