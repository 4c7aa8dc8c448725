"""An exactly-once keyed sink for streaming aggregates, made of plain Parquet.

Each micro-batch's updated rows are written to ``sink/batch_id=N``, replacing
that folder if the batch is replayed after a failure, so a restart from the
checkpoint neither loses nor repeats rows. The current table is the newest row
of each key across batches, read with a partial aggregate (no single task holds
a key's history).

Every so many batches, a writer that knows the keys also stores the current table
as a snapshot under ``sink/_snapshots``. Readers take the newest complete one and
the batches after it, so the cost of a late batch does not grow with the age of the
stream. Batches that a snapshot covers are kept; they may be archived.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SNAPSHOT_EVERY = 20

# The newest version of every key outgrows the executors' heap, so the state lies on their disks, unless the session
# sets another store. A checkpoint keeps the store that it began with.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
}


def batch_writer(
    sink: str, keys: Sequence[str] = (), schema: str = "", snapshot_every: int = SNAPSHOT_EVERY
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch idempotently under ``sink``.

    With ``keys`` and the ``schema`` of the rows, every ``snapshot_every``-th batch is followed by a snapshot.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
        if keys and (batch_id + 1) % snapshot_every == 0:
            spark = batch.sparkSession
            # A replayed batch has the same rows, so a complete snapshot stays; half of one is replaced.
            if batch_id not in _snapshots(spark, sink):
                table = current(spark, sink, keys, schema, before_batch=batch_id + 1)
                table.write.mode("overwrite").parquet(_snapshot_path(sink, batch_id))

    return write


def _snapshot_path(sink: str, batch_id: int) -> str:
    return f"{sink.rstrip('/')}/_snapshots/upto={batch_id}"


def _snapshots(spark: SparkSession, sink: str) -> list[int]:
    """The last batches of the complete snapshots."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{sink.rstrip('/')}/_snapshots/upto=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [int(status.getPath().getParent().getName().partition("=")[2]) for status in found or []]


def batch_bytes(spark: SparkSession, folder: str, batches: int) -> int:
    """Bytes per batch with which a run over all files in ``folder`` takes about ``batches`` batches.

    Each batch also reads what earlier ones have left, so the number of batches must not grow with the files.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    size = sum(files.getContentSummary(found.getPath()).getLength() for found in files.globStatus(path) or [])
    return max(1, -(-size // batches))


def run_available(
    updates: DataFrame,
    checkpoint: str,
    sink: str | None = None,
    output_mode: str = "update",
    name: str | None = None,
    each_batch: Callable[[DataFrame, int], None] | None = None,
) -> None:
    """Process everything available in the source, then stop (restartable).

    Each batch goes to ``each_batch`` when given, else to ``batch_writer(sink)``.
    """
    spark = updates.sparkSession
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None:
        for key, value in STATE_STORE.items():
            spark.conf.set(key, value)
    handler = each_batch or batch_writer(sink)
    writer = updates.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    ).foreachBatch(handler).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()


def current(
    spark: SparkSession,
    sink: str,
    keys: Sequence[str],
    schema: str,
    before_batch: int | None = None,
) -> DataFrame:
    """The newest row of every key across the sink's batches.

    Rows whose ``deleted`` column is true are tombstones: the key is absent.
    ``before_batch`` reads only earlier batches (used while writing a batch, so
    a replayed batch sees exactly what it saw the first time).
    """
    if not exists(spark, sink):
        return spark.createDataFrame([], schema).drop("deleted")
    rows = spark.read.schema(f"{schema}, batch_id bigint").parquet(sink)
    if before_batch is not None:
        rows = rows.filter(F.col("batch_id") < before_batch)
    covered = [n for n in _snapshots(spark, sink) if before_batch is None or n < before_batch]
    if covered:
        snapshot = spark.read.schema(schema).parquet(_snapshot_path(sink, max(covered)))
        rows = rows.filter(F.col("batch_id") > max(covered)).unionByName(
            snapshot.withColumn("batch_id", F.lit(max(covered)).cast("bigint"))
        )
    values = [c for c in rows.columns if c not in (*keys, "batch_id")]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_v")
    out = rows.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
    if "deleted" in values:
        out = out.filter(~F.coalesce(F.col("deleted"), F.lit(False))).drop("deleted")
    return out


def exists(spark: SparkSession, sink: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(sink)
    return bool(path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path))
