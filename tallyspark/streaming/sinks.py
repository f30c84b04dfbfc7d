"""Micro-batch writers that keep Parquet tables current and survive restarts.

Each writer is a ``foreachBatch`` function that writes the folder ``batch=<id>`` of its
table and nothing else. The stream's checkpoint records which extract files a batch took,
so a batch that runs again after a failure replaces its own folder and changes nothing
else. Tables are read with a declared schema: a folder without any file is an empty table.

* ``append_latest`` keeps the versions of each key; ``read_latest`` resolves them, from
  the newest snapshot on, and ``write_snapshot`` folds the batches up to now into one.
* ``append_unseen`` appends rows whose key was never stored. Copies of a row share its
  extract month, so a batch is only compared with the months that it holds.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyspark.session import deal_out, write_unsorted
from tallyspark.sources import tables

BATCH = "batch"
MONTH = "extract_month"
_LAYOUT = [StructField(BATCH, LongType()), StructField(MONTH, StringType())]


def extract_month() -> Column:
    """Month (YYYYMM) of the extract that delivered a row, ``unknown`` if its name has none."""
    month = F.regexp_extract("source_file", r"extracts/(\d{6})", 1)
    return F.when(month != "", month).otherwise("unknown")


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the one greatest in ``order`` (compared column by column).

    Each task compares a bounded number of rows, as it has to sort them. Rows tied on
    ``order`` must be identical for the result to be deterministic.
    """
    rest = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*rest), F.struct(*order)).alias("__best")
    return deal_out(df, *keys).groupBy(*keys).agg(best).select(*keys, "__best.*").select(*df.columns)


def stored(spark: SparkSession, data: str) -> DataFrame:
    """Everything a sink has written under ``data``, with the batch and extract month."""
    schema = StructType(tables.SALES_SCHEMA.fields + _LAYOUT)
    return spark.read.schema(schema).parquet(data) if path_exists(spark, data) else spark.createDataFrame([], schema)


def read_or_empty(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """The Parquet table under ``folder``, or an empty one if nothing was written yet."""
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def batch_ids(spark: SparkSession, folder: str, marker: str = "_SUCCESS") -> list[int]:
    """Ids of the complete ``batch=<id>`` folders under ``folder`` (those holding ``marker``)."""
    if not path_exists(spark, folder):
        return []
    fs, root = filesystem(spark, folder)
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(f"{BATCH}=") and fs.exists(status.getPath().suffix(f"/{marker}")):
            ids.append(int(name.split("=", 1)[1]))
    return ids


def append_latest(data: str, keys: Sequence[str], order: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each batch's latest version of every key."""

    def run(batch: DataFrame, batch_id: int) -> None:
        latest_per_key(batch, keys, order).write.mode("overwrite").parquet(f"{data}/{BATCH}={batch_id}")

    return run


def read_latest(spark: SparkSession, data: str, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The latest version of each key over all batches, whatever order they arrived in."""
    snapshots = f"{data}_snapshots"
    newest = max(batch_ids(spark, snapshots), default=-1)
    rows = stored(spark, data).where(F.col(BATCH) > newest).drop(BATCH, MONTH)
    if newest >= 0:
        rows = rows.union(spark.read.schema(tables.SALES_SCHEMA).parquet(f"{snapshots}/{BATCH}={newest}"))
    return latest_per_key(rows, keys, order)


def write_snapshot(spark: SparkSession, data: str, keys: Sequence[str], order: Sequence[str], after: int) -> None:
    """Fold all batches into a new snapshot once ``after`` of them have come since the last."""
    batches, snapshots = batch_ids(spark, data), f"{data}_snapshots"
    newest = max(batch_ids(spark, snapshots), default=-1)
    if sum(b > newest for b in batches) >= after:
        read_latest(spark, data, keys, order).write.mode("overwrite").parquet(f"{snapshots}/{BATCH}={max(batches)}")


def append_unseen(
    data: str, keys: Sequence[str] | None, on_new: Callable[[DataFrame, int], None] | None = None
) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending rows whose key is not yet in ``data``.

    Rows are de-duplicated within the batch, then anti-joined with the same extract
    months of earlier batches. With ``keys`` None every delivered row is appended (a raw
    history). ``on_new`` receives the appended rows (read back from the batch's folder)
    and the batch id, for downstream tables that must count each row once.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{data}/{BATCH}={batch_id}"
        if keys is None:
            batch.write.mode("overwrite").parquet(folder, compression="zstd")
        else:
            incoming = batch.withColumn(MONTH, extract_month())
            months = dict(map(tuple, incoming.groupBy(MONTH).count().collect()))  # one per calendar month at most
            earlier = stored(spark, data).where((F.col(BATCH) < batch_id) & F.col(MONTH).isin(list(months)))
            unseen = deal_out(incoming, *keys, count=sum(months.values())).dropDuplicates(list(keys)).join(earlier.select(*keys), list(keys), "left_anti")
            write_unsorted(spark)
            unseen.write.mode("overwrite").partitionBy(MONTH).parquet(folder)
        if on_new is not None:
            on_new(stored(spark, data).where(F.col(BATCH) == batch_id).drop(BATCH), batch_id)

    return run


def run_until_caught_up(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, name: str) -> None:
    """Process every file available now in micro-batches, then stop.

    Called again later with the same checkpoint, it resumes with the files
    that arrived since; a stop in the middle re-runs the unfinished batch.
    """
    query = (
        stream.writeStream.queryName(name)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
