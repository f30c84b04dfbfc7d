"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Adaptive execution re-plans joins at runtime:
# a join side that turns out small is broadcast (the size check), skewed
# shuffle partitions such as the one holding the largest account are split,
# and small shuffle partitions are coalesced.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tallyspark",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the library's settings.

    On a cluster leave ``master`` unset and size ``shuffle_partitions`` so a
    shuffle partition holds roughly 128 MB (about 2x the executor cores is a
    floor); adaptive execution coalesces what turns out smaller.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def workspace(spark: SparkSession) -> str:
    """The shared folder for staged tables and job outputs.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``), so
    every executor can read what another wrote, and it survives the loss of
    an executor. In local mode, where there is one machine, it may be unset,
    and the SQL warehouse folder is used.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = spark.conf.get("spark.sql.warehouse.dir")
    return folder.rstrip("/") + "/tallyspark"


def stage_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the workspace for one staged intermediate."""
    return f"{workspace(spark)}/stage/{name}-{uuid.uuid4().hex[:12]}"


def send_small_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Let Spark hand about ``megabytes`` of rows at a time to Python, for tables with long texts.

    Both sides hold a whole batch in memory, and a longer row is a batch of its own. The
    setting stays with the session, as jobs run later than they are defined; it changes no result.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", f"{megabytes}m")


def write_unsorted(spark: SparkSession) -> None:
    """Let a task that writes to several partition folders keep up to 100 files open.

    It then needn't sort its rows by folder first, which holds or spills all of them. The
    setting stays with the session; it changes no result.
    """
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "100")


def deal_out(rows: DataFrame, *keys: str, most: int = 500_000, count: int | None = None) -> DataFrame:
    """Bring rows of the same keys together in tasks of about ``most`` rows, however many rows there are.

    ``count`` is the number of rows, if it is known already.
    """
    parts = (rows.count() if count is None else count) // most + 1
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys) if parts > usual else rows.repartition(*keys)


# Folders that materialize() made inside each open discard_staged() block.
_open_blocks: list[list[str]] = []


@contextmanager
def discard_staged(spark: SparkSession) -> Iterator[list[str]]:
    """Delete what ``materialize`` stages inside the block when the block ends.

    The block gets the list of these folders, and may add others that the same run wrote. For
    jobs that write their result inside the block; nothing that is still to be computed may
    read the staged tables afterwards.
    """
    _open_blocks.append([])
    try:
        yield _open_blocks[-1]
    finally:
        for folder in _open_blocks.pop():
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df, name: str, compression: str | None = None):
    """Write ``df`` as Parquet to a fresh staging folder and read it back.

    Cuts the lineage of a plan that several later steps read, so each of them
    scans the staged files instead of recomputing joins; the files live in
    the shared workspace, so losing an executor does not lose them.
    ``compression`` replaces the session's Parquet codec for these files.
    """
    spark = df.sparkSession
    path = stage_path(spark, name)
    if _open_blocks:
        _open_blocks[-1].append(path)
    df.write.mode("overwrite").parquet(path, compression=compression)
    return spark.read.parquet(path)
