"""Object listing, typed ingestion, CSV publishing and cataloguing of the report.

Paths are Hadoop filesystem URIs (``file:``, ``hdfs:``, ``s3a:``), so the same
calls read and write local folders, HDFS or object stores.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyspark.operators.prepare import nan_to_null_all
from tallyspark.session import stage_path
from tallyspark.sources import tables

# Objects of a listing that are held in memory at once.
LISTED_AT_ONCE = 100_000

# Formats the report can be published in.
SUPPORTED_FORMATS = ("csv",)

# CSV settings under which every string survives a round trip: quotes are
# escaped by doubling and surrounding spaces are kept. A null is written as
# an empty field and an empty string as a quoted empty field; the reader's
# null marker is a character that never appears in the data, so an unquoted
# empty field reads as null while a quoted one stays an empty string.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}

READ_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
    "nullValue": "\u0000",
    "emptyValue": "",
    "multiLine": "true",
    "mode": "FAILFAST",
}


class UnsupportedFormatError(ValueError):
    """The requested output format is not supported."""


def check_format(file_format: str) -> str:
    """Return the format in lower case, or raise before any job starts."""
    fmt = (file_format or "").lower()
    if fmt not in SUPPORTED_FORMATS:
        raise UnsupportedFormatError(
            f"format {file_format!r} is not supported; use one of {', '.join(SUPPORTED_FORMATS)}"
        )
    return fmt


def list_objects(spark: SparkSession, root: str) -> DataFrame:
    """Every object under ``root``, recursively, with its size and modification time.

    Nothing is filtered: empty objects and names starting with ``_`` or ``.``
    are listed too. The file system pages through the listing; no object is
    opened. The listing is staged block by block, so its length is not bound
    by memory; only the files it is staged in are left out of it.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    found = path.getFileSystem(conf).listFiles(path, True)
    staged = stage_path(spark, "objects")
    own_name = f"/{staged.rsplit('/', 1)[-1]}/"

    def objects() -> Iterator[tuple[str, int, int]]:
        while found.hasNext():
            status = found.next()
            name = status.getPath().toString()
            if own_name not in name:
                yield name, status.getLen(), status.getModificationTime()

    listed, schema = objects(), "path string, size long, modified long"
    block = list(islice(listed, LISTED_AT_ONCE))
    while True:
        spark.createDataFrame(block, schema).coalesce(1).write.mode("append").parquet(staged)
        block = list(islice(listed, LISTED_AT_ONCE))
        if not block:
            break
    return spark.read.schema(schema).parquet(staged).withColumn("modified", F.timestamp_millis("modified"))


def ingest(
    spark: SparkSession,
    source: str,
    target: str,
    table: str = "salesdata",
    schema: StructType | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Read raw rows under a declared schema, turn NaN into null and write a typed table.

    The stored columns are checked against the required ones first, so a
    missing column fails, naming it, before anything is read or written. The
    target is replaced.
    """
    schema = schema or tables.SCHEMAS[table]
    if source_format == "parquet":
        stored = spark.read.parquet(source).columns
    else:
        stored = spark.read.format(source_format).option("header", "true").load(source).columns
    tables.check_columns(table, stored)
    raw = spark.read.schema(schema).parquet(source) if source_format == "parquet" else read_csv(spark, source, schema)
    nan_to_null_all(raw).write.mode("overwrite").parquet(target)
    return spark.read.schema(schema).parquet(target)


def write_csv(df: DataFrame, path: str, file_format: str = "csv", single_file: bool = False, compression: str | None = None) -> str:
    """Write ``df`` as CSV with a header row to ``path``, replacing what was there.

    The format is checked before any job starts. By default each task writes
    its own part file; ``single_file`` funnels the rows through one task,
    which is only sensible for small outputs. ``compression`` (``gzip``, say) packs each
    file; Spark reads packed files like plain ones.
    """
    check_format(file_format)
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path, compression=compression)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read CSV with a header row; without a schema, types are inferred.

    A schema's columns are found by their name in the header, in any order;
    one that the header lacks is null.
    """
    reader = spark.read.options(**READ_CSV_OPTIONS)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    text = reader.csv(path)
    return text.select(*[
        (F.col(f"`{f.name}`") if f.name in text.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def publish(
    df: DataFrame, target: str, key: str, file_format: str = "csv", single_file: bool = False, compression: str | None = None
) -> str:
    """Write the report to ``<target>/<key>.<format>``, replacing the previous run's output."""
    fmt = check_format(file_format)
    return write_csv(df, f"{target.rstrip('/')}/{key}.{fmt}", fmt, single_file, compression)


def register(spark: SparkSession, name: str, path: str, file_format: str = "csv") -> DataFrame:
    """Catalogue published files as a named table whose schema is discovered from the files.

    An earlier registration under the same name is replaced; dropping it
    leaves the files in place, since the table only points at them.
    """
    fmt = check_format(file_format)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    options = {k: v for k, v in READ_CSV_OPTIONS.items() if k != "mode"}
    spark.catalog.createTable(name, path=path, source=fmt, inferSchema="true", **options)
    return spark.table(name)


def query(spark: SparkSession, sql: str) -> DataFrame:
    """Run analyst SQL over catalogued tables."""
    return spark.sql(sql)
