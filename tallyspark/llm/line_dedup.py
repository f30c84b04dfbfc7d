"""Removing lines that many sites share, such as menus, licences and banners."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import ROW, number_rows
from tallyspark.session import materialize

SKETCH_BITS = 10
# Three standard errors of a sketch with 2^SKETCH_BITS registers.
SKETCH_ERROR = 3 * 1.04 / 2 ** (SKETCH_BITS / 2)


def shared_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines that occur on at least ``min_sites`` different sites.

    ``lines`` has key0, key1 and site. One sketch of sites per line, merged on the way,
    decides the clear cases; lines near the threshold are counted exactly.
    """
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    spread = materialize(lines.groupBy("key0", "key1").agg(sites.alias("sites")).where(F.col("sites") > 1), "line-spread")
    margin = max(1.0, min_sites * SKETCH_ERROR)
    clear = spread.where(F.col("sites") > min_sites + margin).select("key0", "key1")
    near = spread.where(F.col("sites").between(min_sites - margin, min_sites + margin)).select("key0", "key1")
    exact = lines.join(near, ["key0", "key1"], "left_semi").select("key0", "key1", "site").distinct()
    exact = exact.groupBy("key0", "key1").count().where(F.col("count") >= min_sites).select("key0", "key1")
    return materialize(clear.union(exact), "shared-lines")


def remove_shared_lines(
    documents: DataFrame, min_sites: int = 5, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source"
) -> DataFrame:
    """Take lines that occur on at least ``min_sites`` sites out of every document.

    Returns per document: doc_id, text without these lines, lines, removed_lines. Lines
    are compared without white space at their ends, blank lines always stay, a null site
    counts for no line, a null text stays null with 0 lines, and each repeated row is
    treated on its own. Other columns are ignored.
    """
    texts = number_rows(documents.select(
        F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"), F.col(site_col).cast("string").alias("site")
    ))
    line = F.regexp_replace("line", r"^\s+|\s+$", "")
    lines = texts.select(ROW, "site", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    lines = lines.select(ROW, "site", "place", (line == "").alias("blank"), *(F.xxhash64(F.lit(k), line).alias(f"key{k}") for k in range(2)))
    lines = materialize(lines, "lines")
    shared = shared_lines(lines.where("not blank and site is not null").select("key0", "key1", "site"), min_sites)

    found = lines.join(shared.withColumn("shared", F.lit(True)), ["key0", "key1"], "left")
    keep = F.coalesce("blank", F.lit(False)) | F.col("shared").isNull()
    in_order = F.sort_array(F.collect_list(F.struct("place", keep.alias("keep"))))
    marks = found.groupBy(ROW).agg(F.transform(in_order, lambda line: line["keep"]).alias("keep"))
    cleaned = F.array_join(F.filter(F.split("text", "\n"), lambda _, place: F.get("keep", place)), "\n")
    return texts.join(marks, ROW, "left").select(
        "doc_id",
        cleaned.alias("text"),
        F.coalesce(F.size("keep"), F.lit(0)).alias("lines"),
        F.coalesce(F.size(F.filter("keep", lambda kept: ~kept)), F.lit(0)).alias("removed_lines"),
    )
