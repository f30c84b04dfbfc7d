"""Exact duplicates by naming blocks.

Every text is cut into fixed-size blocks. All different blocks are sorted and named by
integers, and then, level by level, all different pairs of adjacent names. After as many
levels as it takes, each text has a single name, and two texts have the same name if and
only if they are equal. Whole texts never meet in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.rows import ROW
from tallyspark.session import materialize

BLOCK_CHARS = 4096


def _blocks(text: Column) -> Column:
    """The text in blocks; a short or empty text is one block."""
    cut = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0))
    return F.when(F.length(text) <= BLOCK_CHARS, F.array(text)).otherwise(cut)


def _keys(block: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(seed + k), block).alias(f"key{k}") for k in range(2)]


def _name_blocks(texts: DataFrame) -> tuple[DataFrame, int]:
    """Names of all different blocks under short keys, and the seed of the keys.

    The keys stand for the blocks when rows look up their names, so that texts are moved
    only once. A seed under which two different blocks share a key is given up.
    """
    different = texts.select(F.explode(_blocks(F.col("text"))).alias("block")).distinct()
    named = different.sortWithinPartitions("block").withColumn("name", F.monotonically_increasing_id())
    seed = 0
    while True:
        names = materialize(named.select(*_keys(F.col("block"), seed), "name"), "block-names")
        if names.groupBy("key0", "key1").count().where("count > 1").isEmpty():
            return names, seed
        seed += 2


def name_texts(texts: DataFrame) -> DataFrame:
    """Add ``level`` and ``name``, which are equal for equal texts alone.

    ``texts`` has ``text`` without nulls and, if its rows are numbered, ROW; the result has
    its other columns and ROW.
    """
    names, seed = _name_blocks(texts)
    keys = F.transform(_blocks(F.col("text")), lambda block: F.struct(*_keys(block, seed)))
    numbered = texts if ROW in texts.columns else texts.withColumn(ROW, F.monotonically_increasing_id())
    rest = [c for c in numbered.columns if c != "text"]
    rows = materialize(numbered.select(*rest, keys.alias("keys")), "block-keys")

    parts = rows.select(ROW, F.size("keys").alias("left"), F.posexplode("keys").alias("place", "key"))
    parts = parts.select(ROW, "left", "place", "key.*").join(names, ["key0", "key1"])
    parts = materialize(parts.select(ROW, "left", "place", "name"), "named-blocks")
    levels, done = 0, [parts.where("left = 1").select(ROW, F.lit(0).alias("level"), "name")]
    longest = parts.agg(F.max("left")).first()[0] or 1
    while longest > 1:
        half = F.floor(F.col("place") / 2).cast("int")
        name_at = [F.max(F.when(F.col("place") % 2 == k, F.col("name"))) for k in range(2)]
        pairs = parts.where("left > 1").groupBy(ROW, F.ceil(F.col("left") / 2).cast("int").alias("left"), half.alias("place"))
        pairs = pairs.agg(name_at[0].alias("first"), F.coalesce(name_at[1], F.lit(-1)).alias("second"))
        different = pairs.select("first", "second").distinct().sortWithinPartitions("first", "second")
        names = materialize(different.withColumn("name", F.monotonically_increasing_id()), "pair-names")
        parts = materialize(pairs.join(names, ["first", "second"]).select(ROW, "left", "place", "name"), "named-pairs")
        levels, longest = levels + 1, -(-longest // 2)
        done.append(parts.where("left = 1").select(ROW, F.lit(levels).alias("level"), "name"))
    return rows.drop("keys").join(reduce(DataFrame.union, done), ROW)


def exact_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", row_col: str | None = None) -> DataFrame:
    """Find documents with identical texts; the one with the largest id stays.

    Returns one row per document: doc_id, keep_id (the id that stays), group_size, kept,
    text_sha256, and ROW, the row's number, taken from ``row_col`` if that is given. Null texts
    count as empty; a null id is smaller than any other; of rows that share the largest id
    and the text, one stays. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    own = [F.col(row_col).alias(ROW)] if row_col else []
    texts = documents.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.sha2(text, 256).alias("text_sha256"), *own)
    named = materialize(name_texts(texts), "text-names")
    last = F.max(F.struct("doc_id", ROW)).alias("last")
    groups = materialize(named.groupBy("level", "name").agg(last, F.count("*").alias("group_size")), "text-groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("last.doc_id").alias("keep_id"), "group_size",
        (F.col(ROW) == F.col(f"last.{ROW}")).alias("kept"), "text_sha256", ROW,
    )
