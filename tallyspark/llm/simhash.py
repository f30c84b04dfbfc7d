"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.graph import components
from tallyspark.llm.rows import ROW
from tallyspark.llm.words import release_batches
from tallyspark.session import materialize

BITS = 64
HASH_SEED = 42
# Fingerprints with equal leading segments that are compared pair by pair; larger groups
# are split by all choices of differing bits instead, which grows with the group only.
PAIRED_GROUP = 256
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Majority of the bits of all shingle hashes; 0 for a text without words.

    Words are runs of non-space characters with A-Z in lower case. A text with fewer
    words than a shingle is one shingle.
    """
    spelled = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not spelled:
        return 0
    joined = b" ".join(spelled)
    ends = np.cumsum(np.fromiter(map(len, spelled), np.int64, len(spelled)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    size = min(shingle_words, len(spelled))
    spans = zip(starts[: len(spelled) - size + 1].tolist(), (ends[size - 1 :] - 1).tolist())
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in spans), "<u8")
    for first in range(0, len(hashes), 1 << 16):
        part = hashes[first : first + (1 << 16)].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.arrow_udf("long")
    def of_batch(texts: pa.Array) -> pa.Array:
        release_batches()
        found = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
        return pa.array(found.view(np.int64))

    return of_batch(text)


def _segments(max_bits: int) -> list[int]:
    """Masks of 4 segments per allowed bit, which lie in a ring."""
    borders = [BITS * k // (4 * max_bits) for k in range(4 * max_bits + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(borders, borders[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def ring_keys(max_bits: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Bits that two fingerprints must share, and budgets of the chain these bits open.

    With 4 segments per allowed bit, some chain of consecutive segments differs by at most
    a quarter bit per segment up to each of its segments. So its first 3 segments are
    equal, and of the next 4 at most one differs, which leaves one half of them equal.
    """
    segments = _segments(max_bits)
    count, keys = len(segments), []
    for first in range(count):
        ring = [segments[(first + k) % count] for k in range(count)]
        budgets = [(sum(ring[:length]), length * max_bits // count) for length in range(1, count + 1)]
        halves = [ring[3:5], ring[5:7]] if count > 4 else [[]]
        keys.extend((sum(ring[:3]) + sum(half), budgets) for half in halves)
    return keys


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """All pairs of different fingerprints with at most ``max_bits`` differing bits.

    ``prints`` has one column of different numbers; the result has columns a < b.
    """
    keys = ring_keys(max_bits)
    print_ = F.col(prints.columns[0])
    slots = F.array(*(F.struct(F.lit(k).alias("slot"), print_.bitwiseAND(F.lit(_signed(mask))).alias("key")) for k, (mask, _) in enumerate(keys)))
    keyed = prints.select(print_.alias("print"), F.inline(slots))
    groups = keyed.groupBy("slot", "key").agg(F.count("*").alias("prints")).where("prints > 1")
    members = materialize(keyed.join(groups, ["slot", "key"]), "near-groups")

    small = members.where(F.col("prints") <= PAIRED_GROUP).drop("prints")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for slot, (_, budgets) in enumerate(keys):
        chain = F.lit(True)
        for mask, budget in budgets:
            chain = chain & (F.bit_count(differing.bitwiseAND(F.lit(_signed(mask)))) <= budget)
        within = within | ((F.col("slot") == slot) & chain)
    paired = small.withColumnRenamed("print", "a").join(small.withColumnRenamed("print", "b"), ["slot", "key"])
    paired = paired.where(F.col("a") < F.col("b")).where(within)

    large = members.where(F.col("prints") > PAIRED_GROUP)
    free = [[1 << bit for bit in range(BITS) if not mask >> bit & 1] for mask, _ in keys]
    choices = [[_signed(sum(bits)) for bits in combinations(bits, max_bits)] for bits in free]
    masks = large.sparkSession.createDataFrame(list(enumerate(choices)), "slot int, masks array<long>")
    split = large.join(F.broadcast(masks), "slot").select("slot", "print", F.explode("masks").alias("mask"))
    split = split.withColumn("rest", F.col("print").bitwiseAND(F.bitwise_not("mask")))
    same = ["slot", "mask", "rest"]
    alike = split.withColumnRenamed("print", "a").join(split.withColumnRenamed("print", "b"), same).where(F.col("a") < F.col("b"))

    pairs = paired.select("a", "b").union(alike.select("a", "b")).distinct()
    return pairs.where(F.bit_count(differing) <= max_bits)


def near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_bits: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    row_col: str | None = None,
) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns one row per document: doc_id, fingerprint (16 hex digits), component_id (the
    smallest id of the group), kept (true for one document of each group: the one with
    the smallest id), and ROW, the row's number, taken from ``row_col`` if that is given. Null
    texts count as empty and link like any other; a null id only names a group that has
    no other; of rows that share the smallest id, one is kept. Other columns are ignored.
    """
    row = (F.col(row_col) if row_col else F.monotonically_increasing_id()).alias(ROW)
    prints = fingerprints(F.col(text_col).cast("string"), shingle_words).alias("print")
    texts = materialize(documents.select(F.col(id_col).alias("doc_id"), row, prints), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", ROW)
    classes = materialize(texts.groupBy("print").agg(F.min(order).alias("first")), "fingerprint-classes")
    linked = components(near_links(classes.select("print"), max_bits)) if max_bits else None
    if linked is not None:
        rooted = classes.join(linked.withColumnRenamed("node", "print"), "print", "left")
        rooted = materialize(rooted.select("print", F.coalesce("root", "print").alias("root"), "first"), "rooted")
        firsts = materialize(rooted.groupBy("root").agg(F.min("first").alias("first")), "group-firsts")
        classes = materialize(rooted.drop("first").join(firsts, "root").drop("root"), "fingerprint-groups")
    return texts.join(classes, "print").select(
        "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), (F.col(ROW) == F.col(f"first.{ROW}")).alias("kept"), ROW,
    )
