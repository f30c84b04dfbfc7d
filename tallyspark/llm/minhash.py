"""MinHash fingerprints of documents, and near duplicates by them.

A text is the set of its shingles of five words. Every hash function of a family keeps the
smallest value it gives to any shingle; the share of functions whose smallest values agree
for two texts estimates how alike their sets are. Windows that reach over an end of the
text are shingles too, so texts of few words can be alike as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import words
from tallyspark.llm.graph import components
from tallyspark.llm.rows import ROW, number_rows
from tallyspark.session import materialize

SHINGLE_WORDS = 5
HASHES = 128
# Two texts that are 0.8 alike agree in all hashes of some band with a chance of 99.8 %.
BAND_HASHES, BANDS = 6, 21
# Pairs whose fingerprints agree less are not compared word by word. An estimate from 128
# hashes is that much too low for texts that are 0.8 alike less than once in a million times.
ESTIMATE_MARGIN = 0.2

_FAMILY = np.random.default_rng(5).integers(0, 2**64, (2, HASHES), np.uint64)
_FACTOR, _SHIFT = _FAMILY[0] | np.uint64(1), _FAMILY[1]
_STEP, _SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_NO_WORD = np.uint64(0x5851F42D4C957F2D)
_BLOCK = 1 << 16


def shingle_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every shingle of the texts of a slice, and where each text starts.

    Four empty words stand before and after each text, so n words give n + 4 shingles.
    """
    starts, hashes = [], []
    borders = [0]
    while borders[-1] < len(data):  # a very long text is hashed in runs that end at white space
        end = min(borders[-1] + words.SLICE_BYTES, len(data))
        while end < len(data) and words.BYTE_CLASS[data[end]] != words.SPACE:
            end += 1
        borders.append(end)
    for first, end in zip(borders, borders[1:]):
        inside = offsets[(offsets > first) & (offsets < end)] - first
        at, length = words.spaced_words(data[first:end], np.concatenate([[0], inside, [end - first]]))
        hashes.append(words.hash_words(words.LOWER[data[first:end]], at, length))
        starts.append(at + first)
    starts = np.concatenate([*starts, np.zeros(0, np.int64)])
    texts = len(offsets) - 1
    before = np.searchsorted(starts, offsets[:-1])
    edge = SHINGLE_WORDS - 1
    padded = np.full(len(starts) + edge * (texts + 1), _NO_WORD)
    of_text = np.searchsorted(before, np.arange(len(starts)), "right")
    padded[np.arange(len(starts)) + edge * of_text] = np.concatenate([*hashes, np.zeros(0, np.uint64)])
    found = padded[: len(padded) - edge].copy()
    for k in range(1, SHINGLE_WORDS):
        found *= _STEP
        found += padded[k : len(padded) - edge + k]
    found ^= found >> np.uint64(31)
    found *= _SPREAD
    return found, before + edge * np.arange(texts)


def signatures(shingles: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of every hash function, one row per text."""
    least = np.full((HASHES, len(firsts)), np.uint64(2**64 - 1))
    ends = np.append(firsts[1:], len(shingles))
    room = np.empty(_BLOCK, np.uint64)
    for at in range(0, len(shingles), _BLOCK):
        block = shingles[at : at + _BLOCK]
        rows = slice(np.searchsorted(ends, at, "right"), np.searchsorted(firsts, at + len(block)))
        cuts = np.maximum(firsts[rows] - at, 0)
        values = room[: len(block)]
        for k in range(HASHES):
            np.multiply(block, _FACTOR[k], out=values)
            values += _SHIFT[k]
            np.minimum(least[k, rows], np.minimum.reduceat(values, cuts), out=least[k, rows])
    return ((least * _SPREAD) >> np.uint64(48)).astype(">u2").T


def fingerprints(text: Column) -> Column:
    """The fingerprint of each text as bytes, two per hash function. Null counts as empty."""

    @F.arrow_udf("binary")
    def of_batch(texts: pa.Array) -> pa.Array:
        found = []
        for _, data, offsets in words.text_slices(texts):
            found.extend(row.tobytes() for row in signatures(*shingle_hashes(data, offsets)))
        return pa.array(found, pa.binary())

    return of_batch(text.cast("string"))


def likeness(one: Column, other: Column) -> Column:
    """The share of equal hashes of two fingerprints, which estimates how many of the
    shingles of both texts they have in common; null if a fingerprint is missing."""

    @F.arrow_udf("double")
    def of_batch(a: pa.Array, b: pa.Array) -> pa.Array:
        pairs = zip(a.to_pylist(), b.to_pylist())
        return pa.array([None if x is None or y is None else _agreement(x, y) for x, y in pairs], pa.float64())

    return of_batch(one, other)


def _agreement(one: bytes, other: bytes) -> float:
    return float(np.mean(np.frombuffer(one, "<u2") == np.frombuffer(other, "<u2")))


def jaccard(one: str, other: str) -> float:
    """The exact share of common shingles of two texts."""
    sets = []
    for text in (one, other):
        data = np.frombuffer(text.encode(), np.uint8)
        sets.append(np.unique(shingle_hashes(data, np.array([0, len(data)]))[0]))
    common = len(np.intersect1d(*sets, assume_unique=True))
    return common / (len(sets[0]) + len(sets[1]) - common)


def _alike(pairs: DataFrame, prints: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Of pairs (a, b) of text keys, those whose texts share ``least`` of their shingles.

    Only pairs that the fingerprints don't rule out are compared by their texts.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [jaccard(a.as_py(), b.as_py()) >= least for a, b in zip(batch["text_a"], batch["text_b"])]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    both = pairs.join(prints.toDF("a", "print_a"), "a").join(prints.toDF("b", "print_b"), "b")
    both = both.where(likeness(F.col("print_a"), F.col("print_b")) >= least - ESTIMATE_MARGIN).select("a", "b")
    joined = both.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def near_duplicates(documents: DataFrame, least: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents that share at least ``least`` of their shingles, directly or through others.

    Returns one row per document: doc_id and group_id, the smallest id of its group. Null
    texts count as empty, and texts without words are alike; a null id only names a group
    that has no other; repeated rows are separate documents. Other columns are ignored.

    Fingerprints that agree in a band put texts in a group. Each text of a group is compared
    with the group's first one, which joins nearly all of a group of copies. Only texts
    outside the largest part that results are then compared with the others, so the work
    grows with a group, not with its square, unless its texts are really different.
    """
    rows = number_rows(documents.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")))
    digest = F.sha2("text", 256).alias("digest")
    classes = materialize(rows.groupBy(digest).agg(F.min(ROW).alias("a")), "text-classes")
    texts = rows.join(classes.select(F.col("a").alias(ROW)), ROW, "left_semi").select(F.col(ROW).alias("a"), "text")
    prints = materialize(texts.select("a", fingerprints(F.col("text")).alias("print")), "fingerprints")
    width = 2 * BAND_HASHES
    keys = [F.struct(F.lit(k).alias("band"), F.substring("print", 1 + k * width, width).alias("key")) for k in range(BANDS)]
    bands = prints.select(F.col("a").alias("b"), F.inline(F.array(*keys)))
    firsts = bands.groupBy("band", "key").agg(F.min("b").alias("a"), F.count("*").alias("size")).where("size > 1").drop("size")
    members = materialize(bands.join(firsts.select("band", "key"), ["band", "key"], "left_semi"), "band-members")
    pairs = firsts.join(members, ["band", "key"]).where("a <> b")
    links = materialize(_alike(pairs, prints, texts, least), "links-to-first")

    part = components(links).withColumnRenamed("node", "b")
    placed = materialize(members.join(part, "b", "left").withColumn("root", F.coalesce("root", "b")), "placed")
    sizes = placed.groupBy("band", "key", "root").agg(F.count("*").alias("size"))
    largest = sizes.groupBy("band", "key").agg(F.max(F.struct("size", "root"))["root"].alias("largest"), F.count("*").alias("parts"))
    outside = placed.join(largest.where("parts > 1"), ["band", "key"]).where("root <> largest")
    outside = outside.select("band", "key", F.col("b").alias("a"), F.col("root").alias("root_a"))
    pairs = outside.join(placed, ["band", "key"]).where("root <> root_a")
    links = materialize(links.union(_alike(pairs, prints, texts, least)), "near-links")

    named = rows.select("doc_id", ROW, digest).join(classes, "digest")
    named = named.join(components(links).toDF("a", "root"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    named = materialize(named.select("doc_id", "root"), "near-rows")
    return named.join(named.groupBy("root").agg(F.min("doc_id").alias("group_id")), "root").select("doc_id", "group_id")
