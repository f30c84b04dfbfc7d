"""Grouping spelling variants: words that are one edit apart.

Two words are one edit apart if their common prefix and common suffix together reach the
length of the longer word less one. Words that may be are brought together by the letters
that such a pair must share, laid out as matrices of code points, and compared tile by tile.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.words import LOWER
from tallyspark.session import materialize

# A pair's shorter word is cut into so many parts, of which all but one are shared.
PARTS = 4
# Entries that one task compares at a time, and entries with the same letters from which
# on a group is dealt out to several tasks.
BUCKET, LARGE_GROUP = 16_384, 8_192
TILE, TILE_CELLS = 16, 1 << 22
# Characters searched for words at once, and different words counted before they are sent on.
RUN_CHARS, COUNTED_WORDS = 1 << 20, 200_000
_WORD, _OTHER = re.compile("[A-Za-zÀ-ÿ]+"), re.compile("[^A-Za-zÀ-ÿ]")
_ASCII_LOWER = LOWER.tobytes()


def count_words(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """How often each word (run of Latin letters, A-Z in lower case) occurs: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch["text"]:
                text = (value.as_py() or "").encode().translate(_ASCII_LOWER).decode()
                at = 0
                while at < len(text):
                    border = _OTHER.search(text, at + RUN_CHARS)
                    end = border.start() if border else len(text)
                    seen.update(_WORD.findall(text, at, end))
                    at = end
                if len(seen) > COUNTED_WORDS:
                    yield _counts(seen)
                    seen.clear()
        yield _counts(seen)

    texts = documents.select(F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _counts(seen: Counter[str]) -> pa.RecordBatch:
    return pa.record_batch([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["word", "n"])


def shared_letters(words: DataFrame, least_length: int) -> DataFrame:
    """Every word with the letters it shares with any word one edit away: size, part, key.

    ``size`` is the length of the pair's shorter word. The edit lies in one of its parts;
    what comes before and after that part is the same in both words.
    """
    sizes = F.explode(F.array(F.length("word") - 1, F.length("word"))).alias("size")
    parts = words.select("word", "n", sizes).where(F.col("size") >= least_length)
    start, end = (F.floor((F.col("part") + k) * F.col("size") / PARTS).cast("int") for k in range(2))
    parts = parts.select("*", F.explode(F.array(*map(F.lit, range(PARTS)))).alias("part"))
    after = F.col("size") - end
    suffix = F.col("word").substr(F.length("word") - after + 1, after)
    return parts.withColumn("key", F.concat(F.col("word").substr(F.lit(1), start), suffix))


def _spelled(words: list[str], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words from the left and from the right, padded with zeros."""
    both = []
    for spelled in (words, [w[::-1] for w in words]):
        both.append(np.array(spelled, f"U{width}").view(np.uint32).reshape(len(words), width))
    return both[0], both[1]


def _common(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Length of the common beginning of each row of ``one`` and each row of ``other``."""
    width = one.shape[-1]
    length = np.zeros((*one.shape[:2], other.shape[1]), np.int32)
    same = np.ones(length.shape, bool)
    for k in range(width):
        letter = one[:, :, None, k]
        same &= (letter == other[:, None, :, k]) & (letter > 0)
        length += same
        if not same.any():
            break
    return length


def one_edit_pairs(words: list[str], size: int, part: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs of words of the same group that are one edit apart.

    ``group`` is in order. The rows are cut into tiles, and each tile is compared with
    itself and with those after it that its last group reaches. A pair is only reported
    in the part where its edit begins, as it may share the letters around others too.
    """
    width = size + 1
    tile = max(1, min(TILE, int((TILE_CELLS / width) ** 0.5)))
    count = -(-len(words) // tile)
    room = count * tile
    spare = room - len(words)
    left, right = (np.pad(m, ((0, spare), (0, 0))).reshape(count, tile, width) for m in _spelled(words, width))
    lengths = np.pad(np.fromiter(map(len, words), np.int32, len(words)), (0, spare)).reshape(count, tile)
    groups = np.pad(group, (0, spare), constant_values=-1).reshape(count, tile)
    parts = np.pad(part, (0, spare)).reshape(count, tile)
    firsts, lasts = groups[:, 0], np.maximum.accumulate(groups.max(axis=1))
    found, step, batch = [], 0, max(1, TILE_CELLS // (tile * tile))
    rows = np.arange(count)
    while len(rows):
        for at in range(0, len(rows), batch):
            a = rows[at : at + batch]
            b = a + step
            before = _common(left[a], left[b])
            longer = np.maximum(lengths[a][:, :, None], lengths[b][:, None, :])
            shorter = np.minimum(lengths[a][:, :, None], lengths[b][:, None, :])
            near = (groups[a][:, :, None] == groups[b][:, None, :]) & (shorter == size)
            here = parts[a][:, :, None]
            near &= (before >= here * size // PARTS) & ((before < (here + 1) * size // PARTS) | (here == PARTS - 1))
            near &= before + _common(right[a], right[b]) >= longer - 1
            if step == 0:
                near &= np.arange(tile)[:, None] < np.arange(tile)
            k, i, j = np.nonzero(near)
            found.append((a[k] * tile + i, b[k] * tile + j))
        step += 1
        rows = rows[rows + step < count]
        rows = rows[lasts[rows] == firsts[rows + step]]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def _compare(table: pa.Table) -> pa.Table:
    """One-edit pairs of a bucket of entries, in both directions."""
    entries = table.sort_by([(c, "ascending") for c in ("size", "part", "key", "low", "high")]).combine_chunks()
    names = ["size", "part", "key", "low", "high"]
    change = np.zeros(len(entries), bool)
    for name in names:
        values = entries[name].combine_chunks()
        change[1:] |= pa.compute.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
    group, size = np.cumsum(change), entries["size"].to_numpy()
    part, share, low, high = (entries[c].to_numpy() for c in ("part", "share", "low", "high"))
    spelled, borders = entries["word"].to_pylist(), np.flatnonzero(np.diff(size, prepend=-1, append=-1))
    ones, others = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for a, b in zip(borders, borders[1:]):
        one, other = one_edit_pairs(spelled[a:b], int(size[a]), part[a:b], group[a:b])
        one, other = one + a, other + a
        mine = (low[one] == high[one]) | (share[one] != share[other])
        ones += [one[mine], other[mine]]
        others += [other[mine], one[mine]]
    ones, others = np.concatenate(ones), np.concatenate(others)
    pairs = [entries["word"].take(ones), entries["n"].take(ones), entries["word"].take(others), entries["n"].take(others)]
    return pa.table(pairs, ["word", "n", "near", "near_n"])


def near_words(words: DataFrame, least_length: int = 5) -> DataFrame:
    """All ordered pairs of different words one edit apart: word, n, near, near_n.

    ``words`` has different words and their counts n. A group that shares its letters with
    very many others is dealt out in shares, and each pair of shares is compared by itself.
    """
    entries = materialize(shared_letters(words, least_length), "shared-letters")
    group = ["size", "part", "key"]
    sizes = entries.groupBy(*group).agg(F.count("*").alias("entries")).where("entries > 1")
    placed = entries.join(sizes, group)
    shares = F.ceil(F.col("entries") / LARGE_GROUP).cast("int")
    placed = placed.withColumn("share", F.pmod(F.xxhash64("word"), shares).cast("int"))
    placed = placed.select("*", F.explode(F.sequence(F.lit(0), shares - 1)).alias("other"))
    placed = placed.withColumns({"low": F.least("share", "other"), "high": F.greatest("share", "other")}).drop("other", "entries")
    buckets = entries.count() // BUCKET + 1
    bucket = F.pmod(F.xxhash64(*group, "low", "high"), F.lit(buckets)).alias("bucket")
    return placed.groupBy(bucket).applyInArrow(lambda t: _compare(t), "word string, n long, near string, near_n long")


def spelling_variants(
    documents: DataFrame, least_length: int = 5, least_count: int = 3, times: int = 2, text_col: str = "text"
) -> DataFrame:
    """Name the usual form of every word of a corpus.

    A word's form is the most frequent word one edit away (of equally frequent ones the
    first in code-point order), if that is at least ``times`` as frequent; else null.
    ``root`` follows forms to the last one. Returns word, form, root, n, n_near (words one
    edit away) and form_n for all words of at least ``least_length`` letters that occur
    ``least_count`` times or more. Null and empty texts have no words, repeated rows count
    as often as they occur, and other columns are ignored.
    """
    words = count_words(documents, text_col).where((F.length("word") >= least_length) & (F.col("n") >= least_count))
    words = materialize(words, "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    usual = near_words(words, least_length).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.n")
    found = words.join(usual, "word", "left").withColumn("known", form_n >= times * F.col("n"))
    forms = materialize(found.select(
        "word", F.when(F.col("known"), F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(F.col("known"), form_n).alias("form_n"),
    ), "spelling-forms")
    # A form is more frequent than its word, so the chains end; each step doubles the reach.
    ahead = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ahead.join(ahead.toDF("root", "further"), "root", "left")
        further = materialize(further.select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        ahead = further.select("word", "root")
        if further.where("moved").isEmpty():
            break
    rooted = forms.join(ahead, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
