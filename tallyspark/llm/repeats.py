"""Runs: passages in which the same words come again and again.

Texts are reduced to stretches whose words lie in repeated windows; all runs lie there. An
enhanced suffix array (suffixes in order, their ranks, and common prefix lengths) then finds
the squares of each stretch: for every interval of suffixes with a common prefix of some
depth, the suffixes on its smaller side are looked up depth words further on and back.
Rotating a square to the left gives its run.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import words

# A run has at least so many words, and repeats its period at least so many times.
LEAST_WORDS, LEAST_PERIODS = 24, 3
# Every word of a run lies in a window of this size that comes again within the run.
WINDOW = LEAST_WORDS - LEAST_WORDS // LEAST_PERIODS
LOOKED_UP = 1 << 21
_STEP = np.uint64(0x9E3779B97F4A7C15)


def suffix_ranks(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... codes, until all differ."""
    _, rank = np.unique(codes, return_inverse=True)
    levels, reach = [rank], 1
    while len(codes) and levels[-1].max() + 1 < len(codes):
        further = np.zeros(len(codes), np.int64)
        further[: len(codes) - reach] = levels[-1][reach:] + 1
        _, rank = np.unique(levels[-1] * (len(codes) + 1) + further, return_inverse=True)
        levels.append(rank)
        reach *= 2
    return levels


def _same(levels: list[np.ndarray], one: np.ndarray, other: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Whether ``length`` codes from ``one`` on equal those from ``other`` on."""
    level = np.frexp(length.astype(float))[1] - 1
    same = level < len(levels)
    for k in np.unique(level[same]):
        rows = np.flatnonzero(level == k)
        back = length[rows] - (1 << int(k))
        rank = levels[k]
        same[rows] = (rank[one[rows]] == rank[other[rows]]) & (rank[one[rows] + back] == rank[other[rows] + back])
    return same


def common_prefixes(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix and the one before it in order; 0 first."""
    one, other = order[:-1].copy(), order[1:].copy()
    length = np.zeros(len(one), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        inside = np.maximum(one, other) < len(order)
        rows = np.flatnonzero(inside)
        rows = rows[levels[k][one[rows]] == levels[k][other[rows]]]
        for side in (one, other, length):
            side[rows] += 1 << k
    return np.concatenate([[0], length])


def _intervals(common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each common prefix, the nearest smaller one before and the nearest after it that isn't larger."""
    values = common.tolist()
    before, after, open_ = [0] * len(values), [len(values)] * len(values), []
    for k, value in enumerate(values):
        while open_ and values[open_[-1]] >= value:
            after[open_.pop()] = k
        before[k] = open_[-1] if open_ else 0
        open_.append(k)
    return np.array(before, np.int64), np.array(after, np.int64)


def find_runs(codes: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs, by start, then period."""
    levels = suffix_ranks(codes)
    if len(codes) < LEAST_WORDS:
        return np.zeros((0, 3), np.int64)
    rank = levels[-1]
    order = np.argsort(rank)
    depth = common_prefixes(levels, order)
    before, after = _intervals(depth)
    # A common prefix of this depth may be a run's period; no longer period fits often enough.
    deep = np.flatnonzero((depth > 0) & (depth * LEAST_PERIODS <= len(codes)))
    left_side = deep - before[deep] <= after[deep] - deep
    first = np.where(left_side, before[deep], deep)
    count = np.where(left_side, deep, after[deep]) - first
    low, high = np.where(left_side, deep, before[deep]), np.where(left_side, after[deep], deep)
    ends, squares = np.cumsum(count), []
    at = 0
    while at < len(deep):
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + LOOKED_UP, "right")))
        rows = np.repeat(np.arange(at, to), count[at:to])
        place = np.arange(len(rows)) - np.repeat(ends[at:to] - count[at:to] - (ends[at - 1] if at else 0), count[at:to])
        suffix, period = order[first[rows] + place], depth[deep[rows]]
        for start, partner in ((suffix, suffix + period), (suffix - period, suffix - period)):
            inside = np.flatnonzero((partner >= 0) & (partner < len(codes)))
            there = rank[partner[inside]]
            inside = inside[(there >= low[rows[inside]]) & (there < high[rows[inside]])]
            squares.append(np.column_stack([start[inside], period[inside]]))
        at = to
    found = np.concatenate([*squares, np.zeros((0, 2), np.int64)])
    end, period = found[:, 0] + 2 * found[:, 1], found[:, 1]
    start = end - np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    rows = np.flatnonzero(start >= 0)
    start, end, period = start[rows], end[rows], period[rows]
    rows = np.flatnonzero(_same(levels, start, start + period, end - start - period))
    start, end, period = start[rows], end[rows], period[rows]
    for k in range(len(levels) - 1, -1, -1):  # rotate to the left as far as the words repeat
        back = start - (1 << k)
        rows = np.flatnonzero(back >= 0)
        rows = rows[levels[k][back[rows]] == levels[k][back[rows] + period[rows]]]
        start[rows] = back[rows]
    # A multiple of a run's period ends in squares too; the smallest period names the run.
    by_place = np.lexsort((period, end, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    new = np.ones(len(start), bool)
    new[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    runs = np.column_stack([start, end - start, period])[new]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _repeated_stretches(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """First and last word + 1 of the stretches covered by windows that their text repeats."""
    if len(hashes) < LEAST_WORDS:
        return np.zeros((0, 2), np.int64)
    window, size = hashes.copy(), 1
    while size < WINDOW:
        more = min(size, WINDOW - size)
        window = window[: len(window) - more] * _STEP + window[more:] * np.uint64(2 * size + 1)
        size += more
    whole = np.flatnonzero(text[: len(window)] == text[WINDOW - 1 :])
    key = (window[whole] ^ (window[whole] >> np.uint64(32))) * _STEP + text[whole].astype(np.uint64)
    starts = whole[pd.Series(key).duplicated(keep=False).to_numpy()]
    if not len(starts):
        return np.zeros((0, 2), np.int64)
    apart = np.flatnonzero((np.diff(starts) > WINDOW) | (np.diff(text[starts]) > 0))
    return np.column_stack([starts[np.append(0, apart + 1)], starts[np.append(apart, len(starts) - 1)] + WINDOW])


def _runs_of_slice(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, np.ndarray, bytes]]:
    """Number of words, runs, and text without repetitions of each text of a slice."""
    at, length = words.spaced_words(data, offsets)
    firsts = np.searchsorted(at, offsets)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    raw = data.tobytes()
    runs: dict[int, list[np.ndarray]] = {}
    for a, b in _repeated_stretches(words.hash_words(data, at, length), text).tolist():
        spelled = [raw[s : s + n] for s, n in zip(at[a:b].tolist(), length[a:b].tolist())]
        found = find_runs(pd.factorize(np.array(spelled, object))[0])
        if len(found):
            found[:, 0] += a - firsts[text[a]]
            runs.setdefault(int(text[a]), []).append(found)
    for k, (a, b) in enumerate(zip(offsets.tolist(), offsets[1:].tolist())):
        spelled = raw[a:b].split()
        found = np.concatenate(runs[k]) if k in runs else np.zeros((0, 3), np.int64)
        if len(found):
            change = np.zeros(len(spelled) + 1, np.int64)
            np.add.at(change, found[:, 0] + found[:, 2], 1)
            np.add.at(change, found[:, 0] + found[:, 1], -1)
            spelled = [spelled[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
        yield found, b" ".join(spelled)


def periodic_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find all runs of repeated words in every document, and the text without the repetitions.

    A run is a stretch of at least 24 words with smallest period q and at least 3 * q words
    that no neighbouring word extends. Words are parted by spaces, tabs and line ends.
    Returns per document: doc_id, runs (start, length, period; by start, then period),
    strongest (the run that repeats most often; of equal ones the first, then the shortest
    period; null without a run), and collapsed, the words joined by one space without those
    after a run's first period. Null and empty texts have no words; each repeated row is
    treated on its own. Other columns are ignored.
    """
    run = "struct<start:long,length:long,period:long>"

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in words.text_slices(batch["text"]):
                runs, strongest, collapsed = [], [], []
                for found, text in _runs_of_slice(data, offsets):
                    listed = [dict(zip(("start", "length", "period"), r)) for r in found.tolist()]
                    most = min(listed, key=lambda r: (-Fraction(r["length"], r["period"]), r["start"], r["period"]), default=None)
                    runs.append(listed)
                    strongest.append(most)
                    collapsed.append(text.decode())
                kind = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
                ids = batch["doc_id"].slice(first, len(runs))
                columns = [ids, pa.array(runs, pa.list_(kind)), pa.array(strongest, kind), pa.array(collapsed, pa.string())]
                yield pa.record_batch(columns, ["doc_id", "runs", "strongest", "collapsed"])

    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(search, f"doc_id long, runs array<{run}>, strongest {run}, collapsed string")
