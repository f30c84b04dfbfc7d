"""Packing documents into as few fixed-length training sequences as possible.

The plan is made on the number of pieces of each length alone, so its size and time
depend on the sequence length and not on the number of documents. Large pieces are
rounded up within groups of equal cardinality, which leaves a few sizes; the fullest
configurations of these sizes are used as often as the groups allow, and the actual
pieces take the places. Small pieces then go where they fit best.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.vocabulary import tokenizer_encoder
from tallyspark.session import materialize

# Few groups suit many pieces of alike length, many groups suit few short pieces; the plan with
# the fewest sequences counts.
SIZE_GROUPS = (32, 128, 512)
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, nth long"
PIECE_NAMES = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
PIECE_TYPES = [pa.int32() if field.endswith("int") else pa.int64() for field in PIECE_SCHEMA.split(", ")]


def plan_sequences(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Places for ``counts[n]`` pieces of each length n from 1 to ``capacity``.

    Returns rows (length, first piece, pieces, first sequence, offset): pieces of one
    length, numbered from 0, go one each into as many consecutive sequences.
    """
    plans = [_Plan(np.asarray(counts, np.int64), capacity, groups) for groups in SIZE_GROUPS]
    places = [plan.places() for plan in plans]
    return min(zip(plans, places), key=lambda pair: pair[0].sequences)[1]


class _Plan:
    def __init__(self, counts: np.ndarray, capacity: int, size_groups: int):
        self.left, self.capacity, self.size_groups = counts.copy(), capacity, size_groups
        self.taken = np.zeros(capacity + 1, np.int64)
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space: (first sequence, sequences)
        self.free = np.zeros(capacity + 1, np.int64)  # sequences by free space

    def places(self) -> np.ndarray:
        self._place_large(self.capacity // 8)
        for length in range(self.capacity // 8, 0, -1):
            if self.left[length]:
                self._place_small(length)
        return np.array(self.rows, np.int64).reshape(-1, 5)

    def _put(self, length: int, pieces: int, sequence: int, offset: int) -> None:
        self.rows.append((length, int(self.taken[length]), pieces, sequence, offset))
        self.taken[length] += pieces
        self.left[length] -= pieces

    def _keep_open(self, free: int, sequence: int, count: int) -> None:
        if free and count:
            self.open[free].append((sequence, count))
            self.free[free] += count

    def _place_large(self, small: int) -> None:
        lengths = np.arange(self.capacity, small, -1)
        before = np.cumsum(self.left[lengths]) - self.left[lengths]
        total = int(self.left[lengths].sum())
        group = np.minimum(before * self.size_groups // max(total, 1), self.size_groups - 1)
        groups = [lengths[(group == g) & (self.left[lengths] > 0)].tolist() for g in range(self.size_groups)]
        groups = [g for g in groups if g]
        sizes = [g[0] for g in groups]  # rounded up to the largest of the group
        counts = [int(self.left[g].sum()) for g in groups]
        while any(counts):
            chosen = fullest_configuration(sizes, counts, self.capacity)
            times = min(counts[g] // n for g, n in chosen.items())
            parts = [(self.sequences, times, 0)]  # first sequence, sequences, used
            self.sequences += times
            for g, n in chosen.items():
                counts[g] -= n * times
                for _ in range(n):
                    parts = self._take(groups[g], parts)
            for sequence, count, used in parts:
                self._keep_open(self.capacity - used, sequence, count)

    def _take(self, lengths: list[int], parts: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Put one actual piece of a group into each sequence, largest pieces first."""
        after = []
        for sequence, count, used in parts:
            while count:
                while not self.left[lengths[0]]:
                    lengths.pop(0)
                now = min(count, int(self.left[lengths[0]]))
                self._put(lengths[0], now, sequence, used)
                after.append((sequence, now, used + lengths[0]))
                sequence, count = sequence + now, count - now
        return after

    def _place_small(self, length: int) -> None:
        while self.left[length]:
            fitting = np.flatnonzero(self.free[length:])
            if not len(fitting):
                count = -(-int(self.left[length]) // (self.capacity // length))
                self._keep_open(self.capacity, self.sequences, count)
                self.sequences += count
                continue
            free = length + int(fitting[0])
            sequence, count = self.open[free].pop()
            self.free[free] -= count
            each = min(free // length, int(self.left[length]))
            now = min(count, int(self.left[length]) // each)
            for k in range(each):
                self._put(length, now, sequence, self.capacity - free + k * length)
            self._keep_open(free - each * length, sequence, now)
            self._keep_open(free, sequence + now, count - now)


def fullest_configuration(sizes: list[int], counts: list[int], capacity: int) -> dict[int, int]:
    """The largest size left and what fills its sequence best: group number to pieces."""
    first = next(g for g, n in enumerate(counts) if n)
    room = capacity - sizes[first]
    added_by = np.full(room + 1, -1)  # the group whose piece completed each reachable sum
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    for g in range(len(sizes) - 1, first - 1, -1):
        for _ in range(min(counts[g] - (g == first), room // sizes[g])):
            new = np.zeros(room + 1, bool)
            new[sizes[g] :] = reached[: room + 1 - sizes[g]]
            new &= ~reached
            if not new.any():
                break
            added_by[new] = g
            reached |= new
    chosen, at = {first: 1}, int(np.flatnonzero(reached)[-1])
    while at:
        g = int(added_by[at])
        chosen[g] = chosen.get(g, 0) + 1
        at -= sizes[g]
    return chosen


def cut_pieces(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text, add ``end_id``, and cut it into pieces of at most ``capacity`` ids.

    ``task`` and ``nth`` number the pieces of one length within the task that made them.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = tokenizer_encoder(tokenizer), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for first, ids, lengths in encoder.encode(batch.column(1)):
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                doc_ids = batch.column(0).slice(first, len(lengths)).to_pylist()
                rows, at = [], 0
                for doc_id, total in zip(doc_ids, (lengths + 1).tolist()):
                    for piece, start in enumerate(range(0, total, capacity)):
                        length = min(capacity, total - start)
                        crc = zlib.crc32(ids[at + start : at + start + length])
                        rows.append((doc_id, piece, start, length, crc, task, seen[length]))
                        seen[length] += 1
                    at += total
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), PIECE_TYPES)], PIECE_NAMES)

    texts = documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    return texts.mapInArrow(pieces, PIECE_SCHEMA)


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` token ids.

    Returns per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Null and empty texts are pieces of the end id alone; repeated rows are packed as
    often as they occur; null ids stay null; other columns are ignored. The driver holds
    one count per length and the plan, both bounded by ``capacity``.
    """
    spark = documents.sparkSession
    pieces = materialize(cut_pieces(documents, tokenizer, end_id, capacity, id_col, text_col), "pieces")
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("pieces"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in by_task.groupBy("length").agg(F.sum("pieces")).collect():
        counts[length] = count
    places = plan_sequences(counts, capacity)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    shared = spark.sparkContext.broadcast(places)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, _, sequence, offset = shared.value.T
        key = length << 48 | first
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns))
            number = columns.pop("number").to_numpy()
            row = np.searchsorted(key, columns["length"].to_numpy() << 48 | number, "right") - 1
            columns["sequence_id"] = pa.array(sequence[row] + number - first[row])
            columns["offset"] = pa.array(offset[row])
            yield pa.record_batch(list(columns.values()), list(columns))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_task.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("base"))
    numbered = pieces.join(bases, ["task", "length"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("number")
    )
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    return numbered.mapInArrow(place, schema)
