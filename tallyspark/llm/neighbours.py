"""Nearest neighbours by a block matrix join.

Queries and candidates are dealt out in stripes, and each pair of stripes is one cell of
a grid, so no task sees more than two stripes. A cell multiplies 8-bit tiles, whose error
is known, discards every pair that can't reach the query's best, and computes the rest
from the original vectors. Heaps merge what the cells found for a query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most vectors of a stripe, and how many candidate stripes small tables get as well.
QUERY_STRIPE, CANDIDATE_STRIPE = 4096, 32768
LEAST_STRIPES, LEAST_STRIPE = 48, 512
TILE_QUERIES, TILE_CANDIDATES = 256, 4096


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit vectors with their scales, the norms of what they stand for, and of the rest."""
    scale = np.abs(vectors).max(axis=1) / 127
    small = np.rint(vectors / scale[:, None]).astype(np.int8)
    rounded = small * scale[:, None]
    return small, scale, np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1)


def best_of_cell(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, count: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query id, and ids and inner products of its ``count`` nearest vectors, nearest first."""
    q_small, q_scale, q_norm, q_rest = quantise(queries)
    small, scale, norm, rest = quantise(vectors)
    # Products of 8-bit numbers are exact in 32-bit floats as long as their sum is below 2^24.
    kind = np.float32 if 127 * 127 * vectors.shape[1] < 1 << 24 else np.float64
    for first in range(0, len(queries), TILE_QUERIES):
        rows = slice(first, first + TILE_QUERIES)
        own = query_ids[rows]
        floor = np.full(len(own), -np.inf)  # what the count-th best surely reaches
        lows = np.full((len(own), count), -np.inf)
        highs = []
        for at in range(0, len(vectors), TILE_CANDIDATES):
            tile = slice(at, at + TILE_CANDIDATES)
            product = q_small[rows].astype(kind) @ small[tile].T.astype(kind)
            about = product * q_scale[rows, None] * scale[tile]
            error = q_rest[rows, None] * (norm[tile] + rest[tile]) + q_norm[rows, None] * rest[tile]
            error += 1e-9 * (q_norm[rows, None] + q_rest[rows, None]) * (norm[tile] + rest[tile])
            same = own[:, None] == ids[tile]
            low = np.where(same, -np.inf, about - error)
            best = np.concatenate([lows, low], axis=1)
            lows = np.partition(best, best.shape[1] - count, axis=1)[:, -count:]
            floor = lows.min(axis=1)
            high = np.where(same, -np.inf, about + error)
            query, candidate = np.nonzero((high >= floor[:, None]) & ~same)
            highs.append((query, candidate + at, high[query, candidate]))
        query, candidate, high = (np.concatenate(parts) for parts in zip(*highs))
        alive = high >= floor[query]
        query, candidate = query[alive], candidate[alive]
        order = np.argsort(query, kind="stable")
        query, candidate = query[order], candidate[order]
        borders = np.searchsorted(query, np.arange(len(own) + 1))
        for k in range(len(own)):
            near = candidate[borders[k] : borders[k + 1]]
            exact = (vectors[near] * queries[first + k]).sum(axis=1)
            order = np.lexsort((ids[near], -exact))[:count]
            yield int(own[k]), ids[near][order], exact[order]


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, count: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``count`` vectors with the largest inner product for each query vector.

    Returns query_id, rank (from 1), vec_id, score; ties go to the smaller id, and rows
    with a query's own id are no candidates for it. Null, zero and non-finite vectors and
    rows without an id take no part; vectors must have one length. Other columns are
    ignored. A repeated row counts as often as it occurs among the candidates, but once
    among the queries; a query id with several vectors is answered from them together.
    """
    sides = []
    for table in (queries, vectors):
        values = F.col(vector_col).cast("array<double>")
        sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        side = table.select(F.col(id_col).cast("long").alias("id"), values.alias("vector"))
        side = side.where(F.col("id").isNotNull() & F.coalesce(sound & F.exists(values, lambda x: x != 0), F.lit(False)))
        sides.append(side)
    sides[0] = sides[0].distinct()
    asked, offered = queries.count(), vectors.count()
    stripes = [asked // QUERY_STRIPE + 1, max(offered // CANDIDATE_STRIPE + 1, min(offered // LEAST_STRIPE + 1, LEAST_STRIPES))]
    across = F.explode(F.sequence(F.lit(0), F.lit(stripes[1] - 1)))
    down = F.explode(F.sequence(F.lit(0), F.lit(stripes[0] - 1)))
    own = [F.pmod(F.xxhash64("id", "vector"), F.lit(n)).cast("int") for n in stripes]
    asked = sides[0].select("id", "vector", own[0].alias("row"), across.alias("column"))
    offered = sides[1].select("id", "vector", down.alias("row"), own[1].alias("column"))

    def multiply(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            parts = best_of_cell(*_matrix(left), *_matrix(right), count)
            found = [(np.full(len(ids), query), ids, scores) for query, ids, scores in parts]
        columns = [np.concatenate([f[k] for f in found]) if found else np.zeros(0, kind) for k, kind in enumerate((np.int64, np.int64, np.float64))]
        return pa.table(columns, ["query_id", "vec_id", "score"])

    cells = asked.groupBy("row", "column").cogroup(offered.groupBy("row", "column"))
    found = cells.applyInArrow(multiply, "query_id long, vec_id long, score double")

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        heaps: dict[int, list[tuple[float, int]]] = {}
        for batch in batches:
            for query, vector, score in zip(batch["query_id"].tolist(), batch["vec_id"].tolist(), batch["score"].tolist()):
                heap = heaps.setdefault(query, [])
                if len(heap) < count:
                    heapq.heappush(heap, (score, -vector))
                else:
                    heapq.heappushpop(heap, (score, -vector))
        rows = [(query, rank, -vector, score) for query, heap in heaps.items() for rank, (score, vector) in enumerate(sorted(heap, reverse=True), 1)]
        yield pd.DataFrame(rows, columns=["query_id", "rank", "vec_id", "score"])

    return found.repartition("query_id").mapInPandas(merge, "query_id long, rank int, vec_id long, score double")


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    ids = table["id"].to_numpy()
    flat = table["vector"].combine_chunks().flatten().to_numpy()
    return ids, flat.reshape(len(ids), -1)
