"""What the text classifiers share: labelled rows, folds and calibrated scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A label table of up to so many rows (9 bytes each) is sent to all executors, which
# spares moving the texts; a larger one is joined by shuffling both sides.
SENT_LABELS = 4_000_000


def fold(id_col: str, folds: int) -> Column:
    """A stable fold number from the row's id; null for a null id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """doc_id, text and label (0 or 1) of the documents that have one; one label per id."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    known = known.groupBy("doc_id").agg(F.max("label").alias("label"))
    if labels.count() <= SENT_LABELS:
        known = F.broadcast(known)
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(known, "doc_id")


def sampled(rows: DataFrame, most: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` rows, those whose ids have the smallest hashes, so the same on every run.

    The final sort is done by one task. Hashes are spread evenly, so the number of rows
    tells which of them can't be among the smallest; those don't reach that task.
    """
    place = F.xxhash64(id_col)
    share = (1.1 * most + 1_000) / max(rows.count(), 1)
    if share < 1:
        rows = rows.where(place < int(share * 2**64) - 2**63)
    return rows.orderBy(place, id_col).limit(most)


def sampled_evenly(rows: DataFrame, most: int, group: str, least: int, id_col: str = "doc_id") -> DataFrame:
    """At most ``most`` rows, with as equal numbers from every value of ``group`` as there are.

    A small group is taken whole, and the others share what it leaves. With so many groups
    that they would get less than ``least`` rows each, ``most`` grows to ``least`` a group.
    """
    sizes = sorted((n, value) for value, n in rows.groupBy(group).count().collect())
    left = most = max(most, least * len(sizes))
    shares = []
    for k, (size, value) in enumerate(sizes):
        taken = min(size, left // (len(sizes) - k))
        shares.append((value, taken / size, taken))
        left -= taken
    shares = rows.sparkSession.createDataFrame(shares, f"{group} string, __share double, __taken long")
    # From 0 to 1, evenly spread; a group's rows up to its share are about as many as it gets.
    place = F.xxhash64(id_col) / F.lit(2.0**64) + 0.5
    order = F.when(F.col("__share") == 1, 0.0).otherwise(place / F.col("__share"))
    near = rows.join(F.broadcast(shares), group).withColumn("__order", order)
    near = near.where(F.col("__order") <= 1 + 5 / F.sqrt("__taken"))
    return near.orderBy("__order", id_col).limit(most).select(rows.columns)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights and, last, the intercept of a logistic regression, by Newton steps."""
    inputs = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(inputs.shape[1])
    shrink = penalty * np.eye(len(weights))
    for _ in range(50):
        chance = logistic(inputs @ weights)
        slope = inputs.T @ (labels - chance) - shrink @ weights
        curve = (inputs.T * (chance * (1 - chance))) @ inputs + shrink
        step = np.linalg.solve(curve, slope)
        weights += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
