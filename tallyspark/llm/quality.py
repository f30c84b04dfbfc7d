"""Document quality by a support vector machine on naive Bayes features.

A document is the set of its words and word pairs, hashed into a fixed number of
features. Each feature counts as much as the logarithm of how much more often good
documents have it than bad ones; a linear hinge-loss model then weighs the features.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import words
from tallyspark.llm.labelled import fit_logistic, labelled_texts, logistic, sampled

FEATURE_BITS = 18
MAX_TRAINING_ROWS = 10_000
# A word that follows itself is one feature, whichever word it is.
REPEATED = np.uint64(0x5EED)


class QualityModel(NamedTuple):
    weights: np.ndarray
    scale: np.ndarray  # slope and intercept from margins to chances


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Different features of every text in a row, and where each text's features end."""
    found, ends, total = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)], 0
    for _, data, offsets in words.text_slices(column):
        own = _features_of_slice(data, offsets)
        found.append((own & ((1 << FEATURE_BITS) - 1)).astype(np.int32))
        ends.append(total + np.searchsorted(own >> FEATURE_BITS, np.arange(len(offsets) - 1), "right"))
        total += len(own)
    return np.concatenate(found), np.concatenate(ends)


def _features_of_slice(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of the text and feature in one number, each once and in order."""
    shift, last, found = np.uint64(64 - FEATURE_BITS), None, []
    for data, offsets in words.parts(data, offsets):
        starts, lengths = words.cut_words(data, offsets)
        keys = words.hash_words(data, starts, lengths)
        text = np.repeat(np.arange(len(offsets) - 1), words.words_per_text(starts, offsets))
        if last is not None:  # a pair may reach over two parts of a long text
            keys, text = np.append(last, keys), np.append(np.zeros(len(last), np.int64), text)
        last = keys[-1:]
        inside = text[1:] == text[:-1]
        pairs = np.where(keys[1:] == keys[:-1], REPEATED, keys[1:] * np.uint64(3) + keys[:-1]) * np.uint64(0x9E3779B97F4A7C15)
        features = np.concatenate([keys >> shift, pairs[inside] >> shift]).astype(np.int64)
        found.append(pd.unique(np.concatenate([text, text[1:][inside]]) << FEATURE_BITS | features))
    own = pd.unique(np.concatenate(found)) if len(found) > 1 else found[0]
    own.sort()
    return own


def margins(features: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Signed distance of each text, with its features scaled to length 1."""
    sums = np.concatenate([[0.0], np.cumsum(weights[features])])
    starts = np.concatenate([[0], ends[:-1]])
    return (sums[ends] - sums[starts]) / np.sqrt(np.maximum(ends - starts, 1))


def train(features: np.ndarray, ends: np.ndarray, labels: np.ndarray, rounds: int = 10, cost: float = 1.0) -> QualityModel:
    """Fit on texts whose features stand in a row; every fifth text calibrates the scores."""
    starts = np.concatenate([[0], ends[:-1]])
    learned = np.arange(len(ends)) % 5 != 0
    counts = np.ones((2, 1 << FEATURE_BITS))
    for label in (0, 1):
        rows = np.flatnonzero(learned & (labels == label))
        for row in rows:
            counts[label, features[starts[row] : ends[row]]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())

    # Dual coordinate descent: one text's multiplier at a time goes to its best value.
    weights, bias = np.zeros(1 << FEATURE_BITS), 0.0
    multiplier = np.zeros(len(ends))
    rows, order = np.flatnonzero(learned & (ends > starts)), np.random.default_rng(0)
    for _ in range(rounds):
        for row in order.permutation(rows):
            own = features[starts[row] : ends[row]]
            values = ratio[own] / np.sqrt(len(own))
            sign = 2 * labels[row] - 1
            slope = sign * (values @ weights[own] + bias) - 1
            new = min(max(multiplier[row] - slope / (values @ values + 1), 0.0), cost)
            step = (new - multiplier[row]) * sign
            if step:
                weights[own] += step * values
                bias += step
                multiplier[row] = new
    weights *= ratio
    distance = margins(features, ends, weights) + bias
    chosen = ~learned if len(set(labels[~learned])) == 2 else np.ones(len(ends), bool)
    slope, start = fit_logistic(distance[chosen, None], labels[chosen])
    return QualityModel(weights.astype(np.float32), np.array([slope, start + slope * bias]))


def fit_quality(documents: DataFrame, labels: DataFrame, training: Column, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Learn from at most ``max_rows`` labelled rows for which ``training`` holds.

    ``documents`` needs doc_id and text, ``labels`` doc_id and quality. Without any
    labelled row, the model gives every text 0.5.
    """
    rows = sampled(labelled_texts(documents.where(training), labels, "quality"), max_rows)

    @F.arrow_udf("array<int>")
    def features(texts: pa.Array) -> pa.Array:
        found, ends = text_features(texts)
        return pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), pa.array(found))

    table = rows.select("label", features("text").alias("features")).toArrow()
    if not table.num_rows:
        return QualityModel(np.zeros(1 << FEATURE_BITS, np.float32), np.zeros(2))
    lists = table["features"].combine_chunks()
    return train(lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().to_numpy()), table["label"].to_numpy())


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the chance from 0 to 1 that a document is good. A null text counts
    as empty; other columns stay, but for an earlier ``score``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights, (slope, start) = shared.value
        return pa.array(logistic(margins(*text_features(texts), weights) * slope + start))

    return documents.withColumn("score", score(F.col("text").cast("string")))
