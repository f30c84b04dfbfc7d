"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm import words
from tallyspark.llm.labelled import sampled_evenly

WINDOW = 256
BYTE_VALUES = 8  # numbers that describe a byte
WIDTHS = (2, 3, 4, 5)
FILTERS = 8  # per width
# Rows to learn from in all, and of each language if there are very many languages.
MAX_TRAINING_ROWS, LEAST_ROWS = 6_000, 30
# Passages to learn from in each row, as long as a window, from anywhere in its text.
PASSAGES = 8
WINDOWS_AT_ONCE = 4096
UNKNOWN = "und"
_REACH = max(WIDTHS)
_PLACES = WINDOW - _REACH + 1


class LanguageModel(NamedTuple):
    languages: list[str]
    bytes: np.ndarray  # 256 x BYTE_VALUES
    filters: np.ndarray  # _REACH * BYTE_VALUES x filters of all widths
    bias: np.ndarray
    output: np.ndarray  # filters + 1 x languages


def text_windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of fixed-length windows that cover all texts, and the text of each window, in blocks.

    Windows overlap by the widest filter, so that no sequence falls between two; the
    last window of a text is filled up with zeros.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(-(-(sizes - _REACH + 1) // _PLACES), 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    for first in range(0, len(text), WINDOWS_AT_ONCE):
        rows = slice(first, first + WINDOWS_AT_ONCE)
        at = (offsets[text[rows]] + number[rows] * _PLACES)[:, None] + np.arange(WINDOW)
        inside = at < offsets[text[rows] + 1][:, None]
        windows = np.zeros(at.shape, np.uint8)
        windows[inside] = data[at[inside]]
        yield windows, text[rows]


def _patches(model: LanguageModel, windows: np.ndarray) -> np.ndarray:
    """The described bytes under the filters at each place: windows x places x values."""
    described = model.bytes[windows].reshape(len(windows), -1)
    step = described.strides[1]
    shape = (len(windows), _PLACES, _REACH * BYTE_VALUES)
    return np.lib.stride_tricks.as_strided(described, shape, (described.strides[0], step * BYTE_VALUES, step))


def _pooled(model: LanguageModel, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    patches = np.ascontiguousarray(_patches(model, windows))
    answers = (patches.reshape(-1, patches.shape[2]) @ model.filters).reshape(len(windows), _PLACES, -1)
    return answers, patches


def _chances(model: LanguageModel, pooled: np.ndarray) -> np.ndarray:
    scores = np.maximum(pooled + model.bias, 0) @ model.output[:-1] + model.output[-1]
    chances = np.exp(scores - scores.max(axis=1, keepdims=True))
    return chances / chances.sum(axis=1, keepdims=True)


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str], steps: int = 700, batch: int = 64) -> LanguageModel:
    """Fit all weights by Adam on windows with the number of their language."""
    random = np.random.default_rng(0)
    count = FILTERS * len(WIDTHS)
    reach = np.repeat(WIDTHS, FILTERS) * BYTE_VALUES
    used = np.arange(_REACH * BYTE_VALUES)[:, None] < reach  # narrow filters see fewer bytes
    model = LanguageModel(
        languages,
        random.normal(0, 0.5, (256, BYTE_VALUES)).astype(np.float32),
        (random.normal(0, 1, used.shape) * used / np.sqrt(reach)).astype(np.float32),
        np.zeros(count, np.float32),
        random.normal(0, 0.1, (count + 1, len(languages))).astype(np.float32),
    )
    model.bytes[0] = 0
    weights = model[1:]
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    by_language = [np.flatnonzero(labels == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        # Every language is as frequent as the others.
        wanted = random.integers(len(languages), size=batch)
        rows = windows[[random.choice(by_language[k]) for k in wanted]]
        answers, patches = _pooled(model, rows)
        best = answers.argmax(axis=1)
        pooled = np.take_along_axis(answers, best[:, None], 1)[:, 0]
        active = np.maximum(pooled + model.bias, 0)
        error = _chances(model, pooled)
        error[np.arange(batch), wanted] -= 1
        error /= batch
        back = (error @ model.output[:-1].T) * (active > 0)
        # Only the place where a filter answered most strongly has a share in the error.
        seen = patches[np.arange(batch)[:, None], best]
        to_filters = np.einsum("bfv,bf->vf", seen, back) * used
        to_bytes = np.zeros_like(model.bytes)
        spread = (back[:, :, None] * model.filters.T).reshape(batch, count, _REACH, BYTE_VALUES)
        np.add.at(to_bytes, rows[np.arange(batch)[:, None, None], best[:, :, None] + np.arange(_REACH)], spread)
        to_bytes[0] = 0
        slopes = [to_bytes, to_filters, back.sum(axis=0), np.vstack([active.T @ error, error.sum(axis=0)])]
        for weight, (mean, square), slope in zip(weights, moments, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope**2 - square)
            weight -= 0.01 * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return model


def fit_language(documents: DataFrame, training: Column, max_rows: int = MAX_TRAINING_ROWS) -> LanguageModel:
    """Learn from text and lang of at most ``max_rows`` rows for which ``training`` holds.

    Every language has its own share of them, so that a rare one is learned as well; above
    ``max_rows`` / LEAST_ROWS languages, there are LEAST_ROWS rows of each.
    Training draws windows at random; each row offers PASSAGES of them, from anywhere in its
    text. Without any row the model knows no language, and every prediction is ``UNKNOWN``.
    """
    places = F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1
    firsts = F.array_distinct(F.array(*(F.pmod(F.xxhash64("doc_id", "lang", F.lit(k)), places).cast("int") + 1 for k in range(PASSAGES))))
    passages = F.transform(firsts, lambda first: F.substring("text", first, F.lit(WINDOW)))
    known = documents.where(training & F.col("lang").isNotNull() & (F.length("text") > 0))
    rows = sampled_evenly(known.select("doc_id", "lang", passages.alias("text")), max_rows, "lang", LEAST_ROWS)
    rows = rows.select("lang", F.explode("text").alias("text")).toArrow()
    languages = sorted(set(rows["lang"].to_pylist()))
    if not languages:
        return LanguageModel([], *[np.zeros(0)] * 4)
    number = np.searchsorted(languages, rows["lang"].to_pylist())
    windows, labels = [], []
    for row, data, offsets in words.text_slices(rows["text"]):
        for cut, text in text_windows(data, offsets):
            windows.append(cut)
            labels.append(number[row + text])
    return train(np.concatenate(windows), np.concatenate(labels), languages)


def _has_letter(data: np.ndarray, size: int = 1 << 20) -> bool:
    """Whether there is a letter of any script. Runs overlap, so that each letter is whole in one."""
    runs = (data[k : k + size + 4].tobytes().decode("utf-8", "ignore") for k in range(0, len(data), size))
    return any(any(map(str.isalpha, run)) for run in runs)


def predict(model: LanguageModel, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and its chance for each text, from the mean over all of its windows."""
    names, chances = [], []
    for first, data, offsets in words.text_slices(column):
        total, letters = np.zeros((len(offsets) - 1, len(model.languages))), np.zeros(len(offsets) - 1, bool)
        for windows, text in text_windows(data, offsets):
            found = [_chances(model, _pooled(model, windows[k : k + 32])[0].max(axis=1)) for k in range(0, len(windows), 32)]
            np.add.at(total, text, np.concatenate(found))
            letters[text[(words.BYTE_CLASS[windows] == words.LETTER).any(axis=1)]] = True
        total /= total.sum(axis=1, keepdims=True)
        best = total.argmax(axis=1)
        for row, (language, letter) in enumerate(zip(best.tolist(), letters.tolist())):
            sure = letter or _has_letter(data[offsets[row] : offsets[row + 1]])
            names.append(model.languages[language] if sure else UNKNOWN)
            chances.append(total[row, language] if sure else 0.0)
    return names, np.array(chances, np.float64)


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score`` (0 to 1) from the whole text of each row.

    A text that is null or has no letter is ``UNKNOWN`` with score 0. Other columns stay,
    but for earlier ones of these names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        if not shared.value.languages:
            names, chances = [UNKNOWN] * len(texts), np.zeros(len(texts))
        else:
            names, chances = predict(shared.value, texts)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(chances)], ["lang", "score"])

    rest = [c for c in documents.columns if c not in ("lang_pred", "lang_score")]
    found = documents.select(*rest, identify(F.col("text").cast("string")).alias("__found"))
    return found.select(*rest, F.col("__found.lang").alias("lang_pred"), F.col("__found.score").alias("lang_score"))
