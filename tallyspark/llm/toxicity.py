"""Toxicity by comparing two language models, one of toxic and one of ordinary text.

Both are Kneser-Ney models that spell out words byte by byte, so they also know inflected
and compound insults. What a model has rarely seen is backed off to counts that both
share, and so says little either way. The score rests on how much likelier the toxic
model finds a text, per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyspark.llm import words
from tallyspark.llm.labelled import fit_logistic, labelled_texts, logistic, sampled
from tallyspark.session import materialize

ORDER = 5  # bytes of an n-gram
KINDS = ("ordinary", "toxic")
# N-grams seen less often are backed off, as their split between the models is mostly chance.
RARE_BELOW = 8
BACKED_OFF = 1 << 8 * ORDER  # added to the number of an n-gram's first bytes
# A model of up to so many n-grams (12 bytes each) is sent to all tasks. Of a larger one,
# each block of about BLOCK_BYTES of text gets the n-grams that occur in it.
SENT_GRAMS, BLOCK_BYTES = 1 << 20, 8 << 20
BLOCK = "__block"
DISCOUNT = 0.75
MAX_CALIBRATION_ROWS = 10_000
PASSAGE_WORDS = 32
# Words with more than this gain are counted on their own, as a few mild insults drown in
# the mean of their passage. A short text counts as SHORT_WORDS longer, so that a single
# such word doesn't decide it.
STRONG_GAIN, SHORT_WORDS = 2.0, 20
FINDINGS = 4  # numbers that text_gains gives per text


class GramGains(NamedTuple):
    grams: np.ndarray  # sorted n-grams, and first bytes to back off to, as numbers
    gains: np.ndarray  # per n-gram, how much likelier its last byte is in toxic text (log)


class ToxicityModel(NamedTuple):
    table: DataFrame  # gram and gain of every n-gram
    sent: GramGains | None  # the same, if it is small enough to be sent to all tasks
    scale: np.ndarray  # weights of what text_gains finds, and intercept


def spelled(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams that end at each byte of each word and at its end, and their number."""
    sizes = lengths + ORDER  # ORDER - 1 spaces before the word and one after it
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    place = np.arange(total) - np.repeat(ends - sizes, sizes) - (ORDER - 1)
    inside = (place >= 0) & (place < np.repeat(lengths, sizes))
    letters = np.full(total + ORDER, 0x20, np.int64)
    letters[:total][inside] = data[(np.repeat(starts, sizes) + place)[inside]]
    grams = np.zeros(total, np.int64)
    for k in range(ORDER):
        grams = grams << 8 | letters[k : k + total]
    return grams[place + (ORDER - 1) <= np.repeat(lengths, sizes)], lengths + 1


def _different_words(data: np.ndarray, offsets: np.ndarray):
    """Lower-case words of a slice: their codes, one place of each, and words per text."""
    data = words.LOWER[data]
    starts, lengths = words.cut_words(data, offsets)
    codes, different = pd.factorize(words.hash_words(data, starts, lengths))
    at = np.zeros(len(different), np.int64)
    at[codes] = np.arange(len(codes))
    grams, sizes = spelled(data, starts[at], lengths[at])
    return codes, grams, sizes, words.words_per_text(starts, offsets)


def count_grams(rows: DataFrame) -> DataFrame:
    """How often each n-gram occurs in texts with label 0 and 1: gram, ordinary, toxic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch.column(1).to_numpy()
            for first, data, offsets in words.text_slices(batch.column(0)):
                for part in words.parts(data, offsets):
                    codes, grams, sizes, per_text = _different_words(*part)
                    toxic = np.repeat(labels[first : first + len(per_text)], per_text)
                    often = [np.bincount(codes, toxic == label, len(sizes)) for label in (0, 1)]
                    places, different = pd.factorize(grams)
                    sums = [np.bincount(places, np.repeat(n, sizes), len(different)).astype(np.int64) for n in often]
                    yield pa.record_batch([pa.array(a, pa.int64()) for a in (different, *sums)], ["gram", "ordinary", "toxic"])

    found = rows.select("text", "label").mapInArrow(count, "gram long, ordinary long, toxic long")
    return found.groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def continuation_chances(counts: DataFrame, length: int = ORDER - 1) -> DataFrame:
    """gram and shared: chance of the last of ``length`` bytes after the others, in either kind of text.

    It rests on before how many different bytes a shorter n-gram was seen. What the discount
    frees goes to the next shorter n-grams, and in the end to all bytes alike.
    """
    grams = counts.groupBy(F.col("gram").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("gram")).agg(F.count("*").alias("seen"))
    if length == 1:
        lower, grams = F.lit(1 / 256), grams.withColumn("first", F.lit(0))
    else:
        shorter = continuation_chances(grams, length - 1).toDF("rest", "lower")
        grams = grams.withColumn("first", F.shiftright("gram", 8)).withColumn("rest", F.col("gram").bitwiseAND(F.lit((1 << 8 * (length - 1)) - 1)))
        lower, grams = F.col("lower"), grams.join(shorter, "rest")
    before = Window.partitionBy("first")
    freed = DISCOUNT * F.count("*").over(before)
    return grams.select("gram", ((F.col("seen") - DISCOUNT + freed * lower) / F.sum("seen").over(before)).alias("shared"))


def compare_models(counts: DataFrame) -> DataFrame:
    """gram and gain: log ratio of the last byte's chance after the others, toxic to ordinary.

    The counts of each kind of text are discounted, those of rare n-grams wholly; what that
    frees goes to the continuation chances that both share. These cancel out for an n-gram that
    is rare or was never seen: its gain is that of its first bytes, under their number plus BACKED_OFF.
    """
    before = Window.partitionBy("first")
    rare = F.col("ordinary") + F.col("toxic") < RARE_BELOW
    grams = counts.withColumn("first", F.shiftright("gram", 8)).withColumn("rare", rare)
    for kind in KINDS:
        total = F.sum(kind).over(before)
        freed = F.sum(F.when(F.col("rare"), F.col(kind)).otherwise(F.least(F.col(kind), F.lit(DISCOUNT)))).over(before)
        grams = grams.withColumns({f"{kind}_total": total, f"{kind}_freed": F.when(total > 0, freed / total).otherwise(1.0)})
    # First bytes with only rare n-grams leave both models to what they share, so their gain is 0.
    frequent = materialize(grams.where(~F.col("rare")), "frequent-n-grams")

    def chance(kind: str) -> Column:
        own = F.greatest(F.col(kind) - DISCOUNT, F.lit(0.0)) / F.greatest(f"{kind}_total", F.lit(1))
        return own + F.col(f"{kind}_freed") * F.col("shared")

    shared = continuation_chances(counts).withColumnRenamed("gram", "rest")
    rest = F.col("gram").bitwiseAND(F.lit((1 << 8 * (ORDER - 1)) - 1))
    known = frequent.withColumn("rest", rest).join(shared, "rest").select("gram", (chance("toxic") / chance("ordinary")).alias("ratio"))
    others = frequent.select((F.col("first") + BACKED_OFF).alias("gram"), (F.col("toxic_freed") / F.col("ordinary_freed")).alias("ratio"))
    return known.union(others.distinct()).select("gram", F.log("ratio").cast("float").alias("gain"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, training: Column, calibration: Column) -> ToxicityModel:
    """Count n-grams of all labelled rows for which ``training`` holds, and fit the score
    on at most MAX_CALIBRATION_ROWS of those for which ``calibration`` holds.

    ``documents`` needs doc_id and text, ``labels`` doc_id and toxic. Without any labelled
    row, the model gives every text 0.5.
    """
    counts = materialize(count_grams(labelled_texts(documents.where(training), labels, "toxic")), "n-gram-counts")
    table, sent = materialize(compare_models(counts), "n-grams"), None
    if table.count() <= SENT_GRAMS:
        sent = _sorted_gains(table.toArrow())
    model = ToxicityModel(table, sent, np.zeros(FINDINGS + 1))

    rows = sampled(labelled_texts(documents.where(calibration), labels, "toxic"), MAX_CALIBRATION_ROWS)
    found = _with_gains(rows, model, "gains", "array<double>", lambda gains: pa.array(list(gains), pa.list_(pa.float64())))
    found = found.select("label", "gains").toPandas()
    if not len(found):
        return model
    return model._replace(scale=fit_logistic(np.vstack(found["gains"]), found["label"].to_numpy(), 1e-3))


def _sorted_gains(table: pa.Table) -> GramGains:
    grams, gains = table["gram"].to_numpy(), table["gain"].to_numpy()
    order = np.argsort(grams)
    return GramGains(grams[order], gains[order])


def gram_gains(model: GramGains, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gain of each n-gram, and whether the model has it; if not, the gain is that of its first bytes."""

    def find(wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(model.grams, wanted), len(model.grams) - 1)
        known = model.grams[at] == wanted
        return known, np.where(known, model.gains[at], np.float32(0))

    known, gains = find(grams)
    gains[~known] = find((grams[~known] >> 8) + BACKED_OFF)[1]
    return gains, known


def _word_gains(model: GramGains, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gain of each word of a slice, with and without backed-off n-grams, and the number of words of each text."""
    codes, grams, sizes, per_text = _different_words(data, offsets)
    if not len(codes) or not len(model.grams):
        return np.zeros((len(codes), 2), np.float32), per_text
    gains, known = gram_gains(model, grams)
    return np.add.reduceat(np.stack([gains, gains * known], axis=1), np.cumsum(sizes) - sizes)[codes], per_text


def text_gains(model: GramGains, column: pa.Array) -> np.ndarray:
    """Per text, how much likelier the toxic model finds it, in log terms per word: over the
    whole text, over its worst passage and by its strong words alone, and by backed-off n-grams.

    The toxic model has seen less text and so leaves more to the shared chances, which makes new
    words look toxic. Hence backed-off n-grams stand apart, to get a weight of their own.
    """
    found = np.zeros((len(column), FINDINGS))
    for first, data, offsets in words.text_slices(column):
        of_word, per_text = zip(*(_word_gains(model, *part) for part in words.parts(data, offsets)))
        of_word, per_text = np.concatenate(of_word), sum(per_text)
        if not len(of_word):
            continue
        whole, known = of_word.T
        gain, strong, backed_off = (
            np.concatenate([[0.0], np.cumsum(part, dtype=np.float64)])
            for part in (known, np.where(known > STRONG_GAIN, known, 0), whole - known)
        )
        starts, some = np.cumsum(per_text) - per_text, np.flatnonzero(per_text)
        found[first + some, 0] = (gain[(starts + per_text)[some]] - gain[starts[some]]) / per_text[some]
        found[first + some, 2] = (strong[(starts + per_text)[some]] - strong[starts[some]]) / (per_text[some] + SHORT_WORDS)
        found[first + some, 3] = (backed_off[(starts + per_text)[some]] - backed_off[starts[some]]) / per_text[some]
        # Passages start at every half passage; a short text is one passage.
        counts = np.maximum(-(-per_text[some] // (PASSAGE_WORDS // 2)) - 1, 1)
        text = np.repeat(some, counts)
        number = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
        start = starts[text] + number * (PASSAGE_WORDS // 2)
        end = np.minimum(start + PASSAGE_WORDS, starts[text] + per_text[text])
        found[first + some, 1] = np.maximum.reduceat((gain[end] - gain[start]) / PASSAGE_WORDS, np.cumsum(counts) - counts)
    return found


def _with_gains(documents: DataFrame, model: ToxicityModel, name: str, kind: str, answer: Callable[[np.ndarray], pa.Array]) -> DataFrame:
    """Add column ``name`` of type ``kind``: what ``answer`` makes of the texts' gains."""
    if model.sent is None:
        return _with_gains_by_block(documents, model.table, name, kind, answer)
    shared = documents.sparkSession.sparkContext.broadcast(model.sent)

    @F.arrow_udf(kind)
    def found(texts: pa.Array) -> pa.Array:
        return answer(text_gains(shared.value, texts))

    return documents.withColumn(name, found(F.col("text").cast("string")))


@F.arrow_udf(LongType())
def _block_numbers(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Numbers runs of texts of about BLOCK_BYTES, differently in each task."""
    first, size = TaskContext.get().partitionId() << 33, 0
    for texts in parts:
        # Every row counts a little, so that a block of empty texts ends as well.
        ends = size + np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 64)
        size = int(ends[-1]) if len(ends) else size
        yield pa.array(first + ends // BLOCK_BYTES, pa.int64())


def _block_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), len(blocks)]
        for start, end in zip(edges, edges[1:]):
            for _, data, offsets in words.text_slices(batch.column(1).slice(start, end - start)):
                grams = pd.unique(np.concatenate([_different_words(*part)[1] for part in words.parts(data, offsets)]))
                grams = np.concatenate([grams, pd.unique(grams >> 8) + BACKED_OFF])
                yield pa.record_batch([pa.array(np.full(len(grams), blocks[start])), pa.array(grams)], [BLOCK, "gram"])


def _with_gains_by_block(documents: DataFrame, table: DataFrame, name: str, kind: str, answer: Callable[[np.ndarray], pa.Array]) -> DataFrame:
    """As _with_gains, for a model of any size: texts meet only the n-grams of their block."""
    text = F.col("text").cast("string")
    # Staged, as the numbers could differ if they were computed again.
    numbered = materialize(documents.drop(name).withColumn(BLOCK, _block_numbers(text)), "text-blocks")
    occurring = numbered.select(BLOCK, text.alias("text")).mapInArrow(_block_grams, f"{BLOCK} long, gram long").distinct()
    needed = occurring.join(table, "gram")

    def found(texts: pa.Table, gains: pa.Table) -> pa.Table:
        answers = answer(text_gains(_sorted_gains(gains), texts["text"].cast(pa.string())))
        return texts.drop_columns([BLOCK]).append_column(name, answers)

    schema = numbered.drop(BLOCK).withColumn(name, F.lit(None).cast(kind)).schema
    scored = numbered.groupBy(BLOCK).cogroup(needed.groupBy(BLOCK)).applyInArrow(found, schema)
    return scored.select(documents.withColumn(name, F.lit(None)).columns)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity``, the chance from 0 to 1 that a text is toxic. A null text counts
    as empty; other columns stay, but for an earlier ``toxicity``."""
    scale = model.scale
    return _with_gains(documents, model, "toxicity", "double", lambda gains: pa.array(logistic(gains @ scale[:-1] + scale[-1])))
