"""Turns raw documents into packed training sequences, one written stage after another.

All stages take an empty table, treat a null text as an empty one and each repeated row as a
document of its own, allow null ids, and keep columns that they don't know, whatever their names.
Stages that read texts in Python make the session hand them over in small batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import exact_dedup, language, packing, queries, simhash, toxicity
from tallyspark.llm.rows import keep_rows, number_rows, unused_name
from tallyspark.session import discard_staged, send_small_batches, stage_path

# A document is toxic from this chance on.
TOXIC_FROM = 0.5


def _with_plain_names(docs: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """The table with all columns but ``text`` renamed, so that no name clashes with what an
    operator adds, and the new name of each column."""
    names = {c: "text" if c == "text" else f"column{k}" for k, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), names


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of each text, and drop documents in no language.

    Those are the ones with an empty text or without any letter.
    """
    send_small_batches(spark)
    plain, names = _with_plain_names(docs)
    found = language.identify_language(plain, queries.fit_language(spark, sf_dir))
    names["lang"] = "lang_pred"
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*(F.col(name).alias(c) for c, name in names.items()))


def ordinary_tone(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents."""
    send_small_batches(spark)
    plain, names = _with_plain_names(docs)
    found = toxicity.score_toxicity(plain, queries.fit_toxicity(spark, sf_dir))
    return found.where(F.col("toxicity") < TOXIC_FROM).select(*(F.col(name).alias(c) for c, name in names.items()))


def different_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with the same text, the one with the largest id."""
    row = unused_name(docs)
    numbered = number_rows(docs, row)
    return keep_rows(numbered, exact_dedup.exact_duplicates(numbered, row_col=row).where("kept"), row)


def distinct_contents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    send_small_batches(spark)
    row = unused_name(docs)
    numbered = number_rows(docs, row)
    near = simhash.near_duplicates(numbered, shingle_words=3, max_bits=2, row_col=row)
    return keep_rows(numbered, near.where("kept"), row)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document that is left in training sequences."""
    send_small_batches(spark)
    definition = queries.tokenizer_definition("word_bpe_49k.json")
    return packing.pack_documents(docs, definition, end_id=1, capacity=queries.SEQUENCE_TOKENS)


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("known_language", known_language),
    ("ordinary_tone", ordinary_tone),
    ("different_texts", different_texts),
    ("distinct_contents", distinct_contents),
    ("training_sequences", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each works on the written result of the last, which
    is then deleted."""
    docs, finished = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, stage in STAGES:
        written = stage_path(spark, name)
        with discard_staged(spark) as discarded:
            stage(spark, docs, sf_dir).write.parquet(written)
            discarded.extend(finished)
        docs, finished = spark.read.parquet(written), [written]
    return docs
