"""Text-preparation jobs over a folder of Parquet tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import bpe, exact_dedup, language, line_dedup, neighbours, packing, quality, simhash, token_files, toxicity
from tallyspark.llm.labelled import fold
from tallyspark.llm.rows import ROW
from tallyspark.session import stage_path

SEQUENCE_TOKENS = 4096


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizers file; the folder defaults to ``TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that five or more sources share."""
    return line_dedup.remove_shared_lines(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors by inner product for every vector whose id 20 divides."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents")).drop(ROW)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_bits=2).drop(ROW)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in training sequences of 4,096 tokens."""
    definition = tokenizer_definition("word_bpe_49k.json")
    return packing.pack_documents(_table(spark, folder, "documents"), definition, end_id=1, capacity=SEQUENCE_TOKENS)


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files and list what reading them back gives."""
    target = stage_path(spark, "token-files")
    definition = tokenizer_definition("word_bpe_49k.json")
    token_files.write_token_files(_table(spark, folder, "documents"), target, definition, end_id=2)
    return token_files.read_token_files(spark, target)


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of every document and of the text they decode to."""
    return bpe.round_trip(_table(spark, folder, "documents"), tokenizer_definition("byte_bpe_50k.json"))


def _predicted(score: str, least: float) -> Column:
    return (F.col(score) >= least).cast("int").alias("predicted")


def fit_toxicity(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """The toxicity model of a folder's labels; it never learns from fold 0 of 5."""
    part = fold("doc_id", 5)
    return toxicity.fit_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"), part > 1, part == 1)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic; rows of fold 0 were held out."""
    scored = toxicity.score_toxicity(_table(spark, folder, "documents"), fit_toxicity(spark, folder))
    held_out = (fold("doc_id", 5) == 0).alias("held_out")
    return scored.select("doc_id", held_out, F.col("toxicity").alias("score"), _predicted("toxicity", 0.5))


def fit_language(spark: SparkSession, folder: str) -> language.LanguageModel:
    """The language model of a folder's documents; it never learns from fold 2 of 4."""
    return language.fit_language(_table(spark, folder, "documents"), fold("doc_id", 4) != 2)


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; rows of fold 2 were held out."""
    found = language.identify_language(_table(spark, folder, "documents"), fit_language(spark, folder))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality; rows of fold 0 were held out."""
    part, documents = fold("doc_id", 5), _table(spark, folder, "documents")
    model = quality.fit_quality(documents, _table(spark, folder, "labels"), part != 0)
    scored = quality.score_quality(documents, model)
    return scored.select("doc_id", (part == 0).alias("held_out"), "score", _predicted("score", 0.3))
