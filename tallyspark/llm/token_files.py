"""Token ids in compact binary files, and the way back.

A file is a row of records; each record holds whole documents and consists of 64-bit
little-endian words, so a reader can map a file into memory:

====================  ==============================================================
``MAGIC``             8 bytes
counts                documents, ids, blocks, coded words
document ids          one signed word per document; ``NO_ID`` stands for a null id
document lengths      ids of each document, its end id included
block offsets         first coded word of each block of ``BLOCK_IDS`` ids, and the end
coded words           selector in the top 4 bits, ids packed from the lowest bit up
``END_MARK``          8 bytes
====================  ==============================================================

A selector says how many ids share the other 60 bits; the fullest word that fits is
taken. Ids of more than 60 bits take two escape words with 32 bits each.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.llm.vocabulary import tokenizer_encoder
from tallyspark.session import materialize

MAGIC = b"TOKENS01"
END_MARK = "\nRECEND\n"
NO_ID = -(2**63)
BLOCK_IDS = 1024
BLOCKS_AT_ONCE = 1024

# Ids per word of selectors 0 to 13; selector 15 marks escape words.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 15
RECORDS_PER_FILE = 32

# Bits that each number below 65,536 needs.
SHORT_BITS = np.ceil(np.log2(np.arange(1 << 16) + 1)).astype(np.uint8)


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coded words of unsigned ids, and the first word of each block with the end."""
    coded, starts, total = [np.zeros(0, np.uint64)], [], 0
    for first in range(0, len(ids), BLOCKS_AT_ONCE * BLOCK_IDS):
        words, begins = _encode_blocks(ids[first : first + BLOCKS_AT_ONCE * BLOCK_IDS])
        coded.append(words)
        starts.append(begins[:-1] + total)
        total += len(words)
    return np.concatenate(coded), np.concatenate([*starts, [total]]).astype(np.int64)


def _encode_blocks(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ids = ids.astype(np.uint64)
    blocks = -(-len(ids) // BLOCK_IDS)
    padded = np.zeros(blocks * BLOCK_IDS, np.uint64)
    padded[: len(ids)] = ids
    choice = _fullest_words(padded.reshape(blocks, BLOCK_IDS))
    takes = np.append(PER_WORD, [1, 1])[choice]
    # Walk through all blocks side by side, from word to word.
    at, opens = np.arange(blocks) * BLOCK_IDS, np.zeros(len(padded), bool)
    ends = np.minimum((np.arange(blocks) + 1) * BLOCK_IDS, len(ids))
    while len(at):
        opens[at] = True
        at = at + takes[at]
        inside = at < ends
        at, ends = at[inside], ends[inside]
    firsts = np.flatnonzero(opens)
    chosen = choice[firsts]
    slots = np.cumsum(1 + (chosen == ESCAPE)) - (1 + (chosen == ESCAPE))
    total = len(firsts) + int((chosen == ESCAPE).sum())
    coded = np.zeros(total, np.uint64)
    longer = np.concatenate([padded, np.zeros(64, np.uint64)])
    for selector, count in enumerate(PER_WORD):
        rows = np.flatnonzero(chosen == selector)
        word = np.full(len(rows), selector << 60, np.uint64)
        for k in range(count if len(rows) else 0):
            # A word at the end of a block reaches into the next one; those ids are left out.
            at = firsts[rows] + k
            word |= np.where(at // BLOCK_IDS == firsts[rows] // BLOCK_IDS, longer[at], 0).astype(np.uint64) << np.uint64(k * (60 // count))
        coded[slots[rows]] = word
    rows = np.flatnonzero(chosen == ESCAPE)
    coded[slots[rows]] = np.uint64(ESCAPE << 60) | (padded[firsts[rows]] & np.uint64(2**32 - 1))
    coded[slots[rows] + 1] = np.uint64(ESCAPE << 60) | (padded[firsts[rows]] >> np.uint64(32))
    starts = slots[np.searchsorted(firsts, np.arange(blocks) * BLOCK_IDS)]
    return coded, np.append(starts, total)


def _fullest_words(ids: np.ndarray) -> np.ndarray:
    """Per id, the selector of the fullest word that can start there."""
    bits = SHORT_BITS[ids & np.uint64(0xFFFF)]
    for k in range(1, 4) if ids.max() > 0xFFFF else ():
        part = (ids >> np.uint64(16 * k)) & np.uint64(0xFFFF)
        bits = np.where(part > 0, SHORT_BITS[part] + 16 * k, bits).astype(np.uint8)
    choice = np.full(ids.shape, ESCAPE, np.uint8)
    widest, reach = bits.copy(), 1
    for selector in range(len(PER_WORD) - 1, -1, -1):
        count = int(PER_WORD[selector])
        while reach < count:  # widest[i] covers ids i to i + reach - 1 of the same block
            step = min(reach, count - reach)
            widest[:, :-step] = np.maximum(widest[:, :-step], widest[:, step:])
            reach += step
        choice[widest <= 60 // count] = selector
    return choice.ravel()


def decode_ids(coded: np.ndarray, starts: np.ndarray, total: int) -> np.ndarray:
    """The ids behind the coded words."""
    ids = np.zeros(total, np.uint64)
    for first in range(0, len(starts) - 1, BLOCKS_AT_ONCE):
        begins, at = starts[first : first + BLOCKS_AT_ONCE + 1], first * BLOCK_IDS
        part = ids[at : at + BLOCKS_AT_ONCE * BLOCK_IDS]
        part[:] = _decode_blocks(coded[begins[0] : begins[-1]], begins - begins[0], len(part))
    return ids


def _decode_blocks(coded: np.ndarray, starts: np.ndarray, total: int) -> np.ndarray:
    """The ids of a run of blocks; all words are unpacked side by side."""
    selector = (coded >> np.uint64(60)).astype(np.int64)
    counts = np.append(PER_WORD, [0, 0])[selector]
    escapes = np.flatnonzero(selector == ESCAPE)[::2]
    counts[escapes] = 1
    # A block's last word may have room for more ids than the block still has.
    before = np.concatenate([[0], np.cumsum(counts)])
    blocks = len(starts) - 1
    sizes = np.full(blocks, BLOCK_IDS)
    sizes[-1:] = total - (blocks - 1) * BLOCK_IDS
    surplus = before[starts[1:]] - before[starts[:-1]] - sizes
    counts[starts[1:] - 1] -= surplus * (selector[starts[1:] - 1] != ESCAPE)
    first = np.cumsum(counts) - counts
    ids = np.zeros(total, np.uint64)
    for code, count in enumerate(PER_WORD):
        rows = np.flatnonzero(selector == code)
        width = 60 // int(count)
        for k in range(count if len(rows) else 0):
            rows = rows[counts[rows] > k]
            ids[first[rows] + k] = (coded[rows] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    low, high = coded[escapes] & np.uint64(2**32 - 1), coded[escapes + 1] & np.uint64(2**32 - 1)
    ids[first[escapes]] = low | (high << np.uint64(32))
    return ids


def pack_record(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One record of a file, without its end mark."""
    coded, starts = encode_ids(ids)
    counts = [len(doc_ids), len(ids), len(starts) - 1, len(coded)]
    parts = [np.array(counts), doc_ids, lengths, starts]
    return MAGIC + b"".join(p.astype("<i8").tobytes() for p in parts) + coded.astype("<u8").tobytes()


def unpack_records(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, lengths and token ids of each record of a file."""
    at = 0
    while at < len(content):
        if content[at : at + 8] != MAGIC:
            raise ValueError(f"no token record at byte {at}")
        docs, total, blocks, coded = np.frombuffer(content, "<i8", 4, at + 8).tolist()
        numbers = np.frombuffer(content, "<i8", 2 * docs + blocks + 1, at + 40)
        at += 40 + 8 * len(numbers)
        words = np.frombuffer(content, "<u8", coded, at)
        yield numbers[:docs], numbers[docs : 2 * docs], decode_ids(words, numbers[2 * docs :], total)
        at += 8 * coded + len(END_MARK)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode every text, add ``end_id``, and write the ids in ascending order of document id.

    ``tokenizer`` is the JSON text of a tokenizers definition. Null texts count as empty,
    null ids come first, rows with equal ids stay side by side, and other columns are
    ignored. Files go through Spark's own writer, so a repeated task leaves no traces.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer_encoder(tokenizer)
        for batch in batches:
            doc_ids = batch.column(0).fill_null(NO_ID).to_numpy()
            for first, ids, lengths in encoder.encode(batch.column(1)):
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                record = pack_record(doc_ids[first : first + len(lengths)], lengths + 1, ids)
                yield pa.record_batch([pa.array([record], pa.binary())], ["record"])

    ordered = documents.select(F.col(id_col).cast("long"), F.col(text_col).cast("string"))
    ordered = ordered.repartitionByRange(ordered.columns[0]).sortWithinPartitions(ordered.columns[0])
    coded = ordered.mapInArrow(records, "record binary")
    # The text writer copies the bytes of a string as they are and ends each row with lineSep.
    writer = coded.select(F.col("record").cast("string")).write.option("lineSep", END_MARK)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "none").text(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before
    it), n_tokens with the end id, and ids_crc32 over its ids as 32-bit integers."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                start = 0
                for doc_ids, lengths, ids in unpack_records(content.as_buffer().to_pybytes()):
                    ends = np.cumsum(lengths)
                    wide = ids.astype("<u4")
                    sums = [zlib.crc32(wide[a:b]) for a, b in zip((ends - lengths).tolist(), ends.tolist())]
                    yield pa.record_batch(
                        [
                            pa.array([path] * len(doc_ids)),
                            pa.array(doc_ids, mask=doc_ids == NO_ID),
                            pa.array(start + ends - lengths),
                            pa.array(lengths),
                            pa.array(sums, pa.int64()),
                        ],
                        ["path", "doc_id", "start_in_file", "n_tokens", "ids_crc32"],
                    )
                    start += int(ends[-1])

    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    schema = "path string, doc_id long, start_in_file long, n_tokens long, ids_crc32 long"
    rows = materialize(files.mapInArrow(documents, schema), "token-documents")
    # Files are numbered by the partition that wrote them, then by their place in it.
    number = [F.regexp_extract("path", r"part-(\d+)-.*-c(\d+)[^/]*$", k).cast("long") for k in (1, 2)]
    totals = rows.groupBy("path").agg(F.sum("n_tokens").alias("in_file"))
    before = Window.orderBy(*number).rowsBetween(Window.unboundedPreceding, -1)
    bases = totals.select("path", F.coalesce(F.sum("in_file").over(before), F.lit(0)).alias("base"))
    return rows.join(bases, "path").select(
        "doc_id", (F.col("base") + F.col("start_in_file")).alias("start"), "n_tokens", "ids_crc32"
    )
