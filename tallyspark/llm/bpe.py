"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

For every prefix of a word there is exactly one last token of its encoding: the token
that ends there and is compatible with the last token of the prefix before it. So one
pass over the word, with all vocabulary entries that end at each byte from an automaton,
finds the encoding without carrying out any merge.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.vocabulary import WordEncoder

# How byte-level encoders of this kind split text before merging.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
REMEMBERED_PAIRS = 500_000
# Ids of one text that are turned into bytes at once.
DECODED_IDS = 1 << 20


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a vocabulary file.

    Printable Latin-1 bytes stand for themselves, all others for letters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + k): byte for k, byte in enumerate(rest)}


class BytePairModel:
    """A byte-level vocabulary with its merges, from the JSON text of its definition."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        letters = byte_letters()
        self.id_of = {bytes(letters[c] for c in token): i for token, i in parts["model"]["vocab"].items()}
        self.special = {t["content"].encode(): t["id"] for t in parts.get("added_tokens", [])}
        self.bytes_of = {i: token for token, i in (self.id_of | self.special).items()}
        # Merges by their two ids, and how and when each token comes about.
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.born = dict.fromkeys(self.bytes_of, -1)
        for rank, merge in enumerate(parts["model"]["merges"]):
            left, right = (bytes(letters[c] for c in half) for half in (merge.split(" ") if isinstance(merge, str) else merge))
            pair, whole = (self.id_of[left], self.id_of[right]), self.id_of[left + right]
            self.merged[pair] = rank
            if whole not in self.halves:
                self.halves[whole], self.born[whole] = pair, rank
        self.endings = ahocorasick.Automaton()
        for token, i in self.id_of.items():
            self.endings.add_word(token.decode("latin-1"), (len(token), i))
        self.endings.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.stable: dict[int, bool] = {}
        self.splitter = regex.compile("(" + "|".join(regex.escape(t.decode()) for t in self.special) + ")") if self.special else None

    def compatible(self, left: int, right: int) -> bool:
        """Whether the two tokens stay as they are when their bytes stand side by side."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._compatible(left, right)
        return known

    def _compatible(self, left: int, right: int) -> bool:
        # Undo the merges of both tokens, the latest first, and look at the two parts that
        # meet at the border: they would have merged if that merge came before the ones undone.
        left_gone = right_gone = len(self.merged)
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and rank < left_gone and rank <= right_gone:
                return False
            if self.born[left] < 0 and self.born[right] < 0:
                return True
            if self.born[left] > self.born[right]:
                left_gone, left = self.born[left], self.halves[left][1]
            else:
                right_gone, right = self.born[right], self.halves[right][0]

    def whole(self, token: int) -> bool:
        """Whether the token's own bytes encode to the token."""
        known = self.stable.get(token)
        if known is None:
            known = token not in self.halves or (
                all(map(self.whole, self.halves[token])) and self._meets_only_at_end(*self.halves[token])
            )
            self.stable[token] = known
        return known

    def _meets_only_at_end(self, left: int, right: int) -> bool:
        """Whether two halves stay whole until they merge with each other."""
        rank = self.merged.pop((left, right))
        try:
            return self._compatible(left, right)
        finally:
            self.merged[left, right] = rank

    def encode_part(self, part: bytes) -> list[int]:
        """Ids of one split part: the last token of every prefix, then the way back."""
        token = self.id_of.get(part)
        if token is not None and self.whole(token):
            return [token]
        last, size = [-1] * (len(part) + 1), [0] * (len(part) + 1)
        for end, (length, token) in self.endings.iter(part.decode("latin-1")):
            end += 1
            if last[end] < 0:
                before = end - length
                if self.whole(token) if not before else last[before] >= 0 and self.compatible(last[before], token):
                    last[end], size[end] = token, length
        ids, at = [], len(part)
        while at:
            ids.append(last[at])
            at -= size[at]
        return ids[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a text; names of special tokens in it become their ids."""
        ids: list[int] = []
        for piece in self.splitter.split(text) if self.splitter else [text]:
            special = self.special.get(piece.encode())
            if special is not None:
                ids.append(special)
            else:
                for part in SPLIT.findall(piece):
                    ids.extend(self.encode_part(part.encode()))
        return ids

    @property
    def spelling(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes of all tokens in one row, and each id's first byte and length."""
        size = max(self.bytes_of) + 1
        lengths = np.array([len(self.bytes_of.get(i, b"")) for i in range(size)])
        letters = b"".join(self.bytes_of.get(i, b"") for i in range(size))
        return np.frombuffer(letters, np.uint8), np.cumsum(lengths) - lengths, lengths


@lru_cache(maxsize=1)
def worker_model(definition: str) -> tuple[BytePairModel, WordEncoder, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The model of a definition, its encoder and spelling, kept for the worker's life."""
    model = BytePairModel(definition)

    def encode(spelled: list[bytes]) -> list[list[int]]:
        return [model.encode(word.decode("utf-8", "replace")) for word in spelled]

    return model, WordEncoder(encode, keep_space=True, fold_case=False), model.spelling


def decode_ids(ids: np.ndarray, counts: np.ndarray, spelling: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[bytes]:
    """The UTF-8 text of each run of ids; broken characters become U+FFFD."""
    if len(counts) == 1:
        runs = [_letters(ids[k : k + DECODED_IDS], spelling)[0] for k in range(0, len(ids), DECODED_IDS)]
        yield b"".join(runs).decode("utf-8", "replace").encode()
        return
    text, ends = _letters(ids, spelling)
    borders = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(counts)])].tolist()
    for first, last in zip(borders, borders[1:]):
        yield text[first:last].decode("utf-8", "replace").encode()


def _letters(ids: np.ndarray, spelling: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[bytes, np.ndarray]:
    """The bytes of all ids in a row, and where each id's bytes end."""
    letters, firsts, lengths = spelling
    sizes = lengths[ids]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return letters[np.repeat(firsts[ids] - ends + sizes, sizes) + np.arange(total)].tobytes(), ends


def round_trip(documents: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode its ids again.

    Returns per document: doc_id, n_tokens, ids_sha256 over the ids as little-endian
    32-bit integers, and decoded_sha256 over the decoded text in UTF-8. Null texts count
    as empty, null ids stay null, each repeated row has its own result, and other columns
    are ignored. ``encode_documents`` returns the ids themselves.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder, spelling = worker_model(definition)
        for batch in batches:
            counts, ids_sha, text_sha = [], [], []
            for _, ids, per_text in encoder.encode(batch.column(1)):
                ends = np.cumsum(per_text).tolist()
                counts.extend(per_text.tolist())
                ids_sha.extend(hashlib.sha256(ids[a:b].astype("<u4")).hexdigest() for a, b in zip([0, *ends], ends))
                text_sha.extend(hashlib.sha256(text).hexdigest() for text in decode_ids(ids, per_text, spelling))
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return _texts(documents, id_col, text_col).mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def encode_documents(documents: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and the list of token ids of every text; nulls as in ``round_trip``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, encoder, _ = worker_model(definition)
        for batch in batches:
            for first, ids, counts in encoder.encode(batch.column(1)):
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                yield pa.record_batch([batch.column(0).slice(first, len(counts)), lists], ["doc_id", "ids"])

    return _texts(documents, id_col, text_col).mapInArrow(encode, "doc_id long, ids array<int>")


def _texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

