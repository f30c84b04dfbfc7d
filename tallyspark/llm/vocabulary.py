"""Token ids of whole columns of texts, encoding each different word only once.

Encoders of the byte-pair kind never merge across the borders at which ``words`` cuts,
so the ids of a text are the ids of its words in order. An encoder remembers the words it
has seen, across batches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

from tallyspark.llm import words

# Different words that an encoder remembers before it starts afresh, and their bytes; about 100 MB.
REMEMBERED_WORDS, REMEMBERED_BYTES = 1_200_000, 32 << 20
# Longer words are compared one by one, shorter ones side by side.
LONG_WORD = 256


class WordEncoder:
    """Encodes columns of texts through a function from words to id lists."""

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], keep_space: bool, fold_case: bool):
        self.encode_words = encode
        self.keep_space = keep_space
        self.fold_case = fold_case
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of the words
        self.entry = np.zeros(0, np.int32)  # the entry of each of them
        self.entries = 0
        # Where the ids and the bytes of each entry start, and how many there are.
        self.first, self.count, self.at, self.size = (np.zeros(1 << 16, np.int32) for _ in range(4))
        self.ids, self.used = np.zeros(1 << 18, np.uint32), 0
        self.letters, self.spelled = np.zeros(1 << 18, np.uint8), 0

    def encode(self, column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (first row, all ids in order, number of ids of each text) for runs of rows."""
        for first, data, offsets in words.text_slices(column):
            found = [self._encode_slice(*part) for part in words.parts(data, offsets, self.keep_space)]
            if len(found) == 1:
                yield first, *found[0]
            else:  # one long text
                ids = np.concatenate([ids for ids, _ in found])
                yield first, ids, np.array([len(ids)])

    def _encode_slice(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.fold_case and b"<|" not in data.tobytes():
            data = words.LOWER[data]
        starts, lengths = words.cut_words(data, offsets, self.keep_space)
        codes, different = pd.factorize(words.hash_words(data, starts, lengths))
        if self.entries + len(different) > REMEMBERED_WORDS or self.spelled + len(data) > REMEMBERED_BYTES:
            self.forget()
        entries = self._look_up(different, codes, data, starts, lengths)[codes]
        # Different words can have the same hash. Those that aren't the remembered one are encoded anew.
        others = np.flatnonzero(~self._same_bytes(entries, data, starts, lengths))
        if len(others):
            entries[others] = self._remember(_cut(data, starts[others], lengths[others]))
        counts, firsts = self.count[entries].astype(np.int64), self.first[entries]
        ends = np.cumsum(counts)
        total = int(ends[-1]) if len(ends) else 0
        ids = self.ids[np.repeat(firsts - ends + counts, counts) + np.arange(total)]
        up_to = np.concatenate([[0], ends])[np.searchsorted(starts, offsets)]
        return ids, np.diff(up_to)

    def _look_up(self, different, codes, data, starts, lengths) -> np.ndarray:
        place = np.searchsorted(self.known, different)
        entries = np.full(len(different), -1)
        if len(self.known):
            at = np.minimum(place, len(self.known) - 1)
            entries = np.where(self.known[at] == different, self.entry[at], -1)
        new = np.flatnonzero(entries < 0)
        if len(new):
            at = np.zeros(len(different), np.int64)
            at[codes] = np.arange(len(codes))
            entries[new] = self._remember(_cut(data, starts[at[new]], lengths[at[new]]))
            new = new[np.argsort(different[new])]
            self.known = np.insert(self.known, place[new], different[new])
            self.entry = np.insert(self.entry, place[new], entries[new])
        return entries

    def _same_bytes(self, entries, data, starts, lengths) -> np.ndarray:
        """Whether each word is spelled as the remembered word of its entry."""
        same = self.size[entries] == lengths
        mine = words.eight_bytes(data)
        known = np.ndarray((len(self.letters) - 8,), "<u8", buffer=self.letters, strides=(1,))
        rows, done = np.flatnonzero(same), 0
        while len(rows):
            differing = mine[starts[rows] + done] ^ known[self.at[entries[rows]] + done]
            equal = (differing & words.KEEP[np.minimum(lengths[rows] - done, 8)]) == 0
            same[rows[~equal]] = False
            done += 8
            rows = rows[equal & (lengths[rows] > done)]
            if done >= LONG_WORD:
                break
        for row in rows.tolist():
            start, at, size = int(starts[row]), int(self.at[entries[row]]), int(lengths[row])
            same[row] = np.array_equal(data[start : start + size], self.letters[at : at + size])
        return same

    def _remember(self, spelled: list[bytes]) -> np.ndarray:
        encoded = self.encode_words(spelled)
        counts, sizes = (np.fromiter(map(len, part), np.int64, len(part)) for part in (encoded, spelled))
        flat = np.fromiter((i for ids in encoded for i in ids), np.uint32, int(counts.sum()))
        letters = np.frombuffer(b"".join(spelled), np.uint8)
        entries = np.arange(self.entries, self.entries + len(encoded))
        self.entries += len(encoded)
        self.first, self.count, self.at, self.size = (_grown(a, self.entries) for a in (self.first, self.count, self.at, self.size))
        self.ids, self.letters = _grown(self.ids, self.used + len(flat)), _grown(self.letters, self.spelled + len(letters) + 16)
        self.count[entries], self.size[entries] = counts, sizes
        self.first[entries] = self.used + np.cumsum(counts) - counts
        self.at[entries] = self.spelled + np.cumsum(sizes) - sizes
        self.ids[self.used : self.used + len(flat)] = flat
        self.letters[self.spelled : self.spelled + len(letters)] = letters
        self.used += len(flat)
        self.spelled += len(letters)
        return entries


def _cut(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> list[bytes]:
    text = data.tobytes()
    return [text[a:b] for a, b in zip(starts.tolist(), (starts + lengths).tolist())]


def _grown(array: np.ndarray, size: int) -> np.ndarray:
    if size <= len(array):
        return array
    return np.concatenate([array, np.zeros(max(size, 2 * len(array)) - len(array), array.dtype)])


def tokenizer_encoder(definition: str) -> WordEncoder:
    """A new encoder of a tokenizers definition (its JSON text) that drops white space and folds case.

    Each task makes its own, so that its words don't stay in the worker during later jobs.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    model = tokenizer.model

    def encode(spelled: list[bytes]) -> list[list[int]]:
        ids: list = [None] * len(spelled)
        rest = []
        for i, word in enumerate(spelled):
            if word.isalpha() and word.islower():  # one plain word: only merges are left to do
                ids[i] = [token.id for token in model.tokenize(word.decode())]
            else:
                rest.append(i)
        for i, found in zip(rest, tokenizer.encode_batch_fast([spelled[i].decode() for i in rest], add_special_tokens=False)):
            ids[i] = found.ids
        return ids

    return WordEncoder(encode, keep_space=False, fold_case=True)
