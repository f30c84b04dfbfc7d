"""Cutting whole batches of texts into words, and hashing the words, in numpy.

A batch of texts arrives as one Arrow column: a byte buffer plus offsets. All work
below is done on that buffer at once, so no Python code runs per character or word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that are cut at once; it bounds the working memory of a task.
SLICE_BYTES = 1 << 20

SPACE, LETTER, MARK, OTHER = 0, 1, 2, 4


def _byte_classes() -> np.ndarray:
    """Class of each byte. OTHER bytes never part from their neighbours.

    The apostrophe starts contractions, and <, | and > write special tokens, so they
    are OTHER, as are digits, control characters and all bytes of non-ASCII letters.
    """
    classes = np.full(256, OTHER, np.uint8)
    for byte in range(0x21, 0x7F):
        if chr(byte).isalpha():
            classes[byte] = LETTER
        elif not chr(byte).isdigit() and chr(byte) not in "'<|>":
            classes[byte] = MARK
    classes[[9, 10, 11, 12, 13, 32]] = SPACE
    return classes


BYTE_CLASS = _byte_classes()
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Masks for the first bytes of such a number, by how many are kept.
KEEP = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD = 256
_BORDER_BYTES = 4096


def release_batches() -> None:
    """Give the memory of earlier batches back, which Arrow would keep for the worker's life."""
    pa.default_memory_pool().release_unused()


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of about SLICE_BYTES.

    Null texts count as empty. A single text longer than a slice comes on its own.
    """
    release_batches()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def parts(data: np.ndarray, offsets: np.ndarray, keep_space: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The slice itself, or a single text longer than a slice in parts that end between words.

    ``keep_space`` is that of ``cut_words``, which finds the same words in the parts.
    """
    at = 0
    while len(data) - at > SLICE_BYTES:
        end = at + SLICE_BYTES
        while end < len(data):
            near = max(end - _BORDER_BYTES, at)
            starts, _ = cut_words(data[near:end], np.array([0, end - near]), keep_space)
            if len(starts) and starts[-1] > 3:  # the bytes before a word decide where it starts
                end = near + int(starts[-1])
                break
            end += _BORDER_BYTES - 8
        end = min(end, len(data))
        yield data[at:end], np.array([0, end - at])
        at = end
    yield data[at:], offsets if not at else np.array([0, len(data) - at])


def cut_words(data: np.ndarray, offsets: np.ndarray, keep_space: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each word in a slice, in order.

    Words end at white space and where ASCII letters meet ASCII punctuation; no word
    spans two texts. With ``keep_space`` a word owns the white space before it, and
    the words cover every byte; white space is then only cut off after a byte that
    surely is no white space itself.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    kind = BYTE_CLASS[data]
    before = np.empty_like(kind)
    before[0], before[1:] = SPACE, kind[:-1]
    edge = (kind ^ before) == (LETTER ^ MARK)
    if keep_space:
        edge |= (kind == SPACE) & _ends_surely(data)
    else:
        edge |= (kind == SPACE) != (before == SPACE)
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge)
    lengths = np.diff(starts, append=len(data))
    if not keep_space:
        word = kind[starts] != SPACE
        starts, lengths = starts[word], lengths[word]
    return starts, lengths


def _ends_surely(data: np.ndarray) -> np.ndarray:
    """Whether the character before each byte is certainly not white space."""
    padded = np.concatenate([np.full(3, 0x20, np.uint8), data])
    one, two, three = padded[2:-1], padded[1:-2], padded[:-3]
    wide = (two == 0xC2) | ((three >= 0xE1) & (three <= 0xE3))
    return (one > 0x20) & ((one < 0x80) | ~wide)


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on as one number, with zeros after the end."""
    padded = np.zeros(len(data) + 16, np.uint8)
    padded[: len(data)] = data
    return np.ndarray((len(data) + 9,), "<u8", buffer=padded, strides=(1,))


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each word."""
    eight = eight_bytes(data)
    keys = _mixed((eight[starts] & KEEP[np.minimum(lengths, 8)]) + lengths.astype(np.uint64) * _MIX)
    rows, done = np.flatnonzero((lengths > 8) & (lengths <= _LONG_WORD)), 8
    while len(rows):
        more = eight[starts[rows] + done] & KEEP[np.minimum(lengths[rows] - done, 8)]
        keys[rows] = _mixed(keys[rows] * _MIX + more)
        done += 8
        rows = rows[lengths[rows] > done]
    for row in np.flatnonzero(lengths > _LONG_WORD):
        word = data[starts[row] : starts[row] + lengths[row]].tobytes()
        keys[row] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
    return keys


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def words_per_text(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of words of each text of a slice."""
    return np.diff(np.searchsorted(starts, offsets))


def spaced_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of bytes without white space (space, \\t to \\r)."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    space = BYTE_CLASS[data] == SPACE
    edge = np.empty(len(data), bool)
    edge[0], edge[1:] = True, space[1:] != space[:-1]
    edge[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(edge)
    lengths = np.diff(starts, append=len(data))
    word = ~space[starts]
    return starts[word], lengths[word]
