"""Token ids: encoding, decoding, files and packing, against the tokenizers library."""

import bisect
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyspark.llm import bpe, packing, queries, token_files, vocabulary, words

# Texts made up for the test, with odd spaces, scripts, contractions and special tokens.
ODD_TEXTS = [
    "", None, " ", "It's DON'T 'S a.'s (foo)bar <|endoftext|>x  <|endoftext|> éx", "x  y    z\x1c q\x1c ",
    "日本語 テスト１２３ 12345 ###foo$$$ ΑΣ. İI", "a" * 3000, "\n\n  b\t\tc \n", "foo<|startoftext|>bar <|STARTOFTEXT|>", "a　 b\x85 c",
]
PIECES = ["a", "b", " ", "  ", "th", "er", "'s", "'", "\n", ".", "é", "中", "-", "0", "<|", "|>", "Z", " ", "́"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, text, "x") for k, text in enumerate(ODD_TEXTS)] + [(None, "no id", "x"), (3, "again", "x"), (3, "again", "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, start string")


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoding(request):
    definition = queries.tokenizer_definition(request.param)
    encoder = vocabulary.tokenizer_encoder(definition) if request.param.startswith("word") else bpe.worker_model(definition)[1]
    return encoder, Tokenizer.from_str(definition)


@settings(max_examples=60, deadline=None)
@given(texts=st.lists(st.lists(st.sampled_from(PIECES), max_size=25).map("".join) | st.text(max_size=30), min_size=1, max_size=20))
def test_ids_equal_the_library(encoding, texts):
    encoder, tokenizer = encoding
    texts = [text.encode("utf-8", "ignore").decode() for text in texts + [t or "" for t in ODD_TEXTS]]
    found = [ids for _, flat, counts in encoder.encode(pa.array(texts)) for ids in np.split(flat, np.cumsum(counts)[:-1])]
    assert [ids.tolist() for ids in found] == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("pair", [("nixMYpXCzqeTjvkh", "VCZNJVEBxGGGpSNT"), ("mqxwg9drv0zg4wzt", "gtdtmo1wdc989a8b")])
def test_words_with_the_same_hash_keep_their_ids(encoding, pair):
    data = np.frombuffer("".join(pair).encode(), np.uint8)
    hashes = words.hash_words(data, np.array([0, 16]), np.array([16, 16]))
    assert hashes[0] == hashes[1]
    encoder, tokenizer = encoding
    for texts in ([" ".join(pair)], [pair[0]], [pair[1], " ".join(pair[::-1])]):
        found = [ids.tolist() for _, flat, counts in encoder.encode(pa.array(texts)) for ids in np.split(flat, np.cumsum(counts)[:-1])]
        assert found == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_long_texts_and_words_are_encoded_whole(encoding, monkeypatch):
    encoder, tokenizer = encoding
    pick = random.Random(8)
    texts = ["".join(pick.choices(PIECES, k=6000)), "x" * 9000 + " y", " ".join(t or "" for t in ODD_TEXTS) * 3, "z" * 300 + "a " + "z" * 300 + "b"]
    monkeypatch.setattr(words, "SLICE_BYTES", 500)
    monkeypatch.setattr(words, "_BORDER_BYTES", 64)
    found = [ids.tolist() for _, flat, counts in encoder.encode(pa.array(texts)) for ids in np.split(flat, np.cumsum(counts)[:-1])]
    assert found == [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]


def test_round_trip_decodes_as_the_library(documents):
    definition = queries.tokenizer_definition("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(definition)
    texts = [r.text or "" for r in documents.collect()]
    ids = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    found = bpe.round_trip(documents, definition)
    digest = lambda data: __import__("hashlib").sha256(data).hexdigest()
    expected = [(len(i), digest(np.array(i, "<u4").tobytes()), digest(tokenizer.decode(i, skip_special_tokens=False).encode())) for i in ids]
    assert sorted(tuple(r)[1:] for r in found.collect()) == sorted(expected)
    assert sorted(r.ids for r in bpe.encode_documents(documents, definition).collect()) == sorted(ids)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 64), st.integers(0, 2**64 - 1), st.integers(1, 2000)), max_size=12))
def test_coded_ids_round_trip(runs):
    token_files.BLOCKS_AT_ONCE = 3
    ids = np.array([value >> (64 - bits) if bits else 0 for bits, value, count in runs for _ in range(count)], np.uint64)
    coded, starts = token_files.encode_ids(ids)
    assert (token_files.decode_ids(coded, starts, len(ids)) == ids).all()


def test_token_files_return_all_documents_in_order(spark, documents, tmp_path):
    definition = queries.tokenizer_definition("word_bpe_49k.json")
    token_files.write_token_files(documents.repartition(5), f"{tmp_path}/tokens", definition, end_id=2)
    found = token_files.read_token_files(spark, f"{tmp_path}/tokens").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_str(definition), 0
    rows = sorted(((-1 if r.doc_id is None else r.doc_id, r.text or "") for r in documents.collect()))
    by_id = sorted(rows, key=lambda r: r[0])
    assert [-1 if r.doc_id is None else r.doc_id for r in found] == [r[0] for r in by_id]
    for row in found:
        assert row.start == start
        start += row.n_tokens
    sums = sorted(zlib.crc32(np.array(tokenizer.encode(t, add_special_tokens=False).ids + [2], "<u4").tobytes()) for _, t in rows)
    assert sorted(r.ids_crc32 for r in found) == sums


def _check_places(pieces, capacity):
    sequences = {}
    for sequence, offset, length in pieces:
        sequences.setdefault(sequence, []).append((offset, length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=300))
def test_plans_place_every_piece_without_gaps(lengths):
    counts = np.bincount(lengths, minlength=65) if lengths else np.zeros(65, int)
    places = packing.plan_sequences(counts, 64)
    assert (np.bincount(places[:, 0], places[:, 2], 65) == counts).all()
    pieces = [(sequence + k, offset, length) for length, _, count, sequence, offset in places.tolist() for k in range(count)]
    _check_places(pieces, 64)


def test_plan_is_near_the_lower_bound():
    lengths = [min(4096, int(random.Random(k).lognormvariate(6, 1.1)) + 1) for k in range(20_000)]
    places = packing.plan_sequences(np.bincount(lengths, minlength=4097), 4096)
    assert (places[:, 3] + places[:, 2]).max() <= 1.01 * -(-sum(lengths) // 4096)


@pytest.mark.parametrize("shortest,longest", [(600, 4000), (520, 2000), (1300, 1430)])
def test_plan_without_short_pieces_is_near_best_fit(shortest, longest):
    pick = random.Random(1)
    lengths = sorted((pick.randint(shortest, longest) for _ in range(6000)), reverse=True)
    free = []  # best-fit decreasing: the fullest sequence that has room
    for length in lengths:
        at = bisect.bisect_left(free, length)
        left = (free.pop(at) if at < len(free) else 4096) - length
        bisect.insort(free, left)
    places = packing.plan_sequences(np.bincount(lengths, minlength=4097), 4096)
    assert (places[:, 3] + places[:, 2]).max() <= 1.01 * len(free)


def test_packed_documents_are_whole(documents):
    definition = queries.tokenizer_definition("word_bpe_49k.json")
    found = packing.pack_documents(documents.repartition(4), definition, end_id=1, capacity=100).collect()
    tokenizer = Tokenizer.from_str(definition)
    expected = []
    for row in documents.collect():
        ids = tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        expected += [(str(row.doc_id), k, at, len(ids[at : at + 100]), zlib.crc32(np.array(ids[at : at + 100], "<u4").tobytes())) for k, at in enumerate(range(0, len(ids), 100))]
    assert sorted((str(r.doc_id), r.piece, r.start, r.length, r.ids_crc32) for r in found) == sorted(expected)
    _check_places([(r.sequence_id, r.offset, r.length) for r in found], 100)


def test_empty_tables(spark, documents, tmp_path):
    none = documents.where(F.lit(False))
    word, byte = (queries.tokenizer_definition(n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json"))
    assert packing.pack_documents(none, word, end_id=1).count() == 0
    assert bpe.round_trip(none, byte).count() == 0
    token_files.write_token_files(none, f"{tmp_path}/none", word, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0
