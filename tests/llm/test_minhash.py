"""MinHash fingerprints against exact shares of common shingles."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import minhash, words

LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _text(seed: int, count: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices(LETTERS, k=5)) for _ in range(count)]


def _shingles(text: str) -> set[tuple[str, ...]]:
    padded = [""] * 4 + text.lower().split() + [""] * 4
    return {tuple(padded[i : i + 5]) for i in range(len(padded) - 4)}


def _share(one: str, other: str) -> float:
    a, b = _shingles(one), _shingles(other)
    return len(a & b) / len(a | b)


def _changed(text: list[str], places: int, seed: int) -> str:
    pick, text = random.Random(seed), list(text)
    for at in pick.sample(range(len(text)), places):
        text[at] = "changed"
    return " ".join(text)


def test_jaccard_equals_that_of_word_sets():
    base = _text(1, 300)
    texts = [" ".join(base), _changed(base, 5, 1), _changed(base, 40, 2), "", " \t", "one", "one two", "Ünder the sea, one two three four"]
    for one in texts:
        for other in texts:
            assert minhash.jaccard(one, other) == pytest.approx(_share(one, other))


def test_likeness_estimates_jaccard(spark):
    base = _text(2, 500)
    rows = [(k, " ".join(base), _changed(base, k, k)) for k in range(0, 120, 10)] + [(200, None, ""), (201, "a b", "a c"), (202, "x", None)]
    table = spark.createDataFrame(rows, "id int, a string, b string")
    prints = table.select("*", minhash.fingerprints(F.col("a")).alias("pa"), minhash.fingerprints(F.col("b")).alias("pb"))
    found = prints.select("a", "b", minhash.likeness(F.col("pa"), F.col("pb")).alias("near")).collect()
    for row in found:
        assert row.near == pytest.approx(_share(row.a or "", row.b or ""), abs=0.17)


def test_long_text_is_hashed_as_a_whole(monkeypatch):
    text = (" ".join(_text(3, 5000)) + "  ").encode()
    data, offsets = np.frombuffer(text * 2, np.uint8), np.array([0, len(text), len(text), 2 * len(text)])
    whole = minhash.shingle_hashes(data, offsets)
    monkeypatch.setattr(words, "SLICE_BYTES", 1000)
    parts = minhash.shingle_hashes(data, offsets)
    assert (whole[0] == parts[0]).all() and (whole[1] == parts[1]).all()
    prints = minhash.signatures(*whole)
    assert (prints[0] == prints[2]).all() and (prints[0] != prints[1]).any()


def test_groups_equal_those_of_all_pairs(spark):
    texts: list[str | None] = []
    for seed in range(4):  # groups of near copies, in which chains lead further than one link
        base = _text(10 + seed, 120)
        texts += [_changed(base, places, places) for places in (0, 1, 1, 2, 3, 8, 15)] + [" ".join(base[k : k + 100]) for k in (0, 8, 16, 20)]
    texts += ["", None, "  ", "one", "one", "One", "one two three", texts[0]]
    ids = [*range(len(texts) - 1), None]
    group = list(range(len(texts)))
    for i, one in enumerate(texts):
        for j, other in enumerate(texts[:i]):
            if _share(one or "", other or "") >= 0.8:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min(i for i, h in zip(ids, group) if h == g and i is not None) for g in set(group)}
    table = spark.createDataFrame([(i, t, "other") for i, t in zip(ids, texts)], "doc_id long, text string, digest string")
    found = minhash.near_duplicates(table).collect()
    assert sorted((str(r.doc_id), r.group_id) for r in found) == sorted((str(i), least[g]) for i, g in zip(ids, group))


def test_empty_table(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert minhash.near_duplicates(table).count() == 0
