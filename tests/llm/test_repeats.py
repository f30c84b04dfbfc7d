"""Runs of repeated words against testing every period of every stretch."""

import random

import numpy as np
import pytest

from tallyspark.llm import repeats


def _runs(words: list) -> list[tuple[int, int, int]]:
    """All runs by definition: for each period, maximal stretches of equal words that far apart."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(period, len(words) + 1):
            if i == len(words) or words[i] != words[i - period]:
                if i - start >= max(24, 3 * period):
                    found.setdefault((start, i), period)
                start = i - period + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def _words(seed: int) -> list[str]:
    """Words made up for the test: random ones between loops of all kinds."""
    pick, made = random.Random(seed), []
    while len(made) < 300:
        loop = pick.choices("abc"[: pick.randint(1, 3)] + "de" * pick.randint(0, 1), k=pick.randint(1, 25))
        made += (loop * 20)[: pick.randint(1, 5 * len(loop) + 10)]
        made += [str(pick.randrange(10**6)) for _ in range(pick.randint(0, 4))]
    return made


@pytest.mark.parametrize("seed", range(30))
def test_runs_equal_the_definition(seed):
    made = _words(seed)
    codes = np.unique(made, return_inverse=True)[1]
    assert [tuple(r) for r in repeats.find_runs(codes).tolist()] == _runs(made)


def test_one_word_and_few_words():
    assert repeats.find_runs(np.zeros(1000, np.int64)).tolist() == [[0, 1000, 1]]
    assert len(repeats.find_runs(np.zeros(23, np.int64))) == 0
    assert len(repeats.find_runs(np.zeros(0, np.int64))) == 0


def test_documents(spark, monkeypatch):
    texts = [" ".join(_words(seed)) for seed in range(40)]
    texts += [None, "", " \n", "one two", " \t".join(["Ünder", "the", "sea"] * 9) + "\r\n", texts[0], " ".join(_words(50) * 40)]
    table = spark.createDataFrame([(k if k else None, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = sorted(repeats.periodic_runs(table).collect(), key=lambda r: r.doc_id or 0)
    assert len(found) == len(texts)
    for text, row in zip(texts, found):
        spelled = (text or "").encode().split()
        runs = _runs(spelled)
        assert [tuple(r) for r in row.runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed == b" ".join(w for i, w in enumerate(spelled) if i not in dropped).decode()
        if runs:
            best = max(r[1] / r[2] for r in runs)
            assert tuple(row.strongest) == next(r for r in runs if r[1] / r[2] == best)
        else:
            assert row.strongest is None


def test_empty_table(spark):
    assert repeats.periodic_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
