"""Spelling variants against comparing all pairs of words."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tallyspark.llm import spelling


def _one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(texts: list[str | None]) -> dict[str, tuple]:
    lower = {k: k + 32 for k in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    form = {}
    for w in words:
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None
    result = {}
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, words[w], len(near[w]), words.get(form[w]))
    return result


def _random_texts(alphabet: str, count: int, seed: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join("".join(pick.choices(alphabet, k=pick.randint(4, 9))) for _ in range(200)) for _ in range(count)]


@pytest.mark.parametrize("large_group", [spelling.LARGE_GROUP, 3])
def test_variants_equal_comparing_all_pairs(spark, monkeypatch, large_group):
    monkeypatch.setattr(spelling, "LARGE_GROUP", large_group)
    monkeypatch.setattr(spelling, "RUN_CHARS", 50)
    texts = _random_texts("ab", 10, 1) + _random_texts("abÉé", 10, 2) + [None, "", "12 -- 3"]
    # A chain of ever more frequent spellings, in mixed case, and very long words.
    for k, word in enumerate(["riverbank", "riverbanc", "riverbnc", "rivrbnc"]):
        texts += [word.upper() if k % 2 else word] * 3 * 2 ** k
    texts += ["x" * 3000 + " " + "x" * 2999 + " " + "x" * 1500 + "y" + "x" * 1499] * 3
    table = spark.createDataFrame([(t, 1, "k") for t in texts], "text string, n int, word string")
    found = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()}
    assert found == _expected(texts)


def test_pairs_that_reach_over_many_tiles():
    pick = random.Random(4)
    spelled = sorted({"".join(pick.choices("abc", k=pick.choice([5, 6]))) for _ in range(300)})
    group = np.zeros(len(spelled), np.int64)
    found = set()
    for part in range(spelling.PARTS):  # as if all words shared the letters around every part
        one, other = spelling.one_edit_pairs(spelled, 5, np.full(len(spelled), part), group)
        found |= set(zip(one.tolist(), other.tolist()))
    pairs = {(i, j) for j, b in enumerate(spelled) for i, a in enumerate(spelled[:j]) if min(len(a), len(b)) == 5 and _one_edit(a, b)}
    assert found == pairs


def test_table_without_words(spark):
    for rows in ([], [(None,), ("",)]):
        table = spark.createDataFrame(rows, "text string")
        assert spelling.spelling_variants(table).count() == 0
