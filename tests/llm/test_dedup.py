"""Duplicate removal: exact copies, near copies, shared lines and graph components."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import exact_dedup, graph, line_dedup, rows, simhash

SCHEMA = "doc_id long, text string, source string, `keep_id` string, __row_note string"
WORDS = "river stone light paper cloud music field north silver garden window bridge".split()


def _text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words))


LONG = "é" + _text(1, 4000)
# Rows made up for the test: nulls, empty and long texts, repeated rows and repeated ids.
ODD_ROWS = [
    (1, "a", "s1"), (2, "a", "s2"), (2, "a", "s2"), (3, None, None), (4, "", "s1"), (5, " a", "s1"),
    (None, "a", "s3"), (None, None, None), (6, LONG, "s1"), (7, LONG, "s2"), (8, LONG[:-1] + "x", "s1"),
    (9, "x" * 4096, "s1"), (10, "x" * 4097, "s1"), (11, "x" * 4097, "s1"), (12, "x" * 8192, "s1"), (5, "b", "s1"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(*row, "other", None) for row in ODD_ROWS], SCHEMA)


def test_exact_duplicates_equal_grouping_by_text(documents):
    found = exact_dedup.exact_duplicates(documents).collect()
    assert len(found) == len(ODD_ROWS)
    groups = {}
    for doc_id, text, _ in ODD_ROWS:
        groups.setdefault(text or "", []).append(doc_id)
    expected = sorted(
        (str(doc_id), str(max(i for i in [*groups[text or ""], -1] if i is not None)), len(groups[text or ""]), hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, _ in ODD_ROWS
    )
    assert sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.text_sha256) for r in found) == expected
    assert sum(r.kept for r in found) == len(groups)


def test_blocks_that_repeat_within_and_between_texts(spark):
    block = "y" * exact_dedup.BLOCK_CHARS
    texts = [block * n for n in (1, 2, 3, 4, 5, 5)] + [block + "z" + block]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = {r.doc_id: r.group_size for r in exact_dedup.exact_duplicates(table).collect()}
    assert sizes == {0: 1, 1: 1, 2: 1, 3: 1, 4: 2, 5: 2, 6: 1}


def test_keeping_rows_drops_all_but_one(spark, documents):
    numbered = rows.number_rows(documents)
    kept = rows.keep_rows(numbered, exact_dedup.exact_duplicates(numbered, row_col=rows.ROW).where("kept"))
    assert kept.columns == documents.columns
    assert kept.count() == len({text or "" for _, text, _ in ODD_ROWS})


def test_foreign_row_numbers_are_not_taken(spark):
    table = spark.createDataFrame([(1, "a", 7), (2, "a", 7), (3, "b", None)], "doc_id long, text string, __row long")
    for operator in (exact_dedup.exact_duplicates, simhash.near_duplicates):
        found = operator(table).collect()
        assert sorted((r.doc_id, r.kept) for r in found) in ([(1, True), (2, False), (3, True)], [(1, False), (2, True), (3, True)])
    name = rows.unused_name(table)
    numbered = rows.number_rows(table, name)
    kept = rows.keep_rows(numbered, exact_dedup.exact_duplicates(numbered, row_col=name).where("kept"), name)
    assert sorted(map(tuple, kept.select("doc_id", "__row").collect())) == [(2, 7), (3, None)]


def _groups(prints: dict[int, int], max_bits: int) -> dict[int, int]:
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def test_near_duplicates_equal_comparison_of_all_pairs(spark):
    texts = [_text(k // 4, 300) + (f" extra{k}" if k % 4 else "") for k in range(80)] + [None, "", "one", "ONE", "one two"]
    found = simhash.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    prints = {k: simhash.fingerprint(text) for k, text in enumerate(texts)}
    assert {r.doc_id: int(r.fingerprint, 16) for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == _groups(prints, 2)
    assert sum(r.kept for r in found) == len(set(_groups(prints, 2).values()))


def test_near_duplicates_of_odd_rows(documents):
    found = simhash.near_duplicates(documents).collect()
    assert len(found) == len(ODD_ROWS)
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {3}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("paired_group", [1, 256])
def test_near_links_find_every_pair(spark, monkeypatch, max_bits, paired_group):
    monkeypatch.setattr(simhash, "PAIRED_GROUP", paired_group)
    pick = random.Random(5)
    prints = set()
    for _ in range(20):
        start = pick.getrandbits(64)
        prints |= {start ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 3))) for _ in range(6)}
    signed = sorted(p - (1 << 64) if p >> 63 else p for p in prints)
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    found = {(r.a, r.b) for r in simhash.near_links(table, max_bits).collect()}
    assert found == {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits}


def test_components_of_chains_stars_and_rings(spark):
    links = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 130)] + [(200 + k, 200 + (k + 1) % 9) for k in range(9)] + [(7, 7)]
    found = dict(map(tuple, graph.components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 130)} | {k: 200 for k in range(200, 209)}


def test_lines_that_many_sites_share_are_removed(spark):
    texts = [(k, f"own {k}\n  Shared banner \n\nrare", f"site{k % 8}") for k in range(40)]
    texts += [(100 + k, "four sites\nrare\n", f"site{k}") for k in range(4)] + [(200, None, "site1"), (201, "", None), (202, "Shared banner", None)]
    table = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, source string, lines string")
    found = {r.doc_id: r for r in line_dedup.remove_shared_lines(table, min_sites=5).collect()}
    assert found[0].text == "own 0\n" and (found[0].lines, found[0].removed_lines) == (4, 2)
    assert found[100].text == "four sites\n"
    assert found[200].text is None and found[200].lines == 0
    assert found[201].text == "" and found[202].text == ""


def test_near_threshold_lines_are_counted_exactly(spark):
    lines = [(n, 0, f"site{k}") for n in range(1, 60) for k in range(n)]
    table = spark.createDataFrame(lines, "key0 long, key1 long, site string")
    assert sorted(r.key0 for r in line_dedup.shared_lines(table, 30).collect()) == list(range(30, 60))


@pytest.mark.parametrize("operator", [exact_dedup.exact_duplicates, simhash.near_duplicates, line_dedup.remove_shared_lines])
def test_empty_tables(documents, operator):
    assert operator(documents.where(F.lit(False))).count() == 0
