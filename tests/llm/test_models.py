"""Classifiers and nearest neighbours: accuracy on held-out rows, and odd rows."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import language, neighbours, quality, queries, toxicity, words
from tallyspark.llm.labelled import sampled, sampled_evenly

SYLLABLES = {"aa": ["ka", "to", "mi", "re", "su"], "bb": ["bra", "gno", "vli", "zhu", "pte"]}
INSULTS = ["flumph", "flumphen", "drozzle"]  # invented words that mark toxic rows of the test


def _words(pick, lang, count):
    return ["".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 3))) for _ in range(count)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Invented texts in two languages; some hold insults, some are broken by symbols."""
    pick, documents, labels = random.Random(4), [], []
    for k in range(1200):
        lang = pick.choice(["aa", "bb"])
        text, toxic, good = _words(pick, lang, pick.randint(20, 120)), k % 4 == 0, k % 3 != 0
        for at in range(0, len(text), 12) if toxic else ():
            text[at] = pick.choice(INSULTS)
        documents.append((k, " ".join(text if good else [w + pick.choice(["###", "%%%"]) for w in text]), lang, 1.5))
        labels.append((k, int(good), int(toxic)))
    documents += [(5000, None, None, None), (5001, "", "aa", None), (5002, "123 !!", "bb", None), (None, "kato", "aa", None), (None, "kato", "aa", None)]
    table = spark.createDataFrame(documents, "doc_id long, text string, lang string, score double")
    return table, spark.createDataFrame(labels + [(None, 1, 1), (7777, None, None)], "doc_id long, quality int, toxic int")


def _accuracy(scored, labels, column, label):
    rows = scored.where("doc_id % 5 = 0").join(labels, "doc_id").select(column, label).collect()
    return np.mean([(r[0] >= 0.5) == bool(r[1]) for r in rows])


def test_quality(corpus):
    documents, labels = corpus
    scored = quality.score_quality(documents, quality.fit_quality(documents, labels, F.col("doc_id") % 5 != 0))
    assert _accuracy(scored, labels, "score", "quality") > 0.95
    assert scored.where("score between 0 and 1").count() == documents.count()


def test_toxicity(corpus):
    documents, labels = corpus
    model = toxicity.fit_toxicity(documents, labels, F.col("doc_id") % 5 > 1, F.col("doc_id") % 5 == 1)
    scored = toxicity.score_toxicity(documents, model)
    assert _accuracy(scored, labels, "toxicity", "toxic") > 0.95
    assert scored.where("toxicity between 0 and 1").count() == documents.count()


def _kneser_ney_gain(counts, gram):
    """Log ratio of the last byte's chance in toxic and ordinary text; ``counts`` maps n-grams to both counts."""

    def shared(seen, gram):
        if not gram:
            return 1 / 256
        before = {g: len([f for f in seen if f[1:] == g]) for g in {f[1:] for f in seen} if g[:-1] == gram[:-1]}
        lower = shared({f[1:] for f in seen}, gram[1:])
        if not before:
            return lower
        discount = toxicity.DISCOUNT
        return (max(before.get(gram, 0) - discount, 0) + discount * len(before) * lower) / sum(before.values())

    def chance(kind):
        here = {g: both for g, both in counts.items() if g[:-1] == gram[:-1]}
        total = sum(both[kind] for both in here.values())
        kept = {g: max(both[kind] - toxicity.DISCOUNT, 0) if sum(both) >= toxicity.RARE_BELOW else 0 for g, both in here.items()}
        free = 1 - sum(kept.values()) / total if total else 1
        return kept.get(gram, 0) / max(total, 1) + free * shared(set(counts), gram[1:])

    return np.log(chance(1) / chance(0))


def test_toxicity_backs_off_rare_and_unseen_ngrams(spark):
    pick, counts = random.Random(3), {}
    for _ in range(150):
        gram = bytes(pick.choices(b"abc", (5, 3, 1), k=toxicity.ORDER))
        counts[gram] = (pick.choice([0, 1, 3, 40]), pick.choice([1, 2, 9]))
    number = {gram: int.from_bytes(gram) for gram in counts}
    rows = spark.createDataFrame([(number[g], *both) for g, both in counts.items()], "gram long, ordinary long, toxic long")
    model = toxicity._sorted_gains(toxicity.compare_models(rows).toArrow())
    asked = [gram[:-1] + bytes([last]) for gram in counts for last in b"abcd"] + [b"zzzzz"]
    gains, known = toxicity.gram_gains(model, np.array([int.from_bytes(gram) for gram in asked]))
    assert list(known) == [sum(counts.get(gram, (0,))) >= toxicity.RARE_BELOW for gram in asked]
    assert np.allclose(gains, [_kneser_ney_gain(counts, gram) for gram in asked], atol=1e-5)
    assert np.any(gains[~known] != 0)


def test_toxicity_is_found_in_every_language(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    known = spark.read.parquet(f"{folder}/labels.parquet").join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    held_out = queries.toxicity_scores(spark, folder).where("held_out").join(known, "doc_id")
    shares = held_out.groupBy("lang", "toxic").agg(F.avg("predicted").alias("share")).where("toxic is not null").collect()
    assert {r.lang for r in shares if r.toxic} == {"de", "en", "es", "fr"}
    assert all(r.share > 0.7 if r.toxic else r.share < 0.03 for r in shares)


def test_language(corpus):
    documents, _ = corpus
    found = language.identify_language(documents, language.fit_language(documents, F.col("doc_id") % 5 != 0)).collect()
    held_out = [r for r in found if r.doc_id is not None and r.doc_id < 5000 and r.doc_id % 5 == 0]
    assert np.mean([r.lang_pred == r.lang for r in held_out]) > 0.95
    assert {r.lang_pred for r in found if r.doc_id in (5000, 5001, 5002)} == {language.UNKNOWN}
    assert all(0 <= r.lang_score <= 1 for r in found)


def test_models_without_any_labels(corpus):
    documents, labels = corpus
    none = F.lit(False)
    assert {r.score for r in quality.score_quality(documents, quality.fit_quality(documents, labels, none)).collect()} == {0.5}
    assert {r.toxicity for r in toxicity.score_toxicity(documents, toxicity.fit_toxicity(documents, labels, none, none)).collect()} == {0.5}
    assert {r.lang_pred for r in language.identify_language(documents, language.fit_language(documents, none)).collect()} == {language.UNKNOWN}


@pytest.mark.parametrize("most", [1, 500, 40_000])
def test_sample_holds_the_smallest_hashes(spark, most):
    rows = spark.range(30_000).withColumnRenamed("id", "doc_id")
    found = {r.doc_id for r in sampled(rows, most).collect()}
    assert found == {r.doc_id for r in sorted(rows.withColumn("h", F.xxhash64("doc_id")).collect(), key=lambda r: r.h)[:most]}
    assert sampled(rows.where("doc_id < 0"), most).count() == 0


def test_even_sample_holds_rare_groups(spark):
    rows = spark.range(100_000).selectExpr("id as doc_id", "case when id < 5 then 'rare' when id < 2000 then 'some' else 'most' end as lang")
    counts = {r[0]: r[1] for r in sampled_evenly(rows, 600, "lang", 30).groupBy("lang").count().collect()}
    assert counts["rare"] == 5 and sum(counts.values()) == 600
    assert abs(counts["some"] - counts["most"]) < 100
    many = sampled_evenly(rows.withColumn("lang", F.expr("string(doc_id % 50)")), 100, "lang", 30)
    assert many.count() == 1_500 and many.select("lang").distinct().count() == 50
    assert sampled_evenly(rows.where("doc_id < 0"), 100, "lang", 30).count() == 0


def test_rare_language_is_learned(spark, corpus):
    texts = corpus[0].where("doc_id < 1200")
    common = texts.where("lang = 'aa'").crossJoin(spark.range(40)).selectExpr("doc_id * 40 + id as doc_id", "text", "lang")
    rare = texts.where("lang = 'bb'").selectExpr("doc_id + 1000000 as doc_id", "text", "lang")
    documents = common.union(rare.where("doc_id % 20 = 0"))
    model = language.fit_language(documents, F.lit(True), max_rows=60)
    assert model.languages == ["aa", "bb"]
    found = language.identify_language(rare, model)
    assert found.where("lang_pred = 'bb'").count() > 0.9 * rare.count()


def test_toxicity_model_of_any_size_keeps_all_grams(corpus, monkeypatch):
    documents, labels = corpus
    parts = F.col("doc_id") % 5 > 1, F.col("doc_id") % 5 == 1
    small = toxicity.fit_toxicity(documents, labels, *parts)
    monkeypatch.setattr(toxicity, "SENT_GRAMS", 50)
    large = toxicity.fit_toxicity(documents, labels, *parts)
    assert small.sent is not None and large.sent is None
    assert large.table.count() == small.table.count() > 50
    assert np.allclose(large.scale, small.scale)
    scores = [toxicity.score_toxicity(documents, model) for model in (small, large)]
    assert scores[0].columns == scores[1].columns
    small_rows, large_rows = (sorted(map(str, s.withColumn("toxicity", F.round("toxicity", 6)).collect())) for s in scores)
    assert small_rows == large_rows


def test_blocks_of_text_end_in_time(spark):
    texts = spark.range(0, 60_000, 1, 2).selectExpr("id", "if(id % 3 = 0, null, repeat('x', 1000)) as text")
    blocks = texts.groupBy(toxicity._block_numbers("text").alias("block")).agg(F.sum(F.length("text")).alias("size")).collect()
    assert len(blocks) > 4 and all(r.size <= toxicity.BLOCK_BYTES for r in blocks)


def test_windows_cover_every_byte(monkeypatch):
    data = np.arange(1, 201, dtype=np.uint8).repeat(9)
    offsets = np.array([0, 0, 3, 700, 1800])
    monkeypatch.setattr(language, "WINDOWS_AT_ONCE", 3)
    windows, text = map(np.concatenate, zip(*language.text_windows(data, offsets)))
    for k, (a, b) in enumerate(zip(offsets, offsets[1:])):
        own = windows[text == k]
        assert len(own) and set(own.ravel()) - {0} == set(data[a:b])


def test_long_texts_are_scored_as_a_whole(spark, corpus, monkeypatch):
    documents, labels = corpus
    all_rows, text = F.lit(True), pa.array([r.text for r in documents.where("doc_id < 300").collect()])
    joined = pa.array([" ".join(text.to_pylist()), "", None, " ".join(text.to_pylist()[:3])])
    toxic = toxicity.fit_toxicity(documents, labels, all_rows, all_rows).sent
    good = quality.fit_quality(documents, labels, all_rows)
    model = language.fit_language(documents, all_rows)
    whole = [toxicity.text_gains(toxic, joined), quality.margins(*quality.text_features(joined), good.weights), language.predict(model, joined)[1]]
    monkeypatch.setattr(words, "SLICE_BYTES", 9000)
    parts = [toxicity.text_gains(toxic, joined), quality.margins(*quality.text_features(joined), good.weights), language.predict(model, joined)[1]]
    for one, other in zip(whole, parts):
        assert np.allclose(one, other, atol=1e-5)


def test_repeated_queries_have_one_answer(spark):
    rows = [(k, [float(k), 1.0]) for k in range(30)] + [(20, [20.0, 1.0])] * 3
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table.where("vec_id < 20 or vec_id > 20"), table.where("vec_id = 20"), 4).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(1, 29), (2, 28), (3, 27), (4, 26)]


def test_neighbours_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERY_STRIPE", 10)
    monkeypatch.setattr(neighbours, "LEAST_STRIPE", 60)
    random_ = np.random.default_rng(2)
    matrix = random_.normal(size=(400, 16)) * random_.choice([0.01, 1, 50], (400, 1))
    matrix[300:340] = matrix[7]  # ties
    rows = [(k, row.tolist(), "x") for k, row in enumerate(matrix)]
    odd = [(900, None, "x"), (901, [0.0] * 16, "x"), (920, [float("nan")] * 16, "x"), (940, [None] + [1.0] * 15, "x"), (None, [1.0] * 16, "x"), (960, [float("inf")] * 16, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, rank string")
    found = {}
    for row in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 9).orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
    assert set(found) == set(range(0, 400, 20))
    for query, near in found.items():
        scores = (matrix * matrix[query]).sum(axis=1)
        order = [k for k in np.lexsort((np.arange(400), -scores)) if k != query][:9]
        assert [k for k, _ in near] == order
        assert np.allclose([s for _, s in near], scores[order])
    assert neighbours.nearest_neighbours(table.where("vec_id < 0"), table.where("vec_id < 0")).count() == 0


def test_pipeline_keeps_clean_documents_and_packs_them(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    packed = corpus_pipeline.run(spark, folder)
    assert 0.7 * documents.count() < packed.select("doc_id").distinct().count() <= documents.count()
    first = corpus_pipeline.STAGES[0][1](spark, documents, folder)
    assert first.schema == documents.schema and first.count() == documents.where("text rlike '[A-Za-z]'").count()


def test_pipeline_stages_take_odd_rows(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    clean = spark.read.parquet(f"{folder}/labels.parquet").where("toxic = 0")
    known = spark.read.parquet(f"{folder}/documents.parquet").join(clean, "doc_id").where("lang = 'fr' and length(text) > 500")
    given = [r.text for r in known.orderBy("doc_id").limit(3).collect()]
    rows = [(1, given[0], "en"), (1, given[0], "en"), (None, given[1], None), (4, None, "fr"), (5, "", "fr"), (6, "12 !", "fr"), (7, given[2], "fr")]
    schema = "doc_id long, text string, lang string, __row int, lang_pred int, toxicity string, document int, kept string"
    docs = spark.createDataFrame([(*r, 1, 2, "x", 3, "y") for r in rows], schema)
    for table, counts in ((docs, [4, 4, 3, 3]), (docs.where("doc_id < 0"), [0] * 4)):
        for (_, stage), count in zip(corpus_pipeline.STAGES, counts):
            table = stage(spark, table, folder)
            found = table.collect()
            assert table.schema == docs.schema and len(found) == count
            assert all(r.lang == "fr" and tuple(r)[3:] == (1, 2, "x", 3, "y") for r in found)
        assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, table, folder).collect()} == {r.doc_id for r in found}


def test_jobs_return_a_row_per_document(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    count = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (queries.languages, queries.quality_scores, queries.toxicity_scores, queries.exact_copies, queries.near_copies):
        assert job(spark, folder).select("doc_id").distinct().count() == count
