"""Neighbour search, source mixing and the staged corpus job."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickmart.llm import jobs, neighbours
from clickmart.llm.texts import documents
from tests.conftest import data_dir


def brute_force(rows, k):
    """The k nearest of each even id, from all usable vectors."""
    rows = {i: v for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    ids = np.array(sorted(rows))
    vectors = np.array([rows[i] for i in ids], np.float64)
    nearest = {}
    for i in ids[ids % 2 == 0]:
        score = vectors @ np.array(rows[i], np.float64)
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
        nearest[int(i)] = [int(ids[j]) for j in order]
    return nearest


def search(spark, rows, k, how=neighbours.Index()):
    table = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<FLOAT>, rank STRING")
    found = neighbours.nearest(table, F.col("vec_id") % 2 == 0, k, how).orderBy("query_id", "rank").collect()
    lists = collections.defaultdict(list)
    for r in found:
        lists[r.query_id].append(r.vec_id)
        assert r.rank == len(lists[r.query_id])
    return lists


def test_few_odd_vectors_are_searched_exactly(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.5]), (3, None), (4, [0.0, 0.0]), (5, [1.0, nan]), (6, [1.0, None]), (7, [-1.0, 2.0]), (None, [1.0, 1.0]), (2, [0.5, 0.5])]
    assert search(spark, [(*r, "x") for r in rows], 20) == brute_force(rows, 20)
    assert search(spark, [(3, None, "x")], 20) == {}


def test_vectors_of_another_width_take_no_part(spark):
    rows = [(i, [float(i), 1.0, 2.0]) for i in range(6)]
    found = search(spark, [(*r, "x") for r in [*rows, (6, [9.0]), (7, [9.0, 9.0]), (8, [])]], 3)
    assert found == brute_force(rows, 3)


@pytest.mark.parametrize("spread", [0, 0.7])
def test_recall_with_many_copies(spark, spread):
    random = np.random.default_rng(2)
    vectors = random.normal(size=(3000, 16))
    vectors[1000:2000] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    # With a spread, vectors differ in length.
    vectors *= np.exp(spread * random.normal(size=3000))[:, None]
    rows = [(i, [float(x) for x in v.astype(np.float32)]) for i, v in enumerate(vectors)]
    found = search(spark, [(*r, "x") for r in rows], 20, neighbours.Index(part_rows=300))
    expected = brute_force(rows, 20)
    assert np.mean([len(set(found[q]) & set(e)) / 20 for q, e in expected.items()]) > 0.9


def corpus(spark, sizes):
    rows = [(i, "x" * 40, lang, source, "kept") for i, (lang, source) in enumerate(k for k, n in sizes.items() for _ in range(n))]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, epoch STRING")


def slow_mix(rows, budgets, mix):
    """Ids and epochs drawn from each leaf, going through its stream one by one.
    ``rows`` has leaf, place in the epochs' orders, id and tokens."""
    drawn = []
    for leaf, budget in budgets.items():
        docs = [r for r in rows if r[0] == leaf]
        for epoch in range(mix.epochs):
            for _, places, doc_id, tokens in sorted(docs, key=lambda r: r[1][epoch]):
                budget -= tokens
                if budget < 0:
                    break
                drawn.append((doc_id, epoch))
            if budget < 0:
                break
    return sorted(drawn)


def test_drawn_tokens_are_near_the_budgets(spark):
    docs = documents(spark, data_dir("sf0.01"))
    count = jobs.bpe.encoding(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")).encode_ordinary
    drawn, estimated = collections.Counter(), collections.Counter()
    for r in jobs.with_token_counts(docs, "n").collect():
        drawn[r.lang] += len(count(r.text or ""))
        estimated[r.lang] += r.n
    assert len(drawn) > 3 and all(estimated[k] == pytest.approx(n, rel=0.03) for k, n in drawn.items() if n > 5000)


def test_stages_narrow_the_corpus(spark):
    folder = data_dir("sf0.001")
    docs = documents(spark, folder)
    labels = {r.doc_id: r.quality for r in documents(spark, folder, "labels").collect()}
    before = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        after = {r.doc_id for r in docs.collect()}
        assert after and after <= before, name
        before = after
    assert all(labels.get(i, 1) for i in before)
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_stages_take_odd_tables(spark):
    folder = data_dir("sf0.001")
    columns = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars INT"
    good = documents(spark, folder).orderBy(F.length("text").desc()).first()
    odd = [tuple(good), tuple(good), (None, None, None, None, None), (7, "", "en", None, 0), (7, None, None, "src1", None)]
    for rows in ([], odd):
        docs = spark.createDataFrame(rows, columns).withColumn("cut", F.lit(1)).withColumn("score", F.lit("x"))
        for name, stage in corpus_pipeline.STAGES:
            docs = stage(spark, docs, folder).checkpoint()
            assert docs.count() <= len(rows) * 2, name
