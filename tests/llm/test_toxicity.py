"""Marginals against all paths tried, and labels of held-out documents.  All texts are made up."""

import itertools
import math
import random

import numpy as np
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from polycast.llm import toxicity


def test_marginals_equal_all_paths():
    random_ = np.random.default_rng(1)
    model = toxicity.Field({}, np.zeros(4), random_.normal(size=4) * 2, 0.7, np.array([-0.5, 0.3, 1.5]))
    lengths = [1, 0, 6, 3, 0, 1, 7, 0]
    starts = np.append(0, np.cumsum(lengths))
    numbers = random_.integers(0, 4, starts[-1])
    toxic, steps = toxicity.marginals(model, numbers, starts)
    for begin, end in zip(starts, starts[1:]):
        own = numbers[begin:end]
        weights = {}
        for path in itertools.product((0, 1), repeat=len(own)):
            value = sum(model.emission[k] for k, y in zip(own, path) if y) + (model.start * path[0] if path else 0)
            value += sum({(0, 1): model.steps[0], (1, 0): model.steps[1], (1, 1): model.steps[2]}.get(p, 0) for p in zip(path, path[1:]))
            weights[path] = math.exp(value)
        total = sum(weights.values())
        for t in range(len(own)):
            assert toxic[begin + t] == pytest.approx(sum(w for p, w in weights.items() if p[t]) / total)
            for k, pair in enumerate([(0, 1), (1, 0), (1, 1)]):
                wanted = sum(w for p, w in weights.items() if t and p[t - 1 : t + 1] == pair) / total
                assert steps[k, begin + t] == pytest.approx(wanted)


def test_long_texts_neither_overflow_nor_leak():
    model = toxicity.Field({}, np.zeros(2), np.array([-14.0, 9.0]), 0.1, np.array([0.2, 0.1, 3.0]))
    numbers = np.zeros(100_000, np.int64)
    numbers[[5, 70_000]] = 1
    toxic, _ = toxicity.marginals(model, numbers, np.array([0, 100_000]))
    assert set(np.flatnonzero(toxic > 0.5)) == {5, 70_000} and toxic.sum() < 2.2


def made_up_rows(n):
    pick = random.Random(3)
    plain = ["".join(pick.choices("abcdefgh", k=5)) for _ in range(300)]
    for i in range(n):
        words = pick.choices(plain, k=pick.randint(3, 60))
        if toxic := i % 4 == 0:
            for _ in range(2):
                words.insert(pick.randrange(len(words)), pick.choice(["Zorkel", "ZORKELING", "zorkelé", "quibber"]))
        yield i, " ".join(words) + ".", int(toxic)


def test_spans_and_odd_texts(spark):
    labelled = spark.createDataFrame(list(made_up_rows(600)), "doc_id long, text string, toxic int")
    model = toxicity.fit(labelled)
    long = "ab " * 30_000
    texts = [None, "", " \n", "?!", "abc ¿Zorkelings, quibber? abc", long, long + "zorkel zorkel quibber", "é zorkel; quibber"]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(4, texts[4])], "doc_id long, text string").withColumn("score", F.lit("clash"))
    got = toxicity.score(docs, model).orderBy("doc_id").collect()
    assert [r.doc_id for r in got if r.score >= 0.5] == [4, 4, 6, 7] and got[4] == got[5]
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in got}
    assert found == {0: [], 1: [], 2: [], 3: [], 4: ["¿Zorkelings, quibber"], 5: [], 6: ["zorkel zorkel quibber"], 7: ["zorkel; quibber"]}
    assert {r.score for r in toxicity.score(docs, None).collect()} == {0.0}
    assert toxicity.fit(labelled.limit(0)) is None and toxicity.fit(labelled.where("toxic = 0")) is None
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_held_out_documents(spark):
    got = toxicity.score_documents(spark, sf_dir("sf0.1")).where("held_out")
    labels = spark.read.parquet(f"{sf_dir('sf0.1')}/labels.parquet")
    found = got.join(labels, "doc_id").groupBy("toxic", "predicted").count().collect()
    counts = {(r.toxic, r.predicted): r["count"] for r in found}
    assert counts[1, 1] > 0.8 * (counts[1, 1] + counts[1, 0]) and counts[0, 0] > 0.97 * (counts[0, 0] + counts[0, 1])
