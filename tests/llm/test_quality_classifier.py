"""The quality classifier on small made-up texts: its features and risk against plain versions, and its answers on texts it never saw."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from admarts.llm import quality_classifier as qc
from admarts.llm.batches import text_hash

WORDS = "river stone light under morning walked quietly through narrow street while distant bells answered slowly again".split()


def good(r):
    return " ".join(r.choice(WORDS) + r.choice(["", "", "", ",", "."]) for _ in range(r.randint(30, 200))).capitalize()


def bad(r):
    kind = r.randrange(3)
    if kind == 0:
        return " ".join([r.choice(WORDS)] * r.randint(30, 200))
    return " ".join(r.choice(WORDS).upper() + "!!" if kind == 1 else r.choice(WORDS) + "$$$" for _ in range(r.randint(30, 200)))


def made_up(n):
    r = random.Random(n)
    return [(i, bad(r) if i % 5 == 0 else good(r), int(i % 5 != 0)) for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, q, "x") for i, t, q in made_up(1500)], "doc_id long, text string, quality int, score string")


def test_features_equal_a_plain_version():
    texts = ["", " \n ", "One one one, TWO", "ISBN-10 日本語 Éa 5x", "a a a a b", "One one one, TWO"]
    features, weights, offsets = qc.describe(pa.array(texts, pa.large_string()))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        shape = [re.sub(r"[^\W\d_A]+", lambda m: "a", re.sub("[A-ZÉ]+", "A", w)) for w in words]
        shape = [re.sub(r"\d+", "0", s) for s in shape]
        want = Counter()
        for s, count in Counter(int(text_hash(pa.array([s]))[0] % qc.SHAPES) for s in shape).items():
            want[s] = math.sqrt(count / len(words))
        variety = 10 * len(set(words)) // max(1, len(words))
        want[qc.SHAPES + variety * qc.LENGTHS + int(math.log2(len(words) + 1))] = 0.5
        repeats = sum(a == b for a, b in zip(words, words[1:]))
        if repeats:
            want[qc.REPEAT] = math.sqrt(repeats / len(words))
        found = dict(zip(features[offsets[i] : offsets[i + 1]].tolist(), weights[offsets[i] : offsets[i + 1]].tolist()))
        assert found == pytest.approx(dict(want))


def test_slopes_follow_the_risk(docs):
    """The reported slopes are those of the costs themselves, measured by small changes of the model."""
    rows = qc.described(docs.limit(60), (F.col("quality") == 1).alias("trusted"))
    model = np.random.default_rng(1).normal(size=qc.FEATURES + 1)
    total = qc.slopes(rows, model)
    used = [int(i) for i in np.flatnonzero(total[0])[:3]] + [qc.FEATURES]
    for at in used:
        up, down = model.copy(), model.copy()
        up[at] += 1e-4
        down[at] -= 1e-4
        change = (qc.slopes(rows, up)[:2, -2] - qc.slopes(rows, down)[:2, -2]) / 2e-4
        assert change == pytest.approx(total[:2, at], rel=1e-3, abs=1e-6)


def test_unseen_texts_are_told_apart(spark, docs):
    labels = docs.where("doc_id % 2 = 0").select("doc_id", "quality")
    out = qc.classify(docs, labels, labels.where("quality = 1 AND doc_id < 1000").select("doc_id"), F.col("doc_id") < 1000)
    assert out.columns == ["doc_id", "held_out", "score", "predicted"]
    found = out.join(docs.select("doc_id", "quality"), "doc_id").where("held_out").toPandas()
    assert len(found) == 500 and found["score"].between(0, 1).all()
    assert ((found["score"] >= 0.3) == found["predicted"]).all()
    assert (found["predicted"] == found["quality"]).mean() > 0.97


def test_odd_rows(spark, docs):
    odd = spark.createDataFrame([(1, None), (1, None), (2, ""), (None, "no id"), (3, "word " * 50_000)], "doc_id long, text string")
    labels = docs.select("doc_id", "quality")
    trusted = labels.where("quality = 1").select("doc_id")
    everyone = F.lit(True)
    trusted = trusted.union(spark.range(1, 2))
    out = qc.classify(odd.unionByName(docs.select("doc_id", "text").where("doc_id > 3")), labels, trusted, everyone)
    assert out.where("doc_id IS NULL OR doc_id <= 3").count() == 5 and out.where("score IS NULL OR score < 0 OR score > 1").count() == 0
    # document 1 is trusted and 2 is not, but ids are no part of the score
    assert out.where("doc_id = 1 OR doc_id = 2").select("score").distinct().count() == 1
    prior = qc.class_prior(labels.limit(0))
    assert prior == 0.5
    untaught = qc.classify(odd, labels.limit(0), trusted.limit(0), everyone).collect()
    assert [r.score for r in untaught] == pytest.approx([0.5] * 5)
    assert qc.classify(odd.limit(0), labels, trusted, everyone).count() == 0
