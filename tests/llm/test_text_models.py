"""Toxicity and quality models on texts made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

from starlens.llm.quality import fit_quality
from starlens.llm.toxicity import fit_toxicity

WORDS = [a + b for a in "ka lo mi nu ta re".split() for b in "ban dor fel gis".split()]


def _texts(n, mark, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = [rng.choice(WORDS) for _ in range(rng.randint(5, 60))]
        out.append(mark(i, words, rng))
    return out


def test_toxicity_finds_unseen_toxic_texts(spark, docs):
    def mark(i, words, rng):
        if i % 5 == 0:
            words[rng.randrange(len(words))] = rng.choice(["vilething", "vilest", "scumbag"])
        return " ".join(words)

    train, unseen = docs(_texts(900, mark, 1)), docs(_texts(200, mark, 2))
    labels = spark.range(900).selectExpr("id doc_id", "int(id % 5 = 0) toxic")
    model = fit_toxicity(train, labels)
    rows = unseen.select("doc_id", model.score(F.col("text")).alias("p")).collect()
    right = sum((r.p >= 0.7) == (r.doc_id % 5 == 0) for r in rows)
    assert right >= 190
    odd = docs([None, "", "vilething " * 50_000]).select(model.score(F.col("text")).alias("p")).collect()
    assert odd[0].p == odd[1].p < 0.5 < odd[2].p


def test_quality_grades_follow_the_order(spark, docs):
    def mark(i, words, rng):
        return " ".join([w.upper() + "!!" for w in words] if i % 3 == 0 else ["scumbag", *words] if i % 3 == 1 else words)

    ratings = spark.range(900).selectExpr("id doc_id", "int(id % 3) grade")
    model = fit_quality(docs(_texts(900, mark, 3)), ratings, grades=3)
    assert list(model.thresholds) == sorted(model.thresholds)
    graded = docs(_texts(150, mark, 4)).select("doc_id", model.grade(F.col("text")).alias("g")).select("doc_id", "g.*")
    means = {r[0]: r[1] for r in graded.groupBy(F.col("doc_id") % 3).agg(F.avg("expected_grade")).collect()}
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]
    assert graded.where("(p_wanted >= 0.5) != (doc_id % 3 > 0)").count() <= 3


@pytest.mark.parametrize("fit", [lambda d, l: fit_toxicity(d, l).score(F.col("text")),
                                 lambda d, l: fit_quality(d, l, 3, "toxic").grade(F.col("text"))["p_wanted"]])
def test_models_without_labels(spark, docs, fit):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    got = docs(["a b c", None]).select(fit(docs(["a b c"]), labels).alias("p")).collect()
    assert all(0 <= r.p <= 1 for r in got)
