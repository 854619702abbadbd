"""Models learned from document labels: gradients, and accuracy on documents that learning never saw."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuewise.llm import quality_model
from queuewise.llm.quality_model import passage_features, score_quality
from queuewise.llm.texts import bucket_of
from queuewise.llm.toxicity import score_toxicity


@pytest.fixture
def held_out(spark):
    return bucket_of("doc_id", 3) == 1


def prose(rng, words):
    return " ".join("".join(rng.choices(["ta", "re", "on", "il", "me"], k=rng.randint(1, 3))) for _ in range(words))


def labelled(spark, rows, label):
    docs = spark.createDataFrame([(k, t) for k, (t, _) in enumerate(rows)], "doc_id long, text string")
    return docs, spark.createDataFrame([(k, y) for k, (_, y) in enumerate(rows)], f"doc_id long, {label} int")


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    features, bounds, labels = rng.standard_normal((9, 5)), np.array([0, 2, 3, 9]), np.array([1, 0, 1])
    model = quality_model.new_model(features)

    def loss():
        score = model.score(features, bounds)
        return -np.mean(labels * np.log(score) + (1 - labels) * np.log(1 - score))

    for name, gradient in model.gradients(features, bounds, labels).items():
        place = tuple(0 for _ in gradient.shape)
        model.weights[name][place] += 1e-5
        more = loss()
        model.weights[name][place] -= 2e-5
        assert np.isclose((more - loss()) / 2e-5, gradient[place], atol=1e-6)
        model.weights[name][place] += 1e-5


def test_every_passage_counts():
    features, bounds = passage_features([b"", b"a " * 200, b"b"])
    assert np.diff(bounds).tolist() == [1, 4, 1] and len(features) == 6


def test_quality_on_held_out_documents(spark, odd_docs, held_out):
    rng = random.Random(1)
    rows = [(prose(rng, 150), 1) if k % 2 else (prose(rng, 100) + " " + "#$% " * 90, 0) for k in range(240)]
    docs, labels = labelled(spark, rows, "quality")
    found = {r.doc_id: r.score for r in score_quality(docs, labels, ~held_out).where(held_out).collect()}
    assert found and all((found[k] >= 0.5) == rows[k][1] for k in found)
    assert score_quality(odd_docs, labels, ~held_out).count() == odd_docs.count()
    assert {r.score for r in score_quality(odd_docs, labels.limit(0), F.lit(True)).collect()} == {0.5}
    assert score_quality(odd_docs.limit(0), labels, ~held_out).count() == 0


def test_toxicity_on_held_out_documents(spark, odd_docs, held_out):
    rng = random.Random(2)
    insults = ["zugpukk", "fibvash", "gruzzle"]  # made up for this test
    rows = [(prose(rng, 60) + (f". {rng.choice(insults)} {prose(rng, 5)}" if k % 3 == 0 else ""), int(k % 3 == 0))
            for k in range(300)]
    rows += [("ta re zug*pukk on", None), ("ta f i b v a s h re", None), ("", None)]
    docs, labels = labelled(spark, rows, "toxic")
    found = {r.doc_id: r.score for r in score_toxicity(docs, labels, ~held_out).collect()}
    right = [(found[k] >= 0.7) == rows[k][1] for k in range(300) if rows[k][1] is not None]
    assert np.mean(right) > 0.98
    assert found[300] > 0.5 and found[301] >= 0.7 and found[302] < 0.7
    assert score_toxicity(odd_docs, labels, ~held_out).count() == odd_docs.count()
    assert {r.score for r in score_toxicity(odd_docs, labels.limit(0), F.lit(True)).collect()} == {0.0}
