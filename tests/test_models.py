"""The six-document worked case: vocabulary, IDF, TF-IDF weights and Complement NB probabilities."""

import pytest
from pyspark.sql import functions as F

from queuewise.operators import features
from queuewise.operators.models import class_lists, fit_complement_nb, score_documents

DOCS = [
    (1, "billing", "Refund the invoice invoice"),
    (2, "billing", "refund invoice today"),
    (3, "tech", "server crash"),
    (4, "tech", "server crash crash today"),
    (5, "sales", "price quote"),
    (6, "sales", "price quote refund"),
]


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(DOCS, "ticket_id long, label string, text string")
    terms = features.term_counts(docs, "text", (1, 2), ["the"])
    stats = features.document_frequencies(terms)
    vocab = features.build_vocabulary(stats, None)
    idf = features.fit_idf(vocab, 6)
    x = features.tfidf(terms, idf).join(docs.select("ticket_id", "label"), "ticket_id")
    classes = class_lists(docs.select("label"))
    weights = fit_complement_nb(x, vocab.select("term"), classes, 0.1)
    return vocab, idf, x, weights, classes


def test_vocabulary(spark, model):
    vocab = model[0]
    assert [r["term"] for r in vocab.orderBy("term_id").collect()] == [
        "crash", "invoice", "price", "price quote", "quote", "refund", "refund invoice", "server",
        "server crash", "today"]
    docs = spark.createDataFrame(DOCS, "ticket_id long, label string, text string")
    stats = features.document_frequencies(features.term_counts(docs, "text", (1, 2), ["the"]))
    capped = [r["term"] for r in features.build_vocabulary(stats, 5).orderBy("term_id").collect()]
    assert capped == ["crash", "invoice", "price", "price quote", "refund"]


def test_idf_and_weights(model):
    idf = {r["term"]: r["idf"] for r in model[1].collect()}
    assert idf["refund"] == pytest.approx(1.559616, abs=1e-6)
    assert idf["crash"] == pytest.approx(1.847298, abs=1e-6)
    d1 = {r["term"]: r["weight"] for r in model[2].filter("ticket_id = 1").collect()}
    assert d1 == pytest.approx({"invoice": 0.791196, "refund": 0.394521, "refund invoice": 0.467293}, abs=1e-6)


def test_probabilities(spark, model):
    _, idf, _, weights, classes = model
    texts = spark.createDataFrame([(11, "refund the invoice"), (12, "crash today"), (13, "quote refund"),
                                   (14, "zzz")], "ticket_id long, text string")
    x = features.tfidf(features.term_counts(texts, "text", (1, 2), ["the"]), idf)
    scored = score_documents(x, weights, texts.select("ticket_id"), classes, 3)
    got = {r["ticket_id"]: (r["prediction"], [s["probability"] for s in r["scores"]]) for r in scored.collect()}
    assert got[11][0] == "billing" and got[11][1] == pytest.approx([0.939826, 0.032870, 0.027304], abs=1e-6)
    assert got[12][0] == "tech" and got[12][1] == pytest.approx([0.139428, 0.083918, 0.776654], abs=1e-6)
    assert got[13][0] == "sales" and got[13][1] == pytest.approx([0.162460, 0.748986, 0.088555], abs=1e-6)
    assert got[14][0] == "billing" and got[14][1] == pytest.approx([1 / 3] * 3)


def test_weights_normalise(model):
    weights = model[3]
    sums = weights.groupBy("queue").agg(F.sum(F.exp(-F.col("weight"))).alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-12 for r in sums)
