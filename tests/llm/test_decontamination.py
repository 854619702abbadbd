"""Benchmark passages against plain Python over all windows."""

import random
from collections import Counter

from queuewise.llm.decontamination import passages


def similarity(a, b):
    a, b = (Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4)) for w in (a, b))
    return sum((a & b).values()) / sum((a | b).values())


def test_passages_match_a_plain_search(spark):
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(300)]
    items = [rng.choices(vocabulary, k=rng.choice([20, 30, 40])) for _ in range(12)] + [["short", "item"]]
    docs = []
    for k in range(60):
        own = list(items[rng.randrange(12)])
        for _ in range(k % 5):
            own[rng.randrange(len(own))] = "changed"
        docs.append(rng.choices(vocabulary, k=rng.randrange(60)) + own[k % 3:] + rng.choices(vocabulary, k=rng.randrange(9)))
    docs += [["short", "item"], rng.choices(vocabulary, k=200)]
    want = {(d, i) for d, doc in enumerate(docs) for i, item in enumerate(items[:12])
            if any(similarity(doc[s:s + len(item)], item) >= 0.8 for s in range(max(1, len(doc) - len(item) + 1)) if len(doc) > 4)}
    table = spark.createDataFrame([(k, ", ".join(d).title()) for k, d in enumerate(docs)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in passages(table, benchmark).collect()}
    assert want and set(found) == want
    for (d, i), r in found.items():
        assert abs(similarity(docs[d][r.start:r.start + len(items[i])], items[i]) - r.similarity) < 1e-9


def test_odd_rows(spark, odd_docs):
    benchmark = odd_docs.selectExpr("doc_id as item_id", "text")
    assert {(r.doc_id, r.item_id) for r in passages(odd_docs, benchmark).collect()} == {(6, 6), (7, 7)}
    assert passages(odd_docs.limit(0), benchmark).count() == passages(odd_docs, benchmark.limit(0)).count() == 0


def test_long_repetitive_text(spark):
    words = 150_000
    docs = spark.createDataFrame([(0, "again " * words), (1, "on and off " * (words // 3))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(0, "again " * 400), (1, "on and off " * 100), (2, "on again off again")], "item_id long, text string")
    found = passages(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.start, r.similarity) for r in found) == [(0, 0, 0, 1.0), (1, 1, 0, 1.0)]
