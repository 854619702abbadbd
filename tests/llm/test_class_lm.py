"""The class model: word counts against plain Python, probabilities that sum to one, and clusters."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuewise.llm.class_lm import CLASSES, best_classes, exchange_clusters, score_texts


@pytest.mark.parametrize("common", [1000, 3])
def test_scores_match_plain_counts(spark, common):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["A", "b", "c", "dé", "e\n", "f"], weights=[9, 7, 5, 3, 2, 1], k=rng.randrange(12)))
             for _ in range(80)] + [None, "never seen", "never seen"]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)] + [(82, "never seen")], "doc_id long, text string")
    tokens = [[*(t or "").lower().split(), None] for t in texts]
    counts = Counter(w for k, t in enumerate(tokens) if k < 60 for w in t)
    total, size = sum(counts.values()), len(counts)
    found = score_texts(docs, F.col("doc_id") < 60, common=common).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (size + 1))) for w in own)
        assert r.base_score == pytest.approx(base, abs=1e-9) and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(own), sum(w in counts for w in own))


def test_next_words_have_probability_one_in_total(spark):
    docs = spark.createDataFrame([(0, "a b a c a b"), (1, "b a"), *[(k, w) for k, w in enumerate(["a", "b", "c"], 2)]],
                                 "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") < 2).collect()}
    # Texts of one word leave out the many longer ones and the empty one.
    assert 0.03 < sum(10 ** found[k] for k in (2, 3, 4)) < 1


def test_alternating_groups_become_classes():
    rng = np.random.default_rng(0)
    pairs = np.zeros((9, 9))
    pairs[:4, 4:8], pairs[4:8, :4] = rng.integers(50, 99, (4, 4)), rng.integers(50, 99, (4, 4))
    pairs[8, 0] = pairs[5, 8] = 3
    of = exchange_clusters(pairs, classes=3)
    assert len(set(of[:4])) == len(set(of[4:8])) == 1 and len({of[0], of[4], of[8]}) == 3


def test_a_rare_word_joins_the_class_that_raises_the_likelihood_most():
    rng = np.random.default_rng(1)
    joint = rng.integers(200, 9000, (CLASSES, CLASSES)).astype(float)
    after, before = (rng.multinomial(6, np.ones(CLASSES) / CLASSES, 50).astype(float) for _ in range(2))

    def likelihood(table):
        return sum((sign * part * np.log(part)).sum() for sign, part in ((1, table), (-1, table.sum(axis=0)), (-1, table.sum(axis=1))))

    for found, a, b in zip(best_classes(after, before, joint), after, before, strict=True):
        gains = []
        for k in range(CLASSES - 1):
            moved = joint.copy()
            moved[k] += a
            moved[:, k] += b
            gains.append(likelihood(moved))
        assert gains[found] >= max(gains) - 0.05


def test_odd_rows(spark, odd_docs):
    assert score_texts(odd_docs, F.lit(True)).count() == odd_docs.count()
    assert score_texts(odd_docs, F.lit(False)).count() == odd_docs.count()
    assert score_texts(odd_docs.limit(0), F.lit(True)).count() == 0
