"""Substring deduplication against a plain count of all windows."""

import random
from collections import Counter

import numpy as np
import pytest

from queuewise.llm.repeats import longest_repeats, remove_repeats


def plain(texts, window):
    words = [[w for w in (t or "").replace("\n", " ").split(" ") if w] for t in texts]
    often = Counter(tuple(w[k:k + window]) for w in words for k in range(len(w) - window + 1))
    kept = []
    for w in words:
        gone = {k + j for k in range(len(w) - window + 1) if often[tuple(w[k:k + window])] > 1 for j in range(window)}
        kept.append((len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    return kept


@pytest.mark.parametrize("group_places", [100_000, 6])
def test_removed_words_match_a_plain_count(spark, group_places):
    rng = random.Random(7)
    passages = [" ".join(rng.choices("abcdefgh", k=rng.randint(8, 30))) for _ in range(12)]
    texts = [" ".join(rng.choices(passages, k=2) + rng.choices("xyz", k=5) + rng.choices(passages, k=1)) for _ in range(60)]
    texts += [None, "", "a b " * 40, "q " * 11, "q r\n" * 5, "p " * 12, texts[0], texts[0], " ".join(map(str, range(50)))]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.text)
             for r in remove_repeats(docs, window=12, group_places=group_places).collect()}
    assert [found[k] for k in range(len(texts))] == plain(texts, 12)


def test_layout_and_other_columns_stay(spark, odd_docs):
    found = remove_repeats(odd_docs, carry=["n", "lang_pred"], keep_layout=True).collect()
    assert len(found) == odd_docs.count() and {r.n for r in found} == {7}
    by_id = {r.doc_id: r for r in found}
    assert by_id[2].text == "  \n\t " and by_id[7].n_removed == 3000 and by_id[7].text == ""
    assert remove_repeats(odd_docs.limit(0)).count() == 0


def test_deepest_nodes_match_a_comparison_of_all_suffixes():
    rng = random.Random(3)
    for _ in range(50):
        text = [*rng.choices(range(1, 4), k=rng.randrange(40)), 0]

        def shared(a, b):
            return next(k for k in range(len(text)) if text[a + k] != text[b + k])

        longest = [max((shared(a, b) for b in range(len(text)) if b != a), default=0) for a in range(len(text))]
        found = longest_repeats(np.array(text), 5).tolist()
        # Below the depth asked for, the order of suffixes is complete, so lengths are exact; deeper ones may fall short.
        assert all(f == w if w < 8 else 8 <= f <= w for f, w in zip(found, longest, strict=True))
