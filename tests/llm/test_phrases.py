"""Phrase mining against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from queuewise.llm.phrases import mine_phrases

COLUMNS = ["group", "rank", "phrase", "a", "l", "r", "n", "score"]


def plain(rows, least, top):
    found, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            parts = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(parts)
            found[lang or "und"].update(tuple(parts[i:i + k]) for k in range(1, 5) for i in range(len(parts) - k + 1))
    out = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, b in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                  if 100 * b >= 80 * frequent[p[i:i + k]]}
        best = []
        for p in frequent.keys() - inside:
            score, k = min((2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        out += [(lang, rank, phrase.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, phrase, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.fixture
def rows():
    """Made-up sentences of few words, so that many phrases repeat, with one very common phrase."""
    pick = random.Random(5)
    words = ["The", "cat", "é", "sat", "on", "a\x1cb", "mat", "of", "New", "york"]
    texts = ["".join(pick.choice(words) + pick.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n"]) for _ in range(pick.randint(0, 60)))
             for _ in range(300)]
    texts += ["once upon a time"] * 200 + [None, "", " ", "?!", "x" * 50_000, "again and " * 20_000]
    return [((None, "en", "en", "de")[k % 4], text) for k, text in enumerate(texts)]


@pytest.mark.parametrize("group_rows", [1_000_000, 40])
def test_equals_plain_counts_whatever_the_memory_budget(spark, rows, group_rows):
    docs = spark.createDataFrame([(lang, text, "x", 3) for lang, text in rows], "lang string, text string, w1 string, n int")
    got = mine_phrases(docs.repartition(5), F.coalesce("lang", F.lit("und")), 5, 60, group_rows).select(*COLUMNS)
    assert sorted(map(tuple, got.collect())) == plain(rows, 5, 60)


def test_odd_rows(spark, odd_docs):
    got = mine_phrases(odd_docs, F.coalesce("lang", F.lit("und"))).collect()
    assert [(r.phrase, r.a) for r in got] == [("word word word word", 2997)]
    assert mine_phrases(odd_docs.limit(0), F.col("lang")).collect() == []
