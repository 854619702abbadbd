"""Operators that judge one document at a time: licenses, quality rules and languages."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuewise.llm.char_model import KneserNey, word_ngrams
from queuewise.llm.language_id import identify_language
from queuewise.llm.licenses import TEMPLATES, TokenAutomaton, scan_licenses, words_of
from queuewise.llm.quality_rules import quality_rules, repeated_window_words, text_statistics
from queuewise.llm.text_model import count_text_ngrams, fit_text_models, text_ngrams
from queuewise.llm.texts import as_bytes, bucket_of


def accepts(template, text):
    return TokenAutomaton.compile(template).end_of_match(words_of(text.encode()), 0) is not None


def test_template_accepts_only_what_its_markup_allows():
    template = "you may <<beginOptional>>freely <<beginOptional>>and<<endOptional>><<endOptional>> copy <<var;words=2>> it"
    assert accepts(template, "You may copy it") and accepts(template, "you may FREELY, copy\nany old it")
    assert accepts(template, "you may freely and copy it")
    assert not accepts(template, "you may and copy it")
    assert not accepts(template, "you may copy one two three it")
    assert not accepts(template, "you may not copy it")


def test_license_scan(spark, odd_docs):
    full = re.sub(r"<<.*?>>", "", TEMPLATES["mit-text"])
    rows = [(1, "See: Apache License, and the MIT\nlicense. Apache-License!"), (2, full), (3, full.replace("merge", "")),
            (4, "Licensed under the Apache License, Version 2.0"), (5, None)]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_base, found[1].first_word, found[1].last_word) == (3, 1, 7)
    assert found[1].base_labels == found[1].labels == "apache,mit"
    assert found[2].labels == "mit-text" and found[3].labels == ""
    assert found[4].labels == "apache,apache-2.0" and found[4].score == 1.0
    assert found[5].n_words == 0 and found[5].first_word is None
    assert scan_licenses(odd_docs).count() == odd_docs.count()
    assert scan_licenses(odd_docs.limit(0)).count() == 0


def test_each_license_text_gets_only_its_own_label(spark):
    whole = {label: re.sub(r"<<var;words=\d+>>", "x", re.sub(r"<<(begin|end)Optional>>", "", template))
             for label, template in TEMPLATES.items() if label.endswith("-text")}
    assert set(whole) == {"mit-text", "isc-text", "bsd-2-clause-text", "bsd-3-clause-text"}
    more = whole["mit-text"].replace("THE SOFTWARE IS PROVIDED", "The Software shall be used for Good, not Evil. THE SOFTWARE IS PROVIDED")
    rows = [*whole.items(), ("other", more), *((f"cut {k}", t[:t.rindex("SOFTWARE")]) for k, t in whole.items())]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()}
    assert found == {k: k if k in whole else "" for k, _ in rows}


def test_repeated_window_words_match_a_plain_count():
    rng = random.Random(5)
    for _ in range(200):
        words = [b"ab"[k:k + 1] for k in rng.choices(range(2), k=rng.randrange(14))]
        often = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        inside = {k + j for k in range(len(words) - 2) if often[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert repeated_window_words(words) == len(inside)


def made_up_text(rng, syllables, words=120):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_quality_rules_keep_prose_and_reject_noise(spark, odd_docs):
    rng = random.Random(1)
    rows = [(k, made_up_text(rng, ["ta", "re", "on", "il"]), "en") for k in range(60)]
    rows += [(100, made_up_text(rng, list("#Q7x%Z@9")), "en"), (101, "same old line here\n" * 40 + " #|", "en")]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
             .collect()}
    assert all(found[k].kept for k in range(60))
    assert not found[100].base_failed and not found[100].kept
    assert found[101].base_failed and (found[101].n_dup_lines, found[101].n_symbols) == (39, 2)
    odd = {r.doc_id: r for r in quality_rules(odd_docs).collect()}
    assert not any(r.kept for r in odd.values()) and odd[0].n_words == 0
    assert (odd[5].n_words, odd[5].word_chars) == (2, 6)
    assert quality_rules(odd_docs.limit(0)).count() == 0


def test_perplexity_bands_follow_the_spread_of_the_corpus(spark):
    rng = random.Random(4)
    # Made-up prose of one kind, many copies of one text, and a text with a few syllables that no other has.
    rows = [(k, made_up_text(rng, ["ta", "re", "on", "il"], 2000), "en") for k in range(60)]
    rows += [(k, rows[0][1], "en") for k in range(60, 160)]
    rows.append((200, made_up_text(rng, ["ta", "re", "on", "il"] * 9 + ["ko"], 2000), "en"))
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
             .collect()}
    assert all(found[k].kept for k in range(160))
    assert not found[200].base_failed and not found[200].kept


def test_perplexity_judges_the_order_of_words(spark):
    rng = random.Random(6)

    def sentences():  # made-up prose in which words of two kinds take turns
        return ["".join(rng.choices(["ta", "re", "mi", "lo"], k=3)) if k % 2 else "".join(rng.choices(["ku", "so", "vi", "esh"], k=3))
                for k in range(300)]

    rows = [(k, " ".join(sentences()), "en") for k in range(60)]
    rows += [(100 + k, " ".join(rng.sample(words, len(words))), "en") for k, words in enumerate([sentences(), sentences()])]
    found = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not any(r.base_failed for r in found.values())
    assert all(found[k].kept for k in range(60)) and not found[100].kept and not found[101].kept


def test_ngrams_run_across_words_but_not_across_texts():
    texts = [b"ab c", b"", b"d", b" \n", b"e  f\ng"]
    ngrams, bounds = text_ngrams([t.split() for t in texts], 4)
    found = [[int(n).to_bytes(4, "big") for n in ngrams[a:b]] for a, b in zip(bounds, bounds[1:])]
    lines = [b"   " + b"".join(w + b" " for w in t.split()) for t in texts]
    assert found == [[line[k:k + 4] for k in range(len(line) - 3)] for line in lines]


def test_text_model_matches_plain_counts_and_sums_to_one(spark):
    texts = [b"abba ab", b"abab cab", b"b ab ab ab", b"", b"abba ab"]
    often = Counter(g for t in texts for g in {(b"  " + t + b" ")[k:k + 3] for k in range(len(t) + 1) if t})
    docs = spark.createDataFrame([("en", bytearray(t)) for t in texts], "lang string, text binary")
    counted = {r.ngram.to_bytes(3, "big"): r.n for r in count_text_ngrams(docs, 3).collect()}
    assert counted == often
    for rare in (0.0, 0.1):
        model = fit_text_models(docs, 3, rare)["en"]
        for context in (b"ab", b"  ", b"zz"):
            after = np.array([int.from_bytes(context + bytes([k]), "big") for k in range(256)], np.uint64)
            assert (10 ** model.log10(after)).sum() == pytest.approx(1)
    plain = KneserNey(np.array([int.from_bytes(g, "big") for g in often], np.uint64), np.array(list(often.values())), 3)
    every = np.array([int.from_bytes(g, "big") for g in often] + [0x7A7A7A], np.uint64)
    assert fit_text_models(docs, 3, 0.0)["en"].log10(every) == pytest.approx(plain.log10(every))


def test_rare_ngrams_keep_their_exact_probabilities(spark):
    texts = {1: "abba ab", 2: "abab cab", 3: "b ab ab ab xyz xyz", 4: "", 5: "abba ab"}
    docs = as_bytes(spark.createDataFrame([*texts.items()], "doc_id long, text string"), lang=F.lit("en"))
    ngrams = {k: text_ngrams([t.encode().split()])[0] for k, t in texts.items()}
    often = Counter(g for found in ngrams.values() for g in set(found.tolist()))
    plain = KneserNey(np.array(list(often), np.uint64), np.array(list(often.values())))
    for rare in (0.0, 0.05, 1.0):  # all n-grams are frequent, some, none
        for r in text_statistics(docs, rare).collect():
            found = ngrams[r.doc_id].astype(np.uint64)
            assert r.fluency == (pytest.approx(plain.log10(found).mean(), abs=1e-8) if len(found) else None)


def test_probabilities_after_a_context_sum_to_one():
    ngrams, _ = word_ngrams([b"abba", b"abab", b"cab", b"b"])
    counts = Counter(ngrams.tolist())
    model = KneserNey(np.array(list(counts), np.uint64), np.array(list(counts.values())))
    for context in (b"  a", b"cab", b"zzz"):
        after = np.array([int.from_bytes(context + bytes([k]), "big") for k in range(256)], np.uint64)
        assert (10 ** model.log10(after)).sum() == pytest.approx(1)


def test_language_of_held_out_texts(spark, odd_docs):
    rng = random.Random(2)
    sounds = {"aa": ["ta", "re", "on"], "bb": ["zu", "ik", "wo"]}
    rows = [(k, made_up_text(rng, sounds[lang], 30), lang) for k, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame([*rows, (999, "12 ½ 34", "aa"), (1000, None, "bb")], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_language(docs, bucket_of("doc_id", 4) != 2).collect()}
    assert all(found[k].lang_pred == lang for k, _, lang in rows)
    assert found[999].lang_pred == found[1000].lang_pred == "und" and found[1000].score == 0
    assert identify_language(odd_docs, F.lit(True)).count() == odd_docs.count()
    assert identify_language(odd_docs.limit(0), F.lit(True)).count() == 0
