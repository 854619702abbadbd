"""Terms counted batch by batch, against plain counting, and models too large for a task, against the same ones in tasks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from queuewise.functions.text import STOP_WORDS
from queuewise.operators import batches
from queuewise.operators.batches import (FIELDS as TEXT_FIELDS, FeatureSet, _members, batch_terms, document_weights, text_statistics,
                                         token_texts)
from queuewise.operators.cleaning import FIELD_TOKENS, with_field_tokens
from queuewise.operators.features import document_frequencies, term_counts, tfidf
from queuewise.plans import engine
from queuewise.plans.engine import RoutingConfig, fit_and_score
from queuewise.session import written_table
from queuewise.sources.tickets import TAG_COLUMNS

FIELDS = [(["red", "fox"], ["red", "fox", "red", "fox"], ["a1"]), ([], [], []), (["fox"], [], ["red", "red"]), None]


def test_batch_terms_match_plain_counts():
    texts = pa.array([None if f is None else " ".join(sum(f, [])) for f in FIELDS], pa.string())
    sizes = pa.array([None if f is None else [len(part) for part in f] for f in FIELDS], pa.list_(pa.int32()))
    parts = {"subject": (0, 1), "body": (1, 2), "subject_body": (0, 2), "subject_body_tags": (0, 3)}
    sets = [FeatureSet(mode, lo, hi) for mode in parts for lo, hi in ((1, 2), (2, 3), (1, 1))]
    terms = batch_terms(texts, sizes, sets)
    for s, counts in zip(sets, terms.counts):
        got = {(d, terms.names[t].as_py()): n for d, t, n in zip(terms.doc.tolist(), terms.term.tolist(), counts.tolist()) if n}
        want = Counter()
        for d, fields in enumerate(FIELDS):
            words = sum((fields or ([], [], []))[slice(*parts[s.mode])], [])
            want.update((d, " ".join(words[i:i + n])) for n in range(s.n_min, s.n_max + 1) for i in range(len(words) - n + 1))
        assert got == want


def test_no_row_is_made_for_each_term_of_a_ticket(spark, monkeypatch):
    # Made-up tickets: two queues, of which each has words of its own.
    words = {"billing": "refund invoice card", "tech": "server crash error"}
    rows = [(i, q, f"{words[q]} {i % 3}x", "please help " * (i % 4)) for i, q in enumerate(["billing", "tech"] * 12)]
    docs = spark.createDataFrame(rows, "ticket_id long, queue string, subject string, body string").select(
        "*", *[F.lit(None).cast("string").alias(c) for c in TAG_COLUMNS])
    members = docs.select(F.lit(0).alias("sample_id"), "ticket_id", F.col("queue").alias("label"),
                          (F.col("ticket_id") < 16).alias("is_train"), (F.col("ticket_id") >= 16).alias("is_score"))

    def scores(cap):
        scored = fit_and_score(spark, docs, members, [(0, 0, RoutingConfig("all", max_features=cap))]).scored
        return {r.ticket_id: [r.label, r.prediction, *[s.probability for s in r.scores]] for r in scored.collect()}

    joined = scores(None)
    # Capped vocabularies need no table of document terms.
    monkeypatch.setattr(engine, "multi_term_counts", None)
    capped = scores(1000)
    assert len(capped) == 8 and capped.keys() == joined.keys()
    for ticket, (label, prediction, *probabilities) in capped.items():
        assert [label, prediction] == joined[ticket][:2] and prediction == label
        assert probabilities == pytest.approx(joined[ticket][2:])


def test_document_weights_match_the_joined_ones(spark):
    tokens = spark.createDataFrame([(i, f and " ".join(sum(f, [])), f and [len(part) for part in f]) for i, f in enumerate(FIELDS)],
                                   "ticket_id long, tokens string, sizes array<int>")
    vocab = spark.createDataFrame([("red fox", 1.5), ("fox", 1.0), ("a1", 2.0)], "term string, idf double")
    terms = spark.createDataFrame([(0, "fox", 3), (0, "red fox", 3), (0, "a1", 1), (0, "red", 3), (2, "fox", 1)], "ticket_id long, term string, tf long")
    want = {(r.ticket_id, r.term): r.weight for r in tfidf(terms, vocab).collect()}
    rows = document_weights(tokens, FeatureSet("subject_body_tags", 1, 2), vocab).collect()
    assert [r.ticket_id for r in rows] == [0, 1, 2, 3]
    got = {(r.ticket_id, ["a1", "fox", "red fox"][p]): w for r in rows for p, w in zip(r.places, r.weights)}
    assert got == pytest.approx(want)


def test_text_statistics_match_grouped_counts(spark):
    texts = spark.createDataFrame([(1, "Red fox, the red fox"), (2, None), (3, "fox"), (4, "")], "ticket_id long, text string")
    want = document_frequencies(term_counts(texts, "text"))
    assert sorted(text_statistics(texts).collect()) == sorted(want.collect())


def test_only_documents_of_a_side_reach_the_tasks(spark):
    cases = spark.createDataFrame([(1, [None, 0], [None, None]), (2, [None, None], [-1, None]), (3, [None, None], [None, None])],
                                  "ticket_id long, trains array<int>, tests array<int>")
    assert [[r.ticket_id for r in _members(cases, side).collect()] for side in ("trains", "tests")] == [[1], [2]]


def test_texts_are_split_in_tasks_as_by_the_tokenize_expression(spark, monkeypatch):
    # Made-up texts with odd spaces, joined words, accents, a final sigma, characters beyond 16 bits and missing values.
    texts = ["", None, "NaN", "  The  server-room\tis DOWN,down. a b_1 x\u00a0yy\u2003zz ", "\u0130stanbul \u039f\u0394\u039f\u03a3 gr\u00f6\u00dfe e\u0301te\u0301",
             "\u2167\u00bd \U0001d7d8\U0001d7d9 \U00020000\U00020001 \u0e01\u0e33 \U0001f600ok", "and the of", "one\x1ctwo\x85three\nfour"]
    rows = [(i, texts[i], texts[-i], texts[(i + 3) % 8]) for i in range(8)]
    docs = spark.createDataFrame(rows, "ticket_id long, subject string, body string, tag_1 string").select(
        "*", *[F.lit("tag").alias(c) for c in TAG_COLUMNS[1:]])
    want = {r.ticket_id: [r[FIELD_TOKENS[f]] for f in TEXT_FIELDS] for r in with_field_tokens(docs, ["subject_body_tags"], STOP_WORDS).collect()}
    # The expression that looks for each word in the JVM is not needed.
    monkeypatch.setattr("queuewise.operators.cleaning.tokenize", None)
    got = {r.ticket_id: (r.tokens, r.sizes) for r in token_texts(docs, ["subject_body_tags"], STOP_WORDS).collect()}
    assert got == {i: (" ".join(sum(fields, [])), [len(f) for f in fields]) for i, fields in want.items()}


def test_each_distinct_word_is_looked_up_once(monkeypatch):
    terms = pa.array(["fox", "red"])
    vocabulary = batches.Vocabulary(terms, [], *batches._beginnings(terms))
    looked_up, places_in = [], batches._places_in
    monkeypatch.setattr(batches, "_places_in", lambda values, of: looked_up.append(len(values)) or places_in(values, of))
    doc, term, used_by = batches._known_grams(pa.array(["red owl fox " * 50 + "red"]), pa.array([[151, 0, 0]]), [FeatureSet("subject", 1, 1)], vocabulary)
    assert np.bincount(term).tolist() == [50, 51] and not doc.any() and (used_by == 1).all()
    assert max(looked_up) == 3


def test_stored_tables_are_read_in_more_parts_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    stored = written_table(spark.range(1000).repartition(4 * cores), "numbers")
    assert sorted(r.id for r in stored.collect()) == list(range(1000))
    assert stored.rdd.getNumPartitions() >= 2 * cores
