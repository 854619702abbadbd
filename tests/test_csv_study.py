"""A study on a CSV export without ids: every row counts, order does not, and all results lie in the chosen folder."""

import os
import tempfile

from pyspark.sql import functions as F

from queuewise.functions.text import STOP_WORDS
from queuewise.plans import engine
from queuewise.plans.engine import RoutingConfig
from queuewise.plans.experiments import GridStudy, learning_curve_runs
from queuewise.plans.study import study_from_csv
from queuewise.sources.tickets import with_content_ids


def test_content_ids_number_equal_rows_whatever_the_order(spark):
    rows = [("a", None), ("a", None), ("a", "x"), (None, "a"), ("a", None)]
    ids = []
    for data, parts in ((rows, 1), (rows[::-1], 3)):
        df = with_content_ids(spark.createDataFrame(data, "subject string, body string").repartition(parts))
        ids.append(sorted((r["ticket_id"], r["subject"] or "", r["body"] or "") for r in df.collect()))
    assert ids[0] == ids[1]
    assert len({i for i, _, _ in ids[0]}) == 5
    assert sorted(i.split("-")[1] for i, s, b in ids[0] if (s, b) == ("a", "")) == ["1", "2", "3"]


def test_learning_curve_reads_the_tokens_of_its_study(spark, monkeypatch):
    # Made-up tickets.
    tickets = spark.range(60).select(
        F.col("id").alias("ticket_id"), F.lit("en").alias("language"), F.lit("normal").alias("priority"),
        F.when(F.col("id") % 2 == 0, "invoice refund").otherwise("server crash").alias("subject"),
        F.concat(F.lit("text "), (F.col("id") % 7).cast("string"), F.lit("x")).alias("body"),
        F.when(F.col("id") % 3 == 0, "billing").otherwise("tech").alias("queue"),
        *[F.lit(None).cast("string").alias(f"tag_{i}") for i in range(1, 9)])
    want = sorted(learning_curve_runs(spark, tickets, seeds=[42], fractions=[0.5, 1.0]).collect())
    study = GridStudy(spark, tickets, seeds=[42, 43])
    study.tokens([RoutingConfig("all", "subject_body_tags")], STOP_WORDS)
    monkeypatch.setattr(engine, "token_texts", None)
    assert sorted(learning_curve_runs(spark, tickets, seeds=[42], fractions=[0.5, 1.0], study=study).collect()) == want


def test_seeds_are_trained_together_and_scored_one_by_one(spark, monkeypatch):
    # Made-up tickets.
    tickets = spark.range(60).select(
        F.col("id").alias("ticket_id"), F.lit("en").alias("language"), F.lit("normal").alias("priority"),
        F.when(F.col("id") % 2 == 0, "invoice refund").otherwise("server crash").alias("subject"),
        F.concat(F.lit("text "), (F.col("id") % 7).cast("string"), F.lit("x")).alias("body"),
        F.when(F.col("id") % 3 == 0, "billing").otherwise("tech").alias("queue"),
        *[F.lit(None).cast("string").alias(f"tag_{i}") for i in range(1, 9)])
    trained = GridStudy(spark, tickets, seeds=[42, 43]).fit([RoutingConfig("most frequent", is_dummy=True), RoutingConfig("all")])
    runs = {r.run_id: r.sample_id for r in trained.runs.collect()}
    every = sorted(trained.predictions.collect())
    # No further model is fitted.
    monkeypatch.setattr(engine, "term_statistics", None)
    for seed in (42, 43):
        own = trained.of_sample(seed)
        assert {r.run_id for r in own.runs.collect()} == {run for run, of in runs.items() if of == seed}
        assert sorted(own.predictions.collect()) == [r for r in every if runs[r.run_id] == seed]
