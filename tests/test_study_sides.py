"""Scores on the validation side: the same fit as the grid's, and no leak from the scored sides into the model."""

from pyspark.sql import functions as F

from queuewise.plans.engine import RoutingConfig
from queuewise.plans.experiments import GridStudy
from queuewise.sources.tickets import load_tickets

CONFIGS = [RoutingConfig("majority", is_dummy=True), RoutingConfig("subjects", "subject", 500)]


def test_test_side_scores_equal_the_grid(spark, tiny_dir):
    study = GridStudy(spark, load_tickets(spark, tiny_dir), "en", [42])
    sides = study.side_scores(study.fit(CONFIGS, scored=("val", "test"))).collect()
    grid = {r["method"]: r for r in study.runs_table(study.fit(CONFIGS)).collect()}
    assert sorted((r["method"], r["seed"], r["split"]) for r in sides) == [
        (m, 42, s) for m in ("majority", "subjects") for s in ("test", "val")]
    for row in sides:
        run = grid[row["method"]]
        assert row["n_rows"] == run["n_" + row["split"]]
        assert all(0 <= row[score] <= 1 for score in ("accuracy", "macro_f1", "weighted_f1"))
        if row["split"] == "test":
            assert all(abs(row[score] - run[score]) < 1e-12 for score in ("accuracy", "macro_f1", "weighted_f1"))


def test_scored_texts_do_not_change_the_model(spark, tiny_dir):
    study = GridStudy(spark, load_tickets(spark, tiny_dir), "en", [42])
    before = {(r["queue"], r["term"]): r["weight"] for r in _weights(study).collect()}
    trained = study.split.where("split = 'train'").select("ticket_id", F.lit(True).alias("trained"))
    # Texts of both scored sides are replaced by made-up ones.
    study.labelled = study.labelled.join(trained, "ticket_id", "left").withColumn(
        "subject", F.when(F.col("trained"), F.col("subject")).otherwise(F.lit("made up subject"))).drop("trained")
    after = {(r["queue"], r["term"]): r["weight"] for r in _weights(study).collect()}
    assert before.keys() == after.keys()
    assert all(abs(before[k] - after[k]) < 1e-9 for k in before)


def _weights(study):
    return study.fit(CONFIGS[1:], scored=("val", "test")).weights
