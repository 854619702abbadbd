"""Results of different jobs that must agree with each other."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from queuewise.operators.metrics import run_metrics
from queuewise.plans import retraining, study
from queuewise.sources.tickets import load_table


@pytest.fixture(scope="module")
def grid(spark, tiny_dir):
    return {(r.method, r.seed): r for r in study.experiment_grid(spark, tiny_dir).collect()}


def test_single_runs_and_the_whole_curve_equal_the_grid(spark, tiny_dir, grid):
    (single,) = study.evaluate_single_run(spark, tiny_dir, "Subject only", 44).collect()
    assert single.asDict() == pytest.approx(grid["Subject only", 44].asDict())
    whole = study.learning_curve(spark, tiny_dir).where("fraction = 1").collect()
    assert [r.macro_f1 for r in whole] == pytest.approx([grid["Subject + Body", r.seed].macro_f1 for r in whole]) and len(whole) == 3


def test_tuning_chooses_on_validation_scores_only(spark, tiny_dir, grid):
    rows = retraining.tune_on_validation(spark, tiny_dir).collect()
    assert len({(r.seed, r.alpha, r.max_features) for r in rows}) == len(rows) == 30
    for seed in range(42, 47):
        of_seed = [r for r in rows if r.seed == seed]
        best = max(r.val_macro_f1 for r in of_seed)
        wanted = min((r for r in of_seed if r.val_macro_f1 >= best - 1e-9), key=lambda r: (r.max_features, -r.alpha))
        assert [r for r in of_seed if r.chosen] == [wanted]
        assert all((r.test_macro_f1 is not None) == r.chosen for r in of_seed)
        if (wanted.alpha, wanted.max_features) == (0.1, 20000):
            assert wanted.test_macro_f1 == pytest.approx(grid["Subject + Body", seed].macro_f1)


def test_extra_columns_pass_through(spark, tiny_dir, tmp_path):
    from queuewise.plans.tickets import drop_unlabelled, filter_language, read_tickets

    load_table(spark, tiny_dir, "tickets").limit(50).withColumn("channel", F.lit("mail")).write.parquet(f"{tmp_path}/tickets.parquet")
    for job in (read_tickets, filter_language, drop_unlabelled):
        assert {r.channel for r in job(spark, str(tmp_path)).collect()} == {"mail"}
