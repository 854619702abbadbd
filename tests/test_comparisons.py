"""The comparisons must agree with the jobs that they break down."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from queuewise.plans import comparisons, study, tickets
from queuewise.sources.tickets import load_table


@pytest.fixture(scope="module")
def grid(spark, tiny_dir):
    return {(r.method, r.seed): r for r in study.experiment_grid(spark, tiny_dir).collect()}


def with_tickets(spark, tiny_dir, folder, change):
    """A copy of the tables whose tickets are changed."""
    change(load_table(spark, tiny_dir, "tickets")).write.parquet(f"{folder}/tickets.parquet")
    load_table(spark, tiny_dir, "grid_configs").write.parquet(f"{folder}/grid_configs.parquet")
    return str(folder)


def test_leak_free_scores(spark, tiny_dir, grid):
    leaked = {r.seed: r for r in tickets.split_leakage_report(spark, tiny_dir).collect()}
    rows = comparisons.leak_free_scores(spark, tiny_dir).collect()
    assert len(rows) == len(grid) == 30 and any(r.n_leaked for r in rows)
    for r in rows:
        whole = grid[r.method, r.seed]
        assert (r.n_test, r.n_leaked) == (whole.n_test, leaked[r.seed].n_leaked)
        assert (r.accuracy, r.macro_f1) == (pytest.approx(whole.accuracy), pytest.approx(whole.macro_f1))
        if not r.n_leaked:
            assert (r.clean_accuracy, r.clean_macro_f1) == (r.accuracy, r.macro_f1)
        # Leaving out leaked tickets removes at most that many hits, and only hits or misses of theirs.
        hits = r.clean_accuracy * (r.n_test - r.n_leaked)
        assert r.accuracy * r.n_test - r.n_leaked - 1e-6 <= hits <= r.accuracy * r.n_test + 1e-6


def test_stop_word_ablation(spark, tiny_dir, grid, tmp_path):
    rows = comparisons.stop_word_ablation(spark, tiny_dir, out=f"{tmp_path}/out").collect()
    by_seed = defaultdict(dict)
    for r in rows:
        by_seed[r.seed][r.stop_words_removed] = r.macro_f1
    assert all(both[True] == pytest.approx(grid["Subject + Body", s].macro_f1) for s, both in by_seed.items())
    (gain,) = spark.read.csv(f"{tmp_path}/out/gain", header=True, inferSchema=True).collect()
    assert gain.n_seeds == 5 and gain.mean_delta == pytest.approx(sum(b[True] - b[False] for b in by_seed.values()) / 5)
    without = comparisons.stop_word_ablation(spark, tiny_dir, stop_words=()).collect()
    both = ([r.macro_f1 for r in sorted(without) if r.stop_words_removed == removed] for removed in (True, False))
    assert next(both) == pytest.approx(next(both))


def test_per_queue_curve_averages_to_the_curve(spark, tiny_dir):
    groups = defaultdict(list)
    for r in comparisons.per_queue_learning_curve(spark, tiny_dir).collect():
        groups[r.seed, r.fraction].append(r)
    curve = {(r.seed, r.fraction): r.macro_f1 for r in study.learning_curve(spark, tiny_dir).collect()}
    assert groups.keys() == curve.keys()
    quotas = {r.queue: (r.n_train, r.n_test) for r in tickets.split_quotas(spark, tiny_dir).collect()}
    for key, rows in groups.items():
        f1 = [r.f1 for r in rows if r.f1 is not None]
        assert sum(f1) / len(f1) == pytest.approx(curve[key])
        assert {r.queue: r.n_test for r in rows} == {q: n for q, (_, n) in quotas.items()}
        if key[1] == 1:
            assert {r.queue: r.n_train for r in rows} == {q: n for q, (n, _) in quotas.items()}


def test_label_audit_never_learns_from_the_audited_fold(spark, tiny_dir, tmp_path):
    rows = {r.ticket_id: r for r in comparisons.label_audit(spark, tiny_dir).collect()}
    assert {r.fold for r in rows.values()} == set(range(5))
    assert all(r.queue_probability <= r.predicted_probability + 1e-9 for r in rows.values())
    assert sum(r.queue == r.predicted_queue for r in rows.values()) > len(rows) / 3
    changed = [t for t, r in rows.items() if r.fold == 2]
    folder = with_tickets(spark, tiny_dir, tmp_path, lambda t: t.withColumn(
        "queue", F.when(F.col("ticket_id").isin(changed), F.lit("Another queue")).otherwise(F.col("queue"))))
    again = {r.ticket_id: r for r in comparisons.label_audit(spark, folder).collect()}
    assert all(again[t].predicted_queue == rows[t].predicted_queue and again[t].queue_probability == 0 for t in changed)
    alone = with_tickets(spark, tiny_dir, tmp_path / "one", lambda t: t.where(F.col("ticket_id") == changed[0]))
    (row,) = comparisons.label_audit(spark, alone).collect()
    assert row[3:] == (None, None, None)
