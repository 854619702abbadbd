"""How to retrain the router: how often, on which labels, and with which settings."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuewise.operators import cleaning
from queuewise.operators.metrics import run_metrics
from queuewise.plans.engine import SUBJECT_BODY, configs_from_table, fit_and_score
from queuewise.plans.experiments import GridStudy, default_subject_body
from queuewise.plans.routing import CUTOFF
from queuewise.plans.vocabulary import utc_day
from queuewise.session import materialize
from queuewise.sources.tickets import load_table, load_tickets

ALPHAS = (0.01, 0.1, 1.0)
VOCABULARY_SIZES = (3000, 20000)
TIE = 1e-9


def monthly_retraining_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's tickets, routed by a model of all tickets before it and by the first of these models.

    All models are fitted in one plan: a month is a sample, and the first sample also scores every later month. Tickets
    without a time are left out. There is one row for each month with tickets that has others before it.
    """
    labelled = cleaning.labelled_tickets(load_tickets(spark, data_dir), "all")
    dated = materialize(labelled.where("created_at is not null").select(
        "ticket_id", F.col("queue").alias("label"), F.trunc(utc_day(), "month").alias("month")))
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = materialize(dated.groupBy("month").agg(F.count("*").alias("n_test")).withColumn("n_train", F.sum("n_test").over(before))
                         .where("n_train is not null").withColumn("sample_id", F.row_number().over(Window.orderBy("month")) - 1))
    samples = F.broadcast(months.select("sample_id", F.col("month").alias("start")))  # a row per month
    scored = (F.col("month") == F.col("start")) | ((F.col("sample_id") == 0) & (F.col("month") > F.col("start")))
    members = dated.join(samples, (F.col("month") < F.col("start")) | scored).select(
        "sample_id", "ticket_id", "label", (F.col("month") < F.col("start")).alias("is_train"), scored.alias("is_score"))
    runs = [(row.sample_id, row.sample_id, SUBJECT_BODY) for row in months.select("sample_id").collect()]
    if not runs:
        scores = spark.createDataFrame([], "run_id int, month date, accuracy double, macro_f1 double")
    else:
        routed = fit_and_score(spark, labelled, materialize(members), runs).predictions
        scores = materialize(run_metrics(routed.join(dated.select("ticket_id", "month"), "ticket_id"), ["run_id", "month"]))
    fresh = scores.select(F.col("run_id").alias("sample_id"), "month", "accuracy", "macro_f1")
    stale = scores.where("run_id = 0").select("month", F.col("macro_f1").alias("stale_macro_f1"))
    return months.join(fresh, ["sample_id", "month"]).join(stale, "month").select(
        "month", F.col("n_train").cast("long").alias("n_train"), "n_test", "accuracy", "macro_f1", "stale_macro_f1")


def queue_after_moves(moves: DataFrame) -> DataFrame:
    """(ticket_id, last_queue): where each ticket's latest move took it; of moves at one time the later record counts."""
    return moves.groupBy("ticket_id").agg(F.max_by("to_queue", F.struct("moved_at", "move_id")).alias("last_queue"))


def corrected_label_training(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Two routers that differ only in their training labels: the exported queues, and those that moves had led to by the cut-off.

    Both are judged by the queue in which each later ticket ended.
    """
    labelled = cleaning.labelled_tickets(load_tickets(spark, data_dir), "all")
    moves = load_table(spark, data_dir, "queue_moves")
    known = queue_after_moves(moves.where(F.col("moved_at") < F.lit(cutoff))).withColumnRenamed("last_queue", "known_queue")
    early = F.col("created_at") < F.lit(cutoff)
    tickets = materialize(labelled.select("ticket_id", "queue", early.alias("is_train")).join(known, "ticket_id", "left")
                          .join(queue_after_moves(moves), "ticket_id", "left").select(
                              "ticket_id", "queue", "is_train", F.coalesce("known_queue", "queue").alias("known_queue"),
                              F.coalesce("last_queue", "queue").alias("last_queue")))
    sources = [(0, "exported", "queue"), (1, "corrected", "known_queue")]
    samples = F.explode(F.array(*[F.struct(F.lit(i).alias("sample_id"), F.col(column).alias("trained_as")) for i, _, column in sources]))
    members = tickets.select("*", samples.alias("sample")).select(
        "sample.sample_id", "ticket_id", F.when(F.col("is_train"), F.col("sample.trained_as")).otherwise(F.col("last_queue")).alias("label"),
        "is_train", (~F.col("is_train")).alias("is_score"))
    result = fit_and_score(spark, labelled, materialize(members), [(i, i, SUBJECT_BODY) for i, _, _ in sources])
    changed = F.col("is_train") & (F.col("known_queue") != F.col("queue"))
    sizes = tickets.agg(F.count_if("is_train").alias("n_train"), F.count_if(changed).alias("n_corrected"), F.count_if(~F.col("is_train")).alias("n_test"))
    names = spark.createDataFrame([(i, name) for i, name, _ in sources], "run_id int, training_labels string")
    scores = run_metrics(result.predictions, ["run_id"])
    return names.join(F.broadcast(sizes)).join(scores, "run_id", "left").select(
        "training_labels", "n_train", F.when(F.col("run_id") == 1, F.col("n_corrected")).otherwise(0).alias("n_changed"), "n_test",
        "accuracy", "macro_f1")


def tune_on_validation(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """Subject + Body with each smoothing and vocabulary size; a seed's best on its validation side also gets its test score.

    Equal validation scores go to the smaller vocabulary, then to the stronger smoothing.
    """
    base = default_subject_body(configs_from_table(load_table(spark, data_dir, "grid_configs")))
    candidates = {f"{alpha} {size}": (alpha, size) for alpha in ALPHAS for size in VOCABULARY_SIZES}
    study = GridStudy(spark, load_tickets(spark, data_dir), lang)
    fitted = study.fit([replace(base, name=name, alpha=alpha, max_features=size) for name, (alpha, size) in candidates.items()],
                       scored=("val", "test"))
    settings = F.broadcast(spark.createDataFrame([(n, *c) for n, c in candidates.items()], "method string, alpha double, max_features int"))
    scores = materialize(study.side_scores(fitted)).join(settings, "method")
    val, test = (scores.where(F.col("split") == side).select("seed", "alpha", "max_features", F.col("macro_f1").alias(f"{side}_macro_f1"))
                 for side in ("val", "test"))
    per_seed = Window.partitionBy("seed")
    near_best = F.coalesce(F.col("val_macro_f1") >= F.max("val_macro_f1").over(per_seed) - TIE, F.lit(True))
    order = per_seed.orderBy(F.desc("near_best"), "max_features", F.desc("alpha"))
    chosen = val.withColumn("near_best", near_best).withColumn("chosen", F.row_number().over(order) == 1)
    return chosen.join(test, ["seed", "alpha", "max_features"]).select(
        "seed", "alpha", "max_features", "val_macro_f1", "chosen", F.when(F.col("chosen"), F.col("test_macro_f1")).alias("test_macro_f1"))
