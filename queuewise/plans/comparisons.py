"""What parts of the routing study are worth: clean test sets, stop words, more tickets per queue, a model per language, clean labels."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.functions.text import STOP_WORDS, group_label
from queuewise.operators import cleaning, runstats
from queuewise.operators.metrics import class_counts, pair_counts, pair_metrics, run_metrics
from queuewise.operators.sampling import split_quotas
from queuewise.plans.engine import SUBJECT_BODY, configs_from_table, fit_and_score
from queuewise.plans.experiments import CurveStudy, GridStudy, default_subject_body
from queuewise.plans.routing import CUTOFF
from queuewise.plans.tickets import with_training_copies
from queuewise.session import materialize, new_output_dir
from queuewise.sources.files import write_csv
from queuewise.sources.tickets import load_table, load_tickets

AUDIT_FOLDS = 5


def leak_free_scores(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """Every grid run scored on its whole test side, and on the test tickets whose text no training ticket repeats."""
    study = GridStudy(spark, load_tickets(spark, data_dir), lang)
    result = study.fit(configs_from_table(load_table(spark, data_dir, "grid_configs")))
    leaks = with_training_copies(study.labelled, study.split).select(
        F.col("seed").alias("sample_id"), "ticket_id", F.col("train_queues").isNotNull().alias("leaked"))
    runs = F.broadcast(result.runs.select("run_id", "sample_id", "method"))
    routed = result.predictions.join(runs, "run_id").join(leaks, ["sample_id", "ticket_id"])
    pairs = materialize(pair_counts(routed, ["run_id", "leaked"]))
    sizes = pairs.groupBy("run_id").agg(F.sum("n").alias("n_test"), F.sum(F.when(F.col("leaked"), F.col("n"))).alias("n_leaked"))
    clean = pair_metrics(pairs.where(~F.col("leaked")), ["run_id"]).select(
        "run_id", F.col("accuracy").alias("clean_accuracy"), F.col("macro_f1").alias("clean_macro_f1"))
    scores = runs.join(sizes, "run_id", "left").join(pair_metrics(pairs, ["run_id"]), "run_id", "left").join(clean, "run_id", "left")
    return scores.select("method", F.col("sample_id").alias("seed"), F.coalesce("n_test", F.lit(0)).alias("n_test"),
                         F.coalesce("n_leaked", F.lit(0)).alias("n_leaked"), "accuracy", "macro_f1", "clean_accuracy", "clean_macro_f1")


def stop_word_ablation(spark: SparkSession, data_dir: str, lang: str = "en", stop_words: tuple[str, ...] = tuple(STOP_WORDS),
                       out: str | None = None) -> DataFrame:
    """Subject + Body under each seed, with stop words removed and with all tokens kept.

    The mean gain in macro-F1 from removing them, with its paired p-value, is written to `out`/gain; without `out` a new folder
    is made.
    """
    config = default_subject_body(configs_from_table(load_table(spark, data_dir, "grid_configs")))
    study = GridStudy(spark, load_tickets(spark, data_dir), lang)
    removed, kept = (study.runs_table(study.fit([config], stop_words=words)).withColumn("stop_words_removed", F.lit(bool(k)))
                     for k, words in ((1, stop_words), (0, ())))
    runs = materialize(removed.unionByName(kept))
    named = runs.withColumn("method", F.when(F.col("stop_words_removed"), "removed").otherwise("kept"))
    gain = runstats.paired_test(named, [], "macro_f1", baseline="kept")
    write_csv(gain.select(F.col("n").alias("n_seeds"), "mean_delta", "p_value"), f"{out or new_output_dir(spark, 'stop-words')}/gain")
    return runs.select("seed", "stop_words_removed", "n_test", "accuracy", "macro_f1", "weighted_f1")


def per_queue_learning_curve(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """The learning curve's models scored queue by queue, with the training tickets each queue had.

    Every queue of the labelled tickets has a row for each seed and fraction. f1 is null where a queue is neither true nor
    predicted.
    """
    config = default_subject_body(configs_from_table(load_table(spark, data_dir, "grid_configs")))
    curve = CurveStudy(spark, load_tickets(spark, data_dir), config, lang=lang)
    trained = curve.members.where("is_train").groupBy(F.col("sample_id").alias("run_id"), F.col("label").alias("queue")).agg(
        F.count("*").alias("n_train"))
    counts = class_counts(pair_counts(curve.result.predictions, ["run_id"]), ["run_id"]).withColumnRenamed("label", "queue")
    queues = F.broadcast(split_quotas(curve.study.labels).select("queue", "n_test"))
    rows = queues.join(curve.samples).join(trained, ["run_id", "queue"], "left").join(counts, ["run_id", "queue"], "left")
    seen = F.coalesce("predicted", F.lit(0)) + F.col("n_test")
    return rows.select("seed", "fraction", "queue", F.coalesce("n_train", F.lit(0)).alias("n_train"), "n_test",
                       F.when(seen > 0, 2 * F.coalesce("tp", F.lit(0)) / seen).alias("f1"))


def label_audit(spark: SparkSession, data_dir: str, folds: int = AUDIT_FOLDS) -> DataFrame:
    """Every labelled ticket routed by a model that saw neither it nor a ticket of equal text, beside its own queue.

    Tickets of equal text share a fold, that of their smallest id, and a model of the other folds routes each fold. With no
    ticket in the other folds there is no choice to show. Texts are compared by a 128-bit hash.
    """
    labelled = cleaning.labelled_tickets(load_tickets(spark, data_dir), "all")
    keyed = labelled.select("ticket_id", F.col("queue").alias("label"), F.unhex(F.md5(cleaning.mode_text("subject_body"))).alias("text_key"))
    group = keyed.groupBy("text_key").agg(F.pmod(F.min("ticket_id"), F.lit(folds)).cast("int").alias("fold"))
    tickets = materialize(keyed.join(group, "text_key").select("ticket_id", "label", "fold"))
    sample = F.explode(F.sequence(F.lit(0), F.lit(folds - 1))).alias("sample_id")
    members = tickets.select(sample, "*").select(
        "sample_id", "ticket_id", "label", (F.col("fold") != F.col("sample_id")).alias("is_train"),
        (F.col("fold") == F.col("sample_id")).alias("is_score"))
    scored = fit_and_score(spark, labelled, members, [(i, i, SUBJECT_BODY) for i in range(folds)], keep_scores=True).scored

    def probability(queue: str) -> F.Column:
        return F.get(F.filter("scores", lambda s: s["queue"] == F.col(queue)), F.lit(0))["probability"]

    routed = scored.select("ticket_id", F.col("prediction").alias("predicted_queue"),
                           F.coalesce(probability("label"), F.lit(0.0)).alias("queue_probability"),
                           probability("prediction").alias("predicted_probability"))
    return tickets.join(routed, "ticket_id", "left").select(
        "ticket_id", F.col("label").alias("queue"), "fold", "predicted_queue", "queue_probability", "predicted_probability")


def language_model_comparison(spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Later tickets of each language, routed by one model of all earlier tickets and by one of the language's own.

    Languages without earlier or without later tickets are left out.
    """
    labelled = cleaning.labelled_tickets(load_tickets(spark, data_dir), "all")
    early = F.coalesce(F.col("created_at") < F.lit(cutoff), F.lit(False))
    tickets = materialize(labelled.select("ticket_id", F.col("queue").alias("label"), group_label("language").alias("language"),
                                          early.alias("is_train"), (~early).alias("is_score")))
    sizes = tickets.groupBy("language").agg(F.count_if("is_train").alias("n_train"), F.count_if("is_score").alias("n_test"))
    languages = sizes.where("n_train > 0 and n_test > 0").orderBy("language").collect()  # a row per language
    own = F.broadcast(spark.createDataFrame([(k, *row) for k, row in enumerate(languages, 1)],
                                            "run_id int, language string, n_train long, n_test long"))
    if not languages:
        return own.select("language", "n_train", "n_test", *[F.lit(None).cast("double").alias(f"{m}_macro_f1") for m in ("own", "joint")])
    columns = ["sample_id", "ticket_id", "label", "is_train", "is_score"]
    members = tickets.withColumn("sample_id", F.lit(0)).select(columns).unionByName(
        tickets.join(own.select("language", F.col("run_id").alias("sample_id")), "language").select(columns))
    result = fit_and_score(spark, labelled, members, [(k, k, SUBJECT_BODY) for k in range(len(languages) + 1)])
    scores = materialize(run_metrics(result.predictions.join(tickets.select("ticket_id", "language"), "ticket_id"), ["run_id", "language"]))
    joint = scores.where("run_id = 0").select("language", F.col("macro_f1").alias("joint_macro_f1"))
    return own.join(scores, ["run_id", "language"]).join(joint, "language").select(
        "language", "n_train", "n_test", F.col("macro_f1").alias("own_macro_f1"), "joint_macro_f1")
