"""Jobs over the evaluation log: per-run scores, reports, confusions, errors and ranking curves.

A run is a (method, seed) pair of the `predictions` table; records sharing a
prediction_id are retried writes of one record and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuewise.functions.text import group_label
from queuewise.operators import cleaning, curves, metrics, runstats
from queuewise.plans.study import SUMMARY_COLUMNS
from queuewise.session import materialize, new_output_dir
from queuewise.sources.files import read_csv, write_csv, write_parquet
from queuewise.sources.tickets import load_table, load_tickets

RUN = ["method", "seed"]
REFERENCE_METHOD = "Subject + Body"


def predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation log with one row per prediction_id, label and prediction columns added."""
    p = load_table(spark, data_dir, "predictions").dropDuplicates(["prediction_id"])
    return p.withColumn("label", F.col("true_queue")).withColumn("prediction", F.col("predicted_queue"))


def run_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    m = metrics.run_metrics(predictions(spark, data_dir), RUN)
    return m.select("method", "seed", "n", "accuracy")


def run_macro_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.run_metrics(predictions(spark, data_dir), RUN).select("method", "seed", "macro_f1")


def run_weighted_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.run_metrics(predictions(spark, data_dir), RUN).select("method", "seed", "weighted_f1")


def run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    m = metrics.run_metrics(predictions(spark, data_dir), RUN)
    return m.select("method", "seed", F.col("n").alias("n_test"), "accuracy", "macro_f1", "weighted_f1")


def prediction_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """All three run scores in one pass, written as a runs-shaped table."""
    out = new_output_dir(spark, "log-runs")
    write_parquet(run_scores(spark, data_dir), out)
    return spark.read.parquet(out)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_report(predictions(spark, data_dir), RUN)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_matrix(predictions(spark, data_dir), RUN)


def top_confusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.top_confusions(predictions(spark, data_dir), RUN, 5)


def misclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    p = predictions(spark, data_dir)
    return p.filter(F.col("label") != F.col("prediction")).select(
        "prediction_id", "method", "seed", "ticket_id", "true_queue", "predicted_queue")


def _tickets_once(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.one_per_ticket(load_tickets(spark, data_dir))


def error_examples_table(spark: SparkSession, data_dir: str, method: str = REFERENCE_METHOD, seed: int = 42,
                         limit: int = 20) -> DataFrame:
    """The first `limit` errors of one run by prediction_id, with a 450-character text preview."""
    run = (F.col("method") == method) & (F.col("seed") == seed) & (F.col("true_queue") != F.col("predicted_queue"))
    errs = load_table(spark, data_dir, "predictions").filter(run).dropDuplicates(["prediction_id"])
    raw = load_table(spark, data_dir, "tickets")
    known = raw.select("ticket_id").distinct()
    first = errs.join(known, "ticket_id", "left_semi").orderBy("prediction_id").limit(limit)
    # At most `limit` rows, so that only their tickets' texts are read on.
    wanted = F.broadcast(first.select("ticket_id").distinct())
    shown = cleaning.one_per_ticket(raw.join(wanted, "ticket_id", "left_semi")).select(
        "ticket_id", "subject", "body", "language", "priority")
    rank = F.row_number().over(Window.orderBy("prediction_id"))
    return first.join(shown, "ticket_id").select(rank.cast("int").alias("rank"), "subject", "true_queue", "predicted_queue", "language",
                        "priority", cleaning.preview().alias("text_preview"))


ERROR_EXAMPLE_COLUMNS = ["rank", "subject", "true_queue", "predicted_queue", "language", "priority", "text_preview"]


def error_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First twenty errors of Subject + Body at seed 42, written as CSV with a header."""
    ex = materialize(error_examples_table(spark, data_dir))
    write_csv(ex, new_output_dir(spark, "errors"))
    return ex


def export_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the error examples as CSV into a new folder and read them back with the same conventions."""
    ex = error_examples_table(spark, data_dir)
    out = new_output_dir(spark, "export")
    write_csv(ex, out)
    return read_csv(spark, out, ex.schema)


def error_rate_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    p = predictions(spark, data_dir)
    t = _tickets_once(spark, data_dir).select("ticket_id", group_label("priority").alias("priority"))
    j = p.join(t, "ticket_id")
    return j.groupBy("method", "seed", "priority").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.avg((F.col("label") != F.col("prediction")).cast("double")).alias("error_rate"))


def per_language_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    p = predictions(spark, data_dir)
    t = _tickets_once(spark, data_dir).select("ticket_id", group_label("language").alias("language"))
    return metrics.group_metrics(p.join(t, "ticket_id"), [*RUN, "language"])


def evaluation_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    from queuewise.plans.study import summarize
    runs = materialize(run_scores(spark, data_dir))
    return summarize(runs, load_table(spark, data_dir, "grid_configs")).select(*SUMMARY_COLUMNS)


def ablation_deltas(spark: SparkSession, data_dir: str, reference: str = REFERENCE_METHOD) -> DataFrame:
    runs = run_scores(spark, data_dir)
    t = runstats.paired_test(runs, [], "macro_f1", baseline=reference)
    return t.select("method", F.col("n").alias("n_seeds"), "mean_delta", "p_value")


def best_method(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = run_scores(spark, data_dir)
    pos = F.broadcast(load_table(spark, data_dir, "grid_configs").select(F.col("name").alias("method"), "position"))
    means = runs.groupBy("method").agg(F.avg("macro_f1").alias("mean_macro_f1"),
                                       F.count("macro_f1").cast("long").alias("n_seeds")).join(pos, "method", "left")
    best = means.agg(F.max(F.struct(F.col("mean_macro_f1"), (-F.col("position")).alias("np"), "method",
                                    "n_seeds")).alias("b"))
    return best.select("b.method", "b.mean_macro_f1", "b.n_seeds")


def prediction_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per method: tickets scored under two or more seeds, and the share routed to one queue every time."""
    p = predictions(spark, data_dir)
    per_seed = p.groupBy("method", "ticket_id", "seed").agg(
        F.min("predicted_queue").alias("__lo"), F.max("predicted_queue").alias("__hi"))
    per_ticket = per_seed.groupBy("method", "ticket_id").agg(
        F.count(F.lit(1)).alias("__seeds"), F.min("__lo").alias("__lo"), F.max("__hi").alias("__hi"))
    multi = per_ticket.filter(F.col("__seeds") >= 2)
    methods = p.select("method").distinct()
    stats = multi.groupBy("method").agg(
        F.count(F.lit(1)).cast("long").alias("n_tickets"),
        F.avg((F.col("__lo") == F.col("__hi")).cast("double")).alias("stable_share"))
    return methods.join(stats, "method", "left").select(
        "method", F.coalesce("n_tickets", F.lit(0)).cast("long").alias("n_tickets"), "stable_share")


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(prediction_id, queue, is_positive, probability) for every class score that has a prediction."""
    scores = load_table(spark, data_dir, "queue_scores").dropDuplicates(["prediction_id", "queue"])
    truth = load_table(spark, data_dir, "predictions").dropDuplicates(["prediction_id"])
    return curves.one_vs_rest(scores, truth)


def one_vs_rest(spark: SparkSession, data_dir: str) -> DataFrame:
    return scored_pairs(spark, data_dir)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.pr_curve(scored_pairs(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.average_precision(scored_pairs(spark, data_dir))


def per_class_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.average_precision(scored_pairs(spark, data_dir), ["queue"]).select("queue", "ap", "n_positive")


def binned_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.binned_pr_curve(spark, scored_pairs(spark, data_dir))


# Reference SQL (DuckDB dialect) over the same tables, registered as views under
# their names. The tests run each statement next to its job and compare rows; it
# is an independent, plain statement of what the job returns.

_ONE_PER_PREDICTION = """p AS (
    SELECT * FROM predictions QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY prediction_id) = 1)"""

_PER_LABEL_F1 = _ONE_PER_PREDICTION + """,
u AS (SELECT method, seed, true_queue AS c FROM p UNION SELECT method, seed, predicted_queue AS c FROM p),
tp AS (SELECT method, seed, true_queue AS c, count(*) AS tp FROM p WHERE true_queue = predicted_queue
       GROUP BY method, seed, true_queue),
sup AS (SELECT method, seed, true_queue AS c, count(*) AS support FROM p GROUP BY method, seed, true_queue),
pr AS (SELECT method, seed, predicted_queue AS c, count(*) AS predicted FROM p
       GROUP BY method, seed, predicted_queue),
f AS (
    SELECT u.method, u.seed, u.c, coalesce(sup.support, 0) AS support,
           CASE WHEN coalesce(pr.predicted, 0) + coalesce(sup.support, 0) = 0 THEN 0.0
                ELSE 2.0 * coalesce(tp.tp, 0) / (coalesce(pr.predicted, 0) + coalesce(sup.support, 0)) END AS f1
    FROM u
    LEFT JOIN tp ON tp.method = u.method AND tp.seed = u.seed AND tp.c = u.c
    LEFT JOIN sup ON sup.method = u.method AND sup.seed = u.seed AND sup.c = u.c
    LEFT JOIN pr ON pr.method = u.method AND pr.seed = u.seed AND pr.c = u.c),
acc AS (SELECT method, seed, count(*) AS n,
               avg(CASE WHEN true_queue = predicted_queue THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy
        FROM p GROUP BY method, seed),
f1s AS (SELECT method, seed, avg(f1)::DOUBLE AS macro_f1,
               (sum(f1 * support) / NULLIF(sum(support), 0))::DOUBLE AS weighted_f1
        FROM f GROUP BY method, seed)"""

RUN_ACCURACY_SQL = "WITH " + _PER_LABEL_F1 + "\nSELECT method, seed, n, accuracy FROM acc"

RUN_MACRO_F1_SQL = "WITH " + _PER_LABEL_F1 + "\nSELECT method, seed, macro_f1 FROM f1s"

RUN_WEIGHTED_F1_SQL = "WITH " + _PER_LABEL_F1 + "\nSELECT method, seed, weighted_f1 FROM f1s"

RUN_SCORES_SQL = "WITH " + _PER_LABEL_F1 + """
SELECT acc.method, acc.seed, acc.n AS n_test, acc.accuracy, f1s.macro_f1, f1s.weighted_f1
FROM acc JOIN f1s ON acc.method = f1s.method AND acc.seed = f1s.seed"""

CONFUSION_MATRIX_SQL = "WITH " + _ONE_PER_PREDICTION + """,
t AS (SELECT DISTINCT method, seed, true_queue AS label FROM p),
cells AS (SELECT a.method, a.seed, a.label, b.label AS prediction FROM t a
          JOIN t b ON a.method = b.method AND a.seed = b.seed),
cnt AS (SELECT method, seed, true_queue AS label, predicted_queue AS prediction, count(*) AS n FROM p
        GROUP BY method, seed, true_queue, predicted_queue),
g AS (SELECT cells.*, coalesce(cnt.n, 0) AS n FROM cells
      LEFT JOIN cnt ON cnt.method = cells.method AND cnt.seed = cells.seed AND cnt.label = cells.label
                   AND cnt.prediction = cells.prediction)
SELECT method, seed, label, prediction, n,
       CASE WHEN sum(n) OVER w = 0 THEN 0.0 ELSE n::DOUBLE / sum(n) OVER w END AS rate
FROM g WINDOW w AS (PARTITION BY method, seed, label)"""

TOP_CONFUSIONS_SQL = "WITH " + _ONE_PER_PREDICTION + """,
sup AS (SELECT method, seed, true_queue AS label, count(*) AS support FROM p GROUP BY method, seed, true_queue),
e AS (SELECT method, seed, true_queue AS label, predicted_queue AS prediction, count(*) AS n FROM p
      WHERE true_queue <> predicted_queue GROUP BY method, seed, true_queue, predicted_queue),
r AS (SELECT e.*, sup.support,
             row_number() OVER (PARTITION BY e.method, e.seed ORDER BY e.n DESC, e.label, e.prediction) AS rk
      FROM e JOIN sup ON sup.method = e.method AND sup.seed = e.seed AND sup.label = e.label)
SELECT method, seed, rk::INTEGER AS rank, label, prediction, n, n::DOUBLE / support AS share FROM r WHERE rk <= 5"""

MISCLASSIFIED_SQL = "WITH " + _ONE_PER_PREDICTION + """
SELECT prediction_id, method, seed, ticket_id, true_queue, predicted_queue FROM p
WHERE true_queue <> predicted_queue"""

_SCORED_PAIRS = _ONE_PER_PREDICTION + """,
s AS (SELECT * FROM queue_scores QUALIFY row_number() OVER (PARTITION BY prediction_id, queue ORDER BY queue) = 1),
pairs AS (SELECT s.prediction_id, s.queue, CASE WHEN s.queue = p.true_queue THEN 1 ELSE 0 END AS is_positive,
                 s.probability FROM s JOIN p ON p.prediction_id = s.prediction_id)"""

ONE_VS_REST_SQL = "WITH " + _SCORED_PAIRS + "\nSELECT prediction_id, queue, is_positive::INTEGER AS is_positive, probability FROM pairs"

PR_CURVE_SQL = "WITH " + _SCORED_PAIRS + """,
per AS (SELECT probability AS threshold, count(*) AS n, sum(is_positive) AS pos FROM pairs GROUP BY probability),
cum AS (SELECT threshold, sum(n) OVER (ORDER BY threshold DESC) AS cn, sum(pos) OVER (ORDER BY threshold DESC) AS cp,
               sum(pos) OVER () AS total FROM per)
SELECT threshold, cp::DOUBLE / cn AS precision, CASE WHEN total > 0 THEN cp::DOUBLE / total END AS recall FROM cum
UNION ALL
SELECT NULL::DOUBLE, 1.0::DOUBLE, 0.0::DOUBLE"""

_AP_BY = """,
per AS (SELECT {by} probability, count(*) AS n, sum(is_positive) AS pos FROM pairs GROUP BY {by} probability),
cum AS (SELECT *, sum(n) OVER (PARTITION BY {part} ORDER BY probability DESC) AS cn,
                  sum(pos) OVER (PARTITION BY {part} ORDER BY probability DESC) AS cp FROM per)"""

AVERAGE_PRECISION_SQL = "WITH " + _SCORED_PAIRS + _AP_BY.format(by="", part="1") + """
SELECT CASE WHEN sum(pos) > 0 THEN (sum(pos * cp::DOUBLE / cn) / sum(pos))::DOUBLE END AS ap,
       sum(n)::BIGINT AS n_pairs, sum(pos)::BIGINT AS n_positive FROM cum"""

PER_CLASS_AVERAGE_PRECISION_SQL = "WITH " + _SCORED_PAIRS + _AP_BY.format(by="queue,", part="queue") + """
SELECT queue, CASE WHEN sum(pos) > 0 THEN (sum(pos * cp::DOUBLE / cn) / sum(pos))::DOUBLE END AS ap,
       sum(pos)::BIGINT AS n_positive FROM cum GROUP BY queue"""

BINNED_PR_CURVE_SQL = "WITH " + _SCORED_PAIRS + """,
th AS (SELECT range::DOUBLE / 100.0::DOUBLE AS threshold FROM range(0, 101)),
total AS (SELECT sum(is_positive) AS total FROM pairs),
hits AS (SELECT th.threshold, count(pairs.probability) AS n_pairs, coalesce(sum(pairs.is_positive), 0) AS cp
         FROM th LEFT JOIN pairs ON pairs.probability >= th.threshold GROUP BY th.threshold)
SELECT threshold, n_pairs, CASE WHEN n_pairs > 0 THEN cp::DOUBLE / n_pairs END AS precision,
       CASE WHEN total > 0 THEN cp::DOUBLE / total END AS recall FROM hits, total"""
