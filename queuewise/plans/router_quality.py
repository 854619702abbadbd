"""Questions to the evaluation log beyond plain scores.

Can probabilities be read as confidences, and how can they be made so? How exact is a score? Which tickets are served badly? Which
errors do later moves undo?
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.functions.text import MISSING_TOKENS, group_label
from queuewise.operators import cleaning, curves, metrics, runstats
from queuewise.operators.isotonic import fit_isotonic, height_at
from queuewise.operators.resampling import macro_f1_intervals
from queuewise.plans.evaluation_log import RUN, predictions
from queuewise.sources.tickets import load_table, load_tickets

BINS = 10


def probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean probability of the predicted queue against the share of hits, in ten equal bins of probability.

    All bins are returned; the means of an empty one are null. Predictions without a score for their queue are left out.
    """
    routed = predictions(spark, data_dir).select(
        "prediction_id", F.col("predicted_queue").alias("queue"),
        (F.col("predicted_queue") == F.col("true_queue")).cast("double").alias("hit"))
    scores = load_table(spark, data_dir, "queue_scores").select("prediction_id", "queue", "probability")
    sure = scores.join(routed, ["prediction_id", "queue"]).dropDuplicates(["prediction_id", "queue"])
    # Counting the edges at or below a probability compares doubles as they are; multiplying would round first.
    edges = [(F.col("probability") >= F.lit(k / BINS)).cast("int") for k in range(1, BINS)]
    binned = sure.groupBy(sum(edges, F.lit(0)).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("probability").alias("mean_probability"), F.avg("hit").alias("hit_rate"))
    return spark.range(BINS).select(F.col("id").cast("int").alias("bin")).join(binned, "bin", "left").select(
        "bin", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean_probability", "hit_rate")


def per_queue_f1_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 of each queue under each method: mean over seeds with a 95% interval.

    Seeds in which a queue is neither a true nor a predicted one do not count for it.
    """
    counts = metrics.class_counts(metrics.pair_counts(predictions(spark, data_dir), RUN), RUN)
    spread = runstats.mean_interval(metrics.with_class_scores(counts), ["method", "label"], "f1_score")
    return spread.select("method", F.col("label").alias("queue"), F.col("n").alias("n_seeds"), "mean", "lo", "hi")


def rerouted_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run, errors that a ticket's last move confirms as right, and hits that it takes back.

    A ticket that was never moved, or moved away and back, ends in the queue it was first routed to.
    """
    last = load_table(spark, data_dir, "queue_moves").groupBy("ticket_id").agg(
        F.max_by("to_queue", F.struct("moved_at", "move_id")).alias("last_queue"))
    routed = predictions(spark, data_dir).join(last, "ticket_id", "left").select(
        *RUN, "true_queue", (F.col("predicted_queue") == F.col("true_queue")).alias("right"),
        F.coalesce("last_queue", "true_queue").alias("final_queue"),
        (F.col("predicted_queue") == F.coalesce("last_queue", "true_queue")).alias("finally_right"))
    moved = F.col("final_queue") != F.col("true_queue")
    return routed.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("right")).alias("n_errors"),
        F.count_if(~F.col("right") & F.col("finally_right")).alias("n_confirmed_later"),
        F.count_if(F.col("right") & moved).alias("n_moved_away"),
        F.avg(F.col("right").cast("double")).alias("accuracy"),
        F.avg(F.col("finally_right").cast("double")).alias("final_accuracy"))


def macro_f1_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro-F1 of each run with a 95% bootstrap interval."""
    return macro_f1_intervals(predictions(spark, data_dir), RUN)


def calibrated_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each class probability beside the observed frequency that it stands for.

    Frequencies are learned per queue from the tickets with the other parity of id, so no ticket judges itself. Where the
    other half has no scores for a queue, the calibrated value is null.
    """
    truth = predictions(spark, data_dir).select("prediction_id", "ticket_id", "true_queue")
    scores = load_table(spark, data_dir, "queue_scores").dropDuplicates(["prediction_id", "queue"])
    pairs = curves.one_vs_rest(scores, truth).join(truth.select("prediction_id", (F.col("ticket_id") % 2 != 0).alias("odd")), "prediction_id")
    learned = fit_isotonic(pairs, ["queue", "odd"]).withColumn("odd", ~F.col("odd"))
    return pairs.join(learned, ["queue", "odd"], "left").select(
        "prediction_id", "queue", "probability", height_at(F.col("probability")).alias("calibrated"))


def segment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """F1 per queue and macro-F1 of each run for each language, priority, pair of both, and all tickets (null: all of them)."""
    tickets = cleaning.one_per_ticket(load_tickets(spark, data_dir)).select(
        "ticket_id", group_label("language").alias("language"), group_label("priority").alias("priority"))
    pairs = metrics.pair_counts(predictions(spark, data_dir).join(tickets, "ticket_id"), [*RUN, "language", "priority"])
    segment = [*RUN, "language", "priority"]
    # Subtotals are formed from the few counted pairs, not from the predictions.
    totals = pairs.groupingSets([[*RUN, "label", "prediction", *kept] for kept in (["language", "priority"], ["language"], ["priority"], [])],
                                *segment, "label", "prediction").agg(F.sum("n").alias("n"))
    queues = metrics.with_class_scores(metrics.class_counts(totals, segment)).select(
        *segment, F.col("label").alias("queue"), F.col("support").alias("n"), F.col("tp").alias("n_correct"), F.col("f1_score").alias("f1"))
    whole = queues.groupBy(*segment).agg(F.sum("n").alias("n"), F.sum("n_correct").alias("n_correct"), F.avg("f1").alias("f1"))
    return queues.unionByName(whole.withColumn("queue", F.lit(None).cast("string")))


_MISSING = ", ".join("'" + token + "'" for token in MISSING_TOKENS)
_GROUP = "CASE WHEN {0} IS NULL OR {0} IN (" + _MISSING + ") THEN 'unknown' ELSE trim(lower({0}), ' ') END"

PROBABILITY_CALIBRATION_SQL = """
WITH p AS (SELECT DISTINCT prediction_id, predicted_queue, true_queue FROM predictions),
s AS (SELECT DISTINCT prediction_id, queue, probability FROM queue_scores),
sure AS (SELECT s.probability, p.predicted_queue = p.true_queue AS hit
         FROM p JOIN s ON s.prediction_id = p.prediction_id AND s.queue = p.predicted_queue)
SELECT k::INT AS bin, count(probability) AS n, avg(probability) AS mean_probability, avg(hit::INT) AS hit_rate
FROM range(10) bins(k) LEFT JOIN sure
  ON (k = 0 OR probability >= k / 10.0::DOUBLE) AND (k = 9 OR probability < (k + 1) / 10.0::DOUBLE)
GROUP BY k
"""

PER_QUEUE_F1_INTERVALS_SQL = """
WITH p AS (SELECT DISTINCT prediction_id, method, seed, true_queue, predicted_queue FROM predictions),
sides AS (SELECT method, seed, true_queue AS queue, (true_queue = predicted_queue)::INT AS tp FROM p
          UNION ALL SELECT method, seed, predicted_queue, (true_queue = predicted_queue)::INT FROM p),
f AS (SELECT method, seed, queue, sum(tp) / count(*) AS f1 FROM sides GROUP BY ALL),
t(runs, t) AS (VALUES (2, 12.706204736174694), (3, 4.302652729749462), (4, 3.182446305283708), (5, 2.776445105197793)),
m AS (SELECT method, queue, count(*) AS n_seeds, avg(f1) AS mean, stddev_samp(f1) AS s FROM f GROUP BY ALL)
SELECT method, queue, n_seeds, mean, mean - coalesce(t.t * s / sqrt(n_seeds), 0) AS lo,
       mean + coalesce(t.t * s / sqrt(n_seeds), 0) AS hi
FROM m LEFT JOIN t ON runs = n_seeds
"""

REROUTED_ERRORS_SQL = """
WITH p AS (SELECT DISTINCT prediction_id, method, seed, ticket_id, true_queue, predicted_queue FROM predictions),
ranked AS (SELECT ticket_id, to_queue, row_number() OVER (PARTITION BY ticket_id ORDER BY moved_at DESC, move_id DESC) AS k
           FROM queue_moves),
j AS (SELECT p.*, coalesce(to_queue, true_queue) AS final_queue
      FROM p LEFT JOIN ranked ON ranked.ticket_id = p.ticket_id AND k = 1)
SELECT method, seed, count(*) AS n, count(*) FILTER (predicted_queue <> true_queue) AS n_errors,
       count(*) FILTER (predicted_queue <> true_queue AND predicted_queue = final_queue) AS n_confirmed_later,
       count(*) FILTER (predicted_queue = true_queue AND final_queue <> true_queue) AS n_moved_away,
       avg((predicted_queue = true_queue)::INT) AS accuracy, avg((predicted_queue = final_queue)::INT) AS final_accuracy
FROM j GROUP BY method, seed
"""

SEGMENT_SCORES_SQL = """
WITH p AS (SELECT DISTINCT prediction_id, method, seed, ticket_id, true_queue, predicted_queue FROM predictions),
t AS (SELECT ticket_id, any_value(""" + _GROUP.format("language") + """) AS language, any_value(""" + _GROUP.format("priority") + """) AS priority
      FROM tickets GROUP BY ticket_id),
j AS (SELECT p.*, language, priority FROM p JOIN t ON t.ticket_id = p.ticket_id),
s AS (SELECT method, seed, l AS language, r AS priority, true_queue, predicted_queue
      FROM j, unnest([language, NULL]) a(l), unnest([priority, NULL]) b(r)),
sides AS (SELECT method, seed, language, priority, true_queue AS queue, 1 AS n, (true_queue = predicted_queue)::INT AS hit FROM s
          UNION ALL SELECT method, seed, language, priority, predicted_queue, 0, 0 FROM s),
q AS (SELECT method, seed, language, priority, queue, sum(n)::BIGINT AS n, sum(hit)::BIGINT AS n_correct, 2 * sum(hit) / count(*) AS f1
      FROM sides GROUP BY ALL)
SELECT * FROM q
UNION ALL SELECT method, seed, language, priority, NULL, sum(n)::BIGINT, sum(n_correct)::BIGINT, avg(f1) FROM q GROUP BY ALL
"""
