"""Classification metrics over (by..., label, prediction) rows.

All metrics start from one small table of (label, prediction) pair counts per
run, so the ticket-sized input is aggregated once (with map-side combine) and
everything else works on at most runs x classes^2 rows.

Per class c over the union of true and predicted labels:
tp = pairs with label = prediction = c, support = rows labelled c,
predicted = rows predicted c; precision = tp / predicted, recall = tp / support,
f1 = 2 tp / (predicted + support); a zero denominator gives 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuewise.functions.stats import safe_div


def pair_counts(preds: DataFrame, by: Sequence[str] = (), label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """(by..., label, prediction, n)."""
    return preds.groupBy(*by, F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("n"))


def class_counts(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., label, tp, support, predicted) over the union of true and predicted labels."""
    hit = F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(F.lit(0))
    sides = F.explode(F.array(
        F.struct(F.col("label").alias("c"), hit.alias("tp"), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted")),
        F.struct(F.col("prediction").alias("c"), F.lit(0).cast("long").alias("tp"), F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted")),
    ))
    return pairs.select(*by, sides.alias("__s")).groupBy(*by, F.col("__s.c").alias("label")).agg(
        F.sum("__s.tp").cast("long").alias("tp"), F.sum("__s.support").cast("long").alias("support"),
        F.sum("__s.predicted").cast("long").alias("predicted"))


def with_class_scores(counts: DataFrame) -> DataFrame:
    return counts.withColumn("precision", safe_div(F.col("tp"), F.col("predicted"))).withColumn(
        "recall", safe_div(F.col("tp"), F.col("support"))).withColumn(
        "f1_score", safe_div(2 * F.col("tp"), F.col("predicted") + F.col("support")))


def run_metrics(preds: DataFrame, by: Sequence[str] = (), label: str = "label",
                prediction: str = "prediction") -> DataFrame:
    """(by..., n, accuracy, macro_f1, weighted_f1) per run."""
    return pair_metrics(pair_counts(preds, by, label, prediction), by)


def pair_metrics(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """`run_metrics` from the rows of `pair_counts`; several rows of one pair add up."""
    scored = with_class_scores(class_counts(pairs, by))
    return scored.groupBy(*by).agg(
        F.sum("support").cast("long").alias("n"),
        safe_div(F.sum("tp"), F.sum("support")).alias("accuracy"),
        F.avg("f1_score").alias("macro_f1"),
        safe_div(F.sum(F.col("f1_score") * F.col("support")), F.sum("support")).alias("weighted_f1"),
    )


def classification_report(preds: DataFrame, by: Sequence[str] = (), label: str = "label",
                          prediction: str = "prediction") -> DataFrame:
    """(by..., label, precision, recall, f1_score, support) plus accuracy, macro and weighted rows."""
    per = with_class_scores(class_counts(pair_counts(preds, by, label, prediction), by))
    classes = per.select(*by, "label", "precision", "recall", "f1_score", F.col("support").cast("double").alias("support"))
    tot = per.groupBy(*by).agg(
        safe_div(F.sum("tp"), F.sum("support")).alias("acc"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1_score").alias("mf"),
        safe_div(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        safe_div(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        safe_div(F.sum(F.col("f1_score") * F.col("support")), F.sum("support")).alias("wf"),
        F.sum("support").cast("double").alias("n"),
    )
    rows = F.explode(F.array(
        F.struct(F.lit("accuracy").alias("label"), F.col("acc").alias("precision"), F.col("acc").alias("recall"),
                 F.col("acc").alias("f1_score"), F.col("acc").alias("support")),
        F.struct(F.lit("macro avg").alias("label"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                 F.col("mf").alias("f1_score"), F.col("n").alias("support")),
        F.struct(F.lit("weighted avg").alias("label"), F.col("wp").alias("precision"), F.col("wr").alias("recall"),
                 F.col("wf").alias("f1_score"), F.col("n").alias("support")),
    ))
    summary = tot.select(*by, rows.alias("__r")).select(*by, "__r.*")
    return classes.unionByName(summary)


def confusion_matrix(preds: DataFrame, by: Sequence[str] = (), label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """(by..., label, prediction, n, rate) over true labels x true labels, row-normalised.

    Predictions that are not a true label of the run are dropped before
    normalising; pairs never seen appear with n = 0.
    """
    pairs = pair_counts(preds, by, label, prediction)
    labels = pairs.groupBy(*by).agg(F.sort_array(F.collect_set("label")).alias("__ls"))
    grid = labels.select(*by, F.explode("__ls").alias("label"), "__ls").select(
        *by, "label", F.explode("__ls").alias("prediction"))
    full = grid.join(pairs, [*by, "label", "prediction"], "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    row = Window.partitionBy(*by, "label")
    return full.withColumn("rate", safe_div(F.col("n"), F.sum("n").over(row))).select(
        *by, "label", "prediction", "n", "rate")


def top_confusions(preds: DataFrame, by: Sequence[str] = (), k: int = 5, label: str = "label",
                   prediction: str = "prediction") -> DataFrame:
    """(by..., rank, label, prediction, n, share): the k most frequent wrong pairs per run."""
    pairs = pair_counts(preds, by, label, prediction)
    support = pairs.groupBy(*by, "label").agg(F.sum("n").alias("__sup"))
    wrong = pairs.filter(F.col("label") != F.col("prediction")).join(support, [*by, "label"])
    win = Window.partitionBy(*by).orderBy(F.desc("n"), F.col("label"), F.col("prediction"))
    return (wrong.withColumn("rank", F.row_number().over(win)).filter(F.col("rank") <= k)
            .select(*by, F.col("rank").cast("int").alias("rank"), "label", "prediction", "n",
                    safe_div(F.col("n"), F.col("__sup")).alias("share")))


def group_metrics(preds: DataFrame, by: Sequence[str], label: str = "label",
                  prediction: str = "prediction") -> DataFrame:
    """(by..., n, accuracy, macro_f1) where `by` includes a grouping such as language."""
    m = run_metrics(preds, by, label, prediction)
    return m.select(*by, "n", "accuracy", "macro_f1")
