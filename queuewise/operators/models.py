"""Models as tables: the majority-class baseline and Complement Naive Bayes.

Complement NB (Rennie et al., ICML 2003), without weight normalisation or a
class prior:

    S(c, t) = sum of x(d, t) over training documents of class c
    K(c, t) = alpha + sum_c' S(c', t) - S(c, t)      for every class and vocabulary term
    w(c, t) = -ln(K(c, t) / sum_t K(c, t))
    score(d, c) = sum_t x(d, t) * w(c, t)

The weight table is (by..., queue, term, weight); scoring is a join on term
and a grouped sum, so many runs are scored by one plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuewise.session import materialize


def majority_baseline(train: DataFrame, by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """(by..., majority, n): the most frequent training label, ties to the smaller label."""
    counts = train.groupBy(*by, F.col(label).alias("__l")).agg(F.count(F.lit(1)).alias("__n"))
    best = counts.groupBy(*by).agg(F.min(F.struct((-F.col("__n")).alias("k"), F.col("__l").alias("l"))).alias("__b"))
    return best.select(*by, F.col("__b.l").alias("majority"), (-F.col("__b.k")).alias("n"))


def class_lists(train: DataFrame, by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """(by..., classes): the sorted distinct training labels of each run."""
    return train.groupBy(*by).agg(F.sort_array(F.collect_set(label)).alias("classes"))


def fit_complement_nb(x_train: DataFrame, vocab: DataFrame, classes: DataFrame, alpha: float | str = 0.1,
                      by: Sequence[str] = (), label: str = "label") -> DataFrame:
    """(by..., queue, term, weight) for every class and every vocabulary term.

    `x_train` is (by..., ticket_id, term, weight, label) over training
    documents; `vocab` is (by..., term); `classes` is (by..., classes) as from
    `class_lists`. `alpha` is a number or the name of a column of `classes`.
    """
    g = list(by)
    s = x_train.groupBy(*g, F.col(label).alias("queue"), "term").agg(F.sum("weight").alias("__S"))
    alpha_col = F.col(alpha) if isinstance(alpha, str) else F.lit(float(alpha))
    cls = classes.select(*g, F.explode("classes").alias("queue"), alpha_col.cast("double").alias("__alpha"))
    keys = g or ["__one"]
    if not g:
        vocab = vocab.withColumn("__one", F.lit(1))
        cls = cls.withColumn("__one", F.lit(1))
    # A term's sums over all classes stand in one row, so the classes it lacks and its total need no further shuffle.
    per_term = s.groupBy(*g, "term").agg(F.map_from_entries(F.collect_list(F.struct("queue", "__S"))).alias("__sums"), F.sum("__S").alias("__all"))
    dense = vocab.select(*keys, "term").join(per_term, [*g, "term"], "left").join(F.broadcast(cls), keys)
    k = materialize(dense.select(*g, "queue", "term", (
        F.col("__alpha") + F.coalesce("__all", F.lit(0.0)) - F.coalesce(F.try_element_at("__sums", F.col("queue")), F.lit(0.0))).alias("__K")),
        durable=False)
    z = k.groupBy(*g, "queue").agg(F.sum("__K").alias("__Z"))  # a row for each class of a run
    return k.join(F.broadcast(z), [*g, "queue"]).select(
        *g, "queue", "term", (-F.log(F.col("__K") / F.col("__Z"))).alias("weight"))


def score_documents(x_score: DataFrame, weights: DataFrame, members: DataFrame, classes: DataFrame, n_classes: int,
                    by: Sequence[str] = (), broadcast_weights: bool = False) -> DataFrame:
    """Score, predict and give class probabilities for every member document.

    `x_score` is (by..., ticket_id, term, weight); its weights need no normalising, since each document's sums are
    divided by its norm at the end. `n_classes` is the length of the longest class list.

    Returns (<member columns>, prediction, scores) where scores is an array of (queue, score, probability) over the
    run's sorted classes. Scores are rounded to 9 decimals for the argmax; ties go to the smaller class, so a document
    with no vocabulary term gets the first class with uniform probabilities.
    """
    g = list(by)
    # One row per term with every class weight, so the join emits one row per document term, not one per class.
    wide = wide_weights(weights, g)
    rows = x_score.join(F.broadcast(wide) if broadcast_weights else wide, [*g, "term"])
    x = F.col("weight")
    per_doc = rows.groupBy(*g, "ticket_id").agg(
        F.sqrt(F.sum(x * x)).alias("__norm"),
        F.array(*[F.sum(x * F.get("w", F.lit(i))) for i in range(n_classes)]).alias("__sums"))
    if g:
        with_cls = members.join(F.broadcast(classes.select(*g, "classes")), g)
    else:
        with_cls = members.crossJoin(F.broadcast(classes.select("classes")))
    full = with_cls.join(per_doc, [*g, "ticket_id"], "left")
    return predict_from_sums(full.withColumn("__sums", F.transform("__sums", lambda s: s / F.col("__norm"))), list(members.columns))


def predict_from_sums(full: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Predict from `__sums`, the scores of the run's sorted `classes`; a missing score is 0."""
    dense = F.transform("classes", lambda c, i: F.struct(c.alias("queue"), F.coalesce(F.get("__sums", i), F.lit(0.0)).alias("score")))
    return predict_from_scores(full.withColumn("__d", dense), keep)


def explode_scores(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys..., queue, score, probability) from the scores array of `score_documents`."""
    return scored.select(*keys, F.explode("scores").alias("__s")).select(
        *keys, F.col("__s.queue").alias("queue"), F.col("__s.score").alias("score"),
        F.col("__s.probability").alias("probability"))


def top_terms(weights: DataFrame, k: int = 20, by: Sequence[str] = ()) -> DataFrame:
    """(by..., queue, rank, term, weight): the k highest-weight terms of each class."""
    order = [F.desc("weight"), F.col("term")]
    bucket = F.pmod(F.xxhash64("term"), F.lit(64))
    local = Window.partitionBy(*by, "queue", bucket).orderBy(*order)
    pre = weights.withColumn("__r", F.row_number().over(local)).filter(F.col("__r") <= k)
    win = Window.partitionBy(*by, "queue").orderBy(*order)
    return (pre.withColumn("rank", F.row_number().over(win)).filter(F.col("rank") <= k)
            .select(*by, "queue", F.col("rank").cast("int").alias("rank"), "term", "weight"))


def wide_weights(weights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """(by..., term, w): each term's weights as an array in sorted class order (one row per term)."""
    per_term = weights.groupBy(*by, "term").agg(F.sort_array(F.collect_list(F.struct("queue", "weight"))).alias("__w"))
    return per_term.select(*by, "term", F.transform("__w", lambda e: e["weight"]).alias("w"))


def predict_from_scores(full: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Argmax (scores rounded to 9 decimals, ties to the smaller class) and softmax over `__d`, which is in class order."""
    best = F.get("__d", F.array_position("__rounded", F.array_max("__rounded")).cast("int") - 1)["queue"]
    full = full.withColumn("__rounded", F.transform("__d", lambda s: F.round(s["score"], 9)))
    full = full.withColumn("__top", F.array_max(F.transform("__d", lambda s: s["score"])))
    full = full.withColumn("__tot", F.aggregate("__d", F.lit(0.0),
                                                lambda acc, s: acc + F.exp(s["score"] - F.col("__top"))))
    scores = F.transform("__d", lambda s: F.struct(
        s["queue"].alias("queue"), s["score"].alias("score"),
        (F.exp(s["score"] - F.col("__top")) / F.col("__tot")).alias("probability")))
    return full.select(*keep, best.alias("prediction"), scores.alias("scores"))
