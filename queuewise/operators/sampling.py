"""Exact, repeatable stratified splits and samples.

Per-class quotas come from a small counts table (largest remainder). Which
tickets fill a quota is decided by a seeded 64-bit hash of (stage, seed,
ticket_id): within each class the tickets with the smallest keys are taken.
The rank is computed with `exact_rank`, bucketed by the hash, so no class,
however large, is ranked inside a single task; the assignment depends only
on the seed, the stage and the ticket id, never on partitioning or order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from queuewise.operators.ordering import exact_rank, hash_bucket

SEEDS = (42, 43, 44, 45, 46)
TEST_SIZE = 0.15
VAL_SIZE = 0.15
FRACTIONS = (0.25, 0.5, 0.75, 1.0)


class SplitError(ValueError):
    """Raised when a class is too small to be split."""


def largest_remainder(counts: DataFrame, group_cols: Sequence[str], label: str, n_col: str,
                      keep_col: str, out_col: str) -> DataFrame:
    """Share `keep_col` rows among the classes of each group in proportion to `n_col`.

    Class c gets floor(n_c * K / N); the K - sum(floor) leftover rows go one
    each to the largest remainders, equal remainders to the smaller label.
    Remainders are compared exactly, as integers (n_c * K mod N).
    """
    g = list(group_cols)
    whole = Window.partitionBy(*g)
    prod = F.col(n_col).cast("long") * F.col(keep_col).cast("long")
    staged = (
        counts.withColumn("__prod", prod)
        .withColumn("__N", F.sum(n_col).over(whole).cast("long"))
        .withColumn("__base", F.expr("CASE WHEN __N > 0 THEN div(__prod, __N) ELSE 0 END"))
        .withColumn("__rem", F.expr("CASE WHEN __N > 0 THEN __prod % __N ELSE 0 END"))
        .withColumn("__left", F.col(keep_col).cast("long") - F.sum("__base").over(whole))
        .withColumn("__r", F.row_number().over(Window.partitionBy(*g).orderBy(F.desc("__rem"), F.col(label))))
    )
    return staged.withColumn(
        out_col, (F.col("__base") + F.when(F.col("__r") <= F.col("__left"), 1).otherwise(0)).cast("long")
    ).drop("__prod", "__N", "__base", "__rem", "__left", "__r")


def split_sizes(n_col: str = "N"):
    """(n_test, n_val) columns from the labelled row count, in double arithmetic."""
    n = F.col(n_col).cast("double")
    n_test = F.ceil(F.lit(TEST_SIZE) * n).cast("long")
    return n_test, F.ceil(F.lit(VAL_SIZE / (1.0 - TEST_SIZE)) * (n - n_test.cast("double"))).cast("long")


def split_quotas(labelled: DataFrame, label: str = "queue") -> DataFrame:
    """Per-class train, validation and test sizes of the 70/15/15 split."""
    counts = labelled.groupBy(F.col(label).alias("queue")).agg(F.count(F.lit(1)).alias("n_rows"))
    whole = Window.partitionBy()
    totals = counts.withColumn("N", F.sum("n_rows").over(whole))
    n_test, n_val = split_sizes("N")
    totals = totals.withColumn("__k_test", n_test).withColumn("__k_val", n_val)
    stage1 = largest_remainder(totals, [], "queue", "n_rows", "__k_test", "n_test")
    stage2 = largest_remainder(stage1.withColumn("__rest", F.col("n_rows") - F.col("n_test")),
                               [], "queue", "__rest", "__k_val", "n_val")
    return stage2.select(
        "queue", F.col("n_rows").cast("long").alias("n_rows"),
        (F.col("n_rows") - F.col("n_test") - F.col("n_val")).cast("long").alias("n_train"),
        "n_val", "n_test",
    )


def check_class_sizes(labelled: DataFrame, label: str = "queue") -> None:
    """Raise when some class has a single row (a split cannot stratify it)."""
    small = (labelled.groupBy(label).count().filter(F.col("count") < 2)
             .select(label).orderBy(label).limit(20).collect())
    if small:
        names = ", ".join(repr(r[0]) for r in small)
        raise SplitError(f"classes with a single row cannot be split: {names}")


def _seed_rows(labelled: DataFrame, seeds: Sequence[int], label: str) -> DataFrame:
    return labelled.select(
        F.explode(F.array(*[F.lit(int(s)) for s in seeds])).alias("seed"),
        F.col("ticket_id"), F.col(label).alias("queue"),
    )


def _ranked(rows: DataFrame, stage: str, group: Sequence[str]) -> DataFrame:
    key = F.xxhash64(F.lit(stage), F.col("seed"), F.col("ticket_id"))
    keyed = rows.withColumn("__key", key)
    out = exact_rank(keyed, group, hash_bucket(F.col("__key")), [F.col("__key"), F.col("ticket_id")], "__rank")
    return out.drop("__key")


def stratified_split(labelled: DataFrame, seeds: Sequence[int] = SEEDS, label: str = "queue",
                     strict: bool = True) -> DataFrame:
    """(seed, ticket_id, queue, split) with split 'train', 'val' or 'test' and exact per-class quotas."""
    if strict:
        check_class_sizes(labelled, label)
    quotas = F.broadcast(split_quotas(labelled, label).select("queue", "n_val", "n_test"))
    rows = _seed_rows(labelled, seeds, label)
    first = _ranked(rows, "test", ["seed", "queue"]).join(quotas, "queue")
    test = first.filter(F.col("__rank") <= F.col("n_test")).select(
        "seed", "ticket_id", "queue", F.lit("test").alias("split"))
    rest = first.filter(F.col("__rank") > F.col("n_test")).select("seed", "ticket_id", "queue", "n_val")
    second = _ranked(rest, "val", ["seed", "queue"])
    rest_split = second.select(
        "seed", "ticket_id", "queue",
        F.when(F.col("__rank") <= F.col("n_val"), F.lit("val")).otherwise(F.lit("train")).alias("split"),
    )
    return test.unionByName(rest_split)


def stratified_sample(train: DataFrame, fractions: Sequence[float] = FRACTIONS) -> DataFrame:
    """(seed, fraction, ticket_id, queue): an exact stratified share of each seed's training rows.

    For train size T and fraction f, K = floor(f * T) rows are kept, shared
    among classes by largest remainder. Membership is nested across
    fractions: a larger fraction keeps every ticket of a smaller one whenever
    its class quota is at least as large.
    """
    counts = train.groupBy("seed", "queue").agg(F.count(F.lit(1)).alias("t_c"))
    fr = F.explode(F.array(*[F.lit(float(f)) for f in fractions])).alias("fraction")
    per_fraction = counts.select("*", fr).withColumn(
        "__T", F.sum("t_c").over(Window.partitionBy("seed", "fraction")))
    per_fraction = per_fraction.withColumn("__K", F.floor(F.col("fraction") * F.col("__T").cast("double")))
    quotas = largest_remainder(per_fraction, ["seed", "fraction"], "queue", "t_c", "__K", "keep")
    quotas = F.broadcast(quotas.select("seed", "fraction", "queue", "keep"))
    ranked = _ranked(train.select("seed", "ticket_id", "queue"), "sample", ["seed", "queue"])
    return (ranked.join(quotas, ["seed", "queue"])
            .filter(F.col("__rank") <= F.col("keep"))
            .select("seed", "fraction", "ticket_id", "queue"))
