"""Statistics over logged runs: intervals, baseline gains, paired tests, box plots, merges.

Inputs are long tables of measurements, one row per run, with `by` columns
such as (study_id, method). Groups are small (one value per seed), so the
Student-t helpers run on aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuewise.functions.stats import ci_text, safe_div, t975, t_test_p

DUMMY = "Dummy most frequent"
RUN_KEY = ["study_id", "method", "seed", "kind", "fraction"]


def merge_runs(records: DataFrame, key: Sequence[str] = RUN_KEY, order: Sequence[str] = ("logged_at", "trial_id")
               ) -> DataFrame:
    """One row per run key: the record with the latest `order`, ties to the larger trial id.

    Repeated records (same trial id) collapse, and a rerun's scores replace the
    earlier ones even when they are null. One aggregation, with map-side combine.
    """
    rest = [c for c in records.columns if c not in key]
    ordered = [*order, *[c for c in rest if c not in order]]
    best = records.groupBy(*key).agg(F.max(F.struct(*ordered)).alias("__b"))
    return best.select(*[F.col(c) if c in key else F.col(f"__b.{c}").alias(c) for c in records.columns])


def mean_interval(values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(by..., n, mean, lo, hi, ci_text): mean with a 95% Student-t interval over non-null values.

    lo, hi = m -/+ t(0.975, n - 1) s / sqrt(n); n = 1 gives m three times; groups
    with no value give no row.
    """
    agg = values.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.stddev_samp(value).alias("__s"))
    half = t975(F.col("n") - 1) * F.col("__s") / F.sqrt(F.col("n").cast("double"))
    agg = agg.withColumn("__h", F.when(F.col("n") > 1, half))
    lo = F.when(F.col("n") > 1, F.col("mean") - F.col("__h")).otherwise(F.col("mean"))
    hi = F.when(F.col("n") > 1, F.col("mean") + F.col("__h")).otherwise(F.col("mean"))
    out = agg.select(*by, F.col("n").cast("long").alias("n"), "mean", lo.alias("lo"), hi.alias("hi"))
    return out.withColumn("ci_text", ci_text(F.col("mean"), F.col("lo"), F.col("hi")))


def band(values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(by..., mean, std, n, ci): std is the sample deviation, ci = t(0.975, n-1) std / sqrt(n); null for n = 1."""
    agg = values.filter(F.col(value).isNotNull()).groupBy(*by).agg(
        F.avg(value).alias("mean"), F.stddev_samp(value).alias("std"), F.count(value).cast("long").alias("n"))
    ci = F.when(F.col("n") > 1, t975(F.col("n") - 1) * F.col("std") / F.sqrt(F.col("n").cast("double")))
    return agg.select(*by, "mean", F.when(F.col("n") > 1, F.col("std")).alias("std"), "n", ci.alias("ci"))


def baseline_delta(values: DataFrame, by: Sequence[str], value: str, method: str = "method",
                   baseline: str = DUMMY) -> DataFrame:
    """(by..., method, delta): mean of each method minus the baseline's mean; 0.0 for the baseline."""
    means = values.filter(F.col(value).isNotNull()).groupBy(*by, method).agg(F.avg(value).alias("__m"))
    base = means.filter(F.col(method) == baseline).select(*by, F.col("__m").alias("__b"))
    joined = join_on(means, base, by, "left")
    delta = F.when(F.col(method) == baseline, F.when(F.col("__b").isNotNull(), F.lit(0.0))).otherwise(
        F.col("__m") - F.col("__b"))
    return joined.select(*by, method, delta.alias("delta"))


def paired_test(values: DataFrame, by: Sequence[str], value: str, method: str = "method",
                baseline: str = DUMMY, pair: str = "seed") -> DataFrame:
    """(by..., method, n, mean_delta, t, p_value): two-sided paired t-test against the baseline.

    Values are paired on `pair`, using pairs both have. p is null when n < 2 or
    every difference is 0, and 0 when the differences are equal and non-zero.
    """
    v = values.filter(F.col(value).isNotNull()).select(*by, method, pair, value)
    base = v.filter(F.col(method) == baseline).select(*by, pair, F.col(value).alias("__b"))
    d = v.filter(F.col(method) != baseline).join(base, [*by, pair]).withColumn("__d", F.col(value) - F.col("__b"))
    agg = d.groupBy(*by, method).agg(
        F.count("__d").cast("long").alias("n"), F.avg("__d").alias("mean_delta"),
        F.stddev_samp("__d").alias("__s"), F.max(F.abs("__d")).alias("__a"))
    defined = (F.col("n") >= 2) & (F.col("__a") > 0)
    constant = defined & (F.col("__s") == 0)
    t = F.col("mean_delta") / (F.col("__s") / F.sqrt(F.col("n").cast("double")))
    agg = agg.withColumn("t", F.when(constant, F.signum("mean_delta") * F.lit(float("inf")))
                         .when(defined, t))
    p = F.when(constant, F.lit(0.0)).when(defined, t_test_p(F.col("t"), F.col("n") - 1))
    return agg.select(*by, method, "n", "mean_delta", "t", p.alias("p_value"))


def box_statistics(values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(by..., whisker_low, q1, median, q3, whisker_high, n_outliers) with linearly interpolated quartiles.

    Whiskers reach the furthest values within 1.5 IQR of the box and never
    fall inside it; values beyond them are outliers.
    """
    v = values.filter(F.col(value).isNotNull()).select(*by, F.col(value).alias("__x"))
    q = v.groupBy(*by).agg(F.percentile("__x", [0.25, 0.5, 0.75]).alias("__q")).select(
        *by, F.col("__q")[0].alias("q1"), F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))
    q = q.withColumn("__lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "__hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = join_on(v, q, by)
    # No value lies between a fence and its whisker, so outliers are exactly
    # the values beyond the fences.
    w = joined.groupBy(*by, "q1", "median", "q3").agg(
        F.min(F.when(F.col("__x") >= F.col("__lo"), F.col("__x"))).alias("__wl"),
        F.max(F.when(F.col("__x") <= F.col("__hi"), F.col("__x"))).alias("__wh"),
        F.count(F.when((F.col("__x") < F.col("__lo")) | (F.col("__x") > F.col("__hi")), 1)).alias("n_outliers"))
    w = w.withColumn("whisker_low", F.least("__wl", "q1")).withColumn("whisker_high", F.greatest("__wh", "q3"))
    return w.select(*by, "whisker_low", "q1", "median", "q3", "whisker_high",
                    F.col("n_outliers").cast("long").alias("n_outliers"))


def join_on(left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `by`; with no keys, attach the (one-row) right side to every left row."""
    if by:
        return left.join(right, list(by), how)
    return left.withColumn("__one", F.lit(1)).join(
        F.broadcast(right.withColumn("__one", F.lit(1))), "__one", how).drop("__one")
