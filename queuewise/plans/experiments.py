"""The routing study: grid of configurations x seeds, single runs, learning curve, diagnostics."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType)

from queuewise.functions.text import STOP_WORDS
from queuewise.operators.batches import token_texts
from queuewise.operators.cleaning import labelled_tickets, mode_fields
from queuewise.operators.metrics import run_metrics
from queuewise.operators.sampling import FRACTIONS, SEEDS, split_quotas, stratified_sample, stratified_split
from queuewise.plans.engine import (SUBJECT_BODY, FitResult, RoutingConfig, config_named, fit_and_score,
                                    members_from_split)
from queuewise.session import materialize, written_table

RUNS_SCHEMA = StructType([
    StructField("method", StringType(), True), StructField("seed", IntegerType(), True),
    StructField("n_train", LongType(), True), StructField("n_val", LongType(), True),
    StructField("n_test", LongType(), True), StructField("accuracy", DoubleType(), True),
    StructField("macro_f1", DoubleType(), True), StructField("weighted_f1", DoubleType(), True),
])
RUN_COLUMNS = [f.name for f in RUNS_SCHEMA.fields]


def split_totals(labelled: DataFrame) -> DataFrame:
    """One row: n_train, n_val, n_test of the stratified split."""
    return split_quotas(labelled).agg(
        F.sum("n_train").cast("long").alias("n_train"), F.sum("n_val").cast("long").alias("n_val"),
        F.sum("n_test").cast("long").alias("n_test"))


class GridStudy:
    """The labelled population, its seed splits and the fitted runs of a grid."""

    def __init__(self, spark: SparkSession, tickets: DataFrame, lang: str = "en",
                 seeds: Sequence[int] = SEEDS, strict: bool = True):
        self.spark = spark
        self.seeds = [int(s) for s in seeds]
        self.labelled = labelled_tickets(tickets, lang)
        # Splits need ids and labels only; the text is read where it is tokenised, never copied.
        self.labels = materialize(self.labelled.select("ticket_id", "queue"))
        self.split = materialize(stratified_split(self.labels, self.seeds, strict=strict))
        self.totals = split_totals(self.labels)
        self._tokens: dict[tuple, DataFrame] = {}

    def tokens(self, configs: Sequence[RoutingConfig], stop_words: Iterable[str]) -> DataFrame:
        """The tokens that the configurations read, kept for further fits."""
        key = (frozenset(c.feature_mode for c in configs if not c.is_dummy), frozenset(stop_words))
        kept = self.kept_tokens(*key)
        if kept is not None:
            return kept
        self._tokens[key] = written_table(token_texts(self.labelled, *key), "tokens")
        return self._tokens[key]

    def kept_tokens(self, modes: Iterable[str], stop_words: Iterable[str]) -> DataFrame | None:
        """Tokens that an earlier fit kept, if they have all fields of these text modes."""
        fields = {f for m in modes for f in mode_fields(m)}
        return next((df for (of, without), df in self._tokens.items()
                     if fields <= {f for m in of for f in mode_fields(m)} and without == set(stop_words)), None)

    def fit(self, configs: Sequence[RoutingConfig], seeds: Sequence[int] | None = None,
            keep_scores: bool = False, scored: Sequence[str] = ("test",),
            stop_words: Iterable[str] = STOP_WORDS) -> FitResult:
        seeds = self.seeds if seeds is None else [int(s) for s in seeds]
        runs = [(i * len(configs) + j, seed, cfg) for i, seed in enumerate(seeds) for j, cfg in enumerate(configs)]
        members = members_from_split(self.split.filter(F.col("seed").isin(seeds)), scored=scored)
        # Fits of some of the seeds are followed by others, which read the same tokens.
        stop_words = list(stop_words)
        modes = [c.feature_mode for c in configs if not c.is_dummy]
        tokens = self.tokens(configs, stop_words) if set(seeds) < set(self.seeds) else self.kept_tokens(modes, stop_words)
        return fit_and_score(self.spark, self.labelled, members, runs, stop_words, keep_scores, tokens)

    def runs_table(self, result: FitResult) -> DataFrame:
        """One row per (method, seed), shaped like the runs table."""
        metrics = run_metrics(result.predictions, ["run_id"])
        meta = F.broadcast(result.runs.select("run_id", "method", F.col("sample_id").alias("seed")))
        sizes = F.broadcast(self.totals.withColumn("__one", F.lit(1)))
        return (meta.join(metrics, "run_id", "left").withColumn("__one", F.lit(1)).join(sizes, "__one")
                .select("method", F.col("seed").cast("int").alias("seed"), "n_train", "n_val", "n_test",
                        "accuracy", "macro_f1", "weighted_f1"))

    def side_scores(self, result: FitResult, sides: Sequence[str] = ("val", "test")) -> DataFrame:
        """One row per (method, seed, split): the scores on each side that `result` predicted."""
        runs = result.runs.select("run_id", "method", F.col("sample_id").alias("seed"))
        members = self.split.filter(F.col("split").isin(*sides)).select("seed", "ticket_id", "split")
        routed = result.predictions.join(F.broadcast(runs), "run_id").join(members, ["seed", "ticket_id"])
        scores = run_metrics(routed, ["method", "seed", "split"])
        sizes = self.totals.select(F.explode(F.array(*[
            F.struct(F.lit(s).alias("split"), F.col(f"n_{s}").alias("n_rows")) for s in sides])).alias("side"))
        # A side may be empty; its row then has no scores.
        return (runs.join(F.broadcast(sizes.select("side.*"))).join(scores, ["method", "seed", "split"], "left")
                .select("method", F.col("seed").cast("int").alias("seed"), "split", "n_rows", "accuracy", "macro_f1",
                        "weighted_f1"))


class CurveStudy:
    """A configuration refitted on stratified shares of each seed's training rows.

    The test side of each seed stays fixed; vocabulary, IDF and weights are
    refitted on the kept rows only. `samples` is (run_id, seed, fraction) and
    `kept` (seed, fraction, ticket_id, queue). A `study` that has these seeds
    lends its splits and tokens.
    """

    def __init__(self, spark: SparkSession, tickets: DataFrame, config: RoutingConfig = SUBJECT_BODY,
                 seeds: Sequence[int] = (42, 43, 44), fractions: Sequence[float] = FRACTIONS, lang: str = "en",
                 study: GridStudy | None = None):
        self.study = study = study or GridStudy(spark, tickets, lang, seeds)
        split = study.split.filter(F.col("seed").isin([int(s) for s in seeds]))
        self.kept = stratified_sample(split.filter(F.col("split") == "train"), fractions)
        samples = [(int(s), f) for s in seeds for f in fractions]
        self.samples = F.broadcast(spark.createDataFrame([(i, s, float(f)) for i, (s, f) in enumerate(samples)],
                                                         "run_id int, seed int, fraction double"))
        sample = F.col("run_id").alias("sample_id")
        train_m = self.kept.join(self.samples, ["seed", "fraction"]).select(
            sample, "ticket_id", F.col("queue").alias("label"), F.lit(True).alias("is_train"),
            F.lit(False).alias("is_score"))
        test_m = split.filter(F.col("split") == "test").join(self.samples, "seed").select(
            sample, "ticket_id", F.col("queue").alias("label"), F.lit(False).alias("is_train"),
            F.lit(True).alias("is_score"))
        self.members = materialize(train_m.unionByName(test_m))
        runs = [(i, i, config) for i in range(len(samples))]
        self.result = fit_and_score(spark, study.labelled, self.members, runs, tokens=study.kept_tokens([config.feature_mode], STOP_WORDS))


def learning_curve_runs(spark: SparkSession, tickets: DataFrame, config: RoutingConfig = SUBJECT_BODY,
                        seeds: Sequence[int] = (42, 43, 44), fractions: Sequence[float] = FRACTIONS,
                        lang: str = "en", study: GridStudy | None = None) -> DataFrame:
    """(seed, fraction, macro_f1) of a `CurveStudy`."""
    curve = CurveStudy(spark, tickets, config, seeds, fractions, lang, study)
    metrics = run_metrics(curve.result.predictions, ["run_id"])
    return metrics.join(curve.samples, "run_id").select("seed", "fraction", "macro_f1")


def default_subject_body(configs: Sequence[RoutingConfig]) -> RoutingConfig:
    try:
        return config_named(configs, SUBJECT_BODY.name)
    except KeyError:
        return SUBJECT_BODY
