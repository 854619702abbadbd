"""One plan that fits and scores many routing runs at once.

A *sample* is a set of member tickets, each marked as training and/or scored
(a seed's split, a learning-curve subsample, a time cut). A *run* is a
configuration applied to a sample. Everything below is keyed by `run_id`, so
the 30-run grid is one Spark plan, not 30 loops:

* texts are tokenised once and stay one row per ticket; tasks count their terms
  for all text modes (feature sets) at once and send on sums only;
* term statistics (df, cf) are computed once per (sample, feature set) and
  shared by runs that differ only in vocabulary size;
* vocabularies, Complement NB weights and scores are long tables with a
  `run_id` column; training sums keep the runs side by side in one row.

Tables that feed several branches are materialised (checkpointed) once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType)

from queuewise.functions.text import STOP_WORDS
from queuewise.operators.batches import (FeatureSet, Vocabulary, class_sums, document_scores, shared_vocabulary,
                                         term_statistics, token_texts)
from queuewise.operators.cleaning import FEATURE_MODES, mode_tokens, with_field_tokens
from queuewise.operators.features import idf_column, multi_term_counts, top_terms_by_count
from queuewise.operators.models import (class_lists, fit_complement_nb, majority_baseline, predict_from_sums,
                                        score_documents, wide_weights)
from queuewise.session import materialize, written_table

# Above this many class weights (by the runs' vocabulary caps) documents meet the
# vocabulary and the weights by shuffled joins instead of inside tasks.
BROADCAST_MODEL_WEIGHTS = 20_000_000


@dataclass(frozen=True)
class RoutingConfig:
    """One experiment configuration (a row of the grid)."""

    name: str
    feature_mode: str = "subject_body"
    max_features: int | None = 20000
    ngram_min: int = 1
    ngram_max: int = 2
    alpha: float = 0.1
    is_dummy: bool = False
    position: int = 0

    def check(self) -> "RoutingConfig":
        if not self.is_dummy and self.feature_mode not in FEATURE_MODES:
            raise ValueError(f"unknown feature mode: {self.feature_mode!r}")
        return self


SUBJECT_BODY = RoutingConfig("Subject + Body", "subject_body", 20000, 1, 2, 0.1, False, 4)


def configs_from_table(grid_configs: DataFrame) -> list[RoutingConfig]:
    """The configurations of a grid table, in report order. The table is small and fixed."""
    rows = grid_configs.orderBy("position").collect()
    return [
        RoutingConfig(r["name"], r["feature_mode"], r["max_features"], int(r["ngram_min"]), int(r["ngram_max"]),
                      float(r["alpha"]), bool(r["is_dummy"]), int(r["position"])).check()
        for r in rows
    ]


def config_named(configs: Iterable[RoutingConfig], name: str) -> RoutingConfig:
    for c in configs:
        if c.name == name:
            return c
    raise KeyError(f"no configuration named {name!r}")


@dataclass
class FitResult:
    runs: DataFrame          # run_id, sample_id, method, feature set, cap, alpha, is_dummy
    predictions: DataFrame   # run_id, ticket_id, label, prediction
    scored: DataFrame | None  # run_id, ticket_id, label, prediction, scores (text runs only)
    vocab: DataFrame | None  # run_id, term, df, cf, idf
    weights: DataFrame | None  # run_id, queue, term, weight
    majority: DataFrame | None  # sample_id, majority, n
    classes: DataFrame | None = None  # run_id, classes, alpha
    dummy: DataFrame | None = None  # the predictions of the runs without text
    score_sample: Callable[[int], DataFrame] | None = None  # `scored` of one sample's text runs

    def of_sample(self, sample_id: int, keep_scores: bool = False) -> FitResult:
        """The runs of one sample, whose tickets are scored without those of the other samples."""
        runs = self.runs.filter(F.col("sample_id") == sample_id)
        outputs = [self.predictions.join(F.broadcast(runs.select("run_id")), "run_id")]
        scored = None
        if self.score_sample is not None:
            scored = self.score_sample(sample_id)
            scored = materialize(scored, durable=False) if keep_scores else scored
            outputs = [scored.select("run_id", "ticket_id", "label", "prediction")]
            if self.dummy is not None:
                outputs.append(self.dummy.join(F.broadcast(runs.select("run_id")), "run_id").select(outputs[0].columns))
        return replace(self, runs=runs, scored=scored, predictions=reduce(DataFrame.unionByName, outputs))


_RUN_SCHEMA = StructType([
    StructField("run_id", IntegerType(), False), StructField("sample_id", IntegerType(), False),
    StructField("method", StringType(), False), StructField("fs_id", IntegerType(), True),
    StructField("max_features", LongType(), True), StructField("alpha", DoubleType(), False),
    StructField("is_dummy", BooleanType(), False),
])


def _class_sums(known: DataFrame, idfs: DataFrame, train: DataFrame, text_runs: Sequence[tuple]) -> DataFrame:
    """(run_id, label, term, weight): each term's L2-normalised TF-IDF weights summed over a class's training tickets.

    `known` is (fs_id, ticket_id, term, tf_weight) and `idfs` (fs_id, term, idfs) with one IDF per text run. Both
    aggregations hold one sum per run, so their rows do not grow with the number of runs. The documents meet their
    norms before the IDFs, so the shuffled rows stay narrow.
    """
    places = range(len(text_runs))
    u = [F.col("tf_weight") * F.get("idfs", F.lit(i)) for i in places]
    norms = known.join(idfs, ["fs_id", "term"]).groupBy("ticket_id").agg(F.array(*[F.sqrt(F.sum(x * x)) for x in u]).alias("norms"))
    trains_in = train.groupBy("ticket_id", "label").agg(
        F.array(*[F.max(F.col("sample_id") == r[1]) for r in text_runs]).alias("trains"))
    scales = norms.join(trains_in, "ticket_id").select("ticket_id", "label", F.array(*[
        F.when(F.get("trains", F.lit(i)), 1.0 / F.get("norms", F.lit(i))) for i in places]).alias("scales"))
    wide = known.join(scales.hint("shuffle_hash"), "ticket_id").join(idfs, ["fs_id", "term"]).groupBy("fs_id", "label", "term").agg(
        F.array(*[F.sum(x * F.get("scales", F.lit(i))) for i, x in enumerate(u)]).alias("sums"))
    per_run = F.array(*[F.struct(F.lit(r[0]).alias("run_id"), F.get("sums", F.lit(i)).alias("weight"))
                        for i, r in enumerate(text_runs)])
    return wide.select("label", "term", F.explode(per_run).alias("s")).filter("s.weight IS NOT NULL").select(
        "s.run_id", "label", "term", "s.weight")


def _cases(members: DataFrame, samples: Sequence[int], labels: Sequence[str]) -> DataFrame:
    """One row per ticket: for each sample the place of its label where it trains and where it is scored."""
    place = F.coalesce(F.array_position(F.array(*[F.lit(x) for x in labels]).cast("array<string>"), F.col("label")).cast("int") - 1, F.lit(-1))
    rows = members.select("ticket_id", "sample_id", "is_train", "is_score", place.alias("place"))
    sides = rows.groupBy("ticket_id").agg(*[
        F.max(F.when(F.col(side) & (F.col("sample_id") == s), F.col("place"))).alias(f"{side}_{s}")
        for side in ("is_train", "is_score") for s in samples])
    return sides.select("ticket_id", F.array(*[F.col(f"is_train_{s}") for s in samples]).alias("trains"),
                        F.array(*[F.col(f"is_score_{s}") for s in samples]).alias("tests"))


def _known_terms(docs: DataFrame, fsets: dict[tuple[str, int, int], int], stop_words: Iterable[str], vocab: DataFrame,
                 text_runs: Sequence[tuple]) -> tuple[DataFrame, DataFrame]:
    """(fs_id, ticket_id, term, tf_weight) of all terms in some vocabulary, and (fs_id, term, idfs) with one IDF per text run."""
    feature_sets = [(fs_id, mode_tokens(mode), (lo, hi)) for (mode, lo, hi), fs_id in fsets.items()]
    doc_terms = multi_term_counts(with_field_tokens(docs, [m for (m, _, _) in fsets], stop_words), feature_sets)
    idfs = vocab.groupBy("fs_id", "term").agg(
        F.array(*[F.max(F.when(F.col("run_id") == r[0], F.col("idf"))) for r in text_runs]).alias("idfs"))
    known = doc_terms.join(vocab.select("fs_id", "term").distinct(), ["fs_id", "term"], "left_semi").select(
        "fs_id", "ticket_id", "term", (F.lit(1.0) + F.log(F.col("tf").cast("double"))).alias("tf_weight"))
    return materialize(known, durable=False), idfs


def _joined_scores(spark: SparkSession, known: DataFrame, idfs: DataFrame, score: DataFrame, weights: DataFrame, classes: DataFrame,
                   text_runs: Sequence[tuple]) -> DataFrame:
    """Scored tickets meet each run that scores them; a text run reads one feature set only."""
    positions = spark.createDataFrame([(r[0], r[1], r[3], i) for i, r in enumerate(text_runs)],
                                      "run_id int, sample_id int, fs_id int, position int")
    score_members = score.join(F.broadcast(positions), "sample_id")
    u = F.col("tf_weight") * F.get("idfs", F.col("position"))
    x_score = (known.join(score_members.select("fs_id", "ticket_id", "run_id", "position").hint("shuffle_hash"),
                          ["ticket_id", "fs_id"]).join(idfs, ["fs_id", "term"])
               .select("run_id", "ticket_id", "term", u.alias("weight")).filter("weight IS NOT NULL"))
    n_classes = classes.agg(F.max(F.size("classes"))).first()[0] or 0
    return score_documents(x_score, weights, score_members.select("run_id", "ticket_id", "label"), classes, n_classes, ["run_id"])


def fit_and_score(spark: SparkSession, docs: DataFrame, members: DataFrame,
                  runs: Sequence[tuple[int, int, RoutingConfig]], stop_words: Iterable[str] = STOP_WORDS,
                  keep_scores: bool = False, tokens: DataFrame | None = None) -> FitResult:
    """Fit every run on its sample's training members and score its scored members.

    `tokens` are the documents' `token_texts`, if the caller keeps them for several fits.
    `docs` holds one normalised ticket row per ticket_id (subject, body, tags).
    `members` is (sample_id, ticket_id, label, is_train, is_score).
    `runs` lists (run_id, sample_id, config).
    """
    stop_words = list(stop_words)
    for _, _, cfg in runs:
        cfg.check()
    fsets: dict[tuple[str, int, int], int] = {}
    rows = []
    for run_id, sample_id, cfg in runs:
        fs = None
        if not cfg.is_dummy:
            fs = fsets.setdefault((cfg.feature_mode, cfg.ngram_min, cfg.ngram_max), len(fsets))
        rows.append((int(run_id), int(sample_id), cfg.name, fs,
                     None if cfg.max_features is None else int(cfg.max_features), float(cfg.alpha), bool(cfg.is_dummy)))
    run_df = spark.createDataFrame(rows, _RUN_SCHEMA)
    text_runs = [r for r in rows if not r[6]]
    dummy_runs = [r for r in rows if r[6]]

    train = members.filter("is_train")
    score = members.filter("is_score")
    outputs = []
    scored = vocab_out = weights = majority = classes = preds = score_sample = None

    if dummy_runs:
        majority = majority_baseline(train, ["sample_id"])
        dummy = F.broadcast(run_df.filter("is_dummy").select("run_id", "sample_id"))
        preds = score.join(dummy, "sample_id").join(F.broadcast(majority), "sample_id").select(
            "run_id", "ticket_id", "label", F.col("majority").alias("prediction"))
        outputs.append(preds)

    if text_runs:
        sets = [FeatureSet(*fs) for fs in fsets]
        samples = sorted({r[1] for r in text_runs})
        text = run_df.filter(~F.col("is_dummy"))
        labels = [r[0] for r in members.select("label").where("label IS NOT NULL").distinct().orderBy("label").collect()]
        cases = _cases(members, samples, labels)
        if tokens is None:
            cases = token_texts(docs, [m for (m, _, _) in fsets], stop_words, cases)
        else:
            cases = cases.join(tokens, "ticket_id", "left")
        cases = written_table(cases, "cases")

        # Term statistics per (sample, feature set), shared by runs that differ only in their vocabulary size.
        wanted = sorted({(samples.index(r[1]), r[3]) for r in text_runs})
        places = F.broadcast(spark.createDataFrame(
            [(wanted.index((samples.index(r[1]), r[3])), r[0], r[1], r[4]) for r in text_runs],
            "place int, run_id int, sample_id int, max_features long"))
        stats = materialize(term_statistics(cases, sets, wanted, len(samples)).filter(F.col("df") >= 2))
        vocab = top_terms_by_count(stats.join(places, "place"), ["run_id"], F.col("max_features")).drop("max_features", "place")
        n_train = train.groupBy("sample_id").agg(F.count(F.lit(1)).alias("n_docs"))
        vocab = materialize(vocab.join(F.broadcast(n_train), "sample_id").select(
            "run_id", "term", "df", "cf", idf_column("n_docs", "df").alias("idf")))
        classes = materialize(class_lists(train, ["sample_id"]).join(
            F.broadcast(text.select("run_id", "sample_id", "alpha")), "sample_id").select("run_id", "classes", "alpha"))

        # The configured caps bound the vocabulary; only under that bound does every task hold the models.
        caps = [r[4] for r in text_runs]
        small_model = all(c is not None for c in caps) and sum(caps) * max(len(labels), 1) <= BROADCAST_MODEL_WEIGHTS
        if small_model:
            shared = shared_vocabulary(vocab, [(r[0], samples.index(r[1]), r[3]) for r in text_runs])
            sums = class_sums(cases, sets, shared, labels, len(samples))
        else:
            known, idfs = _known_terms(docs, fsets, stop_words, vocab.join(F.broadcast(text.select("run_id", "fs_id")), "run_id"), text_runs)
            sums = _class_sums(known, idfs, train, text_runs)
        weights = materialize(fit_complement_nb(sums, vocab.select("run_id", "term"), classes, "alpha", ["run_id"]))

        if not small_model:
            scored = _joined_scores(spark, known, idfs, score, weights, classes, text_runs)

            def score_sample(sample_id: int) -> DataFrame:
                return scored.where(F.col("run_id").isin([r[0] for r in text_runs if r[1] == sample_id]))
        else:
            label = F.get(F.array(*[F.lit(x) for x in labels]).cast("array<string>"), F.col("label_place"))

            def score_runs(tests: DataFrame, own: Vocabulary) -> DataFrame:
                of_runs = weights.where(F.col("run_id").isin([run.run_id for run in own.runs]))
                sums = document_scores(tests, sets, own, wide_weights(of_runs, ["run_id"]), len(samples))
                return predict_from_sums(
                    sums.join(F.broadcast(classes), "run_id").withColumn("label", label).withColumnRenamed("sums", "__sums"),
                    ["run_id", "ticket_id", "label"])

            def score_sample(sample_id: int) -> DataFrame:
                place = samples.index(sample_id)
                own = shared._replace(runs=[run for run in shared.runs if run.sample == place])
                return score_runs(cases.where(F.get("tests", F.lit(place)).isNotNull()), own)

            scored = score_runs(cases, shared)
        if keep_scores:
            scored = materialize(scored, durable=False)
        outputs.append(scored.select("run_id", "ticket_id", "label", "prediction"))
        vocab_out = vocab

    predictions = outputs[0] if len(outputs) == 1 else outputs[0].unionByName(outputs[1])
    return FitResult(run_df, predictions, scored, vocab_out, weights, majority, classes, preds, score_sample)


def members_from_split(split: DataFrame, sample_col: str = "seed", scored: Sequence[str] = ("test",)) -> DataFrame:
    """Members of a seed split: training rows and the rows of the `scored` sides; others are left out."""
    side = F.col("split")
    return split.filter(side.isin("train", *scored)).select(
        F.col(sample_col).cast("int").alias("sample_id"), "ticket_id", F.col("queue").alias("label"),
        (side == "train").alias("is_train"), side.isin(*scored).alias("is_score"))
