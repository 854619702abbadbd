"""The routing study as jobs: grid, resume, single run, learning curve, diagnostics, summary, manifest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.functions.text import STOP_WORDS
from queuewise.operators import cleaning, curves, metrics, profiling, runstats
from queuewise.operators.models import explode_scores
from queuewise.operators.sampling import SEEDS
from queuewise.plans.engine import RoutingConfig, configs_from_table
from queuewise.plans.experiments import (RUN_COLUMNS, RUNS_SCHEMA, GridStudy, default_subject_body,
                                         learning_curve_runs)
from queuewise.session import materialize, new_output_dir
from queuewise.sources.files import has_rows_written, read_csv, write_csv, write_json, write_parquet
from queuewise.sources.tickets import load_table, load_tickets, read_tickets, require_columns, with_content_ids

DUMMY = runstats.DUMMY
SPLIT_TEXT = "stratified train/val/test = 70/15/15"
SUMMARY_COLUMNS = ["method", "accuracy_mean_ci", "macro_f1_mean_ci", "weighted_f1_mean_ci",
                   "macro_f1_delta_vs_dummy", "p_value_vs_dummy"]


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[RoutingConfig]]:
    tickets = require_columns(load_tickets(spark, data_dir))
    grid = load_table(spark, data_dir, "grid_configs")
    return tickets, grid, configs_from_table(grid)


def experiment_grid(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """Every configuration under seeds 42-46; the runs table is written and returned."""
    tickets, _, configs = _inputs(spark, data_dir)
    study = GridStudy(spark, tickets, lang)
    runs = study.runs_table(study.fit(configs))
    out = new_output_dir(spark, "runs")
    write_parquet(runs, out)
    return spark.read.parquet(out)


def resume_grid(spark: SparkSession, tickets: DataFrame, configs: Sequence[RoutingConfig], runs_path: str,
                seeds: Sequence[int] = SEEDS, lang: str = "en") -> DataFrame:
    """Complete a runs table: keep finished (method, seed) rows, compute and append only the missing ones."""
    done = []
    if has_rows_written(spark, runs_path):
        done = spark.read.schema(RUNS_SCHEMA).parquet(runs_path).select("method", "seed").distinct().collect()
    finished = {(r["method"], int(r["seed"])) for r in done}
    todo = [(c, s) for s in seeds for c in configs if (c.name, int(s)) not in finished]
    if todo:
        study = GridStudy(spark, tickets, lang, seeds)
        # Each seed is written as it finishes, so a stop loses the runs of one seed at the most.
        by_seed: dict[int, list[RoutingConfig]] = {}
        for c, s in todo:
            by_seed.setdefault(int(s), []).append(c)
        for s, cfgs in by_seed.items():
            write_parquet(study.runs_table(study.fit(cfgs, [s])).select(*RUN_COLUMNS), runs_path, mode="append")
    return spark.read.schema(RUNS_SCHEMA).parquet(runs_path)


def evaluate_single_run(spark: SparkSession, data_dir: str, method: str = "Subject + Body", seed: int = 42,
                        lang: str = "en") -> DataFrame:
    tickets, _, configs = _inputs(spark, data_dir)
    cfg = [c for c in configs if c.name == method] or [default_subject_body(configs)]
    study = GridStudy(spark, tickets, lang, [seed])
    return study.runs_table(study.fit(cfg))


def validation_scores(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """Every run of the grid, fitted once and scored on its validation and its test side."""
    tickets, _, configs = _inputs(spark, data_dir)
    study = GridStudy(spark, tickets, lang)
    return study.side_scores(study.fit(configs, scored=("val", "test")))


def learning_curve(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    tickets, _, configs = _inputs(spark, data_dir)
    curve = learning_curve_runs(spark, tickets, default_subject_body(configs), lang=lang)
    out = new_output_dir(spark, "learning-curve")
    write_parquet(curve, f"{out}/curve")
    curve = spark.read.parquet(f"{out}/curve")
    write_parquet(runstats.band(curve, ["fraction"], "macro_f1"), f"{out}/band")
    return curve


def learning_curve_band(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    tickets, _, configs = _inputs(spark, data_dir)
    curve = materialize(learning_curve_runs(spark, tickets, default_subject_body(configs), lang=lang))
    return runstats.band(curve, ["fraction"], "macro_f1")


def summarize(runs: DataFrame, grid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The study summary per method in report order: three interval texts, gain over the dummy and p-value."""
    g = list(by)
    keys = [*g, "method"]
    acc = runstats.mean_interval(runs, keys, "accuracy").select(*keys, F.col("ci_text").alias("accuracy_mean_ci"))
    mf = runstats.mean_interval(runs, keys, "macro_f1").select(*keys, F.col("ci_text").alias("macro_f1_mean_ci"))
    wf = runstats.mean_interval(runs, keys, "weighted_f1").select(
        *keys, F.col("ci_text").alias("weighted_f1_mean_ci"))
    delta = runstats.baseline_delta(runs, g, "macro_f1").select(*keys, F.col("delta").alias("macro_f1_delta_vs_dummy"))
    test = runstats.paired_test(runs, g, "macro_f1").select(*keys, F.col("p_value").alias("p_value_vs_dummy"))
    methods = runs.select(*keys).distinct()
    pos = F.broadcast(grid.select(F.col("name").alias("method"), "position"))
    out = (methods.join(acc, keys, "left").join(mf, keys, "left").join(wf, keys, "left")
           .join(delta, keys, "left").join(test, keys, "left").join(pos, "method", "left"))
    return out.orderBy(*g, "position", "method").select(*g, *SUMMARY_COLUMNS)


def scored_run_tables(spark: SparkSession, study: GridStudy, scored: DataFrame, seed: int) -> dict[str, DataFrame]:
    """Class report, confusion matrix, error examples and PR curve of one persisted scored test set."""
    preds = scored.select("ticket_id", "label", "prediction")
    report = metrics.classification_report(preds)
    confusion = metrics.confusion_matrix(preds)
    key = F.xxhash64(F.lit("test"), F.lit(int(seed)), F.col("ticket_id"))
    errors = (preds.filter(F.col("label") != F.col("prediction"))
              .join(study.labelled.select("ticket_id", "subject", "body", "language", "priority"), "ticket_id")
              .withColumn("__key", key).orderBy("__key", "ticket_id").limit(20)
              .select(F.col("subject"), F.col("label").alias("true_queue"), F.col("prediction").alias("predicted_queue"),
                      "language", "priority", cleaning.preview().alias("text_preview")))
    pairs = explode_scores(scored, ["ticket_id", "label"]).select(
        (F.col("queue") == F.col("label")).cast("int").alias("is_positive"), "probability")
    return {"class_report": report, "confusion_matrix": confusion, "error_examples": errors,
            "pr_curve": curves.pr_curve(pairs), "average_precision": curves.average_precision(pairs)}


def diagnose_subject_body(spark: SparkSession, data_dir: str, seed: int = 42, lang: str = "en") -> DataFrame:
    """Refit Subject + Body at one seed, persist its scored test set once, and write every diagnostic table."""
    tickets, _, configs = _inputs(spark, data_dir)
    study = GridStudy(spark, tickets, lang, [seed])
    result = study.fit([default_subject_body(configs)], keep_scores=True)
    tables = scored_run_tables(spark, study, result.scored, seed)
    out = new_output_dir(spark, "diagnostics")
    for name, df in tables.items():
        write_csv(df, f"{out}/{name}")
    return tables["class_report"]


def manifest(spark: SparkSession, labelled: DataFrame, grid: DataFrame, lang: str,
             seeds: Sequence[int] = SEEDS) -> DataFrame:
    """One row describing the study: dataset profile, filter, target, seeds, split and configurations."""
    profile = profiling.dataset_profile(labelled)
    dist = profiling.class_distribution(labelled).agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("queue", "n")))).alias("class_distribution"))
    cfg = grid.agg(F.transform(F.sort_array(F.collect_list(F.struct(
        "position", "name", "feature_mode", "max_features", "ngram_min", "ngram_max", "alpha", "is_dummy"))),
        lambda c: F.struct(c["name"].alias("name"), c["feature_mode"].alias("feature_mode"),
                           c["max_features"].cast("int").alias("max_features"),
                           F.array(c["ngram_min"].cast("int"), c["ngram_max"].cast("int")).alias("ngram_range"),
                           c["alpha"].cast("double").alias("alpha"), c["is_dummy"].alias("is_dummy"))).alias("configs"))
    one = runstats.join_on(runstats.join_on(profile, dist, []), cfg, [])
    return one.select(
        "dataset_rows", F.lit(lang).alias("language_filter"), F.lit("queue").alias("target"), "classes",
        F.coalesce("class_distribution", F.create_map().cast("map<string,bigint>")).alias("class_distribution"),
        F.array(*[F.lit(int(s)) for s in seeds]).alias("seeds"), F.lit(SPLIT_TEXT).alias("split"), "configs")


def run_manifest(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    tickets, grid, _ = _inputs(spark, data_dir)
    m = manifest(spark, cleaning.labelled_tickets(tickets, lang), grid, lang)
    out = new_output_dir(spark, "manifest")
    write_json(m, out)
    return m


def write_study(spark: SparkSession, tickets: DataFrame, grid: DataFrame, out: str, lang: str = "en",
                seeds: Sequence[int] = SEEDS) -> DataFrame:
    """Run the whole study into the folder `out` and return its summary.

    Written are manifest, runs, summary, box_stats, diagnostics (of Subject + Body at the first seed), learning_curve and
    learning_curve_band. All seeds are trained in one plan, then scored one by one; the runs of a seed are saved as soon as
    they finish.
    """
    configs = configs_from_table(grid)
    study = GridStudy(spark, tickets, lang, seeds)
    write_json(manifest(spark, study.labels, grid, lang, seeds), f"{out}/manifest")
    subject_body = default_subject_body(configs)
    study.tokens(configs, STOP_WORDS)  # the learning curve reads them too
    trained = study.fit(configs)
    for seed in study.seeds:
        first = seed == study.seeds[0]
        result = trained.of_sample(seed, keep_scores=first)
        write_csv(study.runs_table(result).select(*RUN_COLUMNS), f"{out}/runs", mode="append")
        if first and result.scored is not None:
            run = result.runs.filter(F.col("method") == subject_body.name).select("run_id")
            scored = result.scored.join(F.broadcast(run), "run_id")
            for name, df in scored_run_tables(spark, study, scored, seed).items():
                write_csv(df, f"{out}/diagnostics/{name}")
    runs = read_csv(spark, f"{out}/runs", RUNS_SCHEMA)
    summary = summarize(runs, grid)
    write_csv(summary, f"{out}/summary")
    write_csv(runstats.box_statistics(runs, ["method"], "macro_f1"), f"{out}/box_stats")
    curve = materialize(learning_curve_runs(spark, tickets, subject_body, study.seeds[:3], lang=lang, study=study))
    write_csv(curve, f"{out}/learning_curve")
    write_csv(runstats.band(curve, ["fraction"], "macro_f1"), f"{out}/learning_curve_band")
    return summary


def routing_experiments(spark: SparkSession, data_dir: str, lang: str = "en", out: str | None = None) -> DataFrame:
    """The whole study: manifest, grid, summary, box statistics, diagnostics and learning curve, all written to `out`.

    Without `out` a new folder is made. The runs of each seed are saved as soon as they finish.
    """
    tickets, grid, _ = _inputs(spark, data_dir)
    return write_study(spark, tickets, grid, out or new_output_dir(spark, "study"), lang)


def study_from_csv(spark: SparkSession, csv_path: str, grid: DataFrame, out: str, lang: str = "en",
                   seeds: Sequence[int] = SEEDS) -> DataFrame:
    """Run the whole study on a CSV export without ticket ids; everything goes into the folder `out`.

    Every row is one ticket, even if it equals another. Without a language column all rows are taken. Returns the runs.
    """
    tickets = read_tickets(spark, csv_path, "csv")
    if "language" not in tickets.columns:
        lang = "all"
    for column in {"language", "priority"} - set(tickets.columns):
        tickets = tickets.withColumn(column, F.lit(None).cast("string"))
    # The ids are read by the splits and by each seed's fit, so the keyed tickets are stored once beside the results.
    write_parquet(with_content_ids(tickets), f"{out}/tickets")
    write_study(spark, spark.read.parquet(f"{out}/tickets"), grid, out, lang, seeds)
    return read_csv(spark, f"{out}/runs", RUNS_SCHEMA)


def goal_check(spark: SparkSession, data_dir: str, lang: str = "en", goal: float = 0.20) -> DataFrame:
    """Whether each method beats the majority baseline by at least `goal` macro-F1."""
    tickets, grid, configs = _inputs(spark, data_dir)
    study = GridStudy(spark, tickets, lang)
    runs = materialize(study.runs_table(study.fit(configs)))
    s = summarize(runs, grid)
    delta = F.col("macro_f1_delta_vs_dummy")
    return s.select("method", delta.alias("delta"), F.col("p_value_vs_dummy").alias("p_value"),
                    F.coalesce((F.col("method") != DUMMY) & (delta >= F.lit(goal)), F.lit(False)).alias("meets_goal"))
