"""Ticket preparation jobs: loading, validation, cleaning and profiles.

Every `*(spark, data_dir)` function reads the tables of a data folder and
returns the job's result DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.functions.text import MISSING_TOKENS, WHITESPACE_RUN, clean, is_missing
from queuewise.operators import cleaning, profiling, sampling
from queuewise.sources.files import has_rows_written, write_parquet
from queuewise.sources.tickets import (TAG_COLUMNS, TICKET_COLUMNS, load_table, load_tickets, normalize_tickets,
                                       require_columns, table_path)
from queuewise.session import new_output_dir


def read_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw export with missing-value tokens turned into nulls, copies and extra columns included."""
    return load_tickets(spark, data_dir)


def _raw_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticket table as stored: required columns checked, values unchanged."""
    return require_columns(spark.read.parquet(table_path(data_dir, "tickets")))


def filter_language(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """Tickets in one language, every column as stored."""
    return cleaning.filter_language(_raw_tickets(spark, data_dir), lang)


def drop_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets with a label, every column as stored."""
    return cleaning.drop_unlabelled(_raw_tickets(spark, data_dir))


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_text(load_tickets(spark, data_dir))


def join_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.join_tags(load_tickets(spark, data_dir))


def compose_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.compose_text(load_tickets(spark, data_dir))


def labelled(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    return cleaning.labelled_tickets(load_tickets(spark, data_dir), lang)


def dataset_profile(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    return profiling.dataset_profile(labelled(spark, data_dir, lang))


def class_distribution(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    return profiling.class_distribution(labelled(spark, data_dir, lang))


def ticket_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = require_columns(spark.read.parquet(table_path(data_dir, "tickets")))
    return profiling.ticket_quality_report(raw)


def duplicate_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_text_report(load_tickets(spark, data_dir))


def tag_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.tag_frequency(load_tickets(spark, data_dir))


def account_ticket_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.account_ticket_load(load_tickets(spark, data_dir))


def queue_volume_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.queue_volume_by_week(load_tickets(spark, data_dir))


def approx_text_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.text_length_quantiles(load_tickets(spark, data_dir))


def split_quotas(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    return sampling.split_quotas(labelled(spark, data_dir, lang))


def stratified_split(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    return sampling.stratified_split(labelled(spark, data_dir, lang))


def stratified_sample(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    split = sampling.stratified_split(labelled(spark, data_dir, lang), (42, 43, 44))
    return sampling.stratified_sample(split.filter(F.col("split") == "train"))


def with_training_copies(lab: DataFrame, split: DataFrame) -> DataFrame:
    """(seed, ticket_id, queue, train_queues): each seed's test tickets with the labels of its training tickets of equal text.

    `train_queues` is null where no training ticket has the text, and for texts of spaces only. Texts are compared by a
    128-bit hash, taken once per ticket, so no text is shuffled.
    """
    text = cleaning.mode_text("subject_body")
    keys = lab.select("ticket_id", F.when(F.trim(text) != "", F.unhex(F.md5(text))).alias("text_key"))
    rows = split.filter(F.col("split") != "val").join(keys, "ticket_id")
    # Training label sets per text are bounded by the number of labels.
    train = (rows.filter((F.col("split") == "train") & F.col("text_key").isNotNull())
             .groupBy("seed", "text_key").agg(F.collect_set("queue").alias("train_queues")))
    return rows.filter(F.col("split") == "test").join(train, ["seed", "text_key"], "left").select(
        "seed", "ticket_id", "queue", "train_queues")


def split_leakage_report(spark: SparkSession, data_dir: str, lang: str = "en") -> DataFrame:
    """Per seed: test tickets whose text equals some training ticket's text, and those with the same label."""
    lab = labelled(spark, data_dir, lang)
    tested = with_training_copies(lab, sampling.stratified_split(lab))
    return tested.groupBy("seed").agg(
        F.count(F.lit(1)).alias("n_test"), F.count("train_queues").alias("n_leaked"),
        F.count_if(F.array_contains("train_queues", F.col("queue"))).alias("n_leaked_same_queue"))


def _existing_ids(spark: SparkSession, paths: list[str]) -> DataFrame | None:
    found = None
    for p in paths:
        if not has_rows_written(spark, p):
            continue
        ids = spark.read.parquet(p).select("ticket_id")
        found = ids if found is None else found.unionByName(ids)
    return found


def quarantine_reason() -> F.Column:
    """'no_label' when the label is missing, else 'no_text' when subject and body are both blank."""
    no_text = (clean("subject") == "") & (clean("body") == "")
    return F.when(is_missing("queue"), F.lit("no_label")).when(no_text, F.lit("no_text"))


def ingest(spark: SparkSession, tickets: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Append new tickets to the clean table or the quarantine table (with a reason).

    Rows sharing a ticket_id are copies: one is kept. Tickets already present in
    either table are skipped, so re-running on the same input changes nothing.
    """
    batch = cleaning.one_per_ticket(normalize_tickets(tickets)).select(*TICKET_COLUMNS)
    seen = _existing_ids(spark, [clean_path, quarantine_path])
    if seen is not None:
        batch = batch.join(seen, "ticket_id", "left_anti")
    batch = batch.withColumn("__reason", quarantine_reason())
    batch = batch.persist()
    good = batch.filter(F.col("__reason").isNull()).drop("__reason")
    bad = batch.filter(F.col("__reason").isNotNull()).select("ticket_id", F.col("__reason").alias("reason"))
    write_parquet(good, clean_path, mode="append")
    write_parquet(bad, quarantine_path, mode="append")
    batch.unpersist()


def ingest_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest into fresh tables and return the quarantine table."""
    out = new_output_dir(spark, "ingest")
    raw = require_columns(spark.read.parquet(table_path(data_dir, "tickets")))
    ingest(spark, raw, f"{out}/clean", f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


# Reference SQL (DuckDB dialect) over the same tables, registered as views under
# their names, for the default language 'en'. The tests run each statement next
# to its job and compare rows.

_MISSING_LIST = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
_LABELLED = "queue IS NOT NULL AND queue NOT IN (" + _MISSING_LIST + ")"
_ONE_LABELLED_EN = ("u AS (SELECT * FROM tickets WHERE lower(language) = 'en' AND " + _LABELLED
                    + " QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY ticket_id) = 1)")

FILTER_LANGUAGE_SQL = "SELECT " + ", ".join(TICKET_COLUMNS) + " FROM tickets WHERE lower(language) = 'en'"

DROP_UNLABELLED_SQL = "SELECT " + ", ".join(TICKET_COLUMNS) + " FROM tickets WHERE " + _LABELLED

DATASET_PROFILE_SQL = ("WITH " + _ONE_LABELLED_EN
                       + "\nSELECT count(*)::BIGINT AS dataset_rows, count(DISTINCT queue)::BIGINT AS classes FROM u")

CLASS_DISTRIBUTION_SQL = ("WITH " + _ONE_LABELLED_EN + """
SELECT queue, count(*)::BIGINT AS n, (row_number() OVER (ORDER BY count(*) DESC, queue))::INTEGER AS rank
FROM u GROUP BY queue""")

ACCOUNT_TICKET_LOAD_SQL = """WITH
u AS (SELECT * FROM tickets WHERE account_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY ticket_id) = 1),
lab AS (SELECT account_id, queue, count(*) AS n FROM u WHERE """ + _LABELLED + """ GROUP BY account_id, queue),
top AS (SELECT account_id, queue AS top_queue FROM lab
        QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY n DESC, queue) = 1),
tot AS (SELECT count(*) AS total FROM u)
SELECT u.account_id, count(*)::BIGINT AS n_tickets,
       (count(*) FILTER (WHERE """ + _LABELLED + """))::BIGINT AS n_labelled,
       any_value(top.top_queue) AS top_queue, count(*)::DOUBLE / any_value(tot.total) AS share
FROM u LEFT JOIN top ON top.account_id = u.account_id CROSS JOIN tot
GROUP BY u.account_id"""

QUEUE_VOLUME_BY_WEEK_SQL = """WITH
u AS (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY ticket_id) = 1),
w AS (SELECT date_trunc('week', timezone('UTC', created_at))::DATE AS week_start,
             CASE WHEN """ + _LABELLED + """ THEN queue ELSE 'unassigned' END AS queue FROM u),
c AS (SELECT week_start, queue, count(*) AS n FROM w GROUP BY week_start, queue)
SELECT week_start, queue, n::BIGINT AS n, n::DOUBLE / sum(n) OVER (PARTITION BY week_start) AS share FROM c"""


_CLEAN_TAG = ("CASE WHEN tag IS NULL OR tag IN (" + _MISSING_LIST + ") THEN '' "
              "ELSE trim(regexp_replace(tag, '" + WHITESPACE_RUN + "', ' ', 'g'), ' ') END")

TAG_FREQUENCY_SQL = """WITH
u AS (SELECT * FROM tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY ticket_id) = 1),
raw AS (SELECT ticket_id, CASE WHEN """ + _LABELLED + """ THEN queue END AS label,
               unnest([""" + ", ".join(TAG_COLUMNS) + """]) AS tag FROM u),
uses AS (SELECT ticket_id, label, """ + _CLEAN_TAG + """ AS tag FROM raw)
SELECT tag, count(DISTINCT ticket_id)::BIGINT AS n_tickets, count(*)::BIGINT AS n_uses,
       count(DISTINCT label)::BIGINT AS n_queues
FROM uses WHERE tag <> '' GROUP BY tag"""
