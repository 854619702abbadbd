"""From raw documents to packed training sequences.

`run` applies the stages to a documents table. Each stage reads what the one before it wrote, and all but the last return
the columns of that table. Documents that nothing is wrong with pass through unchanged. Repeated rows count as copies of
each other; null and empty texts follow the rules of each operator, and an empty table passes through every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.llm import decontamination, packing, quality_model, repeats, simhash
from queuewise.llm.texts import DOCUMENT_COLUMNS, read_table, row_key, written


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.select(*DOCUMENT_COLUMNS).withColumn("__key", row_key())


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality model, learned from the labels table, does not reject."""
    scored = quality_model.score_quality(docs, read_table(spark, folder, "labels"), F.lit(True))
    rejected = scored.where("score < 0.5").select(F.col("key").alias("__key"))
    return _with_key(docs).join(rejected, "__key", "left_anti").select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates."""
    keyed = _with_key(docs)
    groups = simhash.near_duplicates(keyed, id_column="__key")
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("__key")).distinct()
    return keyed.join(first, "__key", "left_semi").dropDuplicates(["__key"]).select(*DOCUMENT_COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents without the passages that also occur elsewhere; `n_chars` follows the new text."""
    kept = repeats.remove_repeats(docs, carry=["lang", "source", "n_chars"], keep_layout=True)
    size = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return kept.withColumn("n_chars", size.cast("long")).select(*DOCUMENT_COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no passage of the benchmark table."""
    leaks = decontamination.passages(docs, read_table(spark, folder, "benchmark")).select(F.col("key").alias("__key"))
    return _with_key(docs).join(leaks, "__key", "left_anti").select(*DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table in `folder`."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
