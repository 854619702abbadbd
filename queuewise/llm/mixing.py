"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's virtual finish time is the number of words of its
source up to its end, divided by the source's target; when the queue is empty it starts anew, up to a given number of
times. Served in the order of these times, all sources advance in proportion to their targets, so the order can be cut at
any point. The mix is that order, cut where the whole budget of words is used up.

Null texts have no words. Rows without a source form a source of their own, the last one. Repeated rows are documents
of their own; copies that finish at the same time are taken together or not at all. An empty table gives an empty mix, and
documents without words stay in the result with nothing taken. Texts are read once, to count their words; their length
does not matter after that. Other columns are not used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuewise.llm.texts import read_table, written
from queuewise.operators.ordering import exact_rank, hash_bucket, prefix_bucket

WEIGHTS = (5, 2, 1)
BUDGET = 1.5  # words to take, as a multiple of all words there are
ROUNDS = 2    # how often a document may be taken
SLICES = 4096


def _sized(docs: DataFrame, id_column: str, source_column: str, text_column: str) -> DataFrame:
    """One narrow row per document: its words, its queue and its place in the shuffled order."""
    words = F.regexp_count(F.col(text_column), F.lit(r"[^\x20\x09-\x0D]+"))
    # Queues sort by source, the one of null last; unlike a null, they can be joined on.
    queue = F.when(F.col(source_column).isNull(), "1").otherwise(F.concat(F.lit("0"), F.col(source_column)))
    key = F.xxhash64(F.col(id_column), F.lit("mix"))
    return docs.select(F.col(id_column).alias("doc_id"), queue.alias("queue"), F.coalesce(words, F.lit(0)).cast("long").alias("size"),
                       key.alias("key"), hash_bucket(key).alias("part"))


def _level(sources: DataFrame, budget: float, rounds: int) -> float:
    """Words per unit of weight at which the targets add up to the budget, none being above `rounds` times its source.

    Each step shares what the full sources leave among the others, and stops when no further source is full.
    """
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= F.col("source_size") * rounds
        filled, weight = sources.agg(F.sum(F.when(full, F.col("source_size") * rounds)), F.sum(F.when(~full, F.col("weight")))).first()
        if not weight:
            return level
        higher = (budget - (filled or 0)) / weight
        if higher <= level:
            return level
        level = higher


def source_targets(sized: DataFrame, weights: Sequence[int], budget: float, rounds: int) -> DataFrame:
    """(queue, source_size, target) for each source. Weights are dealt to the sources in order, over and over."""
    sizes = sized.groupBy("queue").agg(F.sum("size").alias("source_size"))
    ranked = exact_rank(sizes, [], prefix_bucket(F.col("queue")), [F.col("queue")], "rank")
    turn = (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")
    sources = written(ranked.withColumn("weight", F.element_at(F.array(*[F.lit(int(w)) for w in weights]), turn)), "mix-sources")
    words = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least(F.col("weight") * F.lit(_level(sources, budget * words, rounds)), (F.col("source_size") * rounds).cast("double"))
    return sources.select("queue", "source_size", target.alias("target"))


def _finish(turn: Column) -> Column:
    return (F.col("upto") + turn * F.col("source_size")) / F.col("target")


def _closing_time(queued: DataFrame, budget: float, rounds: int) -> float:
    """The virtual time from which on the copies no longer fit the budget.

    The time line is cut into slices, and the slice in which the budget runs out is cut again, until it holds one time only.
    """
    turns = F.explode(F.sequence(F.lit(0), F.lit(rounds - 1)))
    copies = queued.where("size > 0").select("*", turns.alias("turn")).select("size", _finish(F.col("turn")).alias("time"))
    first, last = copies.agg(F.min("time"), F.max("time")).first()
    used = 0
    while first is not None:
        width = (last - first) or 1.0
        slice_ = F.least(F.floor((F.col("time") - F.lit(first)) / F.lit(width) * SLICES), F.lit(SLICES - 1))
        slices = copies.where(F.col("time").between(first, last)).groupBy(slice_.alias("slice")).agg(
            F.sum("size").alias("size"), F.min("time").alias("first"), F.max("time").alias("last"))
        upto = F.sum("size").over(Window.orderBy("slice")) + F.lit(used)
        over = slices.withColumn("upto", upto).where(F.col("upto") > F.lit(budget)).orderBy("slice").first()
        if over is None:
            return math.inf
        if over["first"] == over["last"]:
            return over["first"]
        used, first, last = over["upto"] - over["size"], over["first"], over["last"]
    return math.inf


def mix_sources(docs: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET, rounds: int = ROUNDS,
                id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, and the virtual times at which the mix takes it."""
    sized = written(_sized(docs, id_column, source_column, text_column), "mix-sizes")
    targets = source_targets(sized, weights, budget, rounds)
    # A source is summed up in parts, so that no task ever holds all documents of a large one.
    parts = sized.groupBy("queue", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("queue").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("queue", "part", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)).alias("start")).join(targets, "queue")
    inside = Window.partitionBy("queue", "part").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = written(sized.join(starts, ["queue", "part"]).select(
        "doc_id", "size", "source_size", "target", (F.col("start") + F.sum("size").over(inside)).alias("upto")), "mix-queues")
    words = queued.agg(F.sum("size")).first()[0] or 0
    closing = F.lit(_closing_time(queued, budget * words, rounds))
    times = F.filter(F.array(*[F.when(F.col("size") > 0, _finish(F.lit(turn))) for turn in range(rounds)]), lambda time: time < closing)
    return queued.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size(times)).alias("taken"), times.alias("times"))


def in_training_order(mixed: DataFrame) -> DataFrame:
    """(doc_id, time): a row for each time that the mix takes a document, sorted across all partitions."""
    return mixed.select("doc_id", F.explode("times").alias("time")).orderBy("time", "doc_id")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes."""
    return mix_sources(read_table(spark, folder, "documents")).drop("times")
