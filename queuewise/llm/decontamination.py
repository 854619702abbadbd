"""Finds documents that hold a passage of a benchmark.

A passage counts as an item's if a window of the document, as long as the item, has a similarity of `SIMILARITY` or more
with it: the weighted Jaccard similarity of their five-word shingles, each weighted by how often it occurs.

1. A window can only be that similar if enough of its shingles are the item's. Windows start where a shingle of the item
   stands and enough others follow within its length; starting earlier cannot raise the similarity. Of equal windows of a
   document only the first is kept.
2. Each window and item gets a SimHash. Fingerprints within `RADIUS` bits of each other agree in at least one of
   `RADIUS` + 1 blocks of bits, so a join on item and blocks finds them all.
3. The exact similarity decides; of equal ones the first window counts.

Everything is DataFrame expressions. Words are lower-cased runs of letters and digits. Items and documents under five
words never match; neither do null or empty ones, and empty tables give no rows. Repeated rows of either table give their
matches once. Very long texts are searched whole; a task holds the shingles of one text.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.llm.texts import few_rows, read_table, row_key, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A window of similarity 0.8 differs from its item in 10 of 64 bits on average; 20 are 3.5 standard deviations more.
RADIUS = 20
BROADCAST_SHINGLES = 1_000_000  # benchmark shingles that every task may hold; more are joined by a shuffle


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used, also within functions of elements."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words; none for shorter texts."""
    hashed = F.transform(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.xxhash64(w))

    def runs(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0)))
        found = F.transform(starts, lambda k: F.xxhash64(*[F.get(words, k + j) for j in range(SHINGLE_WORDS)]))
        return F.when(F.size(words) >= SHINGLE_WORDS, found).otherwise(F.array().cast("array<bigint>"))

    return _once(hashed, runs)


def simhash(hashes: Column) -> Column:
    """The fingerprint with a bit set where more than half of the hashes have it."""
    def code_of(own: Column) -> Column:
        def with_bit(code: Column, bit: Column) -> Column:
            most = 2 * F.size(F.filter(own, lambda h: F.getbit(h, bit) == 1)) > F.size(own)
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
            return F.when(most, code.bitwiseOR(mask)).otherwise(code)

        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), with_bit)

    return _once(hashes, code_of)


def shared_weight(a: Column, b: Column) -> Column:
    """How many hashes two arrays share, each as often as it occurs in both."""
    def often(hashes: Column, value: Column) -> Column:
        return F.size(F.filter(hashes, lambda h: h == value))

    return F.aggregate(F.array_intersect(a, b), F.lit(0), lambda total, h: total + F.least(often(a, h), often(b, h)))


def _blocks(code: Column, radius: int) -> Column:
    """The code's bits in `radius` + 1 blocks, each with its number."""
    edges = [64 * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[F.struct(F.lit(k).alias("block"), F.shiftrightunsigned(code, low).bitwiseAND((1 << high - low) - 1)
                              .alias("bits")) for k, (low, high) in enumerate(zip(edges, edges[1:], strict=False))])


def passages(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """(doc_id, key, item_id, start, similarity): the best window of every item found in every document.

    `start` counts words from 0; `key` is the document's `row_key`.
    """
    texts = docs.select(F.col(id_column).alias("doc_id"), row_key(id_column, text_column).alias("key"),
                        F.col(text_column).alias("text"))
    items = stored(benchmark.select("item_id", shingles(F.col("text")).alias("shingles")).distinct().where(F.size("shingles") > 0)
                   .select("item_id", F.size("shingles").alias("size"), "shingles", simhash(F.col("shingles")).alias("code")))
    seeds = items.select("item_id", "size", F.explode(F.array_distinct("shingles")).alias("shingle"))
    if seeds.count() <= BROADCAST_SHINGLES:
        seeds = F.broadcast(seeds)
    hashed = texts.select("key", shingles(F.col("text")).alias("shingles"))
    places = hashed.select("key", F.size("shingles").alias("length"), F.posexplode("shingles").alias("place", "shingle"))
    hits = places.join(seeds, "shingle").distinct().groupBy("key", "length", "item_id", "size").agg(
        F.sort_array(F.collect_list("place")).alias("places"))
    # Of a + b shingles, s * (a + b) / (1 + s) must be shared for a similarity of s.
    least = F.ceil(similarity / (1 + similarity) * (F.col("size") + F.least("size", "length")) - 1e-6).cast("int")
    last_start = F.greatest(F.lit(0), F.col("length") - F.col("size"))
    dense = F.filter("places", lambda p, i: F.get("places", i + F.col("least") - 1) < p + F.col("size"))
    windows = stored(hits.withColumn("least", least).where(F.size("places") >= F.col("least")).select(
        "key", "item_id", "size", F.array_distinct(F.transform(dense, lambda p: F.least(p, last_start))).alias("starts"))
        .where(F.size("starts") > 0))
    near = texts.join(few_rows(windows.select("key").distinct()), "key", "left_semi").distinct().join(windows, "key")

    def different(own: Column) -> Column:
        """Where the first of each group of equal windows starts, and its shingles."""
        coded = F.array_sort(F.transform("starts", lambda s: F.struct(F.xxhash64(F.slice(own, s + 1, F.col("size"))).alias("content"),
                                                                      s.alias("start"))))
        first = _once(coded, lambda all_of_them: F.filter(all_of_them, lambda w, i: (i == 0) | (
            F.get(all_of_them, i - 1)["content"] != w["content"])))
        return F.transform(first, lambda w: F.struct(w["start"].alias("start"), F.slice(own, w["start"] + 1, F.col("size")).alias("own")))

    cut = near.withColumn("shingles", shingles(F.col("text"))).select(
        "doc_id", "key", "item_id", "size", F.explode(_once(F.col("shingles"), different)).alias("window"))
    coded = stored(cut.select("doc_id", "key", "item_id", "window.*").withColumn("code", simhash(F.col("own"))))
    ours = coded.select("*", F.explode(_blocks(F.col("code"), radius)).alias("part"))
    theirs = items.select("item_id", F.col("code").alias("item_code"), F.col("shingles").alias("item"),
                          F.explode(_blocks(F.col("code"), radius)).alias("part"))
    differing = F.col("code").bitwiseXOR(F.col("item_code"))
    # A pair may agree in several blocks; the first of them keeps it.
    first = F.array_position(F.zip_with(_blocks(F.col("code"), radius), _blocks(F.col("item_code"), radius),
                                        lambda a, b: a["bits"] == b["bits"]), F.lit(True)) - 1
    pairs = ours.join(theirs, ["item_id", "part"]).where(
        (F.bit_count(differing) <= radius) & (first == F.col("part.block")))
    both = shared_weight(F.col("own"), F.col("item"))
    judged = pairs.select("doc_id", "key", "item_id", "start",
                          (both / (F.size("own") + F.size("item") - both)).alias("similarity"))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"))).alias("best")
    return judged.where(F.col("similarity") >= similarity).groupBy("doc_id", "key", "item_id").agg(best).select(
        "doc_id", "key", "item_id", (-F.col("best.back")).alias("start"), "best.similarity")


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the whole documents table."""
    found = passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "item_id", "start", "similarity")
