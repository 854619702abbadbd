"""Phrases that stand together more often than their parts do apart.

A phrase is a run of words between two separators; its score compares how often it occurs with how often the two halves
of its weakest cut occur. Occurrences are counted exactly over the whole corpus, with the vertical partitioning of ERA:

1. Count what follows each word. These counts of prefixes of one and two words show how large every subtree will be.
2. Group the suffixes by prefix: by their first word or, where that subtree would exceed the memory budget, by their first
   two or three words.
3. Build every group's suffix tree on its own, no deeper than the longest phrase, and read the counts of all inner nodes
   from the totals of their leaves.

Only suffixes that start with two frequent pairs can lead to a frequent longer phrase, so all others are left out of step 3.
The pairs are recognised by a bitmap of fixed size; a pair that shares its bit with a frequent one only costs a row.

Null and empty texts have no words. Rows without a group (say, a language) are counted together under a name of their own.
Repeated rows count again. Ties in score and count go to the phrase that comes first in byte order. An empty table gives no
phrases. Texts may have any length: no phrase crosses a separator, and words are turned into numbers text by text.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuewise.llm.texts import as_bytes, read_table, slices, written

LEAST_COUNT = 30       # occurrences that make a phrase a candidate
LONGEST = 4            # words in a phrase; the depth of the suffix trees
SCORE_SCALE = 2_000_000
SWALLOWED = 80         # a phrase goes if a longer one has at least this percentage of its occurrences
TOP = 2000
GROUP_ROWS = 1_000_000  # memory budget of a group of subtrees, in suffixes
BITMAP_BITS = 1 << 24
CHUNK_BYTES = 3 << 20  # text that a task counts at once
WORDS = ["w1", "w2", "w3", "w4"]

# Separators all become full stops, and tabs spaces.
_CHARACTERS = bytes.maketrans(b",;:!?\n\x0b\x0c\r\t", b"." * 9 + b" ")
_STOP = b"."


def _numbered(texts: Iterable[bytes]) -> tuple[list[str], np.ndarray]:
    """The distinct words (the first one is the separator) and all texts as one array of their numbers."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    numbers[_STOP]
    lines = [np.zeros(1, np.int64)]
    for text in texts:
        words = text.lower().translate(_CHARACTERS).replace(_STOP, b" . ").split()
        lines += [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)), np.zeros(1, np.int64)]
    return [w.decode() for w in numbers], np.concatenate(lines)


def _by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, list[str], np.ndarray]]:
    """Numbered texts, each time as many of a task's as make up a chunk."""
    texts, size = defaultdict(list), 0
    for batch in slices(batches):
        for group, text in zip(batch.column("group").to_pylist(), batch.column("text").to_pylist()):
            texts[group].append(text)
            size += len(text)
        if size > CHUNK_BYTES:
            for group, members in texts.items():
                yield group, *_numbered(members)
            texts, size = defaultdict(list), 0
    for group, members in texts.items():
        yield group, *_numbered(members)


def _shifted(values: np.ndarray, places: int) -> np.ndarray:
    return np.concatenate([values[places:], np.zeros(places, values.dtype)])


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(group, w1, w2, n): pairs of neighbours; words, with w2 null; and all words together, with both null."""
    for group, words, text in _by_group(batches):
        spelled = pa.array([None, *words[1:]], pa.string())
        per_word = np.bincount(text, minlength=len(words))
        per_word[0] = per_word[1:].sum()
        after = _shifted(text, 1)
        pairs, n = np.unique((text * len(words) + after)[(text > 0) & (after > 0)], return_counts=True)
        first, second = np.divmod(np.concatenate([np.arange(len(words)) * len(words), pairs]), len(words))
        yield pa.RecordBatch.from_arrays([pa.array([group] * len(first), pa.string()), spelled.take(pa.array(first)),
                                          spelled.take(pa.array(second)), pa.array(np.concatenate([per_word, n]))],
                                         names=["group", "w1", "w2", "n"])


def _bits(first: np.ndarray | Column, second: np.ndarray | Column) -> np.ndarray | Column:
    """The place of a pair in the bitmap, from the checksums of its words."""
    return (first * 31 + second) % BITMAP_BITS


def _suffixes(bitmap: np.ndarray):
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(group, w1 .. w4, n): suffixes of three words or more whose neighbouring words are all frequent pairs."""
        for group, words, text in _by_group(batches):
            sums = np.fromiter((zlib.crc32(word.encode()) for word in words), np.int64, len(words))
            after = _shifted(text, 1)
            bits = _bits(sums[text] + zlib.crc32(group.encode()), sums[after])
            frequent = (text > 0) & (after > 0) & ((bitmap[bits >> 6] >> (bits & 63)) & 1 > 0)
            starts = np.flatnonzero(frequent & _shifted(frequent, 1))
            # Two numbers hold a suffix: its first two words, and its last two (the fourth is 0 where no frequent pair leads to it).
            fourth = np.where(_shifted(frequent, 2)[starts], _shifted(text, 3)[starts], 0)
            heads, head = np.unique(text[starts] * len(words) + after[starts], return_inverse=True)
            tails, tail = np.unique(after[starts + 1] * len(words) + fourth, return_inverse=True)
            paths, n = np.unique(head * len(tails) + tail, return_counts=True)
            head, tail = np.divmod(paths, max(len(tails), 1))
            spelled = pa.array([None, *words[1:]], pa.string())
            columns = [*np.divmod(heads[head], len(words)), *np.divmod(tails[tail], len(words))]
            yield pa.RecordBatch.from_arrays([pa.array([group] * len(n), pa.string()), *[spelled.take(pa.array(c)) for c in columns],
                                              pa.array(n.astype(np.int64))], names=["group", *WORDS, "n"])
    return read


def _subtrees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(group, w1 .. w4, n): the nodes of three and four words, from suffixes in order, with the totals of their leaves."""
    rows = (row for batch in slices(batches, 10_000) for row in zip(*[c.to_pylist() for c in batch.columns]))
    nodes: list[tuple] = []
    for node, below in groupby(rows, key=lambda row: row[:4]):
        total = 0
        for word, leaf in groupby(below, key=lambda row: row[4]):
            n = sum(row[5] for row in leaf)
            total += n
            if word is not None:
                nodes.append((*node, word, n))
        nodes.append((*node, None, total))
        if len(nodes) > 10_000:
            yield _node_batch(nodes)
            nodes = []
    yield _node_batch(nodes)


def _node_batch(nodes: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*nodes)) or [()] * 6
    return pa.RecordBatch.from_arrays([*[pa.array(c, pa.string()) for c in columns[:5]], pa.array(columns[5], pa.int64())],
                                      names=["group", *WORDS, "n"])


def _frequent_bits(pairs: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the bits of all given pairs set."""
    group, first, second = (F.crc32(F.col(c).cast("binary")) for c in ("group", "w1", "w2"))
    bit = _bits(first + group, second)
    cells = pairs.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits")).collect()  # BITMAP_BITS / 64 rows at the most
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    for cell, bits in cells:
        bitmap[cell] = bits
    return bitmap


def _prefix(suffixes: DataFrame, words: DataFrame, pairs: DataFrame, budget: int) -> DataFrame:
    """The suffixes with the length of the shortest prefix whose subtree keeps within the budget, three words at the most.

    At most (all words / budget) prefixes are too large, so their lists are small enough to broadcast.
    """
    large = words.where(F.col("n") > budget).select("group", "w1", F.lit(1).alias("large1"))
    larger = pairs.where(F.col("n") > budget).select("group", "w1", "w2", F.lit(1).alias("large2"))
    return (suffixes.join(F.broadcast(large), ["group", "w1"], "left").join(F.broadcast(larger), ["group", "w1", "w2"], "left")
            .select("group", *WORDS, "n", F.when(F.col("large2") == 1, F.col("w3")).alias("by3"), F.when(F.col("large1") == 1, F.col("w2")).alias("by2")))


def phrase_counts(docs: DataFrame, group: Column, least: int = LEAST_COUNT, group_rows: int = GROUP_ROWS,
                  text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """(group, words, n) of all phrases of one to four words that occur `least` times, and (group, n) of all words."""
    texts = as_bytes(docs, text_column, text_column, group=group).select("group", "text")
    schema = "group string, w1 string, w2 string, w3 string, w4 string, n long"
    counts = texts.mapInArrow(_pairs, "group string, w1 string, w2 string, n long").groupBy("group", "w1", "w2").agg(F.sum("n").alias("n"))
    counts = written(counts.where((F.col("n") >= least) | F.col("w1").isNull()), "phrase-pairs")
    sizes = counts.where("w1 is null").select("group", "n")
    words, pairs = counts.where("w1 is not null and w2 is null").select("group", "w1", "n"), counts.where("w2 is not null")
    total = sizes.agg(F.sum("n")).first()[0] or 0
    # A budget that grows with very large corpora keeps the lists of large prefixes below 100,000 rows.
    suffixes = _prefix(texts.mapInArrow(_suffixes(_frequent_bits(pairs)), schema), words, pairs, max(group_rows, total // 100_000))
    trees = (suffixes.repartition("group", "w1", "by2", "by3").sortWithinPartitions("group", *WORDS).select("group", *WORDS, "n")
             .mapInArrow(_subtrees, schema).where(F.col("n") >= least))
    found = (words.select("group", F.array("w1").alias("words"), "n")
             .unionByName(pairs.select("group", F.array("w1", "w2").alias("words"), "n"))
             .unionByName(trees.select("group", F.array_compact(F.array(*WORDS)).alias("words"), "n")))
    return written(found, "phrases"), sizes


def _weakest_cut(counts: DataFrame) -> DataFrame:
    """(group, words, a, l, r, score) of each phrase of two words or more, at the cut that gives the lowest score."""
    phrases = counts.where(F.size("words") > 1)
    cuts = phrases.select("group", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    halves = cuts.select("*", F.slice("words", F.lit(1), F.col("k")).alias("first"), F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("rest"))
    left = counts.select("group", F.col("words").alias("first"), F.col("n").alias("l"))
    right = counts.select("group", F.col("words").alias("rest"), F.col("n").alias("r"))
    # Decimals: the product may exceed 64 bits.
    score = F.expr(f"(cast(a as decimal(20, 0)) * {SCORE_SCALE}) div (cast(l as decimal(20, 0)) + r)").cast("long")
    scored = halves.join(left, ["group", "first"]).join(right, ["group", "rest"]).withColumn("score", score)
    best = scored.groupBy("group", "words").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    return best.select("group", "words", "cut.a", "cut.l", "cut.r", "cut.score")


def _swallowed(counts: DataFrame) -> DataFrame:
    """(group, words, longest): the most occurrences of a longer phrase around each phrase."""
    longer = counts.where(F.size("words") > 2)
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda start: F.slice("words", start, size)))))
    return longer.select("group", inner.alias("words"), "n").groupBy("group", "words").agg(F.max("n").alias("around"))


def mine_phrases(docs: DataFrame, group: Column, least: int = LEAST_COUNT, top: int = TOP, group_rows: int = GROUP_ROWS,
                 text_column: str = "text") -> DataFrame:
    """The `top` best phrases of each group: group, rank, phrase, a, l, r, n, score."""
    counts, sizes = phrase_counts(docs, group, least, group_rows, text_column)
    around = _swallowed(counts)
    kept = _weakest_cut(counts).join(around, ["group", "words"], "left").where(
        F.col("around").isNull() | (F.col("around").cast("decimal(20, 0)") * 100 < F.col("a").cast("decimal(20, 0)") * SWALLOWED))
    rows = kept.select("group", F.array_join("words", " ").alias("phrase"), "a", "l", "r", "score")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part first, so that no task sorts all phrases of a large group.
    part = F.pmod(F.xxhash64("phrase"), F.lit(256))
    near = rows.withColumn("place", F.row_number().over(Window.partitionBy("group", part).orderBy(*order))).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("group").orderBy(*order)).cast("long")
    return near.withColumn("rank", rank).where(F.col("rank") <= top).join(sizes, "group").select(
        "group", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The best phrases of each language."""
    docs = read_table(spark, folder, "documents")
    return mine_phrases(docs, F.coalesce("lang", F.lit("und"))).withColumnRenamed("group", "lang")
