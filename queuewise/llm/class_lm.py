"""Class-based bigram language model: how probable each document is, word by word.

Every word belongs to a class, and a text's probability is the product of class transitions and of words within their
class. Classes come from exchange clustering, in two steps:

1. The most frequent words, and the other words in groups that end alike, move between classes one after another, each to
   the class that raises the likelihood of the training texts most, until moves no longer help.
2. Every other training word leaves its group for the class with the highest gain for the word itself, given the classes of
   the words before and after it wherever it occurs. Such a word is small beside any class, so its gain is worked out to first
   order and all words move at once.

Only words that training never saw keep the class of their ending.

The most frequent words fit every task and are looked up where they stand; all other words of a document are joined with the
table of words. Their number grows with the corpus, the size of what tasks hold does not.

A null or empty text consists of its end. Repeated rows get equal results, each row its own. Very long texts are read whole;
a task holds a few bytes for each of their words. Without training texts all words are unknown and share one smoothed
probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.llm.texts import as_bytes, bucket_of, index_words, read_table, row_key, slices, sum_by, written

OWN_TYPES, ENDINGS = 384, 127  # words of the first step, and its groups of other words by their ending
TYPES = OWN_TYPES + ENDINGS + 1  # the last type is the end of a text
CLASSES = 40  # the last one holds the end of a text alone
SWEEPS = 12
COMMON_WORDS = 250_000  # that every task holds with their counts
SMOOTHING = 0.1


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).view(np.int64)


def _endings(words: list[bytes]) -> np.ndarray:
    return np.fromiter(((w[-1] * 31 + w[-2:][0]) % ENDINGS for w in words), np.int64, len(words))


def _split(batch: pa.RecordBatch) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    return index_words([t.lower().split() for t in batch.column("text").to_pylist()])


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n): how often each word, given by its hash, occurs."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4000):
            distinct, places, _ = _split(batch)
            yield pa.RecordBatch.from_arrays(
                [pa.array(_hashes(distinct)), pa.array(np.bincount(places, minlength=len(distinct)))], ["word", "n"])

    return texts.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(words: DataFrame, most: int) -> pd.DataFrame:
    """The rows of the most frequent words, `most` at the most, sorted by word; ties stay together."""
    sizes = words.groupBy("n").agg(F.count("*").alias("words")).toPandas().sort_values("n", ascending=False)
    whole = sizes[sizes["words"].cumsum() <= most]
    return words.where(F.col("n") >= int(whole["n"].min()) if len(whole) else F.lit(False)).toPandas().sort_values("word")


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _types(words: list[bytes], own: np.ndarray) -> np.ndarray:
    at, there = _find(own, _hashes(words))
    return np.where(there, at, OWN_TYPES + _endings(words))


def count_type_pairs(texts: DataFrame, own: np.ndarray) -> np.ndarray:
    """How often each type of word follows each other; a text starts after the end of another."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(TYPES * TYPES, np.int64)
        for batch in slices(batches):
            distinct, places, bounds = _split(batch)
            line = np.insert(_types(distinct, own)[places], bounds[1:], TYPES - 1)
            before = np.concatenate([[TYPES - 1], line[:-1]])
            pairs += np.bincount(before * TYPES + line, minlength=len(pairs))
        there = np.flatnonzero(pairs)
        yield pa.RecordBatch.from_arrays([pa.array(there.astype(np.int32)), pa.array(pairs[there])], ["pair", "n"])

    rows = texts.select("text").mapInArrow(counted, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    pairs = np.zeros(TYPES * TYPES)
    pairs[rows["pair"].to_numpy(np.int64)] = rows["n"]
    return pairs.reshape(TYPES, TYPES)


def _entropy(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-12))


def exchange_clusters(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for every type. The end of a text keeps the last class for itself."""
    types, free = len(pairs), classes - 1
    by_size = np.argsort(-(pairs.sum(axis=0)[:-1]), kind="stable")
    of = np.full(types, classes - 1)
    of[by_size] = np.arange(types - 1) % free
    member = np.eye(classes)[of]
    joint = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = 0
        for word in by_size:
            old, own = of[word], pairs[word, word]
            after = np.bincount(of, pairs[word], classes) - own * (np.arange(classes) == old)
            before = np.bincount(of, pairs[:, word], classes) - own * (np.arange(classes) == old)
            if not after.any() and not before.any() and not own:
                continue
            joint[old] -= after
            joint[:, old] -= before
            joint[old, old] -= own
            rows, columns, middle = joint.sum(axis=1), joint.sum(axis=0), np.diag(joint)
            gain = (_entropy(joint + after) - _entropy(joint)).sum(axis=1)
            gain += (_entropy(joint + before[:, None]) - _entropy(joint)).sum(axis=0)
            gain += (_entropy(middle + after + before + own) - _entropy(middle + after) - _entropy(middle + before)
                     + _entropy(middle))
            gain -= _entropy(rows + after.sum() + own) - _entropy(rows)
            gain -= _entropy(columns + before.sum() + own) - _entropy(columns)
            new = int(gain[:free].argmax()) if gain[:free].max() > gain[old] + 1e-9 else old
            joint[new] += after
            joint[:, new] += before
            joint[new, new] += own
            of[word] = new
            moved += new != old
        if not moved:
            break
    return of


def count_neighbours(texts: DataFrame, own: np.ndarray, of: np.ndarray) -> DataFrame:
    """(word, neighbours): the classes after each word and, `CLASSES` higher, those before it, each with its count.

    `of` gives the class of every type. Words with a type of their own are left out.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            distinct, places, bounds = _split(batch)
            types = _types(distinct, own)
            line = np.concatenate([[CLASSES - 1], np.insert(of[types][places], bounds[1:], CLASSES - 1)])
            at = np.arange(len(places)) + 1 + np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
            free = types[places] >= OWN_TYPES
            word, at = places[free] * (2 * CLASSES), at[free]
            found, n = np.unique(np.concatenate([word + line[at + 1], word + CLASSES + line[at - 1]]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(distinct)[found // (2 * CLASSES)]),
                                              pa.array((found % (2 * CLASSES)).astype(np.int32)), pa.array(n)], ["word", "class", "n"])

    pairs = texts.select("text").mapInArrow(counted, "word long, class int, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))
    return pairs.groupBy("word").agg(F.collect_list(F.struct("class", "n")).alias("neighbours"))


def best_classes(after: np.ndarray, before: np.ndarray, joint: np.ndarray) -> np.ndarray:
    """The class with the highest exchange gain for words with these counts of classes after and before them."""
    smooth = np.log(joint + SMOOTHING)
    sizes = np.log(joint.sum(axis=1) + SMOOTHING * CLASSES) + np.log(joint.sum(axis=0) + SMOOTHING * CLASSES)
    gain = after @ smooth.T + before @ smooth - after.sum(axis=1, keepdims=True) * sizes
    return gain[:, :-1].argmax(axis=1)


def assign_words(neighbours: DataFrame, joint: np.ndarray) -> DataFrame:
    """(word, class, n) for every row of `count_neighbours`; `joint` counts how often each class follows each other."""

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 10_000):
            lists = batch.column("neighbours")
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            classes, n = (column.to_numpy() for column in lists.flatten().flatten())
            table = np.zeros((len(lists), 2 * CLASSES))
            table[rows, classes] = n
            after, before = table[:, :CLASSES], table[:, CLASSES:]
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), pa.array(best_classes(after, before, joint).astype(np.int32)),
                 pa.array(after.sum(axis=1).astype(np.int64))], ["word", "class", "n"])

    return neighbours.mapInArrow(assigned, "word long, class int, n long")


def class_lines(texts: DataFrame, words: DataFrame, common: int, ending_classes: np.ndarray) -> DataFrame:
    """Each text as the classes of its words, one byte each, with the sum of its words' log10 counts and how many are known.

    `words` is (word, class, n). Words it lacks get the class of their ending.
    """
    frequent = common_words(words, common)
    shared = texts.sparkSession.sparkContext.broadcast(
        (frequent["word"].to_numpy(np.int64), frequent["class"].to_numpy(np.int64), np.log10(frequent["n"].to_numpy(float) + SMOOTHING)))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, classes, logs = shared.value
        for batch in slices(batches):
            distinct, places, bounds = _split(batch)
            hashes = _hashes(distinct)
            at, there = _find(keys, hashes)
            own, log = ending_classes[_endings(distinct)], np.zeros(len(distinct))
            own[there], log[there] = classes[at[there]], logs[at[there]]
            line, rare = own[places].astype(np.uint8), ~there[places]
            rare_bounds = np.concatenate([[0], np.cumsum(rare)])[bounds]
            spots = (np.arange(len(places)) - np.repeat(bounds[:-1], np.diff(bounds)))[rare]
            unresolved = pa.StructArray.from_arrays([pa.array(spots), pa.array(hashes[places[rare]])], ["spot", "word"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("key"), batch.column("learn"),
                 pa.array(np.random.default_rng().integers(1 << 62, size=len(bounds) - 1)),
                 pa.array([line[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary()),
                 pa.array(sum_by(log[places], bounds)), pa.array(np.diff(bounds) - np.diff(rare_bounds)),
                 pa.ListArray.from_arrays(pa.array(rare_bounds, pa.int32()), unresolved)],
                ["doc_id", "key", "learn", "row", "line", "logs", "known", "rare"])

    parts = written(texts.mapInArrow(looked_up, f"doc_id {kind}, key long, learn boolean, row long, line binary, logs double, "
                                                "known long, rare array<struct<spot: long, word: long>>"), "text-classes")
    found = parts.select("key", "row", F.inline("rare")).join(words, "word").groupBy("key", "row").agg(
        F.collect_list(F.struct("spot", F.col("class").cast("long").alias("class"))).alias("found"),
        F.sum(F.log10(F.col("n") + SMOOTHING)).alias("more"), F.count("*").alias("more_known"))

    def filled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = []
            for line, found in zip(batch.column("line"), batch.column("found"), strict=True):
                classes = np.frombuffer(line.as_py(), np.uint8)
                if found.is_valid:
                    spots, own = (column.to_numpy() for column in found.values.flatten())
                    classes = classes.copy()
                    classes[spots] = own
                lines.append(classes.tobytes())
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "learn", "logs", "known")], pa.array(lines, pa.binary())],
                                             ["doc_id", "learn", "logs", "known", "line"])

    unknown = F.size("rare") - F.coalesce("more_known", F.lit(0))
    whole = parts.join(found, ["key", "row"], "left").select(
        "doc_id", "learn", "line", "found", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("known"),
        (F.col("logs") + F.coalesce("more", F.lit(0.0)) + unknown * float(np.log10(SMOOTHING))).alias("logs"))
    return written(whole.mapInArrow(filled, f"doc_id {kind}, learn boolean, logs double, known long, line binary"), "class-lines")


def _transitions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring classes of all texts as single numbers, the end of a text included, and where each text's start."""
    texts = [np.frombuffer(line, np.uint8) for line in batch.column("line").to_pylist()]
    bounds = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)])
    line = np.concatenate([part for t in texts for part in (t, [CLASSES - 1])]).astype(np.int64)
    return np.concatenate([[CLASSES - 1], line[:-1]]) * CLASSES + line, bounds


def count_transitions(lines: DataFrame) -> np.ndarray:
    """How often each class follows each other."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in slices(batches):
            pairs += np.bincount(_transitions(batch)[0], minlength=len(pairs))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pairs), dtype=np.int32)), pa.array(pairs)], ["pair", "n"])

    joint = np.zeros(CLASSES * CLASSES)
    for pair, n in lines.select("line").mapInArrow(counted, "pair int, n long").groupBy("pair").agg(F.sum("n")).collect():
        joint[pair] = n
    return joint.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                common: int = COMMON_WORDS) -> DataFrame:
    """Log10 probabilities of every document, under the class model (`score`) and under word counts alone.

    `learn_from` says which rows are counted. `n_known` has the tokens that occur among them, `train_tokens` how many
    tokens those rows have.
    """
    texts = as_bytes(docs, id_column, text_column, key=row_key(id_column, text_column), learn=F.coalesce(learn_from, F.lit(False)))
    training = texts.where("learn")
    counts = written(count_words(training), "word-counts")
    frequent = common_words(counts, common).sort_values(["n", "word"], ascending=[False, True])[:OWN_TYPES].sort_values("word")
    own = frequent["word"].to_numpy(np.int64)
    pairs = count_type_pairs(training, own)
    of = exchange_clusters(pairs)
    member = np.eye(CLASSES)[of]
    first = docs.sparkSession.createDataFrame(
        [(int(w), int(c), int(n)) for w, c, n in zip(own, of, frequent["n"], strict=False)], "word long, class int, n long")
    words = written(assign_words(count_neighbours(training, own, of), member.T @ pairs @ member).unionByName(first), "word-classes")
    lines = class_lines(texts, words, common, of[OWN_TYPES:-1])

    joint = count_transitions(lines.where("learn"))
    steps = np.log10((joint + SMOOTHING) / (joint.sum(axis=1, keepdims=True) + SMOOTHING * CLASSES)).ravel()
    tokens, different = joint.sum(axis=0), np.zeros(CLASSES)
    for row in words.groupBy("class").count().collect():
        different[row["class"]] = row["count"]
    ends, total = int(tokens[-1]), int(tokens.sum())
    size = np.log10(tokens + SMOOTHING * (different + 1))
    size[-1] = 0  # the end is the only word of its class
    base_size = float(np.log10(total + SMOOTHING * (different.sum() + (ends > 0) + 1)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            moves, bounds = _transitions(batch)
            number, logs = np.diff(bounds), batch.column("logs").to_numpy()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(number), pa.array(batch.column("known").to_numpy() + (ends > 0)),
                 pa.array(np.full(len(number), total)), pa.array(logs + np.log10(ends + SMOOTHING) - number * base_size),
                 pa.array(logs + sum_by(steps[moves] - size[moves % CLASSES], bounds))],
                ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return lines.mapInArrow(scored, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The class model over the whole documents table, learned from nine tenths of it."""
    held_out = bucket_of("doc_id", 10) == 0
    found = score_texts(read_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score",
                        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"))
