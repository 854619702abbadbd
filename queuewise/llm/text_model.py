"""Modified Kneser-Ney language models over the bytes of whole texts, counted and estimated in Spark.

Each byte is predicted from the `ORDER - 1` before it, across words: every run of white space reads as one space, so a model
knows how words end, what may follow and how the next one begins, and words in a wrong order look less probable. An n-gram's
bytes packed into an integer are its hash. Tasks look probabilities up in sorted arrays of these. An n-gram counts once for
every text that holds it: a text that repeats its noise does not make that noise probable.

Every n-gram of the corpus has its exact probability in a Spark table. Tasks hold those n-grams that make up at least `RARE` of
all in their language, at most `1 / RARE` of them however large the corpus; texts meet the probabilities of the others in a join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuewise.llm.char_model import KneserNey
from queuewise.llm.texts import slices, stored, sum_by, written

ORDER = 4
RARE = 1e-6
TEXTS_AT_ONCE = 2000


def text_ngrams(texts: list[list[bytes]], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of texts given as words, and where each text's n-grams start (and end): one for each byte and space."""
    lines = [b" ".join(words) + b" " if words else b"" for words in texts]
    bounds = np.concatenate([[0], np.cumsum(np.fromiter(map(len, lines), np.int64, len(lines)))])
    pad = b" " * (order - 1)
    joined = np.frombuffer(pad + b"".join(lines), np.uint8)
    packed = np.zeros(bounds[-1], np.int64)
    for k in range(order):
        packed = (packed << 8) | joined[k:len(packed) + k]
    # A text starts after spaces, not after the end of the one before it.
    for k in range(order - 1):
        starts = bounds[:-1][np.diff(bounds) > k]
        packed[starts + k] = packed[starts + k] & ((1 << 8 * (k + 1)) - 1) | int.from_bytes(pad[k:], "big") << 8 * (k + 1)
    return packed, bounds


def count_text_ngrams(texts: DataFrame, order: int = ORDER) -> DataFrame:
    """(lang, ngram, n) over a table with `lang` and `text` as bytes: how many texts hold each n-gram."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, TEXTS_AT_ONCE):
            langs = np.array(batch.column("lang").to_pylist())
            words = [t.split() for t in batch.column("text").to_pylist()]
            for lang in np.unique(langs):
                ngrams, bounds = text_ngrams([words[k] for k in np.flatnonzero(langs == lang)], order)
                once = [np.unique(ngrams[start:end]) for start, end in zip(bounds[:-1], bounds[1:])]
                ngrams, n = np.unique(np.concatenate(once), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([str(lang)] * len(n), pa.string()), pa.array(ngrams), pa.array(n)],
                                                 ["lang", "ngram", "n"])

    parts = texts.select("lang", "text").mapInArrow(counted, "lang string, ngram long, n long")
    return parts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def _discount() -> Column:
    """What modified Kneser-Ney takes from a count, by how many n-grams of the language occur once, twice ..."""
    once, twice, thrice, four = (F.greatest(F.col(f"n{k}"), F.lit(1)) for k in (1, 2, 3, 4))
    y = once / (once + 2 * twice)
    cuts = [(1 - 2 * y * twice / once, 0.95), (2 - 3 * y * thrice / twice, 1.9), (3 - 4 * y * four / thrice, 2.9)]
    one, two, more = (F.least(F.greatest(cut, F.lit(0.05)), F.lit(most)) for cut, most in cuts)
    return F.when(F.col("n") == 1, one).when(F.col("n") == 2, two).otherwise(more)


def _levels(texts: DataFrame, order: int) -> Iterator[DataFrame]:
    """For each length, longest first: (lang, ngram, n, all, share, rest).

    `share` is an n-gram's discounted share of its context, and `rest` what the context leaves to the next shorter one.
    """
    counts = written(count_text_ngrams(texts, order), "ngrams")
    for length in range(order, 0, -1):
        # One row for each language; a context has at most 256 n-grams.
        sizes = counts.groupBy("lang").agg(F.sum("n").alias("all"), *[F.count_if(F.col("n") == k).alias(f"n{k}") for k in (1, 2, 3, 4)])
        context = Window.partitionBy("lang", F.shiftright("ngram", 8))
        taken = counts.join(F.broadcast(sizes), "lang").withColumn("taken", _discount())
        total = F.sum("n").over(context)
        yield taken.select("lang", "ngram", "n", "all", ((F.col("n") - F.col("taken")) / total).alias("share"),
                           (F.sum("taken").over(context) / total).alias("rest"))
        # One level down, an n-gram counts once for every different byte that stood before it.
        shorter = F.col("ngram").bitwiseAND((1 << 8 * (length - 1)) - 1)
        counts = stored(counts.groupBy("lang", shorter.alias("ngram")).agg(F.count("*").alias("n"))) if length > 1 else counts


def ngram_probabilities(texts: DataFrame, order: int = ORDER, rare: float = RARE) -> DataFrame:
    """(lang, ngram, log, frequent): the log10 probability of the last byte of every n-gram in `texts` after the others.

    `frequent` says whether the n-gram makes up at least `rare` of all in its language.
    """
    probable = None
    for length, level in enumerate(reversed(list(_levels(texts, order))), 1):
        below = F.lit(1 / 256)
        if probable is not None:
            shorter = F.col("ngram").bitwiseAND((1 << 8 * (length - 1)) - 1)
            level = level.withColumn("shorter", shorter).join(
                probable.select("lang", F.col("ngram").alias("shorter"), F.col("probability").alias("below")), ["lang", "shorter"])
            below = F.col("below")
        probable = level.select("lang", "ngram", (F.col("share") + F.col("rest") * below).alias("probability"),
                                (F.col("n") >= rare * F.col("all")).alias("frequent"))
    return written(probable.select("lang", "ngram", F.log10("probability").alias("log"), "frequent"), "ngram-probabilities")


def fit_text_models(texts: DataFrame, order: int = ORDER, rare: float = RARE) -> dict[str, KneserNey]:
    """A model for each `lang` that also judges texts it was not fitted on; the languages without a word have none.

    It has to fit into memory, so it leaves n-grams below a share of `rare` to the next shorter context.
    """
    levels: dict[str, list] = {}
    for level in _levels(texts, order):
        rows = level.where(F.col("n") >= rare * F.col("all")).select("lang", "ngram", "share").toPandas()
        for lang, part in rows.sort_values("ngram").groupby("lang"):
            levels.setdefault(lang, []).append((part["ngram"].to_numpy().astype(np.uint64), part["share"].to_numpy()))
    return {lang: KneserNey.from_shares(shares) for lang, shares in sorted(levels.items())}


class FrequentNgrams:
    """The log10 probabilities of a language's frequent n-grams, in order, for tasks to look up."""

    def __init__(self, ngrams: np.ndarray, logs: np.ndarray) -> None:
        order = np.argsort(ngrams)
        self.ngrams, self.logs = ngrams[order], logs[order]

    def texts(self, texts: list[list[bytes]], order: int = ORDER) -> tuple[np.ndarray, list[np.ndarray]]:
        """The sum over each text's frequent n-grams, and each text's other n-grams, once for every place."""
        ngrams, bounds = text_ngrams(texts, order)
        distinct, back = np.unique(ngrams, return_inverse=True)
        at = np.minimum(np.searchsorted(self.ngrams, distinct), len(self.ngrams) - 1)
        known = self.ngrams[at] == distinct
        sums = sum_by(np.where(known, self.logs[at], 0.0)[back], bounds)
        others = np.flatnonzero(~known[back])
        return sums, np.split(ngrams[others], np.searchsorted(others, bounds[1:-1]))


def frequent_ngrams(probabilities: DataFrame) -> dict[str, FrequentNgrams]:
    """The frequent n-grams of each language; their number is bounded by the share that makes them frequent."""
    rows = probabilities.where("frequent").select("lang", "ngram", "log").toPandas()
    return {lang: FrequentNgrams(part["ngram"].to_numpy(), part["log"].to_numpy()) for lang, part in rows.groupby("lang")}
