"""Quality rules: plain text statistics, and perplexity bands under a language model of the whole corpus.

For each language a modified Kneser-Ney model (see `text_model`) is fitted on the counts of all documents. It reads across
words, so it also judges their order. A document whose mean
log-probability a byte lies too far from its language's median, on either side, is rejected: very improbable text is
noise, very probable text is filler. Each side of a band is `BAND` times the median distance of the language's documents
on that side, so the bands are as narrow or wide as the corpus itself.

Null and empty texts have no words, zero statistics, and fail the length rule. A null language is a language of its
own. Repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.llm.char_model import word_ngrams
from queuewise.llm.text_model import RARE, FrequentNgrams, frequent_ngrams, ngram_probabilities
from queuewise.llm.texts import as_bytes, index_words, read_table, slices, stored, written

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
BAND = 5.0
SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
_SPACE = b" \t\n\v\f\r"


def repeated_window_words(words: list[bytes], size: int = 3) -> int:
    """Words inside windows of `size` words that the text holds at least twice."""
    windows = list(zip(*(words[k:] for k in range(size)), strict=False))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    total, done = 0, 0
    for start, window in enumerate(windows):
        if often[window] > 1:
            total += start + size - max(start, done)
            done = start + size
    return total


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(lang, ngram, n) over all words of a table with `lang` and `text` as bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 4 * 1000):
            langs = np.array(batch.column("lang").to_pylist())
            words = [t.split() for t in batch.column("text").to_pylist()]
            for lang in np.unique(langs):
                distinct, places, _ = index_words([words[k] for k in np.flatnonzero(langs == lang)])
                ngrams, bounds = word_ngrams(distinct)
                often = np.repeat(np.bincount(places, minlength=len(distinct)), np.diff(bounds))
                keys, of = np.unique(ngrams, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(lang)] * len(keys), pa.string()), pa.array(keys.astype(np.int64)),
                     pa.array(np.bincount(of, often, len(keys)).astype(np.int64))], ["lang", "ngram", "n"])

    parts = texts.select("lang", "text").mapInArrow(counted, "lang string, ngram long, n long")
    return parts.groupBy("lang", "ngram").agg(F.sum("n").alias("n"))


def text_statistics(texts: DataFrame, rare: float = RARE) -> DataFrame:
    """Counts of each document and its mean log10 probability a byte (`fluency`, null without words).

    Tasks add up the probabilities of frequent n-grams; a join brings those of the others, below a share of `rare`.
    """
    probabilities = ngram_probabilities(texts, rare=rare)
    shared = texts.sparkSession.sparkContext.broadcast(frequent_ngrams(probabilities))
    nothing = FrequentNgrams(np.array([-1]), np.zeros(1))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 200):
            texts = batch.column("text").to_pylist()
            words = [t.split() for t in texts]
            langs = np.array(batch.column("lang").to_pylist())
            logs = np.zeros(len(texts))
            others: list[np.ndarray] = [np.zeros(0, np.int64)] * len(texts)
            for lang in np.unique(langs):
                own = np.flatnonzero(langs == lang)
                logs[own], rest = shared.value.get(lang, nothing).texts([words[k] for k in own])
                for k, ngrams in zip(own, rest, strict=True):
                    others[k] = ngrams
            n_words = np.fromiter(map(len, words), np.int64, len(words))
            size = np.array([len(t.translate(None, _SPACE)) for t in texts])
            columns = {
                "doc_id": batch.column("doc_id"), "lang": batch.column("lang"),
                "n_words": n_words,
                "word_chars": [len(t.translate(None, _SPACE + _CONTINUATION)) for t in texts],
                "n_symbols": [len(t) - len(t.translate(None, SYMBOLS)) for t in texts],
                "n_dup_lines": list(map(_duplicate_lines, texts)),
                "n_repeat_words": list(map(repeated_window_words, words)),
                "n_bytes": size + n_words,
                "logs": pa.array(logs, mask=size == 0),
                "others": pa.array(others, pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v, pa.int64())
                                              for k, v in columns.items()})

    rows = texts.mapInArrow(measured, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, lang string, "
                            "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
                            "n_bytes long, logs double, others array<long>")
    # Ids may repeat, so rows are told apart by a number of their own.
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "text-statistics")
    places = rows.select("row", "lang", F.explode("others").alias("ngram")).groupBy("row", "lang", "ngram").agg(F.count("*").alias("n"))
    rest = places.join(probabilities.where("not frequent"), ["lang", "ngram"]).groupBy("row").agg(F.sum(F.col("n") * F.col("log")).alias("rest"))
    # Rounded, so that equal texts get equal values in whatever order their n-grams are added.
    fluency = F.round((F.col("logs") + F.coalesce("rest", F.lit(0.0))) / F.col("n_bytes"), 9)
    return rows.join(rest, "row", "left").withColumn("fluency", fluency).drop("row", "n_bytes", "logs", "others", "rest")


def quality_rules(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  lang_column: str = "lang") -> DataFrame:
    """Statistics, perplexity and verdict (`kept`) of every document."""
    texts = as_bytes(docs, id_column, text_column, lang=F.coalesce(F.col(lang_column), F.lit("")))
    measured = stored(text_statistics(texts))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    judged = measured.withColumn("base_failed", failed)
    # One row for each language, which the driver has as models already: small enough for every task.
    middle = judged.where(~failed).groupBy("lang").agg(F.percentile_approx("fluency", 0.5, 10000).alias("median"))
    # Documents that equal the median say nothing about the spread, however many copies of one text there are.
    above = F.col("fluency") - F.col("median")
    lower, upper = (F.percentile_approx(F.when(away > 0, away), 0.5, 10000) for away in (-above, above))
    spread = (judged.where(~failed).join(F.broadcast(middle), "lang").groupBy("lang", "median")
              .agg(lower.alias("lower"), upper.alias("upper")))
    bands = spread.select("lang", (F.col("median") - BAND * F.coalesce("lower", F.lit(0.0))).alias("lowest"),
                          (F.col("median") + BAND * F.coalesce("upper", F.lit(0.0))).alias("highest"))
    fluent = F.col("fluency").between(F.col("lowest"), F.col("highest"))
    return judged.join(F.broadcast(bands), "lang", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(fluent, F.lit(False))).alias("kept"),
        F.pow(F.lit(10.0), -F.col("fluency")).alias("perplexity"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """The quality rules over the whole documents table."""
    return quality_rules(read_table(spark, folder, "documents"))
