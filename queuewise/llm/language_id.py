"""Language identification with one character language model for each language.

Kneser-Ney models (see `char_model`) are fitted on a bounded sample of documents of known language. A text goes to
the language whose model gives it the lowest cross-entropy a byte. Documents of the sample that fitting left out
calibrate the confidence, and the confidence below which a prediction counts as rejected (`accepted` is false).

A text that is null or has no letter is `und` with score 0, also when no language can be learned at all. Rows with
a null language teach nothing. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuewise.llm.char_model import WordScorer, fit_models
from queuewise.llm.quality_rules import count_ngrams
from queuewise.llm.texts import as_bytes, bounded_sample, bucket_of, index_words, read_table, slices, stored, sum_by

UNDETERMINED = "und"
SAMPLE = 2000  # documents of each language that models are learned from, about
REJECTED_SHARE = 0.01  # of right predictions on calibration documents


def _entropies(texts: list[bytes], scorer: WordScorer) -> np.ndarray:
    """Log10 probability a byte of each text under each model."""
    distinct, places, bounds = index_words([t.decode().lower().encode().split() for t in texts])
    sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) + 1
    total = np.maximum(1, sum_by(sizes[places], bounds))
    return sum_by(scorer.words(distinct)[places], bounds) / total[:, None]


def _confidence(entropies: np.ndarray, sharpness: float) -> np.ndarray:
    weights = np.exp(sharpness * (entropies - entropies.max(axis=1, keepdims=True)))
    return weights / weights.sum(axis=1, keepdims=True)


def _calibrated(entropies: np.ndarray, truth: np.ndarray) -> tuple[float, float]:
    """The sharpness with the least log loss, and the confidence that all but a few right predictions reach."""
    own = np.arange(len(truth))
    loss = {s: -np.log(np.maximum(_confidence(entropies, s)[own, truth], 1e-12)).mean() for s in 2.0 ** np.arange(11)}
    sharpness = min(loss, key=loss.get)
    sure = _confidence(entropies, sharpness)
    right = sure.argmax(axis=1) == truth
    return sharpness, float(np.quantile(sure.max(axis=1)[right], REJECTED_SHARE)) if right.any() else 0.0


def identify_language(docs: DataFrame, learn_from: Column, id_column: str = "doc_id", text_column: str = "text",
                      lang_column: str = "lang", sample: int = SAMPLE) -> DataFrame:
    """The predicted language of every document; `learn_from` says which rows may be learned from."""
    known = docs.where(learn_from & F.col(lang_column).isNotNull()).select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"), F.col(lang_column).alias("lang"))
    taught = as_bytes(bounded_sample(known, "lang", "doc_id", sample), lang=F.col("lang"))
    # A fifth calibrates, but each language keeps at least one document to fit.
    draw = F.xxhash64("doc_id", F.lit("calibrate"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "text"))
    taught = stored(taught.withColumn("held_back", (F.pmod(draw, F.lit(5)) == 0) & (place > 1)))
    held_back = F.col("held_back")
    models = fit_models(count_ngrams(taught.where(~held_back)))
    texts = as_bytes(docs, id_column, text_column)
    kind = texts.schema["doc_id"].dataType.simpleString()
    if not models:
        return texts.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"),
                            F.lit(False).alias("accepted"))
    names = list(models)
    scorer = taught.sparkSession.sparkContext.broadcast(WordScorer(list(models.values())))

    def entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _entropies(batch.column("text").to_pylist(), scorer.value)
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(list(found))], ["lang", "found"])

    trial = taught.where(held_back & F.col("lang").isin(names)).mapInArrow(
        entropies, "lang string, found array<double>").toPandas()
    truth = np.array([names.index(x) for x in trial["lang"]], int)
    sharpness, least = _calibrated(np.stack(trial["found"]), truth) if len(trial) else (64.0, 0.0)

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            sure = _confidence(_entropies(texts, scorer.value), sharpness)
            lettered = np.array([any(map(str.isalpha, t.decode())) for t in texts], bool)
            best = [names[k] if x else UNDETERMINED for k, x in zip(sure.argmax(axis=1), lettered, strict=True)]
            score = np.where(lettered, sure.max(axis=1), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(best, pa.string()), pa.array(score),
                                              pa.array(lettered & (score >= least))],
                                             ["doc_id", "lang_pred", "score", "accepted"])

    return texts.mapInArrow(predicted, f"doc_id {kind}, lang_pred string, score double, accepted boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole documents table, learned from three quarters of it."""
    held_out = bucket_of("doc_id", 4) == 2
    found = identify_language(read_table(spark, folder, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
