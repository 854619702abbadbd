"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages. Each passage is encoded from its words; gated attention gives every passage a weight;
the weighted mean of the encodings gives the score. Encoder, attention and classifier are learned together, from labels
of whole documents only. All passages of all documents are scored; only learning uses a bounded sample.

Null and empty texts are one passage without words. Repeated rows get equal results. Without any labels of both
kinds every document gets score 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.llm.texts import as_bytes, bucket_of, index_words, labelled_sample, read_table, row_key, slices

PASSAGE_WORDS = 64
SAMPLE = 2000  # labelled documents of each kind that the model learns from, about
HIDDEN, GATES = 16, 8
STEPS = 400
_KINDS = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#*$%&|<>@^~=+_\\{}[]", b".,;:!?", b"!?", bytes(range(128, 192))]


def _word_features(words: list[bytes]) -> np.ndarray:
    """Length, and how many characters of several kinds, of each word."""
    sizes = np.fromiter(map(len, words), np.float64, len(words))
    counts = [sizes - np.fromiter((len(w.translate(None, kind)) for w in words), np.float64, len(words)) for kind in _KINDS]
    bare = np.fromiter((not w.strip(b"#*$%&|<>.,;:!?-") for w in words), np.float64, len(words))
    return np.stack([np.log1p(sizes), sizes > 20, bare, *[c / np.maximum(sizes, 1) for c in counts]], axis=1)


def passage_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages, and where each document's passages start (and end); every document has one at least."""
    distinct, places, bounds = index_words([t.split() or [b""] for t in texts])
    passages = -(-np.diff(bounds) // PASSAGE_WORDS)
    ends = np.concatenate([[0], np.cumsum(passages)])
    own = np.arange(ends[-1]) - np.repeat(ends[:-1], passages)
    starts = np.repeat(bounds[:-1], passages) + PASSAGE_WORDS * own
    sizes = np.diff(np.append(starts, len(places)))
    means = np.add.reduceat(_word_features(distinct)[places], starts, axis=0) / sizes[:, None]
    passage = np.repeat(np.arange(len(starts)), sizes)
    different = np.bincount(np.unique(passage * len(distinct) + places) // len(distinct), minlength=len(starts))
    again = np.append(False, (places[1:] == places[:-1]) & (passage[1:] == passage[:-1]))
    return np.column_stack([means, different / sizes, np.bincount(passage, again) / sizes, np.log(sizes)]), ends


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights: encoder, attention (content and gate), classifier."""

    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, features: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        x = np.clip((features - self.centre) / self.spread, -8, 8)
        code = np.tanh(x @ w["encode"] + w["shift"])
        content, gate = np.tanh(code @ w["content"]), _squash(code @ w["gate"])
        weight = np.exp(np.clip((content * gate) @ w["attend"], -30, 30))
        bag = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        weight = weight / np.add.reduceat(weight, bounds[:-1])[bag]
        mean = np.add.reduceat(weight[:, None] * code, bounds[:-1], axis=0)
        return {"x": x, "code": code, "content": content, "gate": gate, "weight": weight, "bag": bag, "mean": mean,
                "score": _squash(mean @ w["judge"] + w["bias"])}

    def score(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return self._forward(features, bounds)["score"]

    def gradients(self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss."""
        w, f = self.weights, self._forward(features, bounds)
        off = (f["score"] - labels) / len(labels)
        by_mean = (off[:, None] * w["judge"])[f["bag"]]
        by_weight = (by_mean * f["code"]).sum(axis=1)
        spare = np.add.reduceat(f["weight"] * by_weight, bounds[:-1])[f["bag"]]
        by_logit = f["weight"] * (by_weight - spare)
        by_gated = by_logit[:, None] * w["attend"]
        by_content = by_gated * f["gate"] * (1 - f["content"] ** 2)
        by_gate = by_gated * f["content"] * f["gate"] * (1 - f["gate"])
        by_code = f["weight"][:, None] * by_mean + by_content @ w["content"].T + by_gate @ w["gate"].T
        by_input = by_code * (1 - f["code"] ** 2)
        return {"encode": f["x"].T @ by_input, "shift": by_input.sum(axis=0), "content": f["code"].T @ by_content,
                "gate": f["code"].T @ by_gate, "attend": (f["content"] * f["gate"]).T @ by_logit,
                "judge": f["mean"].T @ off, "bias": off.sum(keepdims=True)}


def new_model(features: np.ndarray) -> AttentionModel:
    rng = np.random.default_rng(0)
    shapes = {"encode": (features.shape[1], HIDDEN), "shift": (HIDDEN,), "content": (HIDDEN, GATES),
              "gate": (HIDDEN, GATES), "attend": (GATES,), "judge": (HIDDEN,), "bias": (1,)}
    return AttentionModel(features.mean(axis=0), features.std(axis=0) + 1e-3,
                          {name: 0.3 * rng.standard_normal(shape) for name, shape in shapes.items()})


def fit(features: np.ndarray, bounds: np.ndarray, labels: np.ndarray, steps: int = STEPS) -> AttentionModel:
    """Fit by gradient descent with momentum and a step size for each weight."""
    model = new_model(features)
    speed = {k: np.zeros_like(v) for k, v in model.weights.items()}
    size = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        for name, gradient in model.gradients(features, bounds, labels).items():
            gradient = gradient + 1e-4 * model.weights[name]
            speed[name] = 0.9 * speed[name] + 0.1 * gradient
            size[name] = 0.99 * size[name] + 0.01 * gradient ** 2
            scaled = speed[name] / (1 - 0.9 ** step) / (np.sqrt(size[name] / (1 - 0.99 ** step)) + 1e-8)
            model.weights[name] = model.weights[name] - 0.02 * scaled
    return model


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id",
                  text_column: str = "text", label: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """(doc_id, key, score) of every document: how likely its label is 1, and the row's `row_key`.

    `learn_from` says which ids' labels may be used.
    """
    taught = labelled_sample(docs, labels, label, learn_from, sample, id_column, text_column)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if batch.num_rows:
                features, bounds = passage_features(batch.column("text").to_pylist())
                bags = [features[a:b].ravel() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array(bags)],
                                                 ["doc_id", "label", "features"])

    texts = as_bytes(docs, id_column, text_column, key=row_key(id_column, text_column))
    kind = texts.schema["doc_id"].dataType.simpleString()
    rows = taught.mapInArrow(encoded, f"doc_id {kind}, label int, features array<double>").toPandas()
    if rows["label"].nunique() < 2:
        return texts.select("doc_id", "key", F.lit(0.5).alias("score"))
    rows = rows.sort_values("doc_id")
    width = passage_features([b""])[0].shape[1]
    bags = [np.array(x).reshape(-1, width) for x in rows["features"]]
    model = fit(np.concatenate(bags), np.concatenate([[0], np.cumsum([len(x) for x in bags])]), rows["label"].to_numpy())

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if batch.num_rows:
                score = model.score(*passage_features(batch.column("text").to_pylist()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(score)],
                                                 ["doc_id", "key", "score"])

    return texts.mapInArrow(scored, f"doc_id {kind}, key long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the whole documents table, learned from two thirds of the labels."""
    held_out = bucket_of("doc_id", 3) == 1
    found = score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
