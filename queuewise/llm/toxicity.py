"""Toxicity by a support vector machine with a subsequence string kernel.

The kernel counts byte triples that two strings share in the same order. A triple may have gaps, at a discount for every
byte it spans beyond three, so "st*upid" stays close to "stupid". The machine works on a Nyström approximation: kernel
values with landmark strings, whitened by the landmarks' own kernel matrix. Because the kernel is a sum over triples, the
trained machine folds into one weight for each triple, and scoring a word is a sum of table entries.

Labels are given for texts, but an insult is one word of them. In training every sentence of a toxic text is represented
by its most suspicious word, chosen anew after each fit, and every sentence of a clean text by all its words. A text
scores as its worst word does, calibrated on the sample. Letters set apart by blanks count as one word.

Null and empty texts score like a text with no suspicious word. Repeated rows get equal results. Without labels of both
kinds every document gets score 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuewise.llm.texts import as_bytes, bucket_of, index_words, labelled_sample, read_table, slices

SAMPLE = 1500  # labelled texts of each kind that the machine learns from, about
LANDMARKS = 160  # of each kind
SPAN = 5  # bytes that a triple may stretch over
DECAY = 0.5
SLOTS = 1 << 18  # triples of 64 symbols
ROUNDS = 6
HARD = 1500  # clean words that each round adds because the machine came closest to taking them for insults
# Letters and word ends have a symbol of their own; other bytes share the rest.
_SYMBOL = np.array([b - 96 if 97 <= b <= 122 else 27 if b == 32 else 28 if b == 10 else 29 + b % 35 for b in range(256)], np.int32)
_SPACED = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
_EDGES = b".,;:!?\"'()[]{}<>-*#$%&|"
_SENTENCE = re.compile(rb"(?<=[.!?])\s+|\n")


def _words(text: bytes) -> list[bytes]:
    lowered = text.decode().lower()
    return _SPACED.sub(lambda m: m[0].replace(" ", ""), lowered).encode().split()


def _joined(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Symbols of all words in one array, each word between a start and an end symbol; the word of each; lengths."""
    bare = [w.strip(_EDGES) for w in words]
    sizes = np.fromiter(map(len, bare), np.int64, len(bare)) + 2
    symbols = _SYMBOL[np.frombuffer(b"".join(b" %b\n" % w for w in bare), np.uint8)]
    return symbols, np.repeat(np.arange(len(words), dtype=np.int32), sizes), sizes


def _gaps() -> Iterator[tuple[int, int, float]]:
    """Places of a triple's second and last symbol after its first, and its weight."""
    for last in range(2, SPAN):
        for middle in range(1, last):
            yield middle, last, DECAY ** (last - 2)


def _norms(sizes: np.ndarray) -> np.ndarray:
    """The length of a word's vector of triples, counting every occurrence on its own."""
    return np.sqrt(sum(np.maximum(sizes - last, 0) * weight ** 2 for _, last, weight in _gaps()) + 1e-9)


def _triples(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word, table slot and weight of every triple, in order of the words."""
    symbols, word, sizes = _joined(words)
    found = []
    for middle, last, weight in _gaps():
        same = np.flatnonzero(word[last:] == word[:-last])
        slot = symbols[same] << 12 | symbols[same + middle] << 6 | symbols[same + last]
        found.append((word[same], slot, np.full(len(same), weight)))
    owner, slot, weight = map(np.concatenate, zip(*found, strict=True))
    order = np.argsort(owner, kind="stable")
    return owner[order], slot[order], (weight / _norms(sizes)[owner])[order]


def _projected(words: list[bytes], slots: np.ndarray, onto: np.ndarray) -> np.ndarray:
    """The words' vectors of triples, restricted to `slots`, times the matrix `onto`."""
    owner, slot, weight = _triples(words)
    at = np.minimum(np.searchsorted(slots, slot), len(slots) - 1)
    shared = slots[at] == slot
    owner, at, weight = owner[shared], at[shared], weight[shared].astype(np.float32)
    result = np.zeros((len(words), onto.shape[1]), np.float32)
    for first in range(0, len(owner), 10_000):
        part = slice(first, first + 10_000)
        starts = np.flatnonzero(np.append(True, owner[part][1:] != owner[part][:-1]))
        result[owner[part][starts]] += np.add.reduceat(onto[at[part]] * weight[part][:, None], starts, axis=0)
    return result


def _disguised(word: bytes) -> list[bytes]:
    """A word as it looks with a character put in or doubled."""
    return [word[:k] + extra + word[k:] for k in range(1, len(word)) for extra in (b"*", word[k - 1:k]) if word.isascii()]


@dataclass
class KernelMachine:
    table: np.ndarray
    shift: float
    slope: float = 1.0
    level: float = 0.0

    def margins(self, words: list[bytes]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        symbols, word, sizes = _joined(words)
        total = np.zeros(len(symbols), np.float32)
        for last in range(2, min(SPAN, len(symbols))):
            part = np.zeros(len(symbols) - last, np.float32)
            for middle in range(1, last):
                part += self.table[symbols[:-last] << 12 | symbols[middle:middle - last] << 6 | symbols[last:]]
            total[:-last] += np.float32(DECAY ** (last - 2)) * part * (word[last:] == word[:-last])
        starts = np.cumsum(sizes) - sizes
        return np.add.reduceat(total, starts, dtype=np.float64) / _norms(sizes) + self.shift

    def worst(self, texts: list[bytes]) -> np.ndarray:
        distinct, places, bounds = index_words([_words(t) or [b""] for t in texts])
        return np.maximum.reduceat(self.margins(distinct)[places], bounds[:-1])

    def score(self, texts: list[bytes]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (self.worst(texts) - self.level), -30, 30)))


def _support_vectors(x: np.ndarray, sign: np.ndarray, cost: np.ndarray, steps: int = 300) -> np.ndarray:
    """Weights of a linear machine (squared hinge loss), by gradient descent with momentum; the last is the shift."""
    x = np.column_stack([x, np.ones(len(x), x.dtype)])
    cost = cost.astype(x.dtype)
    sign = sign.astype(x.dtype)
    weights, cost = np.zeros(x.shape[1], x.dtype), cost / cost.sum()
    ahead, rate = weights, 1 / (2 * np.linalg.eigvalsh((x * cost[:, None]).T @ x)[-1] + 1e-4)
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (x @ ahead))
        new = ahead - rate * (1e-4 * ahead - 2 * x.T @ (cost * sign * short))
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights


def fit(texts: list[bytes], labels: np.ndarray) -> KernelMachine:
    # Sentences count once however many copies there are, or the words of a much copied text would look suspicious.
    toxic, clean = ({tuple(_words(s)) for t, y in zip(texts, labels, strict=True) if y == kind for s in _SENTENCE.split(t)}
                    for kind in (1, 0))
    toxic = sorted(s for s in toxic if s)
    clean = Counter(w for s in clean for w in set(s))
    seen = Counter(w for s in toxic for w in set(s))
    suspicion = {w: n / (n + 50 * clean[w] + 3) for w, n in seen.items()}
    common = sorted(clean, key=lambda w: (-clean[w], w))
    hard: dict[bytes, None] = {}
    machine = None
    for _ in range(ROUNDS):
        if machine:
            suspicion = dict(zip(suspicion, machine.margins(list(suspicion)), strict=True))
            closest = np.argsort(-machine.margins(common), kind="stable")[:HARD]
            hard |= dict.fromkeys(common[k] for k in closest)
        # A sentence of a toxic text need not be toxic itself: those without a suspicious word have no witness.
        witness = Counter(w for w in (max(s, key=suspicion.get) for s in toxic) if suspicion[w] > 0.5 and not clean[w])
        if not witness:
            break
        positives = sorted(witness, key=lambda w: (-witness[w], w))[:2000]
        changed = [d for w in positives[:50] for d in _disguised(w)]
        negatives = list(dict.fromkeys([*hard, *common[:3000]]))
        words = positives + changed + negatives
        sign = np.repeat([1.0, -1.0], [len(positives) + len(changed), len(negatives)])
        cost = np.concatenate([np.sqrt([witness[w] for w in positives]), np.full(len(changed), 0.1), np.ones(len(negatives))])
        cost[sign > 0] *= cost[sign < 0].sum() / cost[sign > 0].sum()
        marks = list(dict.fromkeys(positives[:LANDMARKS] + [*hard][-LANDMARKS:] + common[:LANDMARKS]))
        owner, slot, weight = _triples(marks)
        slots = np.unique(slot)
        own = np.zeros((len(marks), len(slots)), np.float32)
        np.add.at(own, (owner, np.searchsorted(slots, slot)), weight)
        values, whiten = np.linalg.eigh(own @ own.T)
        landmarks = own.T @ (whiten[:, values > 1e-4] / np.sqrt(values[values > 1e-4]))
        x = _projected(words, slots, landmarks)
        weights = _support_vectors(x, sign, cost)
        table = np.zeros(SLOTS, np.float32)
        table[slots] = landmarks @ weights[:-1]
        machine = KernelMachine(table, float(weights[-1]))
    if machine is None:
        return KernelMachine(np.zeros(SLOTS, np.float32), -1.0, 10.0, 0.0)
    worst = machine.worst(texts)
    # The level that errs least on the sample, midway between its neighbours; a toxic text missed counts as one error.
    cuts = np.unique(worst)
    cuts = np.append((cuts[1:] + cuts[:-1]) / 2, cuts[-1] + 1)
    errors = [(labels[worst < c].sum() + (1 - labels[worst >= c]).sum()) for c in cuts]
    best = np.flatnonzero(np.array(errors) == min(errors))
    machine.level, machine.slope = float(cuts[best].mean()) - 0.06, 20.0
    return machine


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, id_column: str = "doc_id",
                   text_column: str = "text", label: str = "toxic", sample: int = SAMPLE) -> DataFrame:
    """(doc_id, score) of every document: how likely it is toxic. `learn_from` says which ids' labels may be used."""
    taught = labelled_sample(docs, labels, label, learn_from, sample, id_column, text_column).toPandas()
    texts = as_bytes(docs, id_column, text_column)
    if taught["label"].nunique() < 2:
        return texts.select("doc_id", F.lit(0.0).alias("score"))
    taught = taught.sort_values("doc_id")
    shared = docs.sparkSession.sparkContext.broadcast(fit([bytes(t) for t in taught["text"]], taught["label"].to_numpy()))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(shared.value.score(batch.column("text").to_pylist()))], ["doc_id", "score"])

    return texts.mapInArrow(scored, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of the whole documents table, learned from two thirds of the labels."""
    held_out = bucket_of("doc_id", 3) == 1
    found = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
