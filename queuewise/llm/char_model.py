"""Modified Kneser-Ney language models over the bytes of words, kept in sorted arrays.

A word is predicted byte by byte up to its end mark, each byte from the `ORDER - 1` before it. The context starts
anew with every word, so a text's log-probability is a sum over words, and each distinct word is scored once.
An n-gram's bytes packed into an integer are its hash; they are unique up to eight bytes.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

ORDER = 4
START, END = b" ", b"\n"  # neither byte occurs in a word


def word_ngrams(words: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """All n-grams of `words` in order, and where each word's n-grams start (and end): len(word) + 1 for each."""
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    if not words:
        return np.zeros(0, np.uint64), bounds
    pad = START * (order - 1)
    joined = np.frombuffer(pad + (END + pad).join(words) + END, np.uint8).astype(np.uint64)
    packed = np.zeros(len(joined) - order + 1, np.uint64)
    for k in range(order):
        packed = (packed << np.uint64(8)) | joined[k:len(packed) + k]
    keep = np.ones(len(packed), bool)
    ends = np.cumsum(sizes + order - 1)[:-1]
    for k in range(1, order):
        keep[ends - k] = False
    return packed[keep], bounds


def _lookup(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class KneserNey:
    """Interpolated modified Kneser-Ney probabilities of n-grams, from the counts of the longest ones."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int = ORDER) -> None:
        self.order = order
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        by_key = np.argsort(ngrams)
        keys, counts = ngrams[by_key], counts[by_key].astype(np.float64)
        for length in range(order, 0, -1):
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            ones, twos, threes, fours = (max(1.0, float((counts == k).sum())) for k in (1, 2, 3, 4))
            y = ones / (ones + 2 * twos)
            cuts = np.clip([1 - 2 * y * twos / ones, 2 - 3 * y * threes / twos, 3 - 4 * y * fours / threes],
                           0.05, [0.95, 1.9, 2.9])
            discount = cuts[np.clip(counts, 1, 3).astype(int) - 1]
            totals = np.bincount(of, counts)
            self.levels.append((keys, (counts - discount) / totals[of], contexts, np.bincount(of, discount) / totals))
            # One level down, an n-gram counts once for every different byte that stood before it.
            keys, counts = np.unique(keys & np.uint64((1 << 8 * (length - 1)) - 1), return_counts=True)

    @classmethod
    def from_shares(cls, shares: list[tuple[np.ndarray, np.ndarray]]) -> KneserNey:
        """A model from its n-grams of each length, longest first, in order and with their discounted shares."""
        model = cls.__new__(cls)
        model.order, model.levels = len(shares), []
        for keys, share in shares:
            contexts, of = np.unique(keys >> np.uint64(8), return_inverse=True)
            model.levels.append((keys, share, contexts, 1 - np.bincount(of, share)))
        return model

    def log10(self, ngrams: np.ndarray) -> np.ndarray:
        found, weight = np.zeros(len(ngrams)), np.ones(len(ngrams))
        for length, (keys, share, contexts, rest) in zip(range(self.order, 0, -1), self.levels, strict=True):
            own = ngrams & np.uint64((1 << 8 * length) - 1)
            at, there = _lookup(keys, own)
            found += np.where(there, weight * share[at], 0)
            at, there = _lookup(contexts, own >> np.uint64(8))
            weight = np.where(there, weight * rest[at], weight)
        return np.log10(found + weight / 256)


class WordScorer:
    """Log10 probabilities of words under several models at once.

    Every n-gram that any model has seen is looked up in one sorted array; only the others go through the models.
    """

    def __init__(self, models: list[KneserNey]) -> None:
        self.models = models
        self.keys = np.unique(np.concatenate([m.levels[0][0] for m in models]))
        self.table = np.stack([m.log10(self.keys) for m in models], axis=1).astype(np.float32)

    def words(self, words: list[bytes]) -> np.ndarray:
        """One row for each word, one column for each model."""
        ngrams, bounds = word_ngrams(words, self.models[0].order)
        if not len(ngrams):
            return np.zeros((len(words), len(self.models)))
        at, there = _lookup(self.keys, ngrams)
        scores = self.table[at]
        if not there.all():
            new, back = np.unique(ngrams[~there], return_inverse=True)
            scores[~there] = np.stack([m.log10(new) for m in self.models], axis=1)[back]
        return np.add.reduceat(scores, bounds[:-1], axis=0, dtype=np.float64)


def fit_models(counts: DataFrame) -> dict[str, KneserNey]:
    """A model for each `lang` from a table of (lang, ngram, n).

    The table reaches the driver. Its size is bounded by the different `ORDER`-byte strings that occur inside
    words, not by the corpus.
    """
    rows: pd.DataFrame = counts.toPandas()
    return {lang: KneserNey(part["ngram"].to_numpy().astype(np.uint64), part["n"].to_numpy())
            for lang, part in sorted(rows.groupby("lang"), key=lambda x: x[0])}
