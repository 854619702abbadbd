"""Bootstrap intervals of macro-F1.

Drawing predictions with replacement only changes how often each pair of true and predicted label occurs, and these counts
follow a multinomial distribution. So a run is resampled from its table of pairs, at most one row for each two labels, however many
predictions it has.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuewise.operators.metrics import pair_counts

RESAMPLES = 10_000
RESAMPLES_AT_ONCE = 1000


def macro_f1(counts: np.ndarray, true: np.ndarray, predicted: np.ndarray, n_labels: int) -> np.ndarray:
    """Macro-F1 of each row of pair counts over all labels; a label that a row lacks counts as 0."""
    is_true, is_predicted = (np.eye(n_labels)[side] for side in (true, predicted))
    hits = counts @ (is_true * is_predicted)
    rows = counts @ (is_true + is_predicted)
    return (2 * hits / np.maximum(rows, 1)).mean(axis=1)


def _interval(pairs: pd.DataFrame, keys: Sequence[str], resamples: int, level: float) -> pd.DataFrame:
    pairs = pairs.sort_values(["label", "prediction"])
    labels, sides = np.unique(pairs[["label", "prediction"]].to_numpy().astype(str), return_inverse=True)
    true, predicted = sides.reshape(-1, 2).T
    n = pairs["n"].to_numpy()
    # The seed comes from the run's name, so neither the order of rows nor other runs change an interval.
    name = "\x00".join(str(pairs[key].iloc[0]) for key in keys)
    draws = np.random.default_rng(zlib.crc32(name.encode()))
    scores = np.concatenate([macro_f1(draws.multinomial(n.sum(), n / n.sum(), RESAMPLES_AT_ONCE), true, predicted, len(labels))
                             for _ in range(-(-resamples // RESAMPLES_AT_ONCE))])
    lo, hi = np.quantile(scores, [(1 - level) / 2, (1 + level) / 2])
    return pairs[[*keys]].head(1).assign(n=n.sum(), macro_f1=macro_f1(n[None, :], true, predicted, len(labels)), lo=lo, hi=hi)


def macro_f1_intervals(predictions: DataFrame, by: Sequence[str], resamples: int = RESAMPLES, level: float = 0.95) -> DataFrame:
    """(by..., n, macro_f1, lo, hi) for each run of (by..., label, prediction) rows."""
    pairs = pair_counts(predictions, by)
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in pairs.select(*by).schema.fields),
                        "n long, macro_f1 double, lo double, hi double"])
    return pairs.groupBy(*by).applyInPandas(lambda run: _interval(run, by, resamples, level), schema).select(
        *by, "n", "macro_f1", F.least("lo", "hi").alias("lo"), "hi")
