"""Bootstrap intervals and isotonic fits against plain versions on made-up predictions."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from queuewise.operators.isotonic import fit_isotonic, height_at
from queuewise.operators.resampling import macro_f1_intervals


def plain_macro_f1(rows, labels):
    scores = []
    for c in labels:
        sides = sum((t == c) + (p == c) for t, p in rows)
        scores.append(2 * sum(t == p == c for t, p in rows) / sides if sides else 0.0)
    return sum(scores) / len(scores)


def test_interval_equals_resampled_rows(spark):
    pick = random.Random(1)
    rows = [(t, t if pick.random() < 0.7 else pick.choice("abcd")) for t in pick.choices("abc", [6, 3, 1], k=150)]
    sure = [("a", "a")] * 20
    table = spark.createDataFrame([("x", 1, *r) for r in rows] + [("y", 2, *r) for r in sure], "method string, seed int, label string, prediction string")
    got = {r.method: r for r in macro_f1_intervals(table, ["method", "seed"]).collect()}
    again = {r.method: r for r in macro_f1_intervals(table.orderBy("prediction").repartition(5), ["method", "seed"]).collect()}
    assert got == again
    labels = sorted({c for r in rows for c in r})
    assert (got["x"].n, got["x"].macro_f1) == (150, pytest.approx(plain_macro_f1(rows, labels)))
    lo, hi = np.quantile([plain_macro_f1(pick.choices(rows, k=150), labels) for _ in range(4000)], [0.025, 0.975])
    assert (got["x"].lo, got["x"].hi) == pytest.approx((lo, hi), abs=0.1 * (hi - lo))
    assert (got["y"].lo, got["y"].macro_f1, got["y"].hi) == (1.0, 1.0, 1.0)


def plain_isotonic(points, at):
    """The fit by its min-max formula: the greatest of the least means of runs around the place."""
    xs = sorted({x for x, _ in points})
    below = [x for x in xs if x <= at] or xs[:1]
    place = below[-1]
    mean = {}
    for low in xs:
        for high in xs:
            inside = [y for x, y in points if low <= x <= high]
            if low <= high:
                mean[low, high] = sum(inside) / len(inside)
    return max(min(mean[low, high] for high in xs if high >= place) for low in xs if low <= place)


def test_isotonic_fit(spark):
    pick = random.Random(2)
    points = {}
    for group in "abc":
        scores = [round(pick.random() ** 3, 2 if group == "a" else 4) for _ in range(60)]
        points[group] = [(x, int(pick.random() < x)) for x in scores]
    points["c"] = [(0.1, 1), (0.1, 0), (0.9, 0)]
    rows = [(g, x, y) for g, pairs in points.items() for x, y in pairs]
    table = spark.createDataFrame(rows, "queue string, probability double, is_positive int")
    probes = [0.0, 0.0999, 0.1, 0.3, 0.55, 0.9, 1.0]
    asked = spark.createDataFrame([(g, x) for g in points for x in [*probes, *{x for x, _ in points[g]}]], "queue string, x double")
    got = asked.join(fit_isotonic(table, ["queue"]), "queue").select("queue", "x", height_at(F.col("x")).alias("y")).collect()
    assert len(got) == asked.count()
    for r in got:
        assert r.y == pytest.approx(plain_isotonic(points[r.queue], r.x)), r
