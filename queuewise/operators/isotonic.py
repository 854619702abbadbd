"""Isotonic regression: the function that never falls and comes closest to 0/1 outcomes in squared error.

Its graph is a stair. Pooling neighbours that violate the order finds the steps, and since pooling parts of the range first leads to
the same steps, every part is pooled in a task of its own and only the steps of the parts are pooled again. For outcomes that
follow a smooth curve, the steps grow with about the cube root of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 1024
ROWS_AT_ONCE = 10_000


def pool_violators(points: Iterable[tuple[float, int, int]]) -> list[list]:
    """Merge points or steps (start, n, positives), given in order, until their shares of positives rise from each to the next."""
    stair: list[list] = []
    for point in points:
        stair.append(list(point))
        while len(stair) > 1 and stair[-2][2] * stair[-1][1] >= stair[-1][2] * stair[-2][1]:
            _, n, positives = stair.pop()
            stair[-1][1] += n
            stair[-1][2] += positives
    return stair


def _pool_each(n_keys: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pool sorted rows (keys..., start, n, positives) under equal keys."""

    def pooled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, steps = None, []

        def rows() -> Iterator[tuple]:
            nonlocal schema
            for batch in batches:
                schema = batch.schema
                yield from zip(*[column.to_pylist() for column in batch.columns])

        def as_batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*steps), schema)], schema=schema)

        for key, points in groupby(rows(), key=lambda row: row[:n_keys]):
            steps += [(*key, *step) for step in pool_violators(point[n_keys:] for point in points)]
            if len(steps) > ROWS_AT_ONCE:
                yield as_batch()
                steps = []
        if steps:
            yield as_batch()
    return pooled


def fit_isotonic(pairs: DataFrame, by: Sequence[str], score: str = "probability", positive: str = "is_positive") -> DataFrame:
    """(by..., starts, values) for each group: where each step of the stair begins, in order, and its height.

    Scores lie between 0 and 1.
    """
    points = pairs.groupBy(*by, F.floor(F.col(score) * PARTS).alias("part"), F.col(score).alias("start")).agg(
        F.count("*").alias("n"), F.sum(positive).cast("long").alias("positives"))
    steps = points
    for keys in ([*by, "part"], [*by]):
        steps = steps.select(*keys, "start", "n", "positives")
        steps = steps.repartition(*keys).sortWithinPartitions(*keys, "start").mapInArrow(_pool_each(len(keys)), steps.schema)
    stair = F.array_sort(F.collect_list(F.struct("start", (F.col("positives") / F.col("n")).alias("value"))))
    return steps.groupBy(*by).agg(stair.alias("stair")).select(*by, F.col("stair.start").alias("starts"), F.col("stair.value").alias("values"))


def height_at(score: Column, starts: str = "starts", values: str = "values") -> Column:
    """The stair's height at a score, found by halving; below the first step it is the first step's."""

    def halve(place: Column, _: Column) -> Column:
        middle = F.floor((place["low"] + place["high"] + 1) / 2).cast("int")
        above = F.get(F.col(starts), middle) > score
        return F.struct(F.when(above, place["low"]).otherwise(middle).alias("low"), F.when(above, middle - 1).otherwise(place["high"]).alias("high"))

    start = F.struct(F.lit(0).alias("low"), (F.size(starts) - 1).alias("high"))
    rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(starts), F.lit(1)))).cast("int"))
    return F.get(F.col(values), F.aggregate(rounds, start, halve, lambda place: place["low"]))
