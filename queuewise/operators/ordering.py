"""Exact running totals and ranks that do not put a whole group into one task.

A plain `Window.partitionBy(g).orderBy(o)` sends every row of a group to one
task; a group can hold a third of all rows, and a global order (a PR curve)
has no group at all. Here each group is cut into order-preserving buckets:
bucket totals (a small table) are prefix-summed, and the window runs inside
each (group, bucket). The result equals the plain window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"


def running_totals(
    df: DataFrame,
    partition_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    totals: dict[str, Column],
) -> DataFrame:
    """Add inclusive running sums of `totals` in `order` within `partition_cols`.

    `bucket` must agree with `order`: if row a sorts before row b, then
    bucket(a) <= bucket(b). `order` should be a total order (end it with a
    unique key) so that the running sums are deterministic.
    """
    part = list(partition_cols)
    with_b = df.withColumn(_BUCKET, bucket)
    names = list(totals)
    vals = with_b.select("*", *[c.alias(f"__v_{n}") for n, c in totals.items()])
    per_bucket = vals.groupBy(*part, _BUCKET).agg(*[F.sum(f"__v_{n}").alias(f"__t_{n}") for n in names])
    before = Window.partitionBy(*part).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *part, _BUCKET, *[F.coalesce(F.sum(f"__t_{n}").over(before), F.lit(0)).alias(f"__o_{n}") for n in names]
    )
    joined = vals.join(offsets, on=[*part, _BUCKET], how="inner")
    inside = Window.partitionBy(*part, _BUCKET).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[(F.sum(f"__v_{n}").over(inside) + F.col(f"__o_{n}")).alias(n) for n in names],
    )
    return out


def exact_rank(
    df: DataFrame,
    partition_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    name: str = "rank",
) -> DataFrame:
    """Row number (1, 2, ...) in `order` within `partition_cols`, computed per bucket."""
    out = running_totals(df, partition_cols, bucket, order, {name: F.lit(1).cast("long")})
    return out


def hash_bucket(key: Column, bits: int = 12) -> Column:
    """Order-preserving bucket of a signed 64-bit hash key (2**bits buckets)."""
    return F.shiftright(key, 64 - bits)


def prefix_bucket(term: Column, chars: int = 3) -> Column:
    """Order-preserving bucket of a string: its first characters."""
    return F.substring(term, 1, chars)
