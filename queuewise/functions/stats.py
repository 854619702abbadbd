"""Student-t helpers and report number formatting, as built-in column expressions.

For whole degrees of freedom v, the share of Student's t within [-t, t] is a finite sum of powers of cos(a), where
tan(a) = t / sqrt(v). The 0.975 quantile is the t whose share is 0.95, found by halving an interval for the angle a.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HALVINGS = 60


def _share_within(angle: Column, dof: Column) -> Column:
    """P(|T| <= sqrt(dof) tan(angle)) for dof = 1, 2, ..."""
    odd = dof % 2
    step = F.pow(F.cos(angle), F.lit(2.0))

    def add_term(state: Column, k: Column) -> Column:
        term = state["term"] * step * (2 * k - 1 + odd) / (2 * k + odd)
        return F.struct((state["total"] + term).alias("total"), term.alias("term"))

    terms = F.filter(F.sequence(F.lit(0), F.greatest((dof - 2 - odd) / 2, F.lit(0)).cast("int")), lambda k: k > 0)
    start = F.struct(F.lit(1.0).alias("total"), F.lit(1.0).alias("term"))
    total = F.aggregate(terms, start, add_term, lambda state: state["total"])
    odd_share = 2 / math.pi * (angle + F.when(dof > 1, F.sin(angle) * F.cos(angle) * total).otherwise(0.0))
    return F.when(odd == 1, odd_share).otherwise(F.sin(angle) * total)


def t975(dof: Column) -> Column:
    """0.975 quantile of Student's t; null for dof < 1."""
    dof = dof.cast("int")

    def halve(state: Column, _: Column) -> Column:
        middle = (state["low"] + state["high"]) / 2
        below = _share_within(middle, dof) < 0.95
        return F.struct(F.when(below, middle).otherwise(state["low"]).alias("low"),
                        F.when(below, state["high"]).otherwise(middle).alias("high"))

    start = F.struct(F.lit(0.0).alias("low"), F.lit(math.pi / 2).alias("high"))
    angle = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), start, halve, lambda state: state["low"])
    return F.when(dof >= 1, F.sqrt(dof.cast("double")) * F.tan(angle))


def t_test_p(t: Column, dof: Column) -> Column:
    """Two-sided p-value of a t statistic; null for dof < 1."""
    dof = dof.cast("int")
    angle = F.atan2(F.abs(t.cast("double")), F.sqrt(dof.cast("double")))
    return F.when(dof >= 1, F.greatest(1 - _share_within(angle, dof), F.lit(0.0)))


def fixed3(x: Column) -> Column:
    """The number with exactly three decimals, rounded from its binary value, no separators."""
    return F.regexp_replace(F.format_number(x, 3), ",", "")


def ci_text(mean: Column, lo: Column, hi: Column) -> Column:
    """'m [lo; hi]' with three decimals each."""
    return F.concat(fixed3(mean), F.lit(" ["), fixed3(lo), F.lit("; "), fixed3(hi), F.lit("]"))


def safe_div(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or `default` when den is zero or null (ANSI mode raises on zero)."""
    q = F.try_divide(num.cast("double"), den.cast("double"))
    return q if default is None else F.coalesce(q, F.lit(float(default)))
