"""Banding: map a value to the label of the first matching condition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(cases: Sequence[tuple[Column, object]], otherwise=None) -> Column:
    """CASE WHEN chain: the value of the first true condition, else ``otherwise``."""
    expr = None
    for cond, value in cases:
        value = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    if otherwise is not None:
        other = otherwise if isinstance(otherwise, Column) else F.lit(otherwise)
        expr = expr.otherwise(other)
    return expr


def band(value: Column, upper_bounds: Sequence[tuple[float, str]], last: str | None) -> Column:
    """Label of the first band whose inclusive upper bound holds ``value``.

    Bands are tested in order with ``value <= bound``; a value above every
    bound, or NULL, gets ``last``.
    """
    return first_match([(value <= bound, label) for bound, label in upper_bounds], last)


def band_order(label: Column, labels: Sequence[str]) -> Column:
    """Position of a band label in ``labels`` (for ordering by band)."""
    return first_match([(label == name, i) for i, name in enumerate(labels)], len(labels))
