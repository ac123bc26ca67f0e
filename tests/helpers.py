"""Comparison helpers for test results."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(value, digits: int = 9):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits) + 0.0
    if isinstance(value, decimal.Decimal):
        return round(float(value), digits)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v, digits) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of(records, digits: int = 9) -> list[tuple]:
    return sorted((tuple(norm(v, digits) for v in r) for r in records), key=repr)


def assert_same_rows(actual, expected, digits: int = 9) -> None:
    a, e = rows_of(actual, digits), rows_of(expected, digits)
    if a != e:
        only_a = [r for r in a if r not in e][:5]
        only_e = [r for r in e if r not in a][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(e)} expected; only in result: {only_a}; only expected: {only_e}"
        )
