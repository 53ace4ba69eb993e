"""Order-insensitive comparison of query results with reference results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(value, float_places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, float_places)
    if isinstance(value, decimal.Decimal):
        return round(float(value), float_places) if value != value.to_integral_value() \
            else int(value)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows, float_places: int = 6, skip: frozenset[int] = frozenset()):
    return Counter(tuple(_norm(v, float_places) for i, v in enumerate(r) if i not in skip)
                   for r in rows)


def diff(spark_rows, ref_rows, float_places: int = 6, skip: frozenset[int] = frozenset()):
    a = normalise(spark_rows, float_places, skip)
    b = normalise(ref_rows, float_places, skip)
    return a - b, b - a
