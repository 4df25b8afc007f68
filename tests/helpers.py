from __future__ import annotations

import datetime
import math


def norm(value):
    """Comparable form of a cell: floats rounded, NaN as a marker, times as text."""
    if isinstance(value, float):
        return "nan" if math.isnan(value) else round(value, 6)
    if isinstance(value, datetime.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in records), key=repr)
