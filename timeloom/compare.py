"""Order-insensitive comparison of result rows from Spark and from DuckDB."""

from __future__ import annotations

import datetime
import decimal
import math
from collections import Counter


def canonical(value):
    """A hashable, engine-neutral form of a value: structs and rows become tuples of their
    field values, arrays tuples, floats rounded to 9 places, dates ISO strings."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value)
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        return None if math.isnan(f) else round(f, 9)
    if isinstance(value, datetime.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    return value


def row_bag(rows) -> Counter:
    return Counter(canonical(r) for r in rows)


def differences(left_rows, right_rows, limit: int = 5) -> list[str]:
    """Rows present more often on one side than the other (empty when the bags are equal)."""
    left, right = row_bag(left_rows), row_bag(right_rows)
    out = []
    for row, n in (left - right).items():
        out.append(f"only spark x{n}: {row}")
        if len(out) >= limit:
            break
    for row, n in (right - left).items():
        out.append(f"only sql x{n}: {row}")
        if len(out) >= 2 * limit:
            break
    return out
