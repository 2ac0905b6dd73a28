"""Array helpers: the canonical genre order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cmp_nulls_last(a: Column, b: Column, descending: bool = False) -> Column:
    """-1/0/1 comparison with NULLs after every value, optionally descending for values."""
    lt, gt = (F.lit(1), F.lit(-1)) if descending else (F.lit(-1), F.lit(1))
    return (
        F.when(a.isNull() & b.isNull(), F.lit(0))
        .when(a.isNull(), F.lit(1))
        .when(b.isNull(), F.lit(-1))
        .when(a < b, lt)
        .when(a > b, gt)
        .otherwise(F.lit(0))
    )


def genre_order_comparator(x: Column, y: Column) -> Column:
    """Votes descending, then name, then genre id ascending; NULLs last at each level.

    Elements equal on all three fields are equal as elements too, so the order is total.
    """
    by_votes = _cmp_nulls_last(x["votes"], y["votes"], descending=True)
    by_name = _cmp_nulls_last(x["name"], y["name"])
    by_id = _cmp_nulls_last(x["mbid"], y["mbid"])
    return (
        F.when(by_votes != 0, by_votes)
        .when(by_name != 0, by_name)
        .otherwise(by_id)
    )


def sort_genres(col: Column | str) -> Column:
    """Sort an array<struct<mbid,name,votes>> into the canonical genre order, keeping every element."""
    c = F.col(col) if isinstance(col, str) else col
    return F.array_sort(c, genre_order_comparator)
