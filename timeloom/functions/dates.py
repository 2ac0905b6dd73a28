"""Reading years out of partial date strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strict_year(col: Column | str) -> Column:
    """Year of a partial date: the first four characters when all are ASCII digits, else NULL.

    '1980-05' -> 1980, '0742' -> 742, '????-01' -> NULL, ' 1999' -> NULL, '' -> NULL.
    A plain cast would accept ' 199' or '+199', so the four digits are matched first.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike("^[0-9]{4}"), F.substring(c, 1, 4).cast("int"))


def in_window(year: Column, lo: int, hi: int) -> Column:
    """Null-safe test that a year lies in the closed window [lo, hi]; NULL years are outside."""
    return F.coalesce(year.between(F.lit(lo), F.lit(hi)), F.lit(False))
