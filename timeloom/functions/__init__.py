"""Column functions shared by the operators (all JVM-side expressions, no Python UDFs)."""

from timeloom.functions.dates import in_window, strict_year
from timeloom.functions.arrays import genre_order_comparator, sort_genres

__all__ = ["strict_year", "in_window", "sort_genres", "genre_order_comparator"]
