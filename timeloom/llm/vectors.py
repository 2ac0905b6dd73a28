"""Columns and task code shared by the operators on embedding vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite_vector(vector: Column) -> Column:
    """True for a vector that is not null or empty and holds finite numbers only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a float64 matrix."""
    flat = np.asarray(column.flatten(), dtype=np.float64)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def sum_over_rows(rows: DataFrame, vector: str, part: Callable[[np.ndarray], np.ndarray], dtype: str = "double") -> np.ndarray:
    """Sum of part(block) over all blocks of rows, part giving a small array of fixed size.

    Each task adds up its own blocks; Spark adds the tasks' sums, entry by entry. Only the
    final array reaches the driver.
    """
    def task_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = part(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["entry", "value"])

    sums = rows.select(vector).mapInArrow(task_sums, f"entry long, value {dtype}").groupBy("entry").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(sums.collect(), key=lambda r: r["entry"])])
