"""Folding of text for searches that ignore case and accents."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf


@cache
def _marks() -> dict[int, None]:
    """All nonspacing marks, to be deleted."""
    return {c: None for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c)) == "Mn"}


def fold_text(text: str) -> str:
    """text decomposed canonically, without nonspacing marks, in lower case.

    Letters without such a decomposition, like ø or ß, stay themselves. The Greek final sigma
    counts as any other, for upper case does not tell them apart.
    """
    return unicodedata.normalize("NFD", text).translate(_marks()).lower().replace("ς", "σ")


def folded(column: Column) -> Column:
    """`fold_text` of a text column. Spark has no canonical decomposition, so Arrow batches go through Python."""
    @pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        return texts.map(fold_text, na_action="ignore")

    return fold(column)
