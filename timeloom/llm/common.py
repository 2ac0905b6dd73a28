"""Word handling shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(column: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(column, F.lit(""))


def word_count(column: Column) -> Column:
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def in_pieces(batches: Iterator[pa.RecordBatch], rows: int = 2000) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that a task's memory does not depend on the batch size."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def split_words(texts: pa.Array, lower: str = "ascii") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of a batch of texts: (offsets, codes, vocabulary).

    Text i holds the words vocabulary[codes[offsets[i]:offsets[i + 1]]]. Each distinct word of
    the batch stands once in the vocabulary, so per-word work is done once per distinct word.
    """
    texts = pc.fill_null(texts, "")
    texts = pc.ascii_lower(texts) if lower == "ascii" else pc.utf8_lower(texts)
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    bounds = np.asarray(parts.offsets, dtype=np.int64) - parts.offsets[0].as_py() if len(parts) else np.zeros(1, np.int64)
    filled = np.asarray(pc.not_equal(flat, ""))
    kept_before = np.concatenate([[0], np.cumsum(filled)])
    encoded = flat.filter(pa.array(filled)).dictionary_encode()
    vocabulary = np.asarray(encoded.dictionary.to_numpy(zero_copy_only=False), dtype=object)
    return kept_before[bounds], np.asarray(encoded.indices, dtype=np.int64), vocabulary


def hash_words(vocabulary: np.ndarray) -> np.ndarray:
    """Stable 64-bit hashes of words, the same in every process."""
    return pd.util.hash_array(vocabulary, categorize=False) if len(vocabulary) else np.empty(0, np.uint64)


def mix64(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (a bijection), so that their low and high bits look random."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
