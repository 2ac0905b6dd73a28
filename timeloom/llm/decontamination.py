"""Find passages of benchmark items in documents, reworded ones included.

Latent semantic retrieval: a randomised singular value decomposition of TF-IDF passages, those
of all documents and the items themselves, gives each word of the benchmark a place in a small
space. Passages of every document are compared with every item there by their cosine, unless
their weight lies mostly in words that the benchmark lacks. These passages start at every 8th
word. Where a document shares a few successive words with an item, the passage that lines up with
the item is compared too, so that copies of short items are found wherever they start.
Candidates are confirmed word by word: by the longest common subsequence with the whole item,
and, unless it stands there nearly word for word, again with its answer, the last sentence.
"""

from __future__ import annotations

from collections.abc import Iterator
from difflib import SequenceMatcher
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timeloom.llm.common import hash_words, in_pieces, mix64, split_words
from timeloom.llm.toxicity import EDGES

#: Document frequencies are kept by word hash in this many slots.
SLOTS = 1 << 16
DIMENSIONS = 256
#: Of up to this many words, tasks keep a table of all pairs.
PAIRED = 6000
#: Words in a block; passages are runs of blocks.
BLOCK = 8
#: Longer items are searched in pieces of this many words.
LONGEST = 64
#: Items of up to SHORT words are lined up by 2 successive words, so that reworded ones are too; longer ones by 5.
SHORT = 16
#: Passages with this share of an item's words, or this many of them in a row, are copies even without its answer.
COPIED = 0.85
UNBROKEN = 13


class Item(NamedTuple):
    key: int
    words: np.ndarray  # hashes
    answer: int  # how many of the words, at the end, are the answer


def _hashed(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(offsets, word hashes), regardless of case and of signs at the ends of words."""
    offsets, codes, vocabulary = split_words(texts, lower="utf8")
    return offsets, mix64(hash_words(np.array([w.strip(EDGES) for w in vocabulary], dtype=object)))[codes]


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(SLOTS)).astype(np.int64)


def _shared_passages(rows: np.ndarray, starts: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """C basis, where C counts how often two words stand in one of the passages that begin at starts."""
    passage = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
    passage, rows = passage[rows >= 0], rows[rows >= 0]
    total = np.zeros(basis.shape)
    if len(rows):
        first = np.flatnonzero(np.diff(passage, prepend=-1))
        sums = np.add.reduceat(basis[rows], first)
        order = np.argsort(rows, kind="stable")
        begin = np.flatnonzero(np.diff(rows[order], prepend=-1))
        total[rows[order][begin]] = np.add.reduceat(sums[np.searchsorted(passage[first], passage[order])], begin)
    return total


def _count_pairs(pairs: np.ndarray, rows: np.ndarray, starts: np.ndarray) -> None:
    """Add to pairs, by row and later row, how often two words stand in one of the passages that begin at starts."""
    passage = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(rows))))
    passage, rows = passage[rows >= 0], rows[rows >= 0]
    at = np.arange(len(rows))
    for k in range(4 * BLOCK):
        at = at[:np.searchsorted(at, len(rows) - k)]
        at = at[passage[at] == passage[at + k]]
        # A word meets itself once and each other word from both sides.
        np.add.at(pairs.reshape(-1), rows[at] * len(pairs) + rows[at + k], pairs.dtype.type(2 if k else 1))


def corpus_counts(docs: DataFrame, words: np.ndarray, basis: np.ndarray, piece: int = 1 << 15) -> tuple[np.ndarray, np.ndarray]:
    """Over all documents: in how many each word slot occurs, and C basis for the counts C of how
    often two of the sorted words share a passage.

    The basis holds small whole numbers, so the sums are exact in any order. They are added up
    in pieces by many tasks; one total reaches the driver. Tasks count the pairs of up to
    PAIRED words first, which is faster, and multiply with the basis once.
    """
    paired = len(words) if len(words) <= PAIRED else 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shared, pairs = np.zeros(SLOTS), np.zeros(basis.shape), np.zeros((paired, paired), np.int32)
        for batch in in_pieces(batches, 200):
            offsets, hashes = _hashed(batch.column(1))
            slots = _slots(hashes)
            for s, e in zip(offsets[:-1], offsets[1:]):
                held[np.unique(slots[s:e])] += 1
            starts = np.concatenate([np.arange(s, e, 4 * BLOCK) for s, e in zip(offsets[:-1], offsets[1:])]).astype(np.int64)
            if paired:
                _count_pairs(pairs, _rows_of(words, hashes), starts)
            else:
                shared += _shared_passages(_rows_of(words, hashes), starts, basis)
        for at in range(0, paired, 512):
            strip = slice(at, at + 512)
            shared[strip] = (pairs[strip].astype(float) + pairs[:, strip].T) @ basis.astype(float) / 2
        total = np.concatenate([held, shared.ravel()])
        for at in range(0, len(total), piece):
            yield pa.record_batch([pa.array([at]), pa.array([total[at:at + piece].tobytes()])], ["at", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, part in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[at] = sums.get(at, 0) + np.frombuffer(part.as_buffer())
        for at, part in sums.items():
            yield pa.record_batch([pa.array([at]), pa.array([part.tobytes()])], ["at", "sums"])

    total = np.zeros(SLOTS + basis.size)
    for r in docs.mapInArrow(count, "at long, sums binary").repartition("at").mapInArrow(add, "at long, sums binary").collect():
        total[r["at"]:r["at"] + piece] = np.frombuffer(r["sums"])
    return total[:SLOTS], total[SLOTS:].reshape(basis.shape)


def _rows_of(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Row in words of each hash, or -1."""
    at = np.minimum(np.searchsorted(words, hashes), len(words) - 1)
    return np.where(words[at] == hashes, at, -1)


class Vocabulary(NamedTuple):
    words: np.ndarray  # sorted hashes of the benchmark's words
    idf: np.ndarray  # by slot, for all words

    def weigh(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row in words or -1, TF-IDF weight) of each word."""
        return _rows_of(self.words, hashes), self.idf[_slots(hashes)]


def first_basis(items: list[Item], words: np.ndarray) -> np.ndarray:
    """Random signs by word and dimension, larger for words that few items have."""
    held = np.bincount(np.concatenate([np.unique(_rows_of(words, i.words)) for i in items]), minlength=len(words))
    size = min(DIMENSIONS, len(words))
    signs = np.random.default_rng(7).integers(0, 2, (len(words), size)) * 2 - 1
    return (signs * (1 + np.log2(len(items) / held).round())[:, None]).astype(np.float32)


def latent_space(shared: np.ndarray, basis: np.ndarray, items: list[Item], vocabulary: Vocabulary) -> np.ndarray:
    """Place of each word of the vocabulary: leading right singular vectors of TF-IDF passages.

    The passages of all documents (shared, see `corpus_counts`) and the items weigh the same in sum.
    """
    starts = np.cumsum([0, *[len(i.words) for i in items[:-1]]])
    rows, _ = vocabulary.weigh(np.concatenate([i.words for i in items]))
    weights = vocabulary.idf[_slots(vocabulary.words)][:, None]
    parts = [weights * x for x in (shared, _shared_passages(rows, starts, basis))]
    return np.linalg.qr(sum(x / max(float(np.linalg.norm(x)), 1e-9) for x in parts))[0].astype(np.float32)


def common_subsequence(masks: dict[int, int], length: int, words: list[int]) -> int:
    """Length of the longest common subsequence of words and an item given as bit masks by word."""
    full = (1 << length) - 1
    row = full
    for w in words:
        if m := masks.get(w):
            u = row & m
            row = ((row + u) | (row - u)) & full
    return length - row.bit_count()


def _is_copy(item: list[int], words: list[int], share: float) -> bool:
    return share >= COPIED or SequenceMatcher(None, item, words, autojunk=False).find_longest_match().size >= UNBROKEN


def _items(benchmark: DataFrame) -> list[Item]:
    rows = benchmark.collect()
    found = []
    for key, text in rows:
        sentences = [x for x in (text or "").replace("\n", " ").replace("? ", ". ").split(". ") if x.strip()]
        offsets, words = _hashed(pa.array([text, sentences[-1] if sentences else ""], pa.string()))
        whole, answer = words[:offsets[1]], offsets[2] - offsets[1]
        pieces = -(-len(whole) // LONGEST)
        for piece in np.array_split(whole, pieces) if pieces else []:
            found.append(Item(key, piece, min(int(answer), len(piece))))
    return found


def find_benchmark(docs: DataFrame, key: str, text: str, benchmark: DataFrame, item_key: str, item_text: str,
                   cosine: float = 0.6, overlap: float = 0.7, answer_overlap: float = 0.6, block_items: int = 1000) -> DataFrame:
    """Documents that hold a benchmark item: (key, item, at, cosine, overlap), best place of each pair.

    overlap is the share of the item's words found in order near word `at`. Word counts and the
    latent space follow from all documents, and every passage of every document is searched. The
    benchmark is read in blocks of about `block_items`.
    Items and texts without words, nulls included, match nothing; rows that repeat a key are
    reported under it once.
    """
    docs = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    benchmark = benchmark.select(F.col(item_key).alias("item"), F.col(item_text).alias("text"))
    total = docs.count()
    kind = docs.schema["key"].dataType.simpleString()
    found = docs.sparkSession.createDataFrame([], f"key {kind}, item long, at long, cosine double, overlap double")
    blocks = max(1, -(-benchmark.count() // block_items))
    for b in range(blocks):
        items = _items(benchmark.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == b))
        if items:
            words = np.unique(np.concatenate([i.words for i in items]))
            basis = first_basis(items, words)
            held, shared = corpus_counts(docs, words, basis)
            vocabulary = Vocabulary(words, np.log((1 + total) / (1 + held)) ** 2)  # squared, so that rare words decide
            found = found.union(_search(docs, items, vocabulary, latent_space(shared, basis, items, vocabulary), cosine, overlap, answer_overlap))
    best = F.max(F.struct("overlap", "cosine", (-F.col("at")).alias("before")))
    return found.groupBy("key", "item").agg(best.alias("b")).select("key", "item", (-F.col("b.before")).alias("at"), "b.cosine", "b.overlap")


def _block_vectors(likely: dict[int, tuple], word_at: np.ndarray, rows: np.ndarray, weights: np.ndarray,
                   places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The blocks that likely passages consist of, and the place of each in the latent space."""
    blocks = np.unique(np.concatenate([(at + k)[at + k < last] for width, (at, last, _) in likely.items() for k in range(width)]))
    if not len(blocks):
        return blocks, np.empty((0, places.shape[1]), np.float32)
    lengths = word_at[blocks + 1] - word_at[blocks]
    first = np.cumsum(lengths) - lengths
    words = np.arange(lengths.sum()) + np.repeat(word_at[blocks] - first, lengths)
    weight = np.where(rows[words] >= 0, weights[words], 0).astype(np.float32)
    return blocks, np.add.reduceat(places[rows[words]] * weight[:, None], first)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of the `size` words from each word on."""
    n = max(0, len(hashes) - size + 1)
    total = hashes[:n]
    for k in range(1, size):
        total = mix64(total) + hashes[k:n + k]
    return total


def _seeds(items: list[Item]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """By size, the runs of words that line items up: (sorted hashes, item, place in the item)."""
    found: dict[int, list[tuple[np.ndarray, int]]] = {}
    for i, item in enumerate(items):
        size = 2 if len(item.words) <= SHORT else 5
        found.setdefault(size, []).append((_runs(item.words, size), i))
    seeds = {}
    for size, runs in found.items():
        known = np.concatenate([r for r, _ in runs])
        order = np.argsort(known)
        seeds[size] = (known[order], np.concatenate([np.full(len(r), i) for r, i in runs])[order],
                       np.concatenate([np.arange(len(r)) for r, _ in runs])[order])
    return seeds


def _lined_up(hashes: np.ndarray, offsets: np.ndarray, seeds: dict[int, tuple]) -> Iterator[tuple[int, np.ndarray]]:
    """(item, first words) of the passages that line up with an item by a run of its words."""
    for size, (known, item, place) in seeds.items():
        runs = _runs(hashes, size)
        if not len(known) or not len(runs):
            continue
        first = np.searchsorted(known, runs)
        at = np.flatnonzero(known[np.minimum(first, len(known) - 1)] == runs)
        n = np.searchsorted(known, runs[at], side="right") - first[at]
        seed = np.arange(n.sum()) + np.repeat(first[at] - (np.cumsum(n) - n), n)
        at = np.repeat(at, n)
        begin = np.maximum(at - place[seed], offsets[np.searchsorted(offsets, at, side="right") - 1])
        pairs = np.unique(item[seed] * len(hashes) + begin)
        owners, starts = np.unique(pairs // len(hashes), return_index=True)
        yield from zip(owners.tolist(), np.split(pairs % len(hashes), starts[1:]))


def _search(docs: DataFrame, items: list[Item], vocabulary: Vocabulary, places: np.ndarray, cosine: float, overlap: float,
            answer_overlap: float) -> DataFrame:
    by_blocks: dict[int, list[int]] = {}
    vectors = np.zeros((len(items), places.shape[1]), np.float32)
    masks: list[dict[int, int]] = []
    answers: list[dict[int, int]] = []
    for i, item in enumerate(items):
        rows, weights = vocabulary.weigh(item.words)
        v = weights @ places[rows]
        # The space holds only a part of an item's weight; an exact copy still has a cosine of 1.
        vectors[i] = v * np.linalg.norm(weights) / max(float(v @ v), 1e-9)
        by_blocks.setdefault(max(1, round(len(item.words) / BLOCK)), []).append(i)
        whole: dict[int, int] = {}
        for k, w in enumerate(item.words.tolist()):
            whole[w] = whole.get(w, 0) | 1 << k
        masks.append(whole)
        skip = len(item.words) - item.answer
        answers.append({w: m >> skip for w, m in whole.items() if m >> skip})
    seeds = _seeds(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likeness: dict[int, np.ndarray] = {}  # of each word of the vocabulary to an item
        for batch in in_pieces(batches, 1000):
            found = []
            offsets, hashes = _hashed(batch.column(1))

            def confirm(i: int, d: int, begin: int, end: int, near: float) -> None:
                item, begin = items[i], max(offsets[d], begin)
                words = hashes[begin:min(offsets[d + 1], end)].tolist()
                share = common_subsequence(masks[i], len(item.words), words) / len(item.words)
                if share >= overlap and (common_subsequence(answers[i], item.answer, words) >= answer_overlap * item.answer
                                         or _is_copy(item.words.tolist(), words, share)):
                    found.append((d, item.key, int(begin - offsets[d]), float(near), share))

            starts = np.concatenate([np.arange(s, e, BLOCK) for s, e in zip(offsets[:-1], offsets[1:])]).astype(np.int64)
            if len(starts):
                rows, weights = vocabulary.weigh(hashes)
                energy = weights * weights
                sums = [np.concatenate([[0.0], np.cumsum(np.add.reduceat(x, starts))]) for x in (energy, np.where(rows >= 0, energy, 0.0))]
                document = np.searchsorted(offsets, starts, side="right") - 1
                end_of_document = np.searchsorted(document, document, side="right")
                word_at = np.append(starts, len(hashes))
                likely = {}
                for width in by_blocks:
                    last = np.minimum(np.arange(len(starts)) + width, end_of_document)
                    norm2, inside = (x[last] - x[:-1] for x in sums)
                    at = np.flatnonzero((inside >= cosine * cosine * norm2) & (inside > 0))
                    likely[width] = at, last[at], np.sqrt(norm2[at])
                blocks, vector = _block_vectors(likely, word_at, rows, weights, places)
                for width, (at, last, norm) in likely.items():
                    own = by_blocks[width]
                    passage = np.zeros((len(at), places.shape[1]), np.float32)
                    for k in range(width):
                        inner = at + k < last
                        passage[inner] += vector[np.searchsorted(blocks, at[inner] + k)]
                    near = passage @ vectors[own].T / norm[:, None]
                    for j, i in zip(*np.nonzero(near >= cosine)):
                        begin = max(offsets[document[at[j]]], starts[at[j]] - BLOCK)
                        confirm(own[i], document[at[j]], begin, begin + len(items[own[i]].words) + 3 * BLOCK, near[j, i])
                for i, begins in _lined_up(hashes, offsets, seeds):
                    length = len(items[i].words)
                    if i not in likeness:
                        likeness[i] = places @ vectors[i]
                    d = np.searchsorted(offsets, begins, side="right") - 1
                    words = begins[:, None] + np.arange(length)
                    inside = words < offsets[d + 1][:, None]
                    words = np.minimum(words, len(hashes) - 1)
                    weight = np.where(inside, weights[words], 0)
                    near = np.where(rows[words] >= 0, weight * likeness[i][rows[words]], 0).sum(1) / np.maximum(np.linalg.norm(weight, axis=1), 1e-9)
                    # Rare words of a missing answer can outweigh all others, so equal words count whatever the cosine.
                    same = ((hashes[words] == items[i].words) & inside).mean(1)
                    for j in np.flatnonzero((near >= cosine) | (same >= overlap)):
                        confirm(i, d[j], begins[j] - length // 4, begins[j] + length + length // 4, near[j])
            columns = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(columns[0], pa.int64())), *[pa.array(c, t) for c, t in zip(columns[1:], (pa.int64(), pa.int64(), pa.float64(), pa.float64()))]],
                names=["key", "item", "at", "cosine", "overlap"])

    return docs.mapInArrow(run, f"key {docs.schema['key'].dataType.simpleString()}, item long, at long, cosine double, overlap double")
