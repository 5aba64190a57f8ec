"""Benchmark decontamination: find test items in training texts with BM25 and block-max WAND.

Spark splits the test items into words and counts in how many items each word occurs, so a word's
weight is the same however the items are searched. The items' shares of these weights make an
inverted index by length class: a long item needs long passages, which shorter ones shouldn't pay for.

Every text is cut into overlapping passages that hold each item of the class whole, and every
passage is a query that retrieves all items it matches well. Scores are BM25 shares: 1 means that
the passage has all of an item's words. Retrieval is exact: a passage skips a block of items only if
the block's best shares of its words add up to less than the threshold. A retrieved item counts if
both its question (all but its last sentence) and its answer (the last sentence) are found word for word
in a window of about its own length. Items of a few words must occur as one whole sequence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import small_batches, stored, utf8

K1, B = 1.2, 0.75
BLOCK_ITEMS = 4
# Words of all items that are searched in one pass over the texts: some 100,000 usual items.
INDEX_WORDS = 4_000_000
# Words by which passages advance, if their items are no longer.
PASSAGE_WORDS = 256

_MARKS = b".,;:!?\"'()[]*#$%&|"
HITS = "doc_id long, item_id long, score double, question_share double, answer_share double"


@dataclass(frozen=True)
class Limits:
    """When a text contains an item. Items under ``exact_below`` words must be there word for word."""

    min_score: float = 0.6
    min_question: float = 0.6
    min_answer: float = 0.6
    exact_below: int = 8
    shingle_words: int = 4
    stride: int = 64


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words without punctuation."""
    text = text.lower() if text.isascii() else text.decode().lower().encode()
    return text.translate(None, _MARKS).split()


def split_item(text: bytes) -> tuple[list[bytes], int]:
    """An item's words, and how many of them come before its last sentence."""
    sentences = [s for s in map(words_of, re.split(rb"(?<=[.!?])\s+|\n", text)) if s]
    words = [w for sentence in sentences for w in sentence]
    return words, len(words) - len(sentences[-1]) if sentences else 0


def _shingles(numbers: np.ndarray, n: int) -> np.ndarray:
    """64-bit codes of all sequences of ``n`` words; words are known by number, unknown ones by -1."""
    found = np.zeros(max(0, len(numbers) - n + 1), np.uint64)
    for k in range(n if len(found) else 0):
        found = (found ^ (found >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + numbers[k:k + len(found)].astype(np.uint64) + np.uint64(2)
    return found


def _ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


class ItemIndex:
    """Items of similar length: their words with shares, and by word the best share in each block."""

    def __init__(self, items: list[tuple[int, np.ndarray, int]], weights: np.ndarray, mean: float, limits: Limits):
        """``items`` have an id, their words by number, and the number of words before the answer."""
        self.ids = [item[0] for item in items]
        self.lengths = [len(item[1]) for item in items]
        self.longest = max(self.lengths)
        self.parts, words, shares = [], [], []
        for _, numbers, n in items:
            size = len(numbers) if len(numbers) < limits.exact_below else limits.shingle_words
            every, question = _shingles(numbers, size), _shingles(numbers[:n], size)
            self.parts.append((size, question, np.setdiff1d(every, question)))
            own, times = np.unique(numbers, return_counts=True)
            scores = weights[own] * times * (K1 + 1) / (times + K1 * (1 - B + B * len(numbers) / mean))
            words.append(own)
            shares.append(scores / scores.sum())
        self.starts = np.cumsum([0, *map(len, words)])
        self.words, self.shares = np.concatenate(words), np.concatenate(shares)
        blocks = np.repeat(np.arange(len(items)) // BLOCK_ITEMS, np.diff(self.starts))
        order = np.lexsort((blocks, self.words))
        by_word, blocks = self.words[order], blocks[order]
        first = np.flatnonzero(np.diff(by_word, prepend=-1) | np.diff(blocks, prepend=-1))
        self.blocks, self.best = blocks[first], np.maximum.reduceat(self.shares[order], first)
        self.postings = np.searchsorted(by_word[first], np.arange(len(weights) + 1))

    def search(self, known: np.ndarray, threshold: float) -> np.ndarray:
        """Places of all items that a passage with the distinct words ``known`` matches well enough."""
        threshold -= 1e-6
        at = _ranges(self.postings[known], self.postings[known + 1])
        reach = np.bincount(self.blocks[at], self.best[at])
        places = (np.flatnonzero(reach >= threshold)[:, None] * BLOCK_ITEMS + np.arange(BLOCK_ITEMS)).ravel()
        places = places[places < len(self.ids)]
        return places[self.scores(places, known) >= threshold]

    def scores(self, places: np.ndarray, known: np.ndarray) -> np.ndarray:
        at = _ranges(self.starts[places], self.starts[places + 1])
        owners = np.repeat(np.arange(len(places)), self.starts[places + 1] - self.starts[places])
        return np.bincount(owners, self.shares[at] * np.isin(self.words[at], known), minlength=len(places))

    def find(self, numbers: np.ndarray, limits: Limits) -> Iterator[tuple[int, float, float, float]]:
        """(item id, score, question share, answer share) of the items in a text, from its best window."""
        step = max(PASSAGE_WORDS, self.longest)
        best: dict[int, tuple[float, float, float]] = {}
        for start in range(0, len(numbers), step):
            passage = numbers[start:start + step + self.longest]
            known = np.unique(passage)
            for place in self.search(known[known >= 0], limits.min_score):
                for score, *shares in self._windows(passage, place, limits):
                    best[place] = max(best.get(place, (0.0, 0.0, 0.0)), (score, *shares))
        return ((self.ids[place], *values) for place, values in best.items())

    def _windows(self, passage: np.ndarray, place: int, limits: Limits) -> Iterator[tuple[float, float, float]]:
        size, *parts = self.parts[place]
        length = self.lengths[place] + limits.stride

        def shares(window: np.ndarray) -> list[float] | None:
            found = _shingles(window, size)
            both = [float(np.isin(part, found).mean()) if len(part) else 1.0 for part in parts]
            return both if both[0] >= limits.min_question and both[1] >= limits.min_answer else None

        if shares(passage):
            for start in range(0, max(1, len(passage) - self.lengths[place] + 1), limits.stride):
                window = passage[start:start + length]
                both, score = shares(window), self.scores(np.array([place]), window)[0]
                if both and score >= limits.min_score - 1e-6:
                    yield float(score), *both


@dataclass(frozen=True)
class Items:
    """Indexes by length class, and the words they know in the order of their numbers."""

    words: list[bytes]
    indexes: list[ItemIndex]

    @classmethod
    def of(cls, items: list[tuple[int, list[bytes], int]], counts: dict[bytes, int], n: int, mean: float, limits: Limits) -> Items:
        """``counts`` says in how many of all ``n`` items a word occurs, and ``mean`` is their mean length."""
        numbers = {w: k for k, w in enumerate(sorted(counts))}
        held = np.array([counts[w] for w in numbers], float)
        weights = np.log(1 + (n - held + 0.5) / (held + 0.5))
        classes: dict[int, list] = {}
        for item_id, words, before in items:
            if words:
                classes.setdefault(max(6, len(words).bit_length()), []).append(
                    (item_id, np.array([numbers[w] for w in words], np.int64), before))
        return cls(list(numbers), [ItemIndex(classes[c], weights, mean, limits) for c in sorted(classes)])

    def finder(self, limits: Limits):
        """A function from a text to the items in it."""
        numbers = {w: k for k, w in enumerate(self.words)}

        def find(text: bytes) -> list[tuple[int, float, float, float]]:
            words = words_of(text)
            known = np.fromiter(map(numbers.get, words, repeat(-1)), np.int64, len(words))
            return sorted(hit for index in self.indexes for hit in index.find(known, limits))
        return find


def _split_items(items: DataFrame) -> DataFrame:
    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(map(split_item, utf8(batch)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id"), pa.array([f[0] for f in found], pa.list_(pa.binary())),
                 pa.array([f[1] for f in found], pa.int64())], names=["item_id", "words", "before"])

    known = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null")
    return (known.groupBy("item_id").agg(F.max("text").alias("text"))
            .mapInArrow(split, "item_id long, words array<binary>, before long"))


def _indexed(items: DataFrame, limits: Limits, index_words: int) -> Iterator[Items]:
    """All items in as few parts as hold ``index_words`` words each, weighted over all items."""
    split = stored(_split_items(items), "item-words")
    counts = stored(split.select(F.explode(F.array_distinct("words")).alias("word")).groupBy("word")
                    .agg(F.count(F.lit(1)).alias("n")), "item-word-counts")
    n, words = split.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("words")), F.lit(0))).first()
    parts = max(1, -(-words // index_words))
    for part in range(parts):
        own = split.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part)
        held = counts.join(own.select(F.explode("words").alias("word")), "word", "left_semi")
        rows = own.orderBy("item_id").toArrow().to_pylist()
        yield Items.of([(r["item_id"], r["words"], r["before"]) for r in rows],
                       {bytes(r.word): r.n for r in held.toLocalIterator()}, n, words / max(1, n), limits)


def contaminated(docs: DataFrame, items: DataFrame, limits: Limits = Limits(),
                 index_words: int = INDEX_WORDS) -> DataFrame:
    """One row of ``HITS`` for each document and test item that it contains.

    A repeated ``item_id`` counts once, with its greatest text; items without id, text or words are
    left out. Texts that are null or empty contain nothing. Repeated document rows are each
    searched. Texts are read once for each ``index_words`` words of all items.
    """
    small_batches(docs.sparkSession)

    def search(part: Items):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = part.finder(limits)
            for batch in batches:
                rows = [(doc_id, *hit) for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch), strict=True)
                        for hit in find(text)]
                types = [pa.int64()] * 2 + [pa.float64()] * 3
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, types, strict=True)],
                    names=[c.split()[0] for c in HITS.split(", ")])
        return run

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = [docs.mapInArrow(search(part), HITS) for part in _indexed(items, limits, index_words)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def without_items(docs: DataFrame, items: DataFrame, limits: Limits = Limits(),
                  index_words: int = INDEX_WORDS) -> DataFrame:
    """The documents that contain none of the test items, with all their columns."""
    small_batches(docs.sparkSession)

    def select(part: Items):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            find = part.finder(limits)
            for batch in batches:
                yield batch.filter(pa.array([not find(t) for t in utf8(batch)], pa.bool_()))
        return run

    for part in _indexed(items, limits, index_words):
        docs = docs.mapInArrow(select(part), docs.schema)
    return docs
