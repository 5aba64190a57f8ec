"""Spelling variants: words one edit away from a far more frequent word.

The vocabulary is searched with bit-sliced position indexes: for each position and letter, a bitset
of the words that have the letter there. A search goes through a word's letters once and keeps four
bitsets, each updated for 64 words at a time: the words equal so far, and those that differ so far
by one replaced, one added or one missing letter. The last two compare shifted positions.

Words within one edit agree on their first half or on the rest, so only words with an equal half
meet in an index: once by their first halves, and, without the pairs found there, by the rest. Many
words with one half are split into blocks that meet in pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.common import small_batches, stored, utf8

MIN_LETTERS = 7
MIN_COUNT = 2
FORM_RATIO = 10
# One in so many words of a document loses a letter, so that there are slips to find.
SLIP_ONE_IN = 31
HELD_WORDS = 200_000
# Words an index is meant for, and the most it takes; more words with one half are split.
INDEX_WORDS, BLOCK = 1000, 4096

_LETTERS = re.compile(f"[A-Za-zÀ-ÿ]{{{MIN_LETTERS},}}")


def with_slip(doc_id: int | None, word: str) -> str:
    """``word``, without one of its letters in one case of ``SLIP_ONE_IN`` that the document decides."""
    mark = crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
    if mark % SLIP_ONE_IN:
        return word
    at = mark % len(word)
    return word[:at] + word[at + 1:]


def word_counts(docs: DataFrame, slips: bool = False) -> DataFrame:
    """``word`` and ``n`` of all words of Latin letters with at least ``MIN_LETTERS``; A-Z are lower-cased.

    With ``slips``, letters are first dropped as in ``with_slip``.
    """
    small_batches(docs.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())],
                                              names=["word", "n"])

        found = Counter()
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), utf8(batch), strict=True):
                words = _LETTERS.findall(text.lower().decode())
                if slips:
                    for word, n in Counter(words).items():
                        found[with_slip(doc_id, word)] += n
                else:
                    found.update(words)
                if len(found) > HELD_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "word string, n long")
            .where(F.length("word") >= MIN_LETTERS).groupBy("word").agg(F.sum("n").alias("n")))


def _letters(words: list[bytes]) -> np.ndarray:
    """Words of one length as rows of Latin-1 letters."""
    return np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)


class PositionIndex:
    """Bitsets over words of ``size`` and ``size + 1`` letters by position and letter."""

    def __init__(self, words: list[bytes], size: int):
        lengths = np.array([len(w) for w in words])
        self.size, self.width = size, -(-len(words) // 64) * 64
        self.shorter, self.longer = (self._bits(lengths == n) for n in (size, size + 1))
        self.letters = _letters([w.ljust(size + 1, b"\0") for w in words])

    def _bits(self, marks: np.ndarray) -> np.ndarray:
        padded = np.zeros((*marks.shape[:-1], self.width), bool)
        padded[..., :marks.shape[-1]] = marks
        return np.packbits(padded, axis=-1, bitorder="little").view("<u8")

    def at(self, position: int) -> np.ndarray:
        """One bitset for each letter: the words that have it at ``position``."""
        if position > self.size:
            return np.zeros((256, self.width // 64), np.uint64)
        return self._bits(self.letters[:, position] == np.arange(256, dtype=np.uint8)[:, None])

    def near(self, queries: np.ndarray, by_first_half: bool) -> np.ndarray:
        """A bitset for each query, of the words exactly one edit away.

        Of these it has the words that share the query's first half, or only those that don't.
        """
        n, length = queries.shape
        equal = np.full((n, self.width // 64), ~np.uint64(0))
        replaced, added, missing = np.zeros_like(equal), equal, np.zeros_like(equal)
        before, here = np.zeros((256, self.width // 64), np.uint64), self.at(0)
        for i in range(length):
            after, letter = self.at(i + 1), queries[:, i]
            same = here[letter]
            replaced = replaced & same | equal & ~same
            missing = missing & before[letter] | equal
            equal = equal & same
            added = added & after[letter] | equal
            before, here = here, after
            if i + 1 == self.size // 2:
                half = equal
        # Longer words find others of their length in the indexes for that size.
        found = replaced & self.shorter | added & self.longer if length == self.size else missing & self.shorter
        return found & half if by_first_half else found & ~half


def _near_words(group: pa.Table) -> pa.Table:
    """For each asking word of a group: how many words are near, and the most frequent of them."""
    group = group.sort_by([("n", "descending"), ("word", "ascending")])
    words = [w.encode("latin-1") for w in group.column("word").to_pylist()]
    asks, held = (group.column(c).to_numpy() for c in ("asks", "held"))
    size, by_first_half = group.column("size")[0].as_py(), group.column("first_half")[0].as_py()
    places = np.flatnonzero(held)
    rows, counts, best = [], [], []
    if len(places):
        index = PositionIndex([words[k] for k in places], size)
        for length in (size, size + 1):
            own = np.array([k for k in np.flatnonzero(asks) if len(words[k]) == length], np.int64)
            for some in np.array_split(own, -(-len(own) // 1024)) if len(own) else ():
                near = index.near(_letters([words[k] for k in some]), by_first_half)
                hit = near.any(axis=1)
                near, some = near[hit], some[hit]
                block = (near != 0).argmax(axis=1)
                bits = near[np.arange(len(near)), block]
                lowest = np.bitwise_count((bits & (~bits + np.uint64(1))) - np.uint64(1))
                rows.append(some)
                counts.append(np.bitwise_count(near).sum(axis=1, dtype=np.int64))
                best.append(places[64 * block + lowest])
    none = [np.zeros(0, np.int64)]
    rows, best = np.concatenate(rows or none), np.concatenate(best or none)
    return pa.table({"word": group.column("word").take(pa.array(rows)), "n_near": np.concatenate(counts or none),
                     "form": group.column("word").take(pa.array(best)), "form_n": group.column("n").take(pa.array(best))})


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n_near``, ``form`` and ``form_n`` of every word with others one edit away.

    ``vocabulary`` has distinct ``word`` of at least two Latin-1 letters, and ``n``. ``form`` is the
    near word of largest ``n``, the first in code-point order on a tie.
    """
    # A word meets words of its own length and longer ones, and as a longer one those of one less.
    length = F.length("word")
    roles = vocabulary.select("word", "n", F.explode(F.array(length, length - 1)).alias("size")).withColumn(
        "half", F.floor(F.col("size") / 2).cast("int"))
    halves = (roles.select("word", "n", "size", F.lit(True).alias("first_half"), F.expr("left(word, half)").alias("key"))
              .unionByName(roles.select("word", "n", "size", F.lit(False).alias("first_half"),
                                        F.expr("right(word, size - half)").alias("key"))))
    sizes = roles.groupBy("size").agg(F.ceil(F.count(F.lit(1)) / INDEX_WORDS).alias("indexes"))
    placed = stored(halves.join(sizes, "size").select(
        "word", "n", "size", "first_half", F.pmod(F.xxhash64("key"), F.col("indexes")).alias("index")), "word-halves")

    key = ["size", "first_half", "index"]
    blocks = placed.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    every = F.sequence(F.lit(0), F.col("blocks") - 1)

    def pair(i: F.Column, j: F.Column, asks: F.Column, held: F.Column) -> F.Column:
        return F.struct(i.alias("i"), j.alias("j"), asks.alias("asks"), held.alias("held"))

    pairs = F.concat(F.transform(every, lambda k: pair(own, k, F.lit(True), k == own)),
                     F.transform(F.filter(every, lambda k: k != own), lambda k: pair(k, own, F.lit(False), F.lit(True))))
    found = (placed.join(blocks, key).select("word", "n", *key, F.explode(pairs).alias("p"))
             .select("word", "n", *key, "p.*").groupBy(*key, "i", "j")
             .applyInArrow(_near_words, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")))


def spelling_groups(counts: DataFrame, ratio: int = FORM_RATIO, min_count: int = MIN_COUNT) -> DataFrame:
    """Groups the words of ``counts`` (``word``, ``n``) that occur ``min_count`` times, by what they misspell.

    ``form`` is the most frequent word one edit away if it occurs ``ratio`` times as often, with
    its ``form_n``; ``root`` is where the forms of forms lead, the word itself if it has none.
    ``n_near`` counts all words one edit away. Null words are left out.
    """
    vocabulary = stored(counts.where("word is not null").where(F.col("n") >= min_count).select("word", "n"), "vocabulary")
    is_form = F.col("form_n") >= ratio * F.col("n")
    groups = stored(vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", F.when(is_form, F.col("form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("form_n")).alias("form_n")), "word-forms")
    # Each step doubles how many forms are followed. Counts rise tenfold from form to form, so few are needed.
    roots = groups.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = moved.drop("moved")
        if moved.where("moved").isEmpty():
            break
    return groups.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
