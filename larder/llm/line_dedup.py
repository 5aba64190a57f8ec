"""Line dedup that can be taken back: exact line references behind sharded cuckoo filters.

An index has two tables. ``references`` holds one row per document and distinct line in it, so
how many documents hold a line, and which is the first, is always exact. ``filters`` holds one
row per shard of line keys with cuckoo filters of the keys that two or more documents hold.
The filters are small and answer "certainly not repeated" for most lines; only the rest are
looked up in the references.

Adding documents puts the keys that become repeated into the filters. Deleting documents takes
out the keys that no longer are, and a line whose first document went stays in the next one.

A line's key is a 128-bit hash of the line without white space at its ends and with A-Z
lower-cased. Lines under ``MIN_CHARS`` code points have no key and always stay.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import every
from larder.llm.common import free_name, small_batches, stored, utf8

MIN_CHARS = 10
SHARD_KEYS = 500_000
# Keys held by so many documents are few (all references / HOT_DOCUMENTS) and known to repeat.
HOT_DOCUMENTS = 2_000

_KEY = ["high", "low"]


# --- cuckoo filters ---

SLOTS = 4
MAX_KICKS = 500


def _fingerprints(high: np.ndarray) -> np.ndarray:
    """16 bits of a key that its bucket doesn't depend on; 0 stands for an empty slot."""
    return np.maximum((high.view(np.uint64) >> np.uint64(48)).astype(np.uint16), 1)


def _other(bucket: np.ndarray, fingerprint: np.ndarray, buckets: int) -> np.ndarray:
    return bucket ^ ((fingerprint.astype(np.int64) * 0x5BD1E995) & (buckets - 1))


def add_keys(filters: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """Filters (tables of buckets by slots) that hold the new keys as well.

    All pending fingerprints are placed in rounds, one per bucket and round; one without a free
    slot in either bucket displaces another. What finds no place starts a further filter.
    """
    filters = [f.copy() for f in filters]
    prints = _fingerprints(high)
    while len(prints):
        if filters and np.count_nonzero(filters[-1]) + len(prints) <= 0.9 * filters[-1].size:
            filter_ = filters[-1]
        else:
            size = 1 << max(4, int(np.ceil(np.log2(len(prints) / (0.8 * SLOTS)))))
            filters.append(filter_ := np.zeros((size, SLOTS), np.uint16))
        at, waiting = low & (len(filter_) - 1), prints
        for kick in range(MAX_KICKS):
            if not len(waiting):
                break
            if kick % 2 == 0:  # prefer the bucket of the two with room
                full = (filter_[at] != 0).all(axis=1)
                at = np.where(full, _other(at, waiting, len(filter_)), at)
            buckets, turn = np.unique(at, return_index=True)
            free = filter_[buckets] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), kick // 2 % SLOTS)
            displaced = filter_[buckets, slot]
            filter_[buckets, slot] = waiting[turn]
            moved = displaced != 0
            others = np.ones(len(at), bool)
            others[turn] = False
            at = np.concatenate([at[others], _other(buckets, displaced, len(filter_))[moved]])
            waiting = np.concatenate([waiting[others], displaced[moved]])
        # The bucket of a homeless fingerprint is known only up to its pair, which is enough.
        prints, low = waiting, at
        if len(prints):
            filters.append(np.zeros((len(filter_), SLOTS), np.uint16))
    return filters


def _places(filter_: np.ndarray, high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    prints = _fingerprints(high)
    first = low & (len(filter_) - 1)
    return prints, first, _other(first, prints, len(filter_))


def may_hold(filters: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filters: never false for one that is."""
    found = np.zeros(len(high), bool)
    for filter_ in filters:
        prints, first, second = _places(filter_, high, low)
        found |= ((filter_[first] == prints[:, None]) | (filter_[second] == prints[:, None])).any(axis=1)
    return found


def remove_keys(filters: list[np.ndarray], high: np.ndarray, low: np.ndarray) -> list[np.ndarray]:
    """Filters without the given keys, all of which must have been added before.

    Sure to leave all other keys only in a single filter: of several, an earlier one may hold
    another key with the same fingerprint, which is then taken for the given one.
    """
    filters = [f.copy() for f in filters]
    for k in range(len(high)):
        key = slice(k, k + 1)
        for filter_ in filters:
            prints, first, second = _places(filter_, high[key], low[key])
            hit = next(((b, s) for b in (first[0], second[0]) for s in range(SLOTS)
                        if filter_[b, s] == prints[0]), None)
            if hit:
                filter_[hit] = 0
                break
    return filters


def _to_bytes(filters: list[np.ndarray]) -> list[bytes]:
    return [f.astype("<u2").tobytes() for f in filters if f.any()]


def _from_bytes(data: Iterable[bytes] | None) -> list[np.ndarray]:
    return [np.frombuffer(d, "<u2").reshape(-1, SLOTS) for d in (data if data is not None else ())]


# --- the index ---


def line_key(line: bytes) -> bytes | None:
    """The 16-byte key of a line, or None if it is too short to have one."""
    line = line.strip().lower()
    if len(line) < MIN_CHARS or len(line) < 4 * MIN_CHARS and len(line.decode()) < MIN_CHARS:
        return None
    return xxhash.xxh3_128_digest(line)


def line_references(docs: DataFrame) -> DataFrame:
    """``high``, ``low`` (the key's halves) and ``doc_id``, once per document and distinct key.

    Rows without a ``doc_id`` or text have none.
    """
    small_batches(docs.sparkSession)
    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [{k for k in map(line_key, text.split(b"\n")) if k} for text in utf8(batch)]
            halves = np.frombuffer(b"".join(k for own in found for k in own), "<i8").reshape(-1, 2)
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(own) for own in found])
            yield pa.RecordBatch.from_arrays([pa.array(halves[:, 0]), pa.array(halves[:, 1]), pa.array(ids)],
                                             names=[*_KEY, "doc_id"])

    return (docs.select(F.col("doc_id").cast("long"), "text").where(F.col("doc_id").isNotNull())
            .mapInArrow(keys, "high long, low long, doc_id long"))


def reference_counts(references: DataFrame) -> DataFrame:
    """The keys that two or more documents hold: how many do, and the smallest ``doc_id``.

    Counted before and after the shuffle, so a line in a third of all documents is no burden.
    """
    return (references.groupBy(*_KEY)
            .agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first_doc"),
                 F.max("doc_id").alias("last_doc"))
            .where(F.col("first_doc") < F.col("last_doc")).drop("last_doc"))


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("low"), F.lit(shards)).cast("int").alias("shard")


@dataclass(frozen=True)
class LineIndex:
    """References, the repeated keys among them, and filters of those keys by shard."""

    references: DataFrame
    repeated: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def build(cls, docs: DataFrame, shards: int | None = None) -> LineIndex:
        """An index of ``docs``. Its shards, if not given, hold about ``SHARD_KEYS`` lines each."""
        references = stored(line_references(docs), "line-references")
        shards = shards or 1 + references.count() // SHARD_KEYS
        repeated = stored(reference_counts(references), "repeated-lines")
        empty = docs.sparkSession.createDataFrame([], "shard int, filters array<binary>")
        return cls(references, repeated, _changed(empty, repeated, None, shards), shards)

    def _with(self, references: DataFrame) -> LineIndex:
        references = stored(references, "line-references")
        repeated = stored(reference_counts(references), "repeated-lines")
        new = repeated.join(self.repeated, _KEY, "left_anti")
        gone = self.repeated.join(repeated, _KEY, "left_anti")
        # Which of several filters holds a key isn't known, so such shards are filled anew.
        several = self.filters.where(F.size("filters") > 1).select("shard")
        anew = stored(gone.select(_shard(self.shards)).distinct().join(several, "shard"), "refilled-shards")

        def keys(found: DataFrame, how: str) -> DataFrame:
            return found.select(_shard(self.shards), *_KEY).join(anew, "shard", how).select(*_KEY)

        filters = _changed(self.filters.join(anew, "shard", "left_anti"),
                           keys(new, "left_anti").unionByName(keys(repeated, "left_semi")),
                           keys(gone, "left_anti"), self.shards)
        return LineIndex(references, repeated, filters, self.shards)

    def insert(self, docs: DataFrame) -> LineIndex:
        """An index that holds ``docs`` too; their ids must be new."""
        return self._with(self.references.unionByName(line_references(docs)))

    def delete(self, doc_ids: DataFrame) -> LineIndex:
        """An index without the documents whose ``doc_id`` is in ``doc_ids``."""
        return self._with(self.references.join(doc_ids.select("doc_id"), "doc_id", "left_anti")
                          .select(*_KEY, "doc_id"))

    def dropped_lines(self, references: DataFrame | None = None) -> DataFrame:
        """``doc_id`` and ``lines``: the keys that the document must lose, as 16 bytes each.

        A repeated line stays in the document with the smallest ``doc_id`` that holds it.
        """
        references = self.references if references is None else references
        hot = F.broadcast(self.repeated.where(F.col("documents") >= self._hot_documents()))
        known = references.join(hot, _KEY, "left")
        others = known.where(F.col("first_doc").isNull()).select(_shard(self.shards), *_KEY, "doc_id")
        maybe = others.groupBy("shard").cogroup(self.filters.groupBy("shard")).applyInPandas(
            _possibly_repeated, "high long, low long, doc_id long")
        exact = maybe.join(self.repeated, _KEY).unionByName(known.where(F.col("first_doc").isNotNull()))
        return (exact.where(F.col("doc_id") != F.col("first_doc")).groupBy("doc_id")
                .agg(F.collect_list(F.struct(*_KEY)).alias("lines")))

    def _hot_documents(self) -> int:
        """So many documents with one line make it hot: at most a million lines can be."""
        return max(HOT_DOCUMENTS, self.references.count() // 1_000_000)


def _possibly_repeated(lines: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if not len(lines) or not len(filters):
        return lines[[*_KEY, "doc_id"]].iloc[:0]
    hit = may_hold(_from_bytes(filters["filters"].iloc[0]), lines["high"].to_numpy(), lines["low"].to_numpy())
    return lines.loc[hit, [*_KEY, "doc_id"]]


def _changed(filters: DataFrame, new: DataFrame, gone: DataFrame | None, shards: int) -> DataFrame:
    """The filters after some keys became repeated and others ceased to be."""
    changes = new.select(_shard(shards), *_KEY, F.lit(True).alias("is_new"))
    if gone is not None:
        changes = changes.unionByName(gone.select(_shard(shards), *_KEY, F.lit(False).alias("is_new")))

    def change(before: pd.DataFrame, keys: pd.DataFrame) -> pd.DataFrame:
        tables = _from_bytes(before["filters"].iloc[0] if len(before) else None)
        if len(keys):
            shard, added = int(keys["shard"].iloc[0]), keys["is_new"].to_numpy(bool)
            high, low = keys["high"].to_numpy(), keys["low"].to_numpy()
            tables = remove_keys(tables, high[~added], low[~added])
            tables = add_keys(tables, high[added], low[added])
        else:
            shard = int(before["shard"].iloc[0])
        return pd.DataFrame({"shard": [shard], "filters": [_to_bytes(tables)]})

    return stored(filters.groupBy("shard").cogroup(changes.groupBy("shard"))
                  .applyInPandas(change, "shard int, filters array<binary>"), "line-filters")


def without_repeated_lines(docs: DataFrame, index: LineIndex | None = None, counted: bool = True) -> DataFrame:
    """``docs`` with ``text`` cut down to the lines that stay, ``n_lines`` before and ``n_dropped``.

    A null text counts as one empty line and comes back empty. Input columns of the two added names
    are replaced; if not ``counted``, none are added and all input columns stay. Rows without a ``doc_id`` keep all lines; rows that repeat a
    ``doc_id`` are one document and lose the same lines.
    """
    added = ("n_lines", "n_dropped") if counted else ()
    kept, lines = every(docs, *added), free_name(docs, "dropped_lines")
    columns = [c for c in docs.columns if c not in added]
    index = index or LineIndex.build(docs)
    dropped = index.dropped_lines().withColumnRenamed("lines", lines)
    joined = docs.select(*kept).join(dropped, "doc_id", "left")

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes, lost = [], [], []
            drop_lists = batch.column(len(columns))
            ends = np.cumsum([0, *(n or 0 for n in drop_lists.value_lengths().to_pylist())])
            pairs = drop_lists.flatten()
            halves = np.stack([pairs.field(k).to_numpy() for k in range(2)], axis=1).astype("<i8")
            for row, text in enumerate(utf8(batch)):
                lines = text.split(b"\n")
                sizes.append(len(lines))
                if ends[row + 1] > ends[row]:
                    keys = {h.tobytes() for h in halves[ends[row]:ends[row + 1]]}
                    lines = [line for line in lines if line_key(line) not in keys]
                    text = b"\n".join(lines)
                lost.append(sizes[-1] - len(lines))
                texts.append(text)
            own = [pa.array(texts, pa.binary()).cast(pa.string()) if name == "text" else batch.column(k)
                   for k, name in enumerate(columns)]
            counts = [pa.array(sizes, pa.int64()), pa.array(lost, pa.int64())][:len(added)]
            yield pa.RecordBatch.from_arrays([*own, *counts], names=[*columns, *added])

    schema = docs.select(*kept, *(F.lit(0).cast("long").alias(c) for c in added)).schema
    for field in schema:
        field.nullable = True
    return joined.select(*kept, lines).mapInArrow(cut, schema)
