"""Token ids in files of 64-bit words: Simple-8b coding.

Each word holds a selector in its top 4 bits and, in the other 60, as many ids as fit when all
get the width that the selector names. An id too wide for its neighbours escapes into a word of
its own. One file row is a block of whole documents in ``doc_id`` order, with the offsets of
the documents in the block, so that a reader decodes a block with a few vector operations.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.common import kept_in_worker, small_batches

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
# Ids per word, by selector. Their width is 60 bits divided by the count.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS
BLOCK_IDS = 1 << 18
FILE_SCHEMA = "part int, block int, doc_ids array<long>, ends array<long>, words binary"


def pack(ids: np.ndarray) -> bytes:
    """Ids below 2**60 as little-endian words; the last word is filled up with zeros."""
    n = len(ids)
    if not n:
        return b""
    padded = np.concatenate([ids.astype(np.uint64), np.zeros(COUNTS[0], np.uint64)])
    bits = np.frexp(padded.astype(np.float64))[1].astype(np.uint8)
    # The widest of the next 1, 2, 4, ... ids gives, by overlap, that of any count of ids.
    widest = [bits]
    while 2 ** len(widest) <= COUNTS[0]:
        half = 2 ** (len(widest) - 1)
        widest.append(np.maximum(widest[-1][:-half], widest[-1][half:]))
    # Where one count fits, all smaller ones do: the best selector is the number of misfits.
    best = np.zeros(n, np.uint8)
    for count, width in zip(COUNTS[:-1].tolist(), WIDTHS[:-1], strict=True):
        power = count.bit_length() - 1
        rest = count - 2 ** power
        best += np.maximum(widest[power][:n], widest[power][rest:rest + n]) > width
    steps, starts, at = COUNTS[best].tolist(), [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    first = np.array(starts)
    chosen = best[first]
    words = chosen.astype(np.uint64) << np.uint64(60)
    for k in np.unique(chosen):
        rows = np.flatnonzero(chosen == k)
        shifts = np.arange(COUNTS[k], dtype=np.uint64) * np.uint64(WIDTHS[k])
        fields = padded[first[rows][:, None] + np.arange(COUNTS[k])] << shifts
        words[rows] |= np.bitwise_or.reduce(fields, axis=1)
    return words.astype("<u8").tobytes()


def unpack(data: bytes, n: int) -> np.ndarray:
    """The first ``n`` ids of packed words."""
    words = np.frombuffer(data, "<u8")
    chosen = (words >> np.uint64(60)).astype(np.int64)
    ends = np.cumsum(COUNTS[chosen]) if len(words) else np.zeros(0, np.int64)
    out = np.zeros(int(ends[-1]) if len(words) else 0, np.uint64)
    for k in np.unique(chosen):
        rows = np.flatnonzero(chosen == k)
        shifts = np.arange(COUNTS[k], dtype=np.uint64) * np.uint64(WIDTHS[k])
        fields = (words[rows][:, None] >> shifts) & np.uint64((1 << int(WIDTHS[k])) - 1)
        out[(ends[rows] - COUNTS[k])[:, None] + np.arange(COUNTS[k])] = fields
    return out[:n]


class WordEncoder:
    """Encodes with a vocabulary that never joins tokens across white space.

    So a text's ids are its words' ids in a row, and each distinct word is encoded once. The
    memory for words is emptied once it holds over ``most_words``. Texts with separate accents are
    encoded whole.
    """

    # Lower-case letters that need no normalisation. A run of them is one piece for the merges.
    LETTERS = "a-zß-öø-ÿ"
    PLAIN = re.compile(f"[{LETTERS}]+")
    # Accents written as characters of their own: some join upper-case letters only.
    ACCENTS = "[\u0300-\u036f]"

    def __init__(self, vocabulary: str, most_words: int = 1_000_000) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self.merges = self.tokenizer.model
        # The vocabulary spells bytes as characters.
        self.spelling = {k: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(k))[0][0]
                         for k in range(256) if self.PLAIN.fullmatch(chr(k))}
        self.most_words = most_words
        self._forget()

    def _forget(self) -> None:
        """Word k of ``rows`` has the ids from ``starts[k]`` to ``starts[k + 1]``."""
        self.rows, self.ids, self.starts = {}, np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        """Encode new words; those of plain letters skip all steps before the merges."""
        found = [[t.id for t in self.merges.tokenize(w.translate(self.spelling))] if self.PLAIN.fullmatch(w)
                 else self.tokenizer.encode(w, add_special_tokens=False).ids for w in words]
        self.rows.update(zip(words, range(len(self.rows), len(self.rows) + len(words)), strict=True))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in found], dtype=np.int64)])
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; a null text has none."""
        whole = pc.fill_null(pc.match_substring_regex(texts, self.ACCENTS), False)
        found = self._encode_words(pc.if_else(whole, "", texts))
        for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            found[k] = np.array(self.tokenizer.encode(texts[k].as_py(), add_special_tokens=False).ids, np.uint32)
        return found

    def _encode_words(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self.rows) > self.most_words:
            self._forget()
        # A-Z are lower-cased first, as the vocabulary does: that makes fewer distinct words.
        lower = pc.ascii_lower(pc.fill_null(texts, ""))
        # No token crosses from a letter to a mark either.
        parted = pc.replace_substring_regex(lower, f"([{self.LETTERS}])([.,;:!?)*#$%&|])", r"\1 \2")
        split = pc.split_pattern(pc.replace_substring(parted, "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        self._learn([w for w in words if w not in self.rows])
        row = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))[coded.indices.to_numpy()]
        sizes = self.starts[row + 1] - self.starts[row]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[row] - ends[:-1], sizes) + np.arange(ends[-1])]
        return np.split(ids, ends[np.cumsum(split.value_lengths().to_numpy())])[:-1]


def write_packed(docs: DataFrame, path: str, tokenizer_dir: str | None = None) -> None:
    """Encode every text, append ``END_ID``, and write blocks in ascending ``doc_id`` order.

    A null text is empty; a null ``doc_id`` comes first; repeated rows are all written.
    """
    small_batches(docs.sparkSession)
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_in_worker(f"words-{hash(vocabulary)}", lambda: WordEncoder(vocabulary))
        part, block, keys, ids, size = TaskContext.get().partitionId(), 0, [], [], 0

        def row() -> pa.RecordBatch:
            ends = np.cumsum([len(x) for x in ids])
            return pa.RecordBatch.from_pylist(
                [{"part": part, "block": block, "doc_ids": keys, "ends": ends.tolist(),
                  "words": pack(np.concatenate(ids))}],
                pa.schema([("part", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                           ("ends", pa.list_(pa.int64())), ("words", pa.binary())]))

        for batch in batches:
            for key, found in zip(batch.column("doc_id").to_pylist(), encoder.encode(batch.column("text")), strict=True):
                keys.append(key)
                ids.append(np.append(found, np.uint32(END_ID)))
                size += len(ids[-1])
                if size >= BLOCK_IDS:
                    yield row()
                    block, keys, ids, size = block + 1, [], [], 0
        if keys:
            yield row()

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Ranges come from the ids alone; a range sort would read all texts twice to find them.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.approxQuantile("doc_id", [k / parts for k in range(1, parts)], 0.1 / parts)
    part = F.size(F.filter(F.array(*map(F.lit, sorted(set(bounds)))), lambda b: b < F.col("doc_id")))
    (docs.repartitionById(parts, F.when(F.col("doc_id").isNull(), 0).otherwise(part).cast("int"))
     .sortWithinPartitions("doc_id").mapInArrow(blocks, FILE_SCHEMA).write.parquet(path))


def read_packed(spark: SparkSession, path: str, as_bytes: bool = False) -> DataFrame:
    """``part``, ``block``, ``offset`` (ids before it in its block), ``doc_id`` and ``ids`` of
    every document in packed files.

    With ``as_bytes``, ids are one binary value of little-endian 32-bit integers instead of an array.
    """
    def documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                part, block, keys, ends, words = (c[row].as_py() for c in batch.columns)
                flat, starts = unpack(words, ends[-1]).astype("<i4"), np.array([0, *ends], np.int32)
                if as_bytes:
                    ids = pa.Array.from_buffers(pa.binary(), len(keys), [None, pa.py_buffer(4 * starts), pa.py_buffer(flat)])
                else:
                    ids = pa.ListArray.from_arrays(pa.array(starts), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part] * len(keys), pa.int32()), pa.array([block] * len(keys), pa.int32()),
                     pa.array(starts[:-1], pa.int64()), pa.array(keys, pa.int64()), ids],
                    names=["part", "block", "offset", "doc_id", "ids"])

    ids_type = "binary" if as_bytes else "array<int>"
    return (spark.read.schema(FILE_SCHEMA).parquet(path)
            .mapInArrow(documents, f"part int, block int, offset long, doc_id long, ids {ids_type}"))


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``block`` and ``block_start``: the ids in all blocks before that one.

    Only one size per file meets in one task.
    """
    sizes = (spark.read.schema(FILE_SCHEMA).parquet(path)
             .select("part", "block", F.element_at("ends", -1).alias("n")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (sizes.groupBy("part").agg(F.sum("n").alias("n"))
             .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("file_start")))
    before = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    return (sizes.select("part", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
            .join(files, "part")
            .select("part", "block", (F.col("file_start") + F.col("earlier")).alias("block_start")))
