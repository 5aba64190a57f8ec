"""Byte-level BPE: encode texts to token ids, decode ids to bytes, and count tokens.

Long documents are cut into chunks that tasks pre-tokenise in parallel. Each chunk is scanned
some way past its end, into the next one. Where both scans see a token end between a word and
white space, they have found the same tokens from there on, whatever came before: the document
is cut there and its pieces are encoded apart. Where two scans never meet, the chunks stay
together, so the ids always equal those of the whole text.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.common import kept_in_worker, small_batches, stored

# How the rank files' vocabularies split text into pre-tokens.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"

DECODED = "doc_id long, ids array<int>, decoded binary"

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 10


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's content, which travels to the tasks with their code."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


def _encoding(ranks: bytes) -> tiktoken.Encoding:
    def make() -> tiktoken.Encoding:
        pairs = (line.split() for line in ranks.splitlines() if line)
        return tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
    return kept_in_worker(f"bpe-{hash(ranks)}", make)


def _int_lists(lists: list) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, lists)])
    flat = np.concatenate([np.asarray(x, np.int32) for x in lists]) if lists else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))


def _slices(batch: pa.RecordBatch, most_bytes: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """The batch in parts whose texts have about ``most_bytes``, to bound what their ids take."""
    step = max(1, int(batch.num_rows * most_bytes / max(most_bytes, batch.nbytes)))
    for start in range(0, batch.num_rows, step):
        yield batch.slice(start, step)


def _encoder(ranks: bytes, decoded: bool = False) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Replaces the last column, a text, by its ids, and if asked by the bytes decoded from them."""
    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for part in (part for batch in batches for part in _slices(batch)):
            ids = [encoding.encode_ordinary(t or "") for t in part.column(part.num_columns - 1).to_pylist()]
            found = {"ids": _int_lists(ids)}
            if decoded:
                found["decoded"] = pa.array(map(encoding.decode_bytes, ids), pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[:-1], *found.values()],
                                             names=[*part.schema.names[:-1], *found])
    return encode


def token_ends(text: str, start: int, stop: int) -> list[int]:
    """Ends of pre-tokens of ``text`` in (start, stop] between other characters and white space.

    No token holds white space after anything else, so a piece may end there without changing
    any token. The last pre-token may continue beyond the text and doesn't count.
    """
    ends = [m.end() for m in regex.finditer(SPLIT_PATTERN, text)][:-1]
    return [e for e in ends if start < e <= stop and text[e] in " \t\r\n" and not text[e - 1].isspace()]


def text_pieces(docs: DataFrame, chunk_chars: int = CHUNK_CHARS,
                overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """The pieces of each text: ``row``, ``doc_id``, ``piece`` (in order) and ``text``.

    Pieces concatenate to the text, and so do their tokens. ``row`` tells repeated ids apart.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            heads = [token_ends(t[:2 * overlap_chars], 0, overlap_chars) for t in texts]
            tails = [[e - chunk_chars for e in token_ends(t, chunk_chars, chunk_chars + overlap_chars)]
                     for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, _int_lists(heads), _int_lists(tails)],
                                             names=[*batch.schema.names, "head", "tail"])

    starts = F.sequence(F.lit(0), F.greatest(F.length("text") - 1, F.lit(0)), F.lit(chunk_chars))
    chunks = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
              .select("row", "doc_id", F.posexplode(starts).alias("chunk", "start"), "text")
              .select("row", "doc_id", "chunk",
                      F.substring("text", F.col("start") + 1, F.lit(chunk_chars + overlap_chars)).alias("text"))
              .repartition("row", "chunk")
              .mapInArrow(scan, "row long, doc_id long, chunk int, text string, "
                                "head array<int>, tail array<int>"))
    in_order = Window.partitionBy("row").orderBy("chunk")
    meet = F.array_min(F.array_intersect("head", F.lag("tail").over(in_order)))
    until = F.array_min(F.array_intersect("tail", F.lead("head").over(in_order)))
    cut = chunks.select("row", "doc_id", "chunk", "text", meet.alias("start"), until.alias("stop"))
    own = F.substring("text", F.coalesce("start", F.lit(0)) + 1,
                      F.lit(chunk_chars) + F.coalesce("stop", F.lit(0)) - F.coalesce("start", F.lit(0)))
    piece = F.count("start").over(in_order)
    return (cut.select("row", "doc_id", "chunk", piece.alias("piece"), own.alias("text"))
            .groupBy("row", "doc_id", "piece")
            .agg(F.array_sort(F.collect_list(F.struct("chunk", "text"))).alias("parts"))
            .select("row", "doc_id", "piece", F.array_join("parts.text", "").alias("text")))


def encode(docs: DataFrame, tokenizer_dir: str | None = None, chunk_chars: int = CHUNK_CHARS,
           overlap_chars: int = OVERLAP_CHARS, decoded: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` of every row of ``docs``; a null or empty text has no ids.

    With ``decoded``, the result is that of ``decode`` on it, in one pass through Python.
    """
    small_batches(docs.sparkSession)
    ranks = read_ranks(tokenizer_dir)
    encoder = _encoder(ranks)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    is_long = F.coalesce(F.length("text") > chunk_chars, F.lit(False))
    pieces = text_pieces(docs.where(is_long), chunk_chars, overlap_chars)
    long_ids = (pieces.repartition("row", "piece")
                .mapInArrow(encoder, "row long, doc_id long, piece long, ids array<int>")
                .groupBy("row", "doc_id")
                .agg(F.array_sort(F.collect_list(F.struct("piece", "ids"))).alias("parts"))
                .select("doc_id", F.flatten("parts.ids").alias("ids")))
    short = docs.where(~is_long)
    if decoded:
        return short.mapInArrow(_encoder(ranks, decoded=True), DECODED).unionByName(decode(long_ids, tokenizer_dir))
    return short.mapInArrow(encoder, "doc_id long, ids array<int>").unionByName(long_ids)


def decode(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``decoded``: the ids' bytes, concatenated."""
    ranks = read_ranks(tokenizer_dir)

    def join(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            texts = [encoding.decode_bytes(ids) for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(join, DECODED)


def token_lengths(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every row; a null or empty text has 0."""
    small_batches(docs.sparkSession)
    ranks = read_ranks(tokenizer_dir)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(ranks)
        for batch in batches:
            sizes = [len(encoding.encode_ordinary(t or "")) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())],
                                             names=["doc_id", "n_tokens"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_tokens long")


def length_histogram(lengths: DataFrame, block: int = 1024) -> DataFrame:
    """What every context limit keeps of a corpus, from its exact length histogram.

    One row per encoded length ``n_tokens`` that occurs: ``documents`` of just that length;
    ``documents_within`` and ``tokens_within`` up to it; ``documents_beyond`` and
    ``tokens_beyond``; ``share_within``, so the q-quantile is the first length with q or more;
    and ``tokens_truncated``, what is left of the corpus if documents end at that limit. For a
    limit L between two lengths, take the row before: its ``tokens_within`` plus L times its
    ``documents_beyond``. Lengths are summed in blocks, then the blocks, so no task sorts all.
    An empty corpus gives no rows.
    """
    counted = stored(lengths.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("documents")), "lengths")
    histogram = (counted.withColumn("tokens", F.col("n_tokens") * F.col("documents"))
                 .withColumn("block", F.floor(F.col("n_tokens") / block)))
    whole = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    blocks = (histogram.groupBy("block")
              .agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
              .select("block", F.coalesce(F.sum("d").over(whole), F.lit(0)).alias("later_documents"),
                      F.coalesce(F.sum("t").over(whole), F.lit(0)).alias("later_tokens"),
                      F.sum("d").over(Window.partitionBy()).alias("all_documents"),
                      F.sum("t").over(Window.partitionBy()).alias("all_tokens")))
    after = Window.partitionBy("block").orderBy("n_tokens").rowsBetween(1, Window.unboundedFollowing)
    beyond = histogram.join(blocks, "block").select(
        "n_tokens", "documents", "all_documents", "all_tokens",
        (F.coalesce(F.sum("documents").over(after), F.lit(0)) + F.col("later_documents")).alias("documents_beyond"),
        (F.coalesce(F.sum("tokens").over(after), F.lit(0)) + F.col("later_tokens")).alias("tokens_beyond"))
    within = F.col("all_documents") - F.col("documents_beyond")
    tokens_within = F.col("all_tokens") - F.col("tokens_beyond")
    return beyond.select(
        "n_tokens", "documents", within.alias("documents_within"), tokens_within.alias("tokens_within"),
        "documents_beyond", "tokens_beyond", (within / F.col("all_documents")).alias("share_within"),
        (tokens_within + F.col("n_tokens") * F.col("documents_beyond")).alias("tokens_truncated"))
