"""N-gram Jaccard join: which documents share at least 80 % of their 5-word shingles.

Documents with equal shingle sets become one. The rest are partitioned into groups of similar
documents, and a document is compared only with groups that may hold a partner:

1. Each set gets 160 min-hashes in 40 bands of 4. Two sets at the threshold agree on some band
   except once in 10^9; such sets are tied if a 128-bit sketch finds them similar too: first each
   set with the first of its band, then those that differ from it with all others of the band.
   Tied sets form a family.
2. A family is partitioned into groups of bounded size, sets with equal min-hashes together. Each
   group is compared at once, along with a few sets of the whole family, its hubs: what is close
   to a hub is thereby linked across all groups.
3. The token-group matrix stores, for every token (shingle) of a family, the groups whose token
   union holds it. Summed over a document's tokens it gives the most that the document can share
   with any member of each group. Only groups where that is enough, and that are not linked with
   the document already, are opened and compared with it exactly.

Links found there are joined into components. Sets are compared pair by pair only inside a
task; the links of a group leave it as a spanning forest, so no row exists per pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import every
from larder.llm.common import small_batches, stored, utf8
from larder.llm.components import connected_components

SHINGLE_WORDS = 5
PERCENT = 80
BANDS, ROWS = 40, 4
# Agreeing sketch bits of two sets, from 64 (nothing in common) to 128 (equal): at 0.45.
SIMILAR_BITS = 93
# Sets of a mixed band that a task compares at once with as many others.
BLOCK = 1000
# Sets in a group, the shingles for each of them on average, and the hubs of a family.
GROUP, SET_SHINGLES, HUBS = 500, 1000, 16

_RANDOM = np.random.default_rng(7)
_XOR = _RANDOM.integers(0, 2 ** 32, BANDS * ROWS, np.uint32)
_TIMES = _RANDOM.integers(0, 2 ** 31, BANDS * ROWS, np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles.

    A text of fewer than 5 words has one shingle, the whole sequence; one without words, none.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(words) < SHINGLE_WORDS:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))], np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = len(words) - SHINGLE_WORDS + 1
    mixed = hashes[:n].copy()
    for k in range(1, SHINGLE_WORDS):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ (mixed >> np.uint64(32)))


def min_hashes(tokens: np.ndarray) -> np.ndarray:
    """160 min-hashes of a set of at least one token."""
    low = (tokens >> np.uint64(32)).astype(np.uint32)[:, None]
    parts = [((low[k:k + 512] ^ _XOR) * _TIMES).min(axis=0) for k in range(0, len(low), 512)]
    return np.min(parts, axis=0)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``set_high`` and ``set_low`` (the set's 128-bit hash),
    ``bands``, and ``bits_high`` and ``bits_low`` (one bit per min-hash) of every document."""
    small_batches(docs.sparkSession)
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, bands, bits = [], [], [], []
            for text in utf8(batch):
                tokens = shingles(text)
                sizes.append(len(tokens))
                ids.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                lows = min_hashes(tokens) if len(tokens) else np.zeros(BANDS * ROWS, np.uint32)
                bands.append([xxhash.xxh3_64_intdigest(lows[k:k + ROWS].tobytes(), seed=k)
                              for k in range(0, BANDS * ROWS, ROWS)])
                bits.append(np.packbits(lows[:128] >> np.uint32(16) & np.uint32(1)).tobytes())
            halves, sketch_halves = (np.frombuffer(b"".join(x), "<i8").reshape(-1, 2) for x in (ids, bits))
            flat = np.array(bands, np.uint64).view(np.int64).reshape(-1)
            ends = np.arange(0, len(flat) + 1, BANDS, dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.array(halves[:, k]) for k in (0, 1)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                 *(pa.array(sketch_halves[:, k]) for k in (0, 1))],
                names=["doc_id", "n_shingles", "set_high", "set_low", "bands", "bits_high", "bits_low"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>, "
                "bits_high long, bits_low long")


def _sketch_ties(ids: np.ndarray, high: np.ndarray, low: np.ndarray) -> list[tuple[int, int]]:
    """Ties that connect all sets with similar sketches: at most one per set, not one per pair."""
    ties, left = [], np.arange(len(ids))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            k = reached.pop()
            near = np.bitwise_count(high[left] ^ high[k]) + np.bitwise_count(low[left] ^ low[k]) <= 128 - SIMILAR_BITS
            if near.any():
                ties += [(a, int(ids[k])) for a in ids[left[near]].tolist()]
                reached += left[near].tolist()
                left = left[~near]
    return ties


def _ties_in_bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = batch.column("members")
        ends = np.cumsum([0, *members.value_lengths().to_pylist()])
        ids, high, low = (c.to_numpy() for c in members.flatten().flatten())
        high, low = high.view(np.uint64), low.view(np.uint64)
        ties = {t for a, b in zip(ends[:-1], ends[1:], strict=True) for t in _sketch_ties(ids[a:b], high[a:b], low[a:b])}
        yield pa.RecordBatch.from_arrays([pa.array([t[k] for t in ties], pa.int64()) for k in (0, 1)], names=["a", "b"])


def _similar_groups(sets: DataFrame) -> DataFrame:
    """``doc_id`` and ``family`` of the sets that have a similar one."""
    buckets = sets.select("doc_id", F.explode("bands").alias("band"))
    firsts = (buckets.groupBy("band").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").drop("last"))
    bits = sets.select("doc_id", "bits_high", "bits_low")
    other = bits.select(F.col("doc_id").alias("first"), F.col("bits_high").alias("h"), F.col("bits_low").alias("l"))
    differing = (F.bit_count(F.col("bits_high").bitwiseXOR(F.col("h")))
                 + F.bit_count(F.col("bits_low").bitwiseXOR(F.col("l"))))
    members = stored(buckets.join(firsts, "band").join(bits, "doc_id").join(other, "first")
                     .select("band", "doc_id", "first", "bits_high", "bits_low",
                             (differing <= 128 - SIMILAR_BITS).alias("tied")), "band-members")
    ties = members.where("tied and doc_id != first").select(F.col("doc_id").alias("a"), F.col("first").alias("b"))

    # Sets unlike their band's first meet every set of the band, block by block.
    def blocks(n: Column) -> Column:
        return F.ceil(n / BLOCK).cast("int")

    sizes = stored(members.groupBy("band").agg(blocks(F.count(F.lit(1))).alias("blocks"), F.count(F.lit(1)).alias("n"),
                                               blocks(F.count_if(~F.col("tied"))).alias("unlike_blocks"))
                   .where("n > 2 and unlike_blocks > 0").drop("n"), "mixed-bands")
    mixed = members.join(sizes, "band")

    def own(n: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    member = F.struct("doc_id", "bits_high", "bits_low").alias("member")
    met = (mixed.select("band", own("blocks").alias("i"), every("unlike_blocks").alias("j"), member)
           .unionByName(mixed.where("not tied").select("band", every("blocks").alias("i"), own("unlike_blocks").alias("j"), member))
           .groupBy("band", "i", "j").agg(F.collect_list("member").alias("members")))
    ties = ties.unionByName(met.select("members").mapInArrow(_ties_in_bands, "a long, b long"))
    return (connected_components(ties)
            .select(F.col("node").alias("doc_id"), F.col("component").alias("family")))


def linked(sets: list[np.ndarray], percent: int = PERCENT) -> np.ndarray:
    """For each set, the smallest index that it reaches by links within the list."""
    n = len(sets)
    root = np.arange(n)
    sizes = np.array([len(s) for s in sets])
    tokens, columns, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owners = np.repeat(np.arange(n), sizes)
    shared = times[columns] > 1
    # What a set shares with the union of all others bounds what it shares with any of them.
    bound = np.bincount(owners[shared], minlength=n)
    opened = np.flatnonzero(100 * bound >= percent * sizes)
    if len(opened) < 2:
        return root
    place = np.full(n, -1)
    place[opened] = np.arange(len(opened))
    use = shared & (place[owners] >= 0)
    rows, (_, columns) = place[owners[use]], np.unique(columns[use], return_inverse=True)
    overlap = np.zeros((len(opened), len(opened)), np.float32)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    for start in range(0, int(columns[-1]) + 1, 4096):
        a, b = np.searchsorted(columns, [start, start + 4096])
        part = np.zeros((len(opened), 4096), np.float32)
        part[rows[a:b], columns[a:b] - start] = 1
        overlap += part @ part.T
    own = sizes[opened]
    links = 100 * overlap.astype(np.int64) >= percent * (own[:, None] + own - overlap.astype(np.int64))
    todo = np.ones(len(opened), bool)
    for seed in range(len(opened)):
        if todo[seed]:
            reached = frontier = np.arange(len(opened)) == seed
            while frontier.any():
                frontier = links[frontier].any(axis=0) & ~reached
                reached = reached | frontier
            todo &= ~reached
            root[opened[reached]] = opened[seed]
    return root


def _linked_in_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("doc_id")
    ids = rows["doc_id"].to_numpy()
    root = linked([np.asarray(s).view(np.uint64) for s in rows["tokens"]])
    moved = root != np.arange(len(root))
    return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})


def _parts(size: int) -> Column:
    """How many parts of ``size`` sets the rows need; long sets count several times."""
    return F.ceil(F.greatest(F.count(F.lit(1)), F.sum("n_shingles") / SET_SHINGLES) / size).cast("int")


def _part(parts: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(parts)).cast("int")


def _partitioned(families: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``family``, ``group_no`` from 0, the family's number of ``groups``, and ``hub``."""
    known = families.join(sets.select("doc_id", "n_shingles", F.col("bands")[0].alias("band")), "doc_id")
    whole = known.groupBy("family").agg(_parts(size).alias("shelves"), F.count(F.lit(1)).alias("n"))
    shelved = stored(known.join(whole, "family")
                     .withColumn("shelf", F.pmod("band", F.col("shelves")).cast("int")), "family-shelves")
    # A shelf holds equal min-hashes; one with too many sets is split.
    shelves = shelved.groupBy("family", "shelf").agg(_parts(size).alias("parts"))
    family = Window.partitionBy("family")
    shelves = shelves.select(
        "family", "shelf", "parts", F.sum("parts").over(family).cast("int").alias("groups"),
        (F.sum("parts").over(family.orderBy("shelf")) - F.col("parts")).cast("int").alias("start"))
    return shelved.join(shelves, ["family", "shelf"]).select(
        "doc_id", "family", (F.col("start") + _part("parts")).alias("group_no"), "groups",
        (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < HUBS).alias("hub"))


def token_groups(members: DataFrame) -> DataFrame:
    """The token-group matrix: ``family``, ``token``, ``chunk`` and ``holders``, the groups whose
    token union holds the token, as one bit for each of the chunk's 64 groups."""
    return (members.select("family", "group_no", F.explode("tokens").alias("token"))
            .groupBy("family", "token", F.expr("group_no div 64").alias("chunk"))
            .agg(F.bit_or(F.expr("shiftleft(1L, group_no % 64)")).alias("holders")))


def _sums_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every document, how many of its tokens each later group's union holds."""
    for batch in batches:
        rows, groups, shared = [], [], []
        for row, found in enumerate(batch.column("found")):
            held = found.values.to_numpy(zero_copy_only=False)
            sums = np.array([np.count_nonzero(held >> k & 1) for k in range(64)])
            hit = np.flatnonzero(sums)
            rows += [row] * len(hit)
            groups += hit.tolist()
            shared += sums[hit].tolist()
        chunk = batch.column("chunk").to_numpy()[rows] if rows else np.zeros(0, np.int64)
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "family", "n", "component")),
             pa.array(64 * chunk + np.array(groups, np.int64), pa.int64()), pa.array(shared, pa.int64())],
            names=["doc_id", "family", "n", "component", "group_no", "shared"])


def opened_groups(members: DataFrame, matrix: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``family`` and ``group_no`` of the later groups that may hold a new link of a document.

    A link needs ``percent`` of the union in common. The document's overlap with a group's token
    union and the group's set sizes bound that for all members at once.
    """
    held = (members.select("doc_id", "family", "group_no", "component", F.size("tokens").cast("long").alias("n"),
                           F.explode("tokens").alias("token"))
            .join(matrix, ["family", "token"])
            # A pair of groups is searched from the earlier one.
            .withColumn("later", F.expr("CASE WHEN chunk > group_no div 64 THEN holders WHEN chunk = group_no div 64 "
                                        "THEN holders & shiftleft(-2L, group_no % 64) ELSE 0L END"))
            .where("later != 0"))
    sums = (held.groupBy("doc_id", "family", "n", "component", "chunk").agg(F.collect_list("later").alias("found"))
            .mapInArrow(_sums_by_group, "doc_id long, family long, n long, component long, group_no long, shared long"))
    size = F.size("tokens").cast("long")
    groups = members.groupBy("family", "group_no").agg(
        F.min(size).alias("smallest"), F.max(size).alias("largest"),
        F.min("component").alias("low"), F.max("component").alias("high"))
    possible = (F.lit(100 + percent) * F.col("shared") >= percent * (F.col("n") + F.col("smallest"))) & (
        100 * F.col("shared") >= percent * F.col("n")) & (100 * F.col("largest") >= percent * F.col("n")) & (
        percent * F.col("smallest") <= 100 * F.col("n"))
    linked_already = (F.col("low") == F.col("component")) & (F.col("high") == F.col("component"))
    return (sums.join(groups, ["family", "group_no"]).where(possible & ~linked_already)
            .select("doc_id", "family", F.col("group_no").cast("int").alias("group_no")))


def _likely(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` with a ``doc_id`` in ``ids``, and a few others.

    Keeps texts without a partner out of the shuffle. The ids are marked in a table of 2^20
    words of 64 bits, small enough to broadcast at any size; a fuller table lets more others by.
    """
    docs, ids = (df.withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 26))) for df in (docs, ids))
    words = (ids.groupBy(F.expr("place div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS int))")).alias("marks")))
    return (docs.join(F.broadcast(words), F.expr("place div 64 = word"))
            .where("getbit(marks, cast(place % 64 AS int)) = 1").drop("place", "word", "marks"))


def _links(docs: DataFrame, families: DataFrame, sets: DataFrame, size: int) -> DataFrame:
    """``node`` and ``component`` of all sets that are linked with another."""
    def tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shingles(text).view(np.int64) for text in utf8(batch)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in columns), pa.array(found, pa.list_(pa.int64()))], names=[*columns, "tokens"])

    columns = ["doc_id", "family", "group_no", "groups", "hub"]
    texts = _likely(docs.select(F.col("doc_id").cast("long"), "text"), families)
    members = stored(texts.join(_partitioned(families, sets, size), "doc_id")
                     .select(*columns, "text")
                     .mapInArrow(tokens, "doc_id long, family long, group_no int, groups int, hub boolean, tokens array<long>"),
                     "group-members")
    compared = ["doc_id", "family", "group_no", "tokens"]
    hubs = (members.where("hub and groups > 1").withColumnRenamed("group_no", "own")
            .withColumn("group_no", F.explode(F.sequence(F.lit(0), F.col("groups") - 1))).where("group_no != own"))
    near = connected_components(
        members.select(*compared).unionByName(hubs.select(*compared))
        .groupBy("family", "group_no").applyInPandas(_linked_in_group, "a long, b long"))

    several = stored(members.where("groups > 1").join(near.withColumnRenamed("node", "doc_id"), "doc_id", "left")
                     .select(*compared, F.coalesce("component", "doc_id").alias("component")), "searched-groups")
    opened = stored(opened_groups(several, stored(token_groups(several), "token-groups")), "opened-groups")
    # Many documents may open one group: each part of them meets the whole group.
    sizes = (opened.join(sets.select("doc_id", "n_shingles"), "doc_id").groupBy("family", "group_no")
             .agg(_parts(size).alias("parts")))
    queries = (opened.join(sizes, ["family", "group_no"]).withColumn("part", _part("parts"))
               .join(several.select("doc_id", "tokens"), "doc_id"))
    held = (several.join(sizes, ["family", "group_no"])
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    across = (queries.select(*compared, "part").unionByName(held.select(*compared, "part"))
              .groupBy("family", "group_no", "part").applyInPandas(_linked_in_group, "a long, b long"))
    return connected_components(near.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(across))


def near_duplicates(docs: DataFrame, group_size: int = GROUP) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the own one included. A
    document without words is linked with nothing. Rows that repeat a ``doc_id`` count as one
    document if their texts are equal; rows without one have no component. ``group_size`` is
    the number of sets in a group; it changes the cost, not the result.
    """
    found = stored(sketches(docs), "sketches")
    with_words = found.where("n_shingles > 0 and doc_id is not null")
    key = ["set_high", "set_low"]
    first = with_words.groupBy(*key).agg(F.min("doc_id").alias("first"))
    sets = stored(with_words.join(first, key).where(F.col("doc_id") == F.col("first")).drop("first")
                  .dropDuplicates(key), "distinct-sets")
    families = stored(_similar_groups(sets), "families")
    components = _links(docs, families, sets, group_size).withColumnRenamed("node", "first")
    classes = first.join(components, "first", "left").select(
        *key, F.coalesce("component", "first").alias("component"))
    return (found.join(classes, key, "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
                    .alias("component_id")))


def one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` all stay; rows that repeat one stay or go together.
    """
    firsts = near_duplicates(docs).where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return (docs.join(firsts, "doc_id", "left_semi").select(*every(docs))
            .unionByName(docs.where(F.col("doc_id").isNull())))
