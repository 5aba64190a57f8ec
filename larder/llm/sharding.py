"""Shards of equal row counts on a consistent-hash ring with bounded loads.

Every shard owns many points (virtual nodes) of a ring. A row belongs to the first point at or
after its own position, as long as that point's shard has room; rows beyond a full shard
continue clockwise to the next point whose shard has room. Shards hold rows / shards, rounded
down or up, so counts are at most one apart, while a change of the shard count leaves most
rows where they were.

Only the ring's arcs, one per point, are counted and filled on the driver; rows find their
place by their rank within the arc.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import every
from larder.llm.common import stored

POINTS = 100


def ring(shards: int, points: int = POINTS) -> list[tuple[int, int]]:
    """(position, shard) of every point in ring order; positions are signed 64-bit."""
    return sorted((xxhash.xxh64_intdigest(f"{shard}/{point}") - 2 ** 63, shard)
                  for shard in range(shards) for point in range(points))


def fill(counts: dict[int, int], owners: list[int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Give the rows of every arc to shards: (arc, first rank, end rank, shard, first slot).

    Shards first take from their own arcs, in ring order, then what flows over from others.
    """
    total = sum(counts.values())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    slots, pieces, over = [0] * shards, [], []

    def put(arc: int, first: int, n: int, shard: int) -> None:
        if n:
            pieces.append((arc, first, first + n, shard, slots[shard]))
            slots[shard] += n
            room[shard] -= n

    for arc in sorted(counts):
        taken = min(counts[arc], room[owners[arc]])
        put(arc, 0, taken, owners[arc])
        if taken < counts[arc]:
            over.append((arc, taken))
    for arc, first in over:
        at = arc
        while first < counts[arc]:
            at = (at + 1) % len(owners)
            taken = min(counts[arc] - first, room[owners[at]])
            put(arc, first, taken, owners[at])
            first += taken
    return pieces


def assign_shards(rows: DataFrame, shards: int, points: int = POINTS) -> DataFrame:
    """``rows`` with ``shard`` and ``slot`` (0, 1, ... within the shard).

    Every row is placed, those with a repeated or null ``doc_id`` too. Rows at one position are
    ordered by all their columns, so equal input gives an equal result; rows without a ``doc_id`` get
    their position from these. Input columns of the two added names are replaced. ``rows`` should be
    narrow: join texts afterwards.
    """
    placed = ring(shards, points)
    positions, owners = np.array([p for p, _ in placed]), [shard for _, shard in placed]

    @F.pandas_udf("int")
    def arc_of(position: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(positions, position) % len(positions))

    row = F.struct(*(c for c in every(rows, "shard", "slot")))
    position = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64(row))
    on_ring = rows.select(row.alias("row"), position.alias("position"))
    on_ring = stored(on_ring.withColumn("arc", arc_of("position")), "ring")
    counts = {row.arc: row["count"] for row in on_ring.groupBy("arc").count().collect()}
    pieces = rows.sparkSession.createDataFrame(
        fill(counts, owners, shards), "arc int, first long, end long, shard int, first_slot long")
    rank = F.row_number().over(Window.partitionBy("arc").orderBy("position", "row")) - 1
    ranked = on_ring.withColumn("rank", rank)
    # At most one piece per arc and shard: the ring's size, not the data's.
    return (ranked.join(F.broadcast(pieces), "arc")
            .where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
            .select("row.*", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")))
