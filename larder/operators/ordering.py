"""Dense row positions within groups, computed without one task per group.

Lists that share one order, such as every group's units in listing order, are cut from rows that
were sorted once (:func:`sorted_once`, :func:`numbered`). Other reports use :func:`with_position`:

``row_number()`` over ``Window.partitionBy(group)`` sorts each group in a single task, so a
group holding a third of all rows would be sorted by one core. Instead the rows are sorted
once with range partitioning (balanced by sampling the full sort key), each row takes its
index within its sorted partition, and a small table of per-partition, per-group counts turns
those indexes into positions. The sorted, indexed rows are checkpointed to the shared
checkpoint folder so that both passes see the same partitioning even if executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import every
from larder.session import checkpoint_root, stored


def sorted_once(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """``df`` sorted over all its rows and stored, with each row's place in that order.

    ``_part`` numbers the sorted pieces and ``_row`` rises within them. Lists that each take some
    of the rows in this same order number theirs with :func:`numbered`, without another sort by
    ``order``.
    """
    return stored(df.orderBy(*order).select("*", F.spark_partition_id().alias("_part"),
                                            F.monotonically_increasing_id().alias("_row")), "sorted")


def numbered(listed: DataFrame, sizes: DataFrame, by: str, name: str = "position") -> DataFrame:
    """Number the rows of many lists, all in the order of :func:`sorted_once`, from 1 in each.

    ``listed`` has a row's list in the column ``by`` with its ``_part`` and ``_row``, and should be partitioned by
    range of ``_part``, which it stays; ``sizes`` has ``rows``, how many of a list's rows lie in a ``_part``. Rows are
    counted within one list and part, after all that the list has in earlier parts, so no list is numbered in
    one task. Where each list starts in each part is a small table and goes to the rows, which stay where they are.
    """
    earlier = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(by, "_part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(by, "_part").orderBy("_row"))
    return (listed.join(F.broadcast(starts), [by, "_part"])
            .withColumn(name, (F.col("_start") + within).cast("bigint")).drop("_part", "_row", "_start"))


def with_position(df: DataFrame, by: Sequence[str], order: Sequence[Column],
                  name: str = "position") -> DataFrame:
    """Add ``name``: 1, 2, 3, ... within each group of ``by`` following ``order``.

    ``order`` should cover every column, so that rows tied on it are identical and their
    relative positions do not matter. ``by`` columns must not be null.
    The result stays sorted by ``by`` then ``order``, partitioned by range on that order,
    which a partitioned writer can use without sorting again.
    """
    checkpoint_root(df.sparkSession)
    by = list(by)
    keys = [F.col(c).asc_nulls_last() for c in by] + list(order)
    # The input is cached for the range sort's sampling pass and the sort itself, and the
    # sorted rows for the checkpoint's count and write; both caches are released once the
    # checkpoint files exist, so every upstream step runs once.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    sorted_rows = (source.orderBy(*keys)
                   .select("*", F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_row"))
                   .persist(StorageLevel.MEMORY_AND_DISK))
    indexed = sorted_rows.checkpoint(eager=True)
    sorted_rows.unpersist()
    source.unpersist()
    # One row per (partition, group) that occurs: at most partitions + groups rows.
    spans = indexed.groupBy("_part", *by).agg(F.min("_row").alias("_first"),
                                              F.count(F.lit(1)).alias("_rows"))
    before = (Window.partitionBy(*by).orderBy("_part")
              .rowsBetween(Window.unboundedPreceding, -1)) if by else \
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.select("_part", *by, "_first",
                         F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = indexed.join(F.broadcast(spans), ["_part", *by])
    position = (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint")
    return joined.select(*every(df), position.alias(name))
