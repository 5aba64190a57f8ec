"""How groups relate through shared materials, and names through shared codes."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import material_key
from larder.operators.quality import lower_headers
from larder.session import stored


def group_overlap(membership: DataFrame) -> DataFrame:
    """Unordered pairs of groups sharing members, with the number they share.

    Materials are first reduced to their sorted list of groups, and materials with the same
    list are counted together. Pairs are then generated once per distinct list rather than
    once per material, so the pair expansion stays small however many materials share a list.
    """
    signatures = (membership.groupBy("material_name")
                  .agg(F.array_sort(F.collect_set("group_name")).alias("groups"))
                  .where(F.size("groups") > 1)
                  .groupBy("groups").agg(F.count(F.lit(1)).alias("materials")))
    pairs = F.flatten(F.transform(
        "groups",
        lambda a, i: F.transform(F.slice("groups", i + 2, F.size("groups")),
                                 lambda b: F.struct(a.alias("group_a"), b.alias("group_b")))))
    return (signatures.select(F.explode(pairs).alias("pair"), "materials")
            .groupBy(F.col("pair.group_a").alias("group_a"), F.col("pair.group_b").alias("group_b"))
            .agg(F.sum("materials").cast("bigint").alias("shared")))


def linked_labels(links: DataFrame) -> DataFrame:
    """``(item, label)``: the smallest item that each one reaches through shared links.

    ``links`` has rows of ``(item, link)``; items with a link in common belong together. Every item
    starts with itself as its label. Each round a link takes the smallest label of its items, an item
    the smallest of its links, and then its label's own label, which shortens long chains. Labels only
    ever get smaller, so this ends. Each round's labels are stored, which keeps the plan short.
    """
    labels = links.select("item", F.col("item").alias("label")).distinct()
    while True:
        of_link = links.join(labels, "item").groupBy("link").agg(F.min("label").alias("label"))
        near = stored(links.join(of_link, "link").groupBy("item").agg(F.min("label").alias("near")), "near-labels")
        ahead = near.select(F.col("item").alias("near"), F.col("near").alias("ahead"))
        moved = stored(labels.join(near, "item").join(ahead, "near")
                       .select("item", F.col("ahead").alias("label"), (F.col("ahead") < F.col("label")).alias("moved")),
                       "labels")
        labels = moved.select("item", "label")
        if moved.where("moved").isEmpty():
            return labels


def group_clusters(groups: DataFrame, membership: DataFrame) -> DataFrame:
    """Clusters of groups linked, directly or through chains, by shared materials.

    ``cluster`` is the smallest group name in the cluster. A group without members is its own.
    """
    membership = stored(membership, "membership")
    reached = linked_labels(membership.select(F.col("group_name").alias("item"), F.col("material_name").alias("link")))
    labels = (groups.join(reached.withColumnRenamed("item", "group_name"), "group_name", "left")
              .select("group_name", F.coalesce("label", "group_name").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    members = (membership.join(labels, "group_name").groupBy("label")
               .agg(F.count_distinct("material_name").alias("cluster_members")))
    return (labels.join(sizes, "label").join(members, "label", "left")
            .select("group_name", F.col("label").alias("cluster"),
                    F.col("cluster_size").cast("bigint").alias("cluster_size"),
                    F.coalesce(F.col("cluster_members"), F.lit(0)).cast("bigint")
                    .alias("cluster_members")))


def one_material(raw: DataFrame, counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Stocked names that are one material by the codes they share, and their needless reorders.

    Names belong together if they share a material code, or a supplier with its catalogue number, also
    through other names; empty codes link nothing. ``material`` is the first name of such a set.
    ``false_alarm`` marks names to reorder whose material has more units than any of its minimums.
    """
    def code(*headers: str) -> DataFrame:
        filled = reduce(and_, (F.col(h) != "" for h in headers))
        link = F.struct(F.lit(len(headers)).alias("kind"), *[F.col(h).alias(f"part{i}") for i, h in enumerate(headers)])
        return export.where(filled).select("item", F.to_json(link).alias("link"))

    export = lower_headers(raw).select(material_key(F.col("matname")).alias("item"), "matcode", "suppcode", "catno")
    export = export.where(F.col("item").isNotNull()).distinct()
    codes = stored(code("matcode").unionByName(code("suppcode", "catno")).distinct(), "material-codes")
    shared = codes.groupBy("link").agg(F.count(F.lit(1)).alias("names")).where("names > 1").select("link")
    labels = linked_labels(stored(codes.join(shared, "link").select("item", "link"), "shared-codes"))

    minimum = thresholds.groupBy("material_name").agg(F.max("min_stock").alias("own_minimum"))
    names = stored(counts.join(labels.withColumnRenamed("item", "material_name"), "material_name", "left")
                   .join(minimum, "material_name", "left")
                   .select("material_name", F.coalesce("label", "material_name").alias("material"), "unit_count",
                           "own_minimum"), "named-materials")
    materials = names.groupBy("material").agg(F.count(F.lit(1)).alias("names"), F.sum("unit_count").alias("material_units"),
                                              F.max("own_minimum").alias("minimum"))
    low = F.coalesce(F.col("unit_count") <= F.col("own_minimum"), F.lit(False))
    still_low = F.coalesce(F.col("material_units") <= F.col("minimum"), F.lit(False))
    return names.join(materials, "material").select("material_name", "material", "names", "unit_count", "material_units",
                                                    (low & ~still_low).alias("false_alarm"))
