"""Reconciliation of the stock export against the group sheet.

Tasks reduce both sides to distinct material keys before they meet, so the comparison moves few
rows per material, however many units or sheet rows there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_inventory(units: DataFrame, membership: DataFrame) -> DataFrame:
    """Keys in stock but in no group ('ungrouped') and in a group but not in stock ('unstocked').

    Both sides are marked and meet in one aggregation, which reads each once. Units without a name
    count as one null key, which no group lists.
    """
    marked = (units.select("material_name", F.lit("ungrouped").alias("issue"))
              .unionByName(membership.select("material_name", F.lit("unstocked").alias("issue"))))
    return (marked.groupBy("material_name")
            .agg(F.min("issue").alias("issue"), F.max("issue").alias("_other"))
            .where(F.col("issue") == F.col("_other")).drop("_other"))


def reconciliation_status(missing: DataFrame) -> DataFrame:
    """One row: whether the two key sets are equal, and how many keys differ on each side."""
    return missing.agg(
        F.count_if(F.col("issue") == "ungrouped").alias("ungrouped_count"),
        F.count_if(F.col("issue") == "unstocked").alias("unstocked_count"),
    ).select((F.col("ungrouped_count") + F.col("unstocked_count") == 0).alias("all_accounted"),
             "ungrouped_count", "unstocked_count")


def near_miss_names(stock_names: DataFrame, group_names: DataFrame,
                    threshold_names: DataFrame) -> DataFrame:
    """Keys that differ from another key only by surrounding white space.

    Each input is a one-column DataFrame of lower-case ``material_name`` keys. ``sources``
    lists, in the order stock, group, threshold, the inputs holding the key.
    """
    tagged = (stock_names.select("material_name", F.lit(1).alias("_source"))
              .unionByName(group_names.select("material_name", F.lit(2).alias("_source")))
              .unionByName(threshold_names.select("material_name", F.lit(3).alias("_source")))
              .where(F.col("material_name").isNotNull() & (F.col("material_name") != "")))
    keys = tagged.groupBy("material_name").agg(
        *[F.max(F.col("_source") == i).alias(f"_in{i}") for i in (1, 2, 3)])
    trimmed = F.regexp_replace("material_name", r"^\s+|\s+$", "")
    keyed = keys.withColumn("trimmed", trimmed)
    clashing = (keyed.groupBy("trimmed").agg(F.count(F.lit(1)).alias("_spellings"))
                .where(F.col("_spellings") > 1).select("trimmed"))
    sources = F.array_compact(F.array(
        F.when(F.col("_in1"), F.lit("stock")), F.when(F.col("_in2"), F.lit("group")),
        F.when(F.col("_in3"), F.lit("threshold"))))
    return (keyed.join(clashing, "trimmed", "left_semi")
            .select("material_name", "trimmed", sources.alias("sources")))
