"""Supplier recalls: which units to pull, and which materials run low without them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import material_key
from larder.operators.quality import lower_headers
from larder.session import stored
from larder.sources.ingest import drop_blank_rows


def mark_recalled(raw: DataFrame, notice: str) -> DataFrame:
    """Every unit of an export with ``noted`` and ``recalled``.

    A unit is noted if its comments contain ``notice`` in any case. A note recalls the whole lot: all
    units with the same lot number whose names differ in nothing but case and white space at the ends.
    A noted unit without a lot number or name is recalled alone.

    Units and recalled lots are stored before they meet, so a lot with very many units can be split.
    """
    name = material_key(F.col("matname"))
    units = stored(drop_blank_rows(lower_headers(raw)).select(
        F.col("inventoryid").alias("inventory_id"), name.alias("material_name"), F.col("lotno").alias("lot_number"),
        F.col("location_code").alias("location"), F.regexp_replace(name, r"^\s+|\s+$", "").alias("folded"),
        F.coalesce(F.contains(F.lower("comments"), F.lit(notice.lower())), F.lit(False)).alias("noted")), "units-by-lot")
    lots = stored(units.where(F.col("noted") & F.col("lot_number").isNotNull() & F.col("folded").isNotNull())
                  .select("lot_number", "folded", F.lit(True).alias("lot_recalled")).distinct(), "recalled-lots")
    return (units.join(lots, ["lot_number", "folded"], "left")
            .select("inventory_id", "material_name", "lot_number", "location", "noted",
                    (F.col("noted") | F.col("lot_recalled").isNotNull()).alias("recalled")))


def recall_effects(units: DataFrame, membership: DataFrame, thresholds: DataFrame) -> DataFrame:
    """For each material with recalled units: its groups, what remains, and whether that is too little.

    ``units`` are those of :func:`mark_recalled`. ``min_stock`` is the highest of the material's minimums.
    """
    left = (units.where(F.col("material_name").isNotNull()).groupBy("material_name")
            .agg(F.count_if("recalled").alias("recalled_units"), F.count_if(~F.col("recalled")).alias("remaining"))
            .where(F.col("recalled_units") > 0))
    minimum = thresholds.groupBy("material_name").agg(F.max("min_stock").alias("min_stock"))
    listed = membership.groupBy("material_name").agg(F.array_sort(F.collect_set("group_name")).alias("groups"))
    return (left.join(minimum, "material_name", "left").join(listed, "material_name", "left")
            .select("material_name", F.coalesce("groups", F.array().cast("array<string>")).alias("groups"),
                    "recalled_units", "remaining", "min_stock",
                    F.coalesce(F.col("remaining") <= F.col("min_stock"), F.lit(False)).alias("low_after")))


def units_to_pull(units: DataFrame, effects: DataFrame) -> DataFrame:
    """The recalled units, each with what its recall means for the material."""
    return (units.where("recalled").join(effects, "material_name", "left")
            .select("inventory_id", "material_name", "lot_number", "location", "noted",
                    F.coalesce("groups", F.array().cast("array<string>")).alias("groups"), "remaining",
                    F.coalesce("low_after", F.lit(False)).alias("low_after")))
