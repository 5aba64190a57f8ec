"""What to order, from whom and by when: priced purchase orders and expected shortages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import day_start, material_key, nan_to_null, to_date_value


def preferred_offers(offers: DataFrame) -> DataFrame:
    """The offer to take for each material: lowest preference, then cost, then supplier code.

    Offers without a price are left out; those without a preference come last.
    """
    priced = offers.select(material_key(F.col("material_name")).alias("material_name"), "supplier_code",
                           "preference", nan_to_null(F.col("unit_cost")).alias("unit_cost"))
    choice = F.struct(F.col("preference").isNull().alias("unranked"), "preference", "unit_cost", "supplier_code")
    return (priced.where(F.col("unit_cost").isNotNull())
            .groupBy("material_name").agg(F.min(choice).alias("offer"))
            .select("material_name", "offer.supplier_code", "offer.unit_cost"))


def purchase_orders(low: DataFrame, offers: DataFrame) -> DataFrame:
    """One line per material to reorder, with the supplier, quantity and cost.

    A material with several threshold rows is ordered once, in the largest quantity they ask for.
    """
    wanted = low.groupBy("material_name").agg(F.max("reorder_qty").cast("bigint").alias("quantity"))
    return (wanted.join(preferred_offers(offers), "material_name", "left")
            .select("material_name", "supplier_code", "quantity", "unit_cost",
                    (F.col("quantity") * F.col("unit_cost")).alias("line_cost")))


def group_reorder_value(group_low: DataFrame, orders: DataFrame) -> DataFrame:
    """Per group, the materials to reorder, their units and their cost.

    A material counts in full in each of its groups. One without a price adds nothing to the
    cost and is counted in ``unpriced_materials``.
    """
    return (group_low.select("group_name", "material_name").distinct().join(orders, "material_name")
            .groupBy("group_name").agg(
                F.count(F.lit(1)).alias("materials"),
                F.sum(F.coalesce("quantity", F.lit(0))).cast("bigint").alias("units_to_order"),
                F.sum(F.coalesce("line_cost", F.lit(0.0))).alias("order_value"),
                F.count_if(F.col("line_cost").isNull()).alias("unpriced_materials")))


def expiry_shortage_forecast(stock_count: DataFrame, units: DataFrame, as_of: str | dt.date) -> DataFrame:
    """The first day on which expiry alone leaves each material at or below its minimum.

    Units are counted per material and expiry day first, so what is kept of a material is
    bounded by the calendar, not by its units.
    """
    lasting = units.where(F.col("expires_at").isNull() | (F.col("expires_at") >= day_start(as_of)))
    per_day = (lasting.groupBy("material_name", F.to_date("expires_at").alias("last_day"))
               .agg(F.count(F.lit(1)).alias("units")))
    later = (Window.partitionBy("material_name").orderBy(F.col("last_day").asc_nulls_last())
             .rowsBetween(1, Window.unboundedFollowing))
    step = F.struct(F.date_add("last_day", 1).alias("day"), "left")
    steps = (per_day.withColumn("left", F.coalesce(F.sum("units").over(later), F.lit(0)))
             .groupBy("material_name").agg(
                 F.sum("units").alias("unexpired"),
                 F.array_sort(F.collect_list(F.when(F.col("last_day").isNotNull(), step))).alias("steps")))
    unexpired = F.coalesce("unexpired", F.lit(0)).cast("bigint")
    short = F.get(F.filter("steps", lambda s: s["left"] <= F.col("min_stock")), F.lit(0))["day"]
    return stock_count.join(steps, "material_name", "left").select(
        "material_name", "unit_count", "min_stock", unexpired.alias("unexpired_units"),
        F.when(unexpired <= F.col("min_stock"), F.lit(to_date_value(as_of))).otherwise(short).alias("shortage_date"))


def stock_valuation(units: DataFrame, offers: DataFrame) -> DataFrame:
    """Per material, what its usable units are worth and what has been lost to expiry.

    A unit costs the lowest price that its own supplier offers for the material, else the lowest of
    any supplier. Units without a price add nothing and are counted in ``unpriced_units``.

    Units are counted per supplier and expiry flag before they meet the offers.
    """
    priced = (offers.select(material_key(F.col("material_name")).alias("material_name"), "supplier_code",
                            nan_to_null(F.col("unit_cost")).alias("unit_cost")).where(F.col("unit_cost").isNotNull())
              .groupBy("material_name", "supplier_code").agg(F.min("unit_cost").alias("own_cost")))
    lowest = priced.groupBy("material_name").agg(F.min("own_cost").alias("lowest_cost"))
    counted = (units.where(F.col("material_name").isNotNull())
               .groupBy("material_name", "supplier_code", "expired").agg(F.count(F.lit(1)).alias("units")))
    cost = F.coalesce("own_cost", "lowest_cost")

    def value(expired: str) -> Column:
        return F.sum(F.when(F.col("expired") == expired, F.coalesce(F.col("units") * cost, F.lit(0.0))).otherwise(0.0))

    return (counted.join(priced, ["material_name", "supplier_code"], "left").join(lowest, "material_name", "left")
            .groupBy("material_name").agg(
                F.sum("units").alias("units"),
                F.sum(F.when(cost.isNull(), F.col("units")).otherwise(0)).alias("unpriced_units"),
                value("No").alias("usable_value"), value("Yes").alias("expired_value")))
