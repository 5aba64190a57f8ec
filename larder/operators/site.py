"""Site-wide reports: counts per material, the reorder lists and unit lists across groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions import day_start, sort_column
from larder.functions.flags import to_date_value
from larder.operators.groups import attach_thresholds
from larder.operators.ordering import with_position


def material_counts(names: DataFrame) -> DataFrame:
    """Units per material key, largest first, with a site-wide ``position``.

    ``names`` is one row per unit with its (non-null) ``material_name``.
    """
    counts = names.groupBy("material_name").agg(F.count(F.lit(1)).alias("unit_count"))
    return with_position(counts, [], largest_first())


def largest_first() -> list[Column]:
    """The order of written count lists: most units first, then by name."""
    return [sort_column("unit_count", "desc"), sort_column("material_name")]


def stock_count(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Every stocked material with a threshold row: count, threshold and ``order_now``."""
    return attach_thresholds(counts, thresholds)


def low_stock(counts: DataFrame, thresholds: DataFrame) -> DataFrame:
    """The rows of the stock count to reorder now."""
    return stock_count(counts, thresholds).where(F.col("order_now"))


def stock_outs(names: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Threshold rows whose material has no unit at all, which no count can show."""
    return thresholds.join(names.select("material_name").distinct(), "material_name", "left_anti")


def purchase_list_by_supplier(low: DataFrame, units: DataFrame) -> DataFrame:
    """Each material to reorder with every supplier that delivered its units in stock.

    A material whose units carry no supplier code keeps one row with null supplier columns.
    """
    delivered = (units.where(F.col("material_name").isNotNull()
                             & F.col("supplier_code").isNotNull())
                 .groupBy("material_name", "supplier_code")
                 .agg(F.count(F.lit(1)).alias("units_from_supplier")))
    return (low.join(delivered, "material_name", "left")
            .select("material_name", "supplier_code", "units_from_supplier", "unit_count",
                    "min_stock", "reorder_qty"))


def expired_units(units: DataFrame) -> DataFrame:
    """Every expired unit on site, grouped or not."""
    return units.where(F.col("expired") == "Yes")


def nameless_units(units: DataFrame) -> DataFrame:
    """Units with no material name; an empty string is a name."""
    return units.where(F.col("material_name").isNull())


def future_receipts(units: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Units received on a day after the audit date."""
    return units.where(F.col("received_at") >= day_start(as_of, 1))


def expiring_soon(units: DataFrame, as_of: str | dt.date, days: int = 30) -> DataFrame:
    """Units not yet expired that expire within ``days`` days, with ``days_left``."""
    expires = F.col("expires_at")
    window = (expires >= day_start(as_of)) & (expires < day_start(as_of, days))
    days_left = F.datediff(F.to_date(expires), F.lit(to_date_value(as_of))).cast("bigint")
    return units.where(window).withColumn("days_left", days_left)


def material_audit_summary(units: DataFrame, membership: DataFrame) -> DataFrame:
    """One line per material: units, expired, untested and released units, and group count."""
    per_material = (units.where(F.col("material_name").isNotNull())
                    .groupBy("material_name").agg(
                        F.count(F.lit(1)).alias("units"),
                        F.count_if(F.col("expired") == "Yes").alias("expired_units"),
                        F.count_if(F.col("acceptance_tested") == "No").alias("untested_units"),
                        F.count_if(F.col("status") == "Released").alias("released_units")))
    listed = membership.groupBy("material_name").agg(F.count(F.lit(1)).alias("group_count"))
    return (per_material.join(listed, "material_name", "left")
            .select("material_name", "units", "expired_units", "untested_units",
                    "released_units",
                    F.coalesce(F.col("group_count"), F.lit(0)).cast("bigint")
                    .alias("group_count")))


def location_material_counts(units: DataFrame) -> DataFrame:
    """Stock-take sheet: units of each material at each location as written."""
    return (units.where(F.col("material_name").isNotNull())
            .groupBy("location", "material_name")
            .agg(F.count(F.lit(1)).alias("unit_count")))


def supplier_expiry_counts(units: DataFrame) -> DataFrame:
    """Per supplier code (null is one supplier): units, expired units and their share."""
    return (units.groupBy("supplier_code").agg(
        F.count(F.lit(1)).alias("units"),
        F.count_if(F.col("expired") == "Yes").alias("expired_units"))
        .withColumn("expired_share", F.col("expired_units") / F.col("units")))


def lot_expiry_counts(units: DataFrame) -> DataFrame:
    """Per material and lot (null is one lot): units held and units expired."""
    return (units.where(F.col("material_name").isNotNull())
            .groupBy("material_name", "lot_number").agg(
                F.count(F.lit(1)).alias("units"),
                F.count_if(F.col("expired") == "Yes").alias("expired_units")))


def approx_materials_by_location(units: DataFrame, log_slots: int = 13) -> DataFrame:
    """Estimated distinct materials per location, from HyperLogLog sketches.

    Each task builds a fixed-size sketch per location and only sketches cross the shuffle,
    so memory does not grow with the number of distinct materials. Small counts
    are near exact; the default size keeps large ones within about 1% of the exact count.
    """
    return (units.groupBy("location")
            .agg(F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("material_name", log_slots)), F.lit(0))
                 .cast("double").alias("materials")))
