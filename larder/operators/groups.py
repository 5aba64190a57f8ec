"""Per-group reports: what each group holds, what has expired, what awaits testing.

Units join groups through ``membership``, the distinct ``(group_name, material_name)`` pairs.
Only the detailed listing needs unit-level rows per group; every count below is first
aggregated per material (one row per material and flag combination), and only that small
profile is joined to the groups. A hot material therefore costs one partial-count row per
task, never a skewed join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import day_start, every, order_now, sort_column, to_date_value
from larder.operators.ordering import numbered, with_position
from larder.session import checkpoint_root, stored
from larder.sources.ingest import LISTING_ORDER

# The four breakdowns behind each group's pie charts, in report order.
MEASURES = ("expired", "acceptance", "status", "acceptance_released")


def listing_order(columns: list[str]) -> list[Column]:
    """The detailed listing's sort: the fixed keys, then every other column ascending."""
    fixed = [name for name, _ in LISTING_ORDER]
    rest = [c for c in columns if c not in fixed and c != "group_name"]
    return ([sort_column(name, direction) for name, direction in LISTING_ORDER]
            + [sort_column(c) for c in rest])


def assign_groups(units: DataFrame, membership: DataFrame) -> DataFrame:
    """Every unit once per group listing its material; ``group_name`` leads.

    Units in no group drop out, and a unit in two groups appears twice. ``membership`` holds
    one row per material and group, so it is far smaller than the units and adaptive
    execution can broadcast it.
    """
    return units.join(membership, "material_name").select("group_name", *every(units))


def group_detail(ordered: DataFrame, members: DataFrame, keep: Column | None = None) -> DataFrame:
    """The detailed stock list of every group with its listing ``position``.

    ``ordered`` holds the units sorted by :func:`listing_order`, so a unit is sorted once however
    many groups list it. ``members`` holds one row per material with its ``groups`` and ``current_quantity``.
    They are joined to the materials of each sorted piece, a far smaller table than the units, whose rows then
    travel to the piece's task along with its units. So units are shuffled once, and those of a frequent material
    stay spread over its pieces. With ``keep``, only units that meet it are returned, at their positions in the
    whole list; the others are counted but travel without their columns.
    """
    unit = F.struct(*every(ordered, "_part", "_row", "material_name"))
    held = stored(ordered.groupBy("_part", "material_name").agg(F.count(F.lit(1)).alias("units"))
                  .join(members, "material_name").select("_part", "material_name", "units", "groups", "current_quantity"), "held-materials")
    sizes = (held.select("_part", "units", F.explode("groups").alias("group_name"))
             .groupBy("group_name", "_part").agg(F.sum("units").alias("rows")))
    rows = (ordered.where(F.col("material_name").isNotNull())
            .select("_part", "_row", "material_name", (unit if keep is None else F.when(keep, unit)).alias("unit"))
            .unionByName(held.select("_part", "material_name", F.struct("groups", "current_quantity").alias("held")),
                         allowMissingColumns=True))
    # A material's own row has no ``_row`` and so comes before its units.
    so_far = (Window.partitionBy("_part", "material_name").orderBy(F.col("_row").asc_nulls_first())
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    listed = (rows.repartitionByRange("_part").withColumn("held", F.first("held").over(so_far))
              .where(F.col("_row").isNotNull() & F.col("held").isNotNull())
              .select("_part", "_row", "material_name", "unit", "held.current_quantity", F.explode("held.groups").alias("group_name")))
    columns = [F.col("material_name") if c == "material_name" else F.col("unit")[c].alias(c)
               for c in ordered.columns if c not in ("_part", "_row")]
    return (numbered(listed, sizes, "group_name").where(F.col("unit").isNotNull())
            .select("group_name", *columns, "current_quantity", "position"))


def use_first(expiring: DataFrame, membership: DataFrame) -> DataFrame:
    """Expiring units of each group with ``use_order``: 1 plus the group's units expiring earlier.

    Units are counted per group and expiry first, so no group is ranked in one task.
    """
    listed = assign_groups(expiring, membership)
    earlier = (Window.partitionBy("group_name").orderBy("expires_at")
               .rowsBetween(Window.unboundedPreceding, -1))
    places = (listed.groupBy("group_name", "expires_at").agg(F.count(F.lit(1)).alias("_units"))
              .select("group_name", "expires_at",
                      (F.coalesce(F.sum("_units").over(earlier), F.lit(0)) + 1).alias("use_order")))
    return listed.join(places, ["group_name", "expires_at"]).select(*every(listed), "use_order")


def is_expired() -> Column:
    """Units flagged expired."""
    return F.col("expired") == "Yes"


def is_untested() -> Column:
    """Units whose acceptance flag is exactly 'No'; null and other spellings do not match."""
    return F.col("acceptance_tested") == "No"


def is_released() -> Column:
    """Units whose status is exactly 'Released'."""
    return F.col("status") == "Released"


def unit_profile(units: DataFrame) -> DataFrame:
    """Units per material and combination of expiry, acceptance and status values."""
    return (units.where(F.col("material_name").isNotNull())
            .groupBy("material_name", "expired", "acceptance_tested", "status")
            .agg(F.count(F.lit(1)).alias("units")))


def group_material_counts(counts: DataFrame, membership: DataFrame) -> DataFrame:
    """Units per group and member material; each equals the material's site-wide count."""
    return counts.join(membership, "material_name").select(
        "group_name", "material_name", "unit_count")


def group_summary(counts: DataFrame, membership: DataFrame) -> DataFrame:
    """Group quick count, largest first, with a ``position`` per group."""
    return with_position(group_material_counts(counts, membership), ["group_name"],
                         [sort_column("unit_count", "desc"), sort_column("material_name")])


def attach_thresholds(counted: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Inner-join counts to threshold rows and add ``order_now``.

    A material with no threshold row drops out, and one with two rows appears twice: a
    threshold belongs to a material, not to a group.
    """
    return (counted.join(thresholds, "material_name")
            .select(*every(counted, "unit_count"), "unit_count", *every(thresholds, "material_name"),
                    order_now(F.col("unit_count"), F.col("min_stock")).alias("order_now")))


def group_low_stock(counts: DataFrame, membership: DataFrame,
                    thresholds: DataFrame) -> DataFrame:
    """Per group, member materials at or below their minimum stock."""
    counted = group_material_counts(counts, membership)
    return attach_thresholds(counted, thresholds).where(F.col("order_now"))


def breakdowns(profile: DataFrame, membership: DataFrame) -> DataFrame:
    """Units per group, measure and category, with totals, shares and ``chartable``.

    Null categories are left out, so they are outside the total too. ``chartable`` is true
    when the group and measure have more than one category.
    """
    per_group = profile.join(membership, "material_name")
    categories = per_group.select(
        "group_name", "units",
        F.col("expired").alias("expired"),
        F.col("acceptance_tested").alias("acceptance"),
        F.col("status").alias("status"),
        F.when(F.col("status") == "Released", F.col("acceptance_tested"))
        .alias("acceptance_released"))
    long = categories.unpivot(["group_name", "units"], list(MEASURES), "measure", "category")
    counted = (long.where(F.col("category").isNotNull())
               .groupBy("group_name", "measure", "category")
               .agg(F.sum("units").cast("bigint").alias("unit_count")))
    totals = counted.groupBy("group_name", "measure").agg(
        F.sum("unit_count").cast("bigint").alias("total"),
        F.count(F.lit(1)).alias("categories"))
    return (counted.join(totals, ["group_name", "measure"])
            .select("group_name", "measure", "category", "unit_count", "total",
                    (F.col("unit_count") / F.col("total")).alias("share"),
                    (F.col("categories") > 1).alias("chartable")))


def group_measures(groups: DataFrame) -> DataFrame:
    """Every group paired with each of the four measures."""
    measures = F.array(*[F.lit(m) for m in MEASURES])
    return groups.select("group_name", F.explode(measures).alias("measure"))


def unchartable(breakdown: DataFrame, group_measure_pairs: DataFrame) -> DataFrame:
    """Group and measure pairs with fewer than two categories: no pie can be drawn."""
    present = breakdown.groupBy("group_name", "measure").agg(
        F.count(F.lit(1)).alias("categories"))
    return (group_measure_pairs.join(present, ["group_name", "measure"], "left")
            .select("group_name", "measure",
                    F.coalesce(F.col("categories"), F.lit(0)).cast("bigint").alias("categories"))
            .where(F.col("categories") < 2))


def group_coverage(groups: DataFrame, membership: DataFrame, stocked: DataFrame,
                   profile: DataFrame) -> DataFrame:
    """Per group: listed members, members with stock, units and expired units."""
    members = membership.groupBy("group_name").agg(F.count(F.lit(1)).alias("members"))
    stocked_members = (membership.join(stocked, "material_name", "left_semi")
                       .groupBy("group_name").agg(F.count(F.lit(1)).alias("stocked_members")))
    per_material = profile.groupBy("material_name").agg(
        F.sum("units").alias("units"),
        F.sum(F.when(F.col("expired") == "Yes", F.col("units")).otherwise(0))
        .alias("expired_units"))
    held = (membership.join(per_material, "material_name").groupBy("group_name")
            .agg(F.sum("units").alias("units"), F.sum("expired_units").alias("expired_units")))
    out = (groups.join(members, "group_name", "left")
           .join(stocked_members, "group_name", "left")
           .join(held, "group_name", "left"))
    counts = ["members", "stocked_members", "units", "expired_units"]
    return out.select("group_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                      for c in counts])


def group_disposal_summary(profile: DataFrame, membership: DataFrame) -> DataFrame:
    """Per group and material with expired units: expired, all and remaining units."""
    per_material = profile.groupBy("material_name").agg(
        F.sum(F.when(F.col("expired") == "Yes", F.col("units")).otherwise(0))
        .alias("expired_units"),
        F.sum("units").alias("unit_count"))
    return (per_material.where(F.col("expired_units") > 0)
            .join(membership, "material_name")
            .select("group_name", "material_name",
                    F.col("expired_units").cast("bigint").alias("expired_units"),
                    F.col("unit_count").cast("bigint").alias("unit_count"),
                    (F.col("unit_count") - F.col("expired_units")).cast("bigint")
                    .alias("remaining")))


def untested_backlog_age(units: DataFrame, membership: DataFrame,
                         as_of: str | dt.date) -> DataFrame:
    """Per group, units waiting for acceptance testing and how long since receipt."""
    received = F.col("received_at")
    per_material = (units.where(is_untested() & F.col("material_name").isNotNull())
                    .groupBy("material_name").agg(
                        F.count(F.lit(1)).alias("waiting"),
                        F.count_if(received.isNull()).alias("no_receipt"),
                        F.count_if(received < day_start(as_of, -30)).alias("over_30_days"),
                        F.count_if(received < day_start(as_of, -90)).alias("over_90_days")))
    counts = ["waiting", "no_receipt", "over_30_days", "over_90_days"]
    return (per_material.join(membership, "material_name").groupBy("group_name")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]))


def expiry_by_date_series(units: DataFrame, membership: DataFrame,
                          first: str | dt.date, last: str | dt.date) -> DataFrame:
    """Units and expired units of every group on each day from ``first`` to ``last``.

    A unit has expired on day d when its expiry is before d 00:00, i.e. its expiry date is
    before d. Units are counted per material and expiry date, joined to the groups, and a
    running sum over each group's expiry dates, interleaved with the requested days, gives
    every day's count. No unit is paired with a day; the work per group is bounded by the
    number of calendar dates, not by the number of units. The per-group, per-date counts
    are checkpointed once, as both the day grid and the running sum read them.
    """
    first_day, last_day = to_date_value(first), to_date_value(last)
    checkpoint_root(units.sparkSession)
    per_day = (units.where(F.col("material_name").isNotNull())
               .groupBy("material_name", F.to_date("expires_at").alias("expiry_day"))
               .agg(F.count(F.lit(1)).alias("units"))
               .join(membership, "material_name")
               .groupBy("group_name", "expiry_day").agg(F.sum("units").alias("units"))
               .checkpoint(eager=True))
    totals = per_day.groupBy("group_name").agg(F.sum("units").alias("total_units"))
    days = totals.select(
        "group_name", "total_units",
        F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day"))
    # Days sort before expiries dated the same day: those have not expired yet on that day.
    events = (per_day.where(F.col("expiry_day").isNotNull())
              .select("group_name", F.col("expiry_day").alias("day"), F.lit(1).alias("kind"),
                      F.col("units").alias("expiring"), F.lit(None).cast("bigint")
                      .alias("total_units"))
              .unionByName(days.select("group_name", "day", F.lit(0).alias("kind"),
                                       F.lit(0).cast("bigint").alias("expiring"),
                                       "total_units")))
    running = (Window.partitionBy("group_name").orderBy("day", "kind")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (events.withColumn("expired_units", F.sum("expiring").over(running))
            .where(F.col("kind") == 0)
            .select(F.col("day").alias("as_of"), "group_name",
                    F.col("total_units").cast("bigint").alias("units"),
                    F.col("expired_units").cast("bigint").alias("expired_units")))


def stock_take_sample(detail: DataFrame, per_group: int = 10, seed: int = 0) -> DataFrame:
    """A random sample of up to ``per_group`` units from every group, for a shelf check.

    Each unit gets a pseudo-random key from a seeded hash of its columns; a group's sample is
    its ``per_group`` smallest keys. Rows are first thinned map-side with a per-group
    keep-fraction sized for the sample, so only a few rows per group reach the final ranking;
    groups left short by the thinning are ranked over all their rows, so every group with
    enough units gets exactly ``per_group``. ``sample_rank`` orders each group's sample. Sizes, a row per
    group, go to the rows: joined by shuffle, a group's rows would all meet in one task.
    """
    columns = every(detail)
    keyed = detail.withColumn(
        "_key", (F.xxhash64(F.lit(seed), *columns).cast("double") + 2.0 ** 63) / 2.0 ** 64)
    sizes = detail.groupBy("group_name").agg(F.count(F.lit(1)).alias("_size"))
    keep = F.least(F.lit(1.0), (F.lit(3.0 * per_group) + 20.0) / F.col("_size"))
    thinned = keyed.join(F.broadcast(sizes.select("group_name", keep.alias("_keep"))), "group_name") \
        .where(F.col("_key") < F.col("_keep"))
    kept = thinned.groupBy("group_name").agg(F.count(F.lit(1)).alias("_kept"))
    short = (sizes.join(kept, "group_name", "left")
             .where(F.coalesce(F.col("_kept"), F.lit(0)) < F.least(F.col("_size"), F.lit(per_group)))
             .select("group_name").hint("broadcast"))
    candidates = (thinned.drop("_keep").join(short, "group_name", "left_anti")
                  .unionByName(keyed.join(short, "group_name", "left_semi")))
    ranked = candidates.withColumn(
        "sample_rank",
        F.row_number().over(Window.partitionBy("group_name").orderBy("_key", *columns)))
    return (ranked.where(F.col("sample_rank") <= per_group).drop("_key")
            .withColumn("sample_rank", F.col("sample_rank").cast("bigint")))
