"""The ``Audit`` facade: one stock audit for one date, each report a lazy DataFrame."""

from __future__ import annotations

import calendar
import datetime as dt
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import to_date_value
from larder.operators import graph, groups, matching, orders, quality, recall, reconcile, site
from larder.operators.ordering import sorted_once
from larder.sources.ingest import (
    group_names,
    header_check,
    material_counts_of,
    material_names,
    normalise_export,
    to_membership,
    to_thresholds,
    with_current_quantity,
)
from larder.session import stored, stored_lookup
from larder.sources.readers import read_inputs


def _months_before(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 - months
    year, month = divmod(index, 12)
    return dt.date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


class Audit:
    """A stock audit over a raw export, a group sheet and a minimum stock table.

    Reports are DataFrames that Spark evaluates on an action. Reports with positions and those
    at unit level first store what several steps read, and so run jobs when called. ``as_of``
    fixes the date that decides expiry; by default it is today.
    """

    def __init__(self, stock_raw: DataFrame, group_sheet: DataFrame, min_stock_raw: DataFrame,
                 as_of: str | dt.date | None = None, on_error: str = "raise"):
        self.spark: SparkSession = stock_raw.sparkSession
        self.stock_raw = stock_raw
        self.group_sheet = group_sheet
        self.min_stock_raw = min_stock_raw
        self.as_of = to_date_value(as_of) if as_of is not None else dt.date.today()
        self.on_error = on_error
        self._ordered_units: DataFrame | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str,
                    as_of: str | dt.date | None = None, on_error: str = "raise") -> Audit:
        """An audit of the three Parquet tables stored in ``data_dir``."""
        return cls(*read_inputs(spark, data_dir), as_of=as_of, on_error=on_error)

    # Prepared tables -----------------------------------------------------------------------

    @cached_property
    def units_flagged(self) -> DataFrame:
        """Units with parsed dates and flags, without the material quantity."""
        return normalise_export(self.stock_raw, self.as_of, self.on_error)

    @cached_property
    def names(self) -> DataFrame:
        """The material key of every named unit, read from the name column alone."""
        return material_names(self.stock_raw)

    @cached_property
    def counts(self) -> DataFrame:
        """Units per material key: ``(material_name, unit_count)``."""
        return material_counts_of(self.names)

    @cached_property
    def stored_counts(self) -> DataFrame:
        """``counts`` as a stored table, so that joining it to units can split hot materials."""
        return stored_lookup(self.counts, "material-counts")

    @cached_property
    def named_units(self) -> DataFrame:
        """Units with a material name, flagged. They are never blank, so unused columns stay unread."""
        units = normalise_export(self.stock_raw, self.as_of, self.on_error, drop_blank=False)
        return units.where(F.col("material_name").isNotNull())

    @property
    def units(self) -> DataFrame:
        """The units table: one row per unit with ``current_quantity``."""
        return with_current_quantity(self.units_flagged, self.stored_counts)

    def store_units(self) -> None:
        """Store the parsed units in the order of the detailed lists, for runs and lists that read them more than once.

        All reports built from here on read the stored table instead of parsing the export again.
        """
        if self._ordered_units is None:
            order = groups.listing_order(self.units_flagged.columns)
            self._ordered_units = sorted_once(self.units_flagged, order)
            self.units_flagged = self._ordered_units.drop("_part", "_row")
            self.named_units = self.units_flagged.where(F.col("material_name").isNotNull())
            self.names = self.named_units.select("material_name")

    @property
    def ordered_units(self) -> DataFrame:
        """The units in the order of the detailed lists, without the material quantity."""
        self.store_units()
        return self._ordered_units

    @cached_property
    def stocked_members(self) -> DataFrame:
        """The ``groups`` and ``current_quantity`` of each stocked material that a group lists, as a stored table."""
        groups_of = self.membership.groupBy("material_name").agg(F.collect_list("group_name").alias("groups"))
        quantity = self.counts.withColumnRenamed("unit_count", "current_quantity")
        return stored_lookup(groups_of.join(quantity, "material_name"), "stocked-members")

    @cached_property
    def stored_membership(self) -> DataFrame:
        """``membership`` as a stored table, so that joining it to units can split hot materials."""
        return stored_lookup(self.membership, "membership")

    @cached_property
    def membership(self) -> DataFrame:
        """Distinct ``(group_name, material_name)`` pairs of the group sheet."""
        return to_membership(self.group_sheet)

    @cached_property
    def groups(self) -> DataFrame:
        """Every group of the sheet, with or without members."""
        return group_names(self.spark, self.group_sheet)

    @cached_property
    def thresholds(self) -> DataFrame:
        """The minimum stock table keyed by lower-case material name."""
        return to_thresholds(self.min_stock_raw)

    @cached_property
    def profile(self) -> DataFrame:
        """Units per material and flag combination, the input of every group count."""
        return groups.unit_profile(self.named_units)

    # Per-group reports ---------------------------------------------------------------------

    def detail(self) -> DataFrame:
        """Every unit of every group in listing order, with ``position``."""
        return self._listed()

    def _listed(self, keep: Column | None = None) -> DataFrame:
        return groups.group_detail(self.ordered_units, self.stocked_members, keep)

    def summary(self) -> DataFrame:
        """Units per group and member material, largest first, with ``position``."""
        return groups.group_summary(self.counts, self.membership)

    def expired(self) -> DataFrame:
        """Expired units of each group, keeping their listing position."""
        return self._listed(groups.is_expired())

    def untested(self) -> DataFrame:
        """Units of each group whose acceptance flag is exactly 'No', whatever their status."""
        return self._listed(groups.is_untested())

    def released_untested(self) -> DataFrame:
        """Released units of each group not yet acceptance tested."""
        return self._listed(groups.is_untested() & groups.is_released())

    def group_low_stock(self) -> DataFrame:
        """Per group, member materials at or below their minimum stock."""
        return groups.group_low_stock(self.counts, self.membership, self.thresholds)

    def breakdowns(self) -> DataFrame:
        """The numbers behind each group's four pie charts."""
        return groups.breakdowns(self.profile, self.membership)

    def unchartable(self) -> DataFrame:
        """Group pie charts that cannot be drawn: fewer than two categories."""
        return groups.unchartable(self.breakdowns(), groups.group_measures(self.groups))

    def group_coverage(self) -> DataFrame:
        """Per group: members listed, members stocked, units and expired units."""
        stocked = self.names.distinct()
        return groups.group_coverage(self.groups, self.membership, stocked, self.profile)

    def group_disposal_summary(self) -> DataFrame:
        """Per group and material with expired units: expired, total and remaining units."""
        return groups.group_disposal_summary(self.profile, self.membership)

    def untested_backlog_age(self) -> DataFrame:
        """Per group, untested units and how long they have waited since receipt."""
        return groups.untested_backlog_age(self.named_units, self.membership, self.as_of)

    def expiry_by_date_series(self, first: str | dt.date | None = None,
                              last: str | dt.date | None = None) -> DataFrame:
        """Units and expired units per group for every day from ``first`` to ``last``.

        By default the six months up to the audit date.
        """
        last_day = self.as_of if last is None else to_date_value(last)
        first_day = _months_before(last_day, 6) if first is None else to_date_value(first)
        return groups.expiry_by_date_series(self.named_units, self.membership,
                                            first_day, last_day)

    def stock_take_sample(self, per_group: int = 10, seed: int = 0) -> DataFrame:
        """A seeded random sample of units from each group for a physical spot check."""
        detail = groups.assign_groups(self.units, self.stored_membership)
        return groups.stock_take_sample(detail, per_group, seed)

    def expiring_soon_by_group(self, days: int = 30) -> DataFrame:
        """Each group's units expiring within ``days`` days, to use soonest first."""
        return groups.use_first(stored(self.expiring_soon(days), "expiring-units"), self.stored_membership)

    def group_overlap(self) -> DataFrame:
        """Pairs of groups sharing members and how many they share."""
        return graph.group_overlap(self.membership)

    def group_clusters(self) -> DataFrame:
        """Groups merged transitively through shared members."""
        return graph.group_clusters(self.groups, self.membership)

    # Site reports --------------------------------------------------------------------------

    def material_counts(self) -> DataFrame:
        """Units of every material, largest first, with ``position``."""
        return site.material_counts(self.names)

    def stock_count(self) -> DataFrame:
        """Every stocked material with a threshold row and whether to reorder now."""
        return site.stock_count(self.counts, self.thresholds)

    def low_stock(self) -> DataFrame:
        """Materials to reorder now."""
        return site.low_stock(self.counts, self.thresholds)

    def stock_outs(self) -> DataFrame:
        """Threshold rows of materials without any unit."""
        return site.stock_outs(self.names, self.thresholds)

    def purchase_list_by_supplier(self) -> DataFrame:
        """Materials to reorder with the suppliers of their units in stock."""
        return site.purchase_list_by_supplier(self.low_stock(), self.named_units)

    def purchase_orders(self, offers: DataFrame) -> DataFrame:
        """Materials to reorder with quantity and cost, each from its preferred supplier."""
        return orders.purchase_orders(self.low_stock(), offers)

    def group_reorder_value(self, offers: DataFrame) -> DataFrame:
        """Per group, how many units to order and what they cost."""
        return orders.group_reorder_value(self.group_low_stock(), self.purchase_orders(offers))

    def stock_valuation(self, offers: DataFrame) -> DataFrame:
        """Per material, the value of usable and of expired units at the suppliers' prices."""
        return orders.stock_valuation(self.named_units, offers)

    def recall(self, notice: str) -> tuple[DataFrame, DataFrame]:
        """The units of recalled lots, and per material what their recall leaves."""
        units = stored(recall.mark_recalled(self.stock_raw, notice), "recall")
        effects = stored(recall.recall_effects(units, self.membership, self.thresholds), "recall-effects")
        return recall.units_to_pull(units, effects), effects

    def one_material(self) -> DataFrame:
        """Stocked names with the material they belong to by shared codes."""
        return graph.one_material(self.stock_raw, self.counts, self.thresholds)

    def expiry_shortage_forecast(self) -> DataFrame:
        """The day on which expiry alone brings each material down to its minimum."""
        return orders.expiry_shortage_forecast(self.stock_count(), self.named_units, self.as_of)

    def site_expired_units(self) -> DataFrame:
        """Every expired unit on site."""
        return site.expired_units(self.units)

    def nameless_units(self) -> DataFrame:
        """Units without a material name."""
        return site.nameless_units(self.units)

    def future_receipts(self) -> DataFrame:
        """Units received after the audit date."""
        return site.future_receipts(self.units, self.as_of)

    def expiring_soon(self, days: int = 30) -> DataFrame:
        """Units expiring within ``days`` days of the audit date."""
        return site.expiring_soon(self.units, self.as_of, days)

    def material_audit_summary(self) -> DataFrame:
        """One line per material combining the audit's findings."""
        return site.material_audit_summary(self.named_units, self.membership)

    def location_material_counts(self) -> DataFrame:
        """Units of each material at each storage location."""
        named = normalise_export(self.stock_raw, self.as_of, self.on_error, drop_blank=False)
        return site.location_material_counts(named)

    def supplier_expiry_counts(self) -> DataFrame:
        """Units and expired units per supplier."""
        return site.supplier_expiry_counts(self.units_flagged)

    def lot_expiry_counts(self) -> DataFrame:
        """Units and expired units per material and lot."""
        return site.lot_expiry_counts(self.named_units)

    def approx_materials_by_location(self) -> DataFrame:
        """Estimated distinct materials per storage location."""
        return site.approx_materials_by_location(self.units_flagged)

    # Reconciliation ------------------------------------------------------------------------

    def missing_inventory(self) -> DataFrame:
        """Stocked keys in no group and grouped keys without stock."""
        return reconcile.missing_inventory(self.units_flagged, self.membership)

    def reconciliation_status(self) -> DataFrame:
        """One row: are the stock and the group sheet naming the same materials?"""
        return reconcile.reconciliation_status(self.missing_inventory())

    def near_miss_names(self) -> DataFrame:
        """Keys differing from another key only by surrounding white space."""
        return reconcile.near_miss_names(self.names, self.membership.select("material_name"),
                                         self.thresholds.select("material_name"))

    def misspelt_names(self, max_distance: int = 2) -> DataFrame:
        """Stocked names that unstocked names of the group sheet and thresholds probably misspell."""
        listed = self.membership.select("material_name").unionByName(self.thresholds.select("material_name"))
        return matching.misspelt_names(self.names, listed, max_distance)

    # Input checks --------------------------------------------------------------------------

    def header_check(self) -> DataFrame:
        """Group sheet headers that are blank or clash apart from case."""
        return header_check(self.spark, self.group_sheet.columns)

    def date_validation(self) -> DataFrame:
        """Date cells of the export in no accepted layout."""
        return quality.date_validation(self.stock_raw)

    def expiry_before_receipt(self) -> DataFrame:
        """Units whose expiry precedes their receipt."""
        return quality.expiry_before_receipt(self.stock_raw)

    def duplicate_unit_rows(self) -> DataFrame:
        """Export rows occurring more than once."""
        return quality.duplicate_unit_rows(self.stock_raw)

    def duplicate_inventory_ids(self) -> DataFrame:
        """Inventory ids on more than one row."""
        return quality.duplicate_inventory_ids(self.stock_raw)

    def material_code_conflicts(self) -> DataFrame:
        """Material keys carried under several material codes."""
        return quality.material_code_conflicts(self.stock_raw)

    def location_spelling_conflicts(self) -> DataFrame:
        """Locations written in more than one way."""
        return quality.location_spelling_conflicts(self.stock_raw)

    def unrecognised_flags(self) -> DataFrame:
        """Acceptance flag values that are not recoded."""
        return quality.unrecognised_flags(self.stock_raw)

    def status_near_misses(self) -> DataFrame:
        """Status spellings that miss exactly 'Released'."""
        return quality.status_near_misses(self.stock_raw)

    def threshold_conflicts(self) -> DataFrame:
        """Materials with more than one threshold row."""
        return quality.threshold_conflicts(self.thresholds)
