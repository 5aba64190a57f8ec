"""Ready-to-run audit jobs over a folder holding the three input tables.

Every job takes the session and the folder (``stock_export.parquet``, ``group_sheet.parquet``
and ``min_stock.parquet``) and returns a DataFrame. ``as_of`` defaults to
today. Jobs that store a report write it under ``output_root`` (by default a
fresh folder under the session's checkpoint folder) and return what was stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from larder.functions import every
from larder.operators.site import largest_first
from larder.plans import runs
from larder.plans.audit import Audit
from larder.plans.sinks import read_report, write_group_report, write_report
from larder.session import new_work_folder
from larder.sources.ingest import header_check
from larder.sources.readers import (GROUP_TABLE, OFFER_TABLE, STOCK_TABLE, read_table,
                                    table_headers, table_path)
from larder.streaming import live

AsOf = str | dt.date | None


def _root(spark: SparkSession, output_root: str | None, purpose: str) -> str:
    return output_root or new_work_folder(spark, purpose)


def _stored(audit: Audit, df: DataFrame, report: str, output_root: str | None,
            per_group: bool) -> DataFrame:
    root = _root(audit.spark, output_root, "reports")
    write = write_group_report if per_group else write_report
    path = write(df, root, report, audit.as_of)
    return read_report(audit.spark, path, df.schema).select(*every(df))


# Ingest ------------------------------------------------------------------------------------

def stock_export_ingest(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                        output_root: str | None = None) -> DataFrame:
    """Clean the raw export into the units table, write it, and return what was stored."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return _stored(audit, audit.units, "units", output_root, per_group=False)


def group_sheet_ingest(spark: SparkSession, data_dir: str,
                       output_root: str | None = None) -> DataFrame:
    """Unpivot the group sheet into distinct membership pairs, write and return them."""
    audit = Audit.from_folder(spark, data_dir, dt.date.today())
    return _stored(audit, audit.membership, "membership", output_root, per_group=False)


def min_stock_ingest(spark: SparkSession, data_dir: str,
                     output_root: str | None = None) -> DataFrame:
    """Key the minimum stock table by lower-case name, write and return it."""
    audit = Audit.from_folder(spark, data_dir, dt.date.today())
    return _stored(audit, audit.thresholds, "thresholds", output_root, per_group=False)


def group_sheet_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sheet headers that are blank or equal apart from case."""
    return header_check(spark, table_headers(spark, table_path(data_dir, GROUP_TABLE)))


def date_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export date cells in no accepted layout."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).date_validation()


# Per-group reports -------------------------------------------------------------------------

def group_detail(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                 output_root: str | None = None) -> DataFrame:
    """The detailed stock list per group, written per group in listing order."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return _stored(audit, audit.detail(), "group_detail", output_root, per_group=True)


def group_summary(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                  output_root: str | None = None) -> DataFrame:
    """Units per group and member material, written per group."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    summary = audit.summary().orderBy("group_name", "position")
    return _stored(audit, summary, "group_summary", output_root, per_group=True)


def group_expired(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                  output_root: str | None = None) -> DataFrame:
    """Expired units per group, written per group."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return _stored(audit, audit.expired(), "group_expired", output_root, per_group=True)


def group_untested(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                   output_root: str | None = None) -> DataFrame:
    """Units per group not yet acceptance tested, written per group."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return _stored(audit, audit.untested(), "group_untested", output_root, per_group=True)


def released_untested_units(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Released units per group not yet acceptance tested."""
    return Audit.from_folder(spark, data_dir, as_of).released_untested()


def group_low_stock(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                    output_root: str | None = None) -> DataFrame:
    """Per group, member materials to reorder, written per group."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    low = audit.group_low_stock().orderBy("group_name", *largest_first())
    return _stored(audit, low, "group_low_stock", output_root, per_group=True)


def group_breakdowns(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Units per group, measure and category behind the pie charts."""
    return Audit.from_folder(spark, data_dir, as_of).breakdowns()


def unchartable_breakdowns(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Group pie charts with fewer than two categories."""
    return Audit.from_folder(spark, data_dir, as_of).unchartable()


def group_coverage(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per group: members listed and stocked, units and expired units."""
    return Audit.from_folder(spark, data_dir, as_of).group_coverage()


def group_disposal_summary(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per group and material: expired, total and remaining units."""
    return Audit.from_folder(spark, data_dir, as_of).group_disposal_summary()


def untested_backlog_age(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per group, the untested backlog and its age since receipt."""
    return Audit.from_folder(spark, data_dir, as_of).untested_backlog_age()


def expiry_by_date_series(spark: SparkSession, data_dir: str, first: AsOf = None,
                          last: AsOf = None) -> DataFrame:
    """Expired units per group on every day of a date range (default: six months to as_of)."""
    return Audit.from_folder(spark, data_dir, last).expiry_by_date_series(first, last)


def stock_take_sample(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                      per_group: int = 10, seed: int = 0) -> DataFrame:
    """A seeded random sample of units per group for a shelf spot check."""
    return Audit.from_folder(spark, data_dir, as_of).stock_take_sample(per_group, seed)


def group_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of groups sharing materials."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).group_overlap()


def group_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups merged transitively through shared materials."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).group_clusters()


# Site reports ------------------------------------------------------------------------------

def material_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of every material, largest first."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).material_counts()


def stock_count(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                output_root: str | None = None) -> DataFrame:
    """The complete stock count, written under the audit date."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return _stored(audit, audit.stock_count().orderBy(*largest_first()), "stock_count", output_root, per_group=False)


def low_stock(spark: SparkSession, data_dir: str, as_of: AsOf = None,
              output_root: str | None = None) -> DataFrame:
    """Materials to reorder, written under the audit date."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return _stored(audit, audit.low_stock().orderBy(*largest_first()), "low_stock", output_root, per_group=False)


def stock_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold rows of materials with no units."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).stock_outs()


def purchase_list_by_supplier(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Materials to reorder with the suppliers of their units."""
    return Audit.from_folder(spark, data_dir, as_of).purchase_list_by_supplier()


def _offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, OFFER_TABLE))


def group_reorder_value(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Per group, units to order for materials at or below their minimum, and their cost."""
    return Audit.from_folder(spark, data_dir, as_of).group_reorder_value(_offers(spark, data_dir))


def expiry_shortage_forecast(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """When expiry alone will leave each material at or below its minimum stock."""
    return Audit.from_folder(spark, data_dir, as_of).expiry_shortage_forecast()


def site_expired_units(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Every expired unit on site."""
    return Audit.from_folder(spark, data_dir, as_of).site_expired_units()


def nameless_units(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Units without a material name."""
    return Audit.from_folder(spark, data_dir, as_of).nameless_units()


def future_receipts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Units received after the audit date."""
    return Audit.from_folder(spark, data_dir, as_of).future_receipts()


def expiring_soon(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                  days: int = 30) -> DataFrame:
    """Units expiring within the next ``days`` days."""
    return Audit.from_folder(spark, data_dir, as_of).expiring_soon(days)


def expiring_soon_by_group(spark: SparkSession, data_dir: str, as_of: AsOf = None, days: int = 30,
                           output_root: str | None = None) -> DataFrame:
    """Write each group's use-first list: units expiring within ``days`` days, soonest first."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    listed = audit.expiring_soon_by_group(days).orderBy("group_name", "use_order")
    return _stored(audit, listed, "expiring_soon_by_group", output_root, per_group=True)


def material_audit_summary(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """One line per material combining the audit's findings."""
    return Audit.from_folder(spark, data_dir, as_of).material_audit_summary()


def location_material_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units of each material per storage location."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).location_material_counts()


def supplier_expiry_counts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Units and expired units per supplier."""
    return Audit.from_folder(spark, data_dir, as_of).supplier_expiry_counts()


def lot_expiry_counts(spark: SparkSession, data_dir: str, as_of: AsOf = None) -> DataFrame:
    """Units and expired units per material and lot."""
    return Audit.from_folder(spark, data_dir, as_of).lot_expiry_counts()


def approx_materials_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct materials per storage location."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).approx_materials_by_location()


# Reconciliation and input checks -----------------------------------------------------------

def missing_inventory(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                      output_root: str | None = None) -> DataFrame:
    """Stocked materials in no group and grouped materials without stock, written by date."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return _stored(audit, audit.missing_inventory(), "missing_inventory", output_root,
                   per_group=False)


def reconciliation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-line verdict: do stock and group sheet name the same materials?"""
    return Audit.from_folder(spark, data_dir, dt.date.today()).reconciliation_status()


def near_miss_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material keys that differ only by surrounding white space."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).near_miss_names()


def misspelt_name_matches(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Nearest stocked names of listed names that match no stock, within ``max_distance`` edits."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).misspelt_names(max_distance)


def expiry_before_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units whose expiry precedes their receipt."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).expiry_before_receipt()


def duplicate_unit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows occurring more than once."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).duplicate_unit_rows()


def duplicate_inventory_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inventory ids carried by several rows."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).duplicate_inventory_ids()


def material_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Material keys under several material codes."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).material_code_conflicts()


def location_spelling_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Storage locations written in more than one way."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).location_spelling_conflicts()


def unrecognised_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceptance flag values that are not recoded."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).unrecognised_flags()


def status_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status values that miss exactly 'Released'."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).status_near_misses()


def threshold_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materials with more than one minimum stock row."""
    return Audit.from_folder(spark, data_dir, dt.date.today()).threshold_conflicts()


# Runs --------------------------------------------------------------------------------------

def audit_run(spark: SparkSession, data_dir: str, as_of: AsOf = None,
              output_root: str | None = None) -> DataFrame:
    """The whole daily audit, written under the audit date; one row per report and group."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return runs.audit_run(audit, _root(spark, output_root, "audit"))


def group_reports_run(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                      output_root: str | None = None) -> DataFrame:
    """The six per-group reports, written per group under the audit date."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return runs.group_reports_run(audit, _root(spark, output_root, "audit"))


def reconciliation_run(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                       output_root: str | None = None) -> DataFrame:
    """Write the reconciliation for the date and return the stored differences."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return runs.reconciliation_run(audit, _root(spark, output_root, "audit"))


def reorder_run(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                output_root: str | None = None) -> DataFrame:
    """Write the stock count and the low stock list; return the count with ``low``."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return runs.reorder_run(audit, _root(spark, output_root, "audit"))


def purchase_order_run(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                       output_root: str | None = None) -> DataFrame:
    """Write priced purchase orders per supplier and return all their lines."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return runs.purchase_order_run(audit, _offers(spark, data_dir), _root(spark, output_root, "orders"))


def stock_valuation_run(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                        output_root: str | None = None) -> DataFrame:
    """Write and return what each material's usable and expired units are worth."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return runs.stock_valuation_run(audit, _offers(spark, data_dir), _root(spark, output_root, "valuation"))


def lot_recall_run(spark: SparkSession, data_dir: str, as_of: AsOf = None, notice: str = "lot recalled by supplier",
                   output_root: str | None = None) -> DataFrame:
    """Write and return the units of all lots that a comment with ``notice`` recalls."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return runs.lot_recall_run(audit, notice, _root(spark, output_root, "recall"))


def material_identity_run(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                          output_root: str | None = None) -> DataFrame:
    """Write and return which stocked names are one material by the codes they share."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return runs.material_identity_run(audit, _root(spark, output_root, "identity"))


def stock_export_repair(spark: SparkSession, data_dir: str, output_root: str | None = None) -> DataFrame:
    """Write and return the export with one spelling per name and no repeats; unusable rows go apart."""
    raw = read_table(spark, table_path(data_dir, STOCK_TABLE))
    return runs.stock_export_repair(raw, _root(spark, output_root, "repaired"))


def spreadsheet_audit_run(spark: SparkSession, stock_path: str, groups_path: str, thresholds_path: str,
                          as_of: AsOf = None, output_root: str | None = None) -> DataFrame:
    """The whole audit from spreadsheet text to spreadsheet text.

    The three inputs are CSV files, or folders of them, in Latin-1; cells missing at the end of a
    line are empty. Reports are written in the same way.
    """
    inputs = [read_table(spark, path, "csv", ragged=path == groups_path)
              for path in (stock_path, groups_path, thresholds_path)]
    return runs.audit_run(Audit(*inputs, as_of=as_of), _root(spark, output_root, "audit"), fmt="csv")


def report_csv_round_trip(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                          output_root: str | None = None) -> DataFrame:
    """Write the group detail as Latin-1 CSV per group and return it as read back."""
    audit = Audit.from_folder(spark, data_dir, as_of)
    return runs.report_csv_round_trip(audit, _root(spark, output_root, "csv-reports"))


# Streams -----------------------------------------------------------------------------------

def _export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, STOCK_TABLE)
    schema = read_table(spark, path).schema
    return live.read_export_stream(spark, path, schema)


def stream_material_counts(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Units per material kept current from the export as a stream."""
    work = _root(spark, work_dir, "stream")
    return live.stream_material_counts(spark, _export_stream(spark, data_dir), work)


def stream_low_stock(spark: SparkSession, data_dir: str,
                     work_dir: str | None = None) -> DataFrame:
    """The reorder list kept current from the export as a stream."""
    work = _root(spark, work_dir, "stream")
    thresholds = Audit.from_folder(spark, data_dir, dt.date.today()).thresholds
    return live.stream_low_stock(spark, _export_stream(spark, data_dir), thresholds, work)


def stream_expired_units(spark: SparkSession, data_dir: str, as_of: AsOf = None,
                         work_dir: str | None = None) -> DataFrame:
    """Expired units appended to a disposal list as the export streams in."""
    work = _root(spark, work_dir, "stream")
    day = Audit.from_folder(spark, data_dir, as_of).as_of
    return live.stream_expired_units(spark, _export_stream(spark, data_dir), day, work)


def export_rows_per_window(spark: SparkSession, data_dir: str,
                           work_dir: str | None = None) -> DataFrame:
    """Export rows per 15-minute window of the export stamp."""
    work = _root(spark, work_dir, "stream")
    return live.export_rows_per_window(spark, _export_stream(spark, data_dir), work)
