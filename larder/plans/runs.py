"""The audit's batch runs: build reports for one date, write them, and account for them.

Each run checks its inputs first (date text, group sheet headers), writes its reports under
the audit date, and returns a DataFrame read back from what was stored, so the returned counts
describe the files, not an in-memory intermediate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import every
from larder.operators.changes import repaired_export, stock_changes
from larder.operators.groups import is_expired, is_untested
from larder.operators.site import largest_first
from larder.plans.audit import Audit
from larder.plans.sinks import read_report, report_path, write_group_report, write_report
from larder.sources.readers import STOCK_TABLE, header_problems, table_path

# The per-group reports in writing order, and the site reports.
GROUP_REPORTS = ("group_detail", "group_summary", "group_expired", "group_untested",
                 "group_low_stock", "group_breakdowns")
SITE_REPORTS = ("missing_inventory", "stock_count", "low_stock")


class InputRejected(ValueError):
    """The inputs fail a check that must pass before any report is written."""


def check_inputs(audit: Audit, sample: int = 5) -> None:
    """Stop the run on unusable group sheet headers or unparsable export dates.

    Units are stored as the run will read them; the export is searched for the dates at fault only
    if that fails.
    """
    problems = header_problems(audit.group_sheet.columns)
    if problems:
        raise InputRejected(f"group sheet headers are unusable: {problems}")
    try:
        audit.store_units()
    except PySparkException as error:
        examples = [tuple(r) for r in audit.date_validation().limit(sample).collect()]
        if not examples:
            raise
        raise InputRejected(f"stock export has date text in no accepted layout, e.g. {examples}") from error


def _group_reports(audit: Audit) -> dict[str, DataFrame]:
    by_position = [F.col("group_name"), F.col("position")]
    return {
        "group_detail": audit.detail(),
        "group_summary": audit.summary().orderBy(*by_position),
        "group_low_stock": audit.group_low_stock().orderBy(
            "group_name", *largest_first()),
        "group_breakdowns": audit.breakdowns().orderBy("group_name", "measure", "category"),
    }


# Reports that hold some rows of the written group detail, at their positions there.
DETAIL_PARTS = {"group_expired": is_expired, "group_untested": is_untested}


def _write_group_reports(audit: Audit, output_root: str, fmt: str) -> list[DataFrame]:
    """Write the per-group reports and return the counts of each.

    Those that are part of the detail are cut from its files, so units are joined to their groups and
    numbered once.
    """
    reports = _group_reports(audit)
    detail, counted = reports["group_detail"], []
    for report in GROUP_REPORTS:
        if report in DETAIL_PARTS:
            stored = read_report(audit.spark, report_path(output_root, "group_detail", audit.as_of), detail.schema, fmt)
            df = stored.select(*every(detail)).where(DETAIL_PARTS[report]())
        else:
            df = reports[report]
        path = write_group_report(df, output_root, report, audit.as_of, fmt)
        counted.append(_count_group_report(audit, path, df, report, fmt))
    return counted


def _site_reports(audit: Audit) -> dict[str, DataFrame]:
    return {
        "missing_inventory": audit.missing_inventory().orderBy("issue", "material_name"),
        "stock_count": audit.stock_count().orderBy(*largest_first()),
        "low_stock": audit.low_stock().orderBy(*largest_first()),
    }


def _count_group_report(audit: Audit, path: str, df: DataFrame, report: str,
                        fmt: str) -> DataFrame:
    stored = read_report(audit.spark, path, df.schema, fmt)
    return (stored.groupBy("group_name").agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(report).alias("report"), "group_name", "row_count"))


def _count_site_report(audit: Audit, path: str, df: DataFrame, report: str,
                        fmt: str) -> DataFrame:
    stored = read_report(audit.spark, path, df.schema, fmt)
    return stored.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(report).alias("report"), F.lit(None).cast("string").alias("group_name"),
        "row_count")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def group_reports_run(audit: Audit, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Write the six per-group reports and return ``(report, group_name, row_count)``.

    A group whose members have no units has no rows, so it gets no folder at all.
    """
    check_inputs(audit)
    return _union(_write_group_reports(audit, output_root, fmt))


def audit_run(audit: Audit, output_root: str, fmt: str = "parquet") -> DataFrame:
    """The whole audit for one date: six per-group and three site reports.

    Returns one row per written report and group; a site report has exactly one row with a
    null group, even when it is empty. Rerunning for the same date replaces that date's
    output completely and leaves other dates untouched.
    """
    check_inputs(audit)
    counted = _write_group_reports(audit, output_root, fmt)
    for report, df in _site_reports(audit).items():
        path = write_report(df, output_root, report, audit.as_of, fmt)
        counted.append(_count_site_report(audit, path, df, report, fmt))
    return _union(counted)


def reconciliation_run(audit: Audit, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Write the list of differences (even when empty) and the one-line verdict.

    Returns the stored differences: ``material_name`` and ``issue``.
    """
    missing = audit.missing_inventory().orderBy("issue", "material_name")
    path = write_report(missing, output_root, "missing_inventory", audit.as_of, fmt)
    write_report(audit.reconciliation_status(), output_root, "reconciliation_status",
                 audit.as_of, fmt)
    return read_report(audit.spark, path, missing.schema, fmt)


def reorder_run(audit: Audit, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Write the complete stock count and the low stock list for the date.

    Returns the stored stock count with ``low``, true for the rows of the low stock list.
    """
    count = audit.stock_count().orderBy(*largest_first())
    path = write_report(count, output_root, "stock_count", audit.as_of, fmt)
    write_report(audit.low_stock().orderBy(*largest_first()), output_root, "low_stock", audit.as_of, fmt)
    return read_report(audit.spark, path, count.schema, fmt).withColumn("low", F.col("order_now"))


def purchase_order_run(audit: Audit, offers: DataFrame, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Write one order per supplier, and apart from them what can't be ordered yet.

    That list holds the materials without an offer or a quantity. Returns all stored lines.
    """
    lines = audit.purchase_orders(offers)
    ready = F.col("supplier_code").isNotNull() & F.col("quantity").isNotNull()
    orders = (lines.where(ready).withColumn("supplier", F.col("supplier_code"))
              .orderBy("supplier", "material_name"))
    paths = [write_group_report(orders, output_root, "purchase_orders", audit.as_of, fmt, by="supplier"),
             write_report(lines.where(~ready).orderBy("material_name"), output_root, "not_orderable", audit.as_of, fmt)]
    return _union([read_report(audit.spark, path, lines.schema, fmt).select(*every(lines)) for path in paths])


def stock_valuation_run(audit: Audit, offers: DataFrame, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Write the value of each material's stock for the date and return it as stored."""
    value = audit.stock_valuation(offers).orderBy("material_name")
    path = write_report(value, output_root, "stock_valuation", audit.as_of, fmt)
    return read_report(audit.spark, path, value.schema, fmt)


def lot_recall_run(audit: Audit, notice: str, output_root: str) -> DataFrame:
    """Write the units to pull, shelf by shelf, and the materials that run low without them.

    Returns the stored units.
    """
    units, effects = audit.recall(notice)
    units = units.orderBy("location", "material_name", "inventory_id")
    path = write_report(units, output_root, "recalled_units", audit.as_of)
    low = effects.where("low_after").drop("low_after").orderBy("material_name")
    write_report(low, output_root, "low_after_recall", audit.as_of)
    return read_report(audit.spark, path, units.schema)


def material_identity_run(audit: Audit, output_root: str, fmt: str = "parquet") -> DataFrame:
    """Write which stocked names are one material, and return the table as stored."""
    names = audit.one_material().orderBy("material", "material_name")
    path = write_report(names, output_root, "material_identity", audit.as_of, fmt)
    return read_report(audit.spark, path, names.schema, fmt)


def stock_changes_run(earlier: DataFrame, later: DataFrame, output_root: str, as_of: str | dt.date,
                      fmt: str = "parquet") -> DataFrame:
    """Write which units arrived, left or changed between two exports, for the later one's date."""
    changes = stock_changes(earlier, later).orderBy("change", "inventory_id")
    path = write_report(changes, output_root, "stock_changes", as_of, fmt)
    return read_report(later.sparkSession, path, changes.schema, fmt)


def stock_export_repair(raw: DataFrame, output_root: str) -> DataFrame:
    """Write the repaired export and, apart from it, the rows no audit can use with the reason.

    They go to ``stock_export.parquet`` and ``set_aside.parquet``, so that an audit can read the folder
    next. Returns the stored export.
    """
    repaired, aside = repaired_export(raw)
    path = table_path(output_root, STOCK_TABLE)
    aside.write.parquet(table_path(output_root, "set_aside"))
    repaired.write.parquet(path)
    return raw.sparkSession.read.schema(raw.schema).parquet(path)


def report_csv_round_trip(audit: Audit, output_root: str) -> DataFrame:
    """Write the group detail as Latin-1 CSV per group and read it back with its schema."""
    detail = audit.detail()
    path = write_group_report(detail, output_root, "group_detail", audit.as_of, "csv")
    return read_report(audit.spark, path, detail.schema, "csv").select(*every(detail))
