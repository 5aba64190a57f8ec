"""Report writing: layout per date and group, reruns, and the Latin-1 CSV round trip."""

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from helpers import canonical
from larder import Audit
from larder.operators import ordering
from larder.plans import audit as audit_module
from larder.plans import runs
from larder.plans.sinks import read_report, report_path, write_report
from larder.sources.readers import read_inputs


def _audit(spark, data_root, as_of="2025-07-01", sheet=None):
    stock, groups, minimum = read_inputs(spark, os.path.join(data_root, "sf0.001"))
    return Audit(stock, groups if sheet is None else sheet(groups), minimum, as_of)


def test_audit_run_counts_equal_the_reports(spark, data_root, scratch_dir):
    audit = _audit(spark, data_root)
    result = {(r["report"], r["group_name"]): r["row_count"]
              for r in runs.audit_run(audit, scratch_dir).collect()}
    detail = {r["group_name"]: r["count"] for r in audit.detail().groupBy("group_name").count().collect()}
    assert {g: n for (rep, g), n in result.items() if rep == "group_detail"} == detail
    assert result[("low_stock", None)] == audit.low_stock().count()
    assert result[("missing_inventory", None)] == audit.missing_inventory().count()
    folders = os.listdir(os.path.join(scratch_dir, "group_detail", "as_of=2025-07-01"))
    assert sorted(f for f in folders if f.startswith("group_name=")) == sorted(
        f"group_name={g}" for g in detail)


def test_detail_files_keep_position_order(spark, data_root, scratch_dir):
    audit = _audit(spark, data_root)
    runs.group_reports_run(audit, scratch_dir)
    folder = glob.glob(os.path.join(scratch_dir, "group_detail", "as_of=2025-07-01", "group_name=pcr"))[0]
    positions = []
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        positions += [r["position"] for r in spark.read.parquet(path).collect()]
    assert positions == list(range(1, len(positions) + 1))


def test_rerun_replaces_the_date_and_keeps_other_dates(spark, data_root, scratch_dir):
    runs.audit_run(_audit(spark, data_root, "2025-06-30"), scratch_dir).collect()
    other = os.path.join(scratch_dir, "group_detail", "as_of=2025-06-30")
    before = {p: open(p, "rb").read() for p in glob.glob(f"{other}/**/*", recursive=True)
              if os.path.isfile(p)}
    widened = _audit(spark, data_root, sheet=lambda g: g.withColumn("extra_group", F.col("pcr")))
    runs.group_reports_run(widened, scratch_dir).collect()
    stale = os.path.join(scratch_dir, "group_detail", "as_of=2025-07-01", "group_name=extra_group")
    assert os.path.isdir(stale)
    first = canonical(runs.audit_run(_audit(spark, data_root), scratch_dir).collect())
    assert not os.path.exists(stale)
    after = {p: open(p, "rb").read() for p in glob.glob(f"{other}/**/*", recursive=True)
             if os.path.isfile(p)}
    assert before == after
    fresh = canonical(runs.audit_run(_audit(spark, data_root), scratch_dir + "-fresh").collect())
    assert first == fresh


def test_csv_round_trip_is_exact(spark, data_root, scratch_dir):
    audit = _audit(spark, data_root)
    back = runs.report_csv_round_trip(audit, scratch_dir)
    assert [(f.name, f.dataType) for f in back.schema] == [
        (f.name, f.dataType) for f in audit.detail().schema]
    assert canonical(back.collect()) == canonical(audit.detail().collect())
    text = open(glob.glob(os.path.join(scratch_dir, "group_detail", "as_of=2025-07-01",
                                       "group_name=*", "*.csv"))[0], "rb").read()
    text.decode("latin-1")


def test_bad_dates_stop_the_run(spark, data_root, scratch_dir):
    audit = _audit(spark, data_root)
    broken = Audit(audit.stock_raw.withColumn("expire_date", F.lit("31/31/2024")),
                   audit.group_sheet, audit.min_stock_raw, dt.date(2025, 7, 1))
    try:
        runs.audit_run(broken, scratch_dir)
    except runs.InputRejected:
        pass
    else:
        raise AssertionError("the run accepted unparsable dates")
    assert not os.path.exists(os.path.join(scratch_dir, "group_detail"))


def test_a_run_lists_the_units_of_groups_once(spark, data_root, scratch_dir, monkeypatch):
    audit, listed = _audit(spark, data_root), []
    expected = {name: canonical(df.collect()) for name, df in (("group_expired", audit.expired()), ("group_untested", audit.untested()))}
    once = Audit._listed
    monkeypatch.setattr(Audit, "_listed", lambda self, *keep: listed.append(keep) or once(self, *keep))
    runs.group_reports_run(audit, scratch_dir)
    assert len(listed) == 1
    for name, rows in expected.items():
        stored = read_report(spark, report_path(scratch_dir, name, "2025-07-01"), audit.expired().schema)
        assert canonical(stored.select(*audit.expired().columns).collect()) == rows


def test_units_are_stored_once_in_listing_order(spark, data_root, scratch_dir, monkeypatch):
    audit, written = _audit(spark, data_root), []
    once = ordering.stored
    for module in (ordering, audit_module):
        monkeypatch.setattr(module, "stored", lambda df, purpose: written.append((purpose, len(df.columns))) or once(df, purpose))
    runs.group_reports_run(audit, scratch_dir)
    assert written == [("sorted", len(audit.units_flagged.columns) + 2)]


def test_csv_dates_have_no_empty_fraction(spark, scratch_dir):
    times = [dt.datetime(2025, 6, 30, 22), dt.datetime(2025, 6, 30, 22, 0, 1, 500000), dt.datetime(1999, 1, 2, 3, 4, 5, 7), None]
    df = spark.createDataFrame([("a", t) for t in times], "name string, at timestamp_ntz").coalesce(1)
    path = write_report(df, scratch_dir, "times", "2025-07-01", "csv")
    lines = open(glob.glob(f"{path}/*.csv")[0], encoding="latin-1").read().splitlines()
    assert lines == ["name,at", "a,2025-06-30 22:00:00", "a,2025-06-30 22:00:01.5", "a,1999-01-02 03:04:05.000007", "a,"]
    assert [r["at"] for r in read_report(spark, path, df.schema, "csv").collect()] == times
