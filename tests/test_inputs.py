"""Inputs as spreadsheets leave them: headers, short rows, dates, and what reports must keep."""

import datetime
import glob
import os

import pytest
from pyspark.sql import functions as F

from larder import Audit
from larder.functions.dates import parse_date_text
from larder.operators.graph import group_clusters
from larder.operators.site import approx_materials_by_location
from larder.plans import jobs, runs
from larder.plans.sinks import read_report, write_group_report, write_report
from larder.sources.ingest import drop_blank_rows, to_membership
from larder.sources.readers import read_table
from larder.streaming import live


def _write(folder, text):
    path = os.path.join(folder, "sheet.csv")
    with open(path, "w", encoding="latin-1") as file:
        file.write(text)
    return path


def test_short_rows_of_a_group_sheet_are_padded(spark, scratch_dir):
    sheet = read_table(spark, _write(scratch_dir, "PCR,ngs,mlpa\nA,B,C\nD\n"), "csv", ragged=True)
    assert sheet.columns == ["PCR", "ngs", "mlpa"]
    found = {tuple(r) for r in to_membership(sheet).collect()}
    assert found == {("PCR", "a"), ("PCR", "d"), ("ngs", "b"), ("mlpa", "c")}


def test_headers_may_hold_dots(spark, scratch_dir):
    raw = read_table(spark, _write(scratch_dir, "matname,Cat. note\nA,x\n,\n"), "csv", line_breaks=False)
    assert [tuple(r) for r in drop_blank_rows(raw).collect()] == [("A", "x")]


def test_every_report_keeps_columns_with_dotted_headers(spark, scratch_dir):
    stock = spark.createDataFrame(
        [("A", "f1", None, "2024-01-01", "Released", "N", "x"), ("a", "f1", None, None, None, "Y", None)],
        "matname string, location_code string, receive_date string, expire_date string, status string, "
        "breakcase string, `Cat. note` string").withColumn("inventoryid", F.lit("i1"))
    sheet = spark.createDataFrame([("a",)], "`PCR v1.2` string")
    minimum = spark.createDataFrame([("A", 5.0, "n7")], "material_name string, min_stock double, `Order no.` string")
    audit = Audit(stock, sheet, minimum, "2025-07-01")
    written = {(r.report, r.group_name): r.row_count for r in runs.audit_run(audit, scratch_dir, "csv").collect()}
    assert written["group_detail", "PCR v1.2"] == 2 and written["low_stock", None] == 1
    assert [r["Cat. note"] for r in audit.expired().collect()] == ["x"]
    assert [r["Order no."] for r in audit.low_stock().collect()] == ["n7"]
    assert audit.stock_take_sample().count() == 2 and audit.duplicate_unit_rows().isEmpty()


def test_written_counts_are_largest_first(spark, data_root, scratch_dir):
    data_dir = os.path.join(data_root, "sf0.001")
    for job in (jobs.stock_count, jobs.low_stock, jobs.group_low_stock):
        rows = job(spark, data_dir, "2025-07-01", f"{scratch_dir}/{job.__name__}")
        files = sorted({r.f for r in rows.select(F.input_file_name().alias("f")).collect()})
        assert files
        for file in files:
            counts = [r.unit_count for r in spark.read.parquet(file).coalesce(1).collect()]
            assert counts == sorted(counts, reverse=True)


def test_unusable_headers_are_named(spark, scratch_dir):
    with pytest.raises(ValueError, match="case_clash"):
        read_table(spark, _write(scratch_dir, "PCR,pcr,\nA,B,C\n"), "csv")


def test_header_check_reads_clashing_parquet_headers(spark, scratch_dir):
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    exact.createDataFrame([("a", "b", "c")], ["PCR", "pcr", " "]).write.parquet(f"{scratch_dir}/group_sheet.parquet")
    found = {tuple(r) for r in jobs.group_sheet_header_check(spark, scratch_dir).collect()}
    assert found == {("PCR", "case_clash"), ("pcr", "case_clash"), (" ", "blank")}


def test_a_trailing_line_break_is_no_date(spark):
    texts = spark.createDataFrame([("2024-03-05",), ("2024-03-05\n",)], "t string")
    assert [r.d is None for r in texts.select(parse_date_text(F.col("t")).alias("d")).collect()] == [False, True]


def test_clusters_follow_a_long_chain(spark):
    names = [f"g{k:02d}" for k in range(12)]
    groups = spark.createDataFrame([(n,) for n in [*names, "lone"]], "group_name string")
    links = [(n, f"m{k + d}") for k, n in enumerate(names) for d in (0, 1)]
    found = group_clusters(groups, spark.createDataFrame(links, "group_name string, material_name string")).collect()
    assert {r.group_name: (r.cluster, r.cluster_size) for r in found} == {**{n: ("g00", 12) for n in names}, "lone": ("lone", 1)}


def test_small_locations_are_counted_exactly(spark):
    units = spark.range(20_000).select((F.col("id") % 2000).cast("string").alias("location"),
                                       F.concat(F.lit("m"), "id").alias("material_name"))
    assert approx_materials_by_location(units).where("round(materials) != 10").count() == 0


def test_written_groups_keep_their_order_when_sorts_spill(spark, scratch_dir):
    rows = spark.range(20_000).select((F.col("id") % 3).cast("string").alias("group_name"), F.col("id").alias("position"))
    path = write_group_report(rows.repartition(2), scratch_dir, "detail", "2025-07-01")
    files = glob.glob(f"{path}/group_name=*/*.parquet")
    assert files
    for file in files:
        found = [r.position for r in spark.read.parquet(file).coalesce(1).collect()]
        assert found == sorted(found)


def test_text_outside_latin1_stops_a_csv_report(spark, scratch_dir):
    rows = spark.createDataFrame([("5 µl",)], "note string")
    path = write_report(rows, scratch_dir, "good", "2025-07-01", "csv")
    assert read_report(spark, path, rows.schema, "csv").first().note == "5 µl"
    with pytest.raises(Exception, match="outside Latin-1"):
        write_report(spark.createDataFrame([("€ 5",)], "note string"), scratch_dir, "bad", "2025-07-01", "csv")


def test_an_empty_feed_gives_no_counts(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/feed")
    feed = spark.readStream.schema("matname string").parquet(f"{scratch_dir}/feed")
    counts = live.stream_material_counts(spark, feed, f"{scratch_dir}/work")
    assert counts.columns == ["material_name", "unit_count"] and counts.isEmpty()


def test_use_first_lists_rank_each_group_by_expiry(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    listed = jobs.expiring_soon_by_group(spark, data_dir, "2025-07-01").collect()
    detail = jobs.group_detail(spark, data_dir, "2025-07-01").where(
        "expires_at >= timestamp_ntz'2025-07-01' and expires_at < timestamp_ntz'2025-07-31'").collect()
    assert listed
    assert sorted(map(str, (r[:-2] for r in listed))) == sorted(str(tuple(v for k, v in r.asDict().items() if k != "position")) for r in detail)
    for row in listed:
        assert row.use_order == 1 + sum(r.group_name == row.group_name and r.expires_at < row.expires_at for r in detail)
        assert row.days_left == (row.expires_at.date() - datetime.date(2025, 7, 1)).days
