"""Streams: final results equal the batch reports, and a restart neither loses nor repeats rows."""

import contextlib
import datetime as dt
import io
import os
import random

from pyspark.sql import functions as F

from helpers import canonical
from larder import Audit
from larder.streaming import live


def _split_export(spark, data_root, folder, parts):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "stock_export.parquet"))
    pieces = raw.withColumn("_piece", F.abs(F.xxhash64(*raw.columns)) % parts)
    for i in range(parts):
        pieces.where(F.col("_piece") == i).drop("_piece").write.parquet(f"{folder}/part{i}")
    return raw


def test_counts_resume_without_double_counting(spark, data_root, scratch_dir):
    source = f"{scratch_dir}/source"
    raw = _split_export(spark, data_root, f"{scratch_dir}/staging", 4)
    work = f"{scratch_dir}/work"
    for i in range(4):
        staged = spark.read.parquet(f"{scratch_dir}/staging/part{i}")
        staged.write.mode("append").parquet(source)
        stream = live.read_export_stream(spark, source, raw.schema, max_files_per_trigger=1)
        current = live.stream_material_counts(spark, stream, work)
    audit = Audit(raw, raw.select(F.lit("x").alias("g")), raw.select(
        F.col("matname").alias("material_name"), F.lit(1.0).alias("min_stock")), "2025-07-01")
    assert canonical(current.collect()) == canonical(audit.counts.collect())


def test_expired_stream_appends_each_unit_once(spark, data_root, scratch_dir):
    source = f"{scratch_dir}/source"
    raw = _split_export(spark, data_root, source, 3)
    work = f"{scratch_dir}/work"
    for _ in range(2):
        stream = live.read_export_stream(spark, f"{source}/part*", raw.schema)
        out = live.stream_expired_units(spark, stream, "2025-07-01", work)
    audit = Audit(raw, raw.select(F.lit("x").alias("g")), raw.select(
        F.col("matname").alias("material_name"), F.lit(1.0).alias("min_stock")), "2025-07-01")
    expected = audit.site_expired_units().select(
        "inventory_id", "material_name", "location", "lot_number", "expires_at")
    assert canonical(out.collect()) == canonical(expected.collect())


def test_state_survives_restarts_and_reads_one_snapshot(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(live, "SNAPSHOT_BATCHES", 3)
    schema = "matname string, n int"
    for day in range(8):
        names = [("Taq", day), (f"m{day % 3}", day), (None, day)]
        spark.createDataFrame(names, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        if day % 2:
            feed = live.read_export_stream(spark, f"{scratch_dir}/feed", spark.read.parquet(f"{scratch_dir}/feed").schema, 1)
            state = live.stream_material_counts(spark, feed, f"{scratch_dir}/work")
            assert {r.material_name: r.unit_count for r in state.collect()} == {
                "taq": day + 1, **{f"m{k}": (day - k) // 3 + 1 for k in range(min(3, day + 1))}}
    assert any("until=5" in f for f in state.inputFiles())
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        state.explain()
    assert "(batch_id" in plan.getvalue() and "> 5)" in plan.getvalue().split("PartitionFilters")[1]


def test_unit_states_take_the_newest_row_and_drop_replaced_ones(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(live, "SNAPSHOT_BATCHES", 3)
    rng = random.Random(5)
    schema = "inventoryid string, matname string, location_code string, status string, breakcase string, exported_at timestamp_ntz"
    feed, seen, expected = f"{scratch_dir}/feed", [], {}
    for day in range(11):
        rows = [(rng.choice(["u1", "u2", "u3", "u4", None]), rng.choice(["Taq", "dNTP", None]), rng.choice("ABC"), "Released", None,
                 rng.choice([None, dt.datetime(2025, 6, rng.randint(1, 30))])) for _ in range(6)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(feed)
        seen += rows
        if day in (1, 6, 10):  # stopped and resumed in between
            stream = live.read_export_stream(spark, feed, spark.createDataFrame([], schema).schema, 1)
            state = live.stream_unit_state(spark, stream, f"{scratch_dir}/work")
            for unit in {r[0] for r in seen if r[0]}:
                newest = max((r for r in seen if r[0] == unit), key=lambda r: (r[5] or dt.datetime.min, r[1] or "", r[2]))
                expected[unit] = (newest[1] and newest[1].lower(), *newest[2:])
            assert {r.unit_id: tuple(r)[1:] for r in state.collect()} == expected
    stored = spark.read.parquet(f"{scratch_dir}/work/unit_state/changes")
    assert stored.select("slot").distinct().count() <= 3
    for table in (0, 1):
        units = spark.read.parquet(f"{scratch_dir}/work/unit_state/table_{table}")
        assert units.count() == units.select("unit_id").distinct().count() > 0
