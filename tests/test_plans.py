"""Plan shape: no Python UDFs or cartesian products, pruned scans, and positions over skew."""

import os
import random

from pyspark.sql import Row, Window
from pyspark.sql import functions as F

from larder import Audit
from larder.functions import every, sort_column
from larder.operators.groups import listing_order
from larder.operators.ordering import with_position


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_reports_stay_in_the_jvm(spark, data_root):
    audit = Audit.from_folder(spark, os.path.join(data_root, "sf0.001"), "2025-07-01")
    for df in (audit.breakdowns(), audit.low_stock(), audit.missing_inventory(),
               audit.group_overlap(), audit.expiry_by_date_series(), audit.duplicate_unit_rows()):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_counts_read_only_the_name_column(spark, data_root):
    audit = Audit.from_folder(spark, os.path.join(data_root, "sf0.001"), "2025-07-01")
    plan = _plan(audit.stock_count())
    scan = [line for line in plan.splitlines() if "stock_export" in line][0]
    assert "matname" in scan and "comments" not in scan


def test_positions_match_row_number_on_a_skewed_group(spark):
    random.seed(7)
    rows = [Row(g="hot" if random.random() < 0.4 else f"g{random.randint(0, 30)}",
                k=random.randint(0, 50), v=random.choice([None, "a", "b", "c"]))
            for _ in range(3000)]
    df = spark.createDataFrame(rows).repartition(7)
    order = [sort_column("k", "desc"), sort_column("v")]
    ours = with_position(df, ["g"], order).collect()
    expected = df.withColumn("position", F.row_number().over(
        Window.partitionBy("g").orderBy(*order))).collect()
    assert sorted(map(tuple, ours), key=str) == sorted(map(tuple, expected), key=str)


def test_detail_positions_match_row_number(spark, data_root):
    audit = Audit.from_folder(spark, os.path.join(data_root, "sf0.001"), "2025-07-01")
    found = audit.detail()
    order = Window.partitionBy("group_name").orderBy(*listing_order(audit.units.columns))
    expected = (audit.units.join(audit.membership, "material_name")
                .select("group_name", *every(audit.units), F.row_number().over(order).alias("position")))
    assert found.columns == expected.columns
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)
    expired = sorted(map(tuple, audit.expired().collect()), key=str)
    assert expired == sorted(map(tuple, found.where("expired = 'Yes'").collect()), key=str)


def test_units_are_sorted_once_and_hot_materials_split(spark):
    """One invented material holds most units; the join to its groups must not do it in one task."""
    units = spark.range(60_000).select(
        F.when(F.col("id") % 4 > 0, "hot").otherwise(F.concat(F.lit("m"), F.col("id") % 500)).alias("matname"),
        F.concat(F.lit("note "), F.sha2(F.col("id").cast("string"), 512)).alias("comments"),
        *[F.lit(None).cast("string").alias(c) for c in
          ("location_code", "receive_date", "expire_date", "status", "breakcase", "inventoryid")])
    sheet = spark.createDataFrame([("hot", "hot"), ("m4", "m8")], "pcr string, ngs string")
    minimum = spark.createDataFrame([], "material_name string, min_stock double")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k", "spark.sql.files.maxPartitionBytes": "512k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        detail = Audit(units, sheet, minimum, "2025-07-01").detail()
        assert len(detail.collect()) == 2 * 45_000 + 2 * 120
        plan = _plan(detail)
        hot = [r["count"] for r in detail.where("material_name = 'hot'").groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k in settings:
            spark.conf.unset(k)
    assert sum(hot) == 90_000 and max(hot) < 90_000 / 2
    final = plan.split("Initial Plan")[0]
    assert "location" not in "".join(line for line in final.splitlines() if " Sort [" in line)


def test_numbering_a_list_shuffles_its_rows_once(spark, data_root):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    audit = Audit.from_folder(spark, os.path.join(data_root, "sf0.001"), "2025-07-01")
    try:
        spark.conf.set(threshold, "-1")
        plan = _plan(audit.detail())
    finally:
        spark.conf.unset(threshold)
    assert plan.count("rangepartitioning(") == 1 and "rangepartitioning(_part" in plan
    assert "SortMergeJoin [group_name" not in plan


def test_expiring_units_are_parsed_once(spark, data_root):
    audit = Audit.from_folder(spark, os.path.join(data_root, "sf0.001"), "2025-07-01")
    assert "stock_export" not in _plan(audit.expiring_soon_by_group())


def test_samples_and_copies_need_no_shuffle_of_whole_rows(spark, data_root):
    audit = Audit.from_folder(spark, os.path.join(data_root, "sf0.001"), "2025-07-01")
    assert "keys=[_fp" not in _plan(audit.duplicate_unit_rows())
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = _plan(audit.stock_take_sample())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Only the groups' sizes, a row each, are joined to each other by shuffle.
    assert all("LeftOuter" in line for line in plan.splitlines() if "SortMergeJoin [group_name" in line)


def test_units_are_not_sorted_to_learn_their_quantity(spark, data_root, monkeypatch):
    # As over an export with too many materials to send their counts to every task.
    monkeypatch.setattr("larder.session.SMALL_LOOKUP_ROWS", 0)
    audit = Audit.from_folder(spark, os.path.join(data_root, "sf0.001"), "2025-07-01")
    plan = _plan(audit.units)
    assert "ShuffledHashJoin [material_name" in plan and "SortMergeJoin" not in plan


def test_listed_units_meet_their_material_once(spark, data_root, monkeypatch):
    # The join that brings the groups brings the quantity too; before, all units were shuffled for it first.
    audit = Audit.from_folder(spark, os.path.join(data_root, "sf0.001"), "2025-07-01")
    expected = audit.units.join(audit.membership, "material_name").agg(F.sum("current_quantity")).first()
    monkeypatch.setattr("larder.plans.audit.with_current_quantity", None)
    assert audit.detail().agg(F.sum("current_quantity")).first() == expected


def test_units_stay_with_their_piece_to_meet_their_groups(spark, data_root, monkeypatch):
    # As over an export with too many materials to send their groups to every task.
    monkeypatch.setattr("larder.session.SMALL_LOOKUP_ROWS", 0)
    audit = Audit.from_folder(spark, os.path.join(data_root, "sf0.001"), "2025-07-01")
    for listed in (audit.detail(), audit.untested()):
        assert "hashpartitioning(material_name" not in _plan(listed)
