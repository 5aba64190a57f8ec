"""A small hand-made audit read from Latin-1 CSV files, with results worked out by hand.

All rows are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from larder import Audit
from larder.sources.readers import read_table

STOCK = """MATCODE,MATNAME,INVENTORYID,LOCATION_CODE,LOTNO,CATNO,RECEIVE_DATE,EXPIRE_DATE,SUPPCODE,STATUS,BREAKCASE
M1,Taq,1,FRZ,L1,C1,2020-01-10,2020-06-14,S1,Released,Y
M1,TAQ,2,FRZ,L1,C1,2020-01-10,2020-06-15,S1,Released,N
M1,taq,3,FRZ,L2,C1,2020-03-02,2021-01-01,S1,Quarantine,N
,,,,,,,,,,
M2,Tips 10µL,4,BENCH,L3,C2,2020-02-01,,S2,Released,Y
M2,Tips 10µL,5,,L3,C2,2020-02-01,,S2,Released,
M3,Flow Cell,6,COLD,L4,C3,2020-05-01,2020-12-01,S3,Released,Y
M4,Ethanol,7,BENCH,L5,C4,2019-01-01,2020-01-01,S2,Released,N
"""
GROUPS = """PCR,NGS,MLPA
Taq,Flow Cell,Probe Mix
Tips 10µL,tips 10µL,
TAQ,,
"""
THRESHOLDS = """Material name,MinStock,Reorder
TAQ,3,10
Tips 10µL,1,20
Flow Cell,,4
Probe Mix,2,5
"""


@pytest.fixture(scope="module")
def audit(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("hand")
    paths = {}
    for name, text in (("stock", STOCK), ("groups", GROUPS), ("thresholds", THRESHOLDS)):
        path = os.path.join(folder, f"{name}.csv")
        with open(path, "w", encoding="latin-1") as handle:
            handle.write(text)
        paths[name] = path
    return Audit(read_table(spark, paths["stock"], "csv"), read_table(spark, paths["groups"], "csv"),
                 read_table(spark, paths["thresholds"], "csv"), as_of="2020-06-15")


def by_group(df, value):
    out = {}
    for row in df.orderBy("group_name", "position").collect():
        out.setdefault(row["group_name"], []).append(row[value])
    return out


def test_blank_rows_go_and_expiry_is_strictly_before(audit):
    units = audit.units.collect()
    assert len(units) == 7
    assert sorted(r["inventory_id"] for r in units if r["expired"] == "Yes") == ["1", "7"]


def test_membership_and_quantities(audit):
    assert audit.membership.count() == 5
    counts = {r["material_name"]: r["current_quantity"] for r in audit.units.collect()}
    assert counts == {"taq": 3, "tips 10µl": 2, "ethanol": 1, "flow cell": 1}


def test_detail_order_and_groups(audit):
    assert by_group(audit.detail(), "inventory_id") == {
        "PCR": ["4", "1", "2", "3", "5"], "NGS": ["4", "6", "5"]}
    assert by_group(audit.expired(), "inventory_id") == {"PCR": ["1"]}
    assert by_group(audit.untested(), "inventory_id") == {"PCR": ["2", "3"]}


def test_summary_and_group_low_stock(audit):
    summary = {(r["group_name"], r["material_name"]): r["unit_count"]
               for r in audit.summary().collect()}
    assert summary == {("PCR", "taq"): 3, ("PCR", "tips 10µl"): 2,
                       ("NGS", "tips 10µl"): 2, ("NGS", "flow cell"): 1}
    low = [(r["group_name"], r["material_name"], r["Reorder"])
           for r in audit.group_low_stock().collect()]
    assert low == [("PCR", "taq", "10")]


def test_breakdowns(audit):
    rows = {(r["group_name"], r["measure"], r["category"]): (r["unit_count"], r["chartable"])
            for r in audit.breakdowns().collect()}
    assert rows == {
        ("PCR", "expired", "No"): (4, True), ("PCR", "expired", "Yes"): (1, True),
        ("NGS", "expired", "No"): (3, False),
        ("PCR", "acceptance", "Yes"): (2, True), ("PCR", "acceptance", "No"): (2, True),
        ("NGS", "acceptance", "Yes"): (2, False),
        ("PCR", "status", "Released"): (4, True), ("PCR", "status", "Quarantine"): (1, True),
        ("NGS", "status", "Released"): (3, False),
        ("PCR", "acceptance_released", "Yes"): (2, True),
        ("PCR", "acceptance_released", "No"): (1, True),
        ("NGS", "acceptance_released", "Yes"): (2, False),
    }
    unchartable = {(r["group_name"], r["measure"]): r["categories"]
                   for r in audit.unchartable().collect()}
    assert unchartable == {**{("NGS", m): 1 for m in ("expired", "acceptance", "status",
                                                       "acceptance_released")},
                           **{("MLPA", m): 0 for m in ("expired", "acceptance", "status",
                                                        "acceptance_released")}}


def test_reconciliation(audit):
    missing = sorted((r["material_name"], r["issue"]) for r in audit.missing_inventory().collect())
    assert missing == [("ethanol", "ungrouped"), ("probe mix", "unstocked")]
    assert tuple(audit.reconciliation_status().first()) == (False, 1, 1)


def test_reorder_lists(audit):
    count = {r["material_name"]: r["order_now"] for r in audit.stock_count().collect()}
    assert count == {"taq": True, "tips 10µl": False, "flow cell": False}
    assert [r["material_name"] for r in audit.low_stock().collect()] == ["taq"]
    assert [r["material_name"] for r in audit.stock_outs().collect()] == ["probe mix"]


def test_a_second_threshold_row_gives_a_second_reorder_row(spark, audit):
    extra = spark.createDataFrame([("Taq", "5", "7")], "`Material name` string, MinStock string, Reorder string")
    doubled = Audit(audit.stock_raw, audit.group_sheet, audit.min_stock_raw.unionByName(extra),
                    as_of="2020-06-15")
    rows = sorted((r["min_stock"], r["order_now"]) for r in doubled.low_stock().collect())
    assert rows == [(3.0, True), (5.0, True)]


def test_unparsable_date_fails_the_units_table(spark, audit):
    junk = audit.stock_raw.withColumn("EXPIRE_DATE", F.lit("junk"))
    with pytest.raises(Exception, match="unrecognised date text"):
        Audit(junk, audit.group_sheet, audit.min_stock_raw, as_of="2020-06-15").units.collect()
    rows = Audit(junk, audit.group_sheet, audit.min_stock_raw, as_of="2020-06-15").date_validation()
    # Every row, the former blank one included, now carries the junk expiry.
    assert rows.count() == 8
