"""Comparing and repairing exports, misspelt names, and an audit of spreadsheet text. All rows are made up."""

import os
import random

from pyspark.sql import functions as F

from larder.operators import matching
from larder.operators.changes import repaired_export, stock_changes
from larder.operators.matching import misspelt_names
from larder.plans import jobs
from larder.session import stored

HEADERS = "MatName string, inventoryid string, location_code string, status string, breakcase string"


def test_changes_between_two_exports(spark):
    before = spark.createDataFrame([
        ("Taq", "same", "A", "Released", None), ("Taq", "same", "A", "Released", None), ("TAQ", "same", "B", None, "Y"),
        ("Taq", "moved", "A", "Released", "Y"), ("b", "gone", "A", None, None), ("A", "gone", "A", None, None),
        ("Taq", "flag", "A", "Released", None), (None, None, "A", "Released", "Y")], HEADERS)
    after = spark.createDataFrame([
        ("Taq", "same", "B", None, "Y"), ("Taq", "same", "A", "Released", None), ("New name", "moved", "B", "Released", "Y"),
        ("Taq", "flag", "A", "Released", "Y"), (None, "new", None, None, None), ("x", None, "Z", "Released", "Y")], HEADERS)
    assert {tuple(r) for r in stock_changes(before, after).collect()} == {
        ("moved", "new name", "changed"), ("gone", "a", "left"), ("flag", "taq", "changed"), ("new", None, "arrived")}
    assert stock_changes(after, after).isEmpty() and stock_changes(after.limit(0), before.limit(0)).isEmpty()


def test_repair_unifies_spellings_and_is_stable(spark):
    raw = spark.createDataFrame([
        (" Taq", "1", "frz", "released ", "yes", "2024-01-01", None, 1), ("Taq", "1", "FRZ", "Released", "Y", "2024-01-01", None, 1),
        ("TAQ", "2", "FRZ", "RELEASED", "no", None, None, 2), ("b", "3", " ", "Quarantine", "N/A", None, None, 3),
        ("B", "4", None, None, "", None, None, 4), (" \t", "5", "FRZ", None, None, None, None, 5),
        ("Taq", "6", "FRZ", None, None, None, "soon", 6)],
        HEADERS + ", receive_date string, expire_date string, `Cat. note` int")
    repaired, aside = repaired_export(raw)
    rows = sorted(map(tuple, repaired.collect()), key=lambda r: r[1])
    assert repaired.columns == raw.columns
    assert rows == [("Taq", "1", "FRZ", "Released", "Y", "2024-01-01", None, 1), ("Taq", "2", "FRZ", "Released", "N", None, None, 2),
                    ("B", "3", None, "Quarantine", "N/A", None, None, 3), ("B", "4", None, None, None, None, None, 4)]
    assert {(r.inventoryid, r.reason) for r in aside.collect()} == {("5", "no material name"), ("6", "unreadable expire_date")}
    again, rest = repaired_export(repaired)
    assert sorted(map(tuple, again.collect()), key=lambda r: r[1]) == rows and rest.isEmpty()


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, above = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(above[j] + 1, row[-1] + 1, above[j - 1] + (x != y)))
    return row[-1]


def test_misspelt_names_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(8)
    stocked = {"".join(rng.choices("abµ ", k=n)) for n in [1, 2, 3, 4, 5, 6, 8, 12, 30, 47, 48, 49, 50, 51, 52, 53, 90] for _ in range(6)}
    listed = set()
    for name in sorted(stocked):
        for _ in range(4):
            other = name
            for _ in range(rng.randint(1, 3)):
                at = rng.randrange(len(other) + 1)
                other = other[:at] + rng.choice(["", "a", "µ", "x"]) + other[at + rng.randint(0, 1):]
            listed.add(other)
    expected = set()
    for name in listed - stocked - {""}:
        near = [(_distance(name, s), s) for s in stocked]
        best = min(near)[0]
        expected |= {(name, s, d) for d, s in near if d == best <= 2}
    names = [spark.createDataFrame([(n,) for n in [*rows, None, ""]] * 2, "material_name string") for rows in (stocked, listed)]
    found = [tuple(r) for r in misspelt_names(*names).collect()]
    assert len(found) == len(set(found)) and set(found) == expected and len(expected) > 200


def test_audit_from_and_to_spreadsheet_text(spark, scratch_dir):
    files = {
        "stock": 'matname,inventoryid,location_code,receive_date,expire_date,status,breakcase,Cat. note\n'
                 'Taq,1,FRZ,2024-01-01,,Released,Y," two\nlines, ""quoted"""\ntaq,2,,,,,,\n,,,,,,,\n',
        "groups": "PCR v1.2,NGS\nTAQ\n,Flow Cell\n", "thresholds": "material_name,min_stock,Lead. time\nTaq,5,µ\n"}
    paths = []
    for name, text in files.items():
        paths.append(os.path.join(scratch_dir, f"{name}.csv"))
        with open(paths[-1], "w", encoding="latin-1") as file:
            file.write(text)
    counts = {(r.report, r.group_name): r.row_count for r in jobs.spreadsheet_audit_run(
        spark, *paths, as_of="2025-07-01", output_root=f"{scratch_dir}/out").collect()}
    assert counts["group_detail", "PCR v1.2"] == 2 and counts["group_low_stock", "PCR v1.2"] == 1
    assert counts["missing_inventory", None] == 1 and counts["low_stock", None] == 1
    written = (spark.read.option("header", True).option("multiLine", True).option("escape", '"').option("encoding", "ISO-8859-1")
               .option("ignoreLeadingWhiteSpace", False).csv(f"{scratch_dir}/out/group_detail"))
    assert written.where(F.col("inventory_id") == 1).first()["Cat. note"] == ' two\nlines, "quoted"'


def test_keys_of_names_are_shuffled_and_never_broadcast(spark, monkeypatch):
    # A few names have many keys, which no size estimate shows: broadcast, they would fill the driver.
    plans = []

    def planned(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return df

    monkeypatch.setattr(matching, "stored", lambda df, purpose: stored(planned(df), purpose))
    names = [spark.createDataFrame([(n,)], "material_name string") for n in ("loading dye 5x", "loadign dye 5x")]
    assert planned(misspelt_names(*names)).count() == 1
    keyed = [plan for plan in plans if "Generate" in plan]
    assert keyed and not any("Broadcast" in plan for plan in keyed)


def test_repair_spreads_rows_before_it_merges_repeated_ones(spark, monkeypatch):
    # As over an export with too many rare spellings to send to every task.
    monkeypatch.setattr("larder.session.SMALL_LOOKUP_ROWS", 0)
    raw = spark.createDataFrame([("Taq", "1", "A", "Released", "Y", None, None)] * 3 + [("TAQ", "2", "a", None, None, None, None)],
                                HEADERS + ", receive_date string, expire_date string")
    repaired, _ = repaired_export(raw)
    plan = repaired._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    last = plan.index("Exchange")
    assert "REPARTITION_BY_COL" in plan[last:].splitlines()[0] and plan[:last].count("HashAggregate") == 2
    assert {tuple(r)[:3] for r in repaired.collect()} == {("Taq", "1", "A"), ("Taq", "2", "A")} and repaired.count() == 2
