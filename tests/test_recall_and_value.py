"""Recalls, stock values and names of one material, worked out by hand. All rows are made up."""

from larder.operators.graph import linked_labels, one_material
from larder.operators.orders import stock_valuation
from larder.operators.recall import mark_recalled, recall_effects, units_to_pull

NOTICE = "Lot recalled"


def test_a_note_recalls_the_whole_lot(spark):
    raw = spark.createDataFrame([
        ("Taq", "1", "L1", "A", "see mail: LOT RECALLED today"), ("TAQ ", "2", "L1", "B", None), ("taq", "3", "L2", "A", "fine"),
        ("dNTP", "4", "L1", "A", None), (None, "5", "L3", "A", "lot recalled"), (None, "6", "L3", "A", None),
        ("dNTP", "7", None, "A", "lot recalled"), ("dNTP", "8", None, "A", None), (None, None, None, None, None)],
        "MatName string, inventoryid string, lotno string, location_code string, comments string")
    members = spark.createDataFrame([("PCR", "taq"), ("NGS", "taq"), ("NGS", "taq ")], "group_name string, material_name string")
    minimums = spark.createDataFrame([("taq", 1.0), ("taq", None), ("dntp", 1.0), ("taq ", None)], "material_name string, min_stock double")
    units = mark_recalled(raw, NOTICE)
    pulled = units_to_pull(units, recall_effects(units, members, minimums))
    assert {r.inventory_id: (r.noted, r.groups, r.remaining, r.low_after) for r in pulled.collect()} == {
        "1": (True, ["NGS", "PCR"], 1, True), "2": (False, ["NGS"], 0, False),
        "5": (True, [], None, False), "7": (True, [], 2, False)}
    assert mark_recalled(raw, "unknown").where("recalled").isEmpty()


def test_units_cost_their_own_suppliers_lowest_price(spark):
    units = spark.createDataFrame([
        ("taq", "S1", "No"), ("taq", "S1", "Yes"), ("taq", "S9", "No"), ("taq", None, "No"), ("free", "S1", "No"), (None, "S1", "No")],
        "material_name string, supplier_code string, expired string")
    offers = spark.createDataFrame([
        ("TAQ", "S1", 5.0), ("Taq", "S1", 4.0), ("Taq", "S2", 3.0), ("Taq", "S9", None), ("free", "S1", float("nan"))],
        "material_name string, supplier_code string, unit_cost double")
    assert {tuple(r) for r in stock_valuation(units, offers).collect()} == {("taq", 4, 0, 10.0, 4.0), ("free", 1, 1, 0.0, 0.0)}


def test_names_that_share_codes_are_one_material(spark):
    raw = spark.createDataFrame([
        ("Taq", "M1", None, None), ("Taq pol", "M1", "S1", "77"), ("TAQ pol", None, "S1", "78"), ("polymerase", "", "S1", "78"),
        ("other", "", "S2", "77"), ("S1", "S1", "", "77"), (None, "M1", "S2", "77")],
        "matname string, matcode string, suppcode string, catno string")
    counts = spark.createDataFrame([("taq", 1), ("taq pol", 2), ("polymerase", 1), ("other", 1), ("s1", 1)], "material_name string, unit_count long")
    minimums = spark.createDataFrame([("taq", 3.0), ("other", 5.0), ("taq", 2.0)], "material_name string, min_stock double")
    found = {r.material_name: tuple(r)[1:] for r in one_material(raw, counts, minimums).collect()}
    assert found == {"taq": ("polymerase", 3, 1, 4, True), "taq pol": ("polymerase", 3, 2, 4, False),
                     "polymerase": ("polymerase", 3, 1, 4, False), "other": ("other", 1, 1, 1, False), "s1": ("s1", 1, 1, 1, False)}


def test_long_chains_end_in_one_label(spark):
    chain = [(f"n{(k * 7) % 15:02}", f"c{k + side}") for k in range(15) for side in (0, 1)]
    labels = linked_labels(spark.createDataFrame([*chain, ("z", "alone")], "item string, link string"))
    assert {r.item: r.label for r in labels.collect()} == {**{f"n{k:02}": "n00" for k in range(15)}, "z": "z"}
