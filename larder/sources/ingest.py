"""Turn the three raw inputs into the audit's tables.

* ``units``: one row per physical unit of the stock export, with parsed dates, the expiry and
  acceptance flags and the material's site-wide unit count.
* ``membership``: distinct ``(group_name, material_name)`` pairs from the wide group sheet.
* ``thresholds``: the minimum stock table keyed by lower-case material name.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions import (
    acceptance_flag,
    every,
    expired_flag,
    is_member_cell,
    material_key,
    nan_to_null,
    quoted,
)
from larder.functions.dates import date_text_error, parse_date_text
from larder.sources.readers import header_problems

# Export headers and the names the audit gives them, in the units table's column order.
# Headers match without regard to case; matname becomes the lower-cased material key.
EXPORT_COLUMNS = (
    ("matcode", "material_code"),
    ("matname", "material_name"),
    ("inventoryid", "inventory_id"),
    ("location_code", "location"),
    ("lotno", "lot_number"),
    ("catno", "catalogue_number"),
    ("receive_date", "received_at"),
    ("expire_date", "expires_at"),
    ("suppcode", "supplier_code"),
    ("status", "status"),
    ("breakcase", "acceptance_tested"),
)

# Headers later steps read; a missing one is an error rather than a silent null column.
REQUIRED_EXPORT_COLUMNS = ("matname", "location_code", "receive_date", "expire_date",
                           "status", "breakcase")

DATE_COLUMNS = {"receive_date": "received_at", "expire_date": "expires_at"}

# Sort order of the detailed stock lists: location and name ascending, status and acceptance
# flag descending, missing values last in each, then the inventory id.
LISTING_ORDER = (("location", "asc"), ("material_name", "asc"), ("status", "desc"),
                 ("acceptance_tested", "desc"), ("inventory_id", "asc"))


def _header_lookup(raw: DataFrame) -> dict[str, str]:
    lookup: dict[str, str] = {}
    for name in raw.columns:
        lookup.setdefault(name.lower(), name)
    return lookup


def drop_blank_rows(raw: DataFrame) -> DataFrame:
    """Drop export padding: rows in which every cell is null. Partly filled rows stay."""
    return raw.where(reduce(or_, (c.isNotNull() for c in every(raw))))


def normalise_export(raw: DataFrame, as_of: str | dt.date, on_error: str = "raise",
                     drop_blank: bool = True) -> DataFrame:
    """Rename, key and parse the export; add the expiry and acceptance flags.

    Columns come out in the units table's order, with any extra export columns (for example
    ``exported_at`` and ``comments``) after the standard ones and before ``expired``.
    The material's unit count is added separately by :func:`with_current_quantity`.
    """
    lookup = _header_lookup(raw)
    missing = [h for h in REQUIRED_EXPORT_COLUMNS if h not in lookup]
    if missing:
        raise ValueError(f"stock export lacks required columns: {', '.join(missing)}")
    df = drop_blank_rows(raw) if drop_blank else raw
    standard = {h for h, _ in EXPORT_COLUMNS}
    selected, texts = [], []
    for header, name in EXPORT_COLUMNS:
        source = lookup.get(header)
        cell = F.col(quoted(source)) if source else F.lit(None).cast("string")
        if header == "matname":
            cell = material_key(cell.cast("string"))
        elif header in DATE_COLUMNS:
            texts.append(cell.cast("string").alias(f"_{header}_text"))
            cell = parse_date_text(cell.cast("string"))
        elif header == "breakcase":
            cell = acceptance_flag(cell.cast("string"))
        else:
            cell = cell.cast("string")
        selected.append(cell.alias(name))
    extras = [F.col(quoted(c)) for c in raw.columns if c.lower() not in standard]
    parsed = df.select(*selected, *extras, *texts)
    # Checked in a second projection over the parsed columns, so each date is parsed once.
    checked = []
    for field in parsed.columns[:len(selected) + len(extras)]:
        header = next((h for h, n in DATE_COLUMNS.items() if n == field), None)
        column = F.col(quoted(field))
        if header is not None and on_error == "raise":
            column = date_text_error(F.col(f"_{header}_text"), column, header)
        elif header is None and on_error not in ("raise", "null"):
            raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
        checked.append(column.alias(field))
    out = parsed.select(*checked)
    return out.withColumn("expired", expired_flag(F.col("expires_at"), as_of))


def material_counts_of(units: DataFrame) -> DataFrame:
    """Units per non-null material key: ``(material_name, unit_count)``.

    A plain ``groupBy``: partial counts are combined map-side, so even a material holding a
    third of all units sends only one partial row per task across the shuffle.
    """
    return (units.where(F.col("material_name").isNotNull())
            .groupBy("material_name").agg(F.count(F.lit(1)).alias("unit_count")))


def with_current_quantity(units: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """Add ``current_quantity``, the material's site-wide unit count, to every unit.

    Written as a left join to pre-aggregated counts rather than a window over the material:
    the window would send every unit of a hot material to one task, while the join moves one
    row per material. Adaptive execution broadcasts the counts or, if they are a stored table,
    splits a hot material over several tasks.
    Nameless units keep a null quantity. Must see all units before any filter.
    """
    counts = material_counts_of(units) if counts is None else counts
    quantity = counts.select("material_name", F.col("unit_count").alias("current_quantity"))
    return units.join(quantity, "material_name", "left").select(*every(units), "current_quantity")


def material_names(raw: DataFrame) -> DataFrame:
    """Material key of every export row that has a name, reading only the name column.

    A named row is never blank, so the blank-row filter (which reads every column) is not
    needed on count-only paths.
    """
    source = _header_lookup(raw).get("matname")
    if source is None:
        raise ValueError("stock export lacks required column: matname")
    return (raw.select(material_key(F.col(quoted(source)).cast("string")).alias("material_name"))
            .where(F.col("material_name").isNotNull()))


def header_check(spark: SparkSession, headers: list[str]) -> DataFrame:
    """The problems of a group sheet's headers as a ``(header, problem)`` DataFrame."""
    return spark.createDataFrame(header_problems(headers), "header string, problem string")


def to_membership(sheet: DataFrame) -> DataFrame:
    """Unpivot the wide group sheet into distinct ``(group_name, material_name)`` pairs.

    Each column is a group named by its header; its members are the non-null, non-empty cells,
    lower-cased. Repeats within a column collapse to one pair. Raises on headers that are
    blank or equal apart from case, which would otherwise merge or lose groups.
    """
    problems = header_problems(sheet.columns)
    if problems:
        listed = ", ".join(f"{h!r} ({p})" for h, p in problems)
        raise ValueError(f"group sheet headers are unusable: {listed}")
    if not sheet.columns:
        raise ValueError("group sheet has no columns")
    cells = sheet.select(*[F.col(quoted(c)).cast("string").alias(c) for c in sheet.columns])
    long = cells.unpivot([], every(cells),
                         "group_name", "material_name")
    return (long.where(is_member_cell(F.col("material_name")))
            .select("group_name", material_key(F.col("material_name")).alias("material_name"))
            .distinct())


def group_names(spark: SparkSession, sheet: DataFrame) -> DataFrame:
    """Every group of the sheet, members or not, as a one-column DataFrame of headers."""
    return spark.createDataFrame([(c,) for c in sheet.columns], "group_name string")


def to_thresholds(raw: DataFrame) -> DataFrame:
    """Key the minimum stock table by lower-case material name, keeping every row.

    ``min_stock`` becomes a double with NaN read as null; other columns pass through.
    Rows are not deduplicated: two rows for one material both reach the reorder lists.
    """
    lookup = _header_lookup(raw)
    name = lookup.get("material_name") or lookup.get("material name")
    minimum = lookup.get("min_stock") or lookup.get("minstock")
    if name is None or minimum is None:
        raise ValueError("minimum stock table needs a material name and a minimum column")
    extras = [F.col(quoted(c)) for c in raw.columns if c not in (name, minimum)]
    return raw.select(material_key(F.col(quoted(name)).cast("string")).alias("material_name"),
                      nan_to_null(F.col(quoted(minimum)).cast("double")).alias("min_stock"),
                      *extras)
