"""What changed between two stock exports, and the repair of a single one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions import every, material_key, quoted, with_timestamps
from larder.operators.quality import lower_headers
from larder.session import stored, stored_lookup
from larder.sources.ingest import DATE_COLUMNS

# What a unit's state consists of, by export header.
STATE = ("location_code", "status", "breakcase")
# Columns whose spellings are made one, and all that lose white space at their ends.
SPELT = ("matname", "location_code")
TRIMMED = (*SPELT, "status", "breakcase")


def stock_changes(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Units that arrived, left or changed state from one export to the next, by ``inventory_id``.

    A unit's rows count as a set of states (place, status, acceptance flag; nulls are equal), so
    repeated rows and their order don't matter. ``material_name`` is the name in the later export, or in
    the earlier one if the unit left; the first of several. Rows without an inventory id match nothing.

    Rows are first reduced to distinct states inside the tasks, so an id on very many rows is no burden.
    """
    def states(raw: DataFrame, is_later: bool) -> DataFrame:
        name = material_key(F.col("matname"))
        return lower_headers(raw).where(F.col("inventoryid").isNotNull()).select(
            F.col("inventoryid").alias("inventory_id"), *STATE, F.lit(not is_later).alias("before"),
            F.lit(is_later).alias("after"), (F.lit(None) if is_later else name).cast("string").alias("old_name"),
            (name if is_later else F.lit(None)).cast("string").alias("new_name"))

    names = [F.min("old_name").alias("old_name"), F.min("new_name").alias("new_name")]
    found = (states(earlier, False).unionByName(states(later, True)).groupBy("inventory_id", *STATE)
             .agg(F.max("before").alias("before"), F.max("after").alias("after"), *names)
             .groupBy("inventory_id")
             .agg(F.max("before").alias("before"), F.max("after").alias("after"),
                  F.min(F.col("before") & F.col("after")).alias("same"), *names))
    change = (F.when(~F.col("before"), "arrived").when(~F.col("after"), "left").when(~F.col("same"), "changed"))
    return found.select("inventory_id", F.when(F.col("after"), F.col("new_name")).otherwise(F.col("old_name")).alias("material_name"),
                        change.alias("change")).where("change is not null")


def _headers(raw: DataFrame) -> dict[str, str]:
    return {name.lower(): name for name in raw.columns}


def trimmed_export(raw: DataFrame) -> DataFrame:
    """The export without white space around names, places, statuses and flags, and why a row is unusable.

    Cells with nothing left become null. ``_reason`` is null for rows that an audit can use.
    """
    headers = _headers(raw)
    cells = {headers[c]: F.regexp_replace(F.col(quoted(headers[c])), r"^\s+|\s+$", "") for c in TRIMMED}
    dates = {f"_{c}": F.col(quoted(headers[c])) for c in DATE_COLUMNS}
    trimmed = with_timestamps(
        raw.select(*[F.when(cells[c] != "", cells[c]).alias(c) if c in cells else F.col(quoted(c)) for c in raw.columns]), dates)
    reasons = [F.when(F.col(quoted(headers["matname"])).isNull(), "no material name")]
    reasons += [F.when(text.isNotNull() & F.col(name).isNull(), f"unreadable {name[1:]}") for name, text in dates.items()]
    return trimmed.select(*every(raw), F.coalesce(*reasons).alias("_reason"))


def rarer_spellings(values: DataFrame) -> DataFrame:
    """``value`` and ``spelling`` for the values of one column that another spelling outnumbers.

    Spellings are equal in lower case; on a tie the first in code-point order wins.
    """
    value = F.col("value")
    counts = values.where(value.isNotNull()).groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy(F.lower("value").alias("folded")).agg(
        F.min(F.struct((-F.col("n")).alias("n"), "value"))["value"].alias("spelling"), F.count(F.lit(1)).alias("spellings"))
    return (counts.join(best.where("spellings > 1"), F.lower("value") == F.col("folded"))
            .where("value != spelling").select("value", "spelling"))


def repaired_export(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The export with one spelling per material and place, known flags and no repeated rows; and the rest.

    The second table has the rows set aside, as trimmed, with the ``reason``. Repairing a repaired export
    again changes nothing. Only the rarer spellings are joined to the rows, a small table.
    """
    headers = _headers(raw)
    trimmed = stored(trimmed_export(raw), "trimmed-export")
    rows = trimmed.where("_reason is null").drop("_reason")
    for column in SPELT:
        name = headers[column]
        rarer = stored_lookup(rarer_spellings(trimmed.where("_reason is null").select(F.col(quoted(name)).alias("value"))),
                              "rarer-spellings").select(F.col("value").alias("_value"), F.col("spelling").alias("_spelling"))
        rows = rows.join(rarer, F.col(quoted(name)) == F.col("_value"), "left").select(
            *[F.coalesce("_spelling", F.col(quoted(c))).alias(c) if c == name else F.col(quoted(c)) for c in raw.columns])
    status, flag = (F.col(quoted(headers[c])) for c in ("status", "breakcase"))
    known = {headers["status"]: F.when(F.lower(status) == "released", "Released").otherwise(status),
             headers["breakcase"]: F.when(F.lower(flag).isin("y", "yes"), "Y").when(F.lower(flag).isin("n", "no"), "N").otherwise(flag)}
    repaired = rows.select(*[known[c].alias(c) if c in known else F.col(quoted(c)) for c in raw.columns])
    # Spread by their whole content first: otherwise each task would gather the distinct rows of all it has read,
    # and one task those of the most frequent material.
    repaired = repaired.repartition(*every(repaired)).distinct()
    aside = trimmed.where("_reason is not null").select(*every(trimmed, "_reason"), F.col("_reason").alias("reason"))
    return repaired, aside

