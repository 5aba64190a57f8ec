"""Data-quality checks on the raw inputs: the problems that silently skew the audit.

They read the export with its own header names (matched without regard to case), so they can
run before, and independently of, the audit's cleaning steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions import every, is_valid_date_text, material_key, parse_timestamp, quoted
from larder.session import stored
from larder.sources.ingest import drop_blank_rows


def lower_headers(raw: DataFrame) -> DataFrame:
    """The export with lower-case header names, so checks can name columns reliably."""
    return raw.select(*[F.col(quoted(c)).alias(c.lower()) for c in raw.columns])


def date_validation(raw: DataFrame) -> DataFrame:
    """Every receive or expiry date cell in none of the accepted layouts.

    An empty result is the precondition of every report; the audit stops otherwise.
    """
    export = lower_headers(raw)
    cells = export.select(
        F.col("inventoryid").alias("inventory_id"),
        F.explode(F.array(
            F.struct(F.lit("receive_date").alias("column"), F.col("receive_date").alias("value")),
            F.struct(F.lit("expire_date").alias("column"), F.col("expire_date").alias("value")),
        )).alias("cell"))
    value = F.col("cell.value")
    return (cells.where(value.isNotNull() & ~is_valid_date_text(value))
            .select("inventory_id", F.col("cell.column").alias("column"), value.alias("value")))


def expiry_before_receipt(raw: DataFrame) -> DataFrame:
    """Units whose expiry lies before their receipt, with the gap in calendar days."""
    export = lower_headers(raw)
    received = parse_timestamp(F.col("receive_date"), "receive_date", "null")
    expires = parse_timestamp(F.col("expire_date"), "expire_date", "null")
    parsed = export.select(F.col("inventoryid").alias("inventory_id"),
                           material_key(F.col("matname")).alias("material_name"),
                           received.alias("received_at"), expires.alias("expires_at"))
    return (parsed.where(F.col("expires_at") < F.col("received_at"))
            .withColumn("days_early", F.datediff(F.to_date("received_at"),
                                                 F.to_date("expires_at")).cast("bigint")))


def _row_fingerprint(cols: list[Column]) -> Column:
    return F.struct(F.xxhash64(*cols).alias("h1"), F.hash(*cols).alias("h2"))


def duplicate_unit_rows(raw: DataFrame) -> DataFrame:
    """Distinct non-blank export rows occurring more than once, with ``copies``.

    First only a 96-bit fingerprint of each row is shuffled and counted; whole rows are
    compared exactly only for fingerprints seen twice, so the full-width shuffle covers the
    few suspected copies instead of the whole export. Those fingerprints are stored, so that Spark
    knows how few they are and takes them to the rows.
    """
    rows = drop_blank_rows(raw)
    fingerprint = _row_fingerprint(every(rows))
    keyed = rows.withColumn("_fp", fingerprint)
    suspects = stored(keyed.groupBy("_fp").agg(F.count(F.lit(1)).alias("_n"))
                      .where(F.col("_n") > 1).select("_fp"), "suspected-copies")
    candidates = keyed.join(suspects, "_fp", "left_semi").drop("_fp")
    return (candidates.groupBy(*every(rows))
            .agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1))


def duplicate_inventory_ids(raw: DataFrame) -> DataFrame:
    """Inventory ids on two or more rows, how many distinct whole rows, and whether they differ."""
    export = lower_headers(raw)
    repeated = stored(export.where(F.col("inventoryid").isNotNull()).groupBy("inventoryid")
                      .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("inventoryid"), "repeated-ids")
    rows = export.join(repeated, "inventoryid", "left_semi")
    distinct_rows = rows.groupBy(*every(export)).agg(
        F.count(F.lit(1)).alias("_copies"))
    return (distinct_rows.groupBy(F.col("inventoryid").alias("inventory_id")).agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"))
        .withColumn("conflicting", F.col("distinct_rows") > 1))


def material_code_conflicts(raw: DataFrame) -> DataFrame:
    """Material keys carried under two or more distinct material codes."""
    export = lower_headers(raw)
    coded = export.where(F.col("matname").isNotNull() & F.col("matcode").isNotNull())
    return (coded.groupBy(material_key(F.col("matname")).alias("material_name")).agg(
        F.count_distinct("matcode").alias("codes"), F.count(F.lit(1)).alias("units"))
        .where(F.col("codes") > 1))


def location_spelling_conflicts(raw: DataFrame) -> DataFrame:
    """Location spellings equal once lower-cased and trimmed, but written differently."""
    export = lower_headers(raw)
    spellings = (export.where(F.col("location_code").isNotNull())
                 .groupBy(F.col("location_code").alias("location"))
                 .agg(F.count(F.lit(1)).alias("units"))
                 .withColumn("normalised",
                             F.lower(F.regexp_replace("location", r"^\s+|\s+$", ""))))
    per_form = Window.partitionBy("normalised")
    return (spellings.withColumn("_forms", F.count(F.lit(1)).over(per_form))
            .where(F.col("_forms") > 1).select("location", "normalised", "units"))


def unrecognised_flags(raw: DataFrame) -> DataFrame:
    """Acceptance flag values other than exactly 'Y' and 'N' (null too), with unit counts."""
    export = lower_headers(drop_blank_rows(raw))
    flag = F.col("breakcase")
    return (export.where(flag.isNull() | ~flag.isin("Y", "N"))
            .groupBy("breakcase").agg(F.count(F.lit(1)).alias("unit_count")))


def status_near_misses(raw: DataFrame) -> DataFrame:
    """Statuses that read 'released' once trimmed and lower-cased but are not exactly 'Released'."""
    export = lower_headers(raw)
    status = F.col("status")
    near = (status != "Released") & (
        F.lower(F.regexp_replace(status, r"^\s+|\s+$", "")) == "released")
    return export.where(near).groupBy("status").agg(F.count(F.lit(1)).alias("unit_count"))


def threshold_conflicts(thresholds: DataFrame) -> DataFrame:
    """Material keys with two or more threshold rows, and whether their minimums disagree."""
    minimum = F.col("min_stock")
    return (thresholds.groupBy("material_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(minimum).alias("distinct_minimums"),
        F.max(minimum.isNull()).alias("_has_null"),
        F.max(minimum.isNotNull()).alias("_has_value"))
        .where(F.col("row_count") > 1)
        .select("material_name", "row_count", "distinct_minimums",
                ((F.col("distinct_minimums") > 1) | (F.col("_has_null") & F.col("_has_value")))
                .alias("conflicting")))
