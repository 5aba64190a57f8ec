"""Live views of a stock export arriving as a stream of files.

Each job keeps its progress in a checkpoint folder, so a stopped job resumes where it left
off. Aggregates run in update mode and every micro-batch writes the rows it changed to
``<sink>/batch_id=<n>`` with an overwrite, which makes a replayed batch harmless; the current
state is, per key, the row from its latest batch. Every ``SNAPSHOT_BATCHES`` batches that state is written
as a snapshot, so readers open one snapshot and the few batches since, however long a stream has run.
Late rows are never dropped: no watermark is set, because every unit must be counted however late its
export stamp is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from larder.functions import every, expired_flag, material_key, order_now, parse_timestamp
from larder.operators.quality import lower_headers
from larder.sources.ingest import drop_blank_rows
from larder.sources.readers import stream_source_path

SNAPSHOT_BATCHES = 100


def read_export_stream(spark: SparkSession, path: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the export files under ``path`` (a folder, a pattern or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source_path(path))


def _units(stream: DataFrame) -> DataFrame:
    """Non-blank export rows with lower-case headers."""
    return drop_blank_rows(lower_headers(stream))


def _changelog_sink(sink: str, key: list[str], prepare: Callable[[DataFrame], DataFrame] | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = prepare(batch) if prepare else batch
        out.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
        if (batch_id + 1) % SNAPSHOT_BATCHES == 0:
            write_snapshot(batch.sparkSession, sink, key, out.schema, batch_id)
    return write


def _run(query: DataFrame, checkpoint: str, mode: str, sink_writer=None, sink_path=None,
         available_now: bool = True):
    writer = query.writeStream.option("checkpointLocation", checkpoint).outputMode(mode)
    if sink_writer is not None:
        writer = writer.foreachBatch(sink_writer)
    else:
        writer = writer.format("parquet").option("path", sink_path)
    writer = writer.trigger(availableNow=True) if available_now else writer
    handle = writer.start()
    if available_now:
        handle.awaitTermination()
    return handle


def _last_snapshot(spark: SparkSession, sink: str) -> int:
    """The batch that the newest whole snapshot reaches, or -1 without one."""
    whole = f"{sink}_snapshots/whole"
    spark.createDataFrame([], "until long").write.mode("append").parquet(whole)
    return spark.read.schema("until long").parquet(whole).agg(F.coalesce(F.max("until"), F.lit(-1))).first()[0]


def write_snapshot(spark: SparkSession, sink: str, key: list[str], schema: StructType, until: int) -> None:
    """Store the state up to a batch. It counts once it is listed as whole, so a stopped write is harmless."""
    if _last_snapshot(spark, sink) < until:
        latest_rows(spark, sink, key, schema).write.mode("overwrite").parquet(f"{sink}_snapshots/until={until}")
        spark.createDataFrame([(until,)], "until long").write.mode("append").parquet(f"{sink}_snapshots/whole")


def latest_rows(spark: SparkSession, sink: str, key: list[str], schema: StructType) -> DataFrame:
    """Current state of a changelog sink: for each key, the rows of its latest batch.

    Reads the newest snapshot and the batches after it. Before the first batch there are no rows.
    """
    until = _last_snapshot(spark, sink)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{sink}/batch_id=-1")
    log = (spark.read.schema(StructType([*schema, StructField("batch_id", LongType())])).parquet(sink)
           .where(F.col("batch_id") > until))
    if until >= 0:
        snapshot = spark.read.schema(schema).parquet(f"{sink}_snapshots/until={until}")
        log = log.unionByName(snapshot.withColumn("batch_id", F.lit(until).cast("long")))
    latest = log.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, [*key, "batch_id"], "left_semi").drop("batch_id")


def material_count_updates(stream: DataFrame) -> DataFrame:
    """Running units per material key, in update mode."""
    units = lower_headers(stream).where(F.col("matname").isNotNull())
    return (units.groupBy(material_key(F.col("matname")).alias("material_name"))
            .agg(F.count(F.lit(1)).alias("unit_count")))


def stream_material_counts(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Keep units per material current while export files arrive; return the current counts."""
    sink = f"{work_dir}/material_counts"
    updates = material_count_updates(stream)
    _run(updates, f"{work_dir}/checkpoint/material_counts", "update", _changelog_sink(sink, ["material_name"]))
    return latest_rows(spark, sink, ["material_name"], updates.schema)


def stream_low_stock(spark: SparkSession, stream: DataFrame, thresholds: DataFrame,
                     work_dir: str) -> DataFrame:
    """Keep the reorder list current while export files arrive; return the current list.

    Each batch joins its changed counts to the (fixed) threshold table and records, per
    changed material, its threshold rows and their ``order_now``; a material without a
    threshold row records a null row so that it can leave the list.
    """
    sink = f"{work_dir}/low_stock"

    def flag_reorders(batch: DataFrame) -> DataFrame:
        return (batch.join(thresholds, "material_name", "left")
                .select("material_name", "unit_count", *every(thresholds, "material_name"),
                        order_now(F.col("unit_count"), F.col("min_stock")).alias("order_now")))

    updates = material_count_updates(stream)
    _run(updates, f"{work_dir}/checkpoint/low_stock", "update", _changelog_sink(sink, ["material_name"], flag_reorders))
    flagged = flag_reorders(spark.createDataFrame([], updates.schema))
    current = latest_rows(spark, sink, ["material_name"], flagged.schema)
    return current.where(F.col("order_now"))


def expired_unit_stream(stream: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Expired units of the stream, flagged as they arrive (stateless)."""
    units = _units(stream)
    expires = parse_timestamp(F.col("expire_date"), "expire_date")
    return (units.select(F.col("inventoryid").alias("inventory_id"),
                         material_key(F.col("matname")).alias("material_name"),
                         F.col("location_code").alias("location"),
                         F.col("lotno").alias("lot_number"),
                         expires.alias("expires_at"))
            .where(expired_flag(F.col("expires_at"), as_of) == "Yes"))


def stream_expired_units(spark: SparkSession, stream: DataFrame, as_of: str | dt.date,
                         work_dir: str) -> DataFrame:
    """Append every expired unit to a disposal list once, across restarts too.

    The file sink commits each batch's files in its own log, so a replayed batch never
    appends twice and readers see only committed files.
    """
    sink = f"{work_dir}/expired_units"
    expired = expired_unit_stream(stream, as_of)
    _run(expired, f"{work_dir}/checkpoint/expired_units", "append", sink_path=sink)
    return spark.read.schema(expired.schema).parquet(sink)


def export_window_updates(stream: DataFrame, minutes: int = 15) -> DataFrame:
    """Rows per window of the export stamp, windows aligned to whole multiples of ``minutes``."""
    stamped = lower_headers(stream).where(F.col("exported_at").isNotNull())
    window = F.window("exported_at", f"{minutes} minutes")
    return (stamped.groupBy(window.alias("w")).agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "row_count"))


def export_rows_per_window(spark: SparkSession, stream: DataFrame, work_dir: str,
                           minutes: int = 15) -> DataFrame:
    """Monitor the export feed: rows per window, late rows counted in their own window."""
    sink = f"{work_dir}/export_windows"
    updates = export_window_updates(stream, minutes)
    _run(updates, f"{work_dir}/checkpoint/export_windows", "update", _changelog_sink(sink, ["window_start"]))
    return latest_rows(spark, sink, ["window_start"], updates.schema)


# What makes up a unit's state. The newest row wins, and among equally new ones the greatest.
UNIT_STATE = ("exported_at", "matname", "location_code", "status", "breakcase")


def _newest(states: DataFrame) -> DataFrame:
    return states.groupBy("unit_id").agg(F.max("state").alias("state"))


def _unit_states(changes: DataFrame) -> DataFrame:
    """``unit_id`` and its greatest ``state`` among the rows of a feed; rows without an id are left out."""
    rows = lower_headers(changes).where(F.col("inventoryid").isNotNull())
    return _newest(rows.select(F.col("inventoryid").alias("unit_id"), F.struct(*UNIT_STATE).alias("state")))


def _stored_states(spark: SparkSession, sink: str, schema: StructType) -> DataFrame:
    """The newest whole table of units and the changes written since, one row per unit.

    A change that the table already holds, or a late one, loses against the newer state.
    """
    until = _last_snapshot(spark, sink)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{sink}/changes/slot=-1")
    states = spark.read.schema(schema).parquet(f"{sink}/changes").select("unit_id", "state")
    if until >= 0:
        states = states.unionByName(spark.read.schema(schema).parquet(_unit_table(sink, until)))
    return _newest(states)


def _unit_table(sink: str, until: int) -> str:
    return f"{sink}/table_{(until + 1) // SNAPSHOT_BATCHES % 2}"


def stream_unit_state(spark: SparkSession, stream: DataFrame, work_dir: str) -> DataFrame:
    """Keep where each unit is, and in what state, current from a feed of changes; return it.

    The feed has an export's columns, with several rows to an ``inventoryid``. Rows may come in any order
    and however late: the one with the latest ``exported_at`` counts.

    Each batch writes its units' newest rows to one of ``SNAPSHOT_BATCHES`` slots. When all are full they
    are merged into a new table of units, which takes the place of the last but one, and the slots are
    written over in turn. So replaced rows don't pile up, and after a stop at any point either the old
    table or the new one is whole. Nothing is kept in memory between batches. A read that overlaps a
    merge can miss files just written over, and must then be repeated. A feed that has run keeps its
    number of slots.
    """
    sink = f"{work_dir}/unit_state"
    schema = _unit_states(spark.createDataFrame([], stream.schema)).schema

    def write(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        _unit_states(batch).write.mode("overwrite").parquet(f"{sink}/changes/slot={batch_id % SNAPSHOT_BATCHES}")
        if (batch_id + 1) % SNAPSHOT_BATCHES == 0 and _last_snapshot(own, sink) < batch_id:
            _stored_states(own, sink, schema).write.mode("overwrite").parquet(_unit_table(sink, batch_id))
            own.createDataFrame([(batch_id,)], "until long").write.mode("append").parquet(f"{sink}_snapshots/whole")

    _run(stream, f"{work_dir}/checkpoint/unit_state", "append", write)
    return _stored_states(spark, sink, schema).select(
        "unit_id", material_key(F.col("state.matname")).alias("material_name"),
        F.col("state.location_code").alias("location"), "state.status", "state.breakcase", "state.exported_at")
