"""Helpers shared by the corpus operators: text columns as bytes, and tables stored in between."""

from __future__ import annotations

import sys
import types
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from larder.session import stored

__all__ = ["free_name", "kept_in_worker", "small_batches", "stored", "table", "utf8"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """A text column of an Arrow batch as UTF-8 bytes; null becomes empty."""
    values = batch.column(batch.schema.get_field_index(column))
    return [v or b"" for v in values.cast(pa.large_binary()).to_pylist()]


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python in small batches: their memory counts several times over in a task."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def kept_in_worker(key: str, make: Callable[[], Any]) -> Any:
    """``make()``, called once in the life of a Python worker and shared by its tasks.

    Functions reach the workers by value, so their own globals end with the task.
    """
    holder = sys.modules.setdefault("_larder_worker", types.ModuleType("_larder_worker"))
    if key not in holder.__dict__:
        holder.__dict__[key] = make()
    return holder.__dict__[key]
