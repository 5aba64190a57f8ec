"""Writing reports under a dated folder, and reading them back.

Layout: ``<root>/<report>/as_of=<date>/`` for site reports and
``<root>/<report>/as_of=<date>/group_name=<group>/`` for per-group reports. Writing a report
overwrites its whole date folder and nothing else, so a rerun for the same date replaces
earlier output completely (including groups that have left the sheet) and other dates stay
as they were.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from larder.functions import quoted, to_date_value

# CSV settings for spreadsheets: Latin-1 text, a header row, null as an empty field and the
# empty string as "", white space kept. Timestamps without a zone are written as text, see _as_text.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "ISO-8859-1",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Reading maps unquoted empty fields to a control character that text never holds, which
# then reads as null, while a quoted "" stays the empty string.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\u0001", "emptyValue": "", "multiLine": "true",
                    "mode": "FAILFAST"}


def report_path(root: str, report: str, as_of: str | dt.date) -> str:
    """The folder holding one report for one audit date."""
    return f"{root.rstrip('/')}/{report}/as_of={to_date_value(as_of).isoformat()}"


def _as_text(df: DataFrame) -> DataFrame:
    """``df`` as CSV files hold it.

    Text that Latin-1 can't hold fails; the writer would put question marks. Timestamps without a zone have
    a fraction, to the microsecond, only if it isn't zero: a format would give every date its six zeros.
    """
    def checked(name: str) -> Column:
        column = F.col(quoted(name))
        message = F.concat(F.lit(f"{name} holds text outside Latin-1: "), column)
        return F.when(column.rlike(r"[^\x00-\xFF]"), F.raise_error(message)).otherwise(column).alias(name)

    def cell(field: StructField) -> Column:
        if isinstance(field.dataType, StringType):
            return checked(field.name)
        column = F.col(quoted(field.name))
        return column.cast("string").alias(field.name) if isinstance(field.dataType, TimestampNTZType) else column

    return df.select(*[cell(f) for f in df.schema])


def _writer(df: DataFrame, fmt: str):
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if fmt == "csv":
        return writer.options(**CSV_OPTIONS).format("csv")
    if fmt == "parquet":
        return writer.option("compression", "zstd").format("parquet")
    raise ValueError(f"unsupported report format {fmt!r}; use 'parquet' or 'csv'")


def write_group_report(df: DataFrame, root: str, report: str, as_of: str | dt.date,
                       fmt: str = "parquet", by: str = "group_name") -> str:
    """Write a per-group report, one folder per group, keeping the rows' current order.

    ``df`` should already be partitioned by range of its report order, or of ``group_name`` and that
    order (for instance by ``orderBy``). Each task then writes one file for each group it holds rows of,
    file names follow the range order, and a large group spreads over several tasks instead of one. Rows
    with a ``position`` or ``use_order`` are put in that order first: the writer would sort them by group
    alone, which mixes them once the sort spills. ``by`` names another column to make folders by.
    """
    path = report_path(root, report, as_of)
    df = _as_text(df) if fmt == "csv" else df
    place = [c for c in ("position", "use_order") if c in df.columns]
    if place:
        df = df.sortWithinPartitions(by, *place)
    _writer(df, fmt).partitionBy(by).save(path)
    return path


def write_report(df: DataFrame, root: str, report: str, as_of: str | dt.date,
                 fmt: str = "parquet") -> str:
    """Write a site-wide report under its date folder; an empty report still gets a folder."""
    path = report_path(root, report, as_of)
    _writer(_as_text(df) if fmt == "csv" else df, fmt).save(path)
    return path


def read_report(spark: SparkSession, path: str, schema: StructType,
                fmt: str = "parquet") -> DataFrame:
    """Read a written report back with its original schema.

    The schema keeps ``group_name`` a string even when a folder name looks like a number.
    """
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.options(**CSV_READ_OPTIONS).csv(path)
    return reader.parquet(path)
