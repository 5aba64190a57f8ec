"""Readers for the audit's three inputs.

The stock export, the group sheet and the minimum stock table arrive either as Parquet tables
or as Latin-1 CSV files saved from spreadsheets. CSV is read with every column as text, so
codes keep their leading zeros and column binding happens by name, never by position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# The three input tables, by the file stem they are stored under in a data folder.
STOCK_TABLE = "stock_export"
GROUP_TABLE = "group_sheet"
THRESHOLD_TABLE = "min_stock"
# What suppliers charge, for the reports that price orders.
OFFER_TABLE = "supplier_offers"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               encoding: str = "ISO-8859-1", null_values: Sequence[str] | None = None,
               ragged: bool = False, line_breaks: bool = True) -> DataFrame:
    """Read one input as Parquet or as CSV text with a header row.

    For CSV only empty cells become null unless ``null_values`` lists further markers such as
    ``"NA"``; spreadsheet-style guessing of missing values is deliberately off. With ``ragged``,
    cells missing at the end of a row are null instead of an error. A CSV file without line
    breaks inside its cells is read by many tasks if ``line_breaks`` is false. Headers stay as
    written; blank ones and ones equal apart from case are an error.
    """
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported input format {fmt!r}; use 'parquet' or 'csv'")
    headers = table_headers(spark, path, fmt, encoding)
    problems = header_problems(headers)
    if problems:
        raise ValueError(f"{path} has unusable headers: {problems}")
    df = (spark.read.schema(StructType([StructField(h, StringType()) for h in headers]))
          .option("header", True).option("enforceSchema", True)
          .option("encoding", encoding).option("escape", '"').option("multiLine", line_breaks)
          .option("mode", "PERMISSIVE" if ragged else "FAILFAST").csv(path))
    if null_values:
        df = df.replace(list(null_values), None)
    return df


def table_headers(spark: SparkSession, path: str, fmt: str = "parquet",
                  encoding: str = "ISO-8859-1") -> list[str]:
    """A table's headers as written, also where they are blank or equal apart from case."""
    if fmt == "csv":
        first = (spark.read.option("header", False).option("encoding", encoding).option("escape", '"')
                 .option("multiLine", True).csv(path).first())
        return [cell or "" for cell in first or ()]
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    return exact.read.parquet(path).columns


def header_problems(headers: Sequence[str]) -> list[tuple[str, str]]:
    """Headers that would lose or merge columns: blank ones and case clashes."""
    folded = Counter(h.lower() for h in headers)
    return [(h, problem) for h in headers for problem, found in
            (("blank", not h.strip()), ("case_clash", folded[h.lower()] > 1)) if found]


def table_path(data_dir: str, table: str) -> str:
    """Where a table is stored in a data folder of Parquet files."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The raw stock export, group sheet and minimum stock table of a data folder."""
    return (read_table(spark, table_path(data_dir, STOCK_TABLE)),
            read_table(spark, table_path(data_dir, GROUP_TABLE)),
            read_table(spark, table_path(data_dir, THRESHOLD_TABLE)))


def stream_source_path(path: str) -> str:
    """A path the streaming file source accepts for a single file or a folder.

    The file source lists a folder, or the files a glob pattern matches; wrapping the last
    path component in braces makes a pattern that matches exactly that one file.
    """
    head, _, last = path.rstrip("/").rpartition("/")
    if not last or any(ch in last for ch in "*?[]{}"):
        return path
    return f"{head}/{{{last}}}"
