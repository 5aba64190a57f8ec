"""Naming columns whose headers may hold any character, as spreadsheets do."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """A column's name as it must be written where dots would mean fields."""
    return "`" + name.replace("`", "``") + "`"


def every(df: DataFrame, *without: str) -> list[Column]:
    """The columns of ``df`` in order, whatever their headers hold, except those ``without``."""
    return [F.col(quoted(c)) for c in df.columns if c not in without]


def sort_column(name: str, direction: str = "asc") -> Column:
    """Ascending or descending order on a column with missing values last."""
    col = F.col(quoted(name))
    return col.asc_nulls_last() if direction == "asc" else col.desc_nulls_last()
