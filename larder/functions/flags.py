"""Column functions for material keys and the audit's derived flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def material_key(name: Column) -> Column:
    """The audit's only material key: the name lower-cased, not trimmed.

    A trailing space therefore makes a different material; near misses surface in the
    reconciliation instead of being folded away silently.
    """
    return F.lower(name)


def is_member_cell(cell: Column) -> Column:
    """True when a group sheet cell names a member: neither null nor the empty string."""
    return cell.isNotNull() & (cell != "")


def to_date_value(as_of: str | dt.date | dt.datetime) -> dt.date:
    """Normalise an audit date given as ISO text, date or datetime."""
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def day_start(as_of: str | dt.date, plus_days: int = 0) -> Column:
    """Midnight at the start of ``as_of`` (plus some days) as a ``timestamp_ntz`` literal."""
    day = to_date_value(as_of) + dt.timedelta(days=plus_days)
    return F.lit(dt.datetime(day.year, day.month, day.day)).cast("timestamp_ntz")


def expired_flag(expires_at: Column, as_of: str | dt.date) -> Column:
    """'Yes' when the expiry lies strictly before midnight starting ``as_of``, else 'No'.

    A unit expiring during the audit day, or with no expiry at all, is not expired.
    """
    return F.when(expires_at < day_start(as_of), F.lit("Yes")).otherwise(F.lit("No"))


def acceptance_flag(flag: Column) -> Column:
    """Recode exactly 'Y' and 'N' to 'Yes' and 'No'; every other value, null too, unchanged."""
    return F.when(flag == "Y", F.lit("Yes")).when(flag == "N", F.lit("No")).otherwise(flag)


def nan_to_null(value: Column) -> Column:
    """Read a NaN minimum as missing, so that it never compares true."""
    return F.nanvl(value, F.lit(None).cast("double"))


def order_now(unit_count: Column, min_stock: Column) -> Column:
    """Reorder when the unit count is at or below the minimum; a missing minimum never triggers."""
    return F.coalesce(unit_count <= nan_to_null(min_stock), F.lit(False))
