"""larder: a Spark-native laboratory stock audit.

From a unit-level stock export, a sheet assigning materials to groups and a table of minimum
stock levels, it builds per-group stock lists and counts, expired and untested unit lists,
chart breakdowns, reorder lists and a reconciliation of the stock against the group sheet,
all as lazy DataFrames for an explicit audit date.
"""

from larder.plans.audit import Audit

__all__ = ["Audit"]
