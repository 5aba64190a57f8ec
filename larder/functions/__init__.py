"""Column-level functions: material keys, date parsing and the audit's flags."""

from larder.functions.columns import every, quoted, sort_column
from larder.functions.dates import (
    DATE_FORMS,
    MONTH_ABBREVIATIONS,
    is_valid_date_text,
    parse_date_text,
    parse_timestamp,
    with_timestamps,
)
from larder.functions.flags import (
    acceptance_flag,
    day_start,
    expired_flag,
    is_member_cell,
    material_key,
    nan_to_null,
    order_now,
    to_date_value,
)

__all__ = [
    "DATE_FORMS",
    "MONTH_ABBREVIATIONS",
    "acceptance_flag",
    "day_start",
    "every",
    "expired_flag",
    "is_member_cell",
    "is_valid_date_text",
    "material_key",
    "nan_to_null",
    "order_now",
    "parse_date_text",
    "parse_timestamp",
    "quoted",
    "sort_column",
    "to_date_value",
    "with_timestamps",
]
