"""Column expressions shared by the staging layer, the models and the checks."""

from labourlens.functions.numeric import percent_change, round_half_up, safe_ratio
from labourlens.functions.typing import (
    is_bad_month,
    is_bad_number,
    json_fields,
    month_start,
    to_double,
    to_long,
    blank_to_null,
)
from labourlens.functions.periods import FREQUENCIES, partition_path, period_label

__all__ = [
    "FREQUENCIES",
    "blank_to_null",
    "is_bad_month",
    "is_bad_number",
    "json_fields",
    "month_start",
    "partition_path",
    "percent_change",
    "period_label",
    "round_half_up",
    "safe_ratio",
    "to_double",
    "to_long",
]
