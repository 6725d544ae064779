"""Column expressions shared by the operators. All are built-in Spark expressions."""

from tablecraft.functions.columns import (
    activity_mask,
    clock_minutes,
    json_object,
    mask_bits,
    parse_event_time,
    tier,
    token_flag,
    valid_event_time,
)

__all__ = [
    "activity_mask",
    "clock_minutes",
    "json_object",
    "mask_bits",
    "parse_event_time",
    "tier",
    "token_flag",
    "valid_event_time",
]
