"""Column-level cleansing and date functions, all built-in Spark expressions."""

from starloom.functions.cleanse import (
    decode_codes, fill_nulls, prefer_source, remove_separator, split_composite_key,
    standardize_values, strip_prefix, trim_spaces,
)
from starloom.functions.dates import (
    month_start, months_between_calendar, null_future_dates, parse_int_date,
    truncate_to_date, whole_years_between,
)
from starloom.functions.measures import repair_amount, repair_price

__all__ = [
    "decode_codes", "fill_nulls", "prefer_source", "remove_separator", "split_composite_key",
    "standardize_values", "strip_prefix", "trim_spaces", "month_start", "months_between_calendar",
    "null_future_dates", "parse_int_date", "truncate_to_date", "whole_years_between",
    "repair_amount", "repair_price",
]
