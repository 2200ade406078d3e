"""Reusable DataFrame operators that know nothing about the sales schema."""

from starloom.operators.dedup import latest_per_key
from starloom.operators.joins import enrich, hot_keys, lookup_join, resolve_keys
from starloom.operators.keys import Numbered, ordinal_positions, surrogate_keys
from starloom.operators.project import drop_null_keys, project_rename, trim_columns
from starloom.operators.quality import (
    broken_measures, check_date_order, check_date_range, check_int_date, check_measures,
    check_non_negative, check_primary_key, check_references, check_whitespace, distinct_values,
    duplicate_keys, implausible_int_date, sort_rows,
)
from starloom.operators.ranking import count_strictly_before, running_max_before, top_k_with_ties
from starloom.operators.validity import (
    close_validity, current_versions, valid_on, with_neighbours,
)

__all__ = [
    "latest_per_key", "drop_null_keys", "project_rename", "trim_columns", "enrich", "hot_keys", "lookup_join", "resolve_keys", "Numbered",
    "ordinal_positions", "surrogate_keys", "broken_measures", "check_date_order",
    "check_date_range", "check_int_date", "check_measures", "check_non_negative",
    "check_primary_key", "check_references", "check_whitespace", "distinct_values",
    "duplicate_keys", "implausible_int_date", "sort_rows", "count_strictly_before", "running_max_before",
    "top_k_with_ties", "close_validity", "current_versions", "valid_on",
    "with_neighbours",
]
