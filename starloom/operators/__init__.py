"""Reusable DataFrame operators."""

from starloom.operators.aggregate import global_rank, running_sum, top_k, top_k_per_group
from starloom.operators.checks import duplicate_keys, reconcile, repeated_codes, unresolved_count
from starloom.operators.cleanse import fill_missing_text
from starloom.operators.components import connected_components
from starloom.operators.dedupe import keep_first_by_key
from starloom.operators.frequent import frequent_keys
from starloom.operators.joins import hot_keys, salted, skew_safe_join

__all__ = [
    "connected_components",
    "duplicate_keys",
    "fill_missing_text",
    "frequent_keys",
    "global_rank",
    "hot_keys",
    "keep_first_by_key",
    "reconcile",
    "repeated_codes",
    "running_sum",
    "salted",
    "skew_safe_join",
    "top_k",
    "top_k_per_group",
    "unresolved_count",
]
