"""Reusable relational operators built from DataFrame calls."""

from flockstat.operators.aggregates import (
    concat_sorted, first_row_per_key, global_ratios, integer_division)
from flockstat.operators.topk import top_k_collapsed, top_k_rows

__all__ = ["concat_sorted", "first_row_per_key", "global_ratios",
           "integer_division",
           "top_k_collapsed", "top_k_rows"]
