"""Table operators: functions from DataFrames to DataFrames, parameterised by
column names, so they apply to any table with the right shape."""

from starhouse.operators.history import close_intervals, current_versions, latest_per_key
from starhouse.operators.keys import adjacent_in_key, dense_key, rank_by, running_total
from starhouse.operators.joins import bounded_rows, broadcast_if_bounded, skew_safe_left_join, stored_left_join
from starhouse.operators.quality import (
    distinct_values,
    key_repeats,
    leading_space_rows,
    rule_counts,
)
from starhouse.operators.dedupe import drop_exact_duplicates, exact_duplicates
from starhouse.operators.stats import lower_median

__all__ = [
    "adjacent_in_key",
    "bounded_rows",
    "broadcast_if_bounded",
    "close_intervals",
    "current_versions",
    "dense_key",
    "distinct_values",
    "drop_exact_duplicates",
    "exact_duplicates",
    "key_repeats",
    "latest_per_key",
    "leading_space_rows",
    "lower_median",
    "rank_by",
    "rule_counts",
    "running_total",
    "skew_safe_left_join",
    "stored_left_join",
]
