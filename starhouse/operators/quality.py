"""Generic data-quality operators: each returns the offending rows, or counts
of them, for any table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_repeats(
    df: DataFrame,
    keys: Sequence[str | Column],
    count_name: str = "duplicate_count",
    flag_null_keys: bool = False,
) -> DataFrame:
    """One row per key value held by more than one row, with its row count.
    NULL keys form one group; with ``flag_null_keys`` that group is reported
    even when it has a single row."""
    grouped = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if flag_null_keys:
        for k in grouped.columns[:-1]:
            cond = cond | F.col(k).isNull()
    return grouped.where(cond)


def leading_space_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of ``cols`` differs from its trimmed form when trailing
    spaces are ignored, i.e. starts with a space before other text.  NULLs
    flag nothing."""
    cond = None
    for c in cols:
        one = F.rtrim(F.col(c)) != F.trim(F.col(c))
        cond = one if cond is None else (cond | one)
    return df.where(cond)


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The distinct combinations of ``cols``, compared exactly."""
    return df.select(*cols).distinct()


def rule_counts(df: DataFrame, rules: Mapping[str, Column], rule_name: str = "rule",
                count_name: str = "violations") -> DataFrame:
    """Count, in one pass over ``df``, the rows for which each rule's condition
    is true (unknown counts as false), and return one row per rule."""
    names = list(rules)
    aggs = [F.count_if(rules[n]).alias(f"_r{i}") for i, n in enumerate(names)]
    wide = df.agg(*aggs)
    pairs = ", ".join(f"'{n}', _r{i}" for i, n in enumerate(names))
    return wide.selectExpr(f"stack({len(names)}, {pairs}) as ({rule_name}, {count_name})").select(
        F.col(rule_name), F.col(count_name).cast("long")
    )
