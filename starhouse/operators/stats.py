"""Exact order statistics per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.keys import running_total


def lower_median(df: DataFrame, groups: Sequence[str], value: str, name: str) -> DataFrame:
    """Per group, the smallest value v such that at least half of the group's
    non-NULL values are <= v.

    Rows are first reduced to (group, value, count) with a map-side combine.
    The counts are then accumulated in (group, value) order by
    :func:`running_total`, whose work is spread over range buckets, so even a
    group with a very large number of distinct values is not one task.
    """
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*groups, value)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    acc = running_total(counts, [*groups, value], "_run", "_n")
    spans = acc.groupBy(*groups).agg(
        F.min(F.col("_run") - F.col("_n")).alias("_start"), F.sum("_n").alias("_total"))
    spans = spans.select(F.struct(*groups).alias("_g"), "_start", "_total")
    keyed = acc.withColumn("_key", F.struct(*groups))
    joined = keyed.join(spans, F.col("_key") == F.col("_g"))
    reached = joined.where((F.col("_run") - F.col("_start")) * 2 >= F.col("_total"))
    return reached.groupBy(*groups).agg(F.min(value).alias(name))
