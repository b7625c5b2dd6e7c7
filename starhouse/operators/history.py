"""Record history: the latest record per key and validity intervals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.operators.keys import adjacent_in_key


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first_by: Sequence[str]) -> DataFrame:
    """Keep one whole record per key: the greatest by ``newest_first_by``
    (NULL loses to any value), remaining ties broken by the other columns.

    Implemented as a ``max`` over a struct, which Spark aggregates partially on
    the map side: a key holding a large share of the rows is reduced to one
    record per partition before the shuffle, so a hot key costs no more than a
    cold one.  Keys are compared as stored; NULL keys form one group (filter
    them first if they must go).
    """
    others = [c for c in df.columns if c not in keys and c not in newest_first_by]
    ordered = list(newest_first_by) + others
    best = F.max(F.struct(*[F.col(c) for c in ordered])).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *[F.col(k) for k in keys], *[F.col(f"_best.{c}").alias(c) for c in ordered]
    ).select(*df.columns)


def close_intervals(
    df: DataFrame,
    partition_by: Sequence[str],
    start: str,
    end_name: str,
    tie_breakers: Sequence[str | Column] = (),
) -> DataFrame:
    """Set ``end_name`` to the day before the next version's start, and NULL on
    the last version of each partition.

    Versions are ordered by ``start`` (NULL first) and then ``tie_breakers``.
    ``start`` may be a date or a timestamp; the end is a date.  The next
    version is found by :func:`adjacent_in_key`, so a key with a very long history
    does not land in a single task.
    """
    order = [F.col(start)] + [F.col(c) if isinstance(c, str) else c for c in tie_breakers]
    with_next = adjacent_in_key(df, list(partition_by), order, start, "_next_start")
    return with_next.withColumn(end_name, F.date_sub(F.col("_next_start").cast("date"), 1)).drop("_next_start")


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Versions that no later version closes."""
    return df.where(F.col(end).isNull())
