"""Joins that hold up when sizes and key frequencies are unknown.

A side is broadcast only after its rows and bytes were added up and found
small.  That pays where the side is stored (:func:`stored_left_join`).  Other joins
shuffle on their key and leave the physical strategy to adaptive execution, which
knows the real sizes, broadcasts a small side and splits skewed partitions.  Rows
without a key match nothing, so :func:`skew_safe_left_join` spreads them over all
tasks instead of letting them meet in one.  A table grouped by its key, or without
NULL keys, needs no such care: a plain join reuses the shuffle of the grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 128 * 1024 * 1024


# Bytes of a value of each fixed-width type.
_FIXED_WIDTH = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4, "long": 8,
                "double": 8, "timestamp": 8, "timestamp_ntz": 8, "decimal": 16}


def _row_bytes(df: DataFrame):
    """An estimate of one row's size: strings and binaries by their actual
    length, fixed-width types by their width, anything nested as 64 bytes."""
    size = F.lit(16)
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        kind = field.dataType.typeName()
        if kind in ("string", "binary"):
            size = size + F.coalesce(F.octet_length(c), F.lit(0)) + 8
        else:
            size = size + F.lit(_FIXED_WIDTH.get(kind, 64))
    return size


def bounded_rows(df: DataFrame, max_rows: int, max_bytes: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (and, if given, at most
    ``max_bytes`` bytes of data).  Each task adds up its own rows; only the sums
    are shuffled."""
    rows, size = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(_row_bytes(df)), F.lit(0))).first()
    return rows <= max_rows and (max_bytes is None or size <= max_bytes)


def broadcast_if_bounded(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                         max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows and
    ``max_bytes`` bytes; unchanged otherwise (the planner then decides at run
    time)."""
    return F.broadcast(df) if bounded_rows(df, max_rows, max_bytes) else df


def skew_safe_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, *,
                        extra: Column | None = None) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON ``left_key = right_key`` (AND
    ``extra``, a further condition over both sides, such as a date range).

    Every left row appears once per matching right row, or once with NULLs.
    NULL keys never match.  The key columns keep their names; give the two
    sides different key names.  Neither side is read beforehand."""
    # the spread follows from the row itself, so a task that runs again deals its rows out alike
    spread = F.when(F.col(left_key).isNull(), F.xxhash64(*[F.col(f"`{c}`") for c in left.columns])).otherwise(F.lit(0))
    keyed = right.where(F.col(right_key).isNotNull()).withColumn("_spread_r", F.col(right_key).isNull().cast("long"))
    on = (F.col(left_key) == F.col(right_key)) & (F.col("_spread") == F.col("_spread_r"))
    if extra is not None:
        on = on & extra
    return left.withColumn("_spread", spread).join(keyed, on, "left").drop("_spread", "_spread_r")


def stored_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """:func:`skew_safe_left_join` for a ``right`` that is stored (a written table
    or a checkpoint), whose size one cheap pass tells.  A small one is broadcast, so
    no row of ``left`` moves; a larger one is joined by shuffle."""
    keyed = right.where(F.col(right_key).isNotNull())
    if bounded_rows(keyed, DEFAULT_BROADCAST_ROWS, DEFAULT_BROADCAST_BYTES):
        return left.join(F.broadcast(keyed), F.col(left_key) == F.col(right_key), "left")
    return skew_safe_left_join(left, keyed, left_key, right_key)
