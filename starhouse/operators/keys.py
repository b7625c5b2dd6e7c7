"""Dense surrogate keys, running totals and global ranks.

``row_number()`` or a running ``sum`` over a window without ``PARTITION BY``
moves every row into one task.  The functions here give the same results with
the work spread over many tasks:

1. each row gets a unique tie-breaker, and the rows are range-partitioned on
   (order columns, tie-breaker) into B buckets.  The result is checkpointed
   with each row's bucket, so every later pass sees the same buckets, even after
   an executor is lost;
2. the total per bucket (B rows) gives each bucket's offset;
3. a row's result is its bucket's offset plus its place, or its running total,
   inside the bucket.

:func:`dense_key` sorts each bucket before the checkpoint and takes the place
from there, so the table is shuffled once.  :func:`running_total` adds up
weights in a window per bucket, which shuffles once more; its usual input is a
table of counts.

Range partitioning samples the data for its bounds and finds each row's
bucket by binary search, so any number of buckets works.  The tie-breaker makes
all rows distinct, so even a group of identical rows holding a large share of
the table is spread over several buckets.  Any bounds give the same result;
sampling only affects balance.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.sources.shared import shared_dir


#: ``monotonically_increasing_id`` holds the task above these bits and the row's place in it below.
PLACE_BITS = 33


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    """The buckets asked for, else the session's shuffle width
    (``spark.sql.shuffle.partitions``), the knob that sizes shuffles."""
    spark = df.sparkSession
    width = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, max(width, spark.sparkContext.defaultParallelism) if buckets is None else buckets)


def _dealt(df: DataFrame, order_by: Sequence[str | Column], buckets: int | None) -> tuple[DataFrame, list[str]]:
    """``df`` range-partitioned on its order, and the names of the helper
    columns that hold the order, the last of them unique."""
    shared_dir(df.sparkSession)
    names = [f"__rt_ord{i}" for i in range(len(order_by))]
    staged = df.withColumns({n: (F.col(c) if isinstance(c, str) else c) for n, c in zip(names, order_by)})
    keys = [*names, "__rt_tie"]
    return staged.withColumn("__rt_tie", F.monotonically_increasing_id()).repartitionByRange(
        _bucket_count(df, buckets), *_ascending(keys)), keys


def _ascending(keys: Sequence[str]) -> list[Column]:
    return [F.col(k).asc_nulls_first() for k in keys]


def _offsets(bucketed: DataFrame, weight: Column) -> DataFrame:
    """One row per bucket: the total weight of all earlier buckets."""
    earlier = Window.orderBy("__rt_bucket").rowsBetween(Window.unboundedPreceding, -1)
    return bucketed.groupBy("__rt_bucket").agg(F.sum(weight).alias("__rt_total")).select(
        "__rt_bucket", F.coalesce(F.sum("__rt_total").over(earlier), F.lit(0).cast("long")).alias("__rt_offset"))


def running_total(df: DataFrame, order_by: Sequence[str | Column], name: str, weight: str | Column, *,
                  buckets: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over this row and every row before
    it in ascending order of ``order_by`` (NULLs first, strings by bytes).  Rows
    equal in every order column are taken in an unspecified order.

    Only the per-bucket totals, one row per bucket, meet in one place.  The
    result is computed from a checkpoint in the session's checkpoint folder, so
    it is stable across actions.
    """
    own = (F.col(weight) if isinstance(weight, str) else weight).cast("long")
    dealt, keys = _dealt(df.withColumn("__rt_weight", F.coalesce(own, F.lit(0).cast("long"))), order_by, buckets)
    bucketed = dealt.withColumn("__rt_bucket", F.spark_partition_id()).checkpoint(eager=True)
    within = Window.partitionBy("__rt_bucket").orderBy(*_ascending(keys)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return bucketed.join(F.broadcast(_offsets(bucketed, F.col("__rt_weight"))), "__rt_bucket").withColumn(
        name, (F.col("__rt_offset") + F.sum("__rt_weight").over(within)).cast("long")
    ).drop(*keys, "__rt_weight", "__rt_bucket", "__rt_offset")


def dense_key(df: DataFrame, order_by: Sequence[str | Column], name: str, *, buckets: int | None = None) -> DataFrame:
    """Add ``name`` (BIGINT), numbering the rows 1..N in ascending order of
    ``order_by``, NULLs first, strings by bytes.  Rows equal in every order
    column take consecutive numbers in an unspecified order.  The result is
    computed from a checkpoint, so it is stable across actions."""
    dealt, keys = _dealt(df, order_by, buckets)
    placed = dealt.sortWithinPartitions(*_ascending(keys)).drop(*keys).withColumn(
        "__rt_at", F.monotonically_increasing_id()).checkpoint(eager=True)
    bucketed = placed.withColumn("__rt_bucket", F.shiftright("__rt_at", PLACE_BITS))
    place = F.col("__rt_at").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return bucketed.join(F.broadcast(_offsets(bucketed, F.lit(1).cast("long"))), "__rt_bucket").withColumn(
        name, F.col("__rt_offset") + place + 1).drop("__rt_at", "__rt_bucket", "__rt_offset")


def rank_by(df: DataFrame, value: str, name: str, descending: bool = False) -> DataFrame:
    """Add ``name`` (INT): 1 plus the number of rows whose ``value`` is
    strictly better (smaller, or larger with ``descending``).  Equal values
    share a rank, as SQL ``rank()`` does; a NULL value gets a NULL rank.

    Rows are first counted per distinct value, so only distinct values are
    ordered; the ranks are joined back on the value.
    """
    from starhouse.operators.joins import skew_safe_left_join

    v = F.col(value)
    counts = df.where(v.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    key = (-v) if descending else v
    totals = running_total(counts, [key], "_upto", "_n")
    ranks = totals.select(F.col(value).alias("_rank_value"),
                          (F.col("_upto") - F.col("_n") + 1).cast("int").alias(name))
    return skew_safe_left_join(df, ranks, value, "_rank_value").drop("_rank_value")


def adjacent_in_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    value: str,
    name: str,
    which: str = "next",
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Add ``name``: ``value`` of the next (or, with ``which="previous"``,
    the previous) row with the same ``keys`` in ascending order of
    ``order_by`` (NULLs first; remaining ties in an unspecified order); NULL
    where there is none.  NULL keys form one group, as in ``PARTITION BY``.

    Equivalent to ``lead``/``lag`` over ``PARTITION BY keys ORDER BY
    order_by``, but the window runs over balanced range buckets instead of
    over keys, so a key holding a large share of the rows is spread over many
    tasks.  A row at the edge of its bucket takes the first (or last) row of
    the following (or preceding) non-empty bucket, from a table with one row
    per bucket, when that row has the same keys.
    """
    if which not in ("next", "previous"):
        raise ValueError(which)
    shared_dir(df.sparkSession)
    key_names = [f"__nk_key{i}" for i in range(len(keys))]
    ord_names = [f"__nk_ord{i}" for i in range(len(order_by))]
    staged = df.withColumns({n: F.col(k) for n, k in zip(key_names, keys)}).withColumns(
        {n: (F.col(c) if isinstance(c, str) else c) for n, c in zip(ord_names, order_by)})
    sort_names = key_names + ord_names + ["__nk_tie"]
    sort = [F.col(c).asc_nulls_first() for c in sort_names]
    bucketed = (
        staged.withColumn("__nk_tie", F.monotonically_increasing_id())
        .repartitionByRange(_bucket_count(df, buckets), *sort)
        .withColumn("__nk_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    row = F.struct(*[F.col(c) for c in sort_names], F.col(value).alias("__nk_value"))
    in_bucket = Window.partitionBy("__nk_bucket").orderBy(*sort)
    over_buckets = Window.orderBy("__nk_bucket")
    if which == "next":
        with_near = bucketed.withColumn("__nk_near", F.lead(row).over(in_bucket))
        # The first row of every bucket, then that of the next non-empty bucket.
        edges = bucketed.groupBy("__nk_bucket").agg(F.min(row).alias("__nk_edge"))
        beyond = F.lead("__nk_edge").over(over_buckets)
    else:
        with_near = bucketed.withColumn("__nk_near", F.lag(row).over(in_bucket))
        edges = bucketed.groupBy("__nk_bucket").agg(F.max(row).alias("__nk_edge"))
        beyond = F.lag("__nk_edge").over(over_buckets)
    # One row per bucket, so this window and the broadcast stay small.
    neighbours = edges.select(F.col("__nk_bucket").alias("__nk_b"), beyond.alias("__nk_beyond"))
    joined = with_near.join(F.broadcast(neighbours), F.col("__nk_bucket") == F.col("__nk_b"), "left")
    candidate = F.coalesce(F.col("__nk_near"), F.col("__nk_beyond"))
    same_key = F.lit(True)
    for k in key_names:
        same_key = same_key & F.col(k).eqNullSafe(candidate.getField(k))
    out = joined.withColumn(name, F.when(same_key, candidate.getField("__nk_value")))
    return out.drop(*key_names, *ord_names, "__nk_tie", "__nk_bucket", "__nk_near", "__nk_b", "__nk_beyond")
