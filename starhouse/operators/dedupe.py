"""Exact duplicate rows.

Rows are the same when every column is equal, NULL equal to NULL and text
compared exactly.  Both operators first add up equal rows within small batches, so
even a single row repeated across a large share of the table is collapsed before
the shuffle, and no task holds the distinct rows of a whole file in memory.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _counted(df: DataFrame, count_name: str) -> DataFrame:
    """One row per distinct row, with its count."""
    columns = df.columns
    if any(isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) for f in df.schema):
        return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))  # Arrow does not group nested values

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = pa.Table.from_batches([batch]).group_by(columns, use_threads=False).aggregate([([], "count_all")])
            yield from counted.select([*columns, "count_all"]).rename_columns([*columns, count_name]).to_batches()

    schema = T.StructType([*df.schema.fields, T.StructField(count_name, T.LongType())])
    # dealt out by all columns first: a grouping of its own would hold every row of a task before the shuffle
    return df.mapInArrow(add_up, schema).repartition(*columns).groupBy(*columns).agg(F.sum(count_name).alias(count_name))


def exact_duplicates(df: DataFrame, count_name: str = "occurrences") -> DataFrame:
    """One row per distinct row that occurs more than once, with its count."""
    return _counted(df, count_name).where(F.col(count_name) > 1)


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """One row per distinct row."""
    return _counted(df, "_copies").drop("_copies")
