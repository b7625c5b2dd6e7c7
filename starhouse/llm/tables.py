"""What the corpus operators share: reading a table, a column function over
Arrow batches, and writing an intermediate table to the shared folder."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from starhouse.sources.shared import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to a new folder under the shared folder and read it
    back.  This cuts the lineage, survives lost executors, and lets Spark plan
    later joins with the real size."""
    path = scratch_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores before it until no column of ``frame`` has it
    (Spark ignores case)."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def join_counted(rows: DataFrame, table: DataFrame, key: str | list[str], count: str, how: str = "inner",
                 total: int | None = None) -> DataFrame:
    """``rows`` joined with ``table``, which has one row per ``key`` and, in the
    column ``count``, how many of ``rows`` have it.

    Fewer than 10,000 keys can each hold more than a ten-thousandth of all rows.
    Those are broadcast, so their rows stay where they are; only rows of other
    keys, none of which can overload a task, are shuffled.  With ``how="left"``
    rows without a partner stay.  ``total`` is the number of all rows, where
    ``rows`` are only some of them."""
    often = F.col(count) * 10_000 > (rows.count() if total is None else total)
    hot, rest = (F.broadcast(table.where(often).drop(count)), table.where(~often).drop(count))
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(rest, key, how))


def whole_vector(vector: str | Column, scale: int) -> Column:
    """A vector's components times ``scale``, rounded down; null if any is missing
    or not a finite number."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int, kind: type = float) -> np.ndarray:
    """Vectors as rows of numbers, with zeros after the end of shorter ones."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(sizes), width), kind)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def per_batch(work: Callable[..., list], returns: DataType | str, *inputs: Column | str) -> Column:
    """A column made by ``work``, which gets one Arrow array per input column (a
    batch of rows) and returns a list of values of type ``returns``.

    The function is marked non-deterministic so that Spark runs it once per
    row, also where several of its fields are used or filtered on."""
    kind = returns if isinstance(returns, DataType) else DataType.fromDDL(returns)
    arrow = to_arrow_type(kind)

    def over_batch(*columns: pa.Array) -> pa.Array:
        return pa.array(work(*columns), arrow)

    over_batch.__annotations__ = {"columns": pa.Array, "return": pa.Array}
    return F.arrow_udf(over_batch, kind).asNondeterministic()(*inputs)


def per_row(work: Callable[..., list], returns: DataType | str, *inputs: Column | str) -> Column:
    """The same for ``work`` that gets one Python list per input column."""
    return per_batch(lambda *columns: work(*(c.to_pylist() for c in columns)), returns, *inputs)
