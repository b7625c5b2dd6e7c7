"""Bloom filters of row keys, with which tasks sort out long texts where they are.

Joining texts with a list of keys moves every text once the list is too long to
broadcast.  A filter takes two bytes per key, so every task can have it.  A row
that misses it is certainly not listed; only rows that hit it need the join.
Those are written first, so that no task runs two Python functions, each of which
would hold memory of its own.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.llm.tables import per_batch, stored

BITS_PER_KEY = 16  # one in seventy other keys hits the filter, or one in 250 when its size is rounded up most
MAX_BITS = 1 << 29  # 64 MB; beyond that more rows are joined


def slots(hashes: np.ndarray, n_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits of each 64-bit hash in a filter of ``n_bits`` (a power of two)."""
    mask = np.uint64(n_bits - 1)
    return hashes & mask, (hashes >> np.uint64(32)) & mask


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    a, b = slots(hashes, len(bits) * 8)
    bit = lambda at: bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1
    return (bit(a) & bit(b)).astype(bool)


def key_filter(keys: DataFrame, key: Column) -> Broadcast:
    """A filter of the 64-bit hashes ``key`` of all rows of ``keys``."""
    hashes = stored(keys.select(key.alias("hash")), "key-hashes")
    n_bits = max(64, min(MAX_BITS, 1 << max(20, (hashes.count() * BITS_PER_KEY - 1).bit_length())))
    mask = F.lit(n_bits - 1).cast("long")
    both = F.array(F.col("hash").bitwiseAND(mask), F.shiftrightunsigned("hash", 32).bitwiseAND(mask))
    words = hashes.select(F.explode(both).alias("at")).groupBy(F.shiftright("at", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(at & 63 as int))")).alias("bits")).toArrow()
    bits = np.zeros(n_bits // 64, np.int64)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bits.view(np.uint8))


def may_hold(bits: Broadcast, key: Column) -> Column:
    """Whether the filter may hold the hash ``key``; false is certain."""
    return per_batch(lambda h: contains(bits.value, h.to_numpy(zero_copy_only=False).view(np.uint64)).tolist(), "boolean", key)


def sort_out(rows: DataFrame, key: Column, listed: DataFrame, others: DataFrame, own: Column) -> tuple[Broadcast, DataFrame]:
    """A filter that only rows miss which are certainly listed, and the few rows
    that hit it and may be listed as well.

    ``listed`` and ``others`` cover all rows between them; their hashes are ``own``,
    those of ``rows`` are ``key``.  Rows that are in both are among those returned."""
    wanted, unwanted = key_filter(listed, own), key_filter(others, own)
    return unwanted, stored(rows.where(may_hold(unwanted, key) & may_hold(wanted, key)), "unsorted-rows")
