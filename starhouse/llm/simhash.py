"""Near-duplicate documents by SimHash, linked exactly within a few bits.

Fingerprints are cut into segments on a ring.  If two of them differ in at most
``distance`` bits, then from some segment on every chain of consecutive
segments stays within its proportional share of that distance (the pigeonring
principle).  While the share is below one bit the segments are equal, so such a
run of segments is the key under which candidates meet.  Longer chains prune
the candidates before the whole fingerprints are compared.

Only distinct fingerprints are compared.  A bucket that is too large, as a big
family of near copies makes, is dealt out again under longer keys, which follow
from the same shares.  Each task returns links that join what belongs together
(at most one per fingerprint), not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.filters import may_hold, sort_out
from starhouse.llm.tables import join_counted, per_row, read_table, stored, unused_name
from starhouse.operators.graph import connected_components

LINK = pa.schema([("key", pa.int64()), ("a", pa.int64()), ("b", pa.int64())])


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in more than half
    of the XXH64 hashes of its word shingles.  Without words it is zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    parts = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) > shingle else [b" ".join(words)]
    digests = b"".join([xxhash.xxh64_digest(p, 42) for p in parts])
    bits = np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1)
    counts = sum(part.sum(0, dtype=np.int64) for part in np.array_split(bits, 1 + (len(bits) >> 16)))
    return int.from_bytes(np.packbits(2 * counts > len(bits)).tobytes())


class Ring:
    """Segments of a 64-bit fingerprint and what the distance allows each chain."""

    def __init__(self, distance: int):
        self.distance, self.parts = distance, max(2, 3 * distance + 1)
        cuts = [64 * i // self.parts for i in range(self.parts + 1)]
        self.starts = np.array(cuts[:-1], np.uint64)
        width = [b - a for a, b in zip(cuts, cuts[1:])]
        #: bits of the chain of n segments from segment i, at [i, n]
        self.reach = np.array([[sum(width[(i + j) % self.parts] for j in range(n)) for n in range(self.parts + 1)]
                               for i in range(self.parts)], np.uint64)
        self.budget = [n * distance // self.parts for n in range(self.parts + 1)]
        #: chains after which the budget rises: the longest, so the strictest, of each budget
        self.checks = [n for n in range(1, self.parts + 1) if n == self.parts or self.budget[n + 1] > self.budget[n]]
        #: the bits of each segment after a turn, at [start, segment]
        self.masks = np.array([[(1 << 64 - int(r[n])) - (1 << 64 - int(r[n + 1])) for n in range(self.parts)]
                               for r in self.reach], np.uint64)
        #: by level, the choices of segments after the first run of which at least one must be equal
        self.choices = [list(combinations(range(a, b), b - a - self.budget[b]))
                        for a, b in zip(self.checks, self.checks[1:]) if b - a > self.budget[b]]

    def turned(self, prints: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Fingerprints rotated so that segment ``start`` comes first."""
        by = self.starts[start]
        return (prints << by) | np.where(by > 0, prints >> ((np.uint64(64) - by) & np.uint64(63)), np.uint64(0))

    def first_keys(self, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The keys of every fingerprint, one for each segment that a chain can
        start from, and the fingerprints repeated to match."""
        start, prints = np.repeat(np.arange(self.parts), len(prints)), np.tile(prints, self.parts)
        return self._key(np.zeros(len(prints), np.uint64), prints, start, range(self.checks[0])), prints

    def longer_keys(self, keys: np.ndarray, prints: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray]:
        """Keys that also cover some of the next segments of the same chain.  At
        most budget-many of those differ, so one choice of the others is equal."""
        start = (keys.view(np.uint64) % np.uint64(self.parts)).astype(np.int64)
        made = [self._key(keys.view(np.uint64) + np.uint64(n), prints, start, c) for n, c in enumerate(self.choices[level])]
        return np.concatenate(made), np.tile(prints, len(made))

    def _key(self, before: np.ndarray, prints: np.ndarray, start: np.ndarray, segments: Iterable[int]) -> np.ndarray:
        """A hash of the chosen segments; its remainder tells the chain's start."""
        mask = np.bitwise_or.reduce([self.masks[start, s] for s in segments])
        mixed = (before * np.uint64(0xD6E8FEB86659FD93)) ^ (self.turned(prints, start) & mask)
        for factor in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9):
            mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(factor)
        parts = np.uint64(self.parts)
        return ((mixed >> np.uint64(8)) * parts + start.astype(np.uint64)).view(np.int64)

    def close(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Which pairs lie within the distance, by longer and longer chains."""
        left = np.arange(len(a))
        differ = self.turned(a ^ b, start)
        for n in self.checks:
            ones = np.bitwise_count(differ >> (np.uint64(64) - self.reach[start, n])) if n < self.parts else np.bitwise_count(differ)
            ok = ones <= self.budget[n]
            left, differ, start = left[ok], differ[ok], start[ok]
        return left


def forest(keys: np.ndarray, prints: np.ndarray, ring: Ring) -> tuple[np.ndarray, np.ndarray]:
    """Links within buckets (runs of equal ``keys``) that connect all that lies
    within the distance: each fingerprint to the first of its group.  Works
    with one distance between places at a time, so memory stays in proportion to
    the rows."""
    root = np.arange(len(keys))
    start = (keys.view(np.uint64) % np.uint64(ring.parts)).astype(np.int64)
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        pair = at[root[at] != root[at + step]]
        pair = pair[ring.close(prints[pair], prints[pair + step], start[pair])]
        while len(pair):
            a, b = root[pair], root[pair + step]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (shorter := root[root] != root).any():
                root[shorter] = root[root[shorter]]
            pair = pair[root[pair] != root[pair + step]]
        step += 1
    child = np.flatnonzero(root != np.arange(len(keys)))
    return prints[root[child]], prints[child]


def links(prints: DataFrame, distance: int, bucket: int = 1000) -> DataFrame:
    """Links (``a``, ``b``) between the distinct fingerprints of column
    ``print`` that connect exactly those within ``distance`` bits of each other,
    directly or through others."""
    ring = Ring(distance)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, own = ring.first_keys(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own.view(np.int64))], names=["key", "a"])

    def match(level: int):
        most = bucket if level < len(ring.choices) else 1 << 62

        def rows(a, b, keys=None) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([
                pa.nulls(len(a), pa.int64()) if keys is None else pa.array(keys), pa.array(a.view(np.int64)),
                pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))], schema=LINK)

        def again(keys: np.ndarray, own: np.ndarray) -> Iterator[pa.RecordBatch]:
            longer, repeated = ring.longer_keys(keys, own, level)
            yield rows(repeated, None, longer)

        def buckets(keys: np.ndarray, own: np.ndarray) -> Iterator[pa.RecordBatch]:
            begin = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.array([], int)
            size = np.diff(np.r_[begin, len(keys)])
            large = np.repeat(size > most, size)
            if large.any():
                yield from again(keys[large], own[large])
            yield rows(*forest(keys[~large], own[~large], ring))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, passed = (np.array([], np.int64), np.array([], np.uint64)), None
            for batch in batches:
                keys = batch.column(0).to_numpy(zero_copy_only=False)
                own = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
                if passed is not None:  # the rest of a bucket that is dealt out again
                    same = keys == passed
                    if same.any():
                        yield from again(keys[same], own[same])
                    keys, own = keys[~same], own[~same]
                    if not len(keys):
                        continue
                    passed = None
                keys, own = np.r_[held[0], keys], np.r_[held[1], own]
                last = np.searchsorted(keys, keys[-1])
                yield from buckets(keys[:last], own[:last])
                held = keys[last:], own[last:]
                if len(held[0]) > most:
                    yield from again(*held)
                    held, passed = (keys[:0], own[:0]), keys[-1]
            yield from buckets(*held)
        return run

    waiting, found = prints.select("print").mapInArrow(deal, "key long, a long"), []
    for level in range(len(ring.choices) + 1):
        met = stored(waiting.repartition("key").sortWithinPartitions("key").mapInArrow(match(level), "key long, a long, b long"),
                     "fingerprint-links")
        found.append(met.where("b is not null").select("a", "b"))
        waiting = met.where("b is null").select("key", "a")
        if waiting.isEmpty():
            break
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out.distinct()


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """A row per row of ``docs``: ``doc``, ``version`` (a hash of the text),
    ``print`` (its fingerprint) and ``component``, the smallest id that links of
    at most ``distance`` differing bits reach.

    Missing texts, and texts without words, have fingerprint zero and are linked
    like any other.  Where all ids of a group are missing, so is ``component``."""
    make = per_row(lambda texts: [{"print": np.uint64(fingerprint(t, shingle)).astype(np.int64).item()} for t in texts],
                   "print long", F.col(text))["print"]
    prints = stored(docs.select(F.col(doc).alias("doc"), F.xxhash64(text).alias("version"), make.alias("print")), "fingerprints")
    first = stored(prints.groupBy("print").agg(F.min("doc").alias("first"), F.count("*").alias("rows")), "distinct-fingerprints")
    linked = links(first, distance)
    groups = connected_components(linked.select(F.col("a").alias("v")).union(linked.select("b")),
                                  linked.select(F.col("a").alias("src"), F.col("b").alias("dst")))
    grouped = first.join(groups.withColumnRenamed("v", "print"), "print", "left").withColumn(
        "component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("smallest"))
    classes = stored(grouped.join(smallest, "component").select("print", F.col("smallest").alias("component"), "rows"),
                     "fingerprint-classes")
    return join_counted(prints, classes, "print", "rows").select("doc", "version", "print", "component")


def one_of_each(docs: DataFrame, doc: str = "doc_id", text: str = "text", shingle: int = 3,
                distance: int = 3) -> DataFrame:
    """``docs`` with one row of each group of near duplicates: that with the
    smallest id, or any one where no id is known."""
    rows = stored(near_duplicates(docs, doc, text, shingle, distance), "near-duplicates")
    # groups without any id are told apart by a fingerprint
    group = [F.col("component"), F.when(F.col("component").isNull(), F.col("print"))]
    order = F.struct(F.col("doc").isNull().alias("unknown"), "doc", "version")
    # one plain key for a row; a missing id adds nothing to it
    at = unused_name(docs, "at")
    key = lambda version, doc: F.concat_ws(":", version.cast("string"), doc.cast("string")).alias(at)
    kept = stored(rows.groupBy(*[g.alias(f"g{i}") for i, g in enumerate(group)]).agg(F.min(order).alias("kept"))
                  .select(key(F.col("kept.version"), F.col("kept.doc")), F.lit(True).alias("kept")), "kept-documents")
    # repeated rows are on both lists, as only one of them stays
    others = rows.groupBy(key(F.col("version"), F.col("doc"))).count().join(kept, at, "left").where("kept is null or count > 1")
    keyed = docs.withColumn(at, key(F.xxhash64(text), F.col(doc)))
    dropped, rest = sort_out(keyed, F.xxhash64(at), kept, others, F.xxhash64(at))
    return keyed.where(~may_hold(dropped, F.xxhash64(at))).union(rest.join(kept, at, "left_semi").dropDuplicates([at]).select(*keyed.columns)).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near duplicates of every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return near_duplicates(docs).select(
        F.col("doc").alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"))
