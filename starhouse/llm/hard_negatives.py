"""Mining of hard negatives: for an anchor and each of its nearest rows of the
same label, the rows of other labels that score high, but clearly lower.

Scores are inner products.  Candidates are dealt into blocks, and each block is
indexed by a cover tree: every vector gets one more component that lifts all
of them to the same length, so that a large inner product means a small
distance.  A node covers its rows with a ball, and the balls shrink from level to
level.  A ball bounds all inner products inside it from above and below.  The
search opens the most promising node first, skips nodes outside the wanted range
of scores and those that cannot beat what was found, and scores the rows of the
remaining leaves exactly.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starhouse.llm.tables import matrix, read_table, stored, whole_vector

ANY_SCORE = (-(1 << 62), 1 << 62)
RANGE = "array<struct<positive: long, positive_score: long, low: long, high: long>>"
FOUND = "anchor long, positive long, positive_score long, found long, score long"


class CoverTree:
    """An index over the rows of ``points``, which hold whole numbers."""

    def __init__(self, points: np.ndarray, leaf: int = 512, children: int = 16):
        squares = np.einsum("ij,ij->i", points, points)
        self.full = float(squares.max(initial=1))  # the squared length that all lifted rows have
        lifted = np.c_[points, np.sqrt(self.full - squares)]
        self.order = np.arange(len(points))  # the rows of a node lie together
        far = np.linalg.norm(lifted - lifted[0], axis=1)
        centres, self.radii, self.rows, self.below = [lifted[0]], [far.max()], [(0, len(points))], [range(0)]
        for node, (begin, end) in enumerate(self.rows):  # grows as nodes are split
            if end - begin <= leaf or self.radii[node] == 0:
                continue
            own = lifted[self.order[begin:end]]
            chosen, near = [centres[node]], np.linalg.norm(own - centres[node], axis=1)
            centre = np.zeros(len(own), np.int64)
            while len(chosen) < children and near.max() > 0:
                chosen.append(own[near.argmax()])  # centres of a level keep the distance that it covers
                distance = np.linalg.norm(own - chosen[-1], axis=1)
                closer = distance < near
                near[closer], centre[closer] = distance[closer], len(chosen) - 1
            by_centre = np.argsort(centre, kind="stable")
            self.order[begin:end] = self.order[begin:end][by_centre]
            counts = np.bincount(centre, minlength=len(chosen))
            first = len(self.rows)
            for i in np.flatnonzero(counts):
                at = begin + int(counts[:i].sum())
                centres.append(chosen[i])
                self.radii.append(near[centre == i].max())
                self.rows.append((at, at + int(counts[i])))
            self.below[node] = range(first, len(self.rows))
            self.below += [range(0)] * (len(self.rows) - first)
        self.centres, self.radii, self.points = np.array(centres), np.array(self.radii), points[self.order]

    def bounds(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the greatest inner product that each node can hold."""
        size, full = np.linalg.norm(query), self.full
        scale = size / np.sqrt(full)
        aim = query / scale if size else query
        distance = np.sqrt(np.maximum(0, 2 * full - 2 * (self.centres[:, :-1] @ aim)))
        slack = 1e-6 * (size * np.sqrt(full) + 1)  # for rounding
        return (scale * (full - (distance + self.radii)**2 / 2) - slack,
                scale * (full - np.maximum(0, distance - self.radii)**2 / 2) + slack)

    def search(self, query: np.ndarray, ranges: list[tuple[int, int]], k: int, ids: np.ndarray, allowed: np.ndarray
               ) -> list[list[tuple[int, int]]]:
        """For each range of scores the ``k`` best allowed rows in it, as (score,
        id), higher scores first, then smaller ids.  ``ids`` and ``allowed`` are in
        the tree's order."""
        least, most = self.bounds(query)
        found: list[list[tuple[int, int]]] = [[] for _ in ranges]
        need = [low for low, _ in ranges]  # the score from which a row still counts
        top = max(high for _, high in ranges)
        heap = [(-most[0], 0)]
        while heap:
            best, node = heapq.heappop(heap)
            if -best < min(need):
                break
            for child in self.below[node]:
                if most[child] >= min(need) and least[child] <= top:
                    heapq.heappush(heap, (-most[child], child))
            if self.below[node]:
                continue
            begin, end = self.rows[node]
            scores = np.rint(self.points[begin:end] @ query).astype(np.int64)
            usable = allowed[begin:end] & (scores >= min(need)) & (scores <= top)
            if not usable.any():
                continue
            scores, own = scores[usable], ids[begin:end][usable]
            for i, (_, high) in enumerate(ranges):
                fits = (scores >= need[i]) & (scores <= high)
                if fits.any():
                    best_first = np.lexsort((own[fits], -scores[fits]))[:k]
                    found[i] = sorted([*found[i], *zip(scores[fits][best_first].tolist(), own[fits][best_first].tolist())],
                                      key=lambda r: (-r[0], r[1]))[:k]
                    if len(found[i]) == k:
                        need[i] = found[i][-1][0]
        return found


def best_in_blocks(rows: DataFrame, anchors: DataFrame, k: int, same_label: bool, block: int, part: int) -> DataFrame:
    """The ``k`` best rows of each block for every range of every anchor.

    ``rows`` has id, label and vector, ``anchors`` also ranges.  All anchors meet
    all blocks of ``block`` rows, in parts of ``part`` anchors, so that a task holds
    a bounded number of both."""
    n_blocks, n_parts = -(-rows.count() // block) or 1, -(-anchors.count() // part) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    kinds = pa.schema([(c.split()[0], pa.int64()) for c in FOUND.split(", ")])

    def search(held: pa.Table, asked: pa.Table) -> pa.Table:
        if not len(held) or not len(asked):
            return kinds.empty_table()
        width = max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (held, asked))
        tree = CoverTree(matrix(held["vector"], width))
        ids, labels = (held[c].to_numpy()[tree.order] for c in ("id", "label"))
        out = []
        for anchor, label, ranges, query in zip(*(asked[c].to_pylist() for c in ("id", "label", "ranges")), matrix(asked["vector"], width)):
            allowed = (labels == label) & (ids != anchor) if same_label else labels != label
            for r, best in zip(ranges, tree.search(query, [(r["low"], r["high"]) for r in ranges], k, ids, allowed)):
                out += [(anchor, r["positive"], r["positive_score"], found, score) for score, found in best]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5)], schema=kinds)

    # Spark loses columns that both sides of a cogroup take from one table, unless one side names them anew
    anchors = anchors.select([F.col(c).alias(c) for c in anchors.columns])
    return rows.select("*", dealt(n_blocks).alias("block"), each(n_parts).alias("part")).groupBy("block", "part").cogroup(
        anchors.select("*", each(n_blocks).alias("block"), dealt(n_parts).alias("part")).groupBy("block", "part")
    ).applyInArrow(search, FOUND)


def first(found: DataFrame, k: int, *per: str) -> DataFrame:
    """The best ``k`` rows over all blocks, with their rank."""
    order = Window.partitionBy(*per).orderBy(F.desc("score"), "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90,
                   block: int = 1 << 13, part: int = 1 << 14) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label,
    the ``negatives`` best rows of other labels whose score is from ``low`` to
    ``high`` percent of the positive's.

    ``rows`` has the columns ``id``, ``label`` and ``vector`` (whole numbers; the end of
    a shorter vector counts as zeros).  A row with a null in any of them takes no
    part.  Equal scores are ordered by id; rows that share the anchor's id are no
    positives of it.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score."""
    rows = stored(rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>"),
                              F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).dropna(), "vectors")
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    anywhere = F.lit(None).cast("long")
    every = F.array(F.struct(anywhere.alias("positive"), anywhere.alias("positive_score"), *[
        F.lit(v).cast("long").alias(n) for n, v in zip(("low", "high"), ANY_SCORE)])).cast(RANGE)
    near = first(best_in_blocks(rows, anchors.withColumn("ranges", every), positives, True, block, part), positives, "anchor")
    limits = near.where("score >= 0").select("anchor", F.struct(  # below zero the range is empty
        F.col("found").alias("positive"), F.col("score").alias("positive_score"),
        F.expr(f"({low} * score + 99) div 100").alias("low"), F.expr(f"{high} * score div 100").alias("high")).alias("range"))
    asked = stored(anchors.dropDuplicates(["id"]).join(limits.groupBy(F.col("anchor").alias("id")).agg(
        F.collect_list("range").cast(RANGE).alias("ranges")), "id"), "score-ranges")
    found = first(best_in_blocks(rows, asked, negatives, False, block, part), negatives, "anchor", "positive")
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("found").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding.  Every seventh label is
    moved on by one, so that labels do not simply follow the vectors."""
    rows = read_table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), whole_vector("embedding", 256).alias("vector")),
                          F.col("id") % 100 == 0)
