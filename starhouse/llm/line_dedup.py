"""Removal of lines that many documents share, with little data moved.

Two Bloom filters over line hashes are built on the way through the input: one
of lines seen once, one of lines seen at least twice.  Each task fills its own
pair; pairs are merged piece by piece, where a line in both sides' once-filter
passes to the twice-filter.  A second reading tests every line against the
merged twice-filter.  Only lines that pass, the suspected repeats, are shuffled
(as 128-bit hashes) for an exact count and the choice of the document that
keeps the line.  A false positive costs one extra shuffled hash, never a
wrong result.

The texts themselves stay where they are.  A third filter, of the pairs of
document and line to drop, tells each task what to cut.  Suspected lines that
stay but hit it are known, so only their documents are joined with exact lists.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.filters import contains, key_filter, may_hold, slots
from starhouse.llm.tables import join_counted, per_row, read_table, stored, unused_name

PIECE = 1 << 16  # bytes of a filter that are merged together


def line_key(line: bytes) -> bytes:
    """A line without ASCII white space at its ends, A-Z in lower case."""
    return line.strip().lower()


def long_keys(text: str | None, min_chars: int) -> set[bytes]:
    """The distinct keys of a text that have at least ``min_chars`` code points."""
    keys = {line_key(line) for line in (text or "").encode().split(b"\n")}
    return {k for k in keys if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars)}


def insert(bits: np.ndarray, hashes: np.ndarray) -> None:
    if len(hashes):
        at = np.unique(np.concatenate(slots(hashes, len(bits) * 8)))
        byte = at >> np.uint64(3)
        starts = np.flatnonzero(np.r_[True, byte[1:] != byte[:-1]])
        bits[byte[starts]] |= np.bitwise_or.reduceat(np.uint8(1) << (at & np.uint64(7)).astype(np.uint8), starts)


def filters_of_tasks(docs: DataFrame, text: str, min_chars: int, n_bits: int) -> DataFrame:
    """Each task's pair of filters, cut into compressed pieces."""
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(n_bits // 8, np.uint8), np.zeros(n_bits // 8, np.uint8)
        for batch in batches:
            keys = (k for t in batch.column(0).to_pylist() for k in long_keys(t, min_chars))
            hashes, counts = np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64), return_counts=True)
            insert(twice, hashes[(counts > 1) | contains(once, hashes)])
            insert(once, hashes)
        rows = [(at // PIECE, zlib.compress(once[at:at + PIECE], 1), zlib.compress(twice[at:at + PIECE], 1))
                for at in range(0, len(once), PIECE) if once[at:at + PIECE].any()]
        yield pa.RecordBatch.from_pydict(dict(zip(("piece", "once", "twice"), map(list, zip(*rows)))) if rows else
                                         {"piece": [], "once": [], "twice": []}, pieces)

    pieces = pa.schema([("piece", pa.int32()), ("once", pa.binary()), ("twice", pa.binary())])
    return docs.select(text).mapInArrow(fill, "piece int, once binary, twice binary")


def merge_pieces(parts: DataFrame) -> DataFrame:
    """The merged twice-filter by piece; memory holds one pair per piece."""
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}
        for batch in batches:
            for piece, *pair in zip(*(c.to_pylist() for c in batch.columns)):
                once, twice = (np.frombuffer(zlib.decompress(p), np.uint8) for p in pair)
                if piece not in held:
                    held[piece] = [once.copy(), twice.copy()]
                else:
                    held[piece][1] |= twice | (held[piece][0] & once)
                    held[piece][0] |= once
        yield pa.RecordBatch.from_pydict({"piece": pa.array(held, pa.int32()), "twice": pa.array(
            [zlib.compress(pair[1], 1) for pair in held.values()], pa.binary())})

    return parts.repartition("piece").mapInArrow(merge, "piece int, twice binary")


def repeated_line_filter(docs: DataFrame, text: str, min_chars: int, n_bits: int) -> np.ndarray:
    """The filter of lines seen at least twice in ``docs``: ``n_bits / 8`` bytes."""
    bits = np.zeros(n_bits // 8, np.uint8)
    for piece, twice in merge_pieces(filters_of_tasks(docs, text, min_chars, n_bits)).collect():
        part = np.frombuffer(zlib.decompress(twice), np.uint8)
        bits[piece * PIECE:piece * PIECE + len(part)] = part
    return bits


def drop_repeated_lines(docs: DataFrame, path: str = "doc_id", text: str = "text", min_docs: int = 3,
                        min_chars: int = 20, bits_per_doc: int = 128, max_bits: int = 1 << 31) -> DataFrame:
    """``docs`` with a struct column ``lines``: ``n_lines``, ``n_dropped`` and
    the remaining ``text``.

    A line whose key has at least ``min_chars`` code points and occurs in
    ``min_docs`` documents or more stays only in the document with the largest
    id.  Shorter and rarer lines stay.  A missing text counts as one empty line
    and stays missing.  Rows that share an id count as one document, rows
    without an id as another.  The filter grows with the table up to
    ``max_bits`` (256 MB); beyond that more lines are checked exactly."""
    spark = docs.sparkSession
    n_bits = min(max_bits, 1 << max(20, (docs.count() * bits_per_doc - 1).bit_length()))
    shared = spark.sparkContext.broadcast(repeated_line_filter(docs, text, min_chars, n_bits))

    def suspects(texts: list) -> list[list[bytes]]:
        keys = [[*long_keys(t, min_chars)] for t in texts]
        hits = contains(shared.value, np.fromiter((xxhash.xxh3_64_intdigest(k) for own in keys for k in own), np.uint64))
        hit = iter(hits.tolist())
        return [[xxhash.xxh3_128_digest(k) for k in own if next(hit)] for own in keys]

    found = stored(docs.select(F.col(path).alias("doc"), per_row(lambda texts: [{"keys": k} for k in suspects(texts)],
                                                                 "keys array<binary>", F.col(text))["keys"].alias("keys"))
                   .where(F.size("keys") > 0).select("doc", F.explode("keys").alias("key")), "suspected-lines")
    holder = F.struct(F.col("doc").isNotNull().alias("known"), "doc")
    common = stored(found.groupBy("key").agg(
        F.count_distinct(holder).alias("n"), F.max("doc").alias("keeper"), F.count("*").alias("rows")).where(
        F.col("n") >= min_docs).select("key", "keeper", "rows", F.lit(True).alias("common")), "common-lines")
    gone = F.col("common").isNotNull() & ~F.col("doc").eqNullSafe(F.col("keeper"))
    judged = stored(join_counted(found, common, "key", "rows", "left").select("doc", "key", gone.alias("gone")), "judged-lines")

    pair = F.xxhash64("doc").bitwiseXOR(F.xxhash64("key"))
    dropped = key_filter(judged.where("gone"), pair)
    unsure = key_filter(judged.where(~F.col("gone") & may_hold(dropped, pair)), F.xxhash64("doc"))
    own_doc, own_drop = unused_name(docs, "doc"), unused_name(docs, "drop")
    drops = judged.where(F.col("gone") & may_hold(unsure, F.xxhash64("doc"))).groupBy(F.col("doc").alias(own_doc)).agg(
        F.collect_set("key").alias(own_drop))

    def keep(texts: list, drop: list) -> list:
        out = []
        for t, keys in zip(texts, drop):
            lines = (t or "").encode().split(b"\n")
            gone = set(keys or ())
            left = [x for x in lines if xxhash.xxh3_128_digest(line_key(x)) not in gone] if gone else lines
            out.append({"n_lines": len(lines), "n_dropped": len(lines) - len(left),
                        "text": None if t is None else b"\n".join(left).decode()})
        return out

    def keep_by_filter(texts: list, ids: list) -> list:
        doubtful = contains(unsure.value, np.array([i % (1 << 64) for i in ids], np.uint64))
        keys = suspects(texts)
        pairs = np.fromiter((i % (1 << 64) ^ xxhash.xxh64_intdigest(k, 42) for i, own in zip(ids, keys) for k in own), np.uint64)
        hit = iter(contains(dropped.value, pairs).tolist())
        left = keep(texts, [[k for k in own if next(hit)] for own in keys])
        return [None if doubt else row for row, doubt in zip(left, doubtful)]

    result, columns = "n_lines long, n_dropped long, text string", [*docs.drop("lines").columns, "lines"]
    doc_hash = F.xxhash64(path)
    sure = docs.withColumn("lines", per_row(keep_by_filter, result, F.col(text), doc_hash)).where("lines is not null")
    rest = stored(docs.where(may_hold(unsure, doc_hash)), "unsure-documents").join(drops, F.col(path).eqNullSafe(F.col(own_doc)), "left").withColumn(
        "lines", per_row(keep, result, F.col(text), F.col(own_drop)))
    return sure.select(*columns).union(rest.select(*columns))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and the digest of what it keeps."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = F.col("lines")
    return drop_repeated_lines(docs).select(
        "doc_id", left.n_lines.alias("n_lines"), left.n_dropped.alias("n_dropped"),
        F.sha2(F.coalesce(left.text, F.lit("")), 256).alias("kept_sha256"))
