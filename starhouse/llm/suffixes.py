"""Removal of long passages that occur more than once, found by sorting suffixes.

A suffix array of every byte of a large corpus would take many times the
corpus' size, so the suffixes are first dealt into groups that can be sorted
apart:

1. The rarest-looking stretch of bytes inside a passage, the one with the
   smallest hash, is its anchor.  Equal passages have equal anchors at the same
   place, wherever they occur.  Neighbouring passages with one anchor form a
   unit, which is all the text they cover.
2. Units whose anchor occurs once hold nothing repeated.  Of equal units one is
   kept; the others are known to be copies.
3. The suffixes of all different units with one anchor are sorted in one task by
   the difference-cover algorithm: sort the triples at two of every three
   places, recurse on their names, merge the remaining suffixes.  Two places
   begin the same passage if they are next to others in that order and share a
   long enough prefix, which is compared byte by byte.

An anchor with too many different units for one task is handled by grouping
digests of its single passages instead, which splits over any number of tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import join_counted, per_row, read_table, stored, unused_name

BLOCK = 1 << 17  # bytes of text hashed at a time, which fit into a processor's cache
LETTERS = 1 << 21  # most letters sorted at a time: three names then fit into 63 bits
BASE = 0x9E3779B97F4A7C15
UNIT = "key binary, start long, passages int, anchor long, digest long"
SPAN = "array<struct<start: long, end: long>>"


def suffix_order(letters: np.ndarray) -> np.ndarray:
    """The places of ``letters`` (from 1 to below ``LETTERS``) in the order of
    the suffixes that begin there, by the difference-cover algorithm."""
    n = len(letters)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: letters[i:].tolist()), np.int64)
    text = np.zeros(n + 3, np.int64)
    text[:n] = letters
    # with a place at the end if that is of the first class, so that all of its suffixes are followed by a second one
    sample = np.r_[np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)]
    triples = text[sample] << 42 | text[sample + 1] << 21 | text[sample + 2]
    different, names = np.unique(triples, return_inverse=True)
    rank = np.zeros(n + 3, np.int64)
    if len(different) == len(sample):
        rank[sample] = names + 1
        order = sample[np.argsort(names)]
    else:
        order = sample[suffix_order(names + 1)]
        rank[order] = np.arange(1, len(order) + 1)
    order = order[order < n]
    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(text[rest] << 21 | rank[rest + 1])]
    # where each remaining suffix goes among those of either sampled class
    one, two = order[order % 3 == 1], order[order % 3 == 2]
    at = np.arange(len(rest))
    at += np.searchsorted(text[one] << 21 | rank[one + 1], text[rest] << 21 | rank[rest + 1])
    at += np.searchsorted(text[two] << 42 | text[two + 1] << 21 | rank[two + 2],
                          text[rest] << 42 | text[rest + 1] << 21 | rank[rest + 2])
    merged, sampled = np.empty(n, np.int64), np.ones(n, bool)
    merged[at] = rest
    sampled[at] = False
    merged[sampled] = order
    return merged


def repeated_places(texts: list[bytes], length: int) -> np.ndarray:
    """For every byte of the joined ``texts``, whether a string of ``length``
    bytes begins there that also begins elsewhere.  No string crosses texts."""
    data, sizes = np.frombuffer(b"".join(texts), np.uint8), np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    letters = np.insert(data.astype(np.int64) + 2, ends, 1)  # a letter of its own after each text
    order = suffix_order(letters)
    text = np.repeat(np.arange(len(texts)), sizes + 1)
    left = (ends + np.arange(len(texts)))[text] - np.arange(len(letters))
    order = order[left[order] >= length]
    order = order - text[order]  # places in data
    first, second = order[:-1], order[1:]
    words = np.ndarray(max(0, len(data) - 7), "<u8", data, strides=(1,))
    for step in [*range(0, length - 8, 8), length - 8]:
        same = words[first + step] == words[second + step]
        first, second = first[same], second[same]
    found = np.zeros(len(data), bool)
    found[first] = found[second] = True
    return found


class Anchors:
    """Finds the anchor of every passage of ``length`` bytes."""

    def __init__(self, length: int):
        self.length, self.width = length, length // 3
        most = 2 * BLOCK + length
        powers = lambda base: np.cumprod(np.r_[np.uint64(1), np.full(most, base, np.uint64)])
        self.up, self.down = powers(BASE), powers(pow(BASE, -1, 1 << 64))
        self.values = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)

    def hashes(self, data: np.ndarray, width: int) -> np.ndarray:
        """A rolling hash of the ``width`` bytes from each place on."""
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.down[:len(data)], out=total[1:])
        return (total[width:] - total[:-width]) * self.up[:len(data) - width + 1]

    def of(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The place and the hash of the anchor of each passage in ``data``."""
        hashed, window = self.hashes(data, self.width), self.length - self.width + 1
        low = np.uint64((1 << 24) - 1)
        # the first of equal hashes counts, which is the same one in equal passages
        best = (hashed * np.uint64(0xD6E8FEB86659FD93)) & ~low | np.arange(len(hashed), dtype=np.uint64)
        reach = 1
        while 2 * reach <= window:
            best, reach = np.minimum(best[:-reach], best[reach:]), 2 * reach
        if reach < window:
            best = np.minimum(best[:reach - window], best[window - reach:])
        place = (best & low).astype(np.int64)
        return place, hashed[place]

    def units(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
        """Arrays of (text, start, passages, anchor, digest), one entry per unit."""
        held, size = [], 0
        for i, text in enumerate(texts):
            for start in range(0, len(text) - self.length + 1, BLOCK):
                held.append((i, start, text[start:start + BLOCK + self.length - 1]))
                size += len(held[-1][2])
                if size >= BLOCK:
                    yield self._units(held)
                    held, size = [], 0
        if held:
            yield self._units(held)

    def _units(self, parts: list[tuple[int, int, bytes]]) -> tuple[np.ndarray, ...]:
        joined = b"".join(p for *_, p in parts)
        sizes = np.array([len(p) for *_, p in parts])
        begins = np.cumsum(sizes) - sizes
        place, anchor = self.of(np.frombuffer(joined, np.uint8))
        new = np.r_[True, place[1:] != place[:-1]]
        new[begins] = True
        beyond = (begins + sizes - self.length + 1)[:-1]
        new[beyond] = True
        at = np.flatnonzero(new)
        count = np.diff(np.r_[at, len(place)])
        part = np.searchsorted(begins, at, "right") - 1
        whole = at + self.length <= (begins + sizes)[part]  # else the passages would cross into the next text
        at, count, part = at[whole], count[whole], part[whole]
        digests = np.fromiter((xxhash.xxh3_64_intdigest(joined[a:b]) for a, b in zip(
            at.tolist(), (at + count + self.length - 1).tolist())), np.uint64, len(at))
        text, start = np.array([p[0] for p in parts]), np.array([p[1] for p in parts])
        return text[part], start[part] + at - begins[part], count, anchor[at].view(np.int64), digests.view(np.int64)


def units_of(texts: DataFrame, length: int) -> DataFrame:
    """The units of all texts; ``texts`` has the columns key and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(length)
        for batch in batches:
            data = [t.encode() for t in batch.column(1).to_pylist()]
            for text, *unit in anchors.units(data):
                start, passages, anchor, digest = map(pa.array, unit)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(text)), start, passages.cast(pa.int32()),
                                                  anchor, digest], UNIT_NAMES)

    return texts.mapInArrow(run, UNIT)


UNIT_NAMES = [c.split()[0] for c in UNIT.split(", ")]


def contexts_of(texts: DataFrame, length: int) -> DataFrame:
    """The text of the chosen units: anchor, digest and the bytes covered.
    ``texts`` has the columns text, key and units.  Each task takes every text once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            rows = []
            for text, key, units in zip(*(c.to_pylist() for c in batch.columns)):
                if key not in seen:
                    seen.add(key)
                    data = text.encode()
                    rows += [(u["anchor"], u["digest"], data[u["start"]:u["start"] + u["passages"] + length - 1]) for u in units]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                zip(*rows) if rows else [[]] * 3, (pa.int64(), pa.int64(), pa.binary()))], ["anchor", "digest", "context"])

    return texts.select("text", "key", "units").mapInArrow(run, "anchor long, digest long, context binary")


def runs(found: np.ndarray, length: int) -> list[dict]:
    """The bytes that the marked passages cover, one span per run of marks."""
    edges = np.flatnonzero(np.diff(np.r_[False, found, False].astype(np.int8))).tolist()
    return [{"start": a, "end": b + length - 1} for a, b in zip(edges[::2], edges[1::2])]


def sorted_repeats(contexts: DataFrame, length: int) -> DataFrame:
    """The repeated spans of each context, from the sorted suffixes of all
    contexts with its anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, bytes] = {}  # whole anchors that wait to be sorted together
        own: dict[int, bytes] = {}  # the current anchor's contexts by digest
        size, current = 0, None

        def sort() -> pa.RecordBatch:
            found, at, rows = repeated_places([*held.values()], length), 0, []
            for (anchor, digest), context in held.items():
                if spans := runs(found[at:at + len(context)], length):
                    rows.append((anchor, digest, spans))
                at += len(context)
            kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows) if rows else [[]] * 3, kinds)],
                                              ["anchor", "digest", "spans"])

        for batch in batches:
            for anchor, digest, context in zip(*(c.to_pylist() for c in batch.columns)):
                if anchor != current:
                    held |= own
                    own, current = {}, anchor
                    if size > LETTERS // 4:
                        yield sort()
                        held, size = {}, 0
                if (anchor, digest) not in own:
                    own[anchor, digest] = context
                    size += len(context) + 1
        held |= own
        if held:
            yield sort()

    return contexts.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, f"anchor long, digest long, spans {SPAN}")


def counted_repeats(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with any number of contexts: digests of their single
    passages are counted."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, context in zip(*(c.to_pylist() for c in batch.columns)):
                passages = [xxhash.xxh3_128_digest(context[i:i + length]) for i in range(len(context) - length + 1)]
                yield pa.RecordBatch.from_pydict({
                    "anchor": pa.array([anchor] * len(passages), pa.int64()), "digest": pa.array([digest] * len(passages), pa.int64()),
                    "at": pa.array(range(len(passages)), pa.int64()), "passage": pa.array(passages, pa.binary())})

    passages = stored(contexts.dropDuplicates(["anchor", "digest"]).mapInArrow(
        run, "anchor long, digest long, at long, passage binary"), "passages")
    common = passages.groupBy("passage").agg(F.count("*").alias("rows")).where("rows > 1")
    span = F.struct(F.col("at").alias("start"), (F.col("at") + length).alias("end"))
    return join_counted(passages, stored(common, "common-passages"), "passage", "rows").groupBy("anchor", "digest").agg(
        F.collect_list(span).alias("spans"))


def repeated_spans(texts: DataFrame, length: int, most_letters: int = LETTERS // 2) -> DataFrame:
    """The spans of every text that repeated passages cover: key, spans and, in
    ``rows``, at least how many rows have that text.  Texts without any are left out."""
    units = stored(units_of(texts, length), "units")
    anchors = units.groupBy("anchor").agg(F.count("*").alias("rows"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    shared = stored(join_counted(units, stored(anchors.where("rows > 1").select(
        "anchor", "rows", (F.col("low") < F.col("high")).alias("varied")), "anchors"), "anchor", "rows"), "shared-units")
    copies, varied = shared.where("not varied"), shared.where("varied").drop("varied")

    # one place to take each different unit from; those found more than once are repeated as a whole
    different = stored(varied.groupBy("anchor", "digest").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "passages")).alias("at")), "different-units")
    wanted = stored(different.groupBy("at.key").agg(F.max("n").alias("rows"), F.collect_list(
        F.struct("anchor", "digest", "at.start", "at.passages")).alias("units")), "wanted-units")
    contexts = stored(contexts_of(join_counted(texts, wanted, "key", "rows"), length), "contexts")
    large = stored(different.groupBy("anchor").count().where(F.col("count") * 2 * length > most_letters).select("anchor"), "large-anchors")
    found = sorted_repeats(contexts.join(large, "anchor", "left_anti"), length)
    if not large.isEmpty():
        found = found.unionByName(counted_repeats(contexts.join(large, "anchor", "left_semi"), length))
    once = different.where("n = 1").select("anchor", "digest")
    partly = stored(found.join(once, ["anchor", "digest"], "left_semi").withColumn("n", F.lit(1)), "partly-repeated")
    often = different.where("n > 1").select("anchor", "digest", F.lit(None).cast(SPAN).alias("spans"), "n")

    whole = F.array(F.struct(F.col("start"), (F.col("start") + F.col("passages") + length - 1).alias("end")))
    moved = F.transform("spans", lambda s: F.struct((s.start + F.col("start")).alias("start"), (s.end + F.col("start")).alias("end")))
    marks = copies.select("key", "start", whole.alias("spans")).unionByName(
        join_counted(varied, often.unionByName(partly), ["anchor", "digest"], "n").select(
            "key", "start", F.coalesce(moved, whole).alias("spans")))
    # equal texts bring equal marks
    return marks.groupBy("key", "start").agg(F.count("*").alias("rows"), F.first("spans").alias("spans")).groupBy("key").agg(
        F.max("rows").alias("rows"), F.flatten(F.collect_list("spans")).alias("spans"))


def cut(texts: list, spans: list) -> list[dict]:
    """What is left of each text without the bytes in its spans."""
    out = []
    for text, own in zip(texts, spans):
        data, kept, at, n_spans = (text or "").encode(), [], 0, 0
        end = None  # of the current run of removed bytes
        for a, b in sorted((s["start"], s["end"]) for s in own or ()):
            if end is None or a > end:
                kept.append(data[at:a])
                n_spans += 1
            at = end = max(b, at)
        kept = b"".join([*kept, data[at:]])
        out.append({"n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": n_spans, "kept": kept})
    return out


def drop_repeated_passages(docs: DataFrame, text: str = "text", length: int = 400) -> DataFrame:
    """``docs`` with a struct column ``passages``: ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes) and ``kept``, the bytes that are left.

    Every byte goes that lies in a string of ``length`` bytes (24 or more) which
    also begins anywhere else, in the same text or another one; texts are taken as
    UTF-8, so a cut may fall inside a character.  No string crosses texts.  A
    missing text is an empty one.  Repeated rows are copies of each other, so
    long texts among them go as a whole."""
    if length < 24:
        raise ValueError("length must be at least 24")
    key = unused_name(docs, "key")
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.withColumn(key, F.unhex(F.md5(content)))
    marks = stored(repeated_spans(keyed.select(F.col(key).alias("key"), content.alias("text")), length), "repeated-spans")
    spans, rows = unused_name(keyed, "spans"), unused_name(keyed, "rows")
    marked = join_counted(keyed, marks.select(F.col("key").alias(key), F.col("rows").alias(rows), F.col("spans").alias(spans)),
                          key, rows, "left")
    removed = per_row(cut, "n_bytes long, n_removed long, n_spans long, kept binary", F.col(text), F.col(spans))
    return marked.withColumn("passages", removed).select(*docs.drop("passages").columns, "passages")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in passages of 400 bytes that occur more
    than once, and the digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    left = F.col("passages")
    return drop_repeated_passages(docs).select(
        "doc_id", left.n_bytes.alias("n_bytes"), left.n_removed.alias("n_removed"), left.n_spans.alias("n_spans"),
        F.sha2(left.kept, 256).alias("kept_sha256"))
