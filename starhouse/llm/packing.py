"""Packing token sequences into training rows of a fixed length, harmonically.

Lengths fall into classes by how many fit into one row: a piece longer than
1/(k+1) and at most 1/k of the row belongs to class k, and a row of that class
takes exactly k pieces.  A document is cut so that nearly every piece fills its
share, which leaves little padding.  Pieces of one length are numbered across
all tasks from counts per task, so each task knows the row and offset of its
own pieces without seeing any others.  Only the last, incomplete row of each
length needs a plan of its own; those pieces are few, whatever the corpus.
"""

from __future__ import annotations

import os
import zlib
from collections import Counter

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starhouse.llm.bpe import Vocabulary, encode_texts
from starhouse.llm.tables import read_table, stored

PIECE = "start long, length long, ids_crc32 long, doc_tokens long, ids binary, _task int, _rank long"


def cut(tokens: int, row: int, slack: float = 0.02, tail: int = 64) -> list[int]:
    """The lengths of a document's pieces.  The rest after full rows stays whole
    if equal pieces fill a row but for ``slack``, or if it has at most ``tail``
    tokens; else the largest exact share of a row is cut off first."""
    pieces, rest = [row] * (tokens // row), tokens % row
    while rest:
        whole = rest <= tail or row % rest <= slack * row
        share = rest if whole else row // -(-row // rest)
        pieces.append(share)
        rest -= share
    return pieces


def pieces_of(docs: DataFrame, tokenizer: str, row: int, end_id: int | None, text: str, keep_ids: bool) -> DataFrame:
    """Encoded and cut documents.  Each piece carries its task and its rank
    among that task's pieces of the same length."""
    def start(_: Vocabulary):
        task, seen = TaskContext.get().partitionId(), Counter()
        end = b"" if end_id is None else end_id.to_bytes(4, "little")

        def rows(others: tuple, ids: bytes) -> list[tuple]:
            ids, out, at = ids + end, [], 0
            for length in cut(len(ids) // 4, row):
                part = ids[4 * at:4 * (at + length)]
                out.append((*others, at, length, zlib.crc32(part), len(ids) // 4, part if keep_ids else None, task, seen[length]))
                seen[length] += 1
                at += length
            return out
        return rows

    own = docs.drop(text, *StructType.fromDDL(PIECE).names)
    return encode_texts(docs.select(*own.columns, text), Vocabulary.load(tokenizer), start,
                        StructType([*own.schema, *StructType.fromDDL(PIECE)]), text)


def plan_rows(counts: dict[int, int], row: int) -> tuple[list[tuple], list[tuple]]:
    """From the number of pieces of each length: (length, pieces in full rows,
    first row) for each length, and (length, place, row, offset) for each piece
    beyond the full rows, put where it fits, longest first."""
    full, rest, at = [], [], 0
    for length, n in counts.items():
        per_row = row // length
        full.append((length, n - n % per_row, at))
        at += n // per_row
    used: list[int] = []
    for length, whole, _ in sorted(full, reverse=True):
        open_row = 0
        for place in range(whole, counts[length]):
            while open_row < len(used) and used[open_row] + length > row:
                open_row += 1
            if open_row == len(used):
                used.append(0)
            rest.append((length, place, at + open_row, used[open_row]))
            used[open_row] += length
    return full, rest


def pack(docs: DataFrame, tokenizer: str, row: int = 2048, end_id: int | None = 1, text: str = "text",
         keep_ids: bool = True) -> DataFrame:
    """Pack the encoded texts of ``docs``, each followed by ``end_id``, into
    sequences of at most ``row`` tokens.

    Returns a row per piece: the columns of ``docs`` but the text, ``start``
    (its document's tokens before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``ids`` (packed unsigned 32-bit integers; null without
    ``keep_ids``), ``sequence_id`` and ``offset`` in that sequence.  Offsets leave
    no gaps.  A missing text is an empty one; without an end id it has no piece."""
    spark = docs.sparkSession
    pieces = stored(pieces_of(docs, tokenizer, row, end_id, text, keep_ids), "pieces")
    per_task = pieces.groupBy("length", "_task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = stored(per_task.select("length", "_task", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_base")),
                   "piece-counts")
    counts = {r.length: r.n for r in bases.groupBy("length").agg(F.sum("n").alias("n")).orderBy("length").collect()}
    full, rest = plan_rows(counts, row)  # as many entries as there are lengths and places in a row
    full_rows = spark.createDataFrame(full, "length long, _whole long, _first long")
    rest_rows = spark.createDataFrame(rest, "length long, _place long, _row long, _offset long")
    place, per_row = F.col("_place"), F.floor(F.lit(row) / F.col("length"))
    numbered = pieces.join(bases.drop("n"), ["length", "_task"]).withColumn("_place", F.col("_base") + F.col("_rank"))
    return numbered.join(F.broadcast(full_rows), "length").join(
        F.broadcast(rest_rows), ["length", "_place"], "left").select(
        *[c for c in pieces.columns if not c.startswith("_")],
        F.coalesce("_row", F.col("_first") + F.floor(place / per_row)).alias("sequence_id"),
        F.coalesce("_offset", place % per_row * F.col("length")).alias("offset"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), keep_ids=False).drop("ids")
