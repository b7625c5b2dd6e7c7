"""An n-gram language model with deleted interpolation, trained and applied at
the scale of the corpus.

The probability of a word mixes maximum-likelihood estimates: after the word
before it, on its own, and uniform.  The mixture depends on how often that
context occurred.  One part of the training text is left out of the counts, and
expectation-maximisation chooses the weights that suit its counts best.

No task holds all counts.  Documents are gathered into blocks of tokens.  A
block asks for the counts of its distinct words and pairs, packed as sorted
hashes and cut into shards by hash.  Each shard adds up what all blocks have and
answers each block with the totals, in the order asked.  A frequent word thus
travels once per block, not once per use.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructField, StructType

from starhouse.llm.tables import read_table, stored

BLOCK = "block long, tuning boolean, learn binary, lengths binary, words binary, tokens binary"
REQUEST = "size int, shard int, block long, asked binary, main binary, tuning binary"
ANSWER = "block long, size int, shard int, main binary, tuning binary, kinds long, total long"
SCORE = "n_tokens long, n_known long, base_score double, score double"
BUCKETS = 32


def pack(numbers: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(numbers.tobytes())


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def gather_blocks(docs: DataFrame, block_tokens: int) -> DataFrame:
    """Rows of ``doc``, ``text``, ``learn`` and ``tuning`` as blocks of tokens:
    ``tokens`` numbers the block's own ``words`` (hashes).  A document ends with
    an extra token, the block's word 0.  Documents whose counts tune the weights
    have blocks of their own."""
    schema = StructType([StructField("docs", ArrayType(docs.schema["doc"].dataType)), *StructType.fromDDL(BLOCK)])
    arrow = to_arrow_schema(schema)

    class Pending:
        def __init__(self) -> None:
            self.docs, self.learn, self.tokens, self.size = [], [], [], 0
            self.number = defaultdict(count().__next__)
            self.number[b""]

        def add(self, doc, text: str | None, learn: bool) -> None:
            words = (text or "").encode().lower().split()
            words.append(b"")
            self.docs.append(doc)
            self.learn.append(learn)
            self.tokens.append(np.fromiter(map(self.number.__getitem__, words), np.int32, len(words)))
            self.size += len(words)

        def row(self, block: int, tuning: bool) -> pa.RecordBatch:
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.number), np.uint64, len(self.number))
            lengths = np.fromiter(map(len, self.tokens), np.int64, len(self.tokens))
            return pa.RecordBatch.from_pylist([{
                "docs": self.docs, "block": block, "tuning": tuning, "learn": pack(np.array(self.learn, np.uint8)),
                "lengths": pack(lengths), "words": pack(hashes), "tokens": pack(np.concatenate(self.tokens))}], arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = count(TaskContext.get().partitionId() << 32)
        pending = {False: Pending(), True: Pending()}
        for batch in batches:
            for doc, text, learn, tuning in zip(*(c.to_pylist() for c in batch.columns)):
                pending[tuning].add(doc, text, learn)
                if pending[tuning].size >= block_tokens:
                    yield pending[tuning].row(next(number), tuning)
                    pending[tuning] = Pending()
        for tuning, rest in pending.items():
            if rest.docs:
                yield rest.row(next(number), tuning)

    return docs.select("doc", "text", "learn", "tuning").mapInArrow(run, schema)


class Block:
    """A block's tokens and its distinct words and pairs, ascending by hash."""

    def __init__(self, row: dict):
        self.lengths = unpack(row["lengths"], np.int64)
        self.learn = np.repeat(unpack(row["learn"], np.uint8), self.lengths)
        own = unpack(row["words"], np.uint64)[unpack(row["tokens"], np.int32)]
        # before a document's first word comes the end of another one
        before = np.r_[np.uint64(xxhash.xxh3_64_intdigest(b"")), own[:-1]]
        pairs = (before * np.uint64(0x9E3779B97F4A7C15)) ^ (before >> np.uint64(29)) ^ own
        pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        #: by size (1 and 2): the distinct hashes, and the place of each token's own
        self.grams = {1: np.unique(own, return_inverse=True), 2: np.unique(pairs, return_inverse=True)}
        self.before = before


def ask(blocks: DataFrame, shard_bits: int) -> DataFrame:
    arrow = to_arrow_schema(StructType.fromDDL(REQUEST))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(row)
                for size, (asked, place) in block.grams.items():
                    counts = np.bincount(place, block.learn, len(asked)).astype(np.uint32)
                    cuts = np.searchsorted(asked, np.arange(1 << shard_bits, dtype=np.uint64) << np.uint64(64 - shard_bits))
                    for shard, (a, b) in enumerate(zip(cuts, [*cuts[1:], len(asked)])):
                        if b > a:
                            own, none = pack(counts[a:b]), pack(np.zeros(b - a, np.uint32))
                            yield pa.RecordBatch.from_pylist([{
                                "size": size, "shard": shard, "block": row["block"], "asked": asked[a:b].tobytes(),
                                "main": none if row["tuning"] else own, "tuning": own if row["tuning"] else none}], arrow)

    return blocks.select("block", "tuning", "learn", "lengths", "words", "tokens").mapInArrow(run, REQUEST)


def answer(requests: DataFrame) -> DataFrame:
    """The totals of each shard, for every block that asked.  ``kinds`` and
    ``total`` (distinct and all training tokens of the shard) stand once."""
    arrow = to_arrow_schema(StructType.fromDDL(ANSWER))

    def add_up(table: pa.Table) -> pa.Table:
        rows = table.select(["size", "shard", "block"]).to_pylist()
        asked = [np.frombuffer(a.as_py(), np.uint64) for a in table["asked"]]
        _, place = np.unique(np.concatenate(asked), return_inverse=True)
        ends = np.cumsum([len(a) for a in asked])
        totals = {part: np.bincount(place, np.concatenate([unpack(p.as_py(), np.uint32) for p in table[part]])).astype(np.uint64)
                  for part in ("main", "tuning")}
        both = totals["main"] + totals["tuning"]
        for row, a, b in zip(rows, [0, *ends], ends):
            row |= {part: pack(n[place[a:b]]) for part, n in totals.items()} | {"kinds": 0, "total": 0}
        rows[0] |= {"kinds": int((both > 0).sum()), "total": int(both.sum())}
        return pa.Table.from_pylist(rows, arrow)

    return requests.groupBy("size", "shard").applyInArrow(add_up, ANSWER)


def counts_of(block: Block, answers: pa.Table, parts: tuple[str, ...]) -> tuple[np.ndarray, ...]:
    """For each token: the count of the word, of the pair it ends, and of the
    word before it."""
    rows = answers.select(["size", "shard", *parts]).sort_by([("size", "ascending"), ("shard", "ascending")]).to_pylist()
    found = {size: np.concatenate([sum(unpack(r[p], np.uint64) for p in parts) for r in rows if r["size"] == size])
             for size in block.grams}
    words, place = block.grams[1]
    context = found[1][np.searchsorted(words, block.before)]  # the end token is a word of every block
    return found[1][place], found[2][block.grams[2][1]], context


def estimates(counts: tuple[np.ndarray, ...], total: int, kinds: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's estimates (pair, word, uniform) and the bucket of its context."""
    word, pair, context = (c.astype(float) for c in counts)
    chances = np.stack([pair / np.maximum(context, 1), word / max(total, 1), np.full(len(word), 1 / (kinds + 1))])
    return chances, np.minimum(np.frexp(context)[1], BUCKETS - 1)


def learn_weights(cells: list[tuple[int, float, float, int]], rounds: int = 50) -> np.ndarray:
    """Weights by bucket from held-out counts.  Each cell has a bucket, the pair's
    and the word's estimate as multiples of the uniform one, and its count."""
    weights = np.full((BUCKETS, 3), [0.3, 0.6, 0.1])
    if cells:
        bucket, pair, word, n = (np.array(c) for c in zip(*cells))
        chances = np.stack([pair, word, np.ones(len(n))], 1)
        for _ in range(rounds):
            shares = weights[bucket] * chances
            shares *= (n / shares.sum(1))[:, None]
            expected = np.stack([np.bincount(bucket, s, BUCKETS) for s in shares.T], 1) + [1e-3, 1e-3, 1e-1]
            weights = expected / expected.sum(1, keepdims=True)
    return weights


def score_texts(docs: DataFrame, learn: str, tuning: str, doc: str = "doc_id", text: str = "text",
                block_tokens: int = 2_000_000, shard_tokens: int = 1_000_000) -> DataFrame:
    """A row per row of ``docs``: ``doc``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, ``base_score`` (log10 probability with
    smoothed word counts) and ``score`` (that of the mixture).

    The boolean column ``learn`` marks the training rows and ``tuning`` those of
    them whose counts choose the weights.  Tokens are words in lower case and an
    end per text; a missing text has only the end."""
    tune = F.coalesce(F.col(learn) & F.col(tuning), F.lit(False))
    blocks = stored(gather_blocks(docs.select(
        F.col(doc).alias("doc"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"),
        tune.alias("tuning")), block_tokens), "token-blocks")
    # shards hold about as much at any size of the corpus
    n_blocks = blocks.count()
    shard_bits = max(4, (n_blocks * block_tokens // shard_tokens).bit_length())
    answers = stored(answer(ask(blocks, shard_bits)), "token-counts")
    known = answers.where("size = 1").agg(F.sum("kinds"), F.sum("total")).first()
    kinds, total = known[0] or 0, known[1] or 0

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        """Held-out tokens by bucket and rounded estimates."""
        row = left.to_pylist()[0]
        chances, bucket = estimates(counts_of(Block(row), right, ("main",)), total, kinds)
        with np.errstate(divide="ignore"):
            rounded = np.maximum(np.rint(4 * np.log2(chances[:2] / chances[2])), -1000).astype(np.int64)
        cells, n = np.unique(np.stack([bucket, *rounded]), axis=1, return_counts=True)
        return pa.table({"bucket": cells[0], "pair": cells[1], "word": cells[2], "n": n})

    tuned = blocks.where("tuning").drop("docs")
    cells = tuned.groupBy("block").cogroup(answers.join(F.broadcast(tuned.select("block")), "block").groupBy("block")).applyInArrow(
        compare, "bucket long, pair long, word long, n long").groupBy("bucket", "pair", "word").agg(F.sum("n").alias("n"))
    size = lambda level: 0.0 if level <= -1000 else 2.0 ** (level / 4)
    weights = learn_weights([(c.bucket, size(c.pair), size(c.word), c.n) for c in cells.collect()])
    schema = StructType([StructField("doc", docs.schema[doc].dataType), *StructType.fromDDL(SCORE)])
    arrow = to_arrow_schema(schema)

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        row = left.to_pylist()[0]
        block = Block(row)
        counts = counts_of(block, right, ("main", "tuning"))
        chances, bucket = estimates(counts, total, kinds)
        starts = np.cumsum(block.lengths) - block.lengths
        per_doc = lambda values: np.add.reduceat(values, starts)
        base = np.log10((counts[0] + 0.1) / (total + 0.1 * (kinds + 1)))
        mixed = np.log10(np.einsum("nt,tn->t", chances, weights[bucket]))
        return pa.Table.from_arrays([pa.array(row["docs"], arrow[0].type), pa.array(block.lengths),
                                     pa.array(per_doc((counts[0] > 0).astype(np.int64))), pa.array(per_doc(base)),
                                     pa.array(per_doc(mixed))], schema=arrow)

    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, schema).withColumn(
        "train_tokens", F.lit(total).cast("long"))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model of nine tenths of them."""
    part = lambda doc: F.crc32(F.col(doc).cast("string")) % 10
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", (part("doc_id") != 0).alias("learn"), (part("doc_id") == 9).alias("tune"))
    return score_texts(docs, "learn", "tune").select(
        F.col("doc").alias("doc_id"), F.coalesce(part("doc") == 0, F.lit(False)).alias("held_out"),
        "n_tokens", "n_known", "train_tokens", "base_score", "score")
