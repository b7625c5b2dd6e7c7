"""Byte-pair encoding and decoding of whole texts, exact and in batches.

Texts are split into words about a megabyte at a time, and each worker remembers
the ids of the words it met.  Among new words, frequent ones come from a lexicon: a minimal acyclic automaton (shared
prefixes and suffixes) whose arcs carry numbers that add up to a word's place
in a table of id sequences.  It is compiled once, shipped as a file and
memory-mapped, so the workers of a machine share one copy.  All other words are
merged exactly, many at a time.

A vocabulary is read from the JSON file of a byte-level BPE tokenizer, with or
without marks at word ends.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from starhouse.llm.tables import read_table
from starhouse.sources.shared import scratch_path

BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# usual text has only characters that every Unicode version treats alike and that need no normalising,
# and no longer runs of white space, which are split by rules of their own
UNUSUAL = regex.compile(r"[^\n -~À-ÖØ-öø-įı-ȳ]|[ \n]{3}|[ \n]{2}\Z")
USUAL_BYTES = bytes([10, *range(32, 127), *range(128, 192), *range(195, 201)])
NONE = np.int32(1 << 30)
BASE = 0x9E3779B97F4A7C15  # of the hashes of words
# kinds of bytes in usual text: all its characters beyond ASCII are letters
LETTER, DIGIT, SIGN, SPACE = range(4)
KINDS = np.array([SPACE if b in b"\0 \n" else DIGIT if 48 <= b < 58 else LETTER if b > 127 or chr(b).isalpha() else SIGN
                  for b in range(256)], np.uint8)


def is_usual(text: str) -> bool:
    """Whether ``UNUSUAL`` finds nothing, in most cases told from bytes alone."""
    raw = text.encode()
    if raw.translate(None, USUAL_BYTES):
        return False
    certain = text.isascii() or not (b"\xc3\x97" in raw or b"\xc3\xb7" in raw or b"\xc4\xb0" in raw or b"\xc8" in raw)
    spaced = b"  " in raw or b"\n\n" in raw or b" \n" in raw or b"\n " in raw
    return certain and not spaced or not UNUSUAL.search(text)


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if
    it is printable, else the next one from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


@dataclass
class Vocabulary:
    """What encoding needs of a tokenizer file; small enough to ship with a task."""

    source: str
    pattern: str
    word_end: str
    special: dict[str, int]
    lower: bool
    pairs: np.ndarray  # left id * size + right id, ascending
    ranks: np.ndarray  # of these pairs
    merged: np.ndarray  # the id made by the merge of each rank
    first: np.ndarray  # id of each byte
    last: np.ndarray  # id of each byte at the end of a word
    size: int
    tokens: list[bytes] = field(repr=False)

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as f:
            source = f.read()
        spec = json.loads(source)
        ids, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = [p["pattern"]["Regex"] for p in spec["pre_tokenizer"].get("pretokenizers", ()) if p["type"] == "Split"]
        of_byte = byte_characters()
        size = max([*ids.values(), *special.values()]) + 1
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        tokens = [b""] * size
        for token, at in ids.items():
            word = token.removesuffix(end) if end else token
            tokens[at] = bytes(map(of_byte.__getitem__, word)) if token not in special else token.encode()
        for token, at in special.items():
            tokens[at] = token.encode()
        characters = sorted(of_byte, key=of_byte.get)
        return cls(source, split[0] if split else BYTE_LEVEL, end, special, spec["normalizer"] is not None,
                   pairs[order], order.astype(np.int32), np.array([ids[a + b] for a, b in merges], np.int32),
                   np.array([ids[c] for c in characters], np.int32), np.array([ids[c + end] for c in characters], np.int32),
                   size, tokens)

    @cached_property
    def library(self) -> Tokenizer:
        """For normalising and splitting text with unusual characters."""
        return Tokenizer.from_str(self.source)

    @cached_property
    def splitter(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    def words(self, text: str) -> list[bytes]:
        """The words of ``text`` that merges never cross."""
        if not UNUSUAL.search(text):
            return [w.encode() for w in self.splitter.findall(text.lower() if self.lower else text)]
        if self.lower:
            text = self.library.normalizer.normalize_str(text)
        of_byte = byte_characters()
        return [bytes(map(of_byte.__getitem__, w)) for w, _ in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair of ids merges, NONE for pairs that never do."""
        pair = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.ranks[at], NONE)

    @cached_property
    def byte_ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Ranks of all pairs of bytes: inside a word, and with the second at its end."""
        left = np.repeat(self.first, 256)
        return self.rank(left, np.tile(self.first, 256)), self.rank(left, np.tile(self.last, 256))

    def merge(self, data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words that lie one after the other in ``data``, and
        how many each has.  Every step merges the best pair of each word, for
        all words together."""
        ids, word = self.first[data], np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        ids[ends] = self.last[data[ends]]
        pair = data.astype(np.int32)
        pair[:-1] = (pair[:-1] << 8) | data[1:]
        inner, outer = self.byte_ranks
        rank = inner[pair]
        last_pairs = ends[(ends > 0)] - 1
        rank[last_pairs] = outer[pair[last_pairs]]
        rank[ends] = NONE
        done_ids, done_words = [ids[:0]], [word[:0]]
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(np.r_[starts, len(ids)]))
            going = best < NONE
            done_ids.append(ids[~going])
            done_words.append(word[~going])
            hit = np.flatnonzero((rank == best) & going)
            if not len(hit):
                break
            # in a run like "aaa" pairs overlap: take every other one from the left
            runs = np.flatnonzero(np.r_[True, np.diff(hit) != 1])
            if len(runs) < len(hit):
                place = np.arange(len(hit)) - np.repeat(runs, np.diff(np.r_[runs, len(hit)]))
                hit = hit[place % 2 == 0]
            ids[hit] = self.merged[rank[hit]]
            going[hit + 1] = False
            stale = np.zeros(len(ids), bool)
            stale[hit] = True
            stale[hit[hit > 0] - 1] = True
            stale[hit[hit > 1] - 2] = True  # the pair before may have been left of a byte that is gone
            ids, word, rank, stale = ids[going], word[going], rank[going], np.flatnonzero(stale[going])
            stale = stale[stale < len(ids) - 1]
            fresh = self.rank(ids[stale], ids[stale + 1])
            rank[stale] = np.where(word[stale] == word[stale + 1], fresh, NONE)
            if len(rank):
                rank[-1] = NONE
        ids, word = np.concatenate(done_ids), np.concatenate(done_words)
        return ids[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def decode(self, packed: bytes) -> str:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist())).decode("utf-8", "replace")


def compile_lexicon(words: Iterable[bytes], ids: np.ndarray, counts: np.ndarray) -> bytes:
    """A minimal acyclic automaton over ``words`` (distinct, ascending, none
    empty) and their ids, of which each word has as many as ``counts`` says,
    laid out as one array of 64-bit integers."""
    known: dict[tuple, int] = {}
    final, arcs, reach = [], [], []  # by state; reach counts the words that end at or below it
    path: list[tuple[bool, list]] = [(False, [])]
    before = b""

    def close(depth: int) -> None:
        """Share the states of the last word below ``depth`` with equal ones."""
        while len(path) > depth + 1:
            ends, out = path.pop()
            state = known.setdefault((ends, tuple(out)), len(final))
            if state == len(final):
                final.append(ends)
                arcs.append(out)
                reach.append(ends + sum(reach[to] for _, to in out))
            path[-1][1].append((before[len(path) - 1], state))

    for word in words:
        close(len(os.path.commonprefix([before, word])))
        path += [(False, []) for _ in range(len(word) - len(path) + 1)]
        path[-1] = (True, path[-1][1])
        before = word
    close(0)
    final.append(False)
    arcs.append(path[0][1])
    keys, targets, outputs = [], [], []
    for state, out in enumerate(arcs):
        passed = int(final[state])
        for byte, to in out:
            keys.append(state << 8 | byte)
            targets.append(to)
            outputs.append(passed)
            passed += reach[to]
    head = [len(keys), len(final), len(counts), len(ids)]
    return np.concatenate([np.array(x, np.int64) for x in (
        head, keys, targets, outputs, final, np.r_[0, np.cumsum(counts)], ids)]).tobytes()


class Lexicon:
    """Looks up many words at a time in a compiled, memory-mapped automaton."""

    def __init__(self, cells: np.ndarray):
        n_arcs, n_states, n_words, n_ids = cells[:4].tolist()
        cut = np.cumsum([4, n_arcs, n_arcs, n_arcs, n_states, n_words + 1, n_ids])
        self.keys, self.targets, self.outputs, self.final, self.starts, self.ids = (
            cells[a:b] for a, b in zip(cut, cut[1:]))

    @classmethod
    def open(cls, path: str) -> Lexicon:
        return cls(np.memmap(path, np.int64, "r", shape=os.path.getsize(path) // 8))

    def find(self, data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The place of each of the words that lie one after the other in
        ``data``, -1 where the lexicon lacks it."""
        found = np.full(len(lengths), -1)
        begin = np.cumsum(lengths) - lengths
        row = np.flatnonzero(lengths) if len(self.keys) else found[:0]
        state, place = np.full(len(row), len(self.final) - 1), np.zeros(len(row), np.int64)
        step = 0
        while len(row):
            key = state << 8 | data[begin[row] + step]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            there = self.keys[at] == key
            row, at = row[there], at[there]
            state, place = self.targets[at], place[there] + self.outputs[at]
            step += 1
            over = lengths[row] == step
            ends = over & (self.final[state] == 1)
            found[row[ends]] = place[ends]
            row, state, place = row[~over], state[~over], place[~over]
        return found


def places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all elements of runs given by start and length."""
    return np.arange(lengths.sum()) + np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)


class Encoder:
    """Encodes texts with a vocabulary and, if given, a lexicon of frequent words."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None, remember: int = 1_000_000):
        self.vocabulary, self.lexicon, self.remember = vocabulary, lexicon, remember
        self.known: dict[bytes, bytes] = {}  # words and their ids
        self.stops = regex.compile("(" + "|".join(map(regex.escape, vocabulary.special)) + ")")
        self.values = np.random.default_rng(1).integers(0, 1 << 64, 256, np.uint64)
        self.up = self.down = np.ones(1, np.uint64)

    def ids_of_words(self, data: np.ndarray, lengths: np.ndarray, groups: np.ndarray) -> list[bytes]:
        """The packed ids of groups of words; ``groups`` has the number of words
        of each.  Words that the lexicon lacks are merged."""
        found = self.lexicon.find(data, lengths) if self.lexicon else np.full(len(lengths), -1)
        new, counts = found < 0, np.zeros(len(lengths), np.int64)
        starts = np.cumsum(lengths) - lengths
        merged, counts[new] = self.vocabulary.merge(data[places(starts[new], lengths[new])], lengths[new])
        if self.lexicon:
            at = found[~new]
            counts[~new] = self.lexicon.starts[at + 1] - self.lexicon.starts[at]
        begin, out = np.cumsum(counts) - counts, np.empty(counts.sum(), "<u4")
        out[places(begin[new], counts[new])] = merged
        if self.lexicon:
            out[places(begin[~new], counts[~new])] = self.lexicon.ids[places(self.lexicon.starts[at], counts[~new])]
        packed, ends = out.tobytes(), (np.r_[0, np.cumsum(counts)][np.cumsum(groups)] * 4).tolist()
        return [packed[a:b] for a, b in zip([0, *ends], ends)]

    def ids_of(self, texts: list[str]) -> list[bytes]:
        """The packed ids of any texts, split by the vocabulary's own pattern."""
        split = [self.vocabulary.words(t) for t in texts]
        words = [w for own in split for w in own]
        return self.ids_of_words(np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words)),
                                 np.fromiter(map(len, split), np.int64, len(split)))

    def split_usual(self, data: np.ndarray) -> np.ndarray:
        """Where words start in text of usual characters, in which a zero byte is
        before every part.  Words end where letters, digits, signs and spaces meet; a
        space starts the word after it, or is left out if the vocabulary has marks at
        word ends instead."""
        kind, start = KINDS[data], np.ones(len(data), bool)
        gap = kind == SPACE
        if self.vocabulary.lower:
            start[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == DIGIT)  # every digit is a word
        else:
            start[1:] = (kind[1:] != kind[:-1]) & (data[:-1] != 32) | gap[1:] | (data[:-1] == 10)
        quote = np.flatnonzero(data == 39)
        # an apostrophe that begins a word takes s, t, m, d, re, ve or ll along
        quote = quote[(kind[quote - 1] != SIGN) & (self.vocabulary.lower | (data[quote - 1] != 32))]
        if len(quote):
            after = np.append(data, np.zeros(2, np.uint8))
            one, two = after[quote + 1], after[quote + 2]
            short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
            long = (two == ord("e")) & ((one == ord("r")) | (one == ord("v"))) | (one == ord("l")) & (two == ord("l"))
            start[quote[short | long] + 1] = False
            end = np.r_[quote[short] + 2, quote[long] + 3]
            start[end[end < len(data)]] = True
        return np.flatnonzero(start & ~gap if self.vocabulary.lower else start)

    def ids_of_usual(self, parts: list[str]) -> list[bytes]:
        """The packed ids of texts of usual characters.  Equal words are found by
        their hashes, and compared."""
        if not parts:
            return []
        text = "\0" + "\0".join(parts)
        data = np.frombuffer((text.lower() if self.vocabulary.lower else text).encode(), np.uint8)
        part = np.flatnonzero(data == 0)
        begin = self.split_usual(data)
        if self.vocabulary.lower:  # words end at the next white space or word
            stop = np.sort(np.r_[begin, np.flatnonzero((KINDS[data[1:]] == SPACE) & (KINDS[data[:-1]] != SPACE)) + 1, len(data)])
            end = stop[np.searchsorted(stop, begin, "right")]
        else:
            end = np.r_[begin[1:], len(data)]
            begin, end = begin[data[begin] > 0], end[data[begin] > 0]
        length = end - begin
        if len(self.up) < len(data):
            self.up, self.down = (np.cumprod(np.r_[np.uint64(1), np.full(len(data), b, np.uint64)]) for b in (BASE, pow(BASE, -1, 1 << 64)))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.down[:len(data)], out=total[1:])
        _, first, same = np.unique((total[end] - total[begin]) * self.up[begin], return_index=True, return_inverse=True)
        if not (np.array_equal(length[first][same], length)
                and np.array_equal(data[places(begin, length)], data[places(begin[first][same], length)])):
            return self.ids_of(parts)  # different words share a hash
        raw = data.tobytes()
        words = [raw[a:b] for a, b in zip(begin[first].tolist(), end[first].tolist())]
        if len(self.known) > self.remember:
            self.known.clear()
        new = [w for w in words if w not in self.known]
        if new:
            lengths = np.fromiter(map(len, new), np.int64, len(new))
            self.known.update(zip(new, self.ids_of_words(np.frombuffer(b"".join(new), np.uint8), lengths, np.ones(len(new), np.int64))))
        packed = [self.known[w] for w in words]
        sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        n = sizes[same]
        out = np.frombuffer(b"".join(packed), "<u4")[places((np.cumsum(sizes) - sizes)[same], n)].tobytes()
        cuts = (np.r_[0, np.cumsum(n)][np.r_[np.searchsorted(begin, part), len(begin)]] * 4).tolist()
        return [out[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as packed unsigned 32-bit integers; a missing
        text is empty.  Works through about 1 MB of text at a time."""
        held, size = [], 0
        for text in texts:
            held.append(text or "")
            size += len(held[-1])
            if size > 1 << 20:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        stops = self.vocabulary.special
        parts = [self.stops.split(t) if "<|" in t or any(s in t for s in stops if s[:2] != "<|") else [t] for t in texts]
        odd = list({p for own in parts for p in own if p not in stops and not is_usual(p)})
        whole = dict(zip(odd, self.ids_of(odd))) | {s: np.array([i], "<u4").tobytes() for s, i in stops.items()}
        usual = iter(self.ids_of_usual([p for own in parts for p in own if p not in whole]))
        for own in parts:
            yield b"".join([whole[p] if p in whole else next(usual) for p in own])


def frequent_words(docs: DataFrame, text: str, vocabulary: Vocabulary, size: int) -> list[bytes]:
    """About the ``size`` most frequent words of all texts.  Each task counts
    with bounded memory, forgetting its rarest words when its table is full; the
    choice affects speed only."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for value in batch.column(0):
                seen.update((value.as_py() or "").split(" "))
                if len(seen) > 8 * size:
                    least = sorted(seen.values())[-4 * size]
                    seen = Counter({w: n for w, n in seen.items() if n > least})
        words: Counter[bytes] = Counter()
        before = "" if vocabulary.lower else " "
        for chunk, n in seen.most_common(2 * size):
            for word in vocabulary.words(before + chunk):
                words[word] += n
        top = words.most_common(size)
        yield pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in top], pa.binary()),
                                          "n": pa.array([n for _, n in top], pa.int64())})

    counted = docs.select(text).mapInArrow(count, "word binary, n long")
    best = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(size)
    return sorted(bytes(r.word) for r in best.collect() if r.word)


def ship_lexicon(spark: SparkSession, vocabulary: Vocabulary, words: list[bytes]) -> str:
    """Compile a lexicon, write it to the shared folder and have Spark copy it
    to every executor.  Returns the name under which workers find it."""
    data, lengths = np.frombuffer(b"".join(words), np.uint8), np.fromiter(map(len, words), np.int64, len(words))
    cells = compile_lexicon(words, *vocabulary.merge(data, lengths))
    path = scratch_path(spark, "lexicon")
    # the text writer stores the bytes as they are and ends the file with a line end
    spark.createDataFrame([(cells,)], "cells binary").select(F.col("cells").cast("string")).coalesce(1).write.text(path)
    file = spark.read.format("binaryFile").load(path).select("path").first().path
    spark.sparkContext.addFile(file)
    return os.path.basename(file)


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, results: Callable[[Vocabulary], Callable[[tuple, bytes], Iterable]], schema: StructType, text: str = "text",
                 lexicon: str | None = None, remember: int = 1_000_000) -> DataFrame:
    """Encode the texts of ``docs``.  Each task calls ``results(vocabulary)`` once for a
    function that gets every row (its columns but the text) with its packed ids
    and returns rows of ``schema``.  Workers remember the ids of ``remember``
    words, about 200 bytes each."""
    fields = to_arrow_schema(schema)
    others = [c for c in docs.columns if c != text]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = lexicon and Lexicon.open(SparkFiles.get(lexicon))
        encoder, rows_of = Encoder(shared.value, found or None, remember), results(shared.value)
        for batch in batches:
            *rest, texts = (c.to_pylist() for c in batch.columns)
            rows = [r for row, ids in zip(zip(*rest), encoder.encode(texts)) for r in rows_of(row, ids)]
            columns = zip(*rows) if rows else [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, fields)], schema=fields)

    return docs.select(*others, text).mapInArrow(run, schema)


def tokenize(docs: DataFrame, tokenizer: str, text: str = "text", lexicon_size: int = 1 << 16) -> DataFrame:
    """``docs`` without the text but with ``n_tokens``, the packed ``ids``
    (unsigned little-endian 32-bit integers) and their ``decoded`` text, encoded
    with the tokenizer file ``tokenizer``.  A missing text has no ids.  The ids
    are those of the file's own library without special tokens added."""
    others = docs.drop(text, "n_tokens", "ids", "decoded")
    vocabulary = Vocabulary.load(tokenizer)
    lexicon = ship_lexicon(docs.sparkSession, vocabulary, frequent_words(docs, text, vocabulary, lexicon_size))
    schema = StructType([*others.schema, *StructType.fromDDL("n_tokens long, ids binary, decoded string")])
    return encode_texts(docs.select(*others.columns, text), vocabulary, lambda words: lambda row, ids: [
        (*row, len(ids) // 4, ids, words.decode(ids))], schema, text, lexicon, 600_000)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text
    they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return tokenize(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
