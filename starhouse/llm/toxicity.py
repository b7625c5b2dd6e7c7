"""Toxicity of documents, scored clause by clause with small transducers.

Insults are learned from labelled documents as whole words or word beginnings
(so that unseen endings are found too).  In each clause that has an insult or a
threat, the words are read as a sequence of kinds (insult, threat, target,
negation, reported speech, other).  Transducers rewrite that sequence one after
the other: reported speech marks what follows as quoted, negation what follows
closely as denied, and an address turns insults and threats into aimed ones.
The composed transducer is one table.  The weights of what it puts out are
fitted to the labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.llm.tables import per_row, read_table, stored

# words of English, German, French and Spanish by their part in a clause
THREATS = "kill hurt destroy burn shoot stab töten umbringen schlagen vernichten tuer frapper brûler matar golpear quemar"
TARGETS = "you your yours u du dich dir ihr euch dein deine tu toi te vous votre ton tú ti usted ustedes tus vosotros"
NEGATIONS = "not never isn't aren't don't nicht kein keine niemals jamais aucun nunca jamás tampoco"
REPORTS = "said says wrote called quoted sagte schrieb nannte zitierte dit écrit appelé dijo escribió llamó"
KINDS = {w: kind for kind, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS))
         for w in words.split()}
OUTPUTS = ("insult", "aimed", "threat", "denied", "quoted")
WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
CLAUSE_END = re.compile(r"[.!?;:\n]+")

# transducers: (state, kind read) -> (next state, kind written); what is not listed passes unchanged and keeps the
# state.  All start in state 0, and insults keep their weight.
REPORTED_SPEECH = {(0, "report"): (1, "other"), (1, "insult"): (1, "quoted"), (1, "threat"): (1, "quoted")}
NEGATION = {(0, "negation"): (3, "other")} | {
    (n, kind): out for n in (3, 2, 1) for kind, out in {
        "other": (n - 1, "other"), "target": (n - 1, "target"), "insult": (0, "denied"), "threat": (0, "denied")}.items()}
# reads a clause after its targets were moved to the front, as an address may follow the insult
ADDRESS = {(0, "target"): (1, "other"), (0, "threat"): (0, "other"), (1, "insult"): (1, "aimed")}


def compose(*machines: dict) -> dict:
    """One transducer that does what ``machines`` do one after the other."""
    kinds = ("insult", "threat", "target", "negation", "report", "other")
    table, todo = {}, [(0,) * len(machines)]
    while todo:
        state = todo.pop()
        for kind in kinds:
            now, after = kind, []
            for machine, at in zip(machines, state):
                at, now = machine.get((at, now), (at, now))
                after.append(at)
            table[state, kind] = tuple(after), now
            if (tuple(after), kinds[0]) not in table and tuple(after) not in todo and tuple(after) != state:
                todo.append(tuple(after))
    return table


GRAMMAR = compose(REPORTED_SPEECH, NEGATION, ADDRESS)


@dataclass
class Model:
    """``words`` and ``stems`` have the weights of insults; ``weights`` those of
    the features, last the constant."""

    words: dict[str, float]
    stems: dict[str, float]
    weights: list[float]

    @cached_property
    def finder(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term in {*self.words, *self.stems, *THREATS.split()}:
            found.add_word(term, len(term))
        if len(found):
            found.make_automaton()
        return found

    def insult(self, word: str) -> float:
        return max([self.words.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEMS)])

    def clauses(self, text: str) -> Iterator[str]:
        """The clauses, in lower case, that hold an insult or a threat."""
        low, end = text.lower(), 0
        if len(self.finder):
            for last, size in self.finder.iter(low):
                start = last - size + 1
                if start >= end and not (start and low[start - 1].isalpha()):
                    begin = max((low.rfind(mark, end, start) for mark in ".!?;:\n"), default=-1)
                    stop = CLAUSE_END.search(low, last)
                    begin, end = max(begin + 1, end), stop.start() if stop else len(low)
                    yield low[begin:end]

    def features(self, text: str | None) -> list[float]:
        """The summed weight of each output of the grammar, dampened."""
        total = dict.fromkeys(OUTPUTS, 0.0)
        for clause in self.clauses(text or ""):
            words = WORD.findall(clause)
            read = [(k, w) for x in words for w in [self.insult(x)] for k in ["insult" if w else KINDS.get(x, "other")]]
            state = (0, 0, 0)
            for kind, weight in [r for r in read if r[0] == "target"][:1] + read:
                state, out = GRAMMAR[state, kind]
                if out in total:
                    total[out] += weight or 1.0
        return [math.log1p(total[k]) for k in OUTPUTS]

    def score(self, text: str | None) -> float:
        logit = sum(a * b for a, b in zip(self.weights, [*self.features(text), 1.0]))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, logit))))


STEMS = (4, 5, 6, 7)


def terms_of(text: str | None) -> set[str]:
    """The distinct words of a text, and their beginnings marked with ``*``."""
    words = {w for w in WORD.findall((text or "").lower()) if len(w) > 2}
    return words | {f"{w[:n]}*" for w in words for n in STEMS if len(w) > n}


def family(text: str | None) -> int:
    """A hash that copies with small edits mostly share: the smallest of all
    word triples."""
    words = (text or "").split()
    return min((xxhash.xxh64_intdigest(" ".join(words[i:i + 3])) for i in range(max(1, len(words) - 2))), default=0) >> 1


def learn_insults(sample: DataFrame, least: int, purity: float) -> tuple[dict[str, float], dict[str, float]]:
    """Terms of toxic documents that clean ones hardly have.  Copies count once:
    a term needs ``least`` families of documents."""
    def toxic_terms(texts: list) -> list:
        return [{"family": family(t), "terms": [*terms_of(t)]} for t in texts]

    made = per_row(toxic_terms, "family long, terms array<string>", F.col("text"))
    toxic = sample.where("toxic = 1").withColumn("made", made).select("made.family", F.explode("made.terms").alias("term"))
    often = toxic.groupBy("term").agg(F.count_distinct("family").alias("n")).where(F.col("n") >= least)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter(chain.from_iterable(map(terms_of, batch.column(0).to_pylist())))
            yield pa.RecordBatch.from_pydict({"term": pa.array(seen, pa.string()), "clean": pa.array(seen.values(), pa.int64())})

    clean = sample.where("toxic = 0").select("text").mapInArrow(count, "term string, clean long")
    both = often.join(clean.groupBy("term").agg(F.sum("clean").alias("clean")), "term", "left").fillna(0, ["clean"])
    chosen = {r.term: math.log((r.n + 0.5) / (r.clean + 0.5)) for r in both.where(F.col("clean") <= purity * F.col("n")).collect()}
    stems = {t[:-1]: w for t, w in chosen.items() if t[-1] == "*"}
    return {t: w for t, w in chosen.items() if t[-1] != "*"}, stems


def fit(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> list[float]:
    """Logistic regression by Newton's method, with a constant."""
    x = np.c_[features, np.ones(len(features))]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - labels) + penalty * weights
        weights -= np.linalg.solve((x.T * (p * (1 - p))) @ x + penalty * np.eye(len(weights)), slope)
    return weights.tolist()


def train(docs: DataFrame, labels: DataFrame, sample: int = 20_000, least: int = 4, purity: float = 0.02) -> Model:
    """Learn from at most ``sample`` labelled documents, chosen by a hash of
    their id.  ``labels`` has ``doc_id`` and ``toxic``; rows without a label or
    an id are ignored.  Without any label all scores are near one half."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")
    model = Model(*learn_insults(rows, least, purity), [0.0] * (len(OUTPUTS) + 1))
    made = per_row(lambda texts: [{"f": model.features(t)} for t in texts], "f array<double>", F.col("text"))["f"]
    found = rows.select(made.alias("f"), "toxic").collect()
    if found:
        model.weights = fit(np.array([r.f for r in found]), np.array([r.toxic for r in found], float))
    return model


def toxicity(text: Column, model: Model) -> Column:
    """A score from 0 to 1; a missing text counts as an empty one."""
    return per_row(lambda texts: [{"score": model.score(t)} for t in texts], "score double", text)["score"]


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model that has not seen a third of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = train(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
