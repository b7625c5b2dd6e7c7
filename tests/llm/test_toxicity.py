"""The insults are made-up words of the tests."""

import random
from itertools import product

from starhouse.llm.toxicity import GRAMMAR, Model, learn_insults, toxicity, train

from .odd_rows import documents, no_documents

MODEL = Model({"grobnik": 2.0}, {"snarfl": 2.0}, [1, 2, 2, 0, 0, -1])


def outputs(text):
    return dict(zip(("insult", "aimed", "threat", "denied", "quoted"), MODEL.features(text)))


def test_clauses_are_read_by_their_grammar():
    found = lambda text: {k for k, v in outputs(text).items() if v}
    assert found("what a Grobnik! fine day") == {"insult"}
    assert found("snarflings are you.") == {"aimed"}
    assert found("he is not a grobnik") == {"denied"}
    assert found("not one of them thinks he is a grobnik") == {"insult"}  # too far away
    assert found("she said grobnik") == {"quoted"}
    assert found("I will kill you") == {"threat"}
    assert found("kill the process") == set()
    assert found("megrobnik and snarf") == found("") == found(None) == set()
    assert len(GRAMMAR) % 6 == 0


def test_learns_insults_and_their_endings(spark):
    rnd = random.Random(3)
    words = [f"{a}{b}{c}" for a in ("ba", "do", "ki", "mu", "re") for b in ("lan", "tor", "vis", "pem") for c in ("a", "o", "is")]
    text = lambda extra: " ".join(rnd.choices(words, k=40) + extra + rnd.choices(words, k=20))
    rows = [(i, text([f"snarfl{rnd.choice(words)}", "grobnik"] if i % 5 == 0 else []), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = train(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(docs.text, model).alias("s")).collect()}
    assert all((scores[i] >= 0.7) == (i % 5 == 0) for i in range(400, 600))
    assert model.score("a snarflunseen thing") > 0.7 > model.score("")


def test_odd_rows_and_no_labels(spark):
    docs = documents(spark)
    model = train(docs, spark.createDataFrame([(None, 1), (3, None)], "doc_id long, toxic int"))
    rows = docs.select(toxicity(docs.text, model).alias("s")).collect()
    assert len(rows) == docs.count() and all(r.s == 0.5 for r in rows)
    empty = no_documents(spark)
    assert empty.select(toxicity(empty.text, model)).count() == 0


def test_rare_insults_are_learned_from_a_large_vocabulary(spark):
    rnd = random.Random(5)
    words = ["".join(w) for w in product("abcdefghijklmnopqrs", repeat=4)]  # 130,321
    rows = [(" ".join(rnd.sample(words, len(words)) + ["zunk"] * (i < 4)), int(i < 5)) for i in range(6)]
    assert learn_insults(spark.createDataFrame(rows, "text string, toxic int"), 4, 0.02)[0].keys() == {"zunk"}
