import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starhouse.llm.language_model import score_texts

from .odd_rows import documents, no_documents


def tokens(text):
    return (text or "").encode().lower().split() + [b""]


@pytest.mark.parametrize("block_tokens", [50, 1_000_000])
def test_counts_equal_those_of_one_pass(spark, block_tokens):
    docs = documents(spark).withColumn("learn", F.col("doc_id") % 4 != 0).withColumn("tune", F.col("doc_id") % 4 == 1)
    seen = Counter(t for r in docs.collect() if r.learn for t in tokens(r.text))
    total, kinds = sum(seen.values()), len(seen)
    want = sorted((r.doc_id or -1, len(tokens(r.text)), sum(t in seen for t in tokens(r.text)), round(sum(
        math.log10((seen[t] + 0.1) / (total + 0.1 * (kinds + 1))) for t in tokens(r.text)), 4)) for r in docs.collect())
    rows = score_texts(docs, "learn", "tune", block_tokens=block_tokens, shard_tokens=500).collect()
    assert sorted((r.doc or -1, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in rows) == want
    assert {r.train_tokens for r in rows} == {total}
    assert all(r.score < 0 for r in rows)


def test_word_order_makes_unseen_texts_likelier(spark):
    rnd, follows = random.Random(1), {}
    for w in range(50):
        follows[w] = rnd.sample(range(50), 3)

    def text():
        w, out = rnd.randrange(50), []
        for _ in range(60):
            out.append(f"w{w}")
            w = rnd.choice(follows[w])
        return " ".join(out)

    docs = spark.createDataFrame([(i, text(), i % 5 != 0, i % 5 == 1) for i in range(300)],
                                 "doc_id long, text string, learn boolean, tune boolean")
    held = score_texts(docs, "learn", "tune").where("doc % 5 = 0").agg(F.sum("base_score"), F.sum("score")).first()
    assert held[1] > 0.6 * held[0]


def test_no_rows(spark):
    docs = no_documents(spark).withColumn("learn", F.lit(True)).withColumn("tune", F.lit(False))
    assert score_texts(docs, "learn", "tune").count() == 0
