import random
from collections import Counter

import numpy as np
import pytest

from starhouse.llm import suffixes
from starhouse.llm.suffixes import Anchors, drop_repeated_passages, repeated_places, suffix_order

from .odd_rows import documents, no_documents


def expected(texts, length):
    """Every string of ``length`` bytes compared with all others, in plain Python."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        kept = bytes(b for b, g in zip(d, gone) if not g)
        out.append((len(d), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept))
    return out


def mixed_texts(seed=3, n=60):
    """Made-up texts that share whole texts, passages and edited passages."""
    rnd = random.Random(seed)
    word = lambda: "".join(rnd.choices("abcdeé", k=rnd.randint(1, 6)))
    passages = [" ".join(word() for _ in range(60)) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rnd.randint(0, 4)):
            p = rnd.choice(passages)
            a, b = sorted(rnd.choices(range(len(p)), k=2))
            parts += [" ".join(word() for _ in range(rnd.randint(0, 30))), p[a:b], rnd.choice(["", p, "a" * 90])]
        texts.append("".join(parts))
    return texts + texts[:5]


@pytest.mark.parametrize("n", [0, 1, 2, 3, 4, 5, 6, 7, 50, 301, 302, 303])
def test_suffix_order(n):
    for letters in (2, 30):
        text = np.random.default_rng(n).integers(1, letters, n)
        assert suffix_order(text).tolist() == sorted(range(n), key=lambda i: text[i:].tolist())
    assert suffix_order(np.ones(n, np.int64)).tolist() == list(range(n))[::-1]


def test_repeated_places_do_not_cross_texts():
    texts = [b"x" * 30, b"", b"abcdefghijklmnopqrstuvwxyz", b"0abcdefghijklmnopqrstuvwxyz", b"abcdefghijkl", b"mnopqrstuvwxyz"]
    found = np.flatnonzero(repeated_places(texts, 24)).tolist()
    assert found == [*range(7), 30, 31, 32, 57, 58, 59]


def test_equal_passages_have_equal_anchors():
    rng = np.random.default_rng(5)
    passage, finder = rng.integers(97, 100, 120).astype(np.uint8), Anchors(120)
    found = set()
    for before in (0, 7, 200):
        data = np.r_[rng.integers(97, 100, before).astype(np.uint8), passage, rng.integers(97, 100, 50).astype(np.uint8)]
        place, anchor = finder.of(data)
        found.add((int(place[before]) - before, int(anchor[before])))
    assert len(found) == 1


def test_units_cover_every_passage_once(monkeypatch):
    monkeypatch.setattr(suffixes, "BLOCK", 300)  # so that units end inside texts as well
    texts = [t.encode() for t in mixed_texts()]
    covered = Counter((t, s + i) for unit in Anchors(60).units(texts)
                      for t, s, n in zip(*(c.tolist() for c in unit[:3])) for i in range(n))
    assert covered == Counter((t, i) for t, text in enumerate(texts) for i in range(len(text) - 59))


@pytest.mark.parametrize("most_letters", [suffixes.LETTERS // 2, 0])
def test_same_as_comparing_all_strings(spark, monkeypatch, most_letters):
    monkeypatch.setattr(suffixes.repeated_spans, "__defaults__", (most_letters,))
    texts = mixed_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: tuple(r.passages) for r in drop_repeated_passages(docs, length=60).collect()}
    want = [(n, gone, spans, kept) for n, gone, spans, kept in expected(texts, 60)]
    assert [(got[i][0], got[i][1], got[i][2], bytes(got[i][3])) for i in range(len(texts))] == want


def test_odd_rows_and_clashing_names(spark):
    docs = documents(spark).withColumnRenamed("source", "key").withColumnRenamed("n_words", "Spans")
    rows = docs.collect()
    got = Counter((r.doc_id, r.key, r.Spans, r.passages.n_bytes, r.passages.n_removed, r.passages.n_spans, bytes(r.passages.kept))
                  for r in drop_repeated_passages(docs).collect())
    want = Counter((r.doc_id, r.key, r.Spans, *e) for r, e in zip(rows, expected([r.text for r in rows], 400)))
    assert got == want
    assert drop_repeated_passages(no_documents(spark)).count() == 0
