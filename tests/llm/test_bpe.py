import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from starhouse.llm.bpe import Encoder, Lexicon, Vocabulary, compile_lexicon, tokenize

from .odd_rows import TEXTS, documents, no_documents

ODD = list(" \n\t ab'sTé,.!1²½ªµ\x1c\x85\xa0 ΣσİßÀ東京🙂é<|>\r") + ["<|endoftext|>", "'re", "  ", "\n\n", "   ", "ﬁ"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def automaton(vocabulary, words):
    data, lengths = np.frombuffer(b"".join(words), np.uint8), np.array([len(w) for w in words])
    return data, lengths, Lexicon(np.frombuffer(compile_lexicon(words, *vocabulary.merge(data, lengths)), np.int64))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_same_ids_as_the_library(name):
    rnd = random.Random(7)
    texts = TEXTS + ["".join(rnd.choices(ODD, k=rnd.randint(0, 25))) for _ in range(4000)] + ["aaa aa aaaa", "a" * 3000]
    vocabulary, library = Vocabulary.load(path(name)), Tokenizer.from_file(path(name))
    want = [np.array(e.ids, "<u4").tobytes() for e in
            library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    words = sorted({w for t in texts[:3000] for w in vocabulary.words(t or "")[::2] if w})
    _, _, lexicon = automaton(vocabulary, words)
    assert list(Encoder(vocabulary).encode(texts)) == want
    assert list(Encoder(vocabulary, lexicon, remember=100).encode(texts)) == want


def test_lexicon_finds_its_words_only_and_shares_suffixes():
    vocabulary = Vocabulary.load(path("byte_bpe_50k.json"))
    words = sorted(a + b for a in (b"walk", b"talk", b"bark", b"look") for b in (b"", b"ed", b"ing", b"ings"))
    data, lengths, lexicon = automaton(vocabulary, words)
    assert lexicon.find(data, lengths).tolist() == list(range(len(words)))
    assert len(lexicon.final) < 20  # a tree without shared endings has over 40 states
    strange = [b"", b"wal", b"walkin", b"walkingss", b"zoo"]
    assert set(lexicon.find(np.frombuffer(b"".join(strange), np.uint8), np.array([len(w) for w in strange])).tolist()) == {-1}


def test_round_trip_of_odd_rows(spark):
    docs = documents(spark)
    got = tokenize(docs, path("byte_bpe_50k.json"), lexicon_size=100).collect()
    texts = sorted((r.doc_id or -1, r.text or "") for r in docs.collect())
    assert sorted((r.doc_id or -1, r.decoded) for r in got) == texts
    assert all(len(r.ids) == 4 * r.n_tokens for r in got)
    assert tokenize(no_documents(spark), path("byte_bpe_50k.json")).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_rounds_without_new_chunks(name):
    vocabulary, library = Vocabulary.load(path(name)), Tokenizer.from_file(path(name))
    long = "plain words and 12 numbers, again and again " * 50_000  # over 2 MB, so that it ends a round
    encoder = Encoder(vocabulary)
    for texts in (["a", long], [], [""], [long, "a", long], ["a", "a"], [None]):
        assert list(encoder.encode(texts)) == [
            np.array(e.ids, "<u4").tobytes() for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
