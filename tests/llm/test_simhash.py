import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from starhouse.llm.simhash import Ring, fingerprint, links, near_duplicates, one_of_each

from .odd_rows import PROSE, documents, no_documents


def groups_by_comparing_all(prints, distance):
    """Each fingerprint with the smallest one that short steps reach."""
    group = {p: p for p in prints}
    todo = set(prints)
    while todo:
        start = min(todo)
        reached, edge = {start}, [start]
        while edge:
            p = edge.pop()
            near = {q for q in todo - reached if (p ^ q).bit_count() <= distance}
            reached |= near
            edge += near
        group |= {p: start for p in reached}
        todo -= reached
    return group


def grouped(edges, prints):
    group = {p: p for p in prints}

    def find(p):
        while group[p] != p:
            p = group[p]
        return p

    for a, b in edges:
        a, b = find(a), find(b)
        group[max(a, b)] = min(a, b)
    return {p: find(p) for p in prints}


def families(rnd, copies):
    out = {0, (1 << 64) - 1}
    for _ in range(30):
        seed = rnd.getrandbits(64)
        for _ in range(copies):
            out.add(seed ^ sum(1 << b for b in rnd.sample(range(64), rnd.randint(0, 4))))
    return out


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_links_join_exactly_what_is_close(spark, distance):
    prints = families(random.Random(distance), 20)
    signed = [(int(np.uint64(p).astype(np.int64)),) for p in prints]
    frame = spark.createDataFrame(signed, "print long").repartition(3)
    want = groups_by_comparing_all(prints, distance)
    for bucket in (1000, 2):  # with tiny buckets nearly all are dealt out again
        found = [(r.a % (1 << 64), r.b % (1 << 64)) for r in links(frame, distance, bucket).collect()]
        assert all((a ^ b).bit_count() <= 64 for a, b in found)
        assert grouped(found, prints) == want


def test_fingerprint_is_the_bitwise_majority():
    words = "the Quick brown\tfox the quick BROWN dog É".split()
    low = [w.translate({c: c + 32 for c in range(65, 91)}) for w in words]
    hashes = [xxhash.xxh64_intdigest(" ".join(low[i:i + 3]), 42) for i in range(len(low) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("\n".join(words)) == want
    assert fingerprint("two Words") == xxhash.xxh64_intdigest("two words", 42)
    assert fingerprint(None) == fingerprint(" \t") == 0


def test_longer_keys_never_lose_a_pair():
    rnd, ring = random.Random(5), Ring(3)
    for _ in range(200):
        a = rnd.getrandbits(64)
        b = a ^ sum(1 << i for i in rnd.sample(range(64), 3))
        pair = np.array([a, b], np.uint64)
        keys, prints = ring.first_keys(pair)
        for level in range(len(ring.choices) + 1):
            own = [set(keys[prints == p].tolist()) for p in pair]
            assert own[0] & own[1]
            if level < len(ring.choices):
                keys, prints = ring.longer_keys(keys, prints, level)


def test_odd_rows_and_one_of_each_group(spark):
    docs = documents(spark)
    rows = near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    group = {r.doc: r.component for r in rows}
    assert [group[i] for i in (0, 1, 2, 3, 4)] == [0] * 5  # no words
    assert group[8] == group[9] == 8
    left = one_of_each(docs)
    assert left.columns == docs.columns
    assert Counter(r.doc_id for r in left.collect()) == Counter(set(group.values()))
    assert near_duplicates(no_documents(spark)).count() == one_of_each(no_documents(spark)).count() == 0


def test_documents_without_ids_stay_apart(spark):
    texts = [PROSE, PROSE, " ".join(f"other{i}" for i in range(90))]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert sorted(r.text for r in one_of_each(docs).collect()) == sorted(set(texts))
