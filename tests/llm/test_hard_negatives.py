import numpy as np
import pytest
from pyspark.sql import functions as F

from starhouse.llm.hard_negatives import CoverTree, hard_negatives
from starhouse.llm.tables import whole_vector


def expected(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    """All scores of all pairs, in plain Python."""
    rows = [r for r in rows if None not in r]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    order = lambda found: sorted(found, key=lambda f: (-f[0], f[1]))
    out = set()
    for a in filter(lambda r: is_anchor(r[0]), rows):
        for p, positive in order((score(a, b), b[0]) for b in rows if b[1] == a[1] and b[0] != a[0])[:positives]:
            found = [(s, b[0]) for b in rows if b[1] != a[1] and low * p <= 100 * (s := score(a, b)) <= high * p]
            out |= {(a[0], positive, i + 1, n, p, s) for i, (s, n) in enumerate(order(found)[:negatives])}
    return out


def made_up_rows(n=700, seed=2):
    """Clustered, scattered, repeated and empty vectors."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 60, (9, 6))
    rows = [(i, int(rng.integers(0, 4)), np.rint(centres[i % 9] + rng.normal(0, 1 + i % 40, 6)).astype(int).tolist()) for i in range(n)]
    rows += [(n + i, i % 3, [50, 0, 0, 0, 0, 1]) for i in range(200)] + [(n + 300, 1, [0] * 6), (n + 301, 2, []), (n + 302, 1, [9, 9])]
    return rows + [(None, 1, [1] * 6), (n + 400, None, [1] * 6), (n + 401, 1, None)]


@pytest.mark.parametrize("block, part", [(1 << 13, 1 << 14), (100, 20)])
def test_same_as_scoring_all_pairs(spark, block, part):
    rows = made_up_rows()
    frame = spark.createDataFrame(rows, "id long, label int, vector array<long>").repartition(3)
    found = hard_negatives(frame, F.col("id") % 10 == 0, block=block, part=part).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(rows, lambda i: i % 10 == 0)


def test_bounds_hold_and_far_nodes_are_skipped():
    rows = np.array([r[2] for r in made_up_rows(3000)[:3000]], float)
    tree = CoverTree(rows, leaf=64)
    query = rows[7]
    least, most = tree.bounds(query)
    for node, (begin, end) in enumerate(tree.rows):
        scores = tree.points[begin:end] @ query
        assert least[node] <= scores.min() and scores.max() <= most[node]
    leaves = [n for n, below in enumerate(tree.below) if not below]
    assert sorted(i for n in leaves for i in range(*tree.rows[n])) == list(range(3000))
    tenth = np.sort(rows @ query)[-10]
    assert (most[leaves] < tenth).mean() > 0.3


def test_no_rows(spark):
    frame = spark.createDataFrame([], "id long, label int, vector array<long>")
    assert hard_negatives(frame, F.col("id") % 10 == 0).count() == 0


def test_unusable_vectors(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("-inf")],), (None,), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(whole_vector("v", 256)).collect()]
    assert got == [[128, -1], None, None, None, None, []]
