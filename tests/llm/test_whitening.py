import numpy as np
import pytest

from starhouse.llm.whitening import eigenvectors, polar_factor, whiten


def symmetric(values, seed=4):
    axes = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values),) * 2))[0]
    return (axes * values) @ axes.T


@pytest.mark.parametrize("values", [
    [3.0], [2.0, 1.0], [1.0, 2.0, 3.0], [5.0] * 6, [0.0] * 4, [1e9, 1.0, 1e-3, 0.0], [4.0, 4.0, 1.0, 1.0, 1.0, 0.0],
    [*range(40)], [1000.0] + [1.0 + i / 1e6 for i in range(30)], np.geomspace(1e-8, 1e8, 50)])
def test_eigenvectors(values):
    a = symmetric(np.array(values))
    found, axes = eigenvectors(a)
    size = np.abs(values).max() + 1e-300
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13 * size * len(values)
    assert np.abs(axes.T @ axes - np.eye(len(a))).max() < 1e-13
    assert np.abs(a @ axes - axes * found).max() < 1e-13 * size * len(values)


def test_polar_factor():
    a = symmetric(np.array([0.9, 1e-9, -0.3, -1e-12]))
    sign = polar_factor(a, 1e-12)
    assert np.abs(sign @ sign - np.eye(4)).max() < 1e-13 and round(np.trace(sign)) == 0
    assert np.linalg.eigvalsh(sign @ a).min() > 0


def made_up_vectors(n=400, width=7):
    rng = np.random.default_rng(8)
    return (1_000_000 + rng.normal(size=(n, width)) @ rng.normal(0, 20, (width, width))).astype(int).tolist()


def test_same_as_a_plain_decomposition(spark):
    vectors = made_up_vectors()
    rows = [(i, v, "own") for i, v in enumerate(vectors + [vectors[0]] * 300 + [None])]
    frame = spark.createDataFrame(rows, "id long, vector array<long>, white string").withColumnRenamed("white", "component")
    got = whiten(frame.repartition(5), "vector", 5).collect()
    once = np.array(sorted(set(map(tuple, vectors))))
    n, sums = len(once), once.sum(0)
    values, axes = np.linalg.eigh(np.cov((once - once.mean(0)).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    assert len(got) == 700 * 5 and {r.component for r in got} == {"own"}
    sign = {}
    for r in got:
        w = r.white
        x = np.array(r.vector)
        assert w.n == n and w.deviation == sum((n * int(a) - int(s))**2 for a, s in zip(x, sums)) and w.identity_error < 1e-9
        assert w.explained == pytest.approx(values[w.component - 1] / values.sum(), rel=1e-9)
        want = (x - sums / n) @ axes[:, w.component - 1] / np.sqrt(values[w.component - 1])
        sign.setdefault(w.component, 1 if want * w.value >= 0 else -1)
        assert w.value * sign[w.component] == pytest.approx(want, abs=1e-7)


def test_few_or_equal_vectors(spark):
    whitened = lambda rows: whiten(spark.createDataFrame([(r,) for r in rows], "v array<long>"), "v").collect()
    assert whitened([]) == whitened([None]) == whitened([[]]) == whitened([[3, 4]] * 5) == []
    line = whitened([[1, 1], [3, 3], [3, 3], None])
    assert [(r.white.component, r.white.n, r.white.deviation) for r in line] == [(1, 2, 8)] * 3
    assert [abs(r.white.value) for r in line] == pytest.approx([1, 1, 1])


def test_numbers_beyond_a_long(spark):
    frame = spark.createDataFrame([([0],), ([1 << 40],)], "v array<long>")
    with pytest.raises(Exception, match="Overflow|too large|int"):
        whiten(frame, "v").collect()
