"""Table operators on small inputs with NULLs, ties and repeated rows,
compared with brute-force answers or plain Spark equivalents."""

import random
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from starhouse.operators import (
    bounded_rows,
    close_intervals,
    dense_key,
    drop_exact_duplicates,
    exact_duplicates,
    key_repeats,
    latest_per_key,
    leading_space_rows,
    lower_median,
    rank_by,
    rule_counts,
    running_total,
    skew_safe_left_join,
    stored_left_join,
)
from starhouse.operators.graph import connected_components


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_dense_key_with_nulls_and_copies_across_buckets(spark):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2, 3]), rng.choice([None, "a", "b", "A"])) for _ in range(3000)]
    rows += [(2, "b")] * 1500  # one group of copies holding a third of the rows
    df = spark.createDataFrame(rows, "x int, s string")
    keyed = dense_key(df, ["x", "s"], "k", buckets=13).collect()
    keys = sorted(r.k for r in keyed)
    assert keys == list(range(1, len(rows) + 1))
    by_key = [(r.x, r.s) for r in sorted(keyed, key=lambda r: r.k)]
    expected = sorted(rows, key=lambda t: ((t[0] is not None, t[0] or 0), (t[1] is not None, t[1] or "")))
    assert by_key == expected


def test_running_total_with_weights(spark):
    rows = [(i % 7, i) for i in range(500)] + [(None, 5)]
    df = spark.createDataFrame(rows, "g int, w int")
    out = running_total(df, ["g", "w"], "acc", "w", buckets=9).collect()
    ordered = sorted(out, key=lambda r: ((r.g is not None, r.g or 0), r.w))
    acc = 0
    for r in ordered:
        acc += r.w
        assert r.acc == acc


def test_rank_by_matches_sql_rank(spark):
    rows = [(i, v) for i, v in enumerate([5, 3, 5, None, 1, 9, 9, 9, 0, 3])]
    df = spark.createDataFrame(rows, "id int, v int")
    got = {r.id: r.r for r in rank_by(df, "v", "r", descending=True).collect()}
    ref = df.where("v IS NOT NULL").withColumn("r", F.rank().over(Window.orderBy(F.col("v").desc())))
    expected = {r.id: r.r for r in ref.collect()}
    expected[3] = None
    assert got == expected


def test_latest_per_key_null_date_loses(spark):
    rows = [(1, "2024-01-01", "jan"), (1, "2024-02-01", "feb"), (1, None, "none"), (2, None, "only"),
            (None, "2024-03-01", "no id")]
    df = spark.createDataFrame(rows, "id int, d string, v string").withColumn("d", F.col("d").cast("date"))
    got = {r.id: r.v for r in latest_per_key(df, ["id"], ["d"]).collect()}
    assert got == {1: "feb", 2: "only", None: "no id"}


def test_close_intervals_with_tied_starts(spark):
    rows = [("k", 1, "2011-07-01"), ("k", 2, "2012-07-01"), ("k", 3, "2013-07-01"),
            ("t", 5, "2020-01-01"), ("t", 4, "2020-01-01"), ("t", 6, None)]
    df = spark.createDataFrame(rows, "key string, id int, start string").withColumn(
        "start", F.col("start").cast("date"))
    out = {r.id: r.end for r in close_intervals(df, ["key"], "start", "end", ["id"]).collect()}
    assert str(out[1]) == "2012-06-30" and str(out[2]) == "2013-06-30" and out[3] is None
    # NULL start first, then the lower id of the tie ends the day before the shared start
    assert str(out[6]) == "2019-12-31"
    assert str(out[4]) == "2019-12-31" and out[5] is None


def test_lower_median_brute_force(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), rng.choice([None, 1, 2, 2, 3, 10, 50])) for _ in range(400)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r.m for r in lower_median(df, ["g"], "v", "m").collect()}
    for g in "abc":
        values = sorted(v for gg, v in rows if gg == g and v is not None)
        n = len(values)
        expected = min(p for p in values if 2 * sum(1 for x in values if x <= p) >= n)
        assert got[g] == expected


def test_duplicates_repeats_and_rule_counts(spark):
    rows = [(1, None), (1, None), (2, "x"), (None, "y"), (None, "y"), (None, "z")]
    df = spark.createDataFrame(rows, "a int, b string")
    assert bag(exact_duplicates(df, "n")) == Counter({(1, None, 2): 1, (None, "y", 2): 1})
    assert bag(key_repeats(df, ["a"], flag_null_keys=True)) == Counter({(1, 2): 1, (None, 3): 1})
    counts = dict(rule_counts(df, {"a_null": F.col("a").isNull(), "b_is_x": F.col("b") == "x",
                                   "all": F.lit(True)}).collect())
    assert counts == {"a_null": 3, "b_is_x": 1, "all": 6}


def test_counting_copies_holds_no_rows_before_they_move(spark):
    df = spark.range(30000).selectExpr("if(id % 3 = 0, id, null) AS a", "if(id % 3 = 0, 'x', 'y') AS b")
    counted = exact_duplicates(df, "n")
    assert bag(counted) == Counter({(None, "y", 20000): 1})
    assert drop_exact_duplicates(df).count() == 10001
    plan = counted._jdf.queryExecution().executedPlan().toString()
    before_the_shuffle = plan.split("== Initial Plan ==")[-1].split("Exchange")[-1]
    assert "Range" in before_the_shuffle and "HashAggregate" not in before_the_shuffle
    nested = spark.createDataFrame([([1], 1), ([1], 1), ([2], 1)], "a array<int>, b int")
    assert [(r.a, r.n) for r in exact_duplicates(nested, "n").collect()] == [([1], 2)]


def test_leading_space_rows(spark):
    df = spark.createDataFrame([(" a",), ("a ",), ("  ",), (None,), ("a",)], "s string")
    assert [r.s for r in leading_space_rows(df, ["s"]).collect()] == [" a"]


def test_salted_join_equals_plain_join(spark):
    rng = random.Random(5)
    left_rows = [(rng.choice([7] * 8 + list(range(20)) + [None]), i) for i in range(2000)]
    right_rows = [(k, f"r{k}") for k in range(15)] + [(7, "again")]
    left = spark.createDataFrame(left_rows, "k int, i int")
    right = spark.createDataFrame(right_rows, "rk int, v string")
    salted = skew_safe_left_join(left, right, "k", "rk")
    plain = left.join(right, F.col("k") == F.col("rk"), "left")
    assert bag(salted.select("k", "i", "rk", "v")) == bag(plain.select("k", "i", "rk", "v"))
    assert bounded_rows(right, 16) and not bounded_rows(right, 15)


def test_join_with_a_stored_table_moves_no_left_row_when_it_is_small(spark, monkeypatch):
    from starhouse.operators import joins

    left = spark.range(1000).select((F.col("id") % 7).alias("k"), "id").unionByName(
        spark.createDataFrame([(None, -1), (None, -2)], "k long, id long"))
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "d")], "rk long, v string").checkpoint()
    plain = bag(left.join(right, F.col("k") == F.col("rk"), "left"))
    small = stored_left_join(left, right, "k", "rk")
    assert bag(small) == plain
    assert "Exchange hashpartitioning" not in small._jdf.queryExecution().executedPlan().toString()
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_ROWS", 2)
    large = stored_left_join(left, right, "k", "rk")
    assert bag(large) == plain
    assert "ResolvedHint" not in large._jdf.queryExecution().analyzed().toString()


def test_connected_components_long_chain(spark):
    chain = [(f"v{i:03d}", f"v{i + 1:03d}") for i in range(60)]
    other = [("x1", "x2"), ("x3", "x2")]
    edges = spark.createDataFrame(chain + other, "src string, dst string")
    vertices = spark.createDataFrame([(v,) for e in chain + other for v in e] + [("lonely",)], "v string")
    got = {r.v: r.component for r in connected_components(vertices, edges).collect()}
    assert all(got[f"v{i:03d}"] == "v000" for i in range(61))
    assert got["x3"] == got["x2"] == got["x1"] == "x1"
    assert got["lonely"] == "lonely"


def test_components_of_a_long_chain_in_any_order(spark):
    names = list(range(3000))
    random.Random(2).shuffle(names)
    edges = spark.createDataFrame(list(zip(names, names[1:])), "src int, dst int")
    got = connected_components(spark.createDataFrame([(n,) for n in names], "v int"), edges)
    assert got.count() == 3000 and [r.component for r in got.select("component").distinct().collect()] == [0]


def test_salted_join_with_range_condition(spark):
    rng = random.Random(9)
    left_rows = [(rng.choice([3] * 10 + list(range(8))), rng.randint(0, 30)) for _ in range(1500)]
    right_rows = [(k, lo, lo + 9, f"v{k}-{lo}") for k in range(8) for lo in (0, 10, 20)]
    left = spark.createDataFrame(left_rows, "k int, d int")
    right = spark.createDataFrame(right_rows, "rk int, lo int, hi int, v string")
    cond = (F.col("lo") <= F.col("d")) & (F.col("hi") >= F.col("d"))
    salted = skew_safe_left_join(left, right, "k", "rk", extra=cond)
    plain = left.join(right, (F.col("k") == F.col("rk")) & cond, "left")
    assert bag(salted.select("k", "d", "v")) == bag(plain.select("k", "d", "v"))
    assert salted.count() == left.count()


def test_adjacent_in_key_matches_lead_and_lag(spark):
    from starhouse.operators import adjacent_in_key

    rng = random.Random(11)
    rows = [(rng.choice(["hot"] * 6 + ["a", "b", None]), i, rng.choice([None, 1, 2, 3])) for i in range(600)]
    df = spark.createDataFrame(rows, "k string, i int, v int")
    w = Window.partitionBy("k").orderBy(F.col("v").asc_nulls_first(), F.col("i"))
    for which, fn in (("next", F.lead), ("previous", F.lag)):
        got = adjacent_in_key(df, ["k"], ["v", "i"], "i", "n", which=which, buckets=7)
        ref = df.withColumn("n", fn("i").over(w))
        assert bag(got.select("k", "i", "v", "n")) == bag(ref.select("k", "i", "v", "n"))


def test_drill_down_orders_cover_every_level(spark):
    from itertools import product

    from starhouse.plans import reports

    beginnings = {frozenset(order[:size]) for order in reports.DRILL_ORDERS for size in range(6)}
    levels = {frozenset(sum(columns, ())) for columns in product(
        reports.PRODUCT_LEVELS.values(), reports.CUSTOMER_LEVELS.values(), reports.TIME_LEVELS.values())}
    assert levels <= beginnings and len(levels) == 18
