"""Probable duplicate customers against a comparison of every pair."""

import random
import time
from collections import defaultdict
from itertools import combinations

import pytest

from starhouse.functions import parse_iso_date
from starhouse.plans.duplicates import names_one_edit_apart, probable_duplicate_customers
from starhouse.plans.silver import silver_table
from starhouse.sources.tables import read_raw
from tests.conftest import data_dir


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[start + 1:] == b[start + 1:] if len(a) == len(b) else a[start:] == b[start + 1:])


def test_names_that_one_character_tells_apart(spark):
    rng = random.Random(5)
    names = {"".join(rng.choices("abé𝄞", k=rng.randint(0, 5))) for _ in range(250)} | {"x" * 900, "x" * 899, "x" * 899 + "y"}
    df = spark.createDataFrame([(n,) for n in [*names, *names, None]], "name string")
    got = [tuple(r) for r in names_one_edit_apart(df).collect()]
    expected = {pair for a, b in combinations(names, 2) if one_edit(a, b) for pair in ((a, b), (b, a))}
    assert len(got) == len(set(got)) and set(got) == expected


def test_a_long_name_is_not_compared_with_itself(spark):
    long = "".join(random.Random(7).choices("abcdefgh", k=4000))
    df = spark.createDataFrame([(long,), (long[:-1],), ("b",), ("c",)], "name string")
    began = time.monotonic()
    got = {tuple(r) for r in names_one_edit_apart(df).collect()}
    assert got == {(long, long[:-1]), (long[:-1], long), ("b", "c"), ("c", "b")}
    assert time.monotonic() - began < 30  # comparing each of its 4,000 forms in full takes minutes


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_pair_of_customers(spark, folder):
    folder = data_dir(folder)
    key = lambda text: text.rstrip(" ").upper()
    born = defaultdict(set)
    rows = silver_table(spark, folder, "erp_cust_az12").select("cst_cid", parse_iso_date("cst_bdate").alias("born"))
    for r in rows.dropna().collect():
        born[key(r.cst_cid)].add(r.born)
    names, dates = defaultdict(set), defaultdict(set)
    for r in read_raw(spark, folder, "crm_cust_info").dropna(subset=["cst_id"]).collect():
        first, last = (r.cst_firstname or "").strip(" "), (r.cst_lastname or "").strip(" ")
        if first and last:
            names[r.cst_id].add(f"{first} {last}".lower())
        if r.cst_key is not None:
            dates[r.cst_id] |= born[key(r.cst_key)]
    expected = {}
    for a, b in combinations(sorted(names), 2):
        edits = [0 if x == y else 1 for x in names[a] for y in names[b] if x == y or one_edit(x, y)]
        if edits and (dates[a] & dates[b] or not dates[a] or not dates[b]):
            expected[a, b] = (min(edits), bool(dates[a] & dates[b]))
    got = probable_duplicate_customers(spark, folder).collect()
    assert {(r.customer_id_a, r.customer_id_b): (r.name_edits, r.same_birthdate) for r in got} == expected
    assert len(got) == len(expected)
