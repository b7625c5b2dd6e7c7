"""Surrogate keys over several loads, and the sales fact that refers to them."""

import tempfile

import pytest
from pyspark.sql import functions as F

from starhouse.plans import stable_keys, stable_keys_sql
from starhouse.plans.incremental import IncrementalStore
from starhouse.plans.silver import clean_sales
from starhouse.sources.tables import read_raw
from tests.compare import assert_same, duck_connection
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keys_after_two_loads(spark, folder):
    got = stable_keys.stable_dimension_keys(spark, data_dir(folder))
    assert_same(got, duck_connection(data_dir(folder)), stable_keys_sql.STABLE_DIMENSION_KEYS_SQL)


def members(spark, *names):
    rows = spark.createDataFrame([(n,) for n in names], "member string")
    return rows.withColumn("place", F.struct("member"))


def test_a_key_stays_with_its_member(spark):
    store = IncrementalStore(spark, tempfile.mkdtemp(prefix="starhouse-keys-"))

    def load(number, *names):
        return {r.member: (r.surrogate_key, r.first_load)
                for r in stable_keys.assign_keys(store, "customer", members(spark, *names), number).collect()}

    assert load(1, "b", "d") == {"b": (1, 1), "d": (2, 1)}
    after = {"b": (1, 1), "d": (2, 1), "a": (3, 2), "c": (4, 2)}
    assert load(2, "a", "c", "d") == after  # "b" is missing and keeps its key
    assert load(2, "a", "c", "d") == load(3) == after
    assert load(4, "b", "e") == after | {"e": (5, 4)}


def test_a_load_that_comes_second_numbers_after_the_first(spark, monkeypatch):
    store = IncrementalStore(spark, tempfile.mkdtemp(prefix="starhouse-keys-"))
    other, commit, waiting = IncrementalStore(spark, store.root), store.commit, [True]

    def overtaken(name, held, folders, buckets=None):
        if waiting:
            waiting.clear()
            stable_keys.assign_keys(other, "customer", members(spark, "x", "y"), 1)
        return commit(name, held, folders, buckets)

    monkeypatch.setattr(store, "commit", overtaken)
    got = stable_keys.assign_keys(store, "customer", members(spark, "a", "x"), 2).collect()
    assert {r.member: r.surrogate_key for r in got} == {"x": 1, "y": 2, "a": 3}


def test_stored_sales_have_the_stored_keys(spark):
    folder = data_dir("odd")
    raw = {t: read_raw(spark, folder, t) for t in ("crm_cust_info", "crm_prd_info", "crm_sales_details")}
    store = IncrementalStore(spark, tempfile.mkdtemp(prefix="starhouse-keys-"))
    keys = {(r.dimension, r.member): r.surrogate_key for r in stable_keys.load_with_stable_keys(store, *raw.values(), 1).collect()}
    lines = clean_sales(raw["crm_sales_details"]).collect()
    number = lambda key: None if key is None else key.rstrip(" ").upper()
    expected = sorted(((r.sls_ord_num or "", keys.get(("customer", str(r.sls_cust_id))) or 0,
                        keys.get(("product", number(r.sls_prd_key))) or 0) for r in lines))
    fact = stable_keys.keyed_sales(store).collect()
    assert sorted((r.order_number or "", r.customer_key or 0, r.product_key or 0) for r in fact) == expected
