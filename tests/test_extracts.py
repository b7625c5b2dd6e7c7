"""New full extracts: the warehouse ends as after a full load of them."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starhouse.plans import loads
from starhouse.plans.extracts import count_changes, take_in_extracts
from starhouse.plans.silver import SILVER_TABLES
from starhouse.sources.tables import read_raw
from starhouse.sources.warehouse import Warehouse
from tests.conftest import data_dir

TABLES = [("silver", t) for t in SILVER_TABLES] + [("gold", t) for t in loads.GOLD_TABLES]


def warehouse(spark):
    return Warehouse(spark, tempfile.mkdtemp(prefix="starhouse-wh-"))


def contents(wh):
    return {t: Counter(tuple(r) for r in wh.read(*t).collect()) for t in TABLES}


def versions(wh):
    return {table: commit.version for table, commit in Warehouse(wh.spark, wh.root).current().items()}


def test_copies_and_nulls_are_compared_one_by_one(spark):
    old = spark.createDataFrame([(1, "a")] * 3 + [(None, None), (2, "b"), (3, " c")], "k int, v string")
    new = spark.createDataFrame([(1, "a"), (None, None), (None, None), (2, None), (3, "c")], "k int, v string")
    assert count_changes(old, new) == (6, 4, 3, 5)
    assert count_changes(old, old) == (6, 0, 0, 6)
    assert count_changes(old.limit(0), new.limit(0)) == (0, 0, 0, 0)


def test_a_null_that_moves_to_the_next_column_is_a_change(spark):
    old = spark.createDataFrame([(5, None, "a"), (None, None, "b")], "p int, q int, v string")
    new = spark.createDataFrame([(None, 5, "a"), (None, None, "b")], "p int, q int, v string")
    assert count_changes(old, new) == (2, 1, 1, 2)


def test_an_extract_is_read_once_and_stored_only_if_it_differs(spark):
    wh, reads = warehouse(spark), spark.sparkContext.accumulator(0)

    @F.udf("string")
    def seen(value):
        reads.add(1)
        return value

    raw = {t: read_raw(spark, data_dir("sf0.001"), t) for t in SILVER_TABLES}
    categories = raw["erp_px_cat_g1v2"]
    raw["erp_px_cat_g1v2"] = categories.withColumn("px_cat", seen.asNondeterministic()("px_cat")).select(*categories.columns)
    for loads_so_far in (1, 2):
        take_in_extracts(wh, raw)
        assert reads.value == loads_so_far * categories.count()
        assert len(os.listdir(f"{wh.root}/bronze/erp_px_cat_g1v2")) == 1


def test_changed_extracts_give_the_state_of_a_full_load(spark):
    raw = {t: read_raw(spark, data_dir("sf0.001"), t) for t in SILVER_TABLES}
    # deleted customers and lines, and a new price; made up for the test
    new = raw | {
        "crm_cust_info": raw["crm_cust_info"].where(F.col("cst_id") % 10 != 3),
        "crm_sales_details": raw["crm_sales_details"].where(F.col("sls_cust_id") % 10 != 3).withColumn(
            "sls_price", F.when(F.col("sls_quantity") == 2, F.lit(7)).otherwise(F.col("sls_price")))}
    wh, full = warehouse(spark), warehouse(spark)
    take_in_extracts(wh, raw)
    first, at_first = contents(wh), versions(wh)
    report = {r.table_name: r for r in take_in_extracts(wh, raw).collect()}
    assert versions(wh) == at_first and all(r.removed == r.added == 0 for r in report.values())

    def stop(layer, name):
        if name == "fact_sales":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        take_in_extracts(wh, new, hook=stop)
    assert versions(wh) == at_first
    take_in_extracts(wh, new)
    after = versions(wh)
    assert {t for t in after if after[t] != at_first[t]} == {
        ("bronze", "crm_cust_info"), ("bronze", "crm_sales_details"), ("silver", "crm_cust_info"),
        ("silver", "crm_sales_details"), ("gold", "dim_customers"), ("gold", "fact_sales")}
    loads.load_silver_into(full, new)
    loads.load_gold_into(full)
    assert contents(wh) == contents(full) != first
    take_in_extracts(wh, raw)
    assert contents(wh) == first
