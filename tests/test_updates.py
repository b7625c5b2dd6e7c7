"""The daily update against a full build over raw and landed rows, restarts,
late files, and updates that bring sales only."""

import datetime as dt
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starhouse.plans import loads, updates, updates_sql
from starhouse.plans.silver import SILVER_TABLES
from starhouse.sources.tables import LANDING_SCHEMA, RAW_SCHEMAS, read_raw
from starhouse.sources.warehouse import Warehouse
from tests.compare import assert_same, duck_connection
from tests.conftest import data_dir

TABLES = [("silver", t) for t in SILVER_TABLES] + [("gold", t) for t in loads.GOLD_TABLES]


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def contents(wh, tables=TABLES):
    return {t: bag(wh.read(*t)) for t in tables}


def loaded(spark, raw):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="starhouse-wh-"))
    loads.load_silver_into(wh, raw)
    loads.load_gold_into(wh)
    return wh


def test_row_counts(spark):
    folder = data_dir("odd")
    assert_same(updates.apply_landed_files(spark, folder), duck_connection(folder), updates_sql.APPLY_LANDED_FILES_SQL)


def test_a_stopped_update_changes_nothing_and_can_be_repeated(spark):
    folder = data_dir("sf0.001")
    raw = {t: read_raw(spark, folder, t) for t in SILVER_TABLES}
    lines = read_raw(spark, folder, "landing_lines")
    wh, other = loaded(spark, raw), loaded(spark, raw)
    before = contents(wh)
    updates.apply_landed_files_into(other, lines, raw["crm_prd_info"])

    def stop(layer, name):
        if name == "fact_sales":
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        updates.apply_landed_files_into(wh, lines, raw["crm_prd_info"], hook=stop)
    assert contents(Warehouse(spark, wh.root)) == before
    updates.apply_landed_files_into(wh, lines, raw["crm_prd_info"])
    after = contents(wh)
    assert after == contents(other) != before
    for dim, key in (("dim_customers", "customer_key"), ("dim_products", "product_key")):
        used = wh.read("gold", "fact_sales").select(key).dropna()
        assert used.join(wh.read("gold", dim), key, "left_anti").isEmpty()
    # the same files again
    report = updates.apply_landed_files_into(wh, lines, raw["crm_prd_info"]).collect()
    assert all(r.rows_before == r.rows_after for r in report) and contents(wh) == after
    assert wh.read("landed", "applied_files").count() == lines.select("file_path").distinct().count()


# landed files made up for these tests: (source, name, day it was modified, rows)
def landed(spark, *files):
    rows = [(f"landing/{source}/{name}.csv", n, line, dt.datetime(2026, 1, day))
            for source, name, day, lines in files for n, line in enumerate(["header", *lines], 1)]
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def small_warehouse(spark):
    values = {"crm_cust_info": [(1, "AW1", "Ann", "Lee", "M", "F", dt.date(2025, 1, 1))],
              "erp_loc_a101": [("AW-1", "DE"), ("aw1 ", "FR"), (None, "US"), ("AW-2", "DE")]}
    raw = {t: spark.createDataFrame(values.get(t, []), RAW_SCHEMAS[t]) for t in SILVER_TABLES}
    return loaded(spark, raw), raw["crm_prd_info"]


def test_newest_landed_rows_replace_a_key(spark):
    wh, products = small_warehouse(spark)
    source = "erp/loc_a101"
    first = [(source, "b", 5, ["AW-1,US", "AW1,UK", ",FR", "bad"]), (source, "a", 5, ["AW-1,DE"]), (source, "c", 4, ["AW-1,DE"])]
    places = lambda: sorted((r.loc_cid or "", r.loc_cntry) for r in wh.read("silver", "erp_loc_a101").collect())
    updates.apply_landed_files_into(wh, landed(spark, *first), products)
    want = [("", "FR"), ("AW1", "United Kingdom"), ("AW1", "United States"), ("AW2", "Germany")]
    assert [p[0] for p in places()] == [w[0] for w in want] and len(set(places())) == 4
    before = places()
    # an older file that arrives later brings new keys only
    updates.apply_landed_files_into(wh, landed(spark, *first, (source, "d", 3, ["AW-1,DE", "AW-3,DE"])), products)
    assert places() == sorted([*before, ("AW3", "Germany")])
    assert [(r.line, r.reason) for r in wh.read("landed", "rejected_lines").collect()] == [("bad", "field_count")]


def test_sales_alone_are_appended(spark):
    wh, products = small_warehouse(spark)
    order = lambda n, customer=1: f"S{n},P1,{customer},20250101,20250102,20250103,10,1,10"
    source, files = "crm/sales_details", []
    for day, new in enumerate([("a", [order(1)]), ("b_resent", [order(2), order(2)]), ("b", [order(2), order(2)]), ("c", [order(3, 7)])], 1):
        files.append((source, new[0], day, new[1]))
        dims = wh.current()["gold", "dim_customers"].paths
        updates.apply_landed_files_into(wh, landed(spark, *files), products)
        assert wh.current()["gold", "dim_customers"].paths == dims
    assert sorted(r.sls_ord_num for r in wh.read("silver", "crm_sales_details").collect()) == ["S1", "S2", "S2", "S3"]
    # customer 1 has two locations, so each of its lines appears twice
    want = Counter({("S1", 1): 1, ("S1", 2): 1, ("S2", 1): 2, ("S2", 2): 2, ("S3", None): 1})
    for fact in (wh.read("gold", "fact_sales"), spark.table("gold.fact_sales")):
        assert bag(fact.select("order_number", "customer_key")) == want


def test_many_appended_folders_are_folded(spark, monkeypatch):
    monkeypatch.setattr("starhouse.sources.warehouse.MOST_FOLDERS", 3)
    wh, last = Warehouse(spark, tempfile.mkdtemp(prefix="starhouse-wh-")), None
    for i in range(5):
        last = wh.stage("silver", "numbers", spark.range(i, i + 1), "run", last)
        wh.publish([last])
    assert len(last.paths) == 2 and last.rows == 5
    assert sorted(r.id for r in wh.read("silver", "numbers").collect()) == [0, 1, 2, 3, 4]


def test_a_full_load_starts_over(spark):
    wh, products = small_warehouse(spark)
    files = landed(spark, ("erp/loc_a101", "a", 1, ["AW-9,DE"]))
    updates.apply_landed_files_into(wh, files, products)
    loads.load_silver_into(wh, {t: spark.createDataFrame([], RAW_SCHEMAS[t]) for t in SILVER_TABLES})
    assert wh.read("silver", "erp_loc_a101").isEmpty()
    updates.apply_landed_files_into(wh, files, products)
    assert [r.loc_cid for r in wh.read("silver", "erp_loc_a101").where(F.col("loc_cntry") == "Germany").collect()] == ["AW9"]
