"""Incremental loads: each equals the batch definition over raw plus landed
rows, and applying the same files again changes nothing."""

import tempfile
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starhouse.plans import incremental, incremental_sql
from starhouse.plans.silver import clean_customers, clean_products, clean_sales
from starhouse.sources.landing import SOURCES, ingest, without_resent_copies
from starhouse.sources.shared import move_to_new
from starhouse.sources.tables import LANDING_SCHEMA, RAW_SCHEMAS, read_raw
from tests.compare import assert_same, duck_connection
from tests.conftest import data_dir

FOLDER = "sf0.01"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def store(spark):
    return incremental.IncrementalStore(spark, tempfile.mkdtemp(prefix="starhouse-inc-"))


def test_append_landed_sales_applies_each_file_once(spark):
    folder = data_dir(FOLDER)
    raw = read_raw(spark, folder, "crm_sales_details")
    lines = read_raw(spark, folder, "landing_lines")
    s = store(spark)
    got = bag(incremental.append_landed_sales_into(s, raw, lines))
    landed = ingest(without_resent_copies(lines), "crm_sales_details").drop("file_path", "line_no")
    expected = bag(clean_sales(raw.unionByName(landed)))
    assert got == expected
    # a second application adds nothing
    assert bag(incremental.append_landed_sales_into(s, raw, lines)) == expected


def test_upsert_customers_keeps_latest_record_per_id(spark):
    folder = data_dir(FOLDER)
    raw = read_raw(spark, folder, "crm_cust_info")
    lines = read_raw(spark, folder, "landing_lines")
    s = store(spark)
    got = incremental.upsert_customers_into(s, raw, lines)
    landed = ingest(lines, "crm_cust_info").drop("file_path", "line_no")
    expected = clean_customers(raw.unionByName(landed))
    assert got.count() == expected.count() == got.select("cst_id").distinct().count()
    # the winning create date per id is fixed even where ties are open
    def pick(df):
        return bag(df.select("cst_id", "cst_create_date"))

    assert pick(got) == pick(expected)
    again = incremental.upsert_customers_into(s, raw, lines)
    assert bag(again) == bag(got)
    # folding the change sets into a new base keeps the current table
    before = bag(incremental.current_customers(s))
    assert incremental.compact_customers(s) == sum(before.values())
    assert bag(incremental.current_customers(s)) == before


def test_merge_product_versions_rederives_validity(spark):
    folder = data_dir(FOLDER)
    raw = read_raw(spark, folder, "crm_prd_info")
    lines = read_raw(spark, folder, "landing_lines")
    s = store(spark)
    got = incremental.merge_product_versions_into(s, raw, lines)
    landed = ingest(lines, "crm_prd_info").drop("file_path", "line_no").distinct()
    fresh = landed.subtract(raw.distinct())
    expected = clean_products(raw.unionByName(fresh))
    assert bag(got) == bag(expected)
    # some previously open version was closed by a landed one
    closed = got.where(F.col("prd_end_dt").isNotNull()).count()
    assert closed > clean_products(raw).where(F.col("prd_end_dt").isNotNull()).count()
    assert bag(incremental.merge_product_versions_into(s, raw, lines)) == bag(got)
    assert SOURCES["crm_prd_info"].prefix.startswith("landing/")


def test_current_history_rows_agree_with_upserted_customers(spark):
    from starhouse.plans.history import customer_history

    folder = data_dir(FOLDER)
    hist = customer_history(spark, folder)
    current = hist.where("is_current")
    assert current.count() == current.select("cst_id").distinct().count()
    raw = read_raw(spark, folder, "crm_cust_info")
    landed = ingest(read_raw(spark, folder, "landing_lines"), "crm_cust_info").drop("file_path", "line_no")
    latest = clean_customers(raw.unionByName(landed))
    assert bag(current.select("cst_id", F.col("valid_from").alias("d"))) == bag(
        latest.select("cst_id", F.col("cst_create_date").alias("d")))


def stop_batches(monkeypatch, s):
    """Make every commit of landed files fail, as if the run had stopped there."""
    commit = s.commit

    def stopping(name, held, folders, buckets=None):
        if "applied" in folders or held.version > 1:
            raise RuntimeError("stopped before the commit")
        return commit(name, held, folders, buckets)

    monkeypatch.setattr(s, "commit", stopping)


def test_append_landed_sales_after_a_stop_before_the_commit(spark, monkeypatch):
    folder = data_dir("sf0.001")
    raw = read_raw(spark, folder, "crm_sales_details")
    lines = read_raw(spark, folder, "landing_lines")
    s = store(spark)
    stop_batches(monkeypatch, s)
    with pytest.raises(RuntimeError):
        incremental.append_landed_sales_into(s, raw, lines)
    monkeypatch.undo()
    # the data files of the stopped batch are there, but do not count
    assert bag(s.table("crm_sales_details")) == bag(clean_sales(raw))
    got = bag(incremental.append_landed_sales_into(s, raw, lines))
    landed = ingest(without_resent_copies(lines), "crm_sales_details").drop("file_path", "line_no")
    assert got == bag(clean_sales(raw.unionByName(landed)))


# landed lines made up for these tests
def sales_file(name, *orders):
    rows = ["header", *(f"{order},P1,1,20250101,20250102,20250103,10,1,10" for order in orders)]
    return [(f"landing/crm/sales_details/{name}.csv", n, row, None) for n, row in enumerate(rows, 1)]


def product_file(name, *starts):
    rows = ["header", *(f"{n},AC-HE-P1,Helmet,5,R,{start} 00:00:00," for n, start in enumerate(starts, 10))]
    return [(f"landing/crm/prd_info/{name}.csv", n, row, None) for n, row in enumerate(rows, 1)]


def test_a_delivery_counts_once_when_the_resent_copy_lands_first(spark):
    s, raw = store(spark), spark.createDataFrame([], RAW_SCHEMAS["crm_sales_details"])
    for files in ([("a_resent", "S1", "S2")], [("a_resent", "S1", "S2"), ("a", "S1", "S2"), ("b", "S3"), ("b_resent", "S3")]):
        lines = spark.createDataFrame([row for f in files for row in sales_file(*f)], LANDING_SCHEMA)
        got = incremental.append_landed_sales_into(s, raw, lines)
    assert sorted(r.sls_ord_num for r in got.collect()) == ["S1", "S2", "S3"]


def test_a_stopped_compaction_loses_nothing(spark, monkeypatch):
    folder = data_dir("sf0.001")
    s = store(spark)
    before = bag(incremental.upsert_customers_into(
        s, read_raw(spark, folder, "crm_cust_info"), read_raw(spark, folder, "landing_lines")))
    stop_batches(monkeypatch, s)
    with pytest.raises(RuntimeError):
        incremental.compact_customers(s)
    monkeypatch.undo()
    assert bag(incremental.current_customers(s)) == before


def test_products_keep_the_number_of_buckets_they_were_stored_with(spark):
    s, raw = store(spark), spark.createDataFrame([], RAW_SCHEMAS["crm_prd_info"])
    first, second = product_file("a", "2024-01-01"), product_file("b", "2025-01-01", "2025-03-01")
    incremental.merge_product_versions_into(s, raw, spark.createDataFrame(first, LANDING_SCHEMA), buckets=4)
    got = incremental.merge_product_versions_into(s, raw, spark.createDataFrame(first + second, LANDING_SCHEMA), buckets=64)
    assert sorted(str(r.prd_end_dt) for r in got.collect()) == ["2024-12-31", "2025-02-28", "None"]


def test_one_of_many_jobs_moves_its_folder(spark):
    root = tempfile.mkdtemp(prefix="starhouse-move-")
    for n in range(8):
        spark.range(n, n + 1).coalesce(1).write.parquet(f"{root}/own-{n}")
    with ThreadPoolExecutor(max_workers=8) as pool:
        won = list(pool.map(lambda n: move_to_new(spark, f"{root}/own-{n}", f"{root}/log/1"), range(8)))
    assert sum(won) == 1
    assert [r.id for r in spark.read.parquet(f"{root}/log/*").collect()] == [won.index(True)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loads_at_the_same_time_keep_each_file_once(spark, folder):
    got = incremental.concurrent_sales_loads(spark, data_dir(folder), jobs=3)
    assert_same(got, duck_connection(data_dir(folder)), incremental_sql.SALES_LINES_PER_FILE_SQL)


def test_a_load_that_commits_second_keeps_what_the_first_wrote(spark, monkeypatch):
    raw = spark.createDataFrame([], RAW_SCHEMAS["crm_sales_details"])
    one, two, three = (spark.createDataFrame(sales_file(f"batch_{n}", f"SO{n}"), LANDING_SCHEMA) for n in (1, 2, 3))
    first, second = (s := store(spark)), incremental.IncrementalStore(spark, s.root)
    incremental.append_landed_sales_into(first, raw, one)
    commit, waiting = second.commit, [True]

    def overtaken(name, held, folders, buckets=None):
        if waiting.pop() if waiting else False:
            incremental.append_landed_sales_into(first, raw, one.union(two))
        return commit(name, held, folders, buckets)

    monkeypatch.setattr(second, "commit", overtaken)
    rows = incremental.append_landed_sales_into(second, raw, two.union(three)).select("sls_ord_num").collect()
    assert sorted(r.sls_ord_num for r in rows) == ["SO1", "SO2", "SO3"]
    # the rows of the first attempt are gone from the storage too
    assert spark.read.parquet(f"{s.root}/crm_sales_details/*").count() == 3
    applied = s.read(s.state("crm_sales_details").folders["applied"], "delivery string, file_path string")
    assert applied.count() == applied.distinct().count() == 3
