"""Streaming jobs end in the same state as the batch definitions, including
after a restart and when late lines for old months arrive."""

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from starhouse.functions import first_of_month
from starhouse.operators import rule_counts
from starhouse.plans.checks import sales_rules
from starhouse.plans.silver import clean_customers, clean_sales
from starhouse.sources.landing import ingest
from starhouse.sources.tables import RAW_SCHEMAS, read_raw
from starhouse.streaming import jobs
from tests.conftest import data_dir

FOLDER = "sf0.001"


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def monthly(lines):
    cleaned = clean_sales(lines).where(F.col("sls_order_dt").isNotNull())
    return cleaned.groupBy(first_of_month("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("sls_sales").cast("long"), F.lit(0)).alias("sales_amount"))


def test_monthly_sales_from_several_files_with_late_lines(spark):
    raw = read_raw(spark, data_dir(FOLDER), "crm_sales_details")
    folder = tempfile.mkdtemp(prefix="starhouse-stream-")
    table = f"{folder}/crm_sales_details.parquet"
    ordered = raw.withColumn("_part", F.pmod(F.xxhash64("sls_ord_num"), F.lit(3)))
    ordered.repartition(3, "_part").drop("_part").write.parquet(table)
    first = jobs.stream_monthly_sales(spark, folder)
    assert bag(first) == bag(monthly(raw))
    # late lines for old months land as a new file; the stream picks them up on restart
    late = raw.where(F.col("sls_order_dt") < 20200101)
    late.coalesce(1).write.mode("append").parquet(table)
    second = jobs.stream_monthly_sales(spark, folder)
    assert bag(second) == bag(monthly(raw.unionByName(late)))
    # a restart with nothing new changes nothing
    assert bag(jobs.stream_monthly_sales(spark, folder)) == bag(second)


def test_quality_counts_match_batch_rules(spark):
    folder = data_dir(FOLDER)
    got = bag(jobs.stream_quality_counts(spark, folder))
    rules = sales_rules(unknown_keys=False)
    expected = rule_counts(clean_sales(read_raw(spark, folder, "crm_sales_details")), rules)
    assert got == bag(expected)


def test_latest_customers_match_batch(spark):
    folder = data_dir(FOLDER)
    got = jobs.stream_latest_customers(spark, folder)
    expected = clean_customers(read_raw(spark, folder, "crm_cust_info"))
    pick = ["cst_id", "cst_create_date"]
    assert bag(got.select(*pick)) == bag(expected.select(*pick))
    assert got.count() == expected.count()


def test_ingest_sales_files_match_batch(spark):
    folder = data_dir(FOLDER)
    got = jobs.stream_ingest_sales_files(spark, folder)
    expected = ingest(read_raw(spark, folder, "landing_lines"), "crm_sales_details")
    assert bag(got) == bag(expected)
    assert bag(jobs.stream_ingest_sales_files(spark, folder)) == bag(expected)


def test_file_with_old_modification_time_still_counts(spark):
    import os

    raw = read_raw(spark, data_dir(FOLDER), "crm_sales_details")
    folder = tempfile.mkdtemp(prefix="starhouse-late-")
    table = f"{folder}/crm_sales_details.parquet"
    first_part = raw.where(F.col("sls_order_dt") >= 20220101)
    first_part.coalesce(1).write.parquet(table)
    first_file = [f for f in os.listdir(table) if f.endswith(".parquet")]
    jobs.stream_monthly_sales(spark, folder)
    late_part = raw.where(~(F.col("sls_order_dt") >= 20220101) | F.col("sls_order_dt").isNull())
    late_dir = tempfile.mkdtemp(prefix="starhouse-late-part-")
    late_part.coalesce(1).write.mode("overwrite").parquet(late_dir)
    late_file = [f for f in os.listdir(late_dir) if f.endswith(".parquet")][0]
    target = os.path.join(table, "late-" + late_file)
    os.rename(os.path.join(late_dir, late_file), target)
    weeks_older = os.path.getmtime(os.path.join(table, first_file[0])) - 60 * 86400
    os.utime(target, (weeks_older, weeks_older))
    assert bag(jobs.stream_monthly_sales(spark, folder)) == bag(monthly(raw))


def test_latest_customers_keep_newer_record_when_older_arrives_later(spark):
    raw = read_raw(spark, data_dir(FOLDER), "crm_cust_info")
    folder = tempfile.mkdtemp(prefix="starhouse-cust-stream-")
    table = f"{folder}/crm_cust_info.parquet"
    newer = raw.where(F.col("cst_create_date") >= "2020-01-01")
    older = raw.where(~(F.col("cst_create_date") >= "2020-01-01") | F.col("cst_create_date").isNull())
    newer.coalesce(1).write.parquet(table)
    jobs.stream_latest_customers(spark, folder)
    older.coalesce(1).write.mode("append").parquet(table)
    got = jobs.stream_latest_customers(spark, folder)
    expected = clean_customers(raw)
    assert bag(got.select("cst_id", "cst_create_date")) == bag(expected.select("cst_id", "cst_create_date"))


def test_small_files_share_a_batch(spark):
    raw = spark.createDataFrame([(f"SO{i}", "BK-1", i, 20240101 + i % 28, 20240201, 20240301, 10, 1, 10) for i in range(60)],
                                RAW_SCHEMAS["crm_sales_details"])
    folder = tempfile.mkdtemp(prefix="starhouse-small-")
    raw.repartition(6).write.parquet(f"{folder}/crm_sales_details.parquet")
    assert bag(jobs.stream_monthly_sales(spark, folder)) == bag(monthly(raw))
    out, _ = jobs._paths(spark, folder, "monthly_sales")
    assert spark.read.parquet(out).select("v").distinct().count() == 1
