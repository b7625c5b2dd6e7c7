"""Load, incremental and streaming jobs (run against the warehouse each
folder keeps in the session's checkpoint folder) compared with their reference
SQL.  Running a job again must give the same answer."""

import pytest

from starhouse.plans import history, incremental, incremental_sql, loads, loads_sql, silver_sql
from starhouse.streaming import jobs as stream_jobs
from starhouse.streaming import streaming_sql
from tests.compare import assert_same, duck_connection
from tests.conftest import data_dir

CASES = {
    "load_bronze": (loads.load_bronze, loads_sql.LOAD_BRONZE_SQL),
    "load_silver": (loads.load_silver, loads_sql.LOAD_SILVER_SQL),
    "load_gold": (loads.load_gold, loads_sql.LOAD_GOLD_SQL),
    "warehouse_refresh": (loads.warehouse_refresh, loads_sql.WAREHOUSE_REFRESH_SQL),
    "resume_refresh": (loads.resume_refresh, loads_sql.WAREHOUSE_REFRESH_SQL),
    "append_landed_sales": (incremental.append_landed_sales, incremental_sql.APPEND_LANDED_SALES_SQL),
    "merge_product_versions": (incremental.merge_product_versions, incremental_sql.MERGE_PRODUCT_VERSIONS_SQL),
    "upsert_customers": (incremental.upsert_customers, incremental_sql.UPSERT_CUSTOMERS_SQL),
    "customer_history": (history.customer_history, incremental_sql.CUSTOMER_HISTORY_SQL),
    "sales_at_customer_version": (history.sales_at_customer_version, incremental_sql.SALES_AT_CUSTOMER_VERSION_SQL),
    "stream_monthly_sales": (stream_jobs.stream_monthly_sales, streaming_sql.STREAM_MONTHLY_SALES_SQL),
    "stream_quality_counts": (stream_jobs.stream_quality_counts, streaming_sql.STREAM_QUALITY_COUNTS_SQL),
    "stream_latest_customers": (stream_jobs.stream_latest_customers, silver_sql.SILVER_CUSTOMERS_SQL),
    "stream_ingest_sales_files": (stream_jobs.stream_ingest_sales_files,
                                  streaming_sql.STREAM_INGEST_SALES_FILES_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    con = duck_connection(data_dir(folder))
    assert_same(job(spark, data_dir(folder)), con, sql)
