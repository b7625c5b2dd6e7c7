"""Approximate statistics stay within their stated error bounds of the exact
answers computed here directly."""

import pytest
from pyspark.sql import functions as F

from starhouse.functions import first_of_month
from starhouse.plans import analytics
from starhouse.plans.silver import silver_table
from starhouse.sources.tables import read_raw
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_customers_within_five_percent(spark, folder):
    sales = silver_table(spark, data_dir(folder), "crm_sales_details")
    exact = dict(sales.where(F.col("sls_order_dt").isNotNull()).groupBy(
        first_of_month("sls_order_dt").alias("m")).agg(F.countDistinct("sls_cust_id")).collect())
    got = dict(analytics.approx_distinct_customers_monthly(spark, data_dir(folder)).collect())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= max(0.05 * n, 5)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quantiles_within_rank_error(spark, folder):
    sales = silver_table(spark, data_dir(folder), "crm_sales_details").where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_sales").isNotNull())
    per_year = {}
    for r in sales.select(F.year("sls_order_dt").alias("y"), "sls_sales").collect():
        per_year.setdefault(r.y, []).append(r.sls_sales)
    got = {r.order_year: r for r in analytics.approx_sales_quantiles(spark, data_dir(folder)).collect()}
    assert set(got) == set(per_year)
    for year, values in per_year.items():
        values.sort()
        n = len(values)
        assert got[year].lines == n
        for q, v in ((0.5, got[year].p50), (0.9, got[year].p90), (0.99, got[year].p99)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions, f"{v} is not an amount of {year}"
            assert min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_top_products_complete_and_close(spark, folder):
    raw = read_raw(spark, data_dir(folder), "crm_sales_details").where(F.col("sls_prd_key").isNotNull())
    n = raw.count()
    exact = dict(raw.groupBy("sls_prd_key").count().collect())
    got = dict(analytics.approx_top_products(spark, data_dir(folder)).collect())
    for key, c in exact.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * n
