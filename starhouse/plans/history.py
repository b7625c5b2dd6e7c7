"""Customer attribute history.

Silver keeps only the latest record per customer.  The history keeps every
version: one per customer and create date, taken from the raw extract and
every landed customer file, cleaned like silver, and valid from its create
date until the day before the next version's (the last version is current).
A NULL create date sorts first, so it is never current while a dated version
exists, in line with silver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.operators import close_intervals, latest_per_key, skew_safe_left_join
from starhouse.plans.silver import customer_columns, silver_table
from starhouse.sources.landing import ingest
from starhouse.sources.tables import read_raw

HISTORY_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr",
                   "valid_from", "valid_to", "is_current"]


def customer_history_from(raw: DataFrame, landed: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Versions of each customer's cleaned attributes with validity ranges."""
    records = raw.unionByName(landed).where(F.col("cst_id").isNotNull())
    versions = latest_per_key(records, ["cst_id", "cst_create_date"], [])
    cleaned = customer_columns(versions, as_of).drop("dwh_create_date")
    dated = close_intervals(cleaned, ["cst_id"], "cst_create_date", "valid_to")
    return dated.select(
        "cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_material_status", "cst_gndr",
        F.col("cst_create_date").alias("valid_from"), "valid_to",
        F.col("valid_to").isNull().alias("is_current"))


def customer_history(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every version of every customer from the raw extract and the landed
    customer files."""
    landed = ingest(read_raw(spark, folder, "landing_lines"), "crm_cust_info").drop("file_path", "line_no")
    return customer_history_from(read_raw(spark, folder, "crm_cust_info"), landed, as_of)


def sales_at_customer_version_from(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Sales per order year by the marital status and gender the customer
    had on each line's order date (NULL when no version was valid then).
    Each line is matched to at most one version, because versions of a
    customer never overlap."""
    lines = sales.where(F.col("sls_order_dt").isNotNull())
    versions = history.select(F.col("cst_id").alias("_vid"), "valid_from", "valid_to",
                              F.col("cst_material_status").alias("marital_status"),
                              F.col("cst_gndr").alias("gender"))
    valid = (F.col("valid_from") <= F.col("sls_order_dt")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("sls_order_dt")))
    matched = skew_safe_left_join(lines, versions, "sls_cust_id", "_vid", extra=valid)
    return matched.groupBy(F.year("sls_order_dt").alias("order_year"), "marital_status", "gender").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(F.col("sls_sales").cast("long")), F.lit(0).cast("long")).alias("sales_amount"))


def sales_at_customer_version(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Yearly sales by the customer attributes valid on each order date."""
    return sales_at_customer_version_from(silver_table(spark, folder, "crm_sales_details", as_of),
                                          customer_history(spark, folder, as_of))
