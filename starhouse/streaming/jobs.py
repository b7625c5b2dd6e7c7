"""Streaming jobs over the tables of one folder: each starts its stream with
a durable checkpoint in the warehouse of that folder, processes everything
available, and returns the sink's current result.  Calling a job again
resumes from its checkpoint, so nothing is counted twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse import DEFAULT_AS_OF
from starhouse.plans.loads import warehouse_for
from starhouse.streaming.customers import read_latest_customers, start_latest_customers
from starhouse.streaming.sales import (
    read_latest_version,
    start_ingest_sales_files,
    start_monthly_sales,
    start_quality_counts,
)
from starhouse.streaming.sources import table_stream


def _paths(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    base = f"{warehouse_for(spark, folder).root}/streams/{name}"
    return f"{base}/out", f"{base}/_checkpoint"


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_monthly_sales(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly sales totals maintained from streamed order lines."""
    out, ckpt = _paths(spark, folder, "monthly_sales")
    _run(start_monthly_sales(table_stream(spark, folder, "crm_sales_details"), out, ckpt, as_of=as_of))
    return read_latest_version(spark, out).select("order_month", "lines", "sales_amount")


def stream_quality_counts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Running rule-violation counts of streamed order lines."""
    out, ckpt = _paths(spark, folder, "quality_counts")
    _run(start_quality_counts(table_stream(spark, folder, "crm_sales_details"), out, ckpt, as_of=as_of))
    return read_latest_version(spark, out).select("rule", "violations")


def stream_latest_customers(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The current cleaned record per customer, kept from a stream."""
    out, ckpt = _paths(spark, folder, "latest_customers")
    _run(start_latest_customers(table_stream(spark, folder, "crm_cust_info"), out, ckpt, as_of=as_of))
    return read_latest_customers(spark, out)


def stream_ingest_sales_files(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted sales lines of landed files, ingested as a stream."""
    out, ckpt = _paths(spark, folder, "ingest_sales_files")
    _run(start_ingest_sales_files(table_stream(spark, folder, "landing_lines"), out, ckpt))
    return spark.read.parquet(f"{out}/accepted").drop("batch").select(
        "file_path", "line_no", "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")
