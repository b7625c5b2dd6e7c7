"""Jobs that parse landed extract files into typed raw rows, and set aside
the lines that cannot be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.sources.landing import ingest, quarantine
from starhouse.sources.tables import read_raw


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw(spark, folder, "landing_lines")


def ingest_cust_info_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CRM customer files as typed raw customer rows."""
    return ingest(_lines(spark, folder), "crm_cust_info")


def ingest_prd_info_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CRM product files as typed raw product versions."""
    return ingest(_lines(spark, folder), "crm_prd_info")


def ingest_sales_details_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CRM sales files as typed raw order lines."""
    return ingest(_lines(spark, folder), "crm_sales_details")


def ingest_loc_a101_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ERP location files as raw location rows."""
    return ingest(_lines(spark, folder), "erp_loc_a101")


def ingest_cust_az12_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ERP demographics files as raw rows."""
    return ingest(_lines(spark, folder), "erp_cust_az12")


def ingest_px_cat_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Landed ERP category files as raw category rows."""
    return ingest(_lines(spark, folder), "erp_px_cat_g1v2")


def quarantine_landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed line of the six sources that cannot be loaded, with the
    reason."""
    return quarantine(_lines(spark, folder))
