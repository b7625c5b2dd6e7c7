"""Silver layer: one cleaned table per raw extract.

The rules follow the source systems' semantics: text compares ignoring case
and trailing spaces, blanks and unknown codes become 'N/A', and measure and
date defects are repaired rather than dropped (silver keeps every raw line
except customers, which keep one record per id).  Every table carries
``dwh_create_date``, the run's ``as_of`` instant.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse import DEFAULT_AS_OF
from starhouse.functions import (
    CRM_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    as_of_date,
    as_of_timestamp,
    decode_int_date,
    map_codes,
    map_country,
    map_erp_gender,
    parse_iso_date,
    remove_all,
    repair_price,
    repair_sales,
    space_trim,
    strip_prefix,
)
from starhouse.operators import close_intervals, latest_per_key
from starhouse.sources.tables import read_raw

SILVER_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def clean_customers(raw: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One record per non-NULL ``cst_id``: the latest by ``cst_create_date``
    (a NULL date loses), with trimmed names and spelled-out codes."""
    latest = latest_per_key(raw.where(F.col("cst_id").isNotNull()), ["cst_id"], ["cst_create_date"])
    return customer_columns(latest, as_of)


def customer_columns(records: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The silver customer columns of each record: trimmed names and
    spelled-out codes, stamped with ``as_of``; no record is dropped."""
    return records.select(
        "cst_id",
        "cst_key",
        space_trim("cst_firstname").alias("cst_firstname"),
        space_trim("cst_lastname").alias("cst_lastname"),
        map_codes("cst_material_status", MARITAL_STATUS).alias("cst_material_status"),
        map_codes("cst_gndr", CRM_GENDER).alias("cst_gndr"),
        "cst_create_date",
        as_of_timestamp(as_of).alias("dwh_create_date"),
    )


def _product_columns() -> list[Column]:
    """The silver columns that follow from a raw product version alone."""
    return [
        F.col("prd_id"),
        F.replace(F.substring("prd_key", 1, 5), F.lit("-"), F.lit("_")).alias("cat_id"),
        F.substr(F.col("prd_key"), F.lit(7)).alias("prd_key"),
        F.col("prd_nm"),
        F.coalesce(F.col("prd_cost"), F.lit(0)).alias("prd_cost"),
        map_codes("prd_line", PRODUCT_LINE).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
    ]


def undated_products(raw: DataFrame) -> DataFrame:
    """Silver product versions without their end date: a pure projection, for what
    does not ask until when a version was valid."""
    return raw.select(*_product_columns())


def clean_products(raw: DataFrame, as_of: str = DEFAULT_AS_OF, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Every product version: the raw key split into category id and product
    number, cost and line repaired, and the end date derived from the next
    version of the same raw key (the delivered end date is not trusted).
    ``passthrough`` names extra input columns to keep at the end."""
    dated = close_intervals(
        raw,
        partition_by=["prd_key"],
        start="prd_start_dt",
        end_name="_derived_end",
        tie_breakers=["prd_id", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"],
    )
    return dated.select(
        *_product_columns(),
        F.col("_derived_end").alias("prd_end_dt"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
        *passthrough,
    )


def clean_sales(raw: DataFrame, as_of: str = DEFAULT_AS_OF, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """Every order line, with decoded dates and repaired amount and price.
    A pure projection: no shuffle.  ``passthrough`` names extra input columns
    to keep at the end."""
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        "sls_cust_id",
        decode_int_date("sls_order_dt").alias("sls_order_dt"),
        decode_int_date("sls_ship_dt").alias("sls_ship_dt"),
        decode_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_sales("sls_sales", "sls_quantity", "sls_price").alias("sls_sales"),
        "sls_quantity",
        repair_price("sls_sales", "sls_quantity", "sls_price").alias("sls_price"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
        *passthrough,
    )


def clean_demographics(raw: DataFrame, as_of: str = DEFAULT_AS_OF, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """ERP demographics: the 'NAS' prefix removed once, future birthdates
    nulled (the column stays text) and gender spelled out."""
    bdate = F.col("cst_bdate")
    return raw.select(
        strip_prefix("cst_cid", "NAS").alias("cst_cid"),
        F.when(parse_iso_date(bdate) > as_of_date(as_of), F.lit(None).cast("string"))
        .otherwise(bdate)
        .alias("cst_bdate"),
        map_erp_gender("cst_gen").alias("cst_gen"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
        *passthrough,
    )


def clean_locations(raw: DataFrame, as_of: str = DEFAULT_AS_OF, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """ERP locations: separators removed from the customer number and
    countries standardised."""
    return raw.select(
        remove_all("loc_cid", "-").alias("loc_cid"),
        map_country("loc_cntry").alias("loc_cntry"),
        as_of_timestamp(as_of).alias("dwh_create_date"),
        *passthrough,
    )


def copy_categories(raw: DataFrame, as_of: str = DEFAULT_AS_OF, passthrough: tuple[str, ...] = ()) -> DataFrame:
    """ERP categories, copied unchanged."""
    return raw.select("px_id", "px_cat", "px_subcat", "px_maintenance",
                      as_of_timestamp(as_of).alias("dwh_create_date"), *passthrough)


CLEANERS = {
    "crm_cust_info": clean_customers,
    "crm_prd_info": clean_products,
    "crm_sales_details": clean_sales,
    "erp_cust_az12": clean_demographics,
    "erp_loc_a101": clean_locations,
    "erp_px_cat_g1v2": copy_categories,
}


def silver_table(spark: SparkSession, folder: str, name: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Silver table ``name`` computed from the raw table of the same name."""
    return CLEANERS[name](read_raw(spark, folder, name), as_of)


def silver_crm_cust_info(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned CRM customers, one per id."""
    return silver_table(spark, folder, "crm_cust_info", as_of)


def silver_crm_prd_info(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned CRM product versions with derived validity ranges."""
    return silver_table(spark, folder, "crm_prd_info", as_of)


def silver_crm_sales_details(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned CRM order lines."""
    return silver_table(spark, folder, "crm_sales_details", as_of)


def silver_erp_cust_az12(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned ERP demographics."""
    return silver_table(spark, folder, "erp_cust_az12", as_of)


def silver_erp_loc_a101(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned ERP customer locations."""
    return silver_table(spark, folder, "erp_loc_a101", as_of)


def silver_erp_px_cat_g1v2(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """ERP product categories with the load stamp."""
    return silver_table(spark, folder, "erp_px_cat_g1v2", as_of)
