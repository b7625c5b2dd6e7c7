"""Raw (bronze) table schemas and readers.

Every table is read with an explicit schema: nothing is inferred, a changed
file layout fails loudly, and Parquet scans prune to the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw layer schemas, in the column order of the source extracts.
RAW_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_material_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_loc_a101": "loc_cid STRING, loc_cntry STRING",
    "erp_cust_az12": "cst_cid STRING, cst_bdate STRING, cst_gen STRING",
    "erp_px_cat_g1v2": "px_id STRING, px_cat STRING, px_subcat STRING, px_maintenance STRING",
}

RAW_TABLES = tuple(RAW_SCHEMAS)

LANDING_SCHEMA = "file_path STRING, line_no INT, line STRING, modified_at TIMESTAMP"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read one Parquet table with a fixed schema."""
    return spark.read.schema(schema).parquet(path)


def read_raw(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` stored as ``<folder>/<name>.parquet``."""
    if name == "landing_lines":
        schema = LANDING_SCHEMA
    else:
        schema = RAW_SCHEMAS[name]
    return read_table(spark, f"{folder.rstrip('/')}/{name}.parquet", schema)


def read_all_raw(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six raw extracts of one folder, by table name."""
    return {name: read_raw(spark, folder, name) for name in RAW_TABLES}
