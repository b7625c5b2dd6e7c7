"""Reference SQL for the building-block jobs (DuckDB, raw tables as views)."""

from starhouse.plans import gold_sql, silver_sql
from starhouse.plans.silver_sql import with_silver

_DECODE = silver_sql._DECODE
_PRODUCT_LINE = ("CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' "
                 "WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END")
_ERP_GENDER = ("CASE WHEN cst_gen IS NULL OR trim(cst_gen, ' ') = '' THEN 'N/A' "
               "WHEN upper(rtrim(cst_gen, ' ')) = 'F' THEN 'Female' "
               "WHEN upper(rtrim(cst_gen, ' ')) = 'M' THEN 'Male' ELSE cst_gen END")
_BDATE_FUTURE = "try_strptime(trim(cst_bdate, ' '), '%Y-%m-%d')::DATE > DATE '2026-01-01'"

AUDIT_COLUMN_SQL = "SELECT *, TIMESTAMP '2026-01-01 00:00:00' AS dwh_create_date FROM crm_prd_info"
FULL_REFRESH_SQL = silver_sql.SILVER_LOCATIONS_SQL
PUBLISH_VIEW_SQL = gold_sql.FACT_SALES_SQL
TABLE_SCAN_SQL = silver_sql.SILVER_CUSTOMERS_SQL

PROJECT_RENAME_SQL = with_silver("""
SELECT cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name,
       cst_lastname AS last_name, cst_material_status AS marital_status, cst_gndr AS gender,
       cst_create_date AS create_date
FROM silver_crm_cust_info
""")
FILTER_NULL_SQL = "SELECT * FROM crm_cust_info WHERE cst_id IS NULL"
FILTER_COMPARE_SQL = ("SELECT * FROM crm_sales_details "
                      "WHERE sls_sales <= 0 OR sls_sales <> sls_quantity * sls_price")
IN_LIST_SQL = "SELECT * FROM erp_loc_a101 WHERE upper(trim(loc_cntry, ' ')) IN ('US', 'USA')"
LIKE_PREFIX_SQL = "SELECT * FROM erp_cust_az12 WHERE cst_cid ILIKE 'NAS%'"
CASE_SIMPLE_SQL = f"SELECT prd_id, prd_line, {_PRODUCT_LINE} AS product_line FROM crm_prd_info"
CASE_SEARCHED_SQL = f"SELECT cst_cid, cst_gen, {_ERP_GENDER} AS gender FROM erp_cust_az12"
DERIVED_TABLE_SQL = """
SELECT sls_ord_num AS order_number, order_total FROM (
  SELECT sls_ord_num, coalesce(sum(sls_sales), 0)::BIGINT AS order_total FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num) t
WHERE order_total > (SELECT coalesce(avg(order_total), 0) FROM (
  SELECT coalesce(sum(sls_sales), 0) AS order_total FROM crm_sales_details
  WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num) u)
"""

ENRICH_SQL = gold_sql.gold_ctes("""
SELECT customer_id, customer_number, first_name, last_name, country, marital_status, gender, birthdate,
       create_date FROM dim_customers
""")
LOOKUP_SQL = gold_sql.gold_ctes("""
SELECT product_id, product_number, product_name, category_id, category, subcategory, maintenance_required,
       cost, product_line, start_date FROM dim_products
""")

GROUP_COUNT_SQL = "SELECT sls_cust_id, count(*)::BIGINT AS line_count FROM crm_sales_details GROUP BY 1"
HAVING_SQL = ("SELECT sls_ord_num, count(*)::BIGINT AS line_count FROM crm_sales_details "
              "GROUP BY 1 HAVING count(*) >= 5")
DISTINCT_CODES_SQL = "SELECT DISTINCT cst_material_status, cst_gndr FROM crm_cust_info"

LATEST_RECORD_SQL = """
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date FROM (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
      cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
      cst_material_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) t WHERE rn = 1
"""
DERIVED_END_DATES_SQL = """
SELECT prd_id, prd_key, prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST,
            prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST) AS DATE) - 1
         AS derived_end_dt
FROM crm_prd_info
"""
SURROGATE_KEY_SQL = with_silver("""
SELECT (row_number() OVER (ORDER BY cst_id, cst_key NULLS FIRST))::BIGINT AS customer_key, cst_id, cst_key
FROM silver_crm_cust_info
""")

FN_TRIM_SQL = "SELECT cst_id, cst_firstname, trim(cst_firstname, ' ') AS trimmed FROM crm_cust_info"
FN_UPPER_SQL = "SELECT cst_id, cst_gndr, upper(cst_gndr) AS upper_gndr FROM crm_cust_info"
FN_REPLACE_SQL = "SELECT prd_id, prd_key, replace(prd_key, '-', '_') AS replaced FROM crm_prd_info"
FN_SUBSTRING_SQL = ("SELECT prd_id, prd_key, substring(prd_key, 1, 5) AS head, substring(prd_key, 7) AS tail "
                    "FROM crm_prd_info")
FN_LEN_SQL = ("SELECT sls_ord_num, sls_due_dt, length(rtrim(CAST(sls_due_dt AS VARCHAR), ' '))::INTEGER "
              "AS due_length, length(rtrim(sls_prd_key, ' '))::INTEGER AS key_length FROM crm_sales_details")
FN_ISNULL_SQL = "SELECT prd_id, prd_cost, coalesce(prd_cost, 0) AS cost FROM crm_prd_info"
FN_COALESCE_SQL = "SELECT loc_cid, loc_cntry, coalesce(loc_cntry, 'N/A') AS country FROM erp_loc_a101"
FN_NULLIF_SQL = "SELECT sls_ord_num, sls_due_dt, nullif(sls_due_dt, 0) AS due FROM crm_sales_details"
FN_ABS_SQL = ("SELECT sls_ord_num, sls_quantity, sls_price, abs(sls_quantity) AS abs_quantity, "
              "abs(sls_price) AS abs_price FROM crm_sales_details")
FN_MULTIPLY_SQL = ("SELECT sls_ord_num, sls_quantity, sls_price, sls_quantity * sls_price AS product "
                   "FROM crm_sales_details")
FN_INT_DIVIDE_SQL = ("SELECT sls_ord_num, sls_sales, sls_quantity, "
                     "CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER) AS quotient FROM crm_sales_details")
FN_CAST_STRING_SQL = ("SELECT sls_ord_num, sls_order_dt, CAST(sls_order_dt AS VARCHAR) AS order_text "
                      "FROM crm_sales_details")
FN_PARSE_DATE_SQL = (f"SELECT sls_ord_num, sls_order_dt, {_DECODE.format(c='sls_order_dt')} AS order_date "
                     "FROM crm_sales_details")
FN_CAST_DATE_SQL = "SELECT prd_id, prd_start_dt, CAST(prd_start_dt AS DATE) AS start_date FROM crm_prd_info"
FN_DATEADD_SQL = "SELECT prd_id, prd_start_dt, CAST(prd_start_dt AS DATE) - 1 AS day_before FROM crm_prd_info"
FN_NOW_SQL = (f"SELECT sls_ord_num, sls_order_dt, order_date FROM (SELECT *, {_DECODE.format(c='sls_order_dt')} "
              "AS order_date FROM crm_sales_details) t WHERE order_date > DATE '2026-01-01'")
FN_TEXT_DATE_COMPARE_SQL = f"SELECT cst_cid, cst_bdate FROM erp_cust_az12 WHERE {_BDATE_FUTURE}"

TRIM_COLUMNS_SQL = ("SELECT cst_id, trim(cst_firstname, ' ') AS cst_firstname, "
                    "trim(cst_lastname, ' ') AS cst_lastname FROM crm_cust_info")
MAP_MARITAL_STATUS_SQL = """
SELECT cst_id, cst_material_status, CASE upper(trim(cst_material_status, ' ')) WHEN 'M' THEN 'Married'
       WHEN 'S' THEN 'Single' ELSE 'N/A' END AS marital_status FROM crm_cust_info
"""
MAP_CRM_GENDER_SQL = """
SELECT cst_id, cst_gndr, CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
       ELSE 'N/A' END AS gender FROM crm_cust_info
"""
SPLIT_PRODUCT_KEY_SQL = ("SELECT prd_id, prd_key, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, "
                         "substring(prd_key, 7) AS product_number FROM crm_prd_info")
FILL_DEFAULTS_SQL = "SELECT prd_id, coalesce(prd_cost, 0) AS prd_cost FROM crm_prd_info"
MAP_PRODUCT_LINE_SQL = CASE_SIMPLE_SQL
DECODE_INT_DATES_SQL = ("SELECT sls_ord_num, " + ", ".join(
    f"{_DECODE.format(c=c)} AS {c}" for c in ("sls_order_dt", "sls_ship_dt", "sls_due_dt"))
    + " FROM crm_sales_details")
REPAIR_SALES_AMOUNT_SQL = """
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales <> abs(sls_quantity) * abs(sls_price)
            THEN abs(sls_quantity) * abs(sls_price) ELSE sls_sales END AS repaired_sales
FROM crm_sales_details
"""
REPAIR_UNIT_PRICE_SQL = """
SELECT sls_ord_num, sls_sales, sls_quantity, sls_price,
       CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER)
            ELSE sls_price END AS repaired_price
FROM crm_sales_details
"""
STRIP_NUMBER_PREFIX_SQL = ("SELECT cst_cid, CASE WHEN upper(substring(cst_cid, 1, 3)) = 'NAS' "
                           "THEN substring(cst_cid, 4) ELSE cst_cid END AS customer_number FROM erp_cust_az12")
NULL_FUTURE_DATES_SQL = (f"SELECT cst_cid, cst_bdate, CASE WHEN {_BDATE_FUTURE} THEN NULL ELSE cst_bdate END "
                         "AS birthdate FROM erp_cust_az12")
MAP_ERP_GENDERS_SQL = CASE_SEARCHED_SQL
REMOVE_SEPARATOR_SQL = "SELECT loc_cid, replace(loc_cid, '-', '') AS customer_number FROM erp_loc_a101"
MAP_COUNTRIES_SQL = """
SELECT loc_cid, loc_cntry,
       CASE WHEN loc_cntry IS NULL OR trim(loc_cntry, ' ') = '' THEN 'N/A'
            WHEN upper(trim(loc_cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(loc_cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(loc_cntry, ' ')) = 'UK' THEN 'United Kingdom'
            ELSE trim(loc_cntry, ' ') END AS country
FROM erp_loc_a101
"""
PREFER_SOURCE_SQL = with_silver("""
SELECT c.cst_id, c.cst_gndr AS crm_gender, d.cst_gen AS erp_gender,
       CASE WHEN c.cst_gndr <> 'N/A' THEN c.cst_gndr ELSE coalesce(d.cst_gen, 'N/A') END AS gender
FROM silver_crm_cust_info c
LEFT JOIN silver_erp_cust_az12 d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cst_cid, ' '))
""")
CURRENT_PRODUCT_VERSIONS_SQL = with_silver("SELECT * FROM silver_crm_prd_info WHERE prd_end_dt IS NULL")
