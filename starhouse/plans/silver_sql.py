"""Reference SQL for the silver tables, written for DuckDB over the raw tables
registered as views under their own names.  Tests compare each silver job with
its statement.  The statements are plain SQL restatements of the rules;
``silver_*`` views built from them are reused by the SQL of later layers."""

AS_OF = "TIMESTAMP '2026-01-01 00:00:00'"

SILVER_CUSTOMERS_SQL = f"""
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname,
       trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'N/A' END AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male'
            ELSE 'N/A' END AS cst_gndr,
       cst_create_date, {AS_OF} AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST,
               cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
               cst_material_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL) t
WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
SELECT prd_id,
       replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
       substring(prd_key, 7) AS prd_key,
       prd_nm,
       coalesce(prd_cost, 0) AS prd_cost,
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(lead(prd_start_dt) OVER (
            PARTITION BY prd_key
            ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_nm NULLS FIRST,
                     prd_cost NULLS FIRST, prd_line NULLS FIRST, prd_end_dt NULLS FIRST)
            AS DATE) - 1 AS prd_end_dt,
       {AS_OF} AS dwh_create_date
FROM crm_prd_info
"""

_DECODE = (
    "CASE WHEN {c} IS NULL OR {c} = 0 OR length(CAST({c} AS VARCHAR)) <> 8 THEN NULL "
    "ELSE try_strptime(CAST({c} AS VARCHAR), '%Y%m%d')::DATE END"
)

SILVER_SALES_SQL = f"""
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       {_DECODE.format(c='sls_order_dt')} AS sls_order_dt,
       {_DECODE.format(c='sls_ship_dt')} AS sls_ship_dt,
       {_DECODE.format(c='sls_due_dt')} AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0
                 OR sls_sales <> abs(sls_quantity) * abs(sls_price)
            THEN abs(sls_quantity) * abs(sls_price) ELSE sls_sales END AS sls_sales,
       sls_quantity,
       CASE WHEN sls_price IS NULL OR sls_price <= 0
            THEN CAST(sls_sales // nullif(sls_quantity, 0) AS INTEGER)
            ELSE sls_price END AS sls_price,
       {AS_OF} AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN upper(substring(cst_cid, 1, 3)) = 'NAS' THEN substring(cst_cid, 4)
            ELSE cst_cid END AS cst_cid,
       CASE WHEN try_strptime(trim(cst_bdate, ' '), '%Y-%m-%d')::DATE > DATE '2026-01-01'
            THEN NULL ELSE cst_bdate END AS cst_bdate,
       CASE WHEN cst_gen IS NULL OR trim(cst_gen, ' ') = '' THEN 'N/A'
            WHEN upper(rtrim(cst_gen, ' ')) = 'F' THEN 'Female'
            WHEN upper(rtrim(cst_gen, ' ')) = 'M' THEN 'Male'
            ELSE cst_gen END AS cst_gen,
       {AS_OF} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(loc_cid, '-', '') AS loc_cid,
       CASE WHEN loc_cntry IS NULL OR trim(loc_cntry, ' ') = '' THEN 'N/A'
            WHEN upper(trim(loc_cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(loc_cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(loc_cntry, ' ')) = 'UK' THEN 'United Kingdom'
            ELSE trim(loc_cntry, ' ') END AS loc_cntry,
       {AS_OF} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT px_id, px_cat, px_subcat, px_maintenance, {AS_OF} AS dwh_create_date
FROM erp_px_cat_g1v2
"""

SILVER_SQL = {
    "crm_cust_info": SILVER_CUSTOMERS_SQL,
    "crm_prd_info": SILVER_PRODUCTS_SQL,
    "crm_sales_details": SILVER_SALES_SQL,
    "erp_cust_az12": SILVER_DEMOGRAPHICS_SQL,
    "erp_loc_a101": SILVER_LOCATIONS_SQL,
    "erp_px_cat_g1v2": SILVER_CATEGORIES_SQL,
}


def with_silver(sql: str) -> str:
    """Prefix ``sql`` with CTEs named ``silver_<table>`` for the six silver
    tables, so later layers can be stated over silver."""
    ctes = ",\n".join(f"silver_{name} AS ({body})" for name, body in SILVER_SQL.items())
    return f"WITH {ctes}\n{sql}"
