"""Reference SQL for the checks and profiles (DuckDB, raw tables as views)."""

from starhouse.plans.gold_sql import gold_ctes
from starhouse.plans.silver_sql import with_silver
from starhouse.sources.tables import RAW_SCHEMAS

CHECK_PRODUCT_ID_UNIQUE_SQL = with_silver("""
SELECT prd_id, count(*)::BIGINT AS duplicate_count FROM silver_crm_prd_info
GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL
""")

CHECK_CATEGORY_WHITESPACE_SQL = """
SELECT px_id, px_subcat, px_maintenance FROM erp_px_cat_g1v2
WHERE rtrim(px_id, ' ') <> trim(px_id, ' ') OR rtrim(px_subcat, ' ') <> trim(px_subcat, ' ')
   OR rtrim(px_maintenance, ' ') <> trim(px_maintenance, ' ')
"""

CHECK_PRODUCT_COST_SQL = with_silver("""
SELECT prd_cost FROM silver_crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL
""")

PROFILE_MAINTENANCE_SQL = "SELECT DISTINCT px_maintenance FROM erp_px_cat_g1v2"

CHECK_SALES_DATE_ORDER_SQL = with_silver("""
SELECT * FROM silver_crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
""")

CHECK_BIRTHDATE_RANGE_SQL = with_silver("""
SELECT DISTINCT cst_bdate FROM silver_erp_cust_az12
WHERE cst_bdate IS NOT NULL AND (cst_bdate < '1920-01-01'
   OR try_strptime(trim(cst_bdate, ' '), '%Y-%m-%d')::DATE > DATE '2026-01-01')
""")

CHECK_RAW_DUE_DATES_SQL = """
SELECT nullif(sls_due_dt, 0) AS sls_due_dt FROM crm_sales_details
WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) <> 8
   OR sls_due_dt > 20500101 OR sls_due_dt < 19990101
"""

CHECK_CUSTOMER_KEY_UNIQUE_SQL = gold_ctes("""
SELECT customer_key, count(*)::BIGINT AS duplicate_count FROM dim_customers
GROUP BY customer_key HAVING count(*) > 1
""")

CHECK_PRODUCT_KEY_UNIQUE_SQL = gold_ctes("""
SELECT product_key, count(*)::BIGINT AS duplicate_count FROM dim_products
GROUP BY product_key HAVING count(*) > 1
""")

CHECK_REFERENTIAL_INTEGRITY_SQL = gold_ctes("""
SELECT * FROM fact_sales WHERE customer_key IS NULL OR product_key IS NULL
""")

CHECK_CUSTOMER_ID_REPEATS_SQL = gold_ctes("""
SELECT customer_id, count(*)::BIGINT AS duplicate_count FROM dim_customers
GROUP BY customer_id HAVING count(*) > 1
""")

CHECK_PRODUCT_NUMBER_REPEATS_SQL = gold_ctes("""
SELECT upper(rtrim(product_number, ' ')) AS product_number, count(*)::BIGINT AS duplicate_count
FROM dim_products GROUP BY 1 HAVING count(*) > 1
""")

CHECK_PRODUCTS_WITHOUT_CATEGORY_SQL = with_silver("""
SELECT prd_id, prd_key, cat_id FROM silver_crm_prd_info p
WHERE prd_end_dt IS NULL AND NOT EXISTS (
  SELECT 1 FROM erp_px_cat_g1v2 c WHERE upper(rtrim(c.px_id, ' ')) = upper(rtrim(p.cat_id, ' ')))
""")

CHECK_SALES_EQUATION_SQL = with_silver("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_sales, sls_quantity, sls_price
FROM silver_crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL
   OR sls_sales <> sls_quantity * sls_price
""")

_FLAGGED = """
flagged AS (
  SELECT s.*,
    (s.sls_cust_id IS NULL OR s.sls_cust_id NOT IN (SELECT cst_id FROM silver_crm_cust_info)) AS uc,
    (s.sls_prd_key IS NULL OR upper(rtrim(s.sls_prd_key, ' ')) NOT IN (
        SELECT upper(rtrim(prd_key, ' ')) FROM silver_crm_prd_info
        WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL)) AS up
  FROM silver_crm_sales_details s)
"""

QUALITY_SUMMARY_SQL = with_silver(f""", {_FLAGGED}
SELECT rule, violations::BIGINT AS violations FROM (
  SELECT 'order_date_missing' AS rule, count(*) FILTER (WHERE sls_order_dt IS NULL) AS violations FROM flagged
  UNION ALL SELECT 'ship_before_order', count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) FROM flagged
  UNION ALL SELECT 'due_before_order', count(*) FILTER (WHERE sls_due_dt < sls_order_dt) FROM flagged
  UNION ALL SELECT 'amount_mismatch', count(*) FILTER (WHERE sls_sales IS NULL OR sls_quantity IS NULL
      OR sls_price IS NULL OR sls_sales <> sls_quantity * sls_price) FROM flagged
  UNION ALL SELECT 'quantity_not_positive', count(*) FILTER (WHERE sls_quantity IS NULL
      OR sls_quantity <= 0) FROM flagged
  UNION ALL SELECT 'unknown_customer', count(*) FILTER (WHERE uc) FROM flagged
  UNION ALL SELECT 'unknown_product', count(*) FILTER (WHERE up) FROM flagged
  UNION ALL SELECT 'all_lines', count(*) FROM flagged) t
""")

ORPHAN_SALES_BY_MONTH_SQL = with_silver(f""", {_FLAGGED}
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE uc)::BIGINT AS unknown_customer,
       count(*) FILTER (WHERE up)::BIGINT AS unknown_product
FROM flagged GROUP BY 1
""")

DUPLICATE_SALES_LINES_SQL = """
SELECT *, count(*)::BIGINT AS occurrences FROM crm_sales_details GROUP BY ALL HAVING count(*) > 1
"""

DEDUPE_SALES_LINES_SQL = "SELECT DISTINCT * FROM crm_sales_details"

CUSTOMER_SOURCE_MATCH_SQL = with_silver(""",
c AS (SELECT upper(rtrim(cst_key, ' ')) AS k FROM silver_crm_cust_info),
d AS (SELECT upper(rtrim(cst_cid, ' ')) AS k, count(*) AS n FROM silver_erp_cust_az12 GROUP BY 1),
l AS (SELECT upper(rtrim(loc_cid, ' ')) AS k, count(*) AS n FROM silver_erp_loc_a101 GROUP BY 1),
per AS (SELECT coalesce(d.n, 0) AS nd, coalesce(l.n, 0) AS nl FROM c
        LEFT JOIN d ON c.k = d.k LEFT JOIN l ON c.k = l.k)
SELECT metric, value::BIGINT AS value FROM (
  SELECT 'crm_customers' AS metric, count(*) AS value FROM per
  UNION ALL SELECT 'with_demographics', count(*) FILTER (WHERE nd >= 1) FROM per
  UNION ALL SELECT 'with_location', count(*) FILTER (WHERE nl >= 1) FROM per
  UNION ALL SELECT 'with_both', count(*) FILTER (WHERE nd >= 1 AND nl >= 1) FROM per
  UNION ALL SELECT 'demographics_unmatched', coalesce(sum(n), 0) FROM d
      WHERE k IS NULL OR k NOT IN (SELECT k FROM c WHERE k IS NOT NULL)
  UNION ALL SELECT 'locations_unmatched', coalesce(sum(n), 0) FROM l
      WHERE k IS NULL OR k NOT IN (SELECT k FROM c WHERE k IS NOT NULL)
  UNION ALL SELECT 'demographics_multi', count(*) FILTER (WHERE nd >= 2) FROM per
  UNION ALL SELECT 'locations_multi', count(*) FILTER (WHERE nl >= 2) FROM per) t
""")

PROFILE_CODE_VALUES_SQL = """
SELECT 'crm_cust_info' AS table_name, 'cst_material_status' AS column_name,
       cst_material_status AS raw_value, count(*)::BIGINT AS rows,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'N/A' END AS standard
FROM crm_cust_info GROUP BY cst_material_status
UNION ALL
SELECT 'crm_cust_info', 'cst_gndr', cst_gndr, count(*),
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END
FROM crm_cust_info GROUP BY cst_gndr
UNION ALL
SELECT 'crm_prd_info', 'prd_line', prd_line, count(*),
       CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
            WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'N/A' END
FROM crm_prd_info GROUP BY prd_line
UNION ALL
SELECT 'erp_cust_az12', 'cst_gen', cst_gen, count(*),
       CASE WHEN cst_gen IS NULL OR trim(cst_gen, ' ') = '' THEN 'N/A'
            WHEN upper(rtrim(cst_gen, ' ')) = 'F' THEN 'Female'
            WHEN upper(rtrim(cst_gen, ' ')) = 'M' THEN 'Male' ELSE cst_gen END
FROM erp_cust_az12 GROUP BY cst_gen
UNION ALL
SELECT 'erp_loc_a101', 'loc_cntry', loc_cntry, count(*),
       CASE WHEN loc_cntry IS NULL OR trim(loc_cntry, ' ') = '' THEN 'N/A'
            WHEN upper(trim(loc_cntry, ' ')) = 'DE' THEN 'Germany'
            WHEN upper(trim(loc_cntry, ' ')) IN ('US', 'USA') THEN 'United States'
            WHEN upper(trim(loc_cntry, ' ')) = 'UK' THEN 'United Kingdom'
            ELSE trim(loc_cntry, ' ') END
FROM erp_loc_a101 GROUP BY loc_cntry
UNION ALL
SELECT 'erp_px_cat_g1v2', 'px_maintenance', px_maintenance, count(*), px_maintenance
FROM erp_px_cat_g1v2 GROUP BY px_maintenance
"""


def _profile_nulls_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for col_def in schema.split(", "):
            col, typ = col_def.split(" ", 1)
            blank = (f"count(*) FILTER (WHERE trim({col}, ' ') = '')" if typ == "STRING" else "0")
            parts.append(
                f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*)::BIGINT AS row_count, "
                f"count(*) FILTER (WHERE {col} IS NULL)::BIGINT AS null_count, "
                f"({blank})::BIGINT AS blank_count FROM {table}"
            )
    return "\nUNION ALL\n".join(parts)


PROFILE_NULLS_SQL = _profile_nulls_sql()
