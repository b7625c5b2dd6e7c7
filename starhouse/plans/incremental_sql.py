"""Reference SQL for the incremental loads (DuckDB, raw tables and
``landing_lines`` as views): the silver rules applied to raw rows together
with the accepted landed rows."""

from starhouse.plans import silver_sql
from starhouse.sources.landing_sql import ingest_sql

_NO_RESENT_COPY = """
NOT (ends_with(file_path, '_resent.csv') AND EXISTS (
  SELECT 1 FROM landing_lines o WHERE o.file_path = regexp_replace(file_path, '_resent\\.csv$', '.csv')))
"""

LANDED_SALES_SQL = (
    f"SELECT * EXCLUDE (file_path, line_no) FROM ({ingest_sql('crm_sales_details')}) s "
    f"WHERE {_NO_RESENT_COPY.replace('file_path', 's.file_path').replace('o.s.file_path', 'o.file_path')}"
)

APPEND_LANDED_SALES_SQL = silver_sql.SILVER_SALES_SQL.replace(
    "FROM crm_sales_details",
    f"FROM (SELECT * FROM crm_sales_details UNION ALL {LANDED_SALES_SQL}) crm_sales_details")

LANDED_PRODUCTS_SQL = f"SELECT DISTINCT * EXCLUDE (file_path, line_no) FROM ({ingest_sql('crm_prd_info')}) p"

MERGE_PRODUCT_VERSIONS_SQL = silver_sql.SILVER_PRODUCTS_SQL.replace(
    "FROM crm_prd_info",
    f"FROM (SELECT * FROM crm_prd_info UNION ALL ({LANDED_PRODUCTS_SQL} EXCEPT SELECT * FROM crm_prd_info))"
    " crm_prd_info")

_LANDED_CUSTOMERS = f"SELECT * EXCLUDE (file_path, line_no) FROM ({ingest_sql('crm_cust_info')}) c"

# Stored customers and landed customers are each reduced to one record per id
# first; the merge then keeps, per id, the latest create date.
UPSERT_CUSTOMERS_SQL = f"""
WITH stored AS ({silver_sql.SILVER_CUSTOMERS_SQL}),
landed AS ({silver_sql.SILVER_CUSTOMERS_SQL.replace("FROM crm_cust_info", f"FROM ({_LANDED_CUSTOMERS}) l")}),
both_ AS (SELECT * FROM stored UNION ALL SELECT * FROM landed)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_material_status, cst_gndr, cst_create_date,
       dwh_create_date
FROM (SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
        cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST,
        cst_material_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn FROM both_) t
WHERE rn = 1
"""

# One version per customer and create date (the greatest record of the date),
# cleaned, valid until the day before the next version.
CUSTOMER_HISTORY_SQL = f"""
WITH recs AS (SELECT * FROM crm_cust_info UNION ALL {_LANDED_CUSTOMERS}),
v AS (SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key DESC NULLS LAST,
            cst_firstname DESC NULLS LAST, cst_lastname DESC NULLS LAST, cst_material_status DESC NULLS LAST,
            cst_gndr DESC NULLS LAST) AS rn
        FROM recs WHERE cst_id IS NOT NULL) t WHERE rn = 1)
SELECT cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
       CASE upper(trim(cst_material_status, ' ')) WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single'
            ELSE 'N/A' END AS cst_material_status,
       CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'N/A' END AS cst_gndr,
       cst_create_date AS valid_from,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) - 1 AS valid_to,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date NULLS FIRST) IS NULL AS is_current
FROM v
"""

SALES_AT_CUSTOMER_VERSION_SQL = (
    "WITH h AS (" + CUSTOMER_HISTORY_SQL + "),\ns AS (" + silver_sql.SILVER_SALES_SQL + ")\n"
    """SELECT year(s.sls_order_dt)::INTEGER AS order_year, h.cst_material_status AS marital_status,
       h.cst_gndr AS gender, count(*)::BIGINT AS lines, coalesce(sum(s.sls_sales), 0)::BIGINT AS sales_amount
FROM s LEFT JOIN h ON s.sls_cust_id = h.cst_id AND h.valid_from <= s.sls_order_dt
  AND (h.valid_to IS NULL OR h.valid_to >= s.sls_order_dt)
WHERE s.sls_order_dt IS NOT NULL
GROUP BY 1, 2, 3"""
)

SALES_LINES_PER_FILE_SQL = "WITH landed AS (" + ingest_sql('crm_sales_details') + """),
files AS (SELECT DISTINCT file_path FROM landing_lines WHERE starts_with(file_path, 'landing/crm/sales_details/')),
accepted AS (SELECT file_path, count(*) AS n FROM landed GROUP BY file_path)
SELECT f.file_path,
       CASE WHEN ends_with(f.file_path, '_resent.csv') AND EXISTS (
              SELECT 1 FROM files o WHERE o.file_path = replace(f.file_path, '_resent.csv', '.csv')) THEN 0
            ELSE coalesce(a.n, 0) END::BIGINT AS lines
FROM files f LEFT JOIN accepted a ON f.file_path = a.file_path
UNION ALL SELECT NULL, count(*)::BIGINT FROM crm_sales_details"""
