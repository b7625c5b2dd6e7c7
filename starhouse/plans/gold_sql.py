"""Reference SQL for the gold tables (DuckDB, raw tables as views).  The
``gold_ctes`` helper exposes ``dim_customers``, ``dim_products`` and
``fact_sales`` as CTEs for statements over the star schema."""

from starhouse.plans.silver_sql import SILVER_SQL

_DIM_CUSTOMERS_BODY = """
SELECT row_number() OVER (ORDER BY customer_id NULLS FIRST, customer_number NULLS FIRST,
           first_name NULLS FIRST, last_name NULLS FIRST, country NULLS FIRST,
           marital_status NULLS FIRST, gender NULLS FIRST, birthdate NULLS FIRST,
           create_date NULLS FIRST)::BIGINT AS customer_key, *
FROM (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.loc_cntry AS country,
         c.cst_material_status AS marital_status,
         CASE WHEN c.cst_gndr <> 'N/A' THEN c.cst_gndr ELSE coalesce(d.cst_gen, 'N/A') END AS gender,
         try_strptime(trim(d.cst_bdate, ' '), '%Y-%m-%d')::DATE AS birthdate,
         c.cst_create_date AS create_date
  FROM silver_crm_cust_info c
  LEFT JOIN silver_erp_cust_az12 d ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(d.cst_cid, ' '))
  LEFT JOIN silver_erp_loc_a101 l ON upper(rtrim(c.cst_key, ' ')) = upper(rtrim(l.loc_cid, ' '))
) r
"""

_DIM_PRODUCTS_BODY = """
SELECT row_number() OVER (ORDER BY start_date NULLS FIRST, upper(product_number) NULLS FIRST,
           product_id NULLS FIRST, product_number NULLS FIRST, product_name NULLS FIRST,
           category_id NULLS FIRST, category NULLS FIRST, subcategory NULLS FIRST,
           maintenance_required NULLS FIRST, cost NULLS FIRST,
           product_line NULLS FIRST)::BIGINT AS product_key, *
FROM (
  SELECT p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name,
         p.cat_id AS category_id, c.px_cat AS category, c.px_subcat AS subcategory,
         c.px_maintenance AS maintenance_required, p.prd_cost AS cost,
         p.prd_line AS product_line, p.prd_start_dt AS start_date
  FROM silver_crm_prd_info p
  LEFT JOIN silver_erp_px_cat_g1v2 c ON upper(rtrim(p.cat_id, ' ')) = upper(rtrim(c.px_id, ' '))
  WHERE p.prd_end_dt IS NULL
) r
"""

_FACT_BODY = """
SELECT s.sls_ord_num AS order_number, c.customer_key, p.product_key,
       s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date,
       s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_crm_sales_details s
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.product_number, ' '))
"""


def gold_ctes(sql: str) -> str:
    """``sql`` preceded by CTEs for the six silver tables (``silver_<name>``)
    and the three gold tables."""
    parts = [f"silver_{name} AS ({body})" for name, body in SILVER_SQL.items()]
    parts += [
        f"dim_customers AS ({_DIM_CUSTOMERS_BODY})",
        f"dim_products AS ({_DIM_PRODUCTS_BODY})",
        f"fact_sales AS ({_FACT_BODY})",
    ]
    return "WITH " + ",\n".join(parts) + "\n" + sql


DIM_CUSTOMERS_SQL = gold_ctes("SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = gold_ctes("SELECT * FROM dim_products")
FACT_SALES_SQL = gold_ctes("SELECT * FROM fact_sales")
