"""Reference SQL for the reports (DuckDB, raw tables as views)."""

from starhouse.plans.gold_sql import gold_ctes
from starhouse.plans.silver_sql import with_silver

REPORT_CUSTOMERS_SQL = with_silver(""",
per AS (
  SELECT sls_cust_id, count(DISTINCT sls_ord_num) AS order_count, count(*) AS line_count,
         coalesce(sum(sls_sales), 0) AS sales_amount, coalesce(sum(sls_quantity), 0) AS quantity,
         count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS product_count,
         min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
  FROM silver_crm_sales_details WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id)
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number,
       coalesce(p.order_count, 0)::BIGINT AS order_count, coalesce(p.line_count, 0)::BIGINT AS line_count,
       coalesce(p.sales_amount, 0)::BIGINT AS sales_amount, coalesce(p.quantity, 0)::BIGINT AS quantity,
       coalesce(p.product_count, 0)::BIGINT AS product_count, p.first_order_date, p.last_order_date
FROM silver_crm_cust_info c LEFT JOIN per p ON c.cst_id = p.sls_cust_id
""")

REPORT_PRODUCTS_SQL = with_silver(""",
per AS (
  SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number,
         count(DISTINCT sls_ord_num)::BIGINT AS order_count,
         count(DISTINCT sls_cust_id)::BIGINT AS customer_count,
         coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
         coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
  FROM silver_crm_sales_details WHERE sls_prd_key IS NOT NULL GROUP BY 1),
cur AS (SELECT DISTINCT upper(rtrim(prd_key, ' ')) AS k FROM silver_crm_prd_info
        WHERE prd_end_dt IS NULL AND prd_key IS NOT NULL)
SELECT product_number, order_count, customer_count, quantity, sales_amount,
       product_number IN (SELECT k FROM cur) AS is_current,
       (rank() OVER (ORDER BY sales_amount DESC))::INTEGER AS sales_rank
FROM per
""")

REPORT_SALES_MONTHLY_SQL = with_silver(""",
m AS (
  SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
         coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
         count(DISTINCT sls_ord_num)::BIGINT AS order_count,
         count(DISTINCT sls_cust_id)::BIGINT AS customer_count,
         coalesce(sum(sls_quantity), 0)::BIGINT AS quantity
  FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL GROUP BY 1)
SELECT m.order_month, m.sales_amount, m.order_count, m.customer_count, m.quantity,
       (sum(m.sales_amount) OVER (ORDER BY m.order_month))::BIGINT AS running_sales,
       CASE WHEN m.order_month = (SELECT min(order_month) FROM m) THEN NULL
            ELSE (m.sales_amount - coalesce(p.sales_amount, 0))::BIGINT END AS change_from_previous
FROM m LEFT JOIN m p ON p.order_month = (m.order_month - INTERVAL 1 MONTH)::DATE
""")

SALES_BY_COUNTRY_YEAR_SQL = gold_ctes("""
SELECT c.country, year(f.order_date)::INTEGER AS order_year, count(*)::BIGINT AS lines,
       count(DISTINCT c.customer_id)::BIGINT AS customers,
       coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount
FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY 1, 2
""")

SALES_BY_CATEGORY_MONTH_SQL = gold_ctes("""
SELECT p.category, p.subcategory, date_trunc('month', f.order_date)::DATE AS order_month,
       count(*)::BIGINT AS lines, coalesce(sum(f.quantity), 0)::BIGINT AS quantity,
       coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount
FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2, 3
""")

PRODUCT_LINE_MIX_SQL = gold_ctes(""",
per AS (
  SELECT year(f.order_date)::INTEGER AS order_year, p.product_line,
         coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT order_year, product_line, sales_amount,
       CASE WHEN sum(sales_amount) OVER (PARTITION BY order_year) = 0 THEN NULL
            ELSE sales_amount / sum(sales_amount) OVER (PARTITION BY order_year) END AS share
FROM per
""")

_AGE = """
CASE WHEN birthdate IS NULL OR birthdate > DATE '2026-01-01' THEN 'unknown'
     ELSE CASE
       WHEN (2026 - year(birthdate) - CASE WHEN 101 < month(birthdate) * 100 + day(birthdate)
             THEN 1 ELSE 0 END) < 25 THEN 'under 25'
       WHEN (2026 - year(birthdate) - CASE WHEN 101 < month(birthdate) * 100 + day(birthdate)
             THEN 1 ELSE 0 END) < 35 THEN '25-34'
       WHEN (2026 - year(birthdate) - CASE WHEN 101 < month(birthdate) * 100 + day(birthdate)
             THEN 1 ELSE 0 END) < 45 THEN '35-44'
       WHEN (2026 - year(birthdate) - CASE WHEN 101 < month(birthdate) * 100 + day(birthdate)
             THEN 1 ELSE 0 END) < 55 THEN '45-54'
       WHEN (2026 - year(birthdate) - CASE WHEN 101 < month(birthdate) * 100 + day(birthdate)
             THEN 1 ELSE 0 END) < 65 THEN '55-64'
       ELSE '65 and over' END END
"""

CUSTOMER_AGE_BANDS_SQL = gold_ctes(f""",
fk AS (SELECT customer_key, count(*) AS lines, sum(sales_amount) AS sales
       FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT {_AGE} AS age_band, count(DISTINCT c.customer_id)::BIGINT AS customers,
       coalesce(sum(fk.lines), 0)::BIGINT AS lines, coalesce(sum(fk.sales), 0)::BIGINT AS sales_amount
FROM dim_customers c LEFT JOIN fk ON c.customer_key = fk.customer_key
GROUP BY 1
""")

GENDER_MARITAL_SALES_SQL = gold_ctes(""",
fk AS (SELECT customer_key, count(*) AS lines, sum(sales_amount) AS sales
       FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT c.gender, c.marital_status, count(DISTINCT c.customer_id)::BIGINT AS customers,
       coalesce(sum(fk.lines), 0)::BIGINT AS lines, coalesce(sum(fk.sales), 0)::BIGINT AS sales_amount
FROM dim_customers c LEFT JOIN fk ON c.customer_key = fk.customer_key
GROUP BY 1, 2
""")

TOP_PRODUCTS_PER_CATEGORY_SQL = gold_ctes(""",
per AS (SELECT p.category, p.product_number, coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount
        FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2),
r AS (SELECT *, (rank() OVER (PARTITION BY category ORDER BY sales_amount DESC))::INTEGER AS rank FROM per)
SELECT category, product_number, sales_amount, rank FROM r WHERE rank <= 5
""")

TOP_CUSTOMERS_PER_COUNTRY_SQL = gold_ctes(""",
per AS (SELECT c.country, c.customer_id, coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount
        FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2),
r AS (SELECT *, (rank() OVER (PARTITION BY country ORDER BY sales_amount DESC))::INTEGER AS rank FROM per)
SELECT country, customer_id, sales_amount, rank FROM r WHERE rank <= 10
""")

SALES_PIVOT_COUNTRY_LINE_SQL = gold_ctes(""",
j AS (SELECT c.country, p.product_line, f.sales_amount FROM fact_sales f
      JOIN dim_customers c ON f.customer_key = c.customer_key
      JOIN dim_products p ON f.product_key = p.product_key),
s AS (SELECT country,
        coalesce(sum(sales_amount) FILTER (WHERE product_line = 'Mountain'), 0)::BIGINT AS mountain,
        coalesce(sum(sales_amount) FILTER (WHERE product_line = 'Road'), 0)::BIGINT AS road,
        coalesce(sum(sales_amount) FILTER (WHERE product_line = 'Other Sales'), 0)::BIGINT AS other_sales,
        coalesce(sum(sales_amount) FILTER (WHERE product_line = 'Touring'), 0)::BIGINT AS touring,
        coalesce(sum(sales_amount) FILTER (WHERE product_line = 'N/A'), 0)::BIGINT AS na
      FROM j GROUP BY country)
SELECT *, (mountain + road + other_sales + touring + na)::BIGINT AS total FROM s
""")

YOY_CATEGORY_GROWTH_SQL = gold_ctes(""",
per AS (SELECT p.category, year(f.order_date)::INTEGER AS order_year,
               coalesce(sum(f.sales_amount), 0)::BIGINT AS sales_amount
        FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
        WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
SELECT a.category, a.order_year, a.sales_amount, coalesce(b.sales_amount, 0)::BIGINT AS previous_sales,
       CASE WHEN coalesce(b.sales_amount, 0) = 0 THEN NULL
            ELSE (100.0 * (a.sales_amount - b.sales_amount) / b.sales_amount)::DOUBLE END AS growth_pct
FROM per a LEFT JOIN per b ON a.category IS NOT DISTINCT FROM b.category AND b.order_year = a.order_year - 1
""")

SALES_DRILLDOWN_SQL = gold_ctes(""",
lines AS (
  SELECT p.category, p.subcategory, c.country, c.customer_id, f.order_number, f.sales_amount,
         date_trunc('year', f.order_date)::DATE AS y, date_trunc('month', f.order_date)::DATE AS m
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
       LEFT JOIN dim_customers c ON f.customer_key = c.customer_key)
SELECT CASE WHEN grouping(subcategory) = 0 THEN 'subcategory' WHEN grouping(category) = 0 THEN 'category'
            ELSE 'all' END AS product_level,
       CASE WHEN grouping(country) = 0 THEN 'country' ELSE 'all' END AS customer_level,
       CASE WHEN grouping(m) = 0 THEN 'month' WHEN grouping(y) = 0 THEN 'year' ELSE 'all' END AS time_level,
       category, subcategory, country, coalesce(m, y) AS period_start,
       count(DISTINCT order_number)::BIGINT AS orders, count(DISTINCT customer_id)::BIGINT AS customers,
       coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
FROM lines
GROUP BY GROUPING SETS ((), (category), (category, subcategory)), GROUPING SETS ((), (country)),
         GROUPING SETS ((), (y), (m))
""")
