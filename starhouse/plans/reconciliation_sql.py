"""Reference SQL for the reconciliation reports (DuckDB, raw tables and
``landing_lines`` as views)."""

from starhouse.plans.gold_sql import gold_ctes
from starhouse.plans.incremental_sql import LANDED_SALES_SQL
from starhouse.plans.silver_sql import SILVER_SALES_SQL

_WITH_DELIVERED = SILVER_SALES_SQL.replace("FROM crm_sales_details", ", crm_sales_details.sls_sales AS delivered FROM crm_sales_details")

SALES_RECONCILIATION_SQL = gold_ctes(f"""
SELECT l.order_year, lines, raw_sales, silver_sales, fact_rows, fact_sales_amount,
       silver_sales - raw_sales AS repair_effect, fact_sales_amount - silver_sales AS join_effect
FROM (SELECT year(sls_order_dt)::INTEGER AS order_year, count(*)::BIGINT AS lines,
             coalesce(sum(delivered), 0)::BIGINT AS raw_sales, coalesce(sum(sls_sales), 0)::BIGINT AS silver_sales
      FROM ({_WITH_DELIVERED}) s GROUP BY 1) l
JOIN (SELECT year(order_date)::INTEGER AS order_year, count(*)::BIGINT AS fact_rows,
             coalesce(sum(sales_amount), 0)::BIGINT AS fact_sales_amount
      FROM fact_sales GROUP BY 1) f ON l.order_year IS NOT DISTINCT FROM f.order_year
""")

_LANDED = SILVER_SALES_SQL.replace("FROM crm_sales_details", f"FROM ({LANDED_SALES_SQL}) crm_sales_details")

SALES_RESTATEMENT_MONTHLY_SQL = f"""
SELECT *, CASE WHEN reported_sales <> 0 THEN 100.0::DOUBLE * (restated_sales - reported_sales) / reported_sales END AS change_pct
FROM (SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
             count(*) FILTER (old)::BIGINT AS reported_lines, count(*) FILTER (NOT old)::BIGINT AS landed_lines,
             coalesce(sum(sls_sales) FILTER (old), 0)::BIGINT AS reported_sales,
             coalesce(sum(sls_sales), 0)::BIGINT AS restated_sales
      FROM (SELECT *, true AS old FROM ({SILVER_SALES_SQL}) a UNION ALL SELECT *, false FROM ({_LANDED}) b) s
      GROUP BY 1) t
"""

SUBCATEGORY_SHARE_QUARTERLY_SQL = gold_ctes("""
SELECT *, CASE WHEN sum(sales_amount) OVER w <> 0 THEN sales_amount / (sum(sales_amount) OVER w)::DOUBLE END AS share
FROM (SELECT category, subcategory, date_trunc('quarter', order_date)::DATE AS quarter_start,
             coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
      FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
      GROUP BY 1, 2, 3) t
WINDOW w AS (PARTITION BY category, quarter_start)
""")
