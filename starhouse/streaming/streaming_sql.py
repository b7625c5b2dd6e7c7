"""Reference SQL for the streaming jobs' final results (DuckDB, raw tables
as views): a stream that has processed every line equals the batch query."""

from starhouse.plans.silver_sql import with_silver
from starhouse.sources.landing_sql import INGEST_SALES_DETAILS_LINES_SQL

STREAM_MONTHLY_SALES_SQL = with_silver("""
SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*)::BIGINT AS lines,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL GROUP BY 1
""")

STREAM_QUALITY_COUNTS_SQL = with_silver("""
SELECT rule, violations::BIGINT AS violations FROM (
  SELECT 'order_date_missing' AS rule, count(*) FILTER (WHERE sls_order_dt IS NULL) AS violations
  FROM silver_crm_sales_details
  UNION ALL SELECT 'ship_before_order', count(*) FILTER (WHERE sls_ship_dt < sls_order_dt)
  FROM silver_crm_sales_details
  UNION ALL SELECT 'due_before_order', count(*) FILTER (WHERE sls_due_dt < sls_order_dt)
  FROM silver_crm_sales_details
  UNION ALL SELECT 'amount_mismatch', count(*) FILTER (WHERE sls_sales IS NULL OR sls_quantity IS NULL
      OR sls_price IS NULL OR sls_sales <> sls_quantity * sls_price) FROM silver_crm_sales_details
  UNION ALL SELECT 'quantity_not_positive', count(*) FILTER (WHERE sls_quantity IS NULL OR sls_quantity <= 0)
  FROM silver_crm_sales_details
  UNION ALL SELECT 'all_lines', count(*) FROM silver_crm_sales_details) t
""")

STREAM_INGEST_SALES_FILES_SQL = INGEST_SALES_DETAILS_LINES_SQL
