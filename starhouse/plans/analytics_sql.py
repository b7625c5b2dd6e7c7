"""Reference SQL for the exact analytics (DuckDB, raw tables as views)."""

from starhouse.plans.silver_sql import with_silver

ORDER_SUMMARY_SQL = with_silver("""
SELECT sls_ord_num AS order_number, count(*)::BIGINT AS line_count, min(sls_cust_id) AS customer_id,
       min(sls_order_dt) AS order_date, max(sls_ship_dt) AS ship_date,
       (max(sls_ship_dt) - min(sls_order_dt))::INTEGER AS days_to_ship,
       coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity
FROM silver_crm_sales_details WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
""")

ORDER_SIZE_DISTRIBUTION_SQL = with_silver(""",
o AS (SELECT count(*) AS n, coalesce(sum(sls_sales), 0) AS v FROM silver_crm_sales_details
      WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num)
SELECT n::BIGINT AS lines_per_order, count(*)::BIGINT AS orders, avg(v)::DOUBLE AS avg_order_value
FROM o GROUP BY n
""")

LATE_SHIPMENTS_SQL = with_silver("""
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_ship_dt, sls_due_dt,
       (sls_ship_dt - sls_due_dt)::INTEGER AS days_late
FROM silver_crm_sales_details WHERE sls_ship_dt > sls_due_dt
""")

SHIPPING_DELAY_STATS_SQL = with_silver(""",
l AS (SELECT date_trunc('month', sls_order_dt)::DATE AS order_month,
             (sls_ship_dt - sls_order_dt) AS delay, sls_ship_dt, sls_due_dt
      FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL),
r AS (SELECT order_month, delay,
             row_number() OVER (PARTITION BY order_month ORDER BY delay) AS rn,
             count(*) OVER (PARTITION BY order_month) AS n FROM l)
SELECT l.order_month, count(*)::BIGINT AS lines, avg(delay)::DOUBLE AS avg_delay,
       (SELECT min(delay) FROM r WHERE r.order_month = l.order_month AND 2 * r.rn >= r.n)::INTEGER
         AS median_delay,
       max(delay)::INTEGER AS max_delay,
       count(*) FILTER (WHERE sls_due_dt < sls_ship_dt)::BIGINT AS late_lines,
       count(*) FILTER (WHERE delay < 0)::BIGINT AS early_ship_lines
FROM l GROUP BY l.order_month
""")

DAILY_SALES_CALENDAR_SQL = with_silver(""",
d AS (SELECT sls_order_dt AS order_day, coalesce(sum(sls_sales), 0) AS sales_amount, count(*) AS lines,
             count(DISTINCT sls_ord_num) AS orders
      FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL GROUP BY 1),
cal AS (SELECT unnest(generate_series(min(order_day), max(order_day), INTERVAL 1 DAY))::DATE AS order_day
        FROM d)
SELECT cal.order_day, coalesce(d.sales_amount, 0)::BIGINT AS sales_amount,
       coalesce(d.lines, 0)::BIGINT AS lines, coalesce(d.orders, 0)::BIGINT AS orders
FROM cal LEFT JOIN d ON cal.order_day = d.order_day
""")

MOVING_AVERAGE_SALES_SQL = DAILY_SALES_CALENDAR_SQL.replace(
    "SELECT cal.order_day, coalesce(d.sales_amount, 0)::BIGINT AS sales_amount,\n"
    "       coalesce(d.lines, 0)::BIGINT AS lines, coalesce(d.orders, 0)::BIGINT AS orders\n"
    "FROM cal LEFT JOIN d ON cal.order_day = d.order_day\n",
    ", s AS (SELECT cal.order_day, coalesce(d.sales_amount, 0)::BIGINT AS sales_amount\n"
    "       FROM cal LEFT JOIN d ON cal.order_day = d.order_day)\n"
    "SELECT order_day, sales_amount,\n"
    "       avg(sales_amount) OVER (ORDER BY order_day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d,\n"
    "       avg(sales_amount) OVER (ORDER BY order_day ROWS BETWEEN 27 PRECEDING AND CURRENT ROW) AS avg_28d\n"
    "FROM s\n",
)

_CUSTOMER_MONTHS = """
pairs AS (SELECT DISTINCT sls_cust_id, date_trunc('month', sls_order_dt)::DATE AS order_month
          FROM silver_crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL),
cm AS (SELECT p.*, min(order_month) OVER (PARTITION BY sls_cust_id) AS first_month FROM pairs p)
"""

NEW_CUSTOMERS_PER_MONTH_SQL = with_silver(f""", {_CUSTOMER_MONTHS}
SELECT order_month, count(*) FILTER (WHERE order_month = first_month)::BIGINT AS new_customers,
       count(*) FILTER (WHERE order_month > first_month)::BIGINT AS returning_customers,
       count(*)::BIGINT AS active_customers
FROM cm GROUP BY order_month
""")

CUSTOMER_COHORT_RETENTION_SQL = with_silver(f""", {_CUSTOMER_MONTHS},
a AS (SELECT first_month AS cohort_month,
             ((year(order_month) - year(first_month)) * 12 + month(order_month) - month(first_month))::INTEGER
               AS months_since, count(*) AS active_customers
      FROM cm GROUP BY 1, 2)
SELECT a.cohort_month, a.months_since, s.active_customers::BIGINT AS cohort_size,
       a.active_customers::BIGINT AS active_customers,
       a.active_customers / s.active_customers AS retention
FROM a JOIN a s ON s.cohort_month = a.cohort_month AND s.months_since = 0
""")

REPEAT_PURCHASE_RATE_SQL = with_silver(""",
c AS (SELECT sls_cust_id, year(min(sls_order_dt))::INTEGER AS first_year,
             count(DISTINCT sls_ord_num) AS orders
      FROM silver_crm_sales_details
      WHERE sls_cust_id IS NOT NULL AND sls_ord_num IS NOT NULL AND sls_order_dt IS NOT NULL
      GROUP BY sls_cust_id)
SELECT first_year, count(*)::BIGINT AS customers, count(*) FILTER (WHERE orders >= 2)::BIGINT AS repeat_customers,
       (count(*) FILTER (WHERE orders >= 2)) / count(*) AS repeat_rate
FROM c GROUP BY first_year
""")

CUSTOMER_RFM_SCORES_SQL = with_silver(""",
c AS (SELECT sls_cust_id AS customer_id, (DATE '2026-01-01' - max(sls_order_dt))::INTEGER AS recency_days,
             count(DISTINCT sls_ord_num)::BIGINT AS frequency,
             coalesce(sum(sls_sales), 0)::BIGINT AS monetary
      FROM silver_crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
      GROUP BY sls_cust_id),
n AS (SELECT count(*) AS n FROM c),
s AS (SELECT c.*,
        (1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / (SELECT n FROM n)))::INTEGER AS r_score,
        (1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / (SELECT n FROM n)))::INTEGER AS f_score,
        (1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / (SELECT n FROM n)))::INTEGER AS m_score
      FROM c)
SELECT *, r_score::VARCHAR || f_score::VARCHAR || m_score::VARCHAR AS rfm_code FROM s
""")

CUSTOMERS_WITHOUT_ORDERS_SQL = with_silver("""
SELECT cst_id AS customer_id, cst_key AS customer_number, cst_create_date AS create_date
FROM silver_crm_cust_info c
WHERE NOT EXISTS (SELECT 1 FROM silver_crm_sales_details s WHERE s.sls_cust_id = c.cst_id)
""")

PRODUCTS_NEVER_SOLD_SQL = with_silver("""
SELECT prd_id, prd_key AS product_number, prd_nm AS product_name, prd_start_dt AS start_date
FROM silver_crm_prd_info p
WHERE prd_end_dt IS NULL AND NOT EXISTS (
  SELECT 1 FROM silver_crm_sales_details s
  WHERE upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' ')))
""")

PRICE_OUTLIER_LINES_SQL = with_silver(""",
l AS (SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_cust_id, sls_price
      FROM silver_crm_sales_details WHERE sls_prd_key IS NOT NULL AND sls_price > 0),
r AS (SELECT product_number, sls_price, row_number() OVER (PARTITION BY product_number ORDER BY sls_price) AS rn,
             count(*) OVER (PARTITION BY product_number) AS n FROM l),
m AS (SELECT product_number, min(sls_price) AS median_price FROM r WHERE 2 * rn >= n GROUP BY 1)
SELECT l.sls_ord_num, l.product_number, l.sls_cust_id, l.sls_price, m.median_price::INTEGER AS median_price
FROM l JOIN m USING (product_number)
WHERE 2 * abs(l.sls_price - m.median_price) > m.median_price
""")

PARETO_PRODUCTS_SQL = with_silver(""",
p AS (SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
      FROM silver_crm_sales_details WHERE sls_prd_key IS NOT NULL GROUP BY 1),
c AS (SELECT *, sum(sales_amount) OVER (ORDER BY sales_amount DESC, product_number
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(sales_amount) OVER () AS total FROM p)
SELECT product_number, sales_amount,
       CASE WHEN total = 0 THEN NULL ELSE cum / total END AS cumulative_share,
       CASE WHEN total = 0 THEN 'C' WHEN (cum - sales_amount) / total < 0.8 THEN 'A'
            WHEN (cum - sales_amount) / total < 0.95 THEN 'B' ELSE 'C' END AS abc_class
FROM c
""")

PRODUCT_COST_HISTORY_SQL = """
WITH s AS (
  SELECT prd_id, prd_key AS raw_key, substring(prd_key, 7) AS product_number,
         CAST(prd_start_dt AS DATE) AS start_date, coalesce(prd_cost, 0) AS cost
  FROM crm_prd_info)
SELECT prd_id, product_number, start_date, cost,
       lag(cost) OVER w AS previous_cost,
       CASE WHEN lag(cost) OVER w IS NULL OR lag(cost) OVER w = 0 THEN NULL
            ELSE (100.0 * (cost - lag(cost) OVER w) / lag(cost) OVER w)::DOUBLE END AS change_pct
FROM s
WINDOW w AS (PARTITION BY raw_key ORDER BY start_date NULLS FIRST, prd_id NULLS FIRST, cost NULLS FIRST,
             product_number NULLS FIRST)
"""

SALES_AT_VERSION_COST_SQL = with_silver(""",
l AS (SELECT *, upper(rtrim(sls_prd_key, ' ')) AS k FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL),
pairs AS (SELECT DISTINCT k, sls_order_dt FROM l WHERE k IS NOT NULL),
m AS (SELECT p.k, p.sls_order_dt, v.prd_cost,
             row_number() OVER (PARTITION BY p.k, p.sls_order_dt
                                ORDER BY v.prd_start_dt DESC, v.prd_cost DESC) AS rn
      FROM pairs p JOIN silver_crm_prd_info v ON upper(rtrim(v.prd_key, ' ')) = p.k
        AND v.prd_start_dt <= p.sls_order_dt AND (v.prd_end_dt IS NULL OR v.prd_end_dt >= p.sls_order_dt)),
cost AS (SELECT k, sls_order_dt, prd_cost AS cost FROM m WHERE rn = 1)
SELECT date_trunc('month', l.sls_order_dt)::DATE AS order_month, count(*)::BIGINT AS lines,
       count(c.cost)::BIGINT AS matched_lines, coalesce(sum(l.sls_sales), 0)::BIGINT AS sales_amount,
       coalesce(sum(CASE WHEN c.cost IS NOT NULL THEN coalesce(l.sls_quantity, 0)::BIGINT * c.cost END), 0)::BIGINT
         AS cost_amount,
       (coalesce(sum(CASE WHEN c.cost IS NOT NULL THEN l.sls_sales END), 0)
        - coalesce(sum(CASE WHEN c.cost IS NOT NULL THEN coalesce(l.sls_quantity, 0)::BIGINT * c.cost END), 0))::BIGINT
         AS margin
FROM l LEFT JOIN cost c ON c.k = l.k AND c.sls_order_dt = l.sls_order_dt
GROUP BY 1
""")

SALES_LINE_NUMBERS_SQL = with_silver("""
SELECT row_number() OVER (ORDER BY sls_order_dt NULLS FIRST, sls_ord_num NULLS FIRST, sls_prd_key NULLS FIRST,
         sls_cust_id NULLS FIRST, sls_ship_dt NULLS FIRST, sls_due_dt NULLS FIRST, sls_sales NULLS FIRST,
         sls_quantity NULLS FIRST, sls_price NULLS FIRST)::BIGINT AS line_key,
       sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales,
       sls_quantity, sls_price
FROM silver_crm_sales_details
""")

MARKET_BASKET_PAIRS_SQL = with_silver(""",
m AS (SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p FROM silver_crm_sales_details
      WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
n AS (SELECT count(DISTINCT o) AS n FROM m),
w AS (SELECT p, count(*) AS c FROM m GROUP BY p),
pairs AS (SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders
          FROM m a JOIN m b ON a.o = b.o AND a.p < b.p GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, orders::BIGINT AS orders, orders / (SELECT n FROM n) AS support,
       orders / wa.c AS confidence_a_b, orders / wb.c AS confidence_b_a,
       (orders / (SELECT n FROM n)) / ((wa.c / (SELECT n FROM n)) * (wb.c / (SELECT n FROM n))) AS lift
FROM pairs JOIN w wa ON wa.p = product_a JOIN w wb ON wb.p = product_b
""")

PRODUCT_VERSION_SALES_SQL = with_silver(""",
l AS (SELECT *, upper(rtrim(sls_prd_key, ' ')) AS k FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL),
pairs AS (SELECT DISTINCT k, sls_order_dt FROM l WHERE k IS NOT NULL),
m AS (SELECT p.k, p.sls_order_dt, v.prd_id, v.prd_key AS product_number, v.prd_start_dt, v.prd_end_dt, v.prd_cost,
             row_number() OVER (PARTITION BY p.k, p.sls_order_dt
                                ORDER BY v.prd_start_dt DESC, v.prd_cost DESC, v.prd_id DESC NULLS LAST,
                                         v.prd_end_dt DESC NULLS LAST, v.prd_key DESC NULLS LAST) AS rn
      FROM pairs p JOIN silver_crm_prd_info v ON upper(rtrim(v.prd_key, ' ')) = p.k
        AND v.prd_start_dt <= p.sls_order_dt AND (v.prd_end_dt IS NULL OR v.prd_end_dt >= p.sls_order_dt)),
c AS (SELECT * FROM m WHERE rn = 1),
a AS (SELECT c.prd_id, c.product_number, c.prd_start_dt AS start_date, c.prd_end_dt AS end_date, c.prd_cost AS cost,
             l.sls_quantity, l.sls_sales
      FROM l LEFT JOIN c ON c.k = l.k AND c.sls_order_dt = l.sls_order_dt)
SELECT prd_id, product_number, start_date, end_date, cost, count(*)::BIGINT AS lines,
       coalesce(sum(sls_quantity), 0)::BIGINT AS quantity, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
       CASE WHEN cost IS NULL THEN NULL
            ELSE (coalesce(sum(sls_sales), 0) - coalesce(sum(coalesce(sls_quantity, 0)::BIGINT * cost), 0)) END::BIGINT
         AS margin
FROM a GROUP BY 1, 2, 3, 4, 5
""")

CATEGORY_PRICE_INDEX_SQL = with_silver(""",
cats AS (SELECT upper(rtrim(px_id, ' ')) AS ck, min(px_cat) AS category FROM erp_px_cat_g1v2 GROUP BY 1),
nums AS (SELECT upper(rtrim(prd_key, ' ')) AS pk, min(cat_id) AS cat_id FROM silver_crm_prd_info GROUP BY 1),
pc AS (SELECT n.pk, c.category FROM nums n LEFT JOIN cats c ON upper(rtrim(n.cat_id, ' ')) = c.ck),
l AS (SELECT s.*, pc.category FROM silver_crm_sales_details s
      LEFT JOIN pc ON upper(rtrim(s.sls_prd_key, ' ')) = pc.pk
      WHERE s.sls_order_dt IS NOT NULL AND s.sls_price > 0),
m AS (SELECT category, date_trunc('month', sls_order_dt)::DATE AS order_month, count(*)::BIGINT AS lines,
             avg(sls_price)::DOUBLE AS avg_price FROM l GROUP BY 1, 2)
SELECT category, order_month, lines, avg_price,
       100.0 * avg_price / first_value(avg_price) OVER (PARTITION BY category ORDER BY order_month) AS price_index
FROM m
""")

LAPSED_CUSTOMERS_SQL = with_silver(""",
c AS (SELECT sls_cust_id AS customer_id, min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
             count(DISTINCT sls_order_dt)::BIGINT AS order_days
      FROM silver_crm_sales_details WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
      GROUP BY sls_cust_id HAVING count(DISTINCT sls_order_dt) >= 2)
SELECT customer_id, first_order_date, last_order_date, order_days,
       (last_order_date - first_order_date) / (order_days - 1) AS usual_gap_days,
       (DATE '2026-01-01' - last_order_date)::INTEGER AS days_since_last
FROM c
WHERE (DATE '2026-01-01' - last_order_date) > 2.0 * (last_order_date - first_order_date) / (order_days - 1)
""")
