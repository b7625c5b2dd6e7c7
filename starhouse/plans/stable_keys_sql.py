"""Reference SQL for stable surrogate keys (DuckDB, raw tables and ``landing_lines``
as views): the members of the first load numbered from 1, new ones after them."""

from starhouse.sources.landing_sql import ingest_sql


def _landed(table: str) -> str:
    return f"SELECT * EXCLUDE (file_path, line_no) FROM ({ingest_sql(table)}) i"


def _products(rows: str) -> str:
    return f"""
  SELECT upper(rtrim(substr(prd_key, 7), ' ')) AS member,
         CASE WHEN count(*) = count(prd_start_dt) THEN min(prd_start_dt)::DATE END AS start
  FROM (SELECT *, lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt NULLS FIRST) AS following
        FROM ({rows}) r) v
  WHERE following IS NULL AND prd_key IS NOT NULL GROUP BY 1"""


STABLE_DIMENSION_KEYS_SQL = f"""
WITH c1 AS (SELECT DISTINCT cst_id FROM crm_cust_info WHERE cst_id IS NOT NULL),
c2 AS (SELECT DISTINCT cst_id FROM ({_landed('crm_cust_info')}) l WHERE cst_id IS NOT NULL
       AND cst_id NOT IN (SELECT cst_id FROM c1)),
p1 AS ({_products('SELECT * FROM crm_prd_info')}),
p2 AS (SELECT * FROM ({_products('SELECT * FROM crm_prd_info UNION ALL ' + _landed('crm_prd_info'))}) p
       WHERE member NOT IN (SELECT member FROM p1)),
members AS (
  SELECT 'customer' AS dimension, cst_id::VARCHAR AS member, 1 AS first_load, cst_id AS id, NULL::DATE AS start FROM c1
  UNION ALL SELECT 'customer', cst_id::VARCHAR, 2, cst_id, NULL FROM c2
  UNION ALL SELECT 'product', member, 1, NULL, start FROM p1
  UNION ALL SELECT 'product', member, 2, NULL, start FROM p2)
SELECT dimension, member,
       row_number() OVER (PARTITION BY dimension ORDER BY first_load, id, start NULLS FIRST, member)::BIGINT AS surrogate_key,
       first_load::INTEGER AS first_load
FROM members
"""
