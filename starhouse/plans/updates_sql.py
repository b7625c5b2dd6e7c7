"""Reference SQL for the daily update (DuckDB, raw tables and ``landing_lines`` as
views): the nine tables counted over the raw tables, and over raw tables to which
the landed rows have been added."""

from starhouse.plans.gold_sql import gold_ctes
from starhouse.plans.incremental_sql import LANDED_PRODUCTS_SQL, LANDED_SALES_SQL
from starhouse.sources.landing_sql import ingest_sql

_TABLES = [("silver", f"silver_{t}", t) for t in (
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2")
] + [("gold", t, t) for t in ("dim_customers", "dim_products", "fact_sales")]

_COUNTS = gold_ctes("\nUNION ALL\n".join(
    f"SELECT '{layer}' AS layer, '{name}' AS table_name, (SELECT count(*) FROM {cte}) AS n" for layer, cte, name in _TABLES))

# the key of each ERP table as it is compared after cleaning
_KEYS = {
    "erp_cust_az12": "upper(rtrim(CASE WHEN upper(cst_cid) LIKE 'NAS%' THEN substr(cst_cid, 4) ELSE cst_cid END, ' '))",
    "erp_loc_a101": "upper(rtrim(replace(loc_cid, '-', ''), ' '))",
    "erp_px_cat_g1v2": "upper(rtrim(px_id, ' '))",
}


def _replaced(table: str) -> str:
    """The raw rows whose key did not land, and the newest landed rows of each key."""
    landed = f"""
      SELECT l.*, m.modified_at, {_KEYS[table]} AS k FROM ({ingest_sql(table)}) l
      JOIN (SELECT file_path, max(modified_at) AS modified_at FROM landing_lines GROUP BY 1) m USING (file_path)"""
    return f"""(
      SELECT * EXCLUDE (k) FROM (SELECT *, {_KEYS[table]} AS k FROM {table}) t WHERE NOT EXISTS (
        SELECT 1 FROM ({landed}) x WHERE x.k IS NOT DISTINCT FROM t.k)
      UNION ALL
      SELECT * EXCLUDE (file_path, line_no, modified_at, k) FROM (
        SELECT * FROM ({landed}) y QUALIFY rank() OVER (PARTITION BY k ORDER BY modified_at DESC, file_path DESC) = 1))"""


_UPDATED = {
    "crm_cust_info": f"(SELECT * FROM crm_cust_info UNION ALL SELECT * EXCLUDE (file_path, line_no) FROM ({ingest_sql('crm_cust_info')}) i)",
    "crm_prd_info": f"(SELECT * FROM crm_prd_info UNION ALL ({LANDED_PRODUCTS_SQL} EXCEPT SELECT * FROM crm_prd_info))",
    "crm_sales_details": f"(SELECT * FROM crm_sales_details UNION ALL {LANDED_SALES_SQL})",
} | {table: _replaced(table) for table in _KEYS}


def _after() -> str:
    counts = _COUNTS
    for table, rows in _UPDATED.items():
        counts = counts.replace(f"FROM {table}", f"FROM {rows} {table}")
    return counts


APPLY_LANDED_FILES_SQL = f"""
SELECT b.layer, b.table_name, b.n::BIGINT AS rows_before, a.n::BIGINT AS rows_after
FROM ({_COUNTS}) b JOIN ({_after()}) a USING (layer, table_name)
"""
