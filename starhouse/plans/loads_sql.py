"""Reference SQL for the load reports (DuckDB, raw tables as views): each
load reports the row counts that the table and check statements give."""

from starhouse.plans import checks_sql, gold_sql, silver_sql
from starhouse.sources.landing import SOURCES
from starhouse.sources.landing_sql import ingest_sql, quarantine_sql

_SILVER_SOURCES = ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101",
                   "erp_px_cat_g1v2")


def _count(label: str, sql: str, layer: str | None = None) -> str:
    cols = f"'{layer}' AS layer, '{label}' AS name" if layer else f"'{label}' AS table_name"
    return f"SELECT {cols}, (SELECT count(*) FROM ({sql}) q)::BIGINT AS row_count"


def _silver_counts(layer: str | None = None) -> list[str]:
    return [_count(t, silver_sql.SILVER_SQL[t], layer) for t in _SILVER_SOURCES]


def _gold_counts(layer: str | None = None) -> list[str]:
    return [_count("dim_customers", gold_sql.DIM_CUSTOMERS_SQL, layer),
            _count("dim_products", gold_sql.DIM_PRODUCTS_SQL, layer),
            _count("fact_sales", gold_sql.FACT_SALES_SQL, layer)]


_CHECKS = {
    "check_product_id_unique": checks_sql.CHECK_PRODUCT_ID_UNIQUE_SQL,
    "check_category_whitespace": checks_sql.CHECK_CATEGORY_WHITESPACE_SQL,
    "check_product_cost": checks_sql.CHECK_PRODUCT_COST_SQL,
    "profile_maintenance": checks_sql.PROFILE_MAINTENANCE_SQL,
    "check_sales_date_order": checks_sql.CHECK_SALES_DATE_ORDER_SQL,
    "check_birthdate_range": checks_sql.CHECK_BIRTHDATE_RANGE_SQL,
    "check_raw_due_dates": checks_sql.CHECK_RAW_DUE_DATES_SQL,
    "check_customer_key_unique": checks_sql.CHECK_CUSTOMER_KEY_UNIQUE_SQL,
    "check_product_key_unique": checks_sql.CHECK_PRODUCT_KEY_UNIQUE_SQL,
    "check_referential_integrity": checks_sql.CHECK_REFERENTIAL_INTEGRITY_SQL,
}

LOAD_SILVER_SQL = "\nUNION ALL\n".join(_silver_counts())
LOAD_GOLD_SQL = "\nUNION ALL\n".join(_gold_counts())

WAREHOUSE_REFRESH_SQL = "SELECT layer, name, row_count, 'ok' AS status FROM (\n" + "\nUNION ALL\n".join(
    _silver_counts("silver") + _gold_counts("gold")
    + [_count(name, sql, "check") for name, sql in _CHECKS.items()]) + "\n) t"


def _bronze_row(table: str) -> str:
    src = SOURCES[table]
    return (
        f"SELECT '{table}' AS table_name, "
        f"(SELECT count(DISTINCT file_path) FROM landing_lines WHERE starts_with(file_path, '{src.prefix}'))"
        f"::BIGINT AS files, "
        f"(SELECT count(*) FROM ({ingest_sql(table)}) a)::BIGINT AS rows_loaded, "
        f"(SELECT count(*) FROM ({quarantine_sql()}) r WHERE r.source = '{src.folder}')::BIGINT AS rows_rejected"
    )


LOAD_BRONZE_SQL = "\nUNION ALL\n".join(_bronze_row(t) for t in SOURCES)
