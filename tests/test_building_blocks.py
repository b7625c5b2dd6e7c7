"""Each building-block job against its reference SQL."""

import pytest

from starhouse.plans import building_blocks, building_blocks_sql
from tests.compare import assert_same, duck_connection
from tests.conftest import data_dir

CASES = {
    "audit_column": (building_blocks.audit_column, building_blocks_sql.AUDIT_COLUMN_SQL),
    "full_refresh": (building_blocks.full_refresh, building_blocks_sql.FULL_REFRESH_SQL),
    "publish_view": (building_blocks.publish_view, building_blocks_sql.PUBLISH_VIEW_SQL),
    "table_scan": (building_blocks.table_scan, building_blocks_sql.TABLE_SCAN_SQL),
    "project_rename": (building_blocks.project_rename, building_blocks_sql.PROJECT_RENAME_SQL),
    "filter_null": (building_blocks.filter_null, building_blocks_sql.FILTER_NULL_SQL),
    "filter_compare": (building_blocks.filter_compare, building_blocks_sql.FILTER_COMPARE_SQL),
    "in_list": (building_blocks.in_list, building_blocks_sql.IN_LIST_SQL),
    "like_prefix": (building_blocks.like_prefix, building_blocks_sql.LIKE_PREFIX_SQL),
    "case_simple": (building_blocks.case_simple, building_blocks_sql.CASE_SIMPLE_SQL),
    "case_searched": (building_blocks.case_searched, building_blocks_sql.CASE_SEARCHED_SQL),
    "derived_table": (building_blocks.derived_table, building_blocks_sql.DERIVED_TABLE_SQL),
    "enrich": (building_blocks.enrich, building_blocks_sql.ENRICH_SQL),
    "lookup": (building_blocks.lookup, building_blocks_sql.LOOKUP_SQL),
    "group_count": (building_blocks.group_count, building_blocks_sql.GROUP_COUNT_SQL),
    "having": (building_blocks.having, building_blocks_sql.HAVING_SQL),
    "distinct_codes": (building_blocks.distinct_codes, building_blocks_sql.DISTINCT_CODES_SQL),
    "latest_record": (building_blocks.latest_record, building_blocks_sql.LATEST_RECORD_SQL),
    "derived_end_dates": (building_blocks.derived_end_dates, building_blocks_sql.DERIVED_END_DATES_SQL),
    "surrogate_key": (building_blocks.surrogate_key, building_blocks_sql.SURROGATE_KEY_SQL),
    "fn_trim": (building_blocks.fn_trim, building_blocks_sql.FN_TRIM_SQL),
    "fn_upper": (building_blocks.fn_upper, building_blocks_sql.FN_UPPER_SQL),
    "fn_replace": (building_blocks.fn_replace, building_blocks_sql.FN_REPLACE_SQL),
    "fn_substring": (building_blocks.fn_substring, building_blocks_sql.FN_SUBSTRING_SQL),
    "fn_len": (building_blocks.fn_len, building_blocks_sql.FN_LEN_SQL),
    "fn_isnull": (building_blocks.fn_isnull, building_blocks_sql.FN_ISNULL_SQL),
    "fn_coalesce": (building_blocks.fn_coalesce, building_blocks_sql.FN_COALESCE_SQL),
    "fn_nullif": (building_blocks.fn_nullif, building_blocks_sql.FN_NULLIF_SQL),
    "fn_abs": (building_blocks.fn_abs, building_blocks_sql.FN_ABS_SQL),
    "fn_multiply": (building_blocks.fn_multiply, building_blocks_sql.FN_MULTIPLY_SQL),
    "fn_int_divide": (building_blocks.fn_int_divide, building_blocks_sql.FN_INT_DIVIDE_SQL),
    "fn_cast_string": (building_blocks.fn_cast_string, building_blocks_sql.FN_CAST_STRING_SQL),
    "fn_parse_date": (building_blocks.fn_parse_date, building_blocks_sql.FN_PARSE_DATE_SQL),
    "fn_cast_date": (building_blocks.fn_cast_date, building_blocks_sql.FN_CAST_DATE_SQL),
    "fn_dateadd": (building_blocks.fn_dateadd, building_blocks_sql.FN_DATEADD_SQL),
    "fn_now": (building_blocks.fn_now, building_blocks_sql.FN_NOW_SQL),
    "fn_text_date_compare": (building_blocks.fn_text_date_compare, building_blocks_sql.FN_TEXT_DATE_COMPARE_SQL),
    "trim_columns": (building_blocks.trim_columns, building_blocks_sql.TRIM_COLUMNS_SQL),
    "map_marital_status": (building_blocks.map_marital_status, building_blocks_sql.MAP_MARITAL_STATUS_SQL),
    "map_crm_gender": (building_blocks.map_crm_gender, building_blocks_sql.MAP_CRM_GENDER_SQL),
    "split_product_key": (building_blocks.split_product_key, building_blocks_sql.SPLIT_PRODUCT_KEY_SQL),
    "fill_defaults": (building_blocks.fill_defaults, building_blocks_sql.FILL_DEFAULTS_SQL),
    "map_product_line": (building_blocks.map_product_line, building_blocks_sql.MAP_PRODUCT_LINE_SQL),
    "decode_int_dates": (building_blocks.decode_int_dates, building_blocks_sql.DECODE_INT_DATES_SQL),
    "repair_sales_amount": (building_blocks.repair_sales_amount, building_blocks_sql.REPAIR_SALES_AMOUNT_SQL),
    "repair_unit_price": (building_blocks.repair_unit_price, building_blocks_sql.REPAIR_UNIT_PRICE_SQL),
    "strip_number_prefix": (building_blocks.strip_number_prefix, building_blocks_sql.STRIP_NUMBER_PREFIX_SQL),
    "null_future_dates": (building_blocks.null_future_dates, building_blocks_sql.NULL_FUTURE_DATES_SQL),
    "map_erp_genders": (building_blocks.map_erp_genders, building_blocks_sql.MAP_ERP_GENDERS_SQL),
    "remove_separator": (building_blocks.remove_separator, building_blocks_sql.REMOVE_SEPARATOR_SQL),
    "map_countries": (building_blocks.map_countries, building_blocks_sql.MAP_COUNTRIES_SQL),
    "prefer_source": (building_blocks.prefer_source, building_blocks_sql.PREFER_SOURCE_SQL),
    "current_product_versions": (building_blocks.current_product_versions, building_blocks_sql.CURRENT_PRODUCT_VERSIONS_SQL),
}

_connections = {}


def _duck(folder):
    if folder not in _connections:
        _connections[folder] = duck_connection(data_dir(folder))
    return _connections[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    job, sql = CASES[name]
    assert_same(job(spark, data_dir(folder)), _duck(folder), sql)
