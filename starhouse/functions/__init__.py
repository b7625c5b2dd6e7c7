"""Column expressions shared by the warehouse operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none calls back into Python.
"""

from starhouse.functions.text import (
    blank_to_null,
    is_blank,
    match_key,
    remove_all,
    space_trim,
    strip_prefix,
    visible_length,
)
from starhouse.functions.codes import (
    COUNTRY_NAMES,
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    map_codes,
    map_country,
    map_erp_gender,
)
from starhouse.functions.dates import (
    as_of_date,
    as_of_timestamp,
    decode_int_date,
    first_of_month,
    parse_iso_date,
)
from starhouse.functions.measures import repair_price, repair_sales

__all__ = [
    "COUNTRY_NAMES",
    "CRM_GENDER",
    "ERP_GENDER",
    "MARITAL_STATUS",
    "PRODUCT_LINE",
    "as_of_date",
    "as_of_timestamp",
    "blank_to_null",
    "decode_int_date",
    "first_of_month",
    "is_blank",
    "map_codes",
    "map_country",
    "map_erp_gender",
    "match_key",
    "parse_iso_date",
    "remove_all",
    "repair_price",
    "repair_sales",
    "space_trim",
    "strip_prefix",
    "visible_length",
]
