"""Code standardisation.

Each source spells its codes its own way (case, stray spaces, whole words).
The mappings below are the standard values the warehouse stores; a mapping is
applied with :func:`map_codes` to a normalised form of the raw value.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.text import ColumnOrName, _col, is_blank, match_key, space_trim

# Standard values of the coded columns, keyed by the upper-cased, trimmed code.
MARITAL_STATUS = {"M": "Married", "S": "Single"}
CRM_GENDER = {"F": "Female", "M": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
ERP_GENDER = {"F": "Female", "M": "Male"}
COUNTRY_NAMES = {"DE": "Germany", "US": "United States", "USA": "United States", "UK": "United Kingdom"}

NOT_AVAILABLE = "N/A"


def map_codes(
    c: ColumnOrName,
    mapping: Mapping[str, str],
    default: str | Column | None = NOT_AVAILABLE,
    key: str = "trim_upper",
) -> Column:
    """Replace a code by its standard value.

    ``key`` says how the raw value is normalised before the lookup:
    ``"trim_upper"`` trims spaces at both ends and upper-cases, ``"match"``
    upper-cases and drops trailing spaces only (so a leading space prevents a
    match), ``"exact"`` uses the value as it is.  A value with no entry, NULL
    included, gives ``default``; pass a Column to fall back to another
    expression.  The mapping is written as a literal CASE so Catalyst can fold
    and code-generate it.
    """
    c = _col(c)
    if key == "trim_upper":
        k = F.upper(space_trim(c))
    elif key == "match":
        k = match_key(c)
    elif key == "exact":
        k = c
    else:
        raise ValueError(f"unknown key normalisation {key!r}")
    expr = None
    for code, value in mapping.items():
        cond = k == F.lit(code)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    fallback = default if isinstance(default, Column) else F.lit(default).cast("string")
    return fallback if expr is None else expr.otherwise(fallback)


def map_erp_gender(c: ColumnOrName) -> Column:
    """ERP gender: NULL or blank is N/A; 'F'/'M' in either case, ignoring
    trailing spaces, are spelled out; anything else passes through untrimmed."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(NOT_AVAILABLE)).otherwise(
        map_codes(c, ERP_GENDER, default=c, key="match")
    )


def map_country(c: ColumnOrName) -> Column:
    """Country: NULL or blank is N/A; known codes become names; anything else is
    the trimmed text with its case kept."""
    c = _col(c)
    return F.when(is_blank(c), F.lit(NOT_AVAILABLE)).otherwise(
        map_codes(c, COUNTRY_NAMES, default=space_trim(c), key="trim_upper")
    )
