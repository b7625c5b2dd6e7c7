"""Repair of order-line measures.

A line carries amount, quantity and unit price, meant to satisfy
``amount = quantity * price``.  Both repairs read the *original* values of the
line, so they must be applied in one projection; applying one and then the
other on its result gives different numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.text import ColumnOrName, _col


def repair_sales(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """A missing, non-positive or inconsistent amount becomes
    ``|quantity| * |price|``.  A comparison with a NULL quantity or price is
    unknown, so a positive amount then survives."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    expected = F.abs(q) * F.abs(p)
    return F.when(s.isNull() | (s <= F.lit(0)) | (s != expected), expected).otherwise(s)


def repair_price(sales: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """A missing or non-positive price becomes the original amount divided by
    the quantity, truncated toward zero; NULL when the quantity is 0."""
    s, q, p = _col(sales), _col(quantity), _col(price)
    derived = truncating_divide(s, F.nullif(q, F.lit(0)))
    return F.when(p.isNull() | (p <= F.lit(0)), derived).otherwise(p)


def truncating_divide(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division that truncates toward zero and returns an int; NULL
    when either side is NULL.  ``a - a % b`` is an exact multiple of ``b`` (the
    remainder takes the dividend's sign), so the final division is exact."""
    a, b = _col(a), _col(b)
    return ((a - a % b) / b).cast("int")
