"""Text expressions.

The source systems compare text ignoring case and trailing spaces.  Spark
compares bytes, so every comparison, join and grouping that must behave like
the sources goes through :func:`match_key`, while the original spelling is what
gets stored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: ColumnOrName) -> Column:
    """Upper-cased text without trailing spaces: the key two spellings share
    when they are equal ignoring case and trailing spaces.  NULL stays NULL, so
    NULLs never match in a join."""
    return F.upper(F.rtrim(_col(c)))


def space_trim(c: ColumnOrName) -> Column:
    """Remove the space character at both ends; tabs and carriage returns stay."""
    return F.trim(_col(c))


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL, the empty string or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == F.lit(""))


def blank_to_null(c: ColumnOrName) -> Column:
    """The empty string becomes NULL; every other value is kept as is."""
    c = _col(c)
    return F.when(c == F.lit(""), F.lit(None).cast("string")).otherwise(c)


def visible_length(c: ColumnOrName) -> Column:
    """Characters of the value written as text, trailing spaces not counted;
    an integer is measured with its sign."""
    return F.length(F.rtrim(_col(c).cast("string")))


def strip_prefix(c: ColumnOrName, prefix: str) -> Column:
    """Remove one leading ``prefix`` matched in any case; otherwise unchanged."""
    c = _col(c)
    n = len(prefix)
    return F.when(
        F.upper(F.substring(c, 1, n)) == F.lit(prefix.upper()),
        F.substr(c, F.lit(n + 1)),
    ).otherwise(c)


def remove_all(c: ColumnOrName, text: str) -> Column:
    """Remove every literal occurrence of ``text``; NULL stays NULL."""
    return F.replace(_col(c), F.lit(text), F.lit(""))
