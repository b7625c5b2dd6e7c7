"""Date expressions.

The sources write order dates as ``yyyyMMdd`` integers and birthdates as
text.  Decoding never raises: anything that is not a real calendar date in the
expected layout becomes NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starhouse.functions.text import ColumnOrName, _col


def as_of_timestamp(as_of: str) -> Column:
    """The run's reference instant as a zone-less timestamp (no session time
    zone shifts it)."""
    return F.lit(as_of).cast("timestamp_ntz")


def as_of_date(as_of: str) -> Column:
    return as_of_timestamp(as_of).cast("date")


def decode_int_date(c: ColumnOrName) -> Column:
    """``yyyyMMdd`` integer to a date.  NULL, 0, a decimal text that is not 8
    characters long (sign included) or an impossible date gives NULL.

    Computed with integer arithmetic and a calendar check rather than by
    formatting and parsing text: only positive 8-digit values can be 8
    characters and a real date, and the year, month and day are read off the
    digits."""
    c = _col(c)
    year = (c / 10000).cast("int")
    month = (c / 100).cast("int") % 100
    day = c % 100
    plausible = (c >= 10000000) & (c <= 99999999) & (month >= 1) & (month <= 12) & (day >= 1)
    first_of = F.make_date(F.when(plausible, year), F.when(plausible, month), F.lit(1))
    return F.when(plausible & (day <= F.dayofmonth(F.last_day(first_of))), F.make_date(year, month, day))


def parse_iso_date(c: ColumnOrName) -> Column:
    """Text read as ``yyyy-MM-dd`` after trimming spaces, else NULL."""
    return F.try_to_date(F.trim(_col(c)), "yyyy-MM-dd")


def first_of_month(c: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")
