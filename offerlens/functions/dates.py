"""Date parsing for the two text formats of the source tables.

Both parsers check the shape with a regular expression first and then build
the date with ``try_to_date``, so text that is not a real calendar day
(``31/02/21``, ``2021-02-29``, ``2022-13-01``) becomes NULL under ANSI mode
instead of failing the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day/month/two-digit year, one or two digits for day and month.
DMY_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{2})\z"
# Four-digit year, then one- or two-digit month and day.
YMD_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})\z"
# Two-digit years from this value up to 99 are 19xx; below it they are 20xx.
CENTURY_PIVOT = 69


def parse_dmy_two_digit_year(text: Column | str) -> Column:
    """Parse ``d/m/yy`` text: years 69-99 are 1969-1999, 00-68 are 2000-2068."""
    text = F.col(text) if isinstance(text, str) else text
    ok = text.rlike(DMY_PATTERN)
    day = F.regexp_extract(text, DMY_PATTERN, 1)
    month = F.regexp_extract(text, DMY_PATTERN, 2)
    yy = F.regexp_extract(text, DMY_PATTERN, 3).cast("int")
    year = F.when(yy >= CENTURY_PIVOT, yy + 1900).otherwise(yy + 2000)
    iso = F.concat_ws("-", year.cast("string"), month, day)
    return F.when(ok, F.try_to_date(iso, "yyyy-M-d"))


def parse_ymd(text: Column | str) -> Column:
    """Parse ``yyyy-m-d`` text with a four-digit year; anything else is NULL."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text.rlike(YMD_PATTERN), F.try_to_date(text, "yyyy-M-d"))
