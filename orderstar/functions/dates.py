"""Date expressions: multi-format parsing, date keys, Sunday-based weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderstar.functions.text import trim_ws

# Accepted order-file date formats: ISO and US month/day/year (one- or two-digit parts).
ISO_DATE = "yyyy-MM-dd"
US_DATE = "M/d/yyyy"
DEFAULT_DATE_FORMATS = (ISO_DATE, US_DATE)


def parse_date(col: str, formats=DEFAULT_DATE_FORMATS, strict: bool = True) -> Column:
    """Parse trimmed text with the first matching format.

    Null or empty text gives null. With ``strict`` a non-empty value that fits no
    format fails the job with an error naming the column and the value.
    """
    text = trim_ws(F.col(col))
    parsed = F.coalesce(*[F.try_to_date(text, f) for f in formats])
    if not strict:
        return parsed
    bad = text.isNotNull() & (text != "") & parsed.isNull()
    message = F.concat(F.lit(f"unparseable date in column {col}: '"), text, F.lit("'"))
    return F.when(bad, F.raise_error(message).cast("date")).otherwise(parsed)


def date_key(col: Column | str) -> Column:
    """The date as the integer yyyymmdd."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def sunday_week(col: Column | str) -> Column:
    """Week of the year, 0-53, weeks starting on Sunday; days before the first Sunday are 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")


def month_name(col: Column | str) -> Column:
    """Full English month name, such as 'January'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM")


def year_week_label(year: Column | str, week: Column | str) -> Column:
    """Sortable label such as '2015-W03'."""
    y = F.col(year) if isinstance(year, str) else year
    w = F.col(week) if isinstance(week, str) else week
    return F.format_string("%d-W%02d", y, w)
