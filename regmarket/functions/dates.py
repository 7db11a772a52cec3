"""Period expressions: month numbers, first-of-month dates and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from regmarket import defaults


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _month_map(names) -> Column:
    pairs = []
    for i, name in enumerate(names, start=1):
        pairs += [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def month_number(month) -> Column:
    """Month number from a whole number or a three-letter English abbreviation (any case), per row.

    Other text - full names, 'UNKNOWN' - gives NULL; a number is returned as it
    is, and :func:`date_from_parts` rejects one outside 1..12.
    """
    m = _col(month)
    numeric = F.when(m.rlike(r"^\s*[0-9]+\s*$"), m.try_cast("int"))
    named = F.try_element_at(_month_map(defaults.MONTH_ABBREVIATIONS), F.upper(m))
    # Out-of-range numbers are kept here; date_from_parts rejects them.
    return F.coalesce(numeric, named)


def month_number_loose(month) -> Column:
    """Month 1..12 from a number, a three-letter or a full English month name, any case."""
    m = F.upper(_col(month))
    full = F.try_element_at(_month_map(defaults.MONTH_NAMES), m)
    return F.coalesce(month_number(month), full)


def year_number(year) -> Column:
    """The year as an integer when the text is a whole number, else NULL."""
    y = _col(year)
    return F.when(y.rlike(r"^\s*[0-9]+\s*$"), y.try_cast("int"))


def date_from_parts(year_int, month_int) -> Column:
    """First day of the month from integer parts; NULL unless the year is 1..9999 and the month 1..12."""
    y, m = _col(year_int), _col(month_int)
    return F.when(y.between(1, 9999) & m.between(1, 12), F.make_date(y, m, F.lit(1)))


def period_date(year, month) -> Column:
    """First day of the month, or NULL when the year is not an integer or the month is unreadable."""
    return date_from_parts(year_number(year), month_number(month))


def period_label(date) -> Column:
    """Upper-case 'MMM-yy' label of a date, e.g. 'FEB-26'."""
    return F.upper(F.date_format(_col(date), "MMM-yy"))


def calendar_parts(date) -> tuple[Column, Column, Column]:
    """(Year text, 'Feb'-style month name, 0-based month index with 12 for NULL)."""
    d = _col(date)
    return (F.year(d).cast("string"), F.date_format(d, "MMM"),
            F.coalesce(F.month(d) - 1, F.lit(12)).cast("int"))


def month_start(ts) -> Column:
    """First day of the month of a timestamp or date, as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def months_since(date, origin_year: int, origin_month: int = 1) -> Column:
    """Whole calendar months from the origin month to the month of ``date``."""
    d = _col(date)
    return ((F.year(d) - origin_year) * 12 + (F.month(d) - origin_month)).cast("int")
