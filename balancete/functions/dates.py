"""Entry-date text to ``DateType``.

Accepted shapes, after trimming: ``yyyy-mm-dd`` and ``m/d/yyyy`` (one or two
digit month and day), each optionally followed by a space and ``H:mm:ss``.  The
time of day is dropped.  Slash dates are month first unless ``dayfirst`` is set.
Impossible calendar dates such as ``2025-02-30`` are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME = r"( ([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
ISO_DATE = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})" + _TIME + "$"
SLASH_DATE = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})" + _TIME + "$"


def parse_entry_date(c: Column, dayfirst: bool = False) -> Column:
    """Parse date text; missing or invalid text gives NULL."""
    t = F.trim(c)
    slash_format = "d/M/yyyy" if dayfirst else "M/d/yyyy"
    return (
        F.when(t.rlike(ISO_DATE), F.try_to_date(F.regexp_extract(t, ISO_DATE, 1), "yyyy-MM-dd"))
        .when(t.rlike(SLASH_DATE), F.try_to_date(F.regexp_extract(t, SLASH_DATE, 1), slash_format))
    )


def date_problem(c: Column, dayfirst: bool = False) -> Column:
    """``'missing_date'`` for NULL or blank text, ``'bad_date'`` for unparsable text, else NULL."""
    t = F.trim(c)
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing_date"))
        .when(parse_entry_date(c, dayfirst).isNull(), F.lit("bad_date"))
    )


def slash_date_reading(c: Column) -> Column:
    """For a slash date: 'dayfirst' if it is valid only day first, 'monthfirst' if only month first.

    NULL when the text is not a slash date, reads both ways, or reads neither way.
    """
    t = F.trim(c)
    is_slash = t.rlike(SLASH_DATE)
    month_first = parse_entry_date(c, dayfirst=False).isNotNull()
    day_first = parse_entry_date(c, dayfirst=True).isNotNull()
    return (
        F.when(is_slash & day_first & ~month_first, F.lit("dayfirst"))
        .when(is_slash & month_first & ~day_first, F.lit("monthfirst"))
    )


def parse_entry_date_by(c: Column, dayfirst: Column) -> Column:
    """Parse date text with the slash order given per row by the boolean column ``dayfirst``."""
    return F.when(F.coalesce(dayfirst, F.lit(False)), parse_entry_date(c, True)).otherwise(parse_entry_date(c, False))


def date_problem_by(c: Column, dayfirst: Column) -> Column:
    """:func:`date_problem` with the slash order given per row by ``dayfirst``."""
    t = F.trim(c)
    return (
        F.when(t.isNull() | (t == ""), F.lit("missing_date"))
        .when(parse_entry_date_by(c, dayfirst).isNull(), F.lit("bad_date"))
    )
