"""Amount text: missing markers, plain dot-decimal numbers and Brazilian notation.

All parsing is exact: text is checked against a pattern and cast straight to
``decimal(18,2)``, which rounds half up to cents.  A value that does not fit
becomes NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.schema import AMOUNT_TYPE

# Text that spreadsheet exports use for "no value"; compared after trimming.
MISSING_MARKERS = ["NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None", "<NA>", "#N/A"]

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def amount_text(c: Column) -> Column:
    """Trimmed amount text."""
    return F.trim(c)


def is_missing_amount(c: Column) -> Column:
    """True when the trimmed text is NULL, empty or a missing marker."""
    t = amount_text(c)
    return t.isNull() | (t == "") | t.isin(MISSING_MARKERS)


def is_plain_number(c: Column) -> Column:
    """True when the trimmed text is a plain dot-decimal number (NULL-safe: NULL gives false)."""
    return F.coalesce(amount_text(c).rlike(PLAIN_NUMBER), F.lit(False))


def _exact_cents(t: Column) -> Column:
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast(AMOUNT_TYPE))


def parse_plain_amount(c: Column) -> Column:
    """Dot-decimal text to ``decimal(18,2)``; anything else, and overflow, gives NULL."""
    return _exact_cents(amount_text(c))


def parse_br_amount(c: Column) -> Column:
    """Brazilian text (``1.234,56``) to ``decimal(18,2)``.

    Every ``.`` is removed and ``,`` becomes the decimal point; the result must
    then be a plain number.  Missing markers and junk give NULL.
    """
    return _exact_cents(F.translate(amount_text(c), ",.", "."))


def round_to_cents(c: Column) -> Column:
    """Round a number half up to cents as ``decimal(18,2)``."""
    return c.try_cast(AMOUNT_TYPE)
