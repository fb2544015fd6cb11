"""Brazilian currency text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def format_brl(c: Column) -> Column:
    """Render a decimal as ``R$ 1.234,56`` (``R$ -1.234,50`` when negative).

    ``format_number`` groups thousands with ``,`` and keeps every digit of a
    decimal; swapping ``,`` and ``.`` gives the Brazilian form.  NULL stays NULL.
    """
    return F.concat(F.lit("R$ "), F.translate(F.format_number(c, 2), ",.", ".,"))
