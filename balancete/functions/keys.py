"""Hierarchy-key text to ``bigint``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer, optionally written with a trailing ".0" by spreadsheet exports.
KEY_TEXT = r"^([+-]?[0-9]+)(\.0)?$"


def parse_key_text(c: Column) -> Column:
    """Trimmed key text as ``bigint``; anything else, and overflow, gives NULL."""
    t = F.trim(c)
    return F.when(t.rlike(KEY_TEXT), F.regexp_extract(t, KEY_TEXT, 1).try_cast("bigint"))
