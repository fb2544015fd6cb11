"""Column expressions for cleaning ledger text: dates, amounts, keys and currency."""

from balancete.functions.amounts import (
    amount_text,
    is_missing_amount,
    is_plain_number,
    parse_br_amount,
    parse_plain_amount,
    round_to_cents,
)
from balancete.functions.currency import format_brl
from balancete.functions.dates import (
    date_problem,
    date_problem_by,
    parse_entry_date,
    parse_entry_date_by,
    slash_date_reading,
)
from balancete.functions.keys import parse_key_text

__all__ = [
    "amount_text",
    "date_problem",
    "date_problem_by",
    "format_brl",
    "is_missing_amount",
    "is_plain_number",
    "parse_br_amount",
    "parse_entry_date",
    "parse_entry_date_by",
    "parse_key_text",
    "parse_plain_amount",
    "round_to_cents",
    "slash_date_reading",
]
